"""Convert streaming HTML parser events into lines, one per block of text."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from html.parser import HTMLParser

from halfstar.llm.html_names import (
    ADVERT_WORDS,
    BOILERPLATE_WORDS,
    get_boilerplate_markers,
)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start and end a line.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Blocks used for authored text rather than page layout.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre summary td th".split()
)
# Quotes and code. Classes and IDs inside them describe the quoted content, not the page structure.
QUOTE_AND_CODE_TAGS = frozenset("blockquote code pre".split())
# Elements with no content or end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that contain code, controls or fallback content, never prose.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object option script select style svg template "
    "textarea title video".split()
)
# Form controls. Their labels are dropped too, except checkbox labels, which count as list items.
FORM_CONTROL_TAGS = frozenset("input select textarea".split())
# Maps a start tag to (tags it implicitly closes, ancestor tags that limit the search scope).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
# Inline tags are down-weighted because links and emphasis are common in prose too.
INLINE_TAG_WEIGHT = 0.25

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the range of lines it spans."""

    tag: str
    classes: str = ""
    anchor: str = ""
    parent: Element | None = None
    marks: frozenset[str] = frozenset()
    silent: bool = False
    linked: bool = False
    quoting: bool = False
    labelling: bool = False
    start: int = 0
    end: int = 0

    @property
    def kind(self) -> tuple[str, str]:
        """The tag and first CSS class, shared by elements from the same template fragment."""
        return self.tag, self.classes.partition(" ")[0]

    @property
    def lines(self) -> slice:
        """The slice of line indices this element spans."""
        return slice(self.start, self.end)

    @property
    def block(self) -> Element:
        """This element if it is a block, otherwise its enclosing block."""
        return self if self.tag in BLOCK_TAGS else self.parent


@dataclass(frozen=True, slots=True)
class Line:
    """A block of text.

    ``own_chars`` counts characters outside links, and ``n_tags`` is the weighted tag count since
    the previous line.
    """

    text: str
    own_chars: int
    n_tags: float
    n_links: int
    block: Element

    @property
    def is_link(self) -> bool:
        """Whether more than half of the line is link text."""
        return 2 * self.own_chars < len(self.text)


def parse_html_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Parse a page and return its lines and block elements in document order."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.lines, parser.blocks


def find_nearest_ancestors(
    blocks: list[Element], predicate: Callable[[Element], object]
) -> dict[Element, Element | None]:
    """Map each block to its nearest ancestor-or-self matching ``predicate``, or to None."""
    ancestors: dict[Element, Element | None] = {}
    for block in blocks:
        ancestors[block] = block if predicate(block) else ancestors.get(block.parent)
    return ancestors


def find_containing_blocks(
    blocks: list[Element], predicate: Callable[[Element], object]
) -> set[Element | None]:
    """Return the blocks that have a descendant matching ``predicate``."""
    ancestors: set[Element | None] = set()
    for block in reversed(blocks):
        if predicate(block) or block in ancestors:
            ancestors.add(block.parent)
    return ancestors


class _LineParser(HTMLParser):
    """A parser that tracks open elements on a stack and handles missing or unmatched end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Element("html")]
        self._open = self.blocks.copy()
        # Stack positions of open elements by tag, so lookup time is independent of nesting depth.
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[tuple[str, Element]] = []
        self._controls: set[str] = set()
        self._n_links = self._n_tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            self._end_implied(tag)
        elif tag == "a":
            self._end_element("a")
            self._n_links += 1
        self._n_tags += 1 if tag in BLOCK_TAGS else INLINE_TAG_WEIGHT
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        if tag in FORM_CONTROL_TAGS or tag == "label" and "for" in attributes:
            self._controls.add(attributes.get("type", tag).lower())
        if tag in VOID_TAGS:
            return
        markers = (
            frozenset() if parent.quoting else get_boilerplate_markers(tag, attributes)
        )
        inline_markers = (
            frozenset() if tag in BLOCK_TAGS else markers & BOILERPLATE_WORDS
        )
        is_inline_boilerplate = (
            inline_markers if "-" in tag else inline_markers & ADVERT_WORDS
        )
        skip_text = (
            tag in NON_CONTENT_TAGS
            or _is_hidden(attributes)
            or bool(is_inline_boilerplate)
        )
        element = Element(
            tag,
            attributes.get("class", "").strip(),
            attributes.get("id", ""),
            parent.block,
            markers,
            silent=parent.silent or skip_text,
            linked=parent.linked
            or _is_link(attributes, parent.block)
            or bool(inline_markers),
            quoting=parent.quoting or tag in QUOTE_AND_CODE_TAGS,
            labelling=parent.labelling or tag == "label",
            start=len(self.lines),
        )
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        if tag in BLOCK_TAGS:
            self.blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        self._end_element(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].silent:
            self._parts.append((data, self._open[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self._open:
            element.end = len(self.lines)

    def _end_implied(self, tag: str) -> None:
        block = self._open[-1].block
        if tag != "br" and (block.tag == "p" or block.tag in HEADING_TAGS):
            self._end_element(block.tag)
        if tag in IMPLIED_END_TAGS:
            target_depth, scope_depth = map(self._innermost, IMPLIED_END_TAGS[tag])
            if target_depth > scope_depth:
                self._end_element(self._open[target_depth].tag)

    def _innermost(self, tags: set[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if there is none."""
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _end_element(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its open descendants."""
        n_open = len(self._depths[tag])
        while n_open and len(self._depths[tag]) == n_open:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_line()
            element = self._open.pop()
            element.end = len(self.lines)
            self._depths[element.tag].pop()

    def _end_line(self) -> None:
        parts = self._parts
        if self._controls and "checkbox" not in self._controls:
            parts = [
                (data, element) for data, element in parts if not element.labelling
            ]
        if text := parts and " ".join("".join([data for data, _ in parts]).split()):
            non_link_chars = sum(
                [len(data.strip()) for data, element in parts if not element.linked]
            )
            counts = min(non_link_chars, len(text)), max(self._n_tags, 1), self._n_links
            self.lines.append(Line(text, *counts, self._open[-1].block))
            self._n_tags = 0
        self._parts, self._controls, self._n_links = [], set(), 0


def _is_link(attributes: dict[str, str], block: Element) -> bool:
    """Return whether an element is a link, ignoring those in h1/h2, which are often permalinks."""
    return "href" in attributes and block.tag not in ("h1", "h2")


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return (
        hidden
        or "style" in attributes
        and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )
