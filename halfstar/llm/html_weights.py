"""Weight each line's contribution to its text-to-tag ratio using the page structure.

Text inside an ``<article>`` or under a headline is weighted up, and text in elements with ambiguous
markers is weighted down. Explicit boilerplate and reader comments get zero weight, like markup.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from halfstar.llm.html_lines import (
    HEADING_TAGS,
    Element,
    Line,
    find_containing_blocks,
    find_nearest_ancestors,
)
from halfstar.llm.html_names import (
    COMMENT_WORDS,
    BOILERPLATE_WORDS,
    is_topical,
    get_boilerplate_markers,
    split_name,
)

LANDMARK_WEIGHT, DOUBTFUL_WEIGHT = 4.0, 0.5
# Class name prefixes that identify parts of an article, e.g. "entry-header".
ARTICLE_PREFIXES = ("article", "entry", "post", "story")

# Match comment signatures (a name followed by a timestamp or "says") and comment section headings.
# Version numbers and words that start changelog entries are not treated as names.
_SIGNATURE_PATTERN = re.compile(
    r"(?!(v?\d+(\.\d+)+|correction|day|edition|entry|release|revision|update|version)d?\b)"
    r"\S+( \S+){0,4} (says|said|wrote|today|yesterday|\w+ \w+ ago|\d{4}-\d\d-\d\d"
    r"|\d\d?[./]\d\d?[./]\d{4}|\w+ \d\d?,? \d{4}|\d\d? \w+ \d{4})( at)?[ \d:,apm]*",
    re.IGNORECASE,
)
_COMMENTS_HEADING_PATTERN = re.compile(
    r"\d+ (comments?|responses?|repl(y|ies))\b.*|(reader |user )?comments\W*\d*\W*"
    r"|leave a (comment|reply)",
    re.IGNORECASE,
)


def compute_line_weights(lines: list[Line], blocks: list[Element]) -> np.ndarray:
    """Return the content weight of each line."""

    def line_mask(elements: Iterable[Element]) -> np.ndarray:
        mask = np.zeros(len(lines), dtype=bool)
        for block in elements:
            mask[block.lines] = True
        return mask

    non_empty = [block for block in blocks if block.start < block.end]
    in_article = line_mask(block for block in non_empty if block.tag == "article")
    in_landmark = in_article | line_mask(
        block for block in non_empty if block.tag == "main"
    )
    under_h1 = line_mask(
        b.parent for b in non_empty if b.tag == "h1" and b.parent.start == b.start
    )
    weights = LANDMARK_WEIGHT ** (in_landmark.astype(int) + under_h1)
    weights[line_mask(block for block in non_empty if block.marks)] *= DOUBTFUL_WEIGHT

    boilerplate = _find_boilerplate_blocks(lines, blocks)
    weights[
        line_mask(b for b in boilerplate if b.marks & BOILERPLATE_WORDS != {"header"})
    ] = 0
    # An article's own header contains its headline and lead, alongside bylines and dates.
    in_article_block = line_mask(filter(_is_article_block, non_empty))
    is_content = [
        line.block.tag in HEADING_TAGS or line.text[-1] in ".!?" for line in lines
    ]
    headers = [
        b for b in boilerplate if b.tag == "header" or not in_article[b.lines].all()
    ]
    is_header_noise = line_mask(headers) & ~(
        in_article_block & np.array(is_content, dtype=bool)
    )
    bounds = _find_main_text_bounds(lines, (weights > 0) & ~is_header_noise)
    weights[is_header_noise & ~line_mask(filter(bounds.has_part_under, headers))] = 0

    for comment_lines in _find_unmarked_comments(lines, non_empty, bounds, in_article):
        weights[comment_lines] = 0
    return weights


class _TextBounds(NamedTuple):
    """Line indices of the main text's title, body start, second-to-last paragraph and end."""

    title: int
    begin: int
    close: int
    end: int

    def has_part_under(self, header: Element) -> bool:
        """Return whether the header starts a section of this text rather than a page or article."""
        section = header.parent
        is_within = (
            self.title < header.start == section.start and section.end <= self.end
        )
        return is_within and not any(map(_is_article_block, (header, section)))


def _find_main_text_bounds(lines: list[Line], mask: np.ndarray) -> _TextBounds:
    """Locate the first text under a heading, ending with the block that contains both."""
    is_heading = np.array(
        [line.block.tag in HEADING_TAGS for line in lines], dtype=bool
    )
    body = np.flatnonzero(
        mask & ~is_heading & np.logical_or.accumulate(mask & is_heading)
    )
    if not len(body):
        return _TextBounds(*[len(lines)] * len(_TextBounds._fields))
    title, container = (mask & is_heading).argmax(), lines[body[0]].block
    siblings = (i for i in body.tolist() if lines[i].block.parent is container.parent)
    paragraphs = [
        i for i in siblings if lines[i].block.tag == "p" and not lines[i].is_link
    ]
    while container.start > title:
        container = container.parent
    return _TextBounds(title, body[0], max([body[0], *paragraphs[:-1]]), container.end)


def _is_article_block(block: Element) -> bool:
    return block.tag in ("article", "main") or block.classes.startswith(
        ARTICLE_PREFIXES
    )


def _find_boilerplate_blocks(lines: list[Line], blocks: list[Element]) -> list[Element]:
    """Return blocks marked as boilerplate, excluding those that actually wrap the article.

    A wrapper contains the headline and more text of its own than there is outside all boilerplate.
    If there is no headline outside, containing an article or other boilerplate also indicates one.
    """
    marked = {
        b
        for b in blocks
        if b.marks & BOILERPLATE_WORDS and not _is_topical_section(b, lines)
    }
    marked -= _find_data_cells(blocks)
    owner_of = find_nearest_ancestors(blocks, marked.__contains__)
    own_chars: Counter[Element | None] = Counter()
    for line in lines:
        own_chars[owner_of[line.block]] += line.own_chars
    with_main = find_containing_blocks(blocks, lambda block: block.tag == "main")
    with_article = find_containing_blocks(blocks, lambda block: block.tag == "article")
    with_headline = find_containing_blocks(blocks, lambda block: block.tag == "h1")
    containers = with_article | find_containing_blocks(blocks, marked.__contains__)
    starts_outside = any(
        b.tag in ("h1", "article", "main") and not owner_of[b] for b in blocks
    )
    char_threshold = own_chars.total() / 2 if starts_outside else own_chars[None]
    max_chars = max(own_chars.values(), default=0)

    def is_wrapper(block: Element) -> bool:
        if block.marks & {"header", "footer"} and block not in with_article:
            return False
        if block in with_headline:
            return own_chars[block] > char_threshold
        may_wrap = block in containers and not (
            starts_outside or block.marks & COMMENT_WORDS
        )
        return may_wrap and own_chars[block] >= max_chars

    boilerplate = []
    for block in filter(marked.__contains__, reversed(blocks)):
        if block in with_main or is_wrapper(block):
            own_chars[owner_of[block.parent]] += own_chars[block]
        else:
            boilerplate.append(block)
    return boilerplate


def _is_topical_section(block: Element, lines: list[Line]) -> bool:
    """Return whether a section's boilerplate-like name just reflects its topic, e.g. cookies."""
    if not block.anchor or block.start == block.end or block.marks & COMMENT_WORDS:
        return False
    first_line = lines[block.start]
    if block.tag == "section" and split_name(block.anchor) == split_name(
        first_line.text
    ):
        return True
    only_anchor_marked = not get_boilerplate_markers(
        block.tag, {"class": block.classes}
    )
    return (
        only_anchor_marked
        and first_line.block.tag in HEADING_TAGS
        and is_topical(block.anchor)
    )


def _find_data_cells(blocks: list[Element]) -> set[Element]:
    """Return cells in rows of several single-line values. These are named after their columns."""
    cells = [
        block
        for block in blocks
        if block.tag in ("td", "th") and block.start < block.end
    ]
    n_cells = Counter(cell.parent for cell in cells)
    return {
        cell
        for cell in cells
        if 1 < n_cells[(row := cell.parent)] == row.end - row.start
    }


def _find_unmarked_comments(
    lines: list[Line],
    blocks: list[Element],
    bounds: _TextBounds,
    in_article: np.ndarray,
) -> Iterator[slice]:
    """Yield line ranges of trailing signed entries, nested articles and titled comment sections."""
    is_heading = [line.block.tag in HEADING_TAGS for line in lines]
    sibling_groups = defaultdict(list)
    for block in blocks:
        if block.start > bounds.begin:
            sibling_groups[block.parent, block.kind].append(block)

    for (parent, (tag, _)), records in sibling_groups.items():
        if tag in HEADING_TAGS and _COMMENTS_HEADING_PATTERN.fullmatch(
            lines[records[-1].start].text
        ):
            yield slice(records[-1].start, parent.end)
        elif (
            tag == "article"
            and parent.start < records[0].start
            and in_article[parent.start]
        ):
            yield from (
                record.lines for record in records if not is_heading[record.start]
            )
        elif (
            tag in ("div", "li", "section")
            and len(records) > 1
            and records[0].start > bounds.close
        ):
            edges = [(lines[record.start], lines[record.end - 1]) for record in records]
            # A link repeated on every record, such as "Reply", is as good a signal as a signature.
            links = set.intersection(
                *({line.text for line in pair if line.is_link} for pair in edges)
            )
            is_signed = all(
                any(_SIGNATURE_PATTERN.fullmatch(line.text) for line in pair)
                for pair in edges
            )
            is_comment_like = is_signed or links and not in_article[records[0].start]
            if is_comment_like and all(first is not last for first, last in edges):
                yield from (
                    record.lines for record in records if not is_heading[record.start]
                )
