"""Extract the main text of web pages using line-level text density.

1. Compute each line's weighted text-to-tag ratio and cluster the lines into dense and sparse.
2. Group consecutive dense lines into regions and select the one with the most text as the article.
3. Since smoothing blurs region boundaries, align them with the element containing most of the
   region, then expand them to include the headline and any dense continuation blocks.
4. Keep every line in that range with a non-zero weight, regardless of length or link density.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.columns import text_or_empty, with_struct_fields
from halfstar.llm.html_density import (
    SMOOTHING,
    classify_dense_lines,
    find_dense_regions,
)
from halfstar.llm.html_lines import (
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    find_nearest_ancestors,
    parse_html_lines,
)
from halfstar.llm.html_weights import compute_line_weights
from halfstar.llm.tasks import make_batch_udf

# Blocks that span the whole page and so give no signal about which content belongs together.
ROOT_TAGS = ("html", "body")
# Blocks that make up an article, as opposed to containers that may wrap an entire article.
TEXT_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "details dl figure header hgroup ol table tbody tfoot thead tr ul".split()
)
# Similar sibling blocks continue an article if their combined text exceeds this fraction of its
# text. A footer in the last row of a grid layout falls below the threshold.
CUT_SHARE = 1 / 16
# Minimum links on link-heavy lines to count as a menu, which separates site header from article.
MENU_LINKS = 4


def extract_main_text(pages_df: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Add a ``text`` column with the article from each page's full ``html``. Requires no shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null or empty pages, and pages without an article, produce an empty string.
    Malformed markup is repaired. Rows are processed independently, including duplicates, and empty
    input produces empty output. An existing ``text`` column is overwritten. If two regions tie, the
    first is used.
    """
    extract_batch = partial(map, partial(main_text, smoothing=smoothing))
    extract_udf = make_batch_udf(pages_df.sparkSession, extract_batch, "string")
    return with_struct_fields(
        pages_df, F.struct(extract_udf(text_or_empty("html")).alias("text"))
    )


def main_text(html: str, smoothing: float = SMOOTHING) -> str:
    """Extract the article text from a single page."""
    lines, blocks = parse_html_lines(html)
    weights = compute_line_weights(lines, blocks)
    weighted_chars = weights * [line.own_chars for line in lines]
    if not weighted_chars.any():
        return ""
    # Weights are relative, so normalise them to a maximum of 1.
    ratios = weighted_chars / weights.max() / [line.n_tags for line in lines]
    dense_mask = classify_dense_lines(ratios, smoothing)
    page = _Page(lines, blocks, weights > 0, dense_mask, weighted_chars * dense_mask)
    region = max(find_dense_regions(dense_mask), key=page.mass)
    return "\n".join(lines[i].text for i in page.article_around(region))


class _Page:
    """A page's lines and blocks, with line masks for non-zero weight (``counts``) and density."""

    def __init__(
        self,
        lines: list[Line],
        blocks: list[Element],
        counts: np.ndarray,
        dense_mask: np.ndarray,
        dense_chars: np.ndarray,
    ):
        self._lines = lines
        self._counts = counts
        self._dense = dense_mask
        self._blocks = [block for block in blocks if block.start < block.end]
        self._is_link = np.array([line.is_link for line in lines])
        self._running = [0, *np.cumsum(dense_chars).tolist()]
        self._children: dict[Element | None, list[Element]] = defaultdict(list)
        for block in self._blocks:
            self._children[block.parent].append(block)

    def mass(self, lines: slice) -> float:
        """Return the weighted character count of the dense lines in the slice."""
        return self._running[lines.stop] - self._running[lines.start]

    def article_around(self, region: slice) -> list[int]:
        """Return the article's line indices, given its largest dense region."""
        core = self._holder_of(region)
        container = find_nearest_ancestors(
            self._blocks, lambda block: block.tag == "article"
        )[core]
        if container:
            start = container.start
            end = container.end
            title_idx = self._headline(container, region)
        else:
            title_idx = self._headline(core, region)
            container = self._frame(core, region, title_idx)
            start, end = self._edges(container, core, region, title_idx)
        indices = (start + np.flatnonzero(self._counts[start:end])).tolist()
        # Drop a trailing heading, as it belongs to an excluded section such as the comments.
        if (
            len(indices) > 1
            and indices[-1] + 1 < container.end
            and self._tag(indices[-1]) in HEADING_TAGS
        ):
            indices.pop()
        return (
            indices
            if title_idx is None or title_idx >= start
            else [title_idx, *indices]
        )

    def _holder_of(self, region: slice) -> Element:
        """Return the core block: the innermost container with over half of the region's text."""

        def contains_majority(block: Element) -> bool:
            is_container = block.tag in (*ROOT_TAGS, "main", "article") or (
                block.end - block.start > 1
                and (block.tag == "td" or block.tag not in TEXT_BLOCK_TAGS)
            )
            return is_container and 2 * self.mass(
                _intersect_region(block, region)
            ) > self.mass(region)

        return next(filter(contains_majority, reversed(self._blocks)), self._blocks[0])

    def _headline(self, core: Element, region: slice) -> int | None:
        """Return the line index of the core block's headline, or None if there is none.

        An ``<h1>`` before the core block needs extra checks because it may be the site name.
        """
        h1_indices = [
            i for i in range(core.end) if self._counts[i] and self._tag(i) == "h1"
        ]
        if inner_h1_indices := [i for i in h1_indices if core.start <= i < region.stop]:
            return inner_h1_indices[0]
        core_tags = [self._tag(i) for i in range(core.start, core.end)]
        is_untitled = core_tags[0] != "h2" or core_tags.count("h2") > 1
        for title_idx in [i for i in h1_indices if i < core.start][-1:]:
            parent_spans_core = self._lines[title_idx].block.parent.end >= core.end
            if (
                is_untitled
                + parent_spans_core
                + (not self._has_menu(slice(title_idx, core.start)))
                >= 2
            ):
                return title_idx
        prev_idx = core.start - 1
        has_preceding_h2 = (
            prev_idx >= 0 and self._counts[prev_idx] and self._tag(prev_idx) == "h2"
        )
        return prev_idx if is_untitled and has_preceding_h2 else None

    def _frame(self, core: Element, region: slice, title_idx: int | None) -> Element:
        """Return the container of the core block, its continuations and the article's first line."""
        container = block = core
        start = self._lead(core, region) if title_idx is None else title_idx
        while block.parent:
            similar_siblings = filter(
                partial(self._goes_on, block), self._children[block.parent]
            )
            sibling_chars = sum(
                self.mass(sibling.lines) for sibling in similar_siblings
            )
            if (
                sibling_chars > CUT_SHARE * self.mass(block.lines)
                or start < block.start
            ):
                container = block.parent
            block = block.parent
        return container

    def _lead(self, core: Element, region: slice) -> int:
        """Return an untitled article's start index, including dense paragraphs just before ``core``."""
        start = core.start
        while start > region.start and self._tag(start) not in HEADING_TAGS:
            prev_block = self._lines[start - 1].block
            if (
                prev_block.tag != "p"
                or prev_block.parent.tag in ROOT_TAGS
                or prev_block.parent.end < core.end
            ):
                break
            start -= 1
        return start

    def _edges(
        self, container: Element, core: Element, region: slice, title_idx: int | None
    ) -> tuple[int, int]:
        """Return the line range from the container's first article part to its last.

        A container that starts with the article is treated as dedicated to it, so only sparse blocks
        and links at either end are trimmed. In a container that spans the whole page, a part must
        be dense and structurally similar to the others.
        """
        parts = self._parts(container)
        main_part = max(
            parts, key=lambda part: self.mass(_intersect_region(part, region))
        )
        preamble = slice(
            container.start,
            max(region.start, core.start) if title_idx is None else title_idx,
        )
        is_dedicated = container.tag not in ROOT_TAGS and not self._has_menu(preamble)

        def is_article_part(part: Element) -> bool:
            has_weight = self._counts[part.lines]
            dense_mask = self._dense[part.lines][has_weight]
            link_mask = self._is_link[part.lines][has_weight]
            if not has_weight.any() or title_idx is not None and part.end <= title_idx:
                return False
            if (
                self._is_text_block(part)
                or not part.tag
                and container.tag not in ROOT_TAGS
            ):
                return (is_dedicated or dense_mask.any()) and not (
                    link_mask.all() and len(link_mask) > is_dedicated
                )
            if is_dedicated:
                return 2 * (dense_mask & ~link_mask).sum() >= len(
                    dense_mask
                ) or self._goes_on(main_part, part)
            return (
                self._goes_on(main_part, part)
                or title_idx is not None
                and part.start <= title_idx
            )

        selected = [
            part for part in parts if part is main_part or is_article_part(part)
        ]
        # If a menu separates the title's block from the rest, keep only the title line.
        if len(selected) > 1 and self._has_menu(
            slice(selected[0].start, selected[1].start)
        ):
            selected = selected[
                selected[0] is not main_part and selected[0].start == title_idx :
            ]
        return selected[0].start, selected[-1].end

    def _parts(self, container: Element) -> list[Element]:
        """Return the container's child blocks, plus a tagless element for each direct text line."""
        direct_lines = (
            i
            for i in range(container.start, container.end)
            if self._lines[i].block is container
        )
        parts = [
            *self._children[container],
            *(Element("", start=i, end=i + 1) for i in direct_lines),
        ]
        return sorted(parts, key=lambda part: part.start)

    def _is_text_block(self, part: Element) -> bool:
        """Return whether ``part`` is a text block or wraps just one, such as a table, list or code.

        A wrapped ``<p>`` is excluded because that structure is typical of notices.
        """
        inner = part
        while inner.tag not in TEXT_BLOCK_TAGS and len(self._children[inner]) == 1:
            (inner,) = self._children[inner]
        return inner.tag in TEXT_BLOCK_TAGS and (inner is part or inner.tag != "p")

    def _goes_on(self, reference: Element, sibling: Element) -> bool:
        """Return whether ``sibling`` is a continuation of ``reference``.

        It must contain dense text and have the same tag and first class. Generic blocks without
        a class are also compared by their first line's tag and their amount of text.
        """
        if (
            sibling is reference
            or sibling.kind != reference.kind
            or not self.mass(sibling.lines)
        ):
            return False
        if (
            reference.classes
            or reference.tag in ("section", "")
            or reference.end - reference.start == 1
        ):
            return True
        has_same_first_tag = self._tag(sibling.start) == self._tag(reference.start)
        return has_same_first_tag and 4 * self.mass(sibling.lines) >= self.mass(
            reference.lines
        )

    def _has_menu(self, lines: slice) -> bool:
        link_lines = compress(
            self._lines[lines], self._is_link[lines] & self._counts[lines]
        )
        return sum(line.n_links for line in link_lines) >= MENU_LINKS

    def _tag(self, line_idx: int) -> str:
        return self._lines[line_idx].block.tag


def _intersect_region(block: Element, region: slice) -> slice:
    start = max(block.start, region.start)
    return slice(start, max(min(block.end, region.stop), start))
