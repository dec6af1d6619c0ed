"""Detect and collapse periodic runs (tandem repeats) of words in a text.

Two occurrences of a phrase are a *maximal pair* if both their preceding and their following words
differ. If they start ``q`` words apart and overlap, they cover a span of period ``q`` that cannot
be extended. Runs are therefore the maximal pairs that are close enough, with no extension step.

Pairs are enumerated bottom-up in the LCP interval tree (Abouelhoda, Kurtz and Ohlebusch, 2004).
Suffixes merged at a node differ in the word following its phrase. Each node groups them into one
list per preceding word, so pairs from different lists are maximal. Only adjacent occurrences can be
one minimal period apart, so a suffix is compared with at most two entries per list instead of all.
"""

from array import array
from bisect import bisect, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.llm.arrays import range_coverage_mask, run_start_mask
from halfstar.llm.columns import text_or_empty, with_struct_fields
from halfstar.llm.suffixes import SuffixOrder
from halfstar.llm.tasks import make_arrow_udf
from halfstar.llm.words import TokenizedTexts

RUN_FIELDS = ("start", "length", "period")

# Sorted start positions of a node's suffixes, keyed by the preceding word.
StartsByLeftWord = dict[int, list[int]]


@dataclass(frozen=True)
class RunSettings:
    """Run thresholds: at least ``min_words`` words and ``min_repeats`` repetitions of the period."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_repeats < 2 or self.min_words < 2:
            raise ValueError("a run holds its period at least twice")

    @property
    def min_shared(self) -> int:
        """Minimum number of matching words between a run and itself shifted by one period."""
        return self.min_words - self.min_words // self.min_repeats

    def periods(self, n_shared: int) -> range:
        """Return the distances at which a maximal pair of ``n_shared`` words forms a run."""
        return range(
            max(self.min_words - n_shared, 1), n_shared // (self.min_repeats - 1) + 1
        )


DEFAULT_SETTINGS = RunSettings()


def find_runs(docs: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Add each text's ``runs`` and a ``collapsed`` text with one period per run, without a shuffle.

    Each run has a ``start`` and ``length`` in words, and its minimal ``period``. Runs may overlap
    or nest, and are sorted by start, then period. ``collapsed`` drops every word that falls after
    the first period of a run and joins the remaining words with single spaces.

    Null and empty texts have no runs and collapse to an empty string. Rows, including duplicates,
    are processed independently, and empty input produces no rows. Existing columns with either
    output name are replaced. Texts are never truncated; memory use is about 100 bytes per word.
    """
    run_type = ", ".join(f"{name}: bigint" for name in RUN_FIELDS)
    schema = f"runs array<struct<{run_type}>>, collapsed string"
    runs_udf = make_arrow_udf(
        docs.sparkSession, partial(runs_of_texts, settings=settings), schema
    )
    return with_struct_fields(docs, runs_udf(text_or_empty()))


def runs_of_texts(
    texts: pa.Array, settings: RunSettings = DEFAULT_SETTINGS
) -> pa.StructArray:
    """Return each text's ``runs`` and ``collapsed`` form, using one suffix sort for the batch."""
    words = TokenizedTexts.of(texts)
    # Multiples of a period cover the same span, so keep only the minimum.
    period_by_span: dict[tuple[int, int], int] = {}
    for first, second, n_shared in _find_close_maximal_pairs(
        words.private_ids(), settings
    ):
        span = first, second + n_shared
        period_by_span[span] = min(period_by_span.get(span, second), second - first)
    runs = sorted(
        (start, period, end) for (start, end), period in period_by_span.items()
    )
    starts, min_periods, ends = np.array(runs, dtype=np.int64).reshape(-1, 3).T

    fields = [starts - words.bounds[words.owners(starts)], ends - starts, min_periods]
    runs_per_text = pa.ListArray.from_arrays(
        np.searchsorted(starts, words.bounds),
        pa.StructArray.from_arrays(fields, RUN_FIELDS),
    )
    collapsed = words.joined(
        ~range_coverage_mask(starts + min_periods, ends, len(words.ids))
    )
    return pa.StructArray.from_arrays([runs_per_text, collapsed], ["runs", "collapsed"])


def _find_close_maximal_pairs(
    word_ids: np.ndarray, settings: RunSettings
) -> list[tuple[int, int, int]]:
    """Return both start positions and the length of each maximal pair that forms a run."""
    # The sentinel follows the last text and, through index -1, also precedes the first.
    padded = np.append(word_ids, -1)
    starts, is_subtree_start = _find_left_diverse_subtrees(padded, settings.min_shared)
    words, pairs = memoryview(padded), []
    starts, depths = memoryview(starts), memoryview(
        _compute_lcp_array(words, starts, is_subtree_start)
    )
    # A subtree is keyed by the index of its last suffix and stays on the stack until its right
    # sibling is ready. Leaves are stored as plain integers because a long run pushes all its suffixes.
    stack, inner_nodes = array("i"), {}

    def pop_subtree(index: int) -> tuple[int, StartsByLeftWord]:
        return inner_nodes.pop(index, None) or (
            1,
            {words[starts[index] - 1]: [starts[index]]},
        )

    for index, depth in enumerate(depths):
        while stack and (n_shared := depths[stack[-1]]) >= depth:
            (size, larger), (other_size, smaller) = pop_subtree(index), pop_subtree(
                stack.pop()
            )
            if other_size > size:
                larger, smaller = smaller, larger
            if len(larger) > 1 or larger.keys() != smaller.keys():
                pairs.extend(
                    _find_neighbour_pairs(smaller, larger, n_shared, words, settings)
                )
            _merge_start_lists(smaller, larger)
            inner_nodes[index] = size + other_size, larger
        if depth:
            stack.append(index)
        else:
            inner_nodes.clear()
    return pairs


def _find_left_diverse_subtrees(
    words: np.ndarray, min_shared: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted suffixes of deep, left-diverse subtrees and a mask of subtree starts.

    A subtree is left-diverse if its suffixes have more than one distinct preceding word. Only these
    subtrees can contain a run, and they are very rare in prose.
    """
    suffixes = SuffixOrder(words[:-1]).deepened(min_shared // 2 + 1)
    tied_indices = suffixes.tied
    is_subtree_start = run_start_mask(suffixes.ranks[suffixes.order[tied_indices]])
    subtree_ids = np.cumsum(is_subtree_start, dtype=np.int32)
    left_word_changed = (
        run_start_mask(words[suffixes.order[tied_indices] - 1]) & ~is_subtree_start
    )
    is_diverse = np.isin(subtree_ids, subtree_ids[left_word_changed], kind="table")
    if is_diverse.any():
        suffixes.deepened()
    return suffixes.order[tied_indices[is_diverse]], is_subtree_start[is_diverse]


def _compute_lcp_array(
    words: Sequence[int], starts: np.ndarray, is_subtree_start: np.ndarray
) -> np.ndarray:
    """Compute each suffix's LCP length, in words, with the next in its subtree (Kasai et al., 2001).

    In text order the length decreases by at most one per word, so no word is matched twice.
    """
    lcp = np.zeros(len(starts), dtype=np.int32)
    indices = np.flatnonzero(~is_subtree_start[1:])
    indices = indices[np.argsort(starts[indices])]
    lcp_view, end = memoryview(lcp), 0
    for index, start, next_start in zip(
        *map(memoryview, (indices, starts[indices], starts[indices + 1]))
    ):
        end = max(end, start)
        while words[end] == words[end + next_start - start]:
            end += 1
        lcp_view[index] = end - start
    return lcp


def _find_neighbour_pairs(
    smaller: StartsByLeftWord,
    larger: StartsByLeftWord,
    n_shared: int,
    words: Sequence[int],
    settings: RunSettings,
) -> Iterator[tuple[int, int, int]]:
    """Pair each suffix in ``smaller`` with its two neighbours in ``larger`` per other left word."""
    periods = settings.periods(n_shared)
    for left_word, starts in smaller.items():
        for start in starts:
            candidate_words: Iterable[int] = larger
            if len(larger) > 2 * periods.stop:
                # A matching suffix and its preceding word must lie within one period.
                window = words[max(start - periods.stop, 0) : start + periods.stop]
                candidate_words = {words[-1], *window} & larger.keys()
            for other_starts in (
                larger[word] for word in candidate_words if word != left_word
            ):
                index = bisect(other_starts, start)
                for other_start in other_starts[max(index - 1, 0) : index + 1]:
                    if abs(other_start - start) in periods:
                        yield min(start, other_start), max(start, other_start), n_shared


def _merge_start_lists(source: StartsByLeftWord, target: StartsByLeftWord) -> None:
    for left_word, starts in source.items():
        if (target_starts := target.setdefault(left_word, starts)) is not starts:
            for start in starts:
                insort(target_starts, start)
