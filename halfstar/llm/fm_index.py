"""A bidirectional FM-index over the word IDs of one shard (Lam et al., 2009).

The index stores only the Burrows-Wheeler transforms (BWTs) of the shard and its reverse, not the
text. A phrase maps to one interval in each BWT, whose width is its occurrence count. The forward
interval lists the words preceding the occurrences, and the backward interval those following them.
Prepending a word to the phrase narrows both intervals.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from halfstar.llm.arrays import concat_ranges, run_start_mask, stable_argsort
from halfstar.llm.suffixes import SuffixOrder

# Sentinel that terminates each text segment. It never occurs in a phrase; word IDs start at 1.
BOUNDARY = 0


class PhraseIntervals(NamedTuple):
    """BWT intervals of equal-length phrases, each a ``word`` prepended to a ``parent`` phrase."""

    word: np.ndarray
    parent: np.ndarray
    count: np.ndarray
    forward: np.ndarray
    backward: np.ndarray

    def only(self, selection: np.ndarray) -> PhraseIntervals:
        """Return the phrases selected by a boolean mask or index array."""
        return PhraseIntervals(*(values[selection] for values in self))


@dataclass(frozen=True, eq=False)
class FmIndex:
    """Forward and backward BWTs. ``backward`` is needed for right context, but not for counting."""

    forward: np.ndarray
    backward: np.ndarray | None = None

    @classmethod
    def build(cls, symbols: np.ndarray, depth: int) -> FmIndex:
        """Index boundary-terminated ``symbols`` for extending phrases of up to ``depth`` words."""
        reverse = np.append(symbols[-2::-1], symbols[-1:])
        suffix_orders = [
            (text, SuffixOrder(text).deepened(depth).order)
            for text in (symbols, reverse)
        ]
        return cls(*(text[order - 1] for text, order in suffix_orders))

    def single_words(self) -> PhraseIntervals:
        """Return the intervals of all single-word phrases."""
        words = np.flatnonzero(self._counts)[1:]
        starts = (np.cumsum(self._counts) - self._counts)[words]
        return PhraseIntervals(
            words, np.zeros_like(words), self._counts[words], starts, starts
        )

    def extend_left(self, phrases: PhraseIntervals) -> PhraseIntervals:
        """Return all one-word left extensions of ``phrases`` that occur in the shard."""
        # Sorting by parent and LF-mapped row groups rows by their preceding word, in word ID order.
        sort_keys = np.repeat(np.arange(len(phrases.count)) << 32, phrases.count)
        sort_keys |= self._steps_back[concat_ranges(phrases.forward, phrases.count)]
        sort_keys.sort()
        parents = sort_keys >> 32
        rows = sort_keys.astype(np.int32)
        words = self._first_words[rows]
        run_starts = np.flatnonzero(run_start_mask(parents) | run_start_mask(words))
        parents = parents[run_starts]
        # In the backward BWT, the extensions partition their parent's interval in the same order.
        backward = (phrases.backward - np.cumsum(phrases.count) + phrases.count)[
            parents
        ] + run_starts
        counts = np.diff(run_starts, append=len(rows))
        extensions = PhraseIntervals(
            words[run_starts], parents, counts, rows[run_starts], backward
        )
        return extensions.only(extensions.word != BOUNDARY)

    def sole_neighbours(
        self, phrases: PhraseIntervals
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's preceding and following word, or ``BOUNDARY`` where not unique."""

        def get_unique_neighbours(bwt: np.ndarray, starts: np.ndarray) -> np.ndarray:
            run_ids = np.cumsum(run_start_mask(bwt), dtype=np.int32)
            is_single_run = run_ids[starts] == run_ids[starts + phrases.count - 1]
            return np.where(is_single_run, bwt[starts], BOUNDARY)

        return get_unique_neighbours(
            self.forward, phrases.forward
        ), get_unique_neighbours(self.backward, phrases.backward)

    @cached_property
    def _counts(self) -> np.ndarray:
        return np.bincount(self.forward)

    @cached_property
    def _first_words(self) -> np.ndarray:
        return np.repeat(np.arange(len(self._counts), dtype=np.int32), self._counts)

    @cached_property
    def _steps_back(self) -> np.ndarray:
        """The LF mapping from each suffix's row to the row of the suffix one word earlier."""
        lf_mapping = np.empty(len(self.forward), dtype=np.int32)
        lf_mapping[stable_argsort(self.forward)] = np.arange(
            len(lf_mapping), dtype=np.int32
        )
        return lf_mapping
