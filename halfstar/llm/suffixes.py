"""Build the suffix array of an integer sequence by prefix doubling (Larsson and Sadakane, 2007)."""

from __future__ import annotations

import math

import numpy as np

from halfstar.llm.arrays import run_start_mask, stable_argsort


class SuffixOrder:
    """A suffix array: ``order`` holds suffix offsets, sorted by their first ``depth`` symbols.

    Each step doubles the depth and re-sorts only the suffixes that are still ``tied``, so natural
    text costs two or three sorts at any depth. A suffix sorts before those it is a prefix of.
    """

    def __init__(self, symbols: np.ndarray):
        self.depth = 1
        self.order = np.arange(len(symbols), dtype=np.int32)
        # Indices into ``order``. A suffix's rank is the 1-based index where its tie group starts.
        self.tied = self.order.copy()
        self.ranks = np.zeros(len(symbols) + 1, dtype=np.int32)
        self._sort_ties(symbols)

    def deepened(self, depth: float = math.inf) -> SuffixOrder:
        """Refine the order in place to the first power of two >= ``depth``, or until no ties remain."""
        while len(self.tied) and self.depth < depth:
            self._sort_ties(self._doubled_keys())
            self.depth *= 2
        return self

    def _doubled_keys(self) -> np.ndarray:
        starts = self.order[self.tied]
        keys = np.multiply(self.ranks[starts], len(self.ranks), dtype=np.int64)
        keys += self.ranks[np.minimum(starts + self.depth, len(self.order))]
        return keys

    def _sort_ties(self, keys: np.ndarray) -> None:
        sort_indices = stable_argsort(keys)
        is_group_start = run_start_mask(keys[sort_indices])
        starts = self.order[self.tied[sort_indices]]
        self.order[self.tied] = starts
        self.ranks[starts] = np.maximum.accumulate(self.tied * is_group_start) + 1
        self.tied = self.tied[~(is_group_start & np.roll(is_group_start, -1))]
