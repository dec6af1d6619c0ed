"""A size-capped Bloom filter over a table of 64-bit hashes, used to filter rows before a shuffle.

It has no false negatives and a false positive rate of about 1%. That rate rises once the table
outgrows the size cap, which increases shuffle volume but does not affect results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
MAX_FILTER_BYTES = 32 * 1024 * 1024
# A key's upper 32 bits select a word; the 6-bit fields at these offsets select three bits in it.
BIT_FIELDS = (0, 6, 12)


@dataclass(frozen=True, eq=False)
class KeyBloomFilter:
    """A Bloom filter stored as an array of 64-bit words."""

    words: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> KeyBloomFilter:
        """Build a filter from the ``key`` column in Spark, collecting only the aggregated bits."""
        n_words = max(min(keys.count() * BITS_PER_KEY // 64 + 1, max_bytes // 8), 1)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in BIT_FIELDS
        )
        nonzero_words = (
            keys.groupBy(
                F.expr(f"int(shiftrightunsigned(key, 32) % {n_words}) AS word")
            )
            .agg(F.expr(f"bit_or({mask_sql}) AS bits"))
            .toArrow()
        )
        words = np.zeros(n_words, dtype=np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the unsigned keys that might be in the table."""
        words = self.words[(keys >> 32).astype(np.uint32) % len(self.words)]
        all_bits_set = np.uint64(1)
        for shift in BIT_FIELDS:
            all_bits_set = all_bits_set & words >> (keys >> shift & 63)
        return all_bits_set.astype(bool)
