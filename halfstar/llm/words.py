"""Dictionary-encode the words in a batch of texts, avoiding a Python object per word.

A word is a run of characters other than ASCII whitespace.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TokenizedTexts(NamedTuple):
    """Word ``ids`` that index into ``vocabulary``, with each text's offsets in ``bounds``."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on whitespace and dictionary-encode the words. A null text has no words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        trimmed = pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        return cls.numbered(pc.ascii_split_whitespace(trimmed))

    @classmethod
    def numbered(cls, word_lists: pa.Array) -> TokenizedTexts:
        """Dictionary-encode texts that are already split into words."""
        encoded = word_lists.flatten().dictionary_encode()
        sizes = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls(
            encoded.indices.to_numpy(),
            np.append(0, np.cumsum(sizes)),
            encoded.dictionary,
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def private_ids(self) -> np.ndarray:
        """Return ids that are unique per (text, word) pair and increase with the text index."""
        id_offsets = np.arange(len(self.sizes), dtype=np.int64) * len(self.vocabulary)
        ids = np.repeat(id_offsets, self.sizes)
        ids += self.ids
        return ids

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join each text's words with single spaces, keeping only those selected by ``mask``."""
        offsets = np.append(0, np.cumsum(mask, dtype=np.int32))[self.bounds]
        word_lists = pa.ListArray.from_arrays(
            offsets, self.vocabulary.take(self.ids[mask])
        )
        return pc.binary_join(word_lists, pa.scalar(" ", self.vocabulary.type))
