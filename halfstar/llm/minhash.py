"""b-bit MinHash (Li and König, WWW 2010) for sketching texts and comparing them in small batches.

LSH band keys use the full minimum hashes. The signature stores only their lowest bits, so unrelated
values can collide, and the similarity estimate corrects for that.

Filtering on an estimate has to admit pairs just below the threshold. Most of those are then safely
pruned by a parity bitmap (Sandes, Teodoro and Melo, 2020): each bit that differs between two
bitmaps implies a shingle present in only one of the sets.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import count
from typing import NamedTuple

import numpy as np
import xxhash

from halfstar.llm.arrays import mix64, run_start_mask

# Number of shingles hashed under all permutations at once, sized to fit in the CPU cache.
SHINGLES_PER_BATCH = 1_024
# A pair is pruned only if its estimate is this many standard errors below the threshold.
ERROR_MARGIN = 5

# Takes the left and right indices of candidate pairs and returns a mask of the pairs that match.
Matcher = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Sketch(NamedTuple):
    """A shingle set's size, 128-bit digest, signature, LSH band keys and parity bitmap."""

    n_shingles: int
    digest: bytes | None = None
    signature: bytes | None = None
    bands: np.ndarray | None = None
    parities: bytes | None = None


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate detection with a configurable similarity threshold and sketch size.

    Texts are near duplicates if the Jaccard similarity of their sets of word shingles is at least
    ``percent``. With the default bands, the false negative rate at exactly 80% is three per million.
    """

    shingle_words: int = 5
    percent: int = 80
    n_bands: int = 32
    band_rows: int = 5
    bits: int = 2
    seed: int = 1

    def sketch(self, text: str) -> Sketch:
        """Compute the sketch of the text's shingle set."""
        shingles = self.shingle_hashes(text)
        if not len(shingles):
            return Sketch(0)
        minima = mix64(self._minima(shingles.astype(np.uint32)) + self._salts)
        # One bit plane per signature bit, each padded to whole 64-bit words.
        planes = np.zeros((self.bits, 64 * math.ceil(len(minima) / 64)), dtype=np.uint8)
        planes[:, : len(minima)] = (
            minima >> np.arange(self.bits, dtype=np.uint64)[:, None] & 1
        )
        bands = minima.reshape(self.n_bands, self.band_rows).sum(axis=1).view(np.int64)
        digest = xxhash.xxh3_128_digest(shingles.tobytes())
        # Use 2-4 bits per shingle. A power-of-two width lets a bitmap XOR-fold onto a narrower one.
        width = max(2 << len(shingles).bit_length(), 64)
        parities = np.bincount(shingles.view(np.int64) & width - 1, minlength=width) & 1
        signature, parities = (
            np.packbits(bits).tobytes() for bits in (planes, parities)
        )
        return Sketch(len(shingles), digest, signature, bands, parities)

    def unpack(self, signatures: Sequence[bytes]) -> np.ndarray:
        """Unpack signatures into an array indexed by document, bit plane and word."""
        words = np.frombuffer(b"".join(signatures), dtype=np.uint64)
        return words.reshape(len(signatures), self.bits, -1)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of each pair of unpacked signatures from bit counts."""
        mismatches = np.bitwise_count(np.bitwise_or.reduce(right ^ left, axis=1)).sum(
            axis=1
        )
        return (1 - mismatches / len(self._salts) - self._chance) / (1 - self._chance)

    def plausible(self, signatures: Sequence[bytes]) -> Matcher:
        """Return a matcher for pairs whose estimate reaches the threshold minus the error margin."""
        match_prob = self._chance + (1 - self._chance) * self.percent / 100
        std_error = math.sqrt(match_prob * (1 - match_prob) / len(self._salts)) / (
            1 - self._chance
        )
        cutoff = self.percent / 100 - ERROR_MARGIN * std_error
        unpacked = self.unpack(signatures)
        return (
            lambda left, right: self.estimate(unpacked[left], unpacked[right]) >= cutoff
        )

    def possible(self, sizes: np.ndarray, parities: Sequence[bytes]) -> Matcher:
        """Return a matcher that rejects pairs ruled out by their set sizes or parity bitmaps."""

        def hamming_distance(i: int, j: int) -> int:
            left_bitmap = parities[i]
            right_bitmap = parities[j]
            bits = int.from_bytes(left_bitmap, "little") ^ int.from_bytes(
                right_bitmap, "little"
            )
            width = 8 * min(len(left_bitmap), len(right_bitmap))
            while high_bits := bits >> width:
                bits ^= high_bits << width ^ high_bits
            return bits.bit_count()

        def match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            max_diff = (
                (100 - self.percent)
                * (sizes[left] + sizes[right])
                // (100 + self.percent)
            )
            mask = np.abs(sizes[left] - sizes[right]) <= max_diff
            lower_bounds = map(
                hamming_distance, left[mask].tolist(), right[mask].tolist()
            )
            mask[mask] = np.fromiter(lower_bounds, np.int64) <= max_diff[mask]
            return mask

        return match

    def confirmed(self, texts: Sequence[str]) -> Matcher:
        """Return a matcher that checks exact Jaccard similarity on the unhashed shingle sets."""
        shingle_ids: dict[tuple, int] = {}
        counter = count()

        @cache
        def encode_shingles(text: str) -> np.ndarray:
            return np.fromiter(
                map(shingle_ids.setdefault, self.shingles(text), counter), np.int32
            )

        def is_near_duplicate(i: int, j: int) -> bool:
            left_ids = encode_shingles(texts[i])
            right_ids = encode_shingles(texts[j])
            overlap = len(np.intersect1d(left_ids, right_ids, assume_unique=True))
            return 100 * overlap >= self.percent * (
                len(left_ids) + len(right_ids) - overlap
            )

        return lambda left, right: np.fromiter(
            map(is_near_duplicate, left, right), bool
        )

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        """Return the distinct word n-grams. A text with fewer than n words is a single shingle."""
        words = _words(text)
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def shingle_hashes(self, text: str) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of :meth:`shingles`."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, _words(text)), dtype=np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = mix64(hashes) + word_hashes[offset : offset + len(hashes)]
        hashes.sort()
        return hashes[run_start_mask(hashes)]

    @property
    def _chance(self) -> float:
        return 0.5**self.bits

    @cached_property
    def _salts(self) -> np.ndarray:
        """One random 64-bit salt per permutation, whose halves are its multiplier and offset."""
        permutation_ids = np.arange(
            1, self.n_bands * self.band_rows + 1, dtype=np.uint64
        )
        return mix64(mix64(permutation_ids) + np.uint64(self.seed))

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        return (self._salts >> 32 | 1).astype(np.uint32), self._salts.astype(np.uint32)

    def _minima(self, shingles: np.ndarray) -> np.ndarray:
        multipliers, offsets = self._permutations
        minima = np.full(len(multipliers), np.iinfo(np.uint32).max, dtype=np.uint32)
        for start in range(0, len(shingles), SHINGLES_PER_BATCH):
            permuted = (
                multipliers[:, None] * shingles[start : start + SHINGLES_PER_BATCH]
            )
            permuted += offsets[:, None]
            np.minimum(minima, permuted.min(axis=1), out=minima)
        return minima


def merge_matching_labels(
    labels: np.ndarray, *matchers: Matcher, tiles: np.ndarray | None = None
) -> np.ndarray:
    """Link pairs in a tile that pass all matchers, and give each component its minimum label.

    ``tiles`` holds each document's tile ID in ascending order. All tiles are processed together by
    comparing documents at offset 1, then 2, and so on. Pairs that share a label are skipped, so a
    cluster of near duplicates costs about one comparison per document. Each matcher receives only
    the pairs accepted by the previous one.
    """
    tiles = np.zeros_like(labels) if tiles is None else tiles
    unique_labels, label_idx = np.unique(labels, return_inverse=True)
    component_keys, roots = np.unique(
        tiles * len(unique_labels) + label_idx, return_inverse=True
    )
    left, offset = np.arange(len(labels)), 1
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    while len(left := left[left + offset < tile_ends[left]]):
        matched = left[roots[left] != roots[left + offset]]
        for matcher in matchers:
            if len(matched):
                matched = matched[matcher(matched, matched + offset)]
        while len(matched := matched[roots[matched] != roots[matched + offset]]):
            lower, higher = np.sort([roots[matched], roots[matched + offset]], axis=0)
            parents = np.arange(len(component_keys))
            np.minimum.at(parents, higher, lower)
            while (parents != parents[parents]).any():
                parents = parents[parents]
            roots = parents[roots]
        offset += 1
    return unique_labels[component_keys[roots] % len(unique_labels)]


def _words(text: str) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.encode().lower().split()
