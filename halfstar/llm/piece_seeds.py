"""Seed hashes used as join keys to find candidate matches within an edit distance budget.

A pattern that allows k edits is split into k + 1 pieces. Every match contains an unedited piece
that is either last or followed by a piece with at most one edit (Kärkkäinen and Na, 2007), so
one half of that next piece also matches exactly. A *seed* is therefore a piece plus either half of
the next. The last piece is 1.5 times as long, so that it forms a seed on its own. Seeds produce
far fewer false positives than pieces alone, and no false negatives.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np

from halfstar.llm.arrays import mix64
from halfstar.llm.edit_matching import to_code_points

# Longer pieces are no more selective in practice. The last piece covers the rest of the pattern.
MAX_PIECE_LENGTH = 16
# Number of text positions hashed per batch.
PLACES_PER_STEP = 262_144

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def piece_length(n_chars: int, budget: int) -> int:
    """Return the length of each piece of a pattern, except the last."""
    return min(max(2 * n_chars // (2 * budget + 3), 1), MAX_PIECE_LENGTH)


def compute_pattern_seeds(
    pattern: str, budget: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the seed hash, piece hash and start offset for each seed in the pattern."""
    length = piece_length(len(pattern), budget)
    codes = _to_padded_code_points(pattern)
    half = length // 2
    starts = np.tile(np.arange(budget + 1) * length, 2)[:-1]
    is_second_half = np.arange(len(starts)) > budget
    pieces = mix64(_hash_substrings(codes, starts, length))
    return (
        _hash_seeds(
            pieces, codes, starts + length + half * is_second_half, half, is_second_half
        ),
        pieces,
        starts,
    )


def find_text_seeds(
    text: str, lengths: Iterable[int], hash_filter: Callable[[np.ndarray], np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield seed hashes and offsets where both the piece and seed hash pass ``hash_filter``."""
    codes = _to_padded_code_points(text)
    lengths = set(lengths)
    for offset in range(0, len(text), PLACES_PER_STEP):
        hashes = np.zeros(min(PLACES_PER_STEP, len(text) - offset), dtype=np.uint64)
        for length in range(1, max(lengths) + 1):
            hashes = hashes * _HASH_BASE + codes[offset + length - 1 :][: len(hashes)]
            if length not in lengths:
                continue
            matches = np.flatnonzero(hash_filter(pieces := mix64(hashes)))
            pieces = pieces[matches]
            starts = offset + matches
            half = length // 2
            # An edit in the first half can shift the second half by one position.
            for gap, is_second_half in [
                (0, False),
                (half - 1, True),
                (half, True),
                (half + 1, True),
            ]:
                seeds = _hash_seeds(
                    pieces, codes, starts + length + gap, half, is_second_half
                )
                matches = hash_filter(seeds)
                yield seeds[matches], starts[matches]


def _hash_seeds(
    pieces: np.ndarray,
    codes: np.ndarray,
    starts: np.ndarray,
    half: int,
    is_second_half: np.ndarray | bool,
) -> np.ndarray:
    return mix64(
        pieces + _hash_substrings(codes, starts, half) * _HASH_BASE + is_second_half
    )


def _hash_substrings(codes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), dtype=np.uint64)
    for offset in range(length):
        hashes = hashes * _HASH_BASE + codes[starts + offset]
    return hashes


def _to_padded_code_points(text: str) -> np.ndarray:
    return to_code_points(text + "\n" * (2 * MAX_PIECE_LENGTH + 1))
