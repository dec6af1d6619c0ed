"""Approximate multi-pattern string matching with a maximum edit distance (budget) per pattern.

A pattern with a budget of k edits is split into k + 1 pieces. By the pigeonhole principle, every
match contains at least one piece unchanged, so exact piece hits give all candidate positions. The
same holds for runs of consecutive pieces: at least one run has fewer edits than pieces (Navarro and
Baeza-Yates, 1999). A run fits in a machine word, so a vectorised pass first filters hits by their
runs, and the few remaining candidates are verified against the full pattern. Both stages use Myers'
bit-parallel edit distance (JACM 1999).
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, reduce
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np

PIECES_PER_RUN = 3
WORD_BITS = 64
# Runs are compared by code point modulo this value. Collisions can only cause false positives.
RUN_ALPHABET = 64
# Approximate number of hits checked per batch.
HITS_PER_STEP = 16_384

BitVector = int | np.ndarray


class Match(NamedTuple):
    """The best match for a pattern, with offsets into the original text."""

    pattern: int
    distance: int
    start: int
    end: int


class _PieceRun(NamedTuple):
    pattern: int
    start: int
    length: int
    budget: int


def normalise(text: str) -> tuple[str, np.ndarray]:
    """Return the lowercased words joined by single spaces, and each character's original offset."""
    codes = _build_normalisation_table()[to_code_points(text)]
    is_word = codes != ord(" ")
    positions = np.flatnonzero(is_word | np.append(False, is_word[:-1])[: len(codes)])
    return codes[positions].tobytes().decode("utf-32-le").removesuffix(" "), positions


def myers_distances(
    match_masks: Iterable[BitVector], length: BitVector
) -> Iterator[BitVector]:
    """Yield the pattern's minimum edit distance to a substring ending at each text position.

    ``match_masks`` has one bitmask per text character, marking its positions in the pattern. Use
    Python integers for one pattern of any length, or arrays of machine words for many short ones.
    """
    high_bit = length - 1
    mask = (1 << high_bit) - 1 | 1 << high_bit
    v_pos, v_neg, distance = mask, mask ^ mask, length
    for eq in match_masks:
        diag_zero = ((eq & v_pos) + v_pos) ^ v_pos | eq | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance = distance + (h_pos >> high_bit & 1) - (h_neg >> high_bit & 1)
        h_pos = h_pos << 1
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos)) & mask
        v_neg = h_pos & diag_zero
        yield distance


class EditMatcher:
    """An index of normalised patterns, each with an edit budget of ``error_percent`` of its length."""

    def __init__(self, patterns: Sequence[str], error_percent: int):
        self._patterns = patterns
        self._budgets = [len(pattern) * error_percent // 100 for pattern in patterns]
        runs: list[_PieceRun] = []
        # Inverted index from each piece to its (run ID, end offset within the run) pairs.
        postings: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for idx, (pattern, budget) in enumerate(zip(patterns, self._budgets)):
            offsets = _even_split_offsets(len(pattern), budget + 1)
            run_bounds = _even_split_offsets(
                budget + 1, math.ceil((budget + 1) / PIECES_PER_RUN)
            )
            for first, stop in pairwise(run_bounds):
                start = offsets[first]
                length = min(offsets[stop] - offsets[first], WORD_BITS)
                for piece_start, piece_end in pairwise(offsets[first : stop + 1]):
                    postings[pattern[piece_start:piece_end]].append(
                        (len(runs), piece_end - start)
                    )
                runs.append(_PieceRun(idx, start, length, budget=stop - first - 1))

        self._runs = _PieceRun(
            *np.array(runs, dtype=np.int64).reshape(-1, len(_PieceRun._fields)).T
        )
        self._run_places = np.zeros((len(runs), RUN_ALPHABET), dtype=np.uint64)
        for bitmasks, run in zip(self._run_places, runs):
            for char, bits in _build_pattern_bitmasks(
                patterns[run.pattern][run.start :][: run.length]
            ).items():
                bitmasks[ord(char) % RUN_ALPHABET] |= np.uint64(bits)
        self._holders = np.array(
            list(chain(*postings.values())), dtype=np.int64
        ).reshape(-1, 2)
        self._n_holders = np.array(list(map(len, postings.values())), dtype=np.int64)
        self._first_holder = np.cumsum(self._n_holders) - self._n_holders
        self._pieces = ahocorasick.Automaton()
        for idx, piece in enumerate(postings):
            self._pieces.add_word(piece, idx)
        self._pieces.make_automaton()

    def search(self, texts: Sequence[str]) -> list[list[Match]]:
        """Return the best match of each pattern found in each text. Ties go to the earliest match.

        Candidates are materialised one text at a time, as a shared preamble can hit every pattern.
        """
        results: list[list[Match]] = [[] for _ in texts]
        if not self._patterns:
            return results
        normalised = [normalise(text)[0] for text in texts]
        for text_id, candidates in groupby(
            self._likely_starts(normalised), itemgetter(0)
        ):
            for pattern_id, hits in groupby(sorted(set(candidates)), itemgetter(1)):
                query = self._patterns[pattern_id], self._budgets[pattern_id]
                if best := find_best_occurrence(
                    *query, normalised[text_id], map(itemgetter(2), hits)
                ):
                    results[text_id].append(Match(pattern_id, *best))
        return [
            map_to_original_offsets(text, matches)
            for text, matches in zip(texts, results)
        ]

    def _likely_starts(
        self, normalised: Sequence[str]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text ID, pattern ID, candidate start offset) tuples in text order."""
        offsets = np.cumsum([0, *(len(text) + 1 for text in normalised)])
        for pattern_ids, starts, hit_ends in self._promising_hits(
            "\n".join(normalised) + "\n"
        ):
            text_ids = np.searchsorted(offsets, hit_ends) - 1
            starts = starts - offsets[text_ids]
            yield from zip(text_ids.tolist(), pattern_ids.tolist(), starts.tolist())

    def _promising_hits(
        self, text: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (pattern IDs, candidate starts, hit ends) for hits whose run matches."""
        codes = (to_code_points(text) % RUN_ALPHABET).astype(np.uint8)
        hits = chain.from_iterable(self._pieces.iter(text))
        batch_size = math.ceil(HITS_PER_STEP / math.sqrt(self._n_holders.max()))
        while len(pairs := np.fromiter(islice(hits, 2 * batch_size), dtype=np.int64)):
            counts = self._n_holders[pairs[1::2]]
            posting_starts = self._first_holder[pairs[1::2]]
            offsets = np.cumsum(counts) - counts
            posting_ids = np.repeat(posting_starts - offsets, counts) + np.arange(
                counts.sum()
            )
            hit_ends = np.repeat(pairs[::2] + 1, counts)
            run_ids, ends_in_run = self._holders[posting_ids].T
            starts = hit_ends - ends_in_run
            passed = self._runs_match(run_ids, starts, codes)
            run_ids, starts = run_ids[passed], starts[passed]
            yield self._runs.pattern[run_ids], starts - self._runs.start[
                run_ids
            ], hit_ends[passed]

    def _runs_match(
        self, run_ids: np.ndarray, starts: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        lengths = self._runs.length[run_ids]
        budgets = self._runs.budget[run_ids]
        row_offsets = run_ids * RUN_ALPHABET
        window_starts = starts - budgets
        match_masks = (
            self._run_places.take(
                row_offsets + codes.take(window_starts + i, mode="clip")
            )
            for i in range((lengths + 2 * budgets).max())
        )
        return (
            reduce(np.minimum, myers_distances(match_masks, lengths.astype(np.uint64)))
            <= budgets
        )


def find_best_occurrence(
    pattern: str, budget: int, text: str, starts: Iterable[int]
) -> tuple[int, int, int] | None:
    """Return (distance, start, end) of the best match near ``starts``, or None if over budget.

    ``starts`` must be sorted in ascending order.
    """
    windows: list[list[int]] = []
    for start in starts:
        if not windows or start - budget > windows[-1][1]:
            windows.append([max(start - budget, 0), 0])
        windows[-1][1] = start + len(pattern) + budget
    segments = ((text[low:high], low) for low, high in windows)
    matches = (
        _find_closest_match(pattern, *seg)
        for seg in segments
        if _passes_count_filter(pattern, budget, seg[0])
    )
    distance, end = min(matches, default=(budget + 1, 0))
    if distance > budget:
        return None
    reversed_window = text[max(end - len(pattern) - budget, 0) : end][::-1]
    _, length = _find_closest_match(pattern[::-1], reversed_window, 0)
    return distance, end - length, end


def _passes_count_filter(pattern: str, budget: int, text: str) -> bool:
    """Check that at most ``budget`` pattern chunks are missing, as an edit affects only one chunk."""
    chunk_size = math.ceil(len(pattern) / (3 * budget + 1))
    missing = (
        i
        for i in range(0, len(pattern), chunk_size)
        if pattern[i : i + chunk_size] not in text
    )
    return next(islice(missing, budget, None), None) is None


def _find_closest_match(pattern: str, text: str, offset: int) -> tuple[int, int]:
    """Return the minimum edit distance to any substring, and the first end offset reaching it."""
    bitmasks = _build_pattern_bitmasks(pattern)
    best = (len(pattern), offset)
    distances = myers_distances((bitmasks.get(char, 0) for char in text), len(pattern))
    for end, distance in enumerate(distances, offset + 1):
        if distance < best[0]:
            best = distance, end
            if not distance:
                break
    return best


def map_to_original_offsets(text: str, matches: list[Match]) -> list[Match]:
    if not matches:
        return matches
    _, offsets = normalise(text)
    return [
        match._replace(
            start=int(offsets[match.start]), end=int(offsets[match.end - 1]) + 1
        )
        for match in matches
    ]


def _build_pattern_bitmasks(pattern: str) -> dict[str, int]:
    bitmasks: dict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        bitmasks[char] |= 1 << i
    return bitmasks


def _even_split_offsets(length: int, n_parts: int) -> list[int]:
    return [length * part // n_parts for part in range(n_parts + 1)]


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")


@cache
def _build_normalisation_table() -> np.ndarray:
    """Build a lookup table that lowercases alphanumeric code points and maps others to a space."""
    chars = map(chr, range(sys.maxunicode + 1))
    return to_code_points(
        "".join(char.lower()[0] if char.isalnum() else " " for char in chars)
    )
