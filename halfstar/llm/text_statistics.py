"""Word, line and repetition statistics used by the quality filters.

Words are delimited by ASCII whitespace, and blank lines are not counted. Words, lines and word
n-grams are compared as integer ids, so memory usage is roughly ten times the text size.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.arrays import range_coverage_mask, run_start_mask
from halfstar.llm.suffixes import SuffixOrder
from halfstar.llm.words import TokenizedTexts

# Characters that are frequent in markup and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"
# Minimum length, in words, of a repeated passage. Must be a power of two.
REPEAT_WINDOW = 8
# Words up to this many bytes serve as a language-agnostic proxy for function words.
SHORT_WORD_BYTES = 3
# Additive smoothing: ratios are computed as if each text had this much extra plain prose.
# Otherwise a single full stop in a very short text would inflate the punctuation ratio.
PADDING_WORDS, PADDING_CHARS = 5, 25


class TextCounts(NamedTuple):
    """Exact counts over a whole text."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_lines: int
    n_dup_lines: int
    n_repeat_words: int


class TextProfile(NamedTuple):
    """Topic-independent length and ratio features of a text, defined even for empty text."""

    n_words: float
    chars_per_word: float
    words_per_line: float
    symbol_share: float
    punctuation_share: float
    capital_share: float
    digit_share: float
    short_word_share: float
    distinct_word_share: float
    top_word_share: float
    stutter_share: float
    repeat_share: float
    dup_line_share: float


def count_texts(texts: pa.Array) -> Iterator[TextCounts]:
    """Compute the :class:`TextCounts` of each text."""
    return map(
        TextCounts,
        *(column.tolist() for column in _counts(texts, TokenizedTexts.of(texts)))
    )


def profile_texts(texts: pa.Array) -> Iterator[TextProfile]:
    """Compute the :class:`TextProfile` of each text."""
    words = TokenizedTexts.of(texts)
    counts = _counts(texts, words)
    n_distinct, top_word_counts = _compute_word_frequency_stats(words)
    is_short = pc.binary_length(words.vocabulary).to_numpy() <= SHORT_WORD_BYTES
    n_words = counts.n_words + PADDING_WORDS
    n_chars = counts.word_chars + PADDING_CHARS
    n_lines = np.maximum(counts.n_lines, 1)
    profiles = TextProfile(
        n_words=counts.n_words.astype(float),
        chars_per_word=n_chars / n_words,
        words_per_line=counts.n_words / n_lines,
        symbol_share=counts.n_symbols / n_chars,
        punctuation_share=_count_characters(texts, string.punctuation.encode())
        / n_chars,
        capital_share=_count_characters(texts, string.ascii_uppercase.encode())
        / n_chars,
        digit_share=_count_characters(texts, string.digits.encode()) / n_chars,
        short_word_share=_sum_per_text(words, is_short[words.ids]) / n_words,
        distinct_word_share=(n_distinct + PADDING_WORDS) / n_words,
        top_word_share=top_word_counts / n_words,
        stutter_share=_sum_per_text(words, ~run_start_mask(words.private_ids()))
        / n_words,
        repeat_share=counts.n_repeat_words / n_words,
        dup_line_share=counts.n_dup_lines / n_lines,
    )
    return map(TextProfile, *(column.tolist() for column in profiles))


def _counts(texts: pa.Array, words: TokenizedTexts) -> TextCounts:
    """Compute counts for all texts in columnar form, with one array per field."""
    n_lines, n_distinct_lines = _count_lines(texts)
    n_spaces = _count_characters(texts, string.whitespace.encode())
    return TextCounts(
        n_words=words.sizes,
        word_chars=pc.utf8_length(texts).to_numpy() - n_spaces,
        n_symbols=_count_characters(texts, SYMBOLS),
        n_lines=n_lines,
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=_count_repeated_words(words),
    )


def _count_characters(texts: pa.Array, characters: bytes) -> np.ndarray:
    encoded = texts.cast(pa.binary()).to_pylist()
    return np.array(
        [len(data) - len(data.translate(None, characters)) for data in encoded], int
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines per text."""
    lines = TokenizedTexts.numbered(pc.split_pattern(texts, "\n"))
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.vocabulary)).to_numpy() > 0
    )
    n_lines = _sum_per_text(lines, has_word[lines.ids])
    non_blank_lines = TokenizedTexts(
        lines.ids[has_word[lines.ids]], np.append(0, n_lines.cumsum()), lines.vocabulary
    )
    return n_lines, _compute_word_frequency_stats(non_blank_lines)[0]


def _compute_word_frequency_stats(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word count and the count of its most frequent word."""
    ids = words.private_ids()
    ids.sort()
    run_starts = np.flatnonzero(run_start_mask(ids))
    max_counts = np.zeros_like(words.sizes)
    np.maximum.at(
        max_counts, words.owners(run_starts), np.diff(run_starts, append=len(ids))
    )
    return np.diff(np.searchsorted(run_starts, words.bounds)), max_counts


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text covered by a repeated n-gram, including its first occurrence."""
    suffixes = SuffixOrder(words.private_ids()).deepened(REPEAT_WINDOW)
    starts = suffixes.order[suffixes.tied]
    return _sum_per_text(
        words, range_coverage_mask(starts, starts + REPEAT_WINDOW, len(words.ids))
    )


def _sum_per_text(words: TokenizedTexts, flags: np.ndarray) -> np.ndarray:
    return np.diff(
        np.cumulative_sum(flags, dtype=np.int32, include_initial=True)[words.bounds]
    )
