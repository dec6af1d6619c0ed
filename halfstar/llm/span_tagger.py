"""Train a character-level span tagger and apply it to texts of any length.

Each text is split into overlapping windows that are decoded independently. Their spans are then
reconciled across the whole text: fragments split at a window boundary are merged, and remaining
conflicts are resolved by keeping the non-overlapping set of spans with the highest total score.
"""

from __future__ import annotations

import re
import string
import sys
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache, partial
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.columns import text_or_empty
from halfstar.llm.lstm_crf import OUTSIDE_TAG, LstmCrf
from halfstar.llm.tasks import make_batch_udf
from halfstar.sources.outputs import load_document, save_document

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
WINDOW, OVERLAP = 192, 32
STRIDE = WINDOW - OVERLAP
# Decoding batch size, chosen so that the arrays for one step fit in the CPU cache.
WINDOWS_PER_BATCH = 1_024
# Minimum log-odds to keep a span, since a corpus has billions of potential false positives.
MIN_SCORE = 4.0
# The network's input vocabulary. In order: padding, any digit, any uppercase letter, any other
# letter, any other symbol, any whitespace, newline, the letters of "at" and "dot", punctuation.
ALPHABET = "\x000Xx§ \natdo" + string.punctuation


class Span(NamedTuple):
    """A half-open range of code points. ``window`` is the window that predicted its end."""

    kind: str
    start: int
    end: int
    score: float = 0.0
    window: int = 0


@dataclass(frozen=True)
class TaggerSettings:
    """Network and training hyperparameters. Training samples at most ``max_windows`` windows."""

    max_windows: int = 16_000
    embedding_width: int = 7
    n_cells: int = 12
    n_steps: int = 560
    batch_windows: int = 24
    rate: float = 0.07
    seed: int = 1


DEFAULT_SETTINGS = TaggerSettings()


@dataclass(frozen=True, eq=False)
class SpanTagger:
    """A trained network and the span kinds it predicts, about 10 KB in size.

    The network detects numbers more reliably than it counts their digits, so ``kinds_by_shape``
    overrides the predicted kind based on a span's shape: its text with each digit replaced by "#".
    """

    kinds: tuple[str, ...]
    network: LstmCrf
    kinds_by_shape: dict[str, str] = field(default_factory=dict)

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's spans, sorted by start. Texts are tagged independently and in full."""
        windows = [_split_into_windows(_encode_chars(text)) for text in texts]
        bounds = np.cumsum([0, *map(len, windows)])
        char_ids = np.concatenate([np.zeros((0, WINDOW), dtype=np.uint8), *windows])
        spans_by_text: dict[int, list[Span]] = defaultdict(list)
        for window, span in self._window_spans(char_ids):
            text_idx = bisect_right(bounds, window) - 1
            offset = int(window - bounds[text_idx]) * STRIDE
            is_first = not offset
            is_last = window + 1 == bounds[text_idx + 1]
            # Skip spans entirely in an overlap's outer half; the adjacent window has more context.
            is_central = is_first or span.end > OVERLAP // 2
            is_central &= is_last or span.start < WINDOW - OVERLAP // 2
            start = offset + span.start
            end = min(offset + span.end, len(texts[text_idx]))
            if is_central and start < end:
                spans_by_text[text_idx].append(
                    span._replace(start=start, end=end, window=window)
                )
        return [
            [
                self._named_by_shape(span, text)
                for span in reconcile_spans(spans_by_text.get(text_idx, ()))
            ]
            for text_idx, text in enumerate(texts)
        ]

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the kinds, shape overrides and network weights."""
        weights = [values.tolist() for values in self.network.weights]
        content = {
            "kinds": self.kinds,
            "weights": weights,
            "kinds_by_shape": self.kinds_by_shape,
        }
        save_document(spark, content, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SpanTagger:
        """Load a saved tagger."""
        stored = load_document(spark, model_dir)
        weights = (np.array(values, dtype=np.float32) for values in stored["weights"])
        return cls(
            tuple(stored["kinds"]), LstmCrf(*weights), stored.get("kinds_by_shape", {})
        )

    def _named_by_shape(self, span: Span, text: str) -> Span:
        shape = re.sub(r"\d", "#", text[span.start : span.end])
        return span._replace(kind=self.kinds_by_shape.get(shape, span.kind))

    def _window_spans(self, char_ids: np.ndarray) -> Iterator[tuple[int, Span]]:
        for batch_start in range(0, len(char_ids), WINDOWS_PER_BATCH):
            windows, paths, scores = self.network.decode(
                char_ids[batch_start:][:WINDOWS_PER_BATCH].T
            )
            columns, edges = np.nonzero(
                np.diff(paths.T != OUTSIDE_TAG, prepend=False, append=False)
            )
            for column, (start, end) in zip(
                columns[::2], edges.reshape(-1, 2).tolist()
            ):
                kind = self.kinds[(paths[start, column] - 1) % len(self.kinds)]
                score = scores[end - 1, column] - (
                    scores[start - 1, column] if start else 0
                )
                yield batch_start + int(windows[column]), Span(
                    kind, start, end, float(score)
                )


def fit_tagger(
    labelled_docs: DataFrame,
    kinds: Sequence[str],
    settings: TaggerSettings = DEFAULT_SETTINGS,
) -> SpanTagger:
    """Train a tagger on ``text`` and its labelled ``spans`` (``kind``, ``start``, ``end``).

    Windows are generated in Spark and sampled by lowest hash, so training does not depend on row
    order. Null spans and unlisted kinds get the outside tag. If there is no training text, the
    tagger predicts no spans.
    """
    encode_batch = partial(map, partial(_encode_tagged_windows, tuple(kinds)))
    encode_udf = make_batch_udf(
        labelled_docs.sparkSession, encode_batch, "array<binary>"
    )
    windows = F.explode(
        encode_udf(F.struct(text_or_empty().alias("text"), "spans"))
    ).alias("window")
    sample = (
        labelled_docs.select(windows)
        .orderBy(F.xxhash64("window"))
        .limit(settings.max_windows)
    )
    encoded = np.frombuffer(
        b"".join(row.window for row in sample.collect()), dtype=np.uint8
    )
    char_ids, tags = encoded.reshape(-1, 2, WINDOW).transpose(1, 2, 0)

    rng = np.random.default_rng(settings.seed)
    sizes = len(ALPHABET), len(kinds), settings.embedding_width, settings.n_cells
    network = LstmCrf.untrained(*sizes, rng)
    if len(encoded):
        batches = rng.integers(
            char_ids.shape[1], size=(settings.n_steps, settings.batch_windows)
        )
        network.fit(char_ids, tags, batches, settings.rate)
    return SpanTagger(tuple(kinds), network)


def reconcile_spans(candidates: Iterable[Span]) -> list[Span]:
    """Merge overlapping spans of the same kind and keep the highest-scoring non-overlapping set.

    A merged span takes its start from the earlier window and its end from the later one, since
    each has more context on that side.
    """
    merged: list[Span] = []
    for span in sorted(candidates):
        last = merged[-1] if merged else None
        if last and last.kind == span.kind and span.start < last.end:
            earlier, later = sorted((last, span), key=attrgetter("window"))
            merged[-1] = later._replace(
                start=earlier.start, score=last.score + span.score
            )
        else:
            merged.append(span)

    # Weighted interval scheduling: best_scores[i] is the highest total using the first i spans.
    spans = sorted(
        (span for span in merged if span.score >= MIN_SCORE), key=attrgetter("end")
    )
    best_scores = [0.0]
    n_before = [
        bisect_right(spans, span.start, key=attrgetter("end")) for span in spans
    ]
    for span, n_compatible in zip(spans, n_before):
        best_scores.append(max(best_scores[-1], best_scores[n_compatible] + span.score))
    selected, n_remaining = [], len(spans)
    while n_remaining:
        n_remaining -= 1
        if best_scores[n_remaining + 1] > best_scores[n_remaining]:
            selected.append(spans[n_remaining])
            n_remaining = n_before[n_remaining]
    return selected[::-1]


def _encode_tagged_windows(kinds: tuple[str, ...], row: dict) -> list[bytes]:
    """Encode each window as its character ids followed by their BIO tags."""
    char_ids = _encode_chars(row["text"])
    tags = np.zeros_like(char_ids)
    for span in row["spans"] or ():
        if span and span["kind"] in kinds and None not in (span["start"], span["end"]):
            span_tags = tags[span["start"] : span["end"]]
            begin_tag = kinds.index(span["kind"]) + 1
            span_tags[:1], span_tags[1:] = begin_tag, begin_tag + len(kinds)
    return list(
        map(
            bytes, np.hstack([_split_into_windows(char_ids), _split_into_windows(tags)])
        )
    )


def _split_into_windows(values: np.ndarray) -> np.ndarray:
    """Split ``values`` into the fewest overlapping windows that cover it, padding with zeros."""
    n_windows = max(-((OVERLAP - len(values)) // STRIDE), bool(len(values)))
    padded = np.zeros(n_windows * STRIDE + WINDOW, dtype=np.uint8)
    padded[: len(values)] = values
    return sliding_window_view(padded, WINDOW)[: n_windows * STRIDE : STRIDE]


def _encode_chars(text: str) -> np.ndarray:
    return _build_char_table()[np.frombuffer(text.encode("utf-32-le"), dtype="<u4")]


@cache
def _build_char_table() -> np.ndarray:
    def classify_char(char: str) -> str:
        if char.isalpha():
            return "X" if char.isupper() else "x"
        return "0" if char.isdecimal() else " " if char.isspace() else "§"

    char_to_id = {char: idx for idx, char in enumerate(ALPHABET) if idx}
    chars = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (char_to_id.get(char) or char_to_id[classify_char(char)] for char in chars),
        np.uint8,
    )
