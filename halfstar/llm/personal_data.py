"""Detect and redact PII: email and IP addresses, card and phone numbers, and national ids.

A character-level tagger scans every text in full. It detects cases that patterns cannot reliably
identify, such as an obfuscated address, a local phone number or a card number with a wrong digit.
All exact pattern matches are also reported, so the tagger can only add detections.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.columns import text_or_empty, unique_column_name, with_struct_fields
from halfstar.llm.personal_examples import (
    PII_KINDS,
    KIND_BY_TEMPLATE,
    N_PASSAGES,
    build_labelled_passages,
)
from halfstar.llm.personal_patterns import find_pattern_spans
from halfstar.llm.span_tagger import (
    DEFAULT_SETTINGS,
    SpanTagger,
    TaggerSettings,
    fit_tagger,
)
from halfstar.llm.spans import mask_spans
from halfstar.llm.tasks import make_batch_udf
from halfstar.sources.scratch import short_lived_scratch

MASK = "[PRIVATE]"
PII_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, certain: boolean>>"


def fit_personal_tagger(
    docs: DataFrame,
    settings: TaggerSettings = DEFAULT_SETTINGS,
    n_passages: int = N_PASSAGES,
) -> SpanTagger:
    """Train a PII tagger on passages from at most ``n_passages`` documents.

    Labels come from pattern matches and injected synthetic values. To train on human-labelled
    spans, call :func:`fit_tagger` instead.
    """
    with short_lived_scratch(docs.sparkSession):
        tagger = fit_tagger(
            build_labelled_passages(docs, n_passages), PII_KINDS, settings
        )
    return replace(tagger, kinds_by_shape=KIND_BY_TEMPLATE)


def find_personal_data(
    docs: DataFrame, tagger: SpanTagger, output_col: str = "personal"
) -> DataFrame:
    """Add each text's PII spans (``kind``, ``start``, ``end``), sorted by start, without a shuffle.

    A span is ``certain`` if it matched a pattern. Among spans with the same start, these come
    first, in pattern order. Tagger spans are included unless contained in a pattern span.

    Null and empty texts have no spans, and texts are never truncated. Rows, including duplicates,
    are processed independently, and empty input produces no rows. An existing ``output_col`` column
    is replaced.
    """
    detect_udf = make_batch_udf(
        docs.sparkSession, partial(_detect_pii_spans, tagger), PII_SPANS_TYPE
    )
    return with_struct_fields(
        docs, F.struct(detect_udf(text_or_empty()).alias(output_col))
    )


def redact_personal_data(
    docs: DataFrame, tagger: SpanTagger, mask: str = MASK
) -> DataFrame:
    """Replace PII in ``text`` with ``mask``, preserving all rows, columns and null texts."""
    spans_col = unique_column_name(docs, "personal")
    masked = mask_spans(F.make_valid_utf8("text"), F.col(spans_col), mask)
    return (
        find_personal_data(docs, tagger, spans_col)
        .withColumn("text", masked)
        .drop(spans_col)
    )


def _detect_pii_spans(tagger: SpanTagger, texts: list[str]) -> Iterator[list[tuple]]:
    for text, predicted in zip(texts, tagger.tag(texts)):
        spans = [(span, True) for span in find_pattern_spans(text)] + [
            (span, False) for span in predicted
        ]
        detections, max_pattern_end = [], 0
        for span, is_pattern_match in sorted(spans, key=lambda pair: pair[0].start):
            if is_pattern_match or span.end > max_pattern_end:
                detections.append((span.kind, span.start, span.end, is_pattern_match))
            if is_pattern_match:
                max_pattern_end = max(max_pattern_end, span.end)
        yield detections
