"""Find and mask text spans using only column expressions.

Offsets are zero-based, measured in code points and end-exclusive. Runtime is roughly linear in the
text length, regardless of the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appending to an array copies it, so cumulative sums are computed in chunks of this size.
CHUNK_SIZE = 256
# UTF-32 uses four bytes per code point. Prepending a BOM preserves a leading U+FEFF on decoding.
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Return each match's ``match_start`` and its capture group's ``start`` and ``end``.

    Matches are leftmost and non-overlapping. They must be non-empty, and the group must end where
    the match ends. Spark does not expose match offsets, so they are derived from the cumulative
    lengths of the matches and the gaps before them.
    """
    matches, groups = (
        F.regexp_extract_all(text, F.lit(pattern), idx) for idx in (0, group)
    )
    end_deltas = F.zip_with(
        F.split(text, pattern), matches, lambda a, b: F.length(a) + F.length(b)
    )

    def build_span(end: Column, pair: Column) -> Column:
        match_start, start = (
            end - F.length(pair[field]) for field in ("match", "group")
        )
        return F.struct(
            start.alias("start"), end.alias("end"), match_start.alias("match_start")
        )

    pairs = F.arrays_zip(matches.alias("match"), groups.alias("group"))
    return F.zip_with(cumulative_sums(F.array_compact(end_deltas)), pairs, build_span)


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each run of overlapping or adjacent spans with a single ``mask``."""
    # Sort starts and ends independently; unmasked text then lies between an end and the next start.
    ends = F.array_prepend(F.sort_array(spans["end"]), 0)
    starts = F.array_append(F.sort_array(spans["start"]), F.length(text))
    gaps = F.filter(
        F.zip_with(
            ends, starts, lambda a, b: F.struct(a.alias("at"), (b - a).alias("width"))
        ),
        lambda gap, idx: (gap.width > 0) | (idx == 0) | (idx == F.size(spans)),
    )

    def extract_gap(utf32: Column, gap: Column) -> Column:
        gap_bytes = F.substring(utf32, 4 * gap.at + 1, 4 * gap.width)
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), gap_bytes), "UTF-32")

    unmasked_parts = evaluate_once(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(gaps, lambda g: extract_gap(utf32, g)),
    )
    return F.when(F.size(spans) > 0, F.array_join(unmasked_parts, mask)).otherwise(text)


def cumulative_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array."""

    def accumulate_chunk(sums: Column, chunk: Column) -> Column:
        initial = F.array(F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)))
        chunk_sums = F.aggregate(
            chunk,
            initial,
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )
        return F.concat(sums, F.slice(chunk_sums, 2, CHUNK_SIZE))

    def accumulate_array(array: Column) -> Column:
        chunk_starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(CHUNK_SIZE))
        chunks = F.transform(
            chunk_starts, lambda start: F.slice(array, start, CHUNK_SIZE)
        )
        return F.aggregate(chunks, F.array().cast("array<int>"), accumulate_chunk)

    return evaluate_once(values, accumulate_array)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), lambda evaluated: func(evaluated))[0]
