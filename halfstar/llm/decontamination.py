"""Detect documents that contain exact or fuzzy matches of benchmark test items.

Matching ignores case, punctuation and spacing. An item has leaked if a document substring is within
an edit distance threshold proportional to the item's length. The search is exhaustive, even for
very short items.

Benchmarks within the broadcast threshold are broadcast, so documents are scanned once without a
shuffle. Larger ones fall back to the join in :mod:`halfstar.llm.leak_join`, which adds two passes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.columns import (
    named,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from halfstar.llm.edit_matching import EditMatcher, normalise
from halfstar.llm.key_filter import MAX_FILTER_BYTES
from halfstar.llm.leak_join import find_leaks_by_join, text_digest
from halfstar.llm.tasks import make_batch_udf
from halfstar.operators.lookups import Lookup
from halfstar.operators.sizing import measure_bytes
from halfstar.sources.scratch import materialize


@dataclass(frozen=True)
class LeakSettings:
    """Leak detection settings. The byte limits cap broadcast sizes and do not affect results."""

    error_percent: int = 10
    broadcast_bytes: int = 2 * 1024 * 1024
    filter_bytes: int = MAX_FILTER_BYTES

    def __post_init__(self):
        if not 0 <= self.error_percent < 50:
            raise ValueError("an item must keep over half of its length")


DEFAULT_SETTINGS = LeakSettings()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = DEFAULT_SETTINGS,
    output_col: str = "leaks",
) -> DataFrame:
    """Add an array of leaks with ``item_id``, edit ``distance``, ``start``, ``end`` and ``n_chars``.

    Each item is reported once per document, using its closest match (the earliest on ties).
    ``n_chars`` counts the item's letters, digits and spaces; longer items are stronger evidence.

    Null and empty texts have no leaks, and items with no letters or digits never match. Benchmark
    rows are deduplicated, but items with the same text and different ids (including null) are all
    reported. Every document is searched in full, including duplicates. Either input may be empty,
    and an existing ``output_col`` is overwritten.
    """
    spark = docs.sparkSession
    items_df = materialize(_prepare_benchmark_items(benchmark, settings.error_percent))
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    leaks_type = f"array<struct<item_id {id_type}, distance int, start int, end int, n_chars int>>"
    if measure_bytes(items_df) <= settings.broadcast_bytes:
        rows = list(map(tuple, items_df.select("item_id", "pattern").collect()))
        broadcast_index = spark.sparkContext.broadcast(
            _BenchmarkIndex(rows, settings.error_percent)
        )
        search_udf = make_batch_udf(
            spark, lambda texts: broadcast_index.value.search(texts), leaks_type
        )
        return with_struct_fields(
            docs, F.struct(F.sort_array(search_udf(text_or_empty())).alias(output_col))
        )

    docs, digest_col = docs.drop(output_col), unique_column_name(docs, "digest")
    leaks_df = find_leaks_by_join(docs, items_df, settings.filter_bytes).toDF(
        digest_col, output_col
    )
    joined_df = Lookup.of(leaks_df, digest_col).attach(
        docs.withColumn(digest_col, text_digest())
    )
    return joined_df.withColumn(
        output_col, F.coalesce(named(output_col), F.array().cast(leaks_type))
    ).drop(digest_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = DEFAULT_SETTINGS,
    min_chars: int = 1,
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving the input columns.

    Short items such as "yes" match almost everywhere; increase ``min_chars`` to ignore them.
    """
    leaks_col = unique_column_name(docs, "leaks")
    has_leak = F.exists(leaks_col, lambda leak: leak.n_chars >= min_chars)
    return (
        find_leaks(docs, benchmark, settings, leaks_col)
        .filter(~has_leak)
        .drop(leaks_col)
    )


@dataclass
class _BenchmarkIndex:
    """Benchmark items as (id, pattern) pairs, indexed lazily on each worker."""

    items: list[tuple[object, str]]
    error_percent: int

    def search(self, texts: list[str]) -> Iterator[list[tuple]]:
        for matches in self._matcher.search(texts):
            yield [
                (self.items[index][0], *match_fields, len(self.items[index][1]))
                for index, *match_fields in matches
            ]

    @cached_property
    def _matcher(self) -> EditMatcher:
        return EditMatcher([pattern for _, pattern in self.items], self.error_percent)


def _prepare_benchmark_items(benchmark: DataFrame, error_percent: int) -> DataFrame:
    """Normalize and deduplicate items. Generated ``item`` ids are stable only once materialized."""
    normalize_udf = make_batch_udf(benchmark.sparkSession, _patterns, "string")
    max_edits_expr = f"bigint(length(pattern)) * {error_percent} DIV 100 AS budget"
    return (
        benchmark.select(
            "item_id",
            F.explode(F.array(normalize_udf(text_or_empty()))).alias("pattern"),
        )
        .filter("pattern <> ''")
        .distinct()
        .selectExpr(
            "monotonically_increasing_id() AS item",
            "item_id",
            "pattern",
            max_edits_expr,
        )
    )


def _patterns(texts: list[str]) -> list[str]:
    return [normalise(text)[0] for text in texts]
