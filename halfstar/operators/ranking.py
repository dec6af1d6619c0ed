"""Sorting, ranking and top-k queries. Ties are broken by ascending key, with nulls last."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.columns import ColumnOrName
from halfstar.operators.sizing import is_small, settle
from halfstar.operators.summaries import group_counts
from halfstar.sources.scratch import materialize


def with_running_total(
    summary: DataFrame, order_by: Sequence[ColumnOrName], weight: ColumnOrName
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``weight``, and ``total``, its overall sum.

    ``summary`` must have one row per key. Unless it is small, it is range-partitioned by the sort
    order; each range is summed independently and offset by the total of the preceding ranges.
    """
    summary = settle(summary)
    if is_small(summary):
        running_window = Window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, 0
        )
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return summary.withColumns(
            {
                "running": F.sum(weight).over(running_window),
                "total": F.sum(weight).over(full_window),
            }
        )

    # Range bounds are resampled in each job, so materialize to give both uses the same ranges.
    partitioned = materialize(
        summary.repartitionByRange(*order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    # One row per shuffle partition, regardless of the data size.
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.sum(weight).alias("size"))
        .selectExpr(
            "_range",
            "sum(size) OVER (ORDER BY _range) - size AS _offset",
            "sum(size) OVER () AS total",
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running = (F.col("_offset") + F.sum(weight).over(running_window)).alias("running")
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *summary.columns, running, "total"
    )


def rank_rows(
    summary: DataFrame, order_by: Sequence[ColumnOrName], name: str = "place"
) -> DataFrame:
    """Add 1-based row numbers to a summary table of any size."""
    ranked = with_running_total(summary, order_by, F.lit(1))
    return ranked.select(*summary.columns, F.col("running").alias(name))


def rank_small_table(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str = "place"
) -> DataFrame:
    """Add 1-based row numbers to a table that is known to be small, such as a top-k result."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order_by)))


def frequency_sort_order(*keys: str) -> list[Column]:
    """Return the sort order for a frequency table: count ``n`` descending, then keys ascending."""
    return [F.desc("n"), *map(F.asc_nulls_last, keys)]


def sorted_counts(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the full frequency table, sorted by descending count."""
    return group_counts(df, keys, weight).orderBy(*frequency_sort_order(*keys))


def rank_by_frequency(
    df: DataFrame, column: str, weight: str | None = None, name: str = "place"
) -> DataFrame:
    """Count the values of a column and rank them by descending frequency."""
    ranked = rank_rows(
        group_counts(df, [column], weight), frequency_sort_order(column), name
    )
    return ranked.withColumn(name, F.col(name).cast("int"))


def top_k(
    df: DataFrame, keys: Sequence[str], k: int = 6, weight: str | None = None
) -> DataFrame:
    """Return the ``k`` most frequent groups, with their rank in ``place``."""
    top_groups = sorted_counts(df, keys, weight).limit(k)
    return rank_small_table(top_groups, frequency_sort_order(*keys)).select(
        "place", *keys, "n"
    )


def first_k_groups(
    df: DataFrame, key: str, k: int = 6, weight: str | None = None
) -> DataFrame:
    """Select the groups with the ``k`` lowest keys, then rank them by frequency."""
    first_groups = (
        group_counts(df, [key], weight).orderBy(F.asc_nulls_last(key)).limit(k)
    )
    return rank_small_table(first_groups, frequency_sort_order(key)).select(
        "place", key, "n"
    )


def preview(
    df: DataFrame, order_by: Sequence[ColumnOrName] = ("row_id",), n: int = 6
) -> DataFrame:
    """Return the first ``n`` rows when sorted by ``order_by``."""
    return df.orderBy(*order_by).limit(n)
