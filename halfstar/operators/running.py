"""Skew-tolerant running sums and exact quantiles per group.

A plain window function would sort each group in a single task. Instead, rows are range-partitioned
by the sort order, so a large group spans many tasks. Each task computes a local running sum and
adds the group's offset from preceding partitions. Only the first and last group in a partition can
cross its boundaries, so the offset table stays small.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from halfstar.operators.lookups import Lookup
from halfstar.operators.sizing import BROADCAST, is_small, settle
from halfstar.sources.scratch import materialize

RANGE_COLUMN = "_range"


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``<col>_before`` (the sum over preceding rows) and ``<col>_total`` within each group.

    Null is a valid key and sorts first. Ties are ordered arbitrarily. The columns in ``sum_cols``
    must not contain nulls.
    """

    def window_sums(
        window: WindowSpec, sort_cols: Sequence[str], name: str
    ) -> tuple[Column, Column]:
        running_frame = window.orderBy(*sort_cols).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_frame = running_frame.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(name).over(running_frame) - F.col(name), F.sum(name).over(
            full_frame
        )

    def alias_sums(name: str, before: Column, total: Column) -> list[Column]:
        return [before.alias(f"{name}_before"), total.alias(f"{name}_total")]

    group_window = Window.partitionBy(*keys)
    df = settle(df)
    if is_small(df):
        sum_exprs = (
            alias_sums(name, *window_sums(group_window, order_by, name))
            for name in sum_cols
        )
        return df.select("*", *[column for pair in sum_exprs for column in pair])

    # Range boundaries are resampled in every job, so materialize the partitions before reusing them.
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        RANGE_COLUMN, F.spark_partition_id()
    )
    materialized_df = materialize(partitioned_df)
    offset_exprs, sum_exprs = [], []
    for name in sum_cols:
        preceding_sum, group_total = window_sums(group_window, [RANGE_COLUMN], name)
        offset_exprs += alias_sums(f"_{name}", preceding_sum, group_total - F.col(name))
        before, total = window_sums(
            Window.partitionBy(RANGE_COLUMN, *keys), order_by, name
        )
        offsets = (
            F.coalesce(f"_{name}_{suffix}", F.lit(0)) for suffix in ("before", "total")
        )
        sum_exprs += alias_sums(name, before + next(offsets), total + next(offsets))
    offsets_df = (
        materialized_df.groupBy(RANGE_COLUMN, *keys)
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .select(
            RANGE_COLUMN,
            *keys,
            *offset_exprs,
            F.count("*").over(group_window).alias("_n_ranges"),
        )
        .filter("_n_ranges > 1")
    )
    return (
        Lookup(offsets_df, (RANGE_COLUMN, *keys), BROADCAST)
        .attach(materialized_df)
        .select(*df.columns, *sum_exprs)
    )


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Compute the count ``n``, ``mean``, ``min``, ``max`` and named exact quantiles per group.

    Quantiles are interpolated at the zero-based position ``probability * (n - 1)`` in the sorted
    values. A cumulative count over the distinct values locates the two adjacent values, so no task
    has to hold an entire group. Nulls are ignored. ``weight`` names a column of frequency weights.
    """
    value_counts = (
        df.filter(F.isnotnull(value))
        .groupBy(*keys, F.col(value).alias("_value"))
        .agg((F.sum(weight) if weight else F.count("*")).alias("_n"))
    )

    def quantile(probability: float) -> Column:
        position = f"{probability}D * (_n_total - 1)"
        lower, upper = (
            f"min(_value) FILTER (WHERE _n_before + _n > {round_fn}({position}))"
            for round_fn in ("floor", "ceil")
        )
        return F.expr(f"{lower} + max({position} % 1) * ({upper} - {lower})")

    return (
        with_running_sums(value_counts, keys, ["_value"], ["_n"])
        .groupBy(*keys)
        .agg(
            F.sum("_n").alias("n"),
            F.expr("try_divide(sum(_value * _n), sum(_n)) AS mean"),
            F.min("_value").alias("min"),
            F.max("_value").alias("max"),
            *[
                quantile(probability).alias(name)
                for name, probability in probabilities.items()
            ],
        )
    )
