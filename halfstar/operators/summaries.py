"""Summary statistics: counts, means, ranges and proportions.

The ``weight`` parameter names a column of frequency weights: the number of source rows each row
represents. This allows computing statistics from pre-aggregated counts instead of the full log.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from halfstar.operators.relational import first_per_key, union_labelled
from halfstar.operators.running import group_quantiles


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, position and type, plus the table's dimensions."""
    return df.agg(F.count("*").alias("n")).select(*shape_columns(df.schema, F.col("n")))


def shape_columns(schema: StructType, n_rows: Column) -> list[Column]:
    """Build the :func:`table_shape` expressions for a single-row DataFrame with the row count."""
    column_structs = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
        )
        for position, field in enumerate(schema, 1)
    ]
    n_columns = F.lit(len(column_structs))
    return [
        F.inline(F.array(*column_structs)),
        n_rows.alias("n_rows"),
        n_columns.alias("n_columns"),
    ]


def null_counts(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return one row per column with its count of missing (null or NaN) values."""
    counts = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            _count_where(_is_missing(field), weight).alias("n_missing"),
        )
        for field in df.schema
        if field.name != weight
    ]
    return df.agg(F.inline(F.array(*counts)))


def distinct_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row with the exact distinct row count of each table, including nulls."""
    return row_counts({name: df.distinct() for name, df in tables.items()})


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row with each table's row count in a column named after the table."""
    labels = union_labelled({name: df.select() for name, df in tables.items()}, "table")
    return labels.agg(
        *[F.count_if(F.col("table") == name).alias(name) for name in tables]
    )


def group_counts(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the row count ``n`` of each group."""
    return df.groupBy(*keys).agg(_row_count(weight))


def count_series(df: DataFrame, key: str, weight: str | None = None) -> DataFrame:
    """Return row counts per ``key``, sorted by key for use in a bar or line chart."""
    return group_counts(df, [key], weight).orderBy(F.asc_nulls_last(key))


def entities_per_group(
    df: DataFrame, entity: str, key: str, order_by: str = "row_id"
) -> DataFrame:
    """Count entities per group, assigning each entity to the group of its first row."""
    first_rows = first_per_key(df.select(entity, key, order_by), [entity], order_by)
    return group_counts(first_rows, [key])


def group_means(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "rating",
    weight: str | None = None,
) -> DataFrame:
    """Return the row count ``n`` and the mean of the non-null values for each group."""
    return df.groupBy(*keys).agg(_row_count(weight), _mean(value_col, weight))


def global_mean(
    df: DataFrame, value_col: str = "rating", weight: str | None = None
) -> DataFrame:
    """Return a single row with the count ``n`` and mean of the non-null values."""
    return df.agg(
        _count_where(F.isnotnull(value_col), weight).alias("n"),
        _mean(value_col, weight),
    )


def group_stats(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "rating",
    weight: str | None = None,
    few_levels: bool = False,
) -> DataFrame:
    """Compute the count, mean, exact median, minimum and maximum for groups of any size.

    Set ``few_levels`` for low-cardinality values such as star ratings. The median then keeps one
    counter per group and distinct value, which requires only one shuffle.
    """
    if not few_levels:
        stats_df = group_quantiles(df, keys, value_col, {"median": 0.5}, weight)
        stat_cols = (
            F.col(name).alias(f"{name}_{value_col}")
            for name in ("mean", "median", "min", "max")
        )
        return stats_df.select(*keys, "n", *stat_cols)
    return (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys)
        .agg(
            _row_count(weight),
            _mean(value_col, weight),
            F.percentile(value_col, 0.5, F.col(weight) if weight else 1).alias(
                f"median_{value_col}"
            ),
            F.min(value_col).alias(f"min_{value_col}"),
            F.max(value_col).alias(f"max_{value_col}"),
        )
    )


def threshold_share(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """Return the fraction of rows that satisfy each named predicate, ignoring null results."""
    counts = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(predicate).alias("n_keys"),
            F.count_if(predicate).alias("n_passing"),
        )
        for name, predicate in predicates.items()
    ]
    counts_df = df.agg(F.inline(F.array(*counts)))
    return counts_df.withColumn("share", F.try_divide("n_passing", "n_keys"))


def value_range(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with a column's minimum (``first``), maximum (``last``) and ``span``."""
    bounds = df.agg(F.min(column).alias("first"), F.max(column).alias("last"))
    return bounds.withColumn("span", F.try_subtract("last", "first"))


def _row_count(weight: str | None) -> Column:
    return (F.sum(weight) if weight else F.count("*")).alias("n")


def _mean(value_col: str, weight: str | None) -> Column:
    if weight is None:
        return F.avg(value_col).alias(f"mean_{value_col}")
    weighted_sum = F.sum(F.col(value_col) * F.col(weight))
    return F.try_divide(
        weighted_sum, _count_where(F.isnotnull(value_col), weight)
    ).alias(f"mean_{value_col}")


def _is_missing(field: StructField) -> Column:
    if isinstance(field.dataType, DoubleType | FloatType):
        return F.isnull(field.name) | F.isnan(field.name)
    return F.isnull(field.name)


def _count_where(condition: Column, weight: str | None) -> Column:
    if weight is None:
        return F.count_if(condition)
    return F.coalesce(F.sum(F.when(condition, F.col(weight))), F.lit(0))
