"""Projections, joins and set operations. All key comparisons are null-safe."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from halfstar.functions.text import parse_as
from halfstar.operators.lookups import FactTable, Lookup, join_lookups
from halfstar.sources.scratch import materialize


def conform_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Rename and cast columns by position to match ``schema``. Invalid values become null."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    cast_cols = [
        (
            parse_as(target_field.name, target_field.dataType)
            if isinstance(source_field.dataType, StringType)
            else F.col(target_field.name).try_cast(target_field.dataType)
        )
        for source_field, target_field in zip(df.schema, schema, strict=True)
    ]
    return df.toDF(*schema.names).withColumns(dict(zip(schema.names, cast_cols)))


def select_by_position(
    df: DataFrame, positions: Sequence[int], exclude: bool = False
) -> DataFrame:
    """Select or drop columns by 1-based position. Positions past the last column are ignored."""
    if any(position < 1 for position in positions):
        raise ValueError("column positions count from 1")
    names = [
        df.columns[position - 1]
        for position in positions
        if position <= len(df.columns)
    ]
    return df.drop(*names) if exclude else df.select(*names)


def unpivot_by_position(
    df: DataFrame, positions: Sequence[int], key: str = "row_id"
) -> DataFrame:
    """Unpivot the numeric columns at ``positions``, which are 1-based and do not count ``key``."""
    values_df = df.drop(key)
    cells = [
        F.struct(
            F.lit(values_df.columns.index(name) + 1).alias("column_no"),
            F.lit(name).alias("column_name"),
            F.col(name).cast("double").alias("cell"),
        )
        for name in select_by_position(values_df, positions).columns
    ]
    return df.select(key, F.inline(F.array(*cells)))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str = "row_id"
) -> DataFrame:
    """Deduplicate by key, keeping the lowest ``order_by``, which must be unique and non-null."""
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *[F.min_by(name, order_by).alias(name) for name in value_cols]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def compute_in_batches(
    key: str, n_batches: int, compute: Callable[[Column], DataFrame]
) -> DataFrame:
    """Call ``compute`` with a filter condition for each hash bucket of keys and union the results.

    Each batch is materialized before the next starts, so only one batch's shuffle data is on disk.
    """
    if n_batches <= 1:
        return compute(F.lit(True))
    batch_id = F.pmod(F.xxhash64(key), F.lit(n_batches))
    return union_all(materialize(compute(batch_id == i)) for i in range(n_batches))


def union_labelled(dfs: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union DataFrames, adding each one's name as a new first column."""
    return union_all(
        df.select(F.lit(name).alias(label), "*") for name, df in dfs.items()
    )


def enrich_ratings(
    ratings: DataFrame, items: DataFrame, on: str = "item_id"
) -> DataFrame:
    """Left-join the catalogue's columns to the ratings. Unknown items get nulls."""
    return Lookup.of(items, on).attach(ratings)


def natural_left_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left-join on all shared column names. ``right`` must be unique on those columns."""
    return Lookup.computed(right, *_shared_columns(left, right)).attach(left)


def build_key_lookup(df: DataFrame, *keys: str) -> Lookup:
    """Build a lookup of the distinct keys in ``df``."""
    return Lookup.computed(df.select(*keys).distinct(), *keys)


def filter_known_keys(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose keys all occur in ``reference_df``, checking each key independently."""
    return join_lookups(
        df, [build_key_lookup(reference_df, key) for key in keys], how="left_semi"
    )


def partition_rows(
    df: DataFrame, ids: DataFrame, key: str = "row_id"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows whose key is in ``ids`` and the remaining rows."""
    fact_table = FactTable(df)
    lookups = [build_key_lookup(ids, key)]
    return fact_table.join(lookups, "left_semi"), fact_table.join(lookups, "left_anti")


def anti_join_on_shared_columns(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right`` on their shared columns.

    ``right`` is assumed to be the larger table, so it is filtered to the keys in ``left`` before
    being deduplicated.
    """
    join_keys = _shared_columns(left, right)
    matched_right = build_key_lookup(left, *join_keys).matching(right)
    return build_key_lookup(matched_right, *join_keys).missing(left)


def _shared_columns(left: DataFrame, right: DataFrame) -> list[str]:
    shared = [name for name in left.columns if name in right.columns]
    if not shared:
        raise ValueError("the tables share no column name")
    return shared
