"""Null-safe joins between rating rows and lookup tables with one row per key.

User and item tables grow with the ratings log, and a single key may account for a third of the
log's rows. A lookup is therefore broadcast only after a size check. Larger lookups use a shuffle
join in which hot keys are salted and their lookup rows are replicated to every salt bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from halfstar.functions.columns import ColumnOrName
from halfstar.operators import sizing
from halfstar.session import cached

# Hot keys are detected from a sample. This only affects partitioning; the join uses all rows.
HOT_KEY_SAMPLE_FRACTION = 0.01
# Any key outside the top 1,000 by frequency accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
# Salt buckets are this many times smaller than the mean shuffle partition, to balance partitions.
SALT_BUCKETS_PER_PARTITION = 32
SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per key and a size-based join hint."""

    table: DataFrame
    keys: tuple[str, ...]
    hint: str

    @classmethod
    def of(cls, table: DataFrame, *keys: str) -> Lookup:
        """Create a lookup from a table that is cheap to re-read, such as a stored table."""
        return cls(table, keys, sizing.join_hint(table))

    @classmethod
    def computed(cls, table: DataFrame, *keys: str) -> Lookup:
        """Create a lookup from an expensive query, materializing it if its inputs are large."""
        return cls.of(sizing.settle(table), *keys)

    @property
    def fits_broadcast(self) -> bool:
        """Whether this lookup can be broadcast to avoid a shuffle."""
        return self.hint == sizing.BROADCAST

    def select(self, *value_cols: ColumnOrName) -> Lookup:
        """Return a lookup with the same keys and the given value columns, which may be aliased."""
        return replace(self, table=self.table.select(*self.keys, *value_cols))

    def shuffled_for(self, df: DataFrame) -> Lookup:
        """Replace a broadcast hint with a shuffle hash hint unless ``df`` is small.

        A holdout set has only a few rows per key, so collecting the lookup on the driver to
        broadcast it would save little.
        """
        should_shuffle = self.fits_broadcast and not sizing.is_small(df)
        return replace(self, hint=sizing.HASH) if should_shuffle else self

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join the lookup's value columns onto ``df``, with nulls for unmatched keys."""
        return join_lookups(df, [self])

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in the lookup (left semi join)."""
        return join_lookups(df, [self], how="left_semi")

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the lookup (left anti join)."""
        return join_lookups(df, [self], how="left_anti")


class FactTable:
    """The fact side of lookup joins. Hot keys are detected lazily and the result is cached."""

    def __init__(self, table: DataFrame):
        self.table = table
        self._slices: dict[tuple[str, ...], Column | None] = {}

    def join(self, lookups: Iterable[Lookup], how: str = "left") -> DataFrame:
        """Join the lookups in order. A join key may be a column added by an earlier lookup.

        Consecutive lookups with the same join key share one shuffle of the fact table.
        """
        df = self.table
        group_key = attrgetter("keys", "fits_broadcast")
        for (keys, fits_broadcast), group in groupby(
            map(self._narrowed, lookups), group_key
        ):
            source = self if self._has(keys) else FactTable(df)
            num_buckets = None if fits_broadcast else source._slices_of(keys)
            if num_buckets is None:
                df = _join(df, group, how)
            else:
                salted_lookups = [
                    _replicate_lookup(lookup, num_buckets) for lookup in group
                ]
                df = _join(_add_salt(df, num_buckets), salted_lookups, how).drop(
                    SALT_COLUMN
                )
        return df

    @contextmanager
    def arranged_for(self, lookup: Lookup) -> Iterator[FactTable]:
        """Repartition and cache the fact table for repeated joins on the lookup's integer key."""
        if lookup.fits_broadcast:
            yield self
            return
        df = self.table
        keys = lookup.keys
        num_buckets = self._slices_of(lookup.keys)
        if num_buckets is not None:
            df = _add_salt(df, num_buckets)
            keys = (*keys, SALT_COLUMN)
        partitions = sizing.get_shuffle_partitions(df.sparkSession)
        with cached(
            df.repartition(partitions, *map(F.expr, map(_hash_key_sql, keys)))
        ) as table:
            partitioned_facts = FactTable(table)
            partitioned_facts._slices[lookup.keys] = num_buckets
            yield partitioned_facts

    def _narrowed(self, lookup: Lookup) -> Lookup:
        """Filter a large lookup to the keys of a small fact table, such as a micro-batch.

        This scans the lookup instead of shuffling it.
        """
        if (
            lookup.fits_broadcast
            or not self._has(lookup.keys)
            or not sizing.is_small(self.table)
        ):
            return lookup
        fact_keys = Lookup.of(self.table.select(*lookup.keys).distinct(), *lookup.keys)
        return Lookup.computed(fact_keys.matching(lookup.table), *lookup.keys)

    def _has(self, keys: tuple[str, ...]) -> bool:
        return set(keys) <= set(self.table.columns)

    def _slices_of(self, keys: tuple[str, ...]) -> Column | None:
        if keys not in self._slices:
            self._slices[keys] = _count_salt_buckets(self.table, keys)
        return self._slices[keys]


def join_lookups(
    df: DataFrame, lookups: Iterable[Lookup], how: str = "left"
) -> DataFrame:
    """Join ``df`` to each lookup in order. For repeated joins, reuse a ``FactTable`` instead."""
    return FactTable(df).join(lookups, how)


def is_hot_key(df: DataFrame, *keys: str) -> Column:
    """Return a boolean column marking keys frequent enough in ``df`` to split across tasks."""
    num_buckets = _count_salt_buckets(df, keys)
    return F.lit(False) if num_buckets is None else num_buckets > 1


def _count_salt_buckets(df: DataFrame, keys: tuple[str, ...]) -> Column | None:
    """Return each key's salt bucket count for either side of a join, or None if no key is hot.

    Buckets are allocated in proportion to key frequency, which bounds their total number.
    """
    key_casts = [
        f"CAST(`{key}` AS {df.schema[key].dataType.simpleString()})" for key in keys
    ]
    key_hash = f"xxhash64({', '.join(key_casts)})"
    sample_size, top_keys = (
        df.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .selectExpr("count(*)", f"approx_top_k({key_hash}, {MAX_HOT_KEYS})")
        .first()
    )
    bucket_size = sample_size / (
        SALT_BUCKETS_PER_PARTITION * sizing.get_shuffle_partitions(df.sparkSession)
    )
    hot_keys = {
        f"{hashed}L": math.ceil(n / bucket_size)
        for hashed, n in top_keys
        if n > bucket_size
    }
    if not hot_keys:
        return None
    map_entries = ", ".join(f"{hashed}, {count}" for hashed, count in hot_keys.items())
    return F.expr(
        f"if({key_hash} IN ({', '.join(hot_keys)}), map({map_entries})[{key_hash}], 1)"
    )


def _replicate_lookup(lookup: Lookup, num_buckets: Column) -> Lookup:
    replicated_df = lookup.table.withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return replace(lookup, table=replicated_df, keys=(*lookup.keys, SALT_COLUMN))


def _add_salt(df: DataFrame, num_buckets: Column) -> DataFrame:
    """Assign each row to one of its key's salt buckets, deterministically across task retries.

    Rows without a ``row_id`` may be duplicates, so they are salted by their position in the
    sorted partition.
    """
    if SALT_COLUMN in df.columns:
        return df
    if "row_id" in df.columns:
        return df.withColumn(SALT_COLUMN, F.pmod(F.hash("row_id"), num_buckets))
    salt = F.pmod(F.hash(F.monotonically_increasing_id()), num_buckets)
    return df.sortWithinPartitions(*df.columns).withColumn(SALT_COLUMN, salt)


def _join(df: DataFrame, lookups: Iterable[Lookup], how: str) -> DataFrame:
    for lookup in lookups:
        aliases = {key: f"_lookup_{key}" for key in lookup.keys}
        table = lookup.table.withColumnsRenamed(aliases).hint(lookup.hint)
        conditions = [
            _null_safe_equal_sql(key, alias, df.schema[key].dataType)
            for key, alias in aliases.items()
        ]
        df = df.join(table, F.expr(" AND ".join(conditions)), how).drop(
            *aliases.values()
        )
    return df


def _null_safe_equal_sql(left_key: str, right_key: str, key_type: DataType) -> str:
    """Build a SQL condition for null-safe equality of two join keys.

    Spark rewrites ``<=>`` as a two-part composite key, which rules out its much faster hash table
    for single integer keys. Integer nulls are therefore coalesced to 0 for hashing and
    distinguished from actual zeros after the match.
    """
    if not isinstance(key_type, IntegralType):
        return f"`{left_key}` <=> `{right_key}`"
    both_or_neither_null = (
        f"int(`{left_key}` IS NULL) + int(`{right_key}` IS NULL) <> 1"
    )
    return f"{_hash_key_sql(left_key)} = {_hash_key_sql(right_key)} AND {both_or_neither_null}"


def _hash_key_sql(key: str) -> str:
    return f"coalesce(`{key}`, 0)"
