"""Size estimates for choosing a join strategy and deciding whether a single-task sort is safe.

The checks are based on the session's ``spark.sql.autoBroadcastJoinThreshold``. When it is -1, no
table counts as small and every operator uses its large-input code path.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from halfstar.sources.scratch import materialize

# Spark applies its threshold to compressed files, which expand by roughly this factor. For
# uncompressed sizes, the threshold is scaled by the same factor, up to a fixed cap.
DECOMPRESSION_FACTOR = 10
MAX_BROADCAST_BYTES = 256 * 1024 * 1024
MAX_HASHED_BYTES = 32 * 1024 * 1024
WORD_BYTES = 8

BROADCAST = "broadcast"
HASH = "shuffle_hash"
MERGE = "merge"


def is_small(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within the threshold, without running a job.

    This also bounds the size of ``df`` if it aggregates its inputs, e.g. to one row per key.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    return input_bytes * DECOMPRESSION_FACTOR <= _get_broadcast_limit(df.sparkSession)


def join_hint(df: DataFrame) -> str:
    """Choose the strategy hint for joining ``df`` to a larger table.

    Fixed-width data from small inputs is broadcast without being measured. Variable-length data is
    always measured, because a long repeated value can compress to a tiny file. A shuffle hash join
    avoids sorting the larger table, but cannot spill.
    """
    if is_small(df) and not _is_variable_length(df.schema):
        return BROADCAST
    size_bytes = measure_bytes(df)
    if size_bytes <= _get_broadcast_limit(df.sparkSession):
        return BROADCAST
    return (
        HASH
        if size_bytes <= MAX_HASHED_BYTES * get_shuffle_partitions(df.sparkSession)
        else MERGE
    )


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if its inputs are large, so it is computed once and has a known size."""
    return df if is_small(df) else materialize(df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(
    spark: SparkSession, n_rows: int, least_rows: int, most_rows: int
) -> int:
    """Choose one partition per core, adjusted to target ``least_rows`` to ``most_rows`` rows each."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / least_rows)
    )
    return max(1, parallelism, math.ceil(n_rows / most_rows))


def measure_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size of ``df`` in bytes by scanning all rows."""
    return df.agg(F.sum(_value_bytes(F.struct("*"), df.schema))).first()[0] or 0


def _is_variable_length(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(_is_variable_length(field.dataType) for field in data_type)
    return isinstance(data_type, ArrayType | MapType | StringType | BinaryType)


def _value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes as one word per value plus any variable-length payload."""
    word_size = F.lit(WORD_BYTES).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            word_size,
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        array_bytes = F.aggregate(
            value, word_size, lambda acc, x: acc + _value_bytes(x, element_type)
        )
        return F.coalesce(array_bytes, word_size)
    if isinstance(data_type, MapType):
        key_bytes = _value_bytes(F.map_keys(value), ArrayType(data_type.keyType))
        return key_bytes + _value_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    if isinstance(data_type, StringType | BinaryType):
        return F.coalesce(word_size + F.octet_length(value), word_size)
    return word_size


def _get_broadcast_limit(spark: SparkSession) -> int:
    threshold = spark._jconf.autoBroadcastJoinThreshold()
    return min(threshold * DECOMPRESSION_FACTOR, MAX_BROADCAST_BYTES)
