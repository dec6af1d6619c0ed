"""Run Python functions inside Spark tasks on size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from halfstar.llm.arrays import run_start_mask
from halfstar.sources.shipping import ship_library

# Maximum input size per function call. A single oversized value is passed on its own.
BATCH_BYTES = 1024 * 1024
# Maximum number of rows per batch returned to Spark.
ROWS_PER_BATCH = 65_536


def make_batch_udf(
    spark: SparkSession, func: Callable[[list], Iterable], return_type: str
) -> Callable[[Column], Column]:
    """Create a UDF from a function that takes a list and returns one result per element."""
    return make_arrow_udf(spark, lambda batch: func(batch.to_pylist()), return_type)


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], Iterable], return_type: str
) -> Callable[[Column], Column]:
    """Create a UDF from a function that takes an Arrow array and returns one result per element."""
    ship_library(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in bounded(batch):
                results = func(chunk)
                is_arrow = isinstance(results, pa.Array)
                yield (
                    results.cast(arrow_type)
                    if is_arrow
                    else pa.array(list(results), arrow_type)
                )

    return F.arrow_udf(process_batches, spark_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It may yield any number of batches."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to many small groups per call, passing their rows and each row's group id.

    A group is never split across calls, so its size must be bounded. Keys must be non-null integers.
    """

    def assign_group_ids(rows: pa.Table) -> np.ndarray:
        return np.cumsum(
            np.any([run_start_mask(rows[key].to_numpy()) for key in keys], axis=0)
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for chunk in (
            chunk for batch in batches if len(batch) for chunk in bounded(batch)
        ):
            rows = pa.Table.from_batches([*pending, chunk])
            group_ids = assign_group_ids(rows)
            last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
            pending = rows[last_group_start:].to_batches()
            if last_group_start:
                yield from func(
                    rows[:last_group_start], group_ids[:last_group_start]
                ).to_batches()
        if pending:
            rows = pa.Table.from_batches(pending)
            yield from func(rows, assign_group_ids(rows)).to_batches()

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )


def bounded(batch: pa.Array | pa.RecordBatch) -> Iterator[pa.Array | pa.RecordBatch]:
    """Split the batch into slices that fit in ``BATCH_BYTES`` or contain a single row."""
    if len(batch) <= 1 or batch.nbytes <= BATCH_BYTES:
        yield batch
    else:
        yield from bounded(batch[: len(batch) // 2])
        yield from bounded(batch[len(batch) // 2 :])
