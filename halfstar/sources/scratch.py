"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

A written table outlives any executor, cuts lineage, is read column by column and has a known size.
"""

import re
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from halfstar.session import session_settings
from halfstar.sources import folders

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Work that runs this long may leave large shuffle files, and the added cost of a GC is negligible.
LONG_WORK_SECONDS = 3

_scoped_scratch_dirs: ContextVar[list[str]] = ContextVar("short_lived")
_scratch_table_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and default Spark ML checkpoints to it.

    Only a local session may leave it unset, in which case a temporary directory is used until exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = f"file:{tempfile.gettempdir()}/halfstar-{uuid.uuid4().hex}"
        folders.create_temp_dir(spark, shared_dir)
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_app_scratch_dir(spark: SparkSession) -> str:
    """Create an empty scratch directory that is deleted when the application exits."""
    scratch_dir = f"{get_shared_dir(spark)}/halfstar-{uuid.uuid4().hex}"
    folders.create_temp_dir(spark, scratch_dir)
    return scratch_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory scoped to the enclosing :func:`short_lived_scratch`, if any."""
    scratch_dir = create_app_scratch_dir(spark)
    _scoped_scratch_dirs.get([]).append(scratch_dir)
    return scratch_dir


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created within the block."""
    created_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(created_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in created_dirs:
            folders.release_temporary(spark, scratch_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and read it back."""
    return _write_and_reload(df, create_scratch_dir(df.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch directories."""
    scratch_dir = create_scratch_dir(spark)
    with short_lived_scratch(spark):
        return _write_and_reload(compute(), scratch_dir)


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if table in _scratch_table_dirs:
            folders.release_temporary(
                table.sparkSession, _scratch_table_dirs.pop(table)
            )


def checkpoint_by(df: DataFrame, key: str, n_partitions: int) -> DataFrame:
    """Checkpoint ``df`` partitioned by ``key``, so that grouping by that key needs no shuffle.

    This also releases upstream shuffles. Spark deletes the checkpoint files if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is enabled.
    """
    get_shared_dir(df.sparkSession)
    # Disable AQE: adaptive plans do not propagate their output partitioning to the checkpoint.
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return df.repartition(n_partitions, key).sortWithinPartitions(key).checkpoint()


@contextmanager
def cleaning_up(spark: SparkSession) -> Iterator[None]:
    """Trigger executor cleanup of unused shuffles and broadcasts after a long-running block."""
    start_time = time.monotonic()
    yield
    if time.monotonic() - start_time >= LONG_WORK_SECONDS:
        # Spark retains a query's shuffles and broadcasts until the next query and a driver GC.
        spark.range(1, numPartitions=1).collect()
        spark._jvm.System.gc()


def run_in_turn(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run Spark actions sequentially, cleaning up after each, and return their results."""
    results = []
    for action in actions:
        with cleaning_up(spark):
            results.append(action())
    return results


def _write_and_reload(df: DataFrame, scratch_dir: str) -> DataFrame:
    path = f"{scratch_dir}/table"
    with cleaning_up(df.sparkSession):
        df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _scratch_table_dirs[table] = scratch_dir
    return table
