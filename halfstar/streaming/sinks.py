"""Exactly-once streaming sinks for stored tables.

Spark replays an incomplete micro-batch with the same batch ID, and a table commits each ID only
once. The checkpoint is stored in the job's output directory, so the two stay in sync.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from halfstar.session import cached, session_settings
from halfstar.sources.outputs import StoredTable, summed_by
from halfstar.sources.scratch import short_lived_scratch

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Appended batches and running sums are compacted once they span more than this many commits.
MAX_PENDING_COMMITS = 16


def start_foreach_batch(
    stream_df: DataFrame,
    output: str,
    write_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and a label that is stable across replays.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), short_lived_scratch(spark):
            # State is only committed if the batch is fully consumed, even when the write is skipped.
            batch_df.count()
            write_batch(batch_df, f"batch-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    state_store_conf = {
        key: spark.conf.get(key, default)
        for key, default in STATE_STORE_SETTINGS.items()
    }
    with session_settings(spark, state_store_conf):
        return writer.option("checkpointLocation", f"{output}/checkpoint").start()


def start_append_query(
    stream_df: DataFrame,
    output: str,
    transform: Callable[[DataFrame], DataFrame],
    interval: str | None = None,
) -> StreamingQuery:
    """Append each transformed micro-batch to the table at ``<output>/rows``."""
    table = StoredTable(stream_df.sparkSession, f"{output}/rows")
    return start_foreach_batch(
        stream_df,
        output,
        lambda batch_df, label: append_batch(table, transform(batch_df), label),
        interval,
    )


def append_batch(table: StoredTable, rows: DataFrame, label: str) -> None:
    """Append a batch idempotently and compact small commits as they accumulate."""
    table.append(rows, label)
    table.merge_additions(MAX_PENDING_COMMITS + 1)


class RunningSums:
    """Persisted sums per key. Each batch appends partial sums, which are aggregated on read."""

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]):
        self._table = StoredTable(spark, folder)
        self._keys = keys

    def add(self, increments_df: DataFrame, label: str) -> None:
        """Add each value column to its per-key sum, unless ``label`` is already committed."""
        self._table.append(
            summed_by(increments_df, self._keys), label, summed_by=self._keys
        )
        if len(self._table.current()) > MAX_PENDING_COMMITS:
            self._table.replace(self.read())

    def read(self) -> DataFrame:
        """Return one row per key with its sums as of the last committed batch."""
        return summed_by(self._table.read(), self._keys)
