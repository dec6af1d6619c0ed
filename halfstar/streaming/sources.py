"""File-based streaming sources."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.sources import folders
from halfstar.sources.tables import SCHEMAS

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 1_000


def read_feed_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream deduplicated messages from a Parquet directory or a single Parquet file.

    Redeliveries can arrive arbitrarily late, so no watermark is set. The state retains every
    message ID and nothing else; the sinks store it off-heap in RocksDB.
    """
    if folders.is_file(spark, path):
        # The file source requires a directory or glob, so build a glob matching only this file.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _deduplicate_messages(reader.schema(SCHEMAS["rating_feed"]).parquet(path))


def read_line_stream(
    spark: SparkSession,
    input_dir: str,
    in_parts: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the text files in a directory as ``file_name`` and ``line`` columns.

    With ``in_parts``, each input is a directory of part files, as written by ``unpack_files``.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if not in_parts:
        # Spark URI-encodes the file name. Escape plus signs so they are not decoded as spaces.
        file_name_expr = (
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
        )
        return (
            reader.schema("line string")
            .text(input_dir)
            .selectExpr(file_name_expr, "line")
        )
    lines_df = reader.schema("line string, file_name string").text(input_dir)
    # An empty file name is read back from the partition directory as null.
    return lines_df.select(
        F.coalesce(F.url_decode("file_name"), F.lit("")).alias("file_name"), "line"
    )


def _deduplicate_messages(feed_df: DataFrame) -> DataFrame:
    """Deduplicate by ``row_id``, emitting each message in the micro-batch where it first appears.

    All duplicates of a message are shuffled to one task, so each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["row_id"], return_index=True)[1])

    return feed_df.mapInArrow(deduplicate_batches, feed_df.schema).dropDuplicates(
        ["row_id"]
    )
