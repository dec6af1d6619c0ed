"""Conversion between text files and DataFrames of lines.

Raw input files are archived as Parquet tables with one row per line. The loaders read text files,
so an archive is unpacked before it is loaded.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from halfstar.sources.scratch import create_scratch_dir

BYTE_ORDER_MARK = "\ufeff"
BOM_LINES_PER_FILE = 10_000


class LoadResult(NamedTuple):
    """The parsed rows of a load and its rejected lines, each with a rejection ``reason``."""

    rows: DataFrame
    rejected: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the UTF-8 text files at ``path`` into one row per ``line``."""
    return spark.read.schema("line string").text(path)


def unpack_lines(archive: DataFrame) -> str:
    """Write archived lines to arbitrarily split text files and return their scratch directory."""
    return _write_text_parts(archive.select(_line_or_empty()))


def unpack_files(archive: DataFrame) -> str:
    """Write archived lines partitioned by source file and return their scratch directory.

    Each source file becomes a ``file_name=<URL-encoded name>`` directory of part files, so that no
    single task has to write a large file.
    """
    lines = archive.select(
        _line_or_empty(), F.url_encode("file_name").alias("file_name")
    )
    return _write_text_parts(lines, "file_name")


def _write_text_parts(lines: DataFrame, *partition_cols: str) -> str:
    """Write each ``line`` so that it round-trips regardless of its position in a part file.

    Readers treat U+FEFF at the start of a file as a byte order mark (BOM). Lines that start with
    it are therefore written to separate part files prefixed with an actual BOM.
    """
    output_dir = f"{create_scratch_dir(lines.sparkSession)}/files"
    has_bom = F.col("line").startswith(BYTE_ORDER_MARK)
    observation = Observation()
    observed_lines = lines.observe(observation, F.count_if(has_bom).alias("n_marked"))
    observed_lines.filter(~has_bom).write.partitionBy(*partition_cols).text(output_dir)
    if observation.get["n_marked"]:
        part_id = F.expr(f"monotonically_increasing_id() div {BOM_LINES_PER_FILE}")
        content = F.concat(
            F.lit(BYTE_ORDER_MARK), F.concat_ws("\n", F.collect_list("line"))
        )
        parts = (
            lines.filter(has_bom)
            .withColumn("part", part_id)
            .groupBy(*partition_cols, "part")
            .agg(content)
        )
        writer = parts.drop("part").write.mode("append").option("maxRecordsPerFile", 1)
        writer.partitionBy(*partition_cols).text(output_dir)
    return output_dir


def _line_or_empty() -> Column:
    """Replace a null ``line`` with an empty string, as text files cannot represent nulls."""
    return F.coalesce("line", F.lit("")).alias("line")
