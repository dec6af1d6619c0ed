"""Read text tables from a data directory and locate tokenizer files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.sources.tables import table_path

BYTE_BPE = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# One in this many labelled documents is held out to evaluate the classifier.
HOLDOUT_MODULUS = 5


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``conversations``, ``labels`` or ``benchmark`` unmodified."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Flag holdout rows by the CRC-32 of ``doc_id`` as a string. Null ids are never held out."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % HOLDOUT_MODULUS).eqNullSafe(0)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_text_table(spark, data_dir, "labels").filter(~is_held_out())


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
