"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages but
the last preserve the input columns. Empty input produces empty output at every stage.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.decontamination import drop_contaminated
from halfstar.llm.near_duplicates import drop_near_duplicates
from halfstar.llm.piece_encoding import encode_pieces, load_codec
from halfstar.llm.rule_ensemble import fit_rule_ensemble
from halfstar.llm.secret_scan import redact_secrets
from halfstar.llm.tables import (
    PIECE_MODEL,
    read_text_table,
    get_tokenizer_path,
    read_training_labels,
)
from halfstar.session import build_session
from halfstar.sources.outputs import write_stored
from halfstar.sources.scratch import materialize_with_cleanup


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with rules fitted on the training labels. Null text is scored as empty."""
    return fit_rule_ensemble(docs, read_training_labels(spark, sf_dir)).accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the lowest id per cluster.

    Duplicate rows are treated like any other duplicates. Texts with no words are always kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if present. Keeps all rows; null text stays null."""
    redacted_df = redact_secrets(docs)
    n_chars = F.length("text").cast("bigint")
    return (
        redacted_df.withColumn("n_chars", n_chars)
        if "n_chars" in docs.columns
        else redacted_df
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``piece_ids`` and ``n_pieces`` columns. Null or empty text produces no tokens."""
    encoded_df = encode_pieces(docs, load_codec(spark, get_tokenizer_path(PIECE_MODEL)))
    return encoded_df.withColumn("n_pieces", F.size("piece_ids").cast("bigint"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared scratch directory and deleted once
    the next stage's output is written.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_text_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, clean and encode documents."
    )
    parser.add_argument(
        "data", help="the folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument(
        "output", help="the folder in which to store the encoded documents"
    )
    options = parser.parse_args()
    write_stored(run(build_session(), options.data), options.output)
