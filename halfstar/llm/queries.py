"""Queries that run each text operator over a full input table and return a compact report."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm import host_rules
from halfstar.llm.collocations import mine_collocations
from halfstar.llm.columns import text_or_empty
from halfstar.llm.decontamination import find_leaks
from halfstar.llm.html_text import extract_main_text
from halfstar.llm.minhash import MinHash
from halfstar.llm.near_duplicates import find_near_duplicate_groups
from halfstar.llm.personal_data import find_personal_data, fit_personal_tagger
from halfstar.llm.personal_patterns import PATTERN_KINDS
from halfstar.llm.piece_encoding import encode_and_check, load_codec
from halfstar.llm.rule_ensemble import THRESHOLD, fit_rule_ensemble
from halfstar.llm.secret_scan import BASE_RULES, REPORT_RULES, find_secrets
from halfstar.llm.sharding import assign_shards
from halfstar.llm.tables import (
    BYTE_BPE,
    PIECE_MODEL,
    is_held_out,
    read_text_table,
    get_tokenizer_path,
    read_training_labels,
)
from halfstar.llm.token_counts import count_tokens
from halfstar.sources.scratch import materialize, create_scratch_dir

N_SHARDS = 8
CONTEXT_TOKENS = 1_024
BIGRAM_MINHASH = MinHash(shingle_words=2)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_text_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight byte-balanced shards; ``slot`` is the position within a shard."""
    docs = read_text_table(spark, data_dir, "documents")
    return assign_shards(
        docs, N_SHARDS, f"{create_scratch_dir(spark)}/slot_map"
    ).selectExpr(
        "doc_id",
        "size",
        "checksum AS text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether both it and its source pass the quality rules."""
    docs = read_text_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    checked = materialize(host_rules.check_rules(docs).drop("text"))
    return host_rules.apply_host_verdicts(
        checked, host_rules.compute_host_verdicts(checked)
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('too_short', 'repetitive')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host",
        "host_rate",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a rule ensemble fitted on the training split of the labels."""
    docs = read_text_table(spark, data_dir, "documents")
    scored = fit_rule_ensemble(docs, read_training_labels(spark, data_dir)).score(docs)
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the 1,024-token context window."""
    docs = read_text_table(spark, data_dir, "documents")
    return count_tokens(docs, get_tokenizer_path(BYTE_BPE)).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking at 80% word-bigram similarity."""
    return find_near_duplicate_groups(
        read_text_table(spark, data_dir, "documents"), BIGRAM_MINHASH
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest for the three base kinds."""
    detections = find_secrets(
        read_text_table(spark, data_dir, "documents"), REPORT_RULES
    )
    kinds = [rule.kind for rule in BASE_RULES]
    return _build_span_report(
        detections, "secrets", kinds, lambda span: span.kind.isin(kinds)
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with the verified SentencePiece model and check the round trip."""
    codec = load_codec(spark, get_tokenizer_path(PIECE_MODEL))
    encoded = encode_and_check(read_text_table(spark, data_dir, "documents"), codec)
    n_pieces = F.size("piece_ids").cast("bigint").alias("n_pieces")
    return encoded.select("doc_id", "piece_ids", n_pieces, "round_trip")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: matched items, positions and match quality."""
    docs = read_text_table(spark, data_dir, "documents")
    return find_leaks(docs, read_text_table(spark, data_dir, "benchmark")).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_leaks",
        "leaks",
    )


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for those flagged ``certain``."""
    docs = read_text_table(spark, data_dir, "documents")
    detections = find_personal_data(docs, fit_personal_tagger(docs))
    return _build_span_report(
        detections, "personal", PATTERN_KINDS, lambda span: span.certain
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language.

    ``a`` is the phrase count; ``l`` and ``r`` are the counts of its left and right parts.
    """
    return mine_collocations(read_text_table(spark, data_dir, "documents")).selectExpr(
        "lang",
        "bigint(rank) AS rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "total AS n",
        "score",
    )


def _build_span_report(
    detections: DataFrame,
    spans_col: str,
    kinds: Sequence[str],
    is_base: Callable[[Column], Column],
) -> DataFrame:
    """Return per-kind counts and a digest of base spans, plus all spans as ``kind:start:end``."""
    base_spans = F.filter(spans_col, is_base)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return detections.select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col(spans_col)).alias("spans"),
    )
