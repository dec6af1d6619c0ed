"""End-to-end corpus pipeline tests. The documents, benchmark item and password are synthetic."""

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from halfstar.llm.tables import PIECE_MODEL, get_tokenizer_path
from halfstar.sources.tables import table_path
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_corrupted_text,
    make_prose,
    replace_random_words,
)
from tests.support import make_arrow_table, assert_rows

# The last three column names deliberately collide with the stages' intermediate columns.
CORPUS_SCHEMA = "doc_id bigint, text string, n_chars bigint, score string, key string, secrets string"
BENCHMARK_ITEM = make_prose(25, 1_000)


def run_pipeline(spark, data_dir, docs, labels):
    rows = [(doc_id, text, None, "a", "b", "c") for doc_id, text in docs]
    tables = {
        "documents": make_arrow_table(rows, CORPUS_SCHEMA),
        "labels": make_arrow_table(labels, "doc_id bigint, quality int"),
        "benchmark": make_arrow_table(
            [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, table_path(str(data_dir), name))
    return corpus_pipeline.run(spark, str(data_dir))


def encode_rows(docs):
    reference_tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_MODEL)
    )
    for doc_id, text in docs:
        token_ids = reference_tokenizer.encode(text or "")
        yield doc_id, text, (
            None if text is None else len(text)
        ), "a", "b", "c", token_ids, len(token_ids)


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_docs = [(i, make_prose(80 + i, i)) for i in range(90)]
    corrupted_docs = [(i, make_corrupted_text(i)) for i in range(90, 135)]
    labels = [(i, int(i < 90)) for i in range(10, 126)]
    duplicates = [
        clean_docs[0],
        (200, clean_docs[1][1]),
        (201, replace_random_words(clean_docs[80][1], 1, 1)),
    ]
    contaminated_text = f"{make_prose(90, 202)} {BENCHMARK_ITEM}"
    secret_prefix = f"{make_prose(120, 203)} password: "
    docs = [
        *clean_docs,
        *corrupted_docs,
        *duplicates,
        (202, contaminated_text),
        (203, secret_prefix + "madeupword"),
    ]
    result = run_pipeline(spark, tmp_path, docs, labels)
    assert_rows(result, encode_rows([*clean_docs, (203, secret_prefix + "[SECRET]")]))


def test_handles_edge_case_texts_with_trained_classifier_without_extra_columns(
    spark, tmp_path
):
    labelled_docs = [
        (i, make_corrupted_text(i) if i % 3 == 0 else make_prose(80 + i, i))
        for i in range(120)
    ]
    labels = [(i, int(i % 3 > 0)) for i in range(120)]
    private_key = "-----BEGIN PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\n\nMadeUpBody\n"
    docs = [
        *labelled_docs,
        (120, f"{make_prose(900, 1)} {private_key}"),
        *((None, text) for text in EDGE_CASE_TEXTS * 2),
    ]
    result = run_pipeline(spark, tmp_path, docs, labels)
    retained_df = result.select("doc_id", "text")
    assert {doc_id for doc_id, quality in labels if quality} | {120} == {
        doc_id for doc_id, _ in retained_df.collect()
    } - {None}
    assert retained_df.filter(retained_df.text.contains("MadeUpBody")).isEmpty()
    assert_rows(result, encode_rows(retained_df.collect()))
    assert (
        corpus_pipeline.mask_secrets(spark, retained_df, str(tmp_path)).columns
        == retained_df.columns
    )


@pytest.mark.parametrize(
    "texts", [[], [(None, text) for text in EDGE_CASE_TEXTS]], ids=["empty", "odd"]
)
def test_edge_case_and_empty_inputs_pass_through_without_labels(spark, tmp_path, texts):
    assert_rows(run_pipeline(spark, tmp_path, texts, []), encode_rows(texts))
