import math
import string
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from halfstar.llm.lasso import fit_lasso_logistic
from halfstar.llm.queries import quality_scores
from halfstar.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble, parse_tree_rules
from halfstar.llm.tables import read_text_table, read_training_labels
from halfstar.llm.text_statistics import profile_texts
from tests.llm.test_host_rules import WORD_PATTERN, plain_counts
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_corrupted_text,
    make_prose,
)
from tests.support import assert_rows, make_df

LABELS_SCHEMA = "doc_id bigint, quality int"
TEXTS = [make_prose(30 + i, i) if i % 4 else make_corrupted_text(i) for i in range(240)]
QUALITY_LABELS = [int(i % 4 > 0) for i in range(240)]


@pytest.fixture(scope="module")
def labels(spark):
    return make_df(
        spark,
        [*enumerate(QUALITY_LABELS[:160]), (None, 1), (3, None), (5, 7), (999, 0)],
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(spark, labels):
    return fit_rule_ensemble(documents(spark, TEXTS), labels)


def plain_profile(text):
    words = WORD_PATTERN.findall(text)
    _, word_chars, n_symbols, n_lines, n_dup_lines, n_repeated = plain_counts(text)
    n_words, n_chars = len(words) + 5, word_chars + 25
    return {
        "n_words": len(words),
        "chars_per_word": n_chars / n_words,
        "words_per_line": len(words) / (n_lines or 1),
        "symbol_share": n_symbols / n_chars,
        "punctuation_share": sum(char in string.punctuation for char in text) / n_chars,
        "capital_share": sum("A" <= char <= "Z" for char in text) / n_chars,
        "digit_share": sum("0" <= char <= "9" for char in text) / n_chars,
        "short_word_share": sum(len(word.encode()) <= 3 for word in words) / n_words,
        "distinct_word_share": (len(set(words)) + 5) / n_words,
        "top_word_share": max(Counter(words).values(), default=0) / n_words,
        "stutter_share": sum(left == right for left, right in pairwise(words))
        / n_words,
        "repeat_share": n_repeated / n_words,
        "dup_line_share": n_dup_lines / (n_lines or 1),
    }


def reference_score(model, text):
    profile = plain_profile(text or "")
    logit = model.intercept
    for rule, weight in model.weights.items():
        logit += weight * all(
            (profile[name] > threshold) == (op == ">") for name, op, threshold in rule
        )
    return 1 / (1 + math.exp(-logit))


def test_profiles_match_reference_implementation():
    texts = [*TEXTS, *EDGE_CASE_TEXTS[1:], "a a", "a a\n\na a\n"]
    actual = [profile._asdict() for profile in profile_texts(pa.array(texts))]
    assert actual == list(map(plain_profile, texts))


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    features = rng.random((400, 30)) < 0.4
    counts = rng.integers(1, 5, 400)
    labels = rng.random(400) < 1 / (
        1 + np.exp(1 - 4 * features[:, 0] + 3 * features[:, 1])
    )
    intercept, weights = fit_lasso_logistic(features, labels, counts, 0.03)
    residuals = (
        counts
        * (1 / (1 + np.exp(-intercept - features @ weights)) - labels)
        / counts.sum()
    )
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert residuals @ features[:, :2] == pytest.approx([-0.03, 0.03], abs=1e-3)
    assert np.abs(residuals @ features[:, 2:]).max() <= 0.03
    assert residuals.sum() == pytest.approx(0, abs=1e-3)


def test_parses_one_rule_per_tree_path():
    debug_string = """
    If (feature 0 <= 9.5)
     If (feature 0 <= 1.0E-4)
      Predict: 0.0
     Else (feature 0 > 1.0E-4)
      Predict: 1.0
    Else (feature 0 > 9.5)
     Predict: 1.0
    """
    assert parse_tree_rules(debug_string) == [
        (("n_words", "<=", 0.0001),),
        (("n_words", "<=", 9.5),),
        (("n_words", "<=", 9.5), ("n_words", ">", 0.0001)),
        (("n_words", ">", 9.5),),
    ]


def test_sparse_model_classifies_held_out_texts(spark, model):
    accepted = {
        row.doc_id for row in model.accepted(documents(spark, TEXTS[160:])).collect()
    }
    assert accepted == {i for i, quality in enumerate(QUALITY_LABELS[160:]) if quality}
    assert 0 < len(model.weights) <= 15


def test_compiled_expression_matches_reference_score(spark, model):
    texts = [*TEXTS[:8], *EDGE_CASE_TEXTS]
    scores = collect_by_doc_id(model.score(documents(spark, texts)), "score")
    assert scores == pytest.approx([reference_score(model, text) for text in texts])


def test_fit_is_invariant_to_row_order_and_duplicates(spark, labels, model, tmp_path):
    docs = documents(spark, TEXTS)
    refitted = fit_rule_ensemble(docs.union(docs).repartition(3), labels.union(labels))
    refitted.save(spark, str(tmp_path))
    assert RuleEnsemble.load(spark, str(tmp_path)) == model


def test_filtering_preserves_columns_with_colliding_names(spark, model):
    docs = documents(spark, TEXTS[:2]).withColumns(
        {"score": F.lit(-1), "Profile": F.lit("old")}
    )
    assert_rows(model.accepted(docs), [(1, TEXTS[1], -1, "old")])


@pytest.mark.parametrize(
    ("texts", "qualities", "score"),
    [
        ([], [1, 0], 1 / 2),
        (["a", "b c"], [1, 1], 3 / 4),
        ([None, "", ""], [0, 0, 1], 2 / 5),
    ],
)
def test_predicts_base_rate_when_training_data_is_uninformative(
    spark, texts, qualities, score
):
    model = fit_rule_ensemble(
        documents(spark, texts), make_df(spark, enumerate(qualities), LABELS_SCHEMA)
    )
    assert collect_by_doc_id(
        model.score(documents(spark, ["any"])), "score"
    ) == pytest.approx([score])


def test_held_out_accuracy_on_supplied_documents(spark, data_dir):
    rows = quality_scores(spark, data_dir).collect()
    true_labels = dict(
        read_text_table(spark, data_dir, "labels").select("doc_id", "quality").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        >= 0.9
    )
    docs = read_text_table(spark, data_dir, "documents")
    model = fit_rule_ensemble(docs, read_training_labels(spark, data_dir))
    expected = {doc.doc_id: reference_score(model, doc.text) for doc in docs.collect()}
    assert {row.doc_id: row.score for row in rows} == pytest.approx(expected)
