"""Tests for quality rules and host filtering, using synthetic hosts and texts."""

import math
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.llm.host_rules import (
    BetaPrior,
    apply_host_verdicts,
    check_rules,
    extract_host,
    compute_host_verdicts,
)
from halfstar.llm.queries import rule_verdicts
from halfstar.llm.queries_sql import RULE_VERDICTS_SQL
from halfstar.llm.tables import read_text_table
from halfstar.llm.text_statistics import count_texts
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import table_path
from tests.llm.texts import EDGE_CASE_TEXTS, make_prose
from tests.support import assert_rows, make_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0d]+")


def plain_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    repeated_positions = {start + offset for start in starts for offset in range(8)}
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines),
        n_dup_lines,
        len(repeated_positions),
    )


def run_host_rules(docs_df):
    checked_df = materialize(check_rules(docs_df))
    return apply_host_verdicts(checked_df, compute_host_verdicts(checked_df))


@given(
    st.lists(
        st.sampled_from(
            ["a ", "a a a a a ", "é# ", "\n", "\r\n", "\t", "\u00a0", "\x1c"]
        )
    )
)
def test_text_counts_match_reference(parts):
    texts = ["".join(parts), "", "".join(parts[2:]), "".join(parts)]
    assert list(count_texts(pa.array(texts))) == list(map(plain_counts, texts))


def test_extracts_host_from_urls_and_source_names(spark):
    expected_hosts = {
        "https://user@WWW.Example.org:8080/a.b?c#d": "example.org",
        "//m.blog.example.com": "blog.example.com",
        "http://m.example/page.html": "m.example",
        "src3": "src3",
        "": None,
        None: None,
    }
    origins_df = make_df(
        spark, [(origin,) for origin in expected_hosts], "origin string"
    )
    assert_rows(
        origins_df.select("origin", extract_host("origin")), expected_hosts.items()
    )


def test_fit_recovers_beta_prior_parameters(spark):
    rng = np.random.default_rng(1)
    n_docs = rng.integers(1, 200, 4_000)
    n_failed = rng.binomial(n_docs, rng.beta(2, 8, len(n_docs)))
    hosts_df = make_df(
        spark, zip(n_docs.tolist(), n_failed.tolist()), "n_docs bigint, n_failed bigint"
    )
    prior = BetaPrior.fit(hosts_df)
    assert (prior.mean, prior.weight) == pytest.approx((0.2, 10), rel=0.1)


@pytest.mark.parametrize(
    ("hosts", "weight", "rates"),
    [
        ([(10, 1), (10, 2), (20, 3)], math.inf, [0.15] * 3),
        ([(1, 0), (1, 1)], math.inf, [0.5] * 2),
        ([(10, 0), (10, 10)], 0, [0, 1]),
        ([(10**6, 499_000), (10**6, 501_000)], 142_856, [0.499125, 0.500875]),
    ],
)
def test_extreme_prior_weights_are_not_clamped(spark, hosts, weight, rates):
    hosts_df = make_df(spark, hosts, "n_docs bigint, n_failed bigint")
    prior = BetaPrior.fit(hosts_df)
    assert prior.weight == pytest.approx(weight)
    smoothed_rates = hosts_df.select(
        prior.shrink(F.col("n_failed"), F.col("n_docs"))
    ).collect()
    assert [rate for (rate,) in smoothed_rates] == pytest.approx(rates)


def test_blocks_high_failure_rate_host_unless_sample_is_small(spark, any_size):
    valid_text = make_prose(50, 1)
    invalid_text = "too short"
    host_counts = {f"fine{i}.example": (19, 1) for i in range(20)}
    host_counts |= {"spam.example": (10, 20), "tiny.example": (1, 2), None: (1, 9)}
    rows = [
        (host, text)
        for host, (n_valid, n_invalid) in host_counts.items()
        for text in [valid_text] * n_valid + [invalid_text] * n_invalid
    ]
    result = run_host_rules(make_df(spark, rows, "source string, text string"))
    expected = [
        (host, text, text == valid_text and host != "spam.example")
        for host, text in rows
    ]
    assert_rows(result.select("source", "text", "kept"), expected)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs_df = make_df(
        spark,
        [("one", text) for text in 2 * EDGE_CASE_TEXTS],
        "source string, text string",
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["N_WORDS", "host", "host_rate", "kept"], F.lit("old"))
    )
    expected = [
        (text, plain_counts(text or "")[0], False) for text in 2 * EDGE_CASE_TEXTS
    ]
    assert_rows(run_host_rules(docs_df).select("text", "n_words", "kept"), expected)
    assert run_host_rules(docs_df.limit(0)).isEmpty()


def test_sample_document_verdicts_match_reference_sql(spark, data_dir):
    conn = duckdb.connect()
    conn.read_parquet(table_path(data_dir, "documents")).create_view("documents")
    expected = conn.sql(RULE_VERDICTS_SQL)
    result = rule_verdicts(spark, data_dir)
    assert result.columns == expected.columns
    assert_rows(result, expected.fetchall())


def test_sample_document_verdicts_match_reference_counts(spark, data_dir):
    def build_expected_row(doc):
        n_words, n_chars, n_symbols, n_lines, n_dup_lines, n_repeated = plain_counts(
            doc.text
        )
        failed = n_words < 20 or 100 * n_repeated > 30 * n_words
        is_kept = (
            not failed and 10 * n_symbols <= n_chars and 2 * n_dup_lines <= n_lines
        )
        return (
            doc.doc_id,
            n_words,
            n_chars,
            n_symbols,
            n_dup_lines,
            n_repeated,
            failed,
            is_kept,
        )

    result = rule_verdicts(spark, data_dir)
    docs = read_text_table(spark, data_dir, "documents").collect()
    assert_rows(result.select(result.columns[:8]), map(build_expected_row, docs))
