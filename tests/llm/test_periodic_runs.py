"""Tests for periodic run detection, using synthetic, deliberately repetitive texts."""

import random
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.llm.periodic_runs import RunSettings, find_runs, runs_of_texts
from halfstar.llm.tables import read_text_table
from tests.llm.texts import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, make_prose
from tests.support import assert_rows, get_executed_plan, make_df


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def reference_runs(words, min_words=24, min_repeats=3):
    """Return the runs and collapsed text by brute force over every period and position."""
    periods = {}
    for period in range(len(words) // min_repeats, 0, -1):
        match_mask = "".join(
            "=" if a == b else " " for a, b in zip(words, words[period:])
        )
        for match in re.finditer("=+", match_mask):
            if len(match[0]) + period >= max(min_words, min_repeats * period):
                periods[match.start(), len(match[0]) + period] = period
    runs = sorted(
        ((*span, period) for span, period in periods.items()), key=lambda r: r[::2]
    )
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return runs, " ".join(word for i, word in enumerate(words) if i not in dropped)


def detect_runs(texts, *thresholds):
    results = runs_of_texts(
        pa.array(texts, pa.string()), RunSettings(*thresholds)
    ).to_pylist()
    return [
        ([tuple(run.values()) for run in row["runs"]], row["collapsed"])
        for row in results
    ]


REPEATED_PATTERNS = st.lists(
    st.tuples(st.text("abc", min_size=1, max_size=7), st.integers(1, 9)), max_size=7
)


@settings(max_examples=400, deadline=None)
@given(st.lists(REPEATED_PATTERNS, max_size=4), st.integers(2, 26), st.integers(2, 4))
def test_runs_match_brute_force(pattern_lists, min_words, min_repeats):
    texts = [
        " ".join("".join(unit * n for unit, n in patterns))
        for patterns in pattern_lists
    ]
    expected = [
        reference_runs(split_words(text), min_words, min_repeats) for text in texts
    ]
    assert detect_runs(texts, min_words, min_repeats) == expected


def test_runs_match_brute_force_on_run_dense_fibonacci_word():
    previous, fibonacci = "b", "a"
    while len(fibonacci) < 900:
        previous, fibonacci = fibonacci, fibonacci + previous
    for thresholds in [(2, 2), (24, 3)]:
        assert detect_runs([" ".join(fibonacci)], *thresholds) == [
            reference_runs(fibonacci, *thresholds)
        ]


def test_thresholds_are_inclusive_and_runs_can_nest():
    nine_words = "a b c d e f g h i "
    texts = [
        "a " * 23,
        "a " * 24,
        (nine_words * 3)[:-2],
        nine_words * 3,
        ("a " * 30 + "b ") * 3,
    ]
    assert [runs for runs, _ in detect_runs(texts)] == [
        [],
        [(0, 24, 1)],
        [],
        [(0, 27, 9)],
        [(0, 30, 1), (0, 93, 31), (31, 30, 1), (62, 30, 1)],
    ]


def test_detects_recurring_runs_separated_by_distinct_words():
    rng = random.Random(1)
    text = " ".join(f"{'a b ' * rng.randint(8, 14)}w{i}" for i in range(150))
    assert detect_runs([text]) == [reference_runs(split_words(text))]


@pytest.mark.parametrize(
    ("unit", "n_runs"),
    [("a " * 21, 1), (make_prose(20, 1) + " w{} ", 0), ("a " * 24 + "{} ", 10_000)],
    ids=["one word", "one passage", "many runs"],
)
def test_texts_with_millions_of_maximal_pairs_finish_within_time_limit(unit, n_runs):
    start_time = time.process_time()
    ((runs, _),) = detect_runs(["".join(map(unit.format, range(10_000)))])
    assert len(runs) == n_runs
    assert time.process_time() - start_time < 30


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS, "é a\t" * 25, "é a\t" * 25]]
    docs = make_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {"Runs": F.lit(1), "a.b": F.lit(2)}
    )
    result = find_runs(docs)
    runs = F.transform("runs", lambda run: F.array(run.start, run.length, run.period))
    expected = [(*row, 2, *reference_runs(split_words(row[1]))) for row in rows]
    assert_rows(result.withColumn("runs", runs), expected)
    assert "Exchange" not in get_executed_plan(result)
    assert find_runs(docs.limit(0)).isEmpty()


def test_runs_match_brute_force_on_supplied_documents(spark, data_dir):
    for row in find_runs(read_text_table(spark, data_dir, "documents")).collect():
        assert (row.runs, row.collapsed) == reference_runs(split_words(row.text))
