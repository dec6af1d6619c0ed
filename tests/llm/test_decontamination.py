"""Tests for decontamination, using synthetic benchmark items and deliberately corrupted copies."""

import random
import re
import tracemalloc
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.llm import edit_matching, piece_seeds
from halfstar.llm.decontamination import LeakSettings, drop_contaminated, find_leaks
from halfstar.llm.edit_matching import EditMatcher, myers_distances, normalise
from halfstar.llm.leak_join import _find_candidate_ranges, text_digest
from halfstar.llm.piece_seeds import (
    compute_pattern_seeds,
    piece_length,
    find_text_seeds,
)
from halfstar.llm.queries import benchmark_leaks
from halfstar.llm.tables import read_text_table
from halfstar.sources.tables import table_path
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_prose,
)
from tests.support import make_arrow_table, assert_rows, get_executed_plan, make_df

ITEMS_SCHEMA = "item_id bigint, text string"
NO_BROADCAST_SETTINGS = LeakSettings(broadcast_bytes=0)
QUESTION = "Which of the seven lamps was lit first, and by whom"


def reference_edit_distances(pattern, text):
    """Return the last row of the edit distance matrix, allowing a match to start at any offset."""
    column = list(range(len(pattern) + 1))
    distances = []
    for char in text:
        prev_column, column = column, [0]
        for i, pattern_char in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (char != pattern_char),
                    prev_column[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        distances.append(column[-1])
    return distances


def apply_random_edits(text, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "c", text[pos] + "a"]) + text[pos + 1 :]
    return text


@given(
    st.text("ab", min_size=1, max_size=64) | st.text("ab", min_size=64), st.text("abc")
)
def test_myers_distances_match_reference(pattern, text):
    match_masks = [
        sum(1 << i for i, pattern_char in enumerate(pattern) if pattern_char == char)
        for char in text
    ]
    assert list(myers_distances(match_masks, len(pattern))) == reference_edit_distances(
        pattern, text
    )
    if len(pattern) <= 64:
        mask_array = np.array(match_masks, np.uint64)[:, None]
        lengths = np.array([len(pattern)], np.uint64)
        distances = [row[0] for row in myers_distances(mask_array, lengths)]
        assert distances == reference_edit_distances(pattern, text)


@pytest.mark.parametrize("error_percent", [0, 2, 10, 30])
def test_finds_exactly_the_matches_within_edit_budget(error_percent, monkeypatch):
    monkeypatch.setattr(edit_matching, "HITS_PER_STEP", 50)
    rng = random.Random(error_percent)

    def make_random_text(n):
        return "".join(rng.choices("abcá", k=n))

    patterns = [make_random_text(n) for n in (9, 20, 35, 110)] + [
        "ab" * 20,
        "ab" * 20 + "c",
    ]
    texts = [
        make_random_text(n % 3 * 9)
        + apply_random_edits(pattern, n * len(pattern) // 24, rng)
        + make_random_text(n % 2 * 9)
        for pattern in patterns
        for n in range(12)
    ]
    actual = EditMatcher(patterns, error_percent).search(texts)
    for text, matches in zip(texts, actual):
        min_distances = [
            (i, min(reference_edit_distances(pattern, text)))
            for i, pattern in enumerate(patterns)
        ]
        expected = [
            (i, n)
            for i, n in min_distances
            if 100 * n <= error_percent * len(patterns[i])
        ]
        assert [match[:2] for match in matches] == expected
        for i, distance, start, end in matches:
            assert (
                reference_edit_distances(patterns[i], text[start:end])[-1] == distance
            )


def test_shared_prefix_does_not_require_memory_per_pair(monkeypatch):
    monkeypatch.setattr(edit_matching, "HITS_PER_STEP", 200)
    rng, prefix = random.Random(3), "answer this "
    patterns = [prefix + "".join(rng.choices("bcdfg", k=17)) for _ in range(100)]
    matcher = EditMatcher(patterns, 10)
    texts = [f"{prefix}{patterns[7][-17:]}"] * 200
    monkeypatch.setattr(
        matcher, "_runs_match", lambda runs, *_: np.ones(len(runs), dtype=bool)
    )
    assert matcher.search(texts[:1]) == [[(7, 0, 0, 29)]]
    tracemalloc.start()
    actual = matcher.search(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual == [[(7, 0, 0, 29)]] * len(texts)
    assert peak_bytes < 50 * len(patterns) * len(texts)


def test_normalises_case_punctuation_and_whitespace():
    assert normalise(" ¿Qué  TAL?\n—Bien, 2! ")[0] == "qué tal bien 2"


def test_leak_offsets_refer_to_original_text(spark):
    noisy_question = QUESTION.upper().replace(" ", "!! ")
    texts = [
        f"\U0001f9ea {noisy_question}?",
        QUESTION.replace("seven", "sven") + QUESTION,
        QUESTION[:35],
    ]
    texts.append(f"{make_prose(100_000, 1)} {QUESTION.replace('lamps', 'lumps')}")
    leaks_df = find_leaks(
        documents(spark, texts), make_df(spark, [(7, QUESTION)], ITEMS_SCHEMA)
    )
    suffix_spans = [(len(text) - len(QUESTION), len(text)) for text in texts]
    expected = [
        [(7, 0, 2, 2 + len(noisy_question))],
        [(7, 0, *suffix_spans[1])],
        [],
        [(7, 1, *suffix_spans[3])],
    ]
    assert collect_by_doc_id(leaks_df, "leaks") == [
        [(*leak, 50) for leak in leaks] for leaks in expected
    ]
    assert "Exchange" not in get_executed_plan(leaks_df)


@pytest.mark.parametrize(
    "settings", [LeakSettings(), NO_BROADCAST_SETTINGS], ids=["broadcast", "joined"]
)
def test_handles_edge_case_rows_short_items_and_column_name_collisions(
    spark, as_if_large, settings
):
    passage = make_prose(30, 5)
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, QUESTION),
        (2, passage),
        (3, None),
        (4, ""),
    ]
    items += [
        (5, "one"),
        (6, "Who lit the lamp?"),
        (7, "第一盏灯是谁在什么时候点亮的呢？"),
        (8, "ж"),
    ]
    benchmark_df = make_df(spark, items, ITEMS_SCHEMA)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{passage} {QUESTION}",
        passage,
        passage,
        "So, who lit the lump?",
        "ЖЖ",
    ]
    texts.append(f"问：{items[8][1]}答：")
    colliding_cols = dict.fromkeys(["leaks", "digest", "item"], F.lit("old"))
    docs_df = documents(spark, texts).withColumns(colliding_cols)
    actual = collect_by_doc_id(find_leaks(docs_df, benchmark_df, settings), "leaks")
    expected = [[5] * (text == "one") for text in EDGE_CASE_TEXTS]
    expected += [[None, 1, 2], [2], [2], [6], [8], [7]]
    assert [[leak.item_id for leak in leaks] for leaks in actual] == expected
    assert [leaks[0].n_chars for leaks in actual[-3:]] == [16, 1, 15]
    clean_rows = [
        (i, texts[i], *["old"] * 3)
        for i, item_ids in enumerate(expected)
        if item_ids in ([], [8])
    ]
    assert_rows(
        drop_contaminated(docs_df, benchmark_df, settings, min_chars=2), clean_rows
    )
    assert find_leaks(docs_df.limit(0), benchmark_df, settings).isEmpty()


@pytest.mark.parametrize("error_percent", [0, 3, 10, 25, 49])
def test_at_least_one_seed_matches_within_edit_budget(error_percent, monkeypatch):
    monkeypatch.setattr(piece_seeds, "PLACES_PER_STEP", 64)
    rng = random.Random(error_percent)
    for n_chars in [*range(1, 100)] * 5:
        pattern = "".join(map(chr, range(0x4E00, 0x4E00 + n_chars)))
        max_edits = n_chars * error_percent // 100
        seeds, pieces, offsets = compute_pattern_seeds(pattern, max_edits)
        text = "x" * 9 + apply_random_edits(pattern, max_edits, rng)
        lengths = [piece_length(n_chars, max_edits)]
        hits = find_text_seeds(
            text, lengths, partial(np.isin, test_elements=[seeds, pieces])
        )
        starts = [
            pos - offsets[seeds == seed][0]
            for batch in hits
            for seed, pos in zip(*batch)
        ]
        assert any(abs(start - 9) <= max_edits for start in starts)


def test_query_and_join_path_match_reference(spark, tmp_path):
    rng = random.Random(1)
    items = [(i, make_prose(2 + 2 * i, i)) for i in range(8)]
    variants = [
        apply_random_edits(item, n * len(item) // 25, rng)
        for _, item in items
        for n in range(7)
    ]
    texts = [
        f"{make_prose(i % 4, i)} {variant} {make_prose(i % 3, -i)}"
        for i, variant in enumerate(variants)
    ]
    for name, id_prefix, rows in [
        ("documents", "doc", enumerate(texts)),
        ("benchmark", "item", items),
    ]:
        table = make_arrow_table(rows, f"{id_prefix}_id bigint, text string")
        pq.write_table(table, table_path(str(tmp_path), name))

    def find_expected_leaks(text):
        for item_id, item in items:
            pattern, normalised_text = (
                " ".join(re.findall(r"\w+", raw.lower())) for raw in (item, text)
            )
            if 10 * (
                distance := min(reference_edit_distances(pattern, normalised_text))
            ) <= len(pattern):
                yield item_id, distance

    actual = collect_by_doc_id(benchmark_leaks(spark, str(tmp_path)), "leaks")
    assert [[leak[:2] for leak in leaks] for leaks in actual] == [
        [*find_expected_leaks(t)] for t in texts
    ]
    assert 20 < sum(map(bool, actual)) < 50
    joined_df = find_leaks(
        documents(spark, texts),
        make_df(spark, items, ITEMS_SCHEMA),
        NO_BROADCAST_SETTINGS,
    )
    assert collect_by_doc_id(joined_df, "leaks") == actual


def test_repetitive_items_are_found_with_bounded_candidate_count(spark):
    rng = random.Random(2)
    patterns = ["la " * 30 + "end", "ha " * 10 + "la " * 25 + "la"]
    variants = [
        apply_random_edits(pattern, n_edits, rng)
        for pattern in patterns
        for n_edits in (0, 5, 9, 40)
    ]
    texts = [f"{'la ' * 17 * i}{variant}" for i, variant in enumerate(variants)]
    docs_df = documents(spark, texts)
    benchmark_df = make_df(spark, enumerate(patterns), ITEMS_SCHEMA)
    actual = collect_by_doc_id(
        find_leaks(docs_df, benchmark_df, NO_BROADCAST_SETTINGS), "leaks"
    )
    assert actual == collect_by_doc_id(find_leaks(docs_df, benchmark_df), "leaks")
    for text, leaks in zip(texts, actual):
        min_distances = [
            min(reference_edit_distances(pattern, " ".join(text.split())))
            for pattern in patterns
        ]
        expected = [
            (i, n) for i, n in enumerate(min_distances) if 10 * n <= len(patterns[i])
        ]
        assert [leak[:2] for leak in leaks] == expected

    items_df = benchmark_df.selectExpr(
        "item_id AS item", "text AS pattern", "9L AS budget"
    )
    candidates_df = _find_candidate_ranges(
        docs_df.select(text_digest().alias("digest"), "text"), items_df, 1_000
    )
    assert candidates_df.count() <= sum(
        len(text) // len(pattern) + 2 for text in texts for pattern in patterns
    )


@pytest.mark.parametrize("n_items", [20, 1_000])
def test_corpus_is_scanned_three_times_regardless_of_benchmark_size(spark, n_items):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items = [(i, make_prose(30, i)) for i in range(n_items)]
    texts = [
        f"{make_prose(200, -i - 5_000)} {items[i][1] * (i % 2)}" for i in range(20)
    ]
    docs_df = documents(spark, texts).mapInArrow(count_rows, DOCUMENTS_SCHEMA)
    settings = LeakSettings(broadcast_bytes=2_000, filter_bytes=8_000)
    clean_df = drop_contaminated(docs_df, make_df(spark, items, ITEMS_SCHEMA), settings)
    assert collect_by_doc_id(clean_df, "text") == texts[::2]
    assert rows_read.value == 3 * len(texts)


@pytest.mark.parametrize("items", [[], [(1, "?")]])
def test_empty_or_punctuation_only_benchmark_yields_no_leaks(spark, items):
    leaks_df = find_leaks(
        documents(spark, [QUESTION]), make_df(spark, items, ITEMS_SCHEMA)
    )
    assert collect_by_doc_id(leaks_df, "leaks") == [[]]


def test_flags_contaminated_sample_documents(spark, data_dir):
    docs_df, items_df = (
        read_text_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    questions = [normalise(item.text)[0] for item in items_df.collect()]
    expected = [
        any(q in normalise(text)[0] for q in questions)
        for text in collect_by_doc_id(docs_df, "text")
    ]
    assert any(expected)
    assert (
        collect_by_doc_id(benchmark_leaks(spark, data_dir), "contaminated") == expected
    )
