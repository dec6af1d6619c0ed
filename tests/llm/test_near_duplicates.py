import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.llm import components, near_duplicates
from halfstar.llm.minhash import MinHash, merge_matching_labels
from halfstar.llm.near_duplicates import (
    NODE_BYTES,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from halfstar.llm.prefix_filter import group_by_rare_shingles
from halfstar.llm.queries import BIGRAM_MINHASH
from halfstar.llm.queries import near_duplicates as near_duplicates_query
from halfstar.llm.tables import read_text_table
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_prose,
    replace_random_words,
)
from tests.support import assert_rows, make_df

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
LABELLED_NODES_SCHEMA = "node bigint, label bigint, text string"


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(ASCII_LOWER))
    return {
        " ".join(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {""}


def reference_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_clusters(texts, width=2):
    shingle_sets = [shingle_set(text, width) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    labels = reference_connected_components(len(texts), edges)
    return [
        (i, len(shingle_sets[i]), label, label == i) for i, label in enumerate(labels)
    ]


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def make_templated_pages(n_pages):
    """Build pages with 200 shared and 40 unique words, so pairs fall below the match threshold."""
    return [
        f"{make_prose(200, 1)} {make_numbered_words(40 * i, 40 * i + 40)}"
        for i in range(n_pages)
    ]


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize(("n_shared", "similarity"), [(0, 0), (60, 0.5), (80, 0.8)])
def test_jaccard_estimate_corrects_for_hash_collisions(bits, n_shared, similarity):
    minhash = MinHash(shingle_words=1, bits=bits)
    estimates = []
    for start in range(0, 100_000, 1_000):
        texts = [make_numbered_words(i, i + 90) for i in (start, start + 90 - n_shared)]
        unpacked = minhash.unpack([minhash.sketch(text)[2] for text in texts])
        estimates += minhash.estimate(unpacked[0], unpacked[1:]).tolist()
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.025)


def test_pairs_at_threshold_share_lsh_bands_and_pass_prefilter():
    minhash = MinHash(shingle_words=1)
    shared_bands = []
    for start in range(0, 20_000, 20):
        left, right = (
            minhash.sketch(make_numbered_words(i, i + 9)) for i in (start, start + 1)
        )
        assert minhash.plausible([left[2], right[2]])(0, np.array([1]))
        shared_bands.append((left[3] == right[3]).sum())
    assert min(shared_bands) > 0
    assert np.mean(shared_bands) == pytest.approx(32 * 0.8**5, rel=0.05)


def test_merging_fully_matching_group_takes_linear_comparisons():
    compared = []

    def accept_all(node, candidates):
        compared.extend(candidates)
        return np.ones(len(candidates), dtype=bool)

    assert not merge_matching_labels(np.arange(500)[::-1], accept_all).any()
    assert len(compared) == 499


def test_connected_components_converge_quickly_on_path_and_star_graphs(
    spark, monkeypatch
):
    shuffled = random.Random(1).sample(range(200), 200)
    edges = [*zip(shuffled, shuffled[1:]), *((i, i + 1) for i in range(200, 400))]
    edges += [(i, 699) for i in range(500, 700)] * 2
    calls, original_step = [], components._step
    monkeypatch.setattr(
        components, "_step", lambda *args: calls.append(1) or original_step(*args)
    )
    roots = components.connected_components(
        make_df(spark, edges, "node bigint, root bigint")
    )
    expected = enumerate(reference_connected_components(700, edges))
    assert_rows(roots, [(node, root) for node, root in expected if node != root])
    assert len(calls) <= 14


def test_clustering_is_exact_at_threshold_and_transitive(spark):
    chain = [make_numbered_words(i, i + 46) for i in (0, 5, 10, 16)]
    texts = [
        *chain,
        "A b",
        "a\tB",
        "a b a b",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        make_prose(30_000, 1),
        replace_random_words(make_prose(30_000, 1), 300, 1),
    ]
    expected = brute_force_clusters(texts)
    assert [row[2] for row in expected[:9]] == [0, 0, 0, 3, 4, 4, 6, 7, 8]
    assert_rows(
        find_near_duplicate_groups(documents(spark, texts), BIGRAM_MINHASH), expected
    )


def test_splitting_groups_into_small_tiles_preserves_matches(spark, as_if_large):
    base = make_prose(120, 1)
    outliers = [replace_random_words(base, 9, seed) for seed in range(40)]
    texts = outliers + [
        replace_random_words(base, seed % 5, seed) for seed in range(100, 130)
    ]
    texts += [
        replace_random_words(outlier, 5, -seed) for seed, outlier in enumerate(outliers)
    ]
    result = find_near_duplicate_groups(
        documents(spark, texts), BIGRAM_MINHASH, 3 * NODE_BYTES
    )
    assert_rows(result, brute_force_clusters(texts))


def test_remaining_tiles_pair_each_leader_with_all_differently_labelled_nodes(spark):
    labels = [0] * 30 + [30, 30, 30, *range(33, 45)]
    rows = [
        (g, i, labels[i] * (g > 0), 1, i % g == 0)
        for i in range(45)
        for g in (-1, 1, 4)
    ]
    members = make_df(
        spark, rows, "group long, node long, label long, weight long, leads boolean"
    )
    tiles = near_duplicates._build_remaining_tiles(members, 4).groupBy("group", "tile")
    actual = tiles.agg(F.sort_array(F.collect_list("node"))).collect()
    cross_label_pairs = [
        (a, b) for a, b in combinations(range(45), 2) if labels[a] != labels[b]
    ]
    for step in (1, 4):
        candidates = {
            pair
            for g, _, nodes in actual
            if g == step
            for pair in combinations(nodes, 2)
        }
        assert candidates >= {
            (a, b) for a, b in cross_label_pairs if a % step == 0 or b % step == 0
        }
    assert {group for group, _, _ in actual} == {1, 4}


def test_parity_filter_keeps_all_matches_and_rejects_most_near_misses():
    minhash = MinHash(shingle_words=1)

    def passes_filter(start, n_words, n_removed, n_added):
        edited = make_numbered_words(start + n_removed, start + n_words + n_added)
        sketches = [
            minhash.sketch(text)
            for text in (make_numbered_words(start, start + n_words), edited)
        ]
        match = minhash.possible(
            np.array([s.n_shingles for s in sketches]), [s.parities for s in sketches]
        )
        return match(np.array([0]), np.array([1]))[0]

    for n in range(1, 600):
        assert passes_filter(n, n, n // 9, n // 9) and passes_filter(n, n, 0, n // 4)
    assert (
        sum(passes_filter(start, 240, 40, 40) for start in range(0, 90_000, 300)) <= 3
    )


def test_templated_pages_are_grouped_only_with_their_near_duplicates(spark, any_size):
    texts = make_templated_pages(3_000)
    texts += [replace_random_words(text, 2, i) for i, text in enumerate(texts[:5])]
    nodes = make_df(
        spark, [(i, i, text) for i, text in enumerate(texts)], LABELLED_NODES_SCHEMA
    )
    groups = group_by_rare_shingles(nodes, BIGRAM_MINHASH).groupBy("group")
    actual = groups.agg(F.sort_array(F.collect_list("node"))).collect()
    assert sorted(nodes for _, nodes in actual) == [[i, 3_000 + i] for i in range(5)]


def test_prefix_filter_has_no_false_negatives_across_sizes_and_overlaps(spark):
    spans = [(start, start + size) for size in range(1, 46) for start in range(6)]
    rows = [(i, i, make_numbered_words(*span)) for i, span in enumerate(spans)]
    groups = group_by_rare_shingles(
        make_df(spark, rows, LABELLED_NODES_SCHEMA), MinHash(shingle_words=1)
    )
    actual = groups.groupBy("group").agg(
        F.sort_array(F.collect_list(F.struct("node", "leads")))
    )
    pairs = (
        pair for _, members in actual.collect() for pair in combinations(members, 2)
    )
    candidates = {(a.node, b.node) for a, b in pairs if a.leads or b.leads}
    set_pairs = combinations(enumerate(set(range(*span)) for span in spans), 2)
    assert candidates >= {
        (i, j) for (i, a), (j, b) in set_pairs if 100 * len(a & b) >= 80 * len(a | b)
    }


@pytest.mark.parametrize("width", [2, 5])
def test_clusters_match_brute_force_on_templated_and_near_threshold_texts(spark, width):
    texts = make_templated_pages(500) + [
        make_prose(200, seed) for seed in range(2, 152)
    ]
    n_edits = 22 // width
    texts += [
        replace_random_words(text, n_edits + i % 3 - 1, i)
        for i, text in enumerate(texts[400:])
    ]
    expected = brute_force_clusters(texts, width)
    assert 100 < sum(not row[-1] for row in expected) < 250
    assert_rows(
        find_near_duplicate_groups(documents(spark, texts), MinHash(width)), expected
    )


def test_handles_empty_input_and_column_name_collisions(spark):
    colliding_cols = {
        name: F.lit(0) for name in ("key", "kept", "digest", "n_shingles", "label")
    }
    docs = documents(spark, ["a b", "A b"]).withColumns(colliding_cols)
    assert_rows(find_near_duplicate_groups(docs), [(0, 1, 0, True), (1, 1, 0, False)])
    assert find_near_duplicate_groups(docs.limit(0)).isEmpty()


def test_deduplicates_with_null_ids_duplicate_ids_and_column_name_collisions(spark):
    a, b, c, d = (make_prose(200, seed) for seed in range(4))
    expected_rows = [(2, a), (2, b), (None, c), (7, d), (8, None), (8, None), (9, "")]
    duplicate_rows = [
        (None, a),
        (5, replace_random_words(a, 2, 1)),
        (None, c),
        (7, d),
        (7, d),
    ]
    colliding_cols = {
        name: F.lit(name) for name in ("key", "stays", "count", "row", "a.b")
    }
    docs = make_df(spark, duplicate_rows + expected_rows, DOCUMENTS_SCHEMA).withColumns(
        colliding_cols
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_rows(result, [(*row, *colliding_cols) for row in expected_rows])


def test_clusters_match_brute_force_on_supplied_documents(spark, data_dir):
    texts = collect_by_doc_id(read_text_table(spark, data_dir, "documents"), "text")
    assert_rows(near_duplicates_query(spark, data_dir), brute_force_clusters(texts))
