import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.operators import distributions, ranking, sketches, summaries
from halfstar.queries import exploring
from halfstar.queries.common_sql import VIEWS
from halfstar.session import session_settings
from halfstar.sources.tables import ENTITY_KEYS
from tests.support import assert_rows, make_df, fetch_sql_rows


def make_numeric_df(spark, values):
    return make_df(spark, [(value,) for value in values], "x double")


@pytest.mark.parametrize(
    ("values", "summary"),
    [
        ([10, 1, None, 3, 2], (4, 1.0, 1.75, 2.5, 4.0, 4.75, 10.0)),
        ([5], (1, *[5.0] * 6)),
        ([None], (0, *[None] * 6)),
    ],
)
def test_six_number_summary(spark, any_size, values, summary):
    assert_rows(
        distributions.six_number_summary(make_numeric_df(spark, values), "x"), [summary]
    )


def test_quartiles_and_ranks_are_exact_across_range_partitions(spark, as_if_large):
    rng = random.Random(1)
    values = [3.0 if rng.random() < 1 / 3 else rng.uniform(0, 9) for _ in range(2_002)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        summary = distributions.six_number_summary(make_numeric_df(spark, values), "x")
        ranked = ranking.rank_rows(make_numeric_df(spark, set(values)), [F.desc("x")])
    assert_rows(
        summary.select("q1", "median_value", "q3"),
        [np.percentile(values, [25, 50, 75])],
    )
    descending = sorted(set(values), reverse=True)
    assert_rows(ranked.select("place", "x"), enumerate(descending, 1))


def test_histogram_bins_are_left_closed(spark):
    bins = distributions.histogram(
        make_numeric_df(spark, [0, 0.3, 0.1 + 0.2, 1.2, None, math.nan]), "x", 4
    )
    assert_rows(
        bins, [(1, 0.0, 0.3, 1), (2, 0.3, 0.6, 2), (3, 0.6, 0.9, 0), (4, 0.9, 1.2, 1)]
    )


def test_histograms_handle_constant_and_all_null_columns(spark):
    assert_rows(
        distributions.histogram(make_numeric_df(spark, [2, 2]), "x"), [(1, 2.0, 2.0, 2)]
    )
    assert_rows(distributions.histogram(make_numeric_df(spark, [None]), "x"), [])
    assert_rows(
        distributions.histogram_by_width(make_numeric_df(spark, [None]), "x", 1), []
    )


def test_log_histogram_reports_edges_on_original_scale(spark):
    bins = distributions.log_histogram(
        make_numeric_df(spark, [-1, 0, 1, 10, 99, 1000]), "x", 3
    )
    assert_rows(bins, [(1, 1.0, 10.0, 1), (2, 10.0, 100.0, 2), (3, 100.0, 1000.0, 1)])


def test_fixed_width_bins_are_centred_and_right_closed(spark):
    bins = distributions.histogram_by_width(
        make_numeric_df(spark, [-0.9, 1, 5.1, 7]), "x", 2
    )
    assert_rows(bins, [(0.0, 2), (2.0, 0), (4.0, 0), (6.0, 2)])


def test_ranking_breaks_ties_by_ascending_key_with_nulls_last(spark, any_size):
    df = make_numeric_df(spark, [None, None, 9, 9, 8, 8, 1, 7, 7, 7])
    expected = [(1, 7.0, 3), (2, 8.0, 2), (3, 9.0, 2), (4, None, 2), (5, 1.0, 1)]
    assert_rows(ranking.rank_by_frequency(df, "x").select("place", "x", "n"), expected)
    assert_rows(ranking.top_k(df, ["x"], 3), expected[:3])
    assert_rows(ranking.first_k_groups(df, "x", 2), [(1, 7.0, 3), (2, 1.0, 1)])


def test_null_counts_include_nan_and_distinct_counts_include_null(spark):
    rows = [(None, "", 2), (math.nan, None, 3), (1.0, "", 5)]
    df = make_df(spark, rows, "x double, y string, n int")
    assert_rows(summaries.null_counts(df), [("x", 2), ("y", 1), ("n", 0)])
    assert_rows(summaries.null_counts(df, weight="n"), [("x", 5), ("y", 3)])
    assert_rows(
        summaries.distinct_counts({name: df.select(name) for name in "xy"}), [(3, 2)]
    )


def test_weighted_median_interpolates_between_middle_values(spark):
    rows = [("a", 1.0, 2), ("a", 4.0, 1), ("a", 5.0, 1)]
    counts = make_df(spark, rows, "g string, rating double, n int")
    assert_rows(
        summaries.group_stats(counts, ["g"], weight="n"),
        [("a", 4, 2.75, 2.5, 1.0, 5.0)],
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    query = (
        f"{VIEWS} SELECT rating_year, user_id, item_id FROM log WHERE ts IS NOT NULL"
    )
    rows = fetch_sql_rows(query, folder)
    estimates = exploring.approx_distinct_by_year(spark, folder).collect()
    assert {row.rating_year for row in estimates} == {row[0] for row in rows}
    for year, n, *approx_counts in estimates:
        yearly = [row for row in rows if row[0] == year]
        cumulative = [row for row in rows if row[0] <= year]
        ids = [
            {row[i] for row in subset} - {None}
            for subset in (yearly, cumulative)
            for i in (1, 2)
        ]
        assert n == len(yearly)
        assert approx_counts == pytest.approx(list(map(len, ids)), rel=0.05, abs=2)


def test_sketches_meet_error_bounds_when_cardinality_exceeds_capacity(spark):
    n_rows = 600_000
    ratings = spark.range(n_rows, numPartitions=8).selectExpr(
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 ELSE id END AS user_id",
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 3 = 1 THEN -3 ELSE id END AS item_id",
        "0L AS ts",
    )
    heavy_hitters = sorted(sketches.find_heavy_hitters(ratings, ENTITY_KEYS).collect())
    assert [row[:2] for row in heavy_hitters] == [("item", -3), ("user", -1)]
    estimates = [row.n_estimate for row in heavy_hitters]
    assert estimates == pytest.approx([n_rows / 3, n_rows / 200], abs=n_rows / 1000)
    assert sketches.estimate_distinct_by_year(ratings).first().n_items == pytest.approx(
        n_rows / 3, rel=0.05
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_finds_all_heavy_hitters(spark, request, folder):
    folder = request.getfixturevalue(folder)
    estimates = exploring.approx_heavy_keys(spark, folder).collect()
    for entity, key in ENTITY_KEYS.items():
        counts = dict(
            fetch_sql_rows(f"SELECT {key}, count(*) FROM ratings GROUP BY 1", folder)
        )
        total = sum(counts.values())
        heavy_hitters = {
            row.entity_id: row for row in estimates if row.entity == entity
        }
        assert {id_ for id_, n in counts.items() if n >= 0.005 * total} - {None} <= set(
            heavy_hitters
        )
        for id_, row in heavy_hitters.items():
            assert id_ is not None and counts[id_] >= 0.004 * total
            assert abs(row.n_estimate - counts[id_]) <= 0.001 * total
            assert row.n_total == total


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    for row in exploring.approx_mean_quartiles(spark, data_dir).collect():
        query = f"SELECT avg(rating) FROM ratings GROUP BY {ENTITY_KEYS[row.entity]}"
        means = sorted(
            mean for (mean,) in fetch_sql_rows(query, data_dir) if mean is not None
        )
        assert (row.n_keys, row.min_value, row.max_value) == (
            len(means),
            means[0],
            means[-1],
        )
        assert row.mean_value == pytest.approx(np.mean(means))
        for name, prob in distributions.QUARTILES.items():
            low = math.floor((prob - 0.001) * len(means)) - 1
            high = math.ceil((prob + 0.001) * len(means))
            assert means[low] <= row[name] <= means[high]
