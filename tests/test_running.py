"""Tests for running sums, quantiles and derived statistics on skewed data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.operators import running
from halfstar.operators.running import RANGE_COLUMN, group_quantiles
from halfstar.operators.summaries import group_stats
from halfstar.plans.outliers import audit_outliers
from halfstar.session import session_settings
from halfstar.sources.outputs import read_stored_table
from tests.support import assert_rows, make_df


@pytest.fixture
def many_ranges(spark, as_if_large):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_median_of_skewed_high_cardinality_group_is_computed_across_partitions(
    spark, many_ranges, monkeypatch
):
    rng = random.Random(1)
    tables = []
    materialize = running.materialize
    monkeypatch.setattr(
        running, "materialize", lambda df: tables.append(materialize(df)) or tables[-1]
    )
    sizes = {None: 700, 0: 1, 1: 2, 2: 6_000, 3: 5}
    groups = {key: [rng.gauss() for _ in range(size)] for key, size in sizes.items()}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    result = group_stats(
        make_df(spark, [*rows, (4, None)], "g bigint, x double"), ["g"], "x"
    )
    stat_fns = len, np.mean, np.median, min, max
    assert_rows(
        result,
        [(key, *(f(values) for f in stat_fns)) for key, values in groups.items()],
    )
    (partitioned,) = tables
    assert (
        partitioned.groupBy(RANGE_COLUMN).count().agg(F.max("count")).first()[0] < 1_500
    )


def test_weighted_quantiles_match_quantiles_of_repeated_rows(spark, many_ranges):
    rng = random.Random(2)
    probs = {"q0": 0, "q1": 0.1, "q2": 0.75, "q3": 1}
    rows = [
        (rng.choice("aab"), rng.randrange(40), rng.randint(1, 9)) for _ in range(90)
    ]
    df = make_df(spark, rows, "g string, x int, w int")
    repeated = {
        key: [x for g, x, w in rows if g == key for _ in range(w)] for key in "ab"
    }
    expected = [
        (key, *np.quantile(values, [*probs.values()]))
        for key, values in repeated.items()
    ]
    assert_rows(
        group_quantiles(df, ["g"], "x", probs, "w").select("g", *probs), expected
    )


def test_outliers_are_counted_and_stored(spark, tmp_path):
    ratings_by_user = {None: [0.5, 3, 3, 3.5, 3.5, 5, None], 1: [2], 2: [None]}
    pairs = (
        (user, rating)
        for user, ratings in ratings_by_user.items()
        for rating in ratings
    )
    rows = [(row_id, *pair, 3.0) for row_id, pair in enumerate(pairs)]
    scored = make_df(
        spark, rows, "row_id bigint, user_id bigint, rating double, prediction double"
    )
    expected = [(None, 6, -2.5, 0.0, 0.25, 0.5, 2.0, 1, 1), (1, 1, *[-1.0] * 5, 0, 0)]
    assert_rows(audit_outliers(scored, str(tmp_path)), expected)
    stored = read_stored_table(spark, f"{tmp_path}/outliers")
    assert_rows(stored.select("row_id", "residual"), [(0, -2.5), (5, 2.0)])
