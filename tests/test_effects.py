import math

import pytest
from pyspark.sql import functions as F

from halfstar.models import experiments
from halfstar.models.effects import (
    FULL_KEYS,
    METHODS,
    EffectsModel,
    backfit_effects,
    fit_effects,
    evaluate_mean_baseline,
    smooth_date_effect,
)
from halfstar.models.evaluation import build_leaderboard, evaluate_methods, rmse
from halfstar.sources.tables import read_table
from tests.support import assert_rows, make_df

DATED_RATINGS_SCHEMA = (
    "user_id bigint, item_id bigint, rating double, release_year int, rating_year int"
)
TRAIN = [
    (1, 10, 5.0, 1995, 2000),
    (1, 20, 3.0, 1990, 2000),
    (2, 10, 4.0, 1995, 2001),
    (2, 30, 2.0, 1995, 2001),
    (3, 20, 4.0, 1990, 2000),
    (3, 30, 3.0, 1995, 2001),
    (4, 40, None, 1980, 1999),
]
TEST = [(1, 30, 2.0, 1995, 2001), (2, 20, 3.0, 1990, 2000), (3, 10, 5.0, 1995, 2000)]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("effects"))
    fit_effects(make_df(spark, TRAIN, DATED_RATINGS_SCHEMA), FULL_KEYS).save(
        spark, model_dir
    )
    return EffectsModel.load(spark, model_dir)


def test_effects_match_hand_computed_values(model):
    assert model.mean == 3.5
    assert_rows(model.table("item_id"), [(10, 2, 1.0), (20, 2, 0.0), (30, 2, -1.0)])
    assert_rows(model.table("user_id"), [(1, 2, 0.0), (2, 2, -0.5), (3, 2, 0.5)])
    assert_rows(model.table("release_year"), [(1990, 2, -0.25), (1995, 4, 0.125)])
    assert_rows(model.table("rating_year"), [(2000, 3, 0.125), (2001, 3, -0.125)])


def test_predictions_are_unclamped_and_unseen_keys_have_zero_effect(spark, model):
    test_df = make_df(spark, [*TEST, (4, None, None, 1980, 2000)], DATED_RATINGS_SCHEMA)
    predictions = model.predict(test_df).select("user_id", "prediction")
    assert_rows(predictions, [(1, 2.5), (2, 2.875), (3, 5.25), (4, 3.625)])


def test_leaderboard_ranks_nested_models_by_rmse(spark, model):
    leaderboard = build_leaderboard(
        model.errors(make_df(spark, TEST, DATED_RATINGS_SCHEMA)), METHODS
    )
    expected_rmse = [1.258306, 0.5, 0.288675, 0.395285, 0.330719]
    rounded_df = leaderboard.select("method", F.round("rmse", 6), "place")
    assert_rows(rounded_df, zip(METHODS, expected_rmse, [5, 4, 1, 3, 2]))


def test_rmse_values_equal_to_nine_decimals_are_tied(spark):
    rows = [("a", 0.5), ("z", 0.5 + 1e-12), ("m", None)]
    errors = make_df(spark, rows, "method string, rmse double")
    assert_rows(
        build_leaderboard(errors, "mza").drop("rmse"), [("z", 1), ("a", 2), ("m", 3)]
    )


def test_regularization_shrinks_effects(spark):
    regularized_model = fit_effects(
        make_df(spark, TRAIN, DATED_RATINGS_SCHEMA), ["item_id"], penalty=2
    )
    assert_rows(
        regularized_model.table("item_id"), [(10, 2, 0.5), (20, 2, 0.0), (30, 2, -0.5)]
    )


def test_no_predictions_without_training_ratings(spark):
    train_df = make_df(spark, TRAIN[-1:], DATED_RATINGS_SCHEMA)
    test_df = make_df(spark, TEST, DATED_RATINGS_SCHEMA)
    assert_rows(evaluate_mean_baseline(train_df, test_df), [(0, None, 3, 0, None)])
    errors = fit_effects(train_df, FULL_KEYS).errors(test_df)
    assert_rows(errors, [(method, 0, 3, None) for method in METHODS])


def test_backfitting_matches_single_pass_fit_then_reduces_rmse(spark, odd_dir):
    ratings = read_table(spark, odd_dir, "ratings")
    models = [
        fit_effects(ratings),
        *[backfit_effects(ratings, n_sweeps) for n_sweeps in (1, 2, 3)],
    ]
    baseline_rmse, *backfit_rmse = [
        model.predict(ratings).agg(rmse()).first()[0] for model in models
    ]
    assert backfit_rmse[0] == pytest.approx(baseline_rmse)
    assert backfit_rmse[0] > backfit_rmse[1] > backfit_rmse[2]


def test_date_smoothing_weights_by_calendar_distance(spark):
    rows = [
        (day * 86_400, rating, 3.0)
        for day, rating in [(0, 4), (0, 5), (2, 1), (5, 3.5)]
    ]
    scored_df = make_df(
        spark, [*rows, (None, 5, 3)], "ts bigint, rating double, prediction double"
    )
    smoothed_df = smooth_date_effect(scored_df, reach_days=2).drop("rating_date")
    assert_rows(
        smoothed_df, [(2, 1.5, (9 - 2) / 7), (1, -2.0, (3 - 6) / 5), (1, 0.5, 0.5)]
    )


@pytest.mark.parametrize("times", [[], [None], [5, 6]])
def test_backtest_is_empty_with_fewer_than_two_years(spark, times):
    rows = [(1, 1, 3.0, ts) for ts in times]
    ratings = make_df(
        spark, rows, "user_id bigint, item_id bigint, rating double, ts bigint"
    )
    assert experiments.yearly_backtest(ratings).isEmpty()


def test_null_predictions_are_counted_separately(spark):
    scored_df = make_df(
        spark, [(3.0, 2.0), (4.0, None), (None, 1.0)], "rating double, guess double"
    )
    assert_rows(
        evaluate_methods(scored_df, {"guessing": "guess"}), [("guessing", 1, 1, 1.0)]
    )
