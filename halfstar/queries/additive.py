"""Queries that fit additive models on the ratings table and evaluate them on the holdout set."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import diagnostics, effects, experiments
from halfstar.models.effects import FULL_KEYS, ID_KEYS, fit_effects
from halfstar.models.evaluation import residuals
from halfstar.models.indicators import IndicatorModel, fit_indicators
from halfstar.operators.features import build_release_year_lookup, with_rating_year
from halfstar.operators.lookups import Lookup
from halfstar.operators.relational import union_labelled
from halfstar.plans import comparison, outliers
from halfstar.sources.lines import unpack_lines
from halfstar.sources.scratch import create_scratch_dir
from halfstar.sources.tables import ENTITY_KEYS, read_table, read_tables


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mean and its holdout RMSE as a constant prediction."""
    return effects.evaluate_mean_baseline(
        *read_tables(spark, data_dir, "ratings", "holdout")
    )


def item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's effect: its average deviation from the global mean rating."""
    return fit_effects(read_table(spark, data_dir, "ratings"), ["item_id"]).table(
        "item_id"
    )


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's effect (bias) after removing item effects."""
    return fit_effects(read_table(spark, data_dir, "ratings")).table("user_id")


def release_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release year's effect after removing item and user effects."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    model = fit_effects(
        ratings, [*ID_KEYS, "release_year"], build_release_year_lookup(movies)
    )
    return model.table("release_year")


def rating_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating year's effect after removing item, user and release-year effects."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    model = fit_effects(
        with_rating_year(ratings), FULL_KEYS, build_release_year_lookup(movies)
    )
    return model.table("rating_year")


def genre_combination_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre combination's effect after removing item and user effects."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    model = fit_effects(
        ratings, [*ID_KEYS, "genres"], Lookup.of(movies.drop("title"), "item_id")
    )
    return model.table("genres")


def smooth_date_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and smoothed daily mean residuals of the item-user model."""
    ratings = read_table(spark, data_dir, "ratings")
    return effects.smooth_date_effect(fit_effects(ratings).predict(ratings))


def backfit_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item and user effects after ten backfitting iterations."""
    model = effects.backfit_effects(read_table(spark, data_dir, "ratings"))
    tables = {
        entity: model.table(key).withColumnRenamed(key, "entity_id")
        for entity, key in ENTITY_KEYS.items()
    }
    return union_labelled(tables, "entity")


def fit_indicator_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model on item, user, year and genre indicators and return its saved weights."""
    model_dir = create_scratch_dir(spark)
    fit_indicators(*read_tables(spark, data_dir, "ratings", "movies")).save(
        spark, model_dir
    )
    return IndicatorModel.load(spark, model_dir).terms()


def predict_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the additive model, then score the holdout set at each of its four depths."""
    ratings, holdout, movies = read_tables(
        spark, data_dir, "ratings", "holdout", "movies"
    )
    year_lookup = build_release_year_lookup(movies)
    model = comparison.train_effects(
        with_rating_year(ratings), create_scratch_dir(spark), year_lookup
    )
    scored = model.predict_depths(with_rating_year(holdout), year_lookup).selectExpr(
        "row_id",
        "rating",
        "pred_1 AS pred_item",
        "pred_2 AS pred_user",
        "pred_3 AS pred_release",
        "pred_4 AS pred_year",
    )
    return residuals(scored, ["pred_year"])


def compare_effect_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the mean baseline and the four additive models by holdout RMSE."""
    tables = read_tables(spark, data_dir, "ratings", "holdout", "movies")
    return comparison.compare_effect_models(*tables, create_scratch_dir(spark))


def validate_best_effect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model depth with the lowest holdout RMSE and evaluate it on the validation set."""
    tables = read_tables(spark, data_dir, "ratings", "holdout", "movies")
    validation_files = unpack_lines(read_table(spark, data_dir, "validation_lines"))
    return comparison.validate_best_effects(
        *tables, validation_files, create_scratch_dir(spark)
    )


def error_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item-user model's holdout error by genre."""
    ratings, holdout, movies = read_tables(
        spark, data_dir, "ratings", "holdout", "movies"
    )
    return diagnostics.error_by_genre(fit_effects(ratings).predict(holdout), movies)


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item-user model's holdout RMSE, bucketed by item and user training counts."""
    ratings, holdout = read_tables(spark, data_dir, "ratings", "holdout")
    return diagnostics.error_by_support(fit_effects(ratings), holdout)


def audit_unseen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout ratings with an item, user or year unseen in training; evaluate the rest."""
    tables = read_tables(spark, data_dir, "ratings", "holdout", "movies")
    return comparison.audit_unseen_keys(*tables, create_scratch_dir(spark))


def audit_rating_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user residual quartiles and outlier counts for the full model."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    ratings_with_year = with_rating_year(ratings)
    year_lookup = build_release_year_lookup(movies)
    scored = fit_effects(ratings_with_year, FULL_KEYS, year_lookup).predict(
        ratings_with_year, year_lookup
    )
    return outliers.audit_outliers(scored, create_scratch_dir(spark))


def encoding_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how target leakage from holdout-derived item and user means understates RMSE."""
    return diagnostics.measure_encoding_leakage(
        *read_tables(spark, data_dir, "ratings", "holdout")
    )


def shrinkage_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item-user model's holdout RMSE for each regularization penalty from 0 to 10."""
    return experiments.shrinkage_sweep(
        *read_tables(spark, data_dir, "ratings", "holdout")
    )


def sampled_effect_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item-user model's holdout error when fitted on 20, 50 and 100% of the ratings."""
    return experiments.evaluate_sampled_fits(
        *read_tables(spark, data_dir, "ratings", "holdout")
    )


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating year's RMSE using models fitted on all prior years."""
    return experiments.yearly_backtest(read_table(spark, data_dir, "ratings"))
