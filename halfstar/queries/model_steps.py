"""Standalone queries for each splitting, encoding and evaluation step, named after the step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.dates import epoch_year
from halfstar.models import evaluation
from halfstar.models.effects import fit_effects
from halfstar.operators import features, splitting
from halfstar.operators.summaries import group_counts
from halfstar.operators.tags import Vocabulary
from halfstar.plans.holdouts import TEST_SHARE
from halfstar.sources.csv_files import read_validation
from halfstar.sources.lines import unpack_lines
from halfstar.sources.tables import read_table, read_tables

# Inclusive start year for the time-based holdout set.
FIRST_HELD_OUT_YEAR = 2008


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sampled and unsampled rows per stratum and rating for a 20% stratified sample."""
    flagged = splitting.stratified_split(
        read_table(spark, data_dir, "ratings"), TEST_SHARE
    )
    return group_counts(flagged, ["stratum", "rating", "drawn"])


def covered_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag recent ratings as held out if their user and item each appear in the remaining rows."""
    is_recent = (epoch_year("ts") >= FIRST_HELD_OUT_YEAR).eqNullSafe(True)
    ratings = read_table(spark, data_dir, "ratings")
    return splitting.covered_holdout(ratings.withColumn("drawn", is_recent))


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive year and genre features from the validation records, using the training vocabulary."""
    vocabulary = Vocabulary.of_rated(*read_tables(spark, data_dir, "ratings", "movies"))
    records = read_validation(
        spark, unpack_lines(read_table(spark, data_dir, "validation_lines"))
    )
    return vocabulary.pack(features.prepare_features(records.rows, vocabulary))


def mean_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-encode the holdout set on its own ratings. For analysis only: this leaks the target."""
    holdout = read_table(spark, data_dir, "holdout")
    return features.mean_encode(holdout, fit_on=holdout)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a label and feature array for each holdout rating, using the training feature order."""
    ratings, holdout, movies = read_tables(
        spark, data_dir, "ratings", "holdout", "movies"
    )
    vocabulary = Vocabulary.of_rated(ratings, movies)
    wide_df = features.prepare_features(
        features.mean_encode(holdout, ratings), vocabulary, movies
    )
    return features.assemble_features(wide_df, features.get_feature_names(vocabulary))


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item and user effects model's residual for each training row."""
    ratings = read_table(spark, data_dir, "ratings")
    return evaluation.residuals(fit_effects(ratings).predict(ratings), ["prediction"])


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item and user effects model's holdout RMSE and unseen-key row count per rating."""
    ratings, holdout = read_tables(spark, data_dir, "ratings", "holdout")
    scored = fit_effects(ratings).predict(holdout, strict=True)
    return scored.groupBy("rating").agg(
        F.count("*").alias("n"), *evaluation.error_metrics()
    )


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the item-mean and user-mean baselines, fitted on the training set, by holdout RMSE."""
    encoded = features.mean_encode(*read_tables(spark, data_dir, "holdout", "ratings"))
    methods = {name: name for name in features.MEAN_FEATURES.values()}
    return evaluation.build_leaderboard(
        evaluation.evaluate_methods(encoded, methods), list(methods)
    )
