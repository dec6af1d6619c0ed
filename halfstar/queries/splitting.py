"""Queries that sample holdout sets and ensure their users and items appear in the training set."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.relational import (
    filter_known_keys,
    anti_join_on_shared_columns,
    union_all,
)
from halfstar.operators.splitting import COVERED_KEYS, split_by, stratified_split
from halfstar.plans import holdouts
from halfstar.plans.ingest import load_export
from halfstar.sources.lines import unpack_lines
from halfstar.sources.outputs import write_all
from halfstar.sources.scratch import create_scratch_dir
from halfstar.sources.tables import read_table, read_tables


def stratified_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a reproducible 10% sample of each rating stratum and the remainder as two datasets."""
    ratings = read_table(spark, data_dir, "ratings")
    sampled, remaining = split_by(
        stratified_split(ratings, holdouts.VALIDATION_SHARE), "drawn"
    )
    saved_splits = write_all(
        {"drawn": sampled, "rest": remaining}, create_scratch_dir(spark)
    )
    return union_all(saved_splits.values()).select(
        "row_id", "rating", "stratum", "drawn"
    )


def build_dev_and_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid raw ratings to movies and split them into development and validation sets."""
    files = map(
        unpack_lines, read_tables(spark, data_dir, "rating_lines", "movie_lines")
    )
    output_dir = create_scratch_dir(spark)
    ratings, movies = load_export(spark, *files, output_dir)
    return holdouts.build_dev_and_validation(ratings, movies, output_dir).drop("row_id")


def build_train_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split rows that have a rating and a genre into encoded training and test tables."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    split_df = holdouts.build_train_and_test(ratings, movies, create_scratch_dir(spark))
    return split_df.select(
        "row_id", "user_id", "item_id", "rating", "stratum", "drawn", "side"
    )


def keep_known_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout rows whose user and item each appear in the ratings table."""
    return filter_known_keys(
        *read_tables(spark, data_dir, "holdout", "ratings"), COVERED_KEYS
    )


def holdout_not_in_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anti-join the holdout set against the ratings table on user, item, rating and timestamp."""
    holdout, ratings = read_tables(spark, data_dir, "holdout", "ratings")
    return anti_join_on_shared_columns(holdout, ratings.drop("row_id"))


def repair_holdout_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move holdout rows with an unseen user or item to the training set and return both sets."""
    ratings, holdout = read_tables(spark, data_dir, "ratings", "holdout")
    return holdouts.repair_coverage(ratings, holdout, create_scratch_dir(spark))
