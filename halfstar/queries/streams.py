"""Queries that run each streaming job over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.effects import fit_effects
from halfstar.operators.features import (
    prepare_features,
    build_release_year_lookup,
    with_rating_year,
)
from halfstar.operators.tags import Vocabulary
from halfstar.plans.comparison import train_effects, train_trees
from halfstar.sources.lines import unpack_files
from halfstar.sources.outputs import read_stored_table
from halfstar.sources.scratch import create_scratch_dir
from halfstar.sources.tables import read_table, read_tables, table_path
from halfstar.streaming import jobs
from halfstar.streaming.sources import read_feed_stream, read_line_stream


def stream_load_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw rating files on arrival and return the valid rows with their source file name."""
    landing_dir = unpack_files(read_table(spark, data_dir, "rating_lines"))
    output_dir = create_scratch_dir(spark)
    jobs.start_ingestion(
        read_line_stream(spark, landing_dir, in_parts=True), output_dir
    ).awaitTermination()
    return read_stored_table(spark, f"{output_dir}/rows")


def stream_prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add year features and genre indicators to feed messages, using the training vocabulary."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    vocabulary = Vocabulary.of_rated(ratings, movies)
    output_dir = create_scratch_dir(spark)
    jobs.start_features(
        _read_feed_stream(spark, data_dir), vocabulary, movies, output_dir
    ).awaitTermination()
    return vocabulary.pack(read_stored_table(spark, f"{output_dir}/rows"))


def stream_item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's rating count, mean and effect across historical ratings and the feed."""
    ratings = read_table(spark, data_dir, "ratings")
    output_dir = create_scratch_dir(spark)
    jobs.start_item_effects(
        _read_feed_stream(spark, data_dir), ratings, output_dir
    ).awaitTermination()
    return jobs.read_item_effects(spark, output_dir)


def stream_daily_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed ratings per genre and event date, including late arrivals."""
    movies = read_table(spark, data_dir, "movies")
    output_dir = create_scratch_dir(spark)
    jobs.start_daily_genre_counts(
        _read_feed_stream(spark, data_dir), movies, output_dir
    ).awaitTermination()
    return jobs.read_daily_genre_counts(spark, output_dir)


def stream_score_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the full additive effects model, then score each feed message."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    output_dir = create_scratch_dir(spark)
    model = train_effects(
        with_rating_year(ratings),
        f"{output_dir}/model",
        build_release_year_lookup(movies),
    )
    jobs.start_effect_scoring(
        _read_feed_stream(spark, data_dir), model, movies, output_dir
    ).awaitTermination()
    return read_stored_table(spark, f"{output_dir}/rows")


def stream_daily_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the item and user effects model's feed RMSE with the target for each arrival date."""
    model = fit_effects(read_table(spark, data_dir, "ratings"))
    output_dir = create_scratch_dir(spark)
    jobs.start_daily_error(
        _read_feed_stream(spark, data_dir), model, output_dir
    ).awaitTermination()
    return jobs.read_daily_error(spark, output_dir)


def stream_score_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the boosted tree model, then mean-encode and score each feed message."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    vocabulary = Vocabulary.of_rated(ratings, movies)
    output_dir = create_scratch_dir(spark)
    train_df = prepare_features(ratings, vocabulary, movies)
    model = train_trees(train_df, vocabulary, f"{output_dir}/model")
    jobs.start_boosted_scoring(
        _read_feed_stream(spark, data_dir), model, movies, output_dir
    ).awaitTermination()
    return read_stored_table(spark, f"{output_dir}/rows")


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_stream(spark, table_path(data_dir, "rating_feed"))
