"""Feature preparation queries: catalogue enrichment, years, genre indicators and mean encoding."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.titles import clean_title, release_year
from halfstar.operators import features, relational
from halfstar.operators.tags import Vocabulary, explode_tags
from halfstar.plans import encoding
from halfstar.sources.scratch import create_scratch_dir
from halfstar.sources.tables import read_table, read_tables

# Wide-table column positions to spot-check: user ID, item ID, rating and three genres.
SPOT_CHECK_POSITIONS = (1, 2, 3, 8, 15, 24)


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the movie title and genres to each rating. Both are null for unmatched items."""
    return relational.enrich_ratings(*read_tables(spark, data_dir, "ratings", "movies"))


def parse_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each movie title into a clean title and a release year."""
    return read_table(spark, data_dir, "movies").select(
        "item_id",
        clean_title("title").alias("clean_title"),
        release_year("title").alias("release_year"),
    )


def derive_rating_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each rating's timestamp with its year and extract the release year from the title."""
    ratings_with_years = features.with_years(
        *read_tables(spark, data_dir, "ratings", "movies")
    )
    return ratings_with_years.select(
        "row_id",
        "user_id",
        "item_id",
        "rating",
        "clean_title",
        "genres",
        *features.YEAR_FEATURES
    )


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the genres string into long format, with one row per rating and genre token."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    exploded = explode_tags(relational.enrich_ratings(ratings, movies.drop("title")))
    return exploded.select(
        "row_id", "piece_no", "user_id", "item_id", "rating", "genre"
    )


def encode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide table and return its multi-hot genre indicators for ratings with a genre."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    vocabulary, wide_df = encoding.write_wide_table(
        ratings, movies, create_scratch_dir(spark)
    )
    return vocabulary.pack(wide_df)


def preview_feature_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the columns at ``SPOT_CHECK_POSITIONS`` for the wide table's first six rows."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    vocabulary = Vocabulary.of_rated(ratings, movies)
    wide_df = features.preview_wide_rows(ratings, vocabulary, movies)
    unpivoted = relational.unpivot_by_position(wide_df, SPOT_CHECK_POSITIONS)
    return unpivoted.replace(
        dict(zip(vocabulary.columns, vocabulary.genres)), subset=["column_name"]
    )


def prepare_holdout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add year features and genre indicators to each holdout row, using the training vocabulary."""
    ratings, holdout, movies = read_tables(
        spark, data_dir, "ratings", "holdout", "movies"
    )
    vocabulary = Vocabulary.of_rated(ratings, movies)
    return vocabulary.pack(features.prepare_features(holdout, vocabulary, movies))


def user_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count and mean rating per genre."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return features.user_genre_profiles(
        ratings, movies, Vocabulary.of_rated(ratings, movies)
    )


def mean_encode_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the item and user mean ratings to each training row."""
    ratings = read_table(spark, data_dir, "ratings").drop("ts")
    return features.mean_encode(ratings, fit_on=ratings)


def mean_encode_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add item and user mean ratings to each holdout row, fitted on the training set only."""
    ratings, holdout = read_tables(spark, data_dir, "ratings", "holdout")
    return features.mean_encode(holdout.drop("ts"), fit_on=ratings)


def build_point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time rating counts and means for each training and holdout row."""
    ratings, holdout = read_tables(spark, data_dir, "ratings", "holdout")
    tables = encoding.write_point_in_time_tables(
        ratings, holdout, create_scratch_dir(spark)
    )
    combined = relational.union_labelled(
        dict(zip(("ratings", "holdout"), tables)), "source"
    )
    return combined.drop("user_id", "item_id", "ts")


def assemble_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a label and feature array for each training rating and save the feature names."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return encoding.assemble_model_input(ratings, movies, create_scratch_dir(spark))
