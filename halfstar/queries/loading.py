"""Queries that ingest ratings and movies into typed tables and update them incrementally."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.relational import enrich_ratings
from halfstar.plans import ingest
from halfstar.plans.deliveries import CurrentRatings, RatingLog, split_feed_by_month
from halfstar.sources import csv_files
from halfstar.sources.lines import unpack_lines
from halfstar.sources.raw import audit_rating_lines
from halfstar.sources.scratch import create_scratch_dir
from halfstar.sources.tables import read_table, read_tables


def load_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw rating files into a typed table, quarantining invalid lines."""
    files = unpack_lines(read_table(spark, data_dir, "rating_lines"))
    return ingest.load_ratings(spark, files, create_scratch_dir(spark))


def load_catalogue_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw catalogue as one row per item, quarantining invalid and conflicting lines."""
    files = unpack_lines(read_table(spark, data_dir, "movie_lines"))
    return ingest.load_catalogue(spark, files, create_scratch_dir(spark))


def audit_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid lines, and invalid lines by error type, for each raw rating file."""
    return audit_rating_lines(read_table(spark, data_dir, "rating_lines"))


def load_validation_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the validation CSV files into a typed table, quarantining malformed lines."""
    files = unpack_lines(read_table(spark, data_dir, "validation_lines"))
    return ingest.load_validation(spark, files, create_scratch_dir(spark))


def profile_validation_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and missing-value count of each validation CSV column."""
    files = unpack_lines(read_table(spark, data_dir, "validation_lines"))
    records = csv_files.read_text_records(
        spark, files, csv_files.VALIDATION_FIELDS.names
    ).rows
    return csv_files.profile_text_columns(records)


def holdout_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched holdout set to CSV and read it back. The round trip is lossless."""
    enriched = enrich_ratings(*read_tables(spark, data_dir, "holdout", "movies"))
    csv_path = f"{create_scratch_dir(spark)}/holdout"
    csv_files.write_csv(enriched, csv_path)
    return csv_files.read_csv(spark, csv_path, enriched.schema)


def append_feed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deduplicated feed messages in monthly batches and return the stored rating log."""
    ratings, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    rating_log = RatingLog(spark, create_scratch_dir(spark))
    rating_log.start_from(ratings)
    for month, batch in split_feed_by_month(feed):
        rating_log.append(month, batch)
    return rating_log.read()


def upsert_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed in monthly batches and return the latest rating per user and item."""
    ratings, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    current_ratings = CurrentRatings(spark, create_scratch_dir(spark))
    current_ratings.start_from(ratings)
    for month, batch in split_feed_by_month(feed):
        current_ratings.merge(month, batch)
    current_ratings.compact()
    return current_ratings.read()
