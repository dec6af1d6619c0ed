"""Schemas and readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")
ENTITY_KEYS = {"item": "item_id", "user": "user_id"}
# Minimum number of ratings for an item or user to have sufficient support.
MIN_RATINGS = {"item": 10, "user": 20}

RATINGS_SCHEMA = (
    "row_id bigint, user_id bigint, item_id bigint, rating double, ts bigint"
)
SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "holdout": RATINGS_SCHEMA,
    "rating_feed": f"{RATINGS_SCHEMA}, arrived_ts bigint",
    "movies": "item_id bigint, title string, genres string",
    "rating_lines": "line_no bigint, file_name string, line string",
    "movie_lines": "line_no bigint, line string",
    "validation_lines": "line_no bigint, file_name string, line string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]
