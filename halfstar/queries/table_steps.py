"""Single-step read, transform and join queries, each named after its operation.

These queries serve as usage examples. They apply the same operators as the larger jobs to other
parts of the data, mostly the rating feed and the holdout set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions import dates, text, titles
from halfstar.functions.genres import NO_GENRE_MARKER
from halfstar.operators import lookups, relational, tags
from halfstar.operators.splitting import COVERED_KEYS
from halfstar.operators.summaries import group_counts, group_means
from halfstar.sources import csv_files, raw
from halfstar.sources.lines import unpack_lines
from halfstar.sources.scratch import create_scratch_dir
from halfstar.sources.tables import ENTITY_KEYS, read_table, read_tables


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw rating line into typed values or a rejection reason."""
    path = unpack_lines(read_table(spark, data_dir, "rating_lines"))
    valid, rejected = raw.read_ratings(spark, path)
    return valid.unionByName(rejected, allowMissingColumns=True)


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw catalogue line into three fields, without validating ids."""
    path = unpack_lines(read_table(spark, data_dir, "movie_lines"))
    return raw.read_items(spark, path).drop("line")


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the movies table to CSV and read it back."""
    movies = read_table(spark, data_dir, "movies")
    path = f"{create_scratch_dir(spark)}/movies"
    csv_files.write_csv(movies, path)
    return csv_files.read_csv(spark, path, movies.schema)


def read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the feed through CSV with schema inference, then cast to its declared schema."""
    feed = read_table(spark, data_dir, "rating_feed")
    path = f"{create_scratch_dir(spark)}/feed"
    csv_files.write_csv(feed, path)
    return relational.conform_schema(csv_files.read_csv(spark, path), feed.schema)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the first four fields of each raw rating line, using null for unparseable values."""
    fields = text.split_literal("line", raw.SEPARATOR)
    trimmed_fields = [F.trim(F.get(fields, i)) for i in range(len(raw.RATING_FIELDS))]
    lines = read_table(spark, data_dir, "rating_lines")
    return relational.conform_schema(lines.select(*trimmed_fields), raw.RATING_FIELDS)


def replace_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make raw rating lines tab-separated for tools that need a single-character delimiter."""
    lines = read_table(spark, data_dir, "rating_lines")
    return lines.withColumn("line", F.regexp_replace("line", raw.SEPARATOR, "\t"))


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each rating's arrival delay, in seconds, to the feed."""
    return read_table(spark, data_dir, "rating_feed").withColumn(
        "delay", F.expr("arrived_ts - ts")
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop timestamp and title from the enriched holdout set, as no model uses them directly."""
    joined = relational.enrich_ratings(
        *read_tables(spark, data_dir, "holdout", "movies")
    )
    return joined.drop("ts", "title")


def select_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the second and third columns (user and item ids) from the holdout set."""
    return relational.select_by_position(
        read_table(spark, data_dir, "holdout"), [2, 3], exclude=True
    )


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies whose ``genres`` value is neither null nor the no-genre marker."""
    return read_table(spark, data_dir, "movies").filter(
        F.col("genres") != NO_GENRE_MARKER
    )


def partition_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each rating as active if its user appears in the feed, or dormant otherwise."""
    ratings, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    active, dormant = relational.partition_rows(ratings, feed, "user_id")
    return relational.union_labelled({"active": active, "dormant": dormant}, "part")


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first row by position in the ratings table."""
    return relational.first_per_key(read_table(spark, data_dir, "ratings"), ["user_id"])


def attach_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join per-item and per-user row counts from the ratings table to the holdout set."""
    ratings, holdout = read_tables(spark, data_dir, "ratings", "holdout")
    count_lookups = [
        lookups.Lookup.computed(
            group_counts(ratings, [key]).toDF(key, f"{entity}_rows"), key
        )
        for entity, key in ENTITY_KEYS.items()
    ]
    return lookups.join_lookups(holdout, count_lookups)


def natural_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the feed to each item's row count and mean rating from the ratings table."""
    ratings, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    return relational.natural_left_join(feed, group_means(ratings, ["item_id"]))


def keep_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows whose user and item each appear in the ratings table."""
    feed, ratings = read_tables(spark, data_dir, "rating_feed", "ratings")
    return relational.filter_known_keys(feed, ratings, COVERED_KEYS)


def rows_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows whose user-item pair is not in the ratings table."""
    feed, ratings = read_tables(spark, data_dir, "rating_feed", "ratings")
    return relational.anti_join_on_shared_columns(
        feed, ratings.select("user_id", "item_id")
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ratings table and the holdout set, keeping duplicates."""
    return relational.union_all(read_tables(spark, data_dir, "ratings", "holdout"))


def epoch_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the UTC year from each rating's timestamp."""
    year = dates.epoch_year("ts").alias("rating_year")
    return read_table(spark, data_dir, "ratings").select("row_id", year)


def trim_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing Unicode whitespace from movie titles."""
    return read_table(spark, data_dir, "movies").withColumn(
        "title", text.trim_whitespace("title")
    )


def split_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split titles into name and raw year suffix; both are null if there is no such suffix."""
    parts = read_table(spark, data_dir, "movies").withColumn(
        "parts", titles.split_title("title")
    )
    return parts.select("item_id", "parts.*")


def release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each movie's release year, parsed from its title."""
    movies = read_table(spark, data_dir, "movies")
    return movies.withColumn("release_year", titles.release_year("title"))


def clean_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the year suffix from movie titles."""
    return read_table(spark, data_dir, "movies").withColumn(
        "title", titles.clean_title("title")
    )


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode ``genres`` into one row per movie and genre token."""
    return tags.explode_tags(read_table(spark, data_dir, "movies").drop("title"))


def multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode each movie's genres using the full catalogue's vocabulary."""
    movies = read_table(spark, data_dir, "movies").drop("title")
    vocabulary = tags.Vocabulary.fit(movies)
    return vocabulary.pack(tags.multi_hot(movies, vocabulary))
