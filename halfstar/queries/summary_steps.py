"""Standalone summary, chart data and ranking queries, one per operator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.dates import epoch_to_date
from halfstar.operators import distributions, ranking, summaries
from halfstar.operators.features import with_rating_year, with_years
from halfstar.operators.tags import explode_tags
from halfstar.sources.csv_files import read_validation
from halfstar.sources.lines import unpack_lines
from halfstar.sources.tables import read_table, read_tables


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's schema with its row and column counts."""
    return summaries.table_shape(read_table(spark, data_dir, "rating_feed"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing or unparseable values in each column of the validation records."""
    files = unpack_lines(read_table(spark, data_dir, "validation_lines"))
    return summaries.null_counts(read_validation(spark, files).rows)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rating values."""
    return read_table(spark, data_dir, "ratings").select("rating").distinct()


def group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per year and rating value."""
    ratings_with_year = with_rating_year(read_table(spark, data_dir, "ratings"))
    return summaries.group_counts(ratings_with_year, ["rating_year", "rating"])


def group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and mean rating per year."""
    ratings_with_year = with_rating_year(read_table(spark, data_dir, "ratings"))
    return summaries.group_means(ratings_with_year, ["rating_year"])


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total rating count and the global mean rating."""
    return summaries.global_mean(read_table(spark, data_dir, "ratings"))


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, minimum and maximum rating per item."""
    return summaries.group_stats(read_table(spark, data_dir, "ratings"), ["item_id"])


def six_number_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six-number summary of the ratings, whose quartiles define the sampling strata."""
    return distributions.six_number_summary(
        read_table(spark, data_dir, "ratings"), "rating"
    )


def threshold_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fractions of whole-star ratings and of ratings from three to four stars."""
    rating = F.col("rating")
    conditions = {
        "whole_stars": rating == F.floor(rating),
        "three_to_four": rating.between(3, 4),
    }
    return summaries.threshold_share(read_table(spark, data_dir, "ratings"), conditions)


def value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum rating."""
    return summaries.value_range(read_table(spark, data_dir, "ratings"), "rating")


def entities_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by the year of their first row in the ratings table."""
    ratings_with_year = with_rating_year(read_table(spark, data_dir, "ratings"))
    return summaries.entities_per_group(ratings_with_year, "user_id", "rating_year")


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of rating years with 30 equal-width bins."""
    ratings_with_year = with_rating_year(read_table(spark, data_dir, "ratings"))
    return distributions.histogram(ratings_with_year, "rating_year")


def histogram_by_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of user mean ratings with a bin width of 0.5 stars."""
    user_means = summaries.group_means(
        read_table(spark, data_dir, "ratings"), ["user_id"]
    )
    return distributions.histogram_by_width(user_means, "mean_rating", 0.5)


def log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 30-bin log-scale histogram of positive feed arrival delays, in seconds."""
    delays = read_table(spark, data_dir, "rating_feed").selectExpr(
        "arrived_ts - ts AS delay"
    )
    return distributions.log_histogram(delays, "delay")


def count_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows per arrival date, in chronological order."""
    feed = read_table(spark, data_dir, "rating_feed")
    return summaries.count_series(
        feed.withColumn("day", epoch_to_date("arrived_ts")), "day"
    )


def frequency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and frequency rank of each rated item."""
    return ranking.rank_by_frequency(read_table(spark, data_dir, "ratings"), "item_id")


def sorted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per genre token, including blanks and the no-genre placeholder."""
    return ranking.sorted_counts(
        explode_tags(read_table(spark, data_dir, "movies")), ["genre"]
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six holdout rows with their rating and release years."""
    return ranking.preview(
        with_years(*read_tables(spark, data_dir, "holdout", "movies"))
    )


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's six most frequent (item, rating) pairs, which can reveal rating spam."""
    return ranking.top_k(
        read_table(spark, data_dir, "rating_feed"), ["item_id", "rating"]
    )


def first_k_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten earliest rating years by row count."""
    ratings_with_year = with_rating_year(read_table(spark, data_dir, "ratings"))
    return ranking.first_k_groups(ratings_with_year, "rating_year", k=10)
