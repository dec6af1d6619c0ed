"""Profiling queries for the ratings table. Duplicates are counted, and null keys form one group."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import sketches
from halfstar.operators.relational import first_per_key
from halfstar.plans.exploration import RatingProfile, write_report
from halfstar.plans.study import explore_study
from halfstar.sources.lines import unpack_lines
from halfstar.sources.scratch import create_scratch_dir
from halfstar.sources.tables import ENTITY_KEYS, read_table, read_tables


def explore_ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploration report tables and return the headline metrics."""
    return write_report(
        *read_tables(spark, data_dir, "ratings", "movies"), create_scratch_dir(spark)
    )


def explore_development_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline metrics for the raw files after splitting off the validation set."""
    raw_files = map(
        unpack_lines, read_tables(spark, data_dir, "rating_lines", "movie_lines")
    )
    return explore_study(spark, *raw_files, create_scratch_dir(spark))


def preview_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six rows of the ratings table, with titles and genres."""
    return _load_profile_with_movies(spark, data_dir).first_rows()


def first_rating_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row for each item, by position in the ratings table."""
    return first_per_key(read_table(spark, data_dir, "ratings"), ["item_id"])


def ratings_shape_and_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape, column types and null counts of the ratings joined to movies."""
    return _load_profile_with_movies(spark, data_dir).shape_and_missing()


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of users, items, rating values, genre combinations and genres."""
    return _load_profile_with_movies(spark, data_dir).distinct_counts()


def rating_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and frequency rank of each rating value."""
    return _load_profile(spark, data_dir).rating_levels()


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, row count and mean rating for each item."""
    return _load_profile_with_movies(spark, data_dir).item_stats()


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct item count and mean rating for each user."""
    return _load_profile(spark, data_dir).user_stats()


def most_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six items by row count."""
    return _load_profile_with_movies(spark, data_dir).most_rated_items()


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six users by row count."""
    return _load_profile(spark, data_dir).most_active_users()


def rating_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six-number summaries of the row counts per item and per user."""
    return _load_profile(spark, data_dir).count_summary()


def mean_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six-number summaries of the mean ratings per item and per user."""
    return _load_profile(spark, data_dir).mean_summary()


def threshold_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of items and users passing each row count and mean rating threshold."""
    return _load_profile(spark, data_dir).threshold_shares()


def rating_count_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of the row counts per item and per user, with 30 log-scale bins."""
    return _load_profile(spark, data_dir).count_histograms()


def mean_rating_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of the mean ratings per item and per user, with 30 equal-width bins."""
    return _load_profile(spark, data_dir).mean_histograms()


def year_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and span of the rating years and release years."""
    return _load_profile_with_movies(spark, data_dir).year_ranges()


def ratings_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per rating year, filling gaps between years with zero."""
    return _load_profile(spark, data_dir).ratings_per_year()


def busiest_rating_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rating years by row count."""
    return _load_profile(spark, data_dir).busiest_years()


def earliest_rating_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the earliest six rating years, then rank them by row count."""
    return _load_profile(spark, data_dir).earliest_years()


def ratings_per_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and frequency rank of each release year."""
    return _load_profile_with_movies(spark, data_dir).ratings_per_release_year()


def items_per_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rated items per release year and rank the years by that count."""
    return _load_profile_with_movies(spark, data_dir).items_per_release_year()


def genre_combination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and frequency rank of each distinct ``genres`` string."""
    return _load_profile_with_movies(spark, data_dir).genre_combinations()


def genre_frequency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per genre and index the genres by frequency."""
    return _load_profile_with_movies(spark, data_dir).genre_levels()


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median, minimum and maximum rating for each genre."""
    return _load_profile_with_movies(spark, data_dir).genre_stats()


def genre_trends_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's rating count, mean, share and rank within each rating year."""
    return _load_profile_with_movies(spark, data_dir).genre_trends()


def approx_distinct_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and item counts, both per rating year and cumulatively."""
    return sketches.estimate_distinct_by_year(read_table(spark, data_dir, "ratings"))


def approx_mean_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize item and user mean ratings, using approximate quartiles to avoid a sort."""
    return _load_profile(spark, data_dir).approx_mean_summary()


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter users and items (at least 0.5% of rows), with approximate counts."""
    return sketches.find_heavy_hitters(
        read_table(spark, data_dir, "ratings"), ENTITY_KEYS
    )


def _load_profile(spark: SparkSession, data_dir: str) -> RatingProfile:
    return RatingProfile(read_table(spark, data_dir, "ratings"))


def _load_profile_with_movies(spark: SparkSession, data_dir: str) -> RatingProfile:
    return RatingProfile(*read_tables(spark, data_dir, "ratings", "movies"))
