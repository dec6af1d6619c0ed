"""Exploring a rating log: who rates, what is rated, when, and how well.

Every table here derives from a few counts per key, such as per item or per year. The catalogue is
joined to those counts and never to the log, so a hit movie is just one row of the join.
"""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.functions.titles import release_year
from halfstar.operators import distributions, ranking, summaries
from halfstar.operators.features import with_rating_year
from halfstar.operators.relational import union_all, union_labelled
from halfstar.operators.sizing import settle
from halfstar.operators.summaries import group_counts, group_means
from halfstar.operators.tags import explode_listed_genres, explode_tags
from halfstar.session import run_together
from halfstar.sources.outputs import read_stored_table, write_stored
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import MIN_RATINGS, RATING_COLUMNS

# A mean rating from here up counts as favourable.
FAVOURABLE_MEAN = 3


class RatingProfile:
    """The tables that describe a log. Those on titles, releases and genres need ``movies``."""

    def __init__(self, ratings: DataFrame, movies: DataFrame | None = None):
        self.ratings = ratings
        self._movies = movies

    @property
    def movies(self) -> DataFrame:
        """The catalogue."""
        if self._movies is None:
            raise ValueError("this table needs the catalogue")
        return self._movies

    @cached_property
    def items(self) -> DataFrame:
        """Each item's number of rows and mean rating."""
        return group_means(self.ratings, ["item_id"])

    @cached_property
    def users(self) -> DataFrame:
        """Each user's number of rows and mean rating."""
        return group_means(self.ratings, ["user_id"])

    @cached_property
    def years(self) -> DataFrame:
        """Rows per rating year."""
        return group_counts(with_rating_year(self.ratings), ["rating_year"])

    @cached_property
    def levels(self) -> DataFrame:
        """Rows per rating."""
        return group_counts(self.ratings, ["rating"])

    @cached_property
    def item_levels(self) -> DataFrame:
        """Rows per item and rating, and how many of them lack a user or a time."""
        return self.ratings.groupBy("item_id", "rating").agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(user_id IS NULL) AS n_without_user_id"),
            F.expr("count_if(ts IS NULL) AS n_without_ts"),
        )

    def precompute(self) -> None:
        """Write the counts down, in three passes over the log, for when many tables are wanted."""
        writes = [
            partial(materialize, df)
            for df in (self.item_levels, self.users, self.years)
        ]
        self.item_levels, self.users, self.years = run_together(
            self.ratings.sparkSession, *writes
        )
        self.items = materialize(group_means(self.item_levels, ["item_id"], weight="n"))
        self.levels = group_counts(self.item_levels, ["rating"], weight="n")

    def first_rows(self, n: int = 6) -> DataFrame:
        """The first rows by ``row_id``, or else by their values, with their titles and genres."""
        order = ["row_id"] if "row_id" in self.ratings.columns else RATING_COLUMNS
        rows = settle(ranking.preview(self.ratings, order, n))
        their_movies = self.movies.join(F.broadcast(rows), "item_id", "left_semi")
        joined = rows.join(F.broadcast(their_movies), "item_id", "left")
        return joined.select(*rows.columns, "title", "genres")

    def shape_and_missing(self) -> DataFrame:
        """The size of the joined log, and each column's type and number of missing values."""
        texts = {name: F.lit(None).cast("string") for name in ("title", "genres")}
        schema = self.ratings.select(*RATING_COLUMNS).withColumns(texts).schema
        counts = self._with_movies(self.item_levels)
        missing = [
            (
                f"if({name} IS NULL, n, 0)"
                if name in counts.columns
                else f"n_without_{name}"
            )
            for name in schema.names
        ]
        sums = [f"coalesce(sum({value}), 0)" for value in ("n", *missing)]
        totals = counts.selectExpr(f"array({', '.join(sums)}) AS totals")
        shape = totals.select(
            *summaries.shape_columns(schema, F.col("totals")[0]), "totals"
        )
        return shape.withColumn("n_missing", F.expr("totals[column_no]")).drop("totals")

    def distinct_counts(self) -> DataFrame:
        """How many users, items, rating levels, genres texts and pieces of those there are."""
        genres = self._with_movies(self.items).select("genres")
        return summaries.distinct_counts(
            {
                "n_users": self.users.select("user_id"),
                "n_items": self.items.select("item_id"),
                "n_levels": self.levels.select("rating"),
                "n_combinations": genres,
                "n_genres": explode_tags(genres.distinct()).select("genre"),
            }
        )

    def overall_mean(self) -> DataFrame:
        """The number of rows that have a rating, and their mean."""
        return summaries.global_mean(self.levels, weight="n")

    def rating_levels(self) -> DataFrame:
        """How often each rating is given, with its place by frequency."""
        return ranking.rank_small_table(
            self.levels, ranking.frequency_sort_order("rating")
        )

    def item_stats(self) -> DataFrame:
        """Each item's title, number of rows and mean rating."""
        return self._with_movies(self.items).select(
            "item_id", "title", "n", "mean_rating"
        )

    def user_stats(self) -> DataFrame:
        """Each user's number of rows, number of distinct items and mean rating."""
        return self.ratings.groupBy("user_id").agg(
            F.expr("count(*) AS n"),
            F.expr("count(DISTINCT item_id) + max(int(item_id IS NULL)) AS n_items"),
            F.expr("avg(rating) AS mean_rating"),
        )

    def most_rated_items(self, k: int = 6) -> DataFrame:
        """The items with the most rows, and their titles."""
        counts = self.item_stats().drop("mean_rating")
        order = ranking.frequency_sort_order("item_id")
        return ranking.rank_small_table(counts.orderBy(*order).limit(k), order).select(
            "place", *counts
        )

    def most_active_users(self, k: int = 6) -> DataFrame:
        """The users with the most rows."""
        return ranking.top_k(self.users, ["user_id"], k, weight="n")

    def count_summary(self) -> DataFrame:
        """The six-number summary of rows per item and of rows per user."""
        return self._per_entity(distributions.six_number_summary, "n")

    def mean_summary(self) -> DataFrame:
        """The six-number summary of the items' and of the users' mean ratings."""
        return self._per_entity(distributions.six_number_summary, "mean_rating")

    def approx_mean_summary(self) -> DataFrame:
        """Like :meth:`mean_summary`, with estimated quartiles that need no sort."""
        return self._per_entity(distributions.approx_six_number_summary, "mean_rating")

    def count_histograms(self) -> DataFrame:
        """Log-scale histograms of rows per item and of rows per user."""
        return self._per_entity(distributions.log_histogram, "n")

    def mean_histograms(self) -> DataFrame:
        """Histograms of the items' and of the users' mean ratings."""
        return self._per_entity(distributions.histogram, "mean_rating")

    def threshold_shares(self) -> DataFrame:
        """The shares of items and of users with enough rows, and with a favourable mean."""
        n, mean = F.col("n"), F.col("mean_rating")
        of_items = {
            f"items_{MIN_RATINGS['item']}_ratings": n >= MIN_RATINGS["item"],
            f"items_mean_above_{FAVOURABLE_MEAN}": mean > FAVOURABLE_MEAN,
        }
        of_users = {
            f"users_{MIN_RATINGS['user']}_ratings": n >= MIN_RATINGS["user"],
            f"users_mean_at_least_{FAVOURABLE_MEAN}": mean >= FAVOURABLE_MEAN,
        }
        return summaries.threshold_share(self.items, of_items).unionByName(
            summaries.threshold_share(self.users, of_users)
        )

    def year_ranges(self) -> DataFrame:
        """The first year, last year and span of rating years and of release years."""
        axes = {"rating_year": self.years, "release_year": self._released_items()}
        ranges = {axis: summaries.value_range(df, axis) for axis, df in axes.items()}
        return union_labelled(ranges, "axis").toDF(
            "axis", "first_year", "last_year", "span"
        )

    def ratings_per_year(self) -> DataFrame:
        """Rows per rating year, with the years in between that have none."""
        bins = distributions.histogram_by_width(
            self.years, "rating_year", 1, weight="n"
        )
        return bins.selectExpr("int(bin_centre) AS rating_year", "n")

    def rating_year_histogram(self) -> DataFrame:
        """The rating years in thirty equal bins."""
        return distributions.histogram(self.years, "rating_year", weight="n")

    def busiest_years(self, k: int = 10) -> DataFrame:
        """The rating years with the most rows."""
        return ranking.top_k(self.years, ["rating_year"], k, weight="n")

    def earliest_years(self, k: int = 6) -> DataFrame:
        """The first rating years, placed among themselves by their number of rows."""
        return ranking.first_k_groups(self.years, "rating_year", k, weight="n")

    def ratings_per_release_year(self) -> DataFrame:
        """Rows per release year, with each year's place."""
        return ranking.rank_by_frequency(
            self._released_items(), "release_year", weight="n"
        )

    def items_per_release_year(self) -> DataFrame:
        """Rated items per release year, with each year's place."""
        return ranking.rank_by_frequency(self._released_items(), "release_year")

    def genre_combinations(self) -> DataFrame:
        """Rows per whole genres text, with each text's place."""
        return ranking.rank_by_frequency(
            self._with_movies(self.items), "genres", weight="n"
        )

    def genre_pieces(self) -> DataFrame:
        """Rows per piece of the genres texts, blanks and the no-genre marker included."""
        return ranking.sorted_counts(
            explode_tags(self._with_movies(self.items)), ["genre"], "n"
        )

    def genre_levels(self) -> DataFrame:
        """Rows per genre, with the genres numbered by frequency."""
        genres = explode_listed_genres(self._with_movies(self.items))
        return ranking.rank_by_frequency(
            genres, "genre", weight="n", name="genre_level"
        )

    def genre_stats(self) -> DataFrame:
        """The mean, median, lowest and highest rating of each genre."""
        genres = explode_listed_genres(self._with_movies(self.item_levels))
        counts = group_counts(genres, ["genre", "rating"], weight="n")
        return summaries.group_stats(counts, ["genre"], weight="n", few_levels=True)

    def genre_trends(self) -> DataFrame:
        """Each genre's ratings, mean, share and place within each rating year."""
        item_years = (
            with_rating_year(self.ratings.filter("rating IS NOT NULL"))
            .groupBy("item_id", "rating_year")
            .agg(F.expr("count(*) AS n"), F.expr("sum(rating) AS total"))
        )
        trends = (
            explode_listed_genres(self._with_movies(item_years))
            .groupBy("rating_year", "genre")
            .agg(F.expr("sum(n) AS n"), F.expr("sum(total) / sum(n) AS mean_rating"))
        )
        year = Window.partitionBy("rating_year")
        return trends.withColumns(
            {
                "share": F.col("n") / F.sum("n").over(year),
                "place": F.row_number().over(
                    year.orderBy(*ranking.frequency_sort_order("genre"))
                ),
            }
        )

    def _with_movies(self, counts: DataFrame) -> DataFrame:
        return counts.join(self.movies, "item_id", "left")

    def _released_items(self) -> DataFrame:
        years = self.movies.select(
            "item_id", release_year("title").alias("release_year")
        )
        return self.items.join(years, "item_id", "left")

    def _per_entity(
        self, describe: Callable[[DataFrame, str], DataFrame], column: str
    ) -> DataFrame:
        entities = {"item": self.items, "user": self.users}
        tables = run_together(
            self.ratings.sparkSession,
            *[partial(describe, df, column) for df in entities.values()],
        )
        return union_labelled(dict(zip(entities, tables)), "entity")


REPORT_TABLES = (
    RatingProfile.first_rows,
    RatingProfile.shape_and_missing,
    RatingProfile.distinct_counts,
    RatingProfile.most_rated_items,
    RatingProfile.most_active_users,
    RatingProfile.count_histograms,
    RatingProfile.count_summary,
    RatingProfile.threshold_shares,
    RatingProfile.overall_mean,
    RatingProfile.rating_levels,
    RatingProfile.mean_histograms,
    RatingProfile.mean_summary,
    RatingProfile.year_ranges,
    RatingProfile.ratings_per_year,
    RatingProfile.rating_year_histogram,
    RatingProfile.busiest_years,
    RatingProfile.earliest_years,
    RatingProfile.ratings_per_release_year,
    RatingProfile.items_per_release_year,
    RatingProfile.genre_combinations,
    RatingProfile.genre_pieces,
    RatingProfile.genre_levels,
    RatingProfile.genre_stats,
)

# Where each headline figure stands in the report: its table, its row and its column.
HEADLINE_METRICS = {
    "rows": ("shape_and_missing", "column_no = 1", "n_rows"),
    "users": ("distinct_counts", "true", "n_users"),
    "items": ("distinct_counts", "true", "n_items"),
    "genre_combinations": ("distinct_counts", "true", "n_combinations"),
    "mean_rating": ("overall_mean", "true", "mean_rating"),
    "median_rows_per_item": ("count_summary", "entity = 'item'", "median_value"),
    "median_rows_per_user": ("count_summary", "entity = 'user'", "median_value"),
    "share_items_10": ("threshold_shares", "measure = 'items_10_ratings'", "share"),
    "share_users_20": ("threshold_shares", "measure = 'users_20_ratings'", "share"),
    "mean_of_item_means": ("mean_summary", "entity = 'item'", "mean_value"),
    "mean_of_user_means": ("mean_summary", "entity = 'user'", "mean_value"),
    "first_rating_year": ("year_ranges", "axis = 'rating_year'", "first_year"),
    "last_rating_year": ("year_ranges", "axis = 'rating_year'", "last_year"),
    "first_release_year": ("year_ranges", "axis = 'release_year'", "first_year"),
    "last_release_year": ("year_ranges", "axis = 'release_year'", "last_year"),
}


def write_report(ratings: DataFrame, movies: DataFrame, output: str) -> DataFrame:
    """Store every report table in ``output``, and return the headline figures read from them."""
    profile = RatingProfile(ratings, movies)
    profile.precompute()

    def write(table: Callable[[RatingProfile], DataFrame]) -> tuple[str, DataFrame]:
        return table.__name__, write_stored(
            table(profile), f"{output}/{table.__name__}"
        )

    writes = [partial(write, table) for table in REPORT_TABLES]
    written = dict(run_together(ratings.sparkSession, *writes))
    figures = union_all(
        written[table]
        .filter(row)
        .selectExpr(f"'{figure}' AS figure", f"double({column}) AS value")
        for figure, (table, row, column) in HEADLINE_METRICS.items()
    )
    return write_stored(figures, f"{output}/headlines")


def write_dev_report(spark: SparkSession, study: str) -> DataFrame:
    """Explore the table ``dev`` in a study's folder, into ``report``. Validation stays unseen."""
    dev = read_stored_table(spark, f"{study}/dev")
    movies = materialize(dev.select("item_id", "title", "genres").distinct())
    return write_report(dev.drop("title", "genres"), movies, f"{study}/report")
