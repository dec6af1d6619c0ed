"""Feature engineering for ratings: years, genre indicators, and item and user mean encodings.

Where a function takes ``movies``, titles and genres are parsed once per movie and only the parsed
values are joined to the ratings. Without ``movies``, each row must include its title and genres.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.dates import epoch_year
from halfstar.functions.genres import listed_genres
from halfstar.functions.titles import clean_title, release_year
from halfstar.operators.lookups import Lookup, join_lookups
from halfstar.operators.ranking import preview
from halfstar.operators.sizing import is_small, settle
from halfstar.operators.summaries import global_mean
from halfstar.operators.tags import Vocabulary, multi_hot
from halfstar.session import run_together
from halfstar.sources.outputs import CommitLog, read_stored_table, write_all
from halfstar.sources.scratch import run_in_turn

YEAR_FEATURES = ("rating_year", "release_year")
MEAN_FEATURES = {"item_id": "item_avg", "user_id": "user_avg"}


def with_rating_year(ratings: DataFrame) -> DataFrame:
    """Replace ``ts`` with its UTC year, ``rating_year``."""
    return ratings.withColumn("rating_year", epoch_year("ts")).drop("ts")


def build_release_year_lookup(movies: DataFrame) -> Lookup:
    """Build a lookup of ``release_year`` by ``item_id``."""
    return Lookup.computed(movies.select("item_id", _release_year()), "item_id")


def with_years(ratings: DataFrame, movies: DataFrame | None = None) -> DataFrame:
    """Replace ``ts`` with ``rating_year``, and ``title`` with ``clean_title``, ``release_year``."""
    title_cols = [clean_title("title").alias("clean_title"), _release_year()]
    if movies is None:
        return with_rating_year(ratings).select("*", *title_cols).drop("title")
    movie_lookup = Lookup.computed(
        movies.select("item_id", "genres", *title_cols), "item_id"
    )
    return movie_lookup.attach(with_rating_year(ratings))


def prepare_features(
    ratings: DataFrame, vocabulary: Vocabulary, movies: DataFrame | None = None
) -> DataFrame:
    """Replace the timestamp, title and genres with two year columns and multi-hot genre columns."""
    if movies is not None:
        return build_feature_encoder(vocabulary, movies)(ratings)
    ratings_with_years = (
        with_rating_year(ratings).select("*", _release_year()).drop("title")
    )
    return multi_hot(ratings_with_years, vocabulary)


def build_feature_encoder(
    vocabulary: Vocabulary, movies: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable :func:`prepare_features` that parses a large catalogue only once."""
    movie_lookup = _build_movie_feature_lookup(movies, vocabulary)
    return lambda ratings: vocabulary.spread(
        movie_lookup.attach(with_rating_year(ratings))
    )


def filter_rows_with_genres(
    ratings: DataFrame, vocabulary: Vocabulary, movies: DataFrame
) -> DataFrame:
    """Return the rows with a known genre, adding their years and unexpanded genre bitmasks."""
    encoded = _build_movie_feature_lookup(movies, vocabulary).attach(
        with_rating_year(ratings)
    )
    return encoded.filter(vocabulary.has_any_genre())


def preview_wide_rows(
    ratings: DataFrame, vocabulary: Vocabulary, movies: DataFrame, n: int = 6
) -> DataFrame:
    """Return the first ``n`` rows that have a genre, in wide format.

    These rows must belong to the first ``n`` movies with a genre to appear in the ratings, so only
    those movies are parsed and joined.
    """
    first_row_ids = ratings.groupBy("item_id").agg(F.min("row_id").alias("row_id"))
    with_genre = movies.filter(F.size(listed_genres("genres")) > 0)
    first_movies = settle(preview(with_genre.join(first_row_ids, "item_id"), n=n))
    return vocabulary.spread(
        preview(filter_rows_with_genres(ratings, vocabulary, first_movies), n=n)
    )


def user_genre_profiles(
    ratings: DataFrame, movies: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return each user's rating count and mean rating per genre, as arrays in vocabulary order."""
    genre_lookup = Lookup.computed(
        movies.select("item_id", *vocabulary.masks("genres")), "item_id"
    )
    encoded = genre_lookup.attach(ratings)
    genre_ratings = [
        f"if({flag} = 1, rating, NULL)" for flag in vocabulary.indicators()
    ]
    counts = ", ".join(f"count({rating})" for rating in genre_ratings)
    means = ", ".join(
        f"try_divide(sum({rating}), count({rating}))" for rating in genre_ratings
    )
    return encoded.groupBy("user_id").agg(
        F.expr(f"CAST(array({counts}) AS array<bigint>) AS genre_counts"),
        F.expr(f"CAST(array({means}) AS array<double>) AS genre_means"),
    )


@dataclass(frozen=True)
class MeanEncoder:
    """Target encoder that maps each item and user to its mean rating in the training data."""

    n_fitted: int
    overall_mean: float | None
    means: tuple[Lookup, ...]

    @classmethod
    def fit(cls, train: DataFrame) -> MeanEncoder:
        """Compute the means of the non-null ratings. A null key forms its own group."""
        lookup_builders = [
            partial(
                Lookup.computed,
                train.groupBy(key).agg(F.avg("rating").alias(name)),
                key,
            )
            for key, name in MEAN_FEATURES.items()
        ]
        # Each job holds its own copy of whatever ``train`` broadcasts, such as the catalogue.
        run = run_together if is_small(train) else run_in_turn
        overall, *means = run(
            train.sparkSession, lambda: global_mean(train).first(), *lookup_builders
        )
        return cls(overall.n, overall.mean_rating, tuple(means))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``item_avg`` and ``user_avg``. Keys with no ratings fall back to the overall mean."""
        fallback = F.lit(self.overall_mean)
        filled = {name: F.coalesce(name, fallback) for name in MEAN_FEATURES.values()}
        return join_lookups(df, self.means).withColumns(filled)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the overall mean and the item and user mean tables."""
        tables = {lookup.keys[0]: lookup.table for lookup in self.means}
        metadata = {"n_fitted": self.n_fitted, "overall_mean": self.overall_mean}
        CommitLog(spark, folder).commit(partial(write_all, tables), metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> MeanEncoder:
        """Load a saved encoder."""
        commit_log = CommitLog(spark, folder)
        path = commit_log.latest_path()
        means = [
            Lookup.of(read_stored_table(spark, f"{path}/{key}"), key)
            for key in MEAN_FEATURES
        ]
        return cls(**commit_log.details(), means=tuple(means))


def mean_encode(df: DataFrame, fit_on: DataFrame) -> DataFrame:
    """Add the item and user mean ratings computed from ``fit_on`` to each row.

    When encoding evaluation data, fit on the training set to avoid target leakage.
    """
    return MeanEncoder.fit(fit_on).transform(df)


def get_feature_names(vocabulary: Vocabulary) -> list[str]:
    """Return the model's feature column names in order. Id columns are excluded."""
    return [*YEAR_FEATURES, *vocabulary.columns, *MEAN_FEATURES.values()]


def assemble_features(
    df: DataFrame, features: list[str], label: str = "rating"
) -> DataFrame:
    """Select the ``row_id``, ``label`` and a numeric ``features`` array for each labelled row."""
    features_sql = ", ".join(f"double(`{name}`)" for name in features)
    return df.filter(F.isnotnull(label)).selectExpr(
        "row_id", f"`{label}` AS label", f"array({features_sql}) AS features"
    )


def _build_movie_feature_lookup(movies: DataFrame, vocabulary: Vocabulary) -> Lookup:
    parsed = movies.select("item_id", _release_year(), *vocabulary.masks("genres"))
    return Lookup.computed(parsed, "item_id")


def _release_year() -> Column:
    return release_year("title").alias("release_year")
