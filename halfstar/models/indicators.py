"""Ridge regression of the rating on one indicator per item, user, year and genre, fitted jointly.

Fitting effects sequentially attributes the genre and year effects to the item. Here all weights
minimise a single penalised sum of squares, so a rarely rated movie shrinks towards its genres.

The fit uses block coordinate descent over two *blocks*: the item with its release year and genres,
and the user with the rating year. Each block is solved exactly with the other held fixed. Its
per-id weights, whose number grows with the data, are eliminated in closed form and stay in
DataFrames. That leaves a small system in the shared terms, the Schur complement. The updates
alternate until every term satisfies the optimality condition.

A constant offset can move between the blocks without changing any prediction. Only the penalty
identifies it, so alternating updates would converge very slowly and it is solved for directly.

The ratings are packed into a grid once per block, so an update shuffles only one value per id.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.genres import listed_genres
from halfstar.functions.titles import release_year
from halfstar.operators.features import with_rating_year
from halfstar.operators.grid import Grid, grid_of
from halfstar.operators.lookups import Lookup, join_lookups
from halfstar.operators.ranking import rank_small_table
from halfstar.operators.relational import union_labelled
from halfstar.operators.sizing import choose_partition_count
from halfstar.session import cached
from halfstar.sources.outputs import CommitLog, read_stored_table, write_all
from halfstar.sources.scratch import (
    materialize,
    create_scratch_dir,
    short_lived_scratch,
)

# Maps each term kind to its column name and data type.
TERM_KINDS = {
    "item": ("item_id", "bigint"),
    "user": ("user_id", "bigint"),
    "release_year": ("release_year", "int"),
    "rating_year": ("rating_year", "int"),
    "genre": ("genre", "string"),
}
# Each block's system is solved on the driver, so more years and genres than this raise an error.
MAX_SHARED_TERMS = 4_000
# Bounds on the number of ratings represented by each partition of the cached id tables.
MIN_PARTITION_ROWS = 500_000
MAX_PARTITION_ROWS = 5_000_000


@dataclass(frozen=True)
class IndicatorSettings:
    """Solver settings. The fit converges when no coordinate step exceeds ``tolerance`` stars."""

    penalty: float = 2.0
    tolerance: float = 5e-4
    max_sweeps: int = 500


DEFAULT_SETTINGS = IndicatorSettings()


@dataclass(frozen=True)
class IndicatorModel:
    """The global mean and one table per term kind, with each term's count ``n`` and ``weight``."""

    mean: float | None
    tables: dict[str, DataFrame]

    def terms(self) -> DataFrame:
        """Return all weights in one table, keyed by ``kind`` and ``term`` (cast to string)."""
        term_tables = {
            kind: table.selectExpr(
                f"string({TERM_KINDS[kind][0]}) AS term", "n", "weight"
            )
            for kind, table in self.tables.items()
        }
        return union_labelled(term_tables, "kind")

    def predict(self, ratings: DataFrame, movies: DataFrame) -> DataFrame:
        """Add the ``prediction``: the mean plus the weights of the row's known terms."""

        def build_lookup(kind: str) -> Lookup:
            return Lookup.of(self.tables[kind], TERM_KINDS[kind][0]).select(
                F.expr(f"weight AS _{kind}")
            )

        movie_genres = _parse_movie_attributes(movies).select(
            "*", F.explode_outer("genres").alias("genre")
        )
        by_movie = (
            build_lookup("genre")
            .attach(movie_genres)
            .groupBy("item_id", "release_year")
        )
        lookups = [
            Lookup.computed(by_movie.agg(F.sum("_genre").alias("_genre")), "item_id")
        ]
        lookups += [build_lookup(kind) for kind in TERM_KINDS if kind != "genre"]
        with_year = with_rating_year(ratings.withColumn("_ts", F.col("ts")))
        prediction = sum(
            (F.coalesce(f"_{kind}", F.lit(0)) for kind in TERM_KINDS), F.lit(self.mean)
        )
        joined = join_lookups(with_year.withColumnRenamed("_ts", "ts"), lookups)
        return joined.select(*ratings.columns, prediction.alias("prediction"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the mean and the weight tables in a single commit."""
        CommitLog(spark, folder).commit(
            partial(write_all, self.tables), {"mean": self.mean}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> IndicatorModel:
        """Load a saved model."""
        commit_log = CommitLog(spark, folder)
        tables = {
            kind: read_stored_table(spark, f"{commit_log.latest_path()}/{kind}")
            for kind in TERM_KINDS
        }
        return cls(commit_log.details()["mean"], tables)


def fit_indicators(
    ratings: DataFrame,
    movies: DataFrame,
    settings: IndicatorSettings = DEFAULT_SETTINGS,
) -> IndicatorModel:
    """Fit the model on rows with a non-null rating. A null id or year is its own category."""
    if settings.penalty <= 0:
        raise ValueError(
            "the indicators overlap, so only a positive penalty settles their weights"
        )
    spark = ratings.sparkSession
    output_dir = create_scratch_dir(spark)
    with short_lived_scratch(spark):
        rated = with_rating_year(ratings.filter("rating IS NOT NULL"))
        n_rows, mean = rated.agg(F.count("*"), F.avg("rating")).first()
        centred = rated.withColumn("rating", F.col("rating") - F.lit(mean))
        with (
            _cached_parameter_blocks(centred, n_rows, movies, settings.penalty) as (
                items,
                users,
            ),
            grid_of(centred, "user_id", "item_id") as user_to_item_grid,
            grid_of(centred, "item_id", "user_id") as item_to_user_grid,
        ):
            for sweep in range(settings.max_sweeps):
                updated_items, max_step = _refit_items(items, users, user_to_item_grid)
                # The user block was just solved exactly, so only items need a convergence check.
                if sweep and max_step <= settings.tolerance:
                    return IndicatorModel(
                        mean, write_all(_build_weight_tables(items, users), output_dir)
                    )
                items = updated_items.levelled(users)
                users = _refit_users(users, items, item_to_user_grid)
    raise ArithmeticError(
        f"the weights have not settled after {settings.max_sweeps} sweeps"
    )


@dataclass(frozen=True, eq=False)
class _ParameterBlock:
    """The per-id weights and shared-term weights for either items or users.

    ``ids`` holds each id's row count ``n``, its rating sum ``given``, and its row count per shared
    term in ``terms``. Items also have counts per rating year in ``years``. ``solved`` adds the
    per-id ``weight``.
    """

    key: str
    ids: DataFrame
    solved: DataFrame
    names: DataFrame
    system: np.ndarray
    penalty: float
    n_ids: int
    is_year: np.ndarray
    counts: np.ndarray
    given: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls,
        key: str,
        ids: DataFrame,
        term_index: DataFrame,
        penalty: float,
        joint: bool,
    ) -> _ParameterBlock:
        """Build the linear system for the shared terms and initialise all weights to 0.

        If ``joint`` is true, every row of an id has all of the id's terms; otherwise exactly one.
        """
        term_stats = (
            term_index.orderBy("at")
            .selectExpr("kind <> 'genre'", "n", "given")
            .collect()
        )
        is_year, counts, rating_sums = (
            np.array(term_stats, dtype=float).reshape(-1, 3).T
        )
        system = np.diag(penalty + counts * (not joint))
        row_idx, col_idx, entries = map(
            np.asarray, _compute_schur_entries(ids, joint).toArrow()
        )
        system[row_idx, col_idx] += entries
        solved = ids.withColumn("weight", F.lit(0.0))
        term_arrays = (is_year, counts, rating_sums, 0 * counts)
        return cls(
            key, ids, solved, term_index, system, penalty, ids.count(), *term_arrays
        )

    def joined(self, df: DataFrame, totals: DataFrame) -> DataFrame:
        """Add each id's ``total`` with a null-safe join."""
        id_totals = totals.selectExpr(f"{self.key} AS id", "total").hint("shuffle_hash")
        return df.join(id_totals, F.expr(f"{self.key} <=> id")).drop("id")

    def refitted(
        self, totals: DataFrame, partial_residual: Column, rhs: np.ndarray
    ) -> _ParameterBlock:
        """Solve for this block's weights, given each id's residual sum after the other block."""
        weights = np.linalg.solve(self.system, rhs)
        id_weight = (partial_residual - _sum_term_weights("terms", weights)) / F.col(
            "stiffness"
        )
        solved = (
            self.joined(self.ids, totals).withColumn("weight", id_weight).drop("total")
        )
        return replace(self, solved=solved, weights=weights)

    def levelled(self, other: _ParameterBlock) -> _ParameterBlock:
        """Shift this block by its share of the constant offset that minimises the penalty.

        In a solved block the id weights and the year weights have the same sum, and at the optimum
        that sum is equal in both blocks.
        """
        if not self.n_ids:
            return self
        self_scale, other_scale = (
            1 / block.n_ids + 1 / block.is_year.sum() for block in (self, other)
        )
        gap = other.weights @ other.is_year - self.weights @ self.is_year
        shift = gap * other_scale / (self_scale + other_scale)
        solved = self.solved.withColumn(
            "weight", F.col("weight") + float(shift / self.n_ids)
        )
        weights = self.weights + shift * self.is_year / self.is_year.sum()
        return replace(self, solved=solved, weights=weights)

    def explained(self) -> Column:
        """Return this block's contribution to the predictions, summed over each id's rows."""
        return F.col("n") * F.col("weight") + _sum_term_weights("terms", self.weights)

    def own_weights(self) -> DataFrame:
        return self.solved.select(self.key, "n", "weight")

    def shared_weights(self) -> DataFrame:
        return self.names.withColumn(
            "weight", _to_array_literal(self.weights)[F.col("at")]
        )


def _refit_items(
    items: _ParameterBlock, users: _ParameterBlock, grid: Grid
) -> tuple[_ParameterBlock, float]:
    """Solve the item block with users fixed. Also return the largest pre-update coordinate step."""
    totals = materialize(grid.totals(users.solved, "weight").drop("n"))
    partial_residual = (
        F.col("given") - F.col("total") - _sum_term_weights("years", users.weights)
    )
    item_stats = (
        items.joined(items.solved, totals)
        .withColumn("total", partial_residual)
        .withColumn("residual", F.col("total") - items.explained())
        .withColumn("slope", F.col("residual") - items.penalty * F.col("weight"))
    )
    agg_exprs = (
        "sum(total - n * total / stiffness)",
        "sum(residual)",
        "max(abs(slope) / stiffness)",
    )
    rhs, residuals, id_steps = _aggregate_by_term(item_stats, "terms", *agg_exprs)
    term_steps = np.abs(residuals - items.penalty * items.weights) / (
        items.counts + items.penalty
    )
    return items.refitted(totals, partial_residual, rhs), max(
        [0, *term_steps, *id_steps]
    )


def _refit_users(
    users: _ParameterBlock, items: _ParameterBlock, grid: Grid
) -> _ParameterBlock:
    """Solve the user block with items fixed."""
    item_effects = items.solved.withColumn("value", items.explained() / F.col("n"))
    totals = materialize(grid.totals(item_effects, "value").drop("n"))
    (item_contrib,) = _aggregate_by_term(item_effects, "years", "sum(term.n * value)")
    user_stats = users.joined(users.ids, totals)
    (user_contrib,) = _aggregate_by_term(
        user_stats, "terms", "sum(term.n * (given - total) / stiffness)"
    )
    return users.refitted(
        totals, F.expr("given - total"), users.given - item_contrib - user_contrib
    )


def _build_weight_tables(
    items: _ParameterBlock, users: _ParameterBlock
) -> dict[str, DataFrame]:
    tables = {"item": items.own_weights(), "user": users.own_weights()}
    shared_weights = items.shared_weights().union(users.shared_weights())
    for kind, (name, data_type) in list(TERM_KINDS.items())[len(tables) :]:
        term = F.col("term").cast(data_type).alias(name)
        tables[kind] = shared_weights.filter(F.col("kind") == kind).select(
            term, "n", "weight"
        )
    return tables


@contextmanager
def _cached_parameter_blocks(
    rows: DataFrame, n_rows: int, movies: DataFrame, penalty: float
) -> Iterator[tuple[_ParameterBlock, _ParameterBlock]]:
    """Yield the item and user parameter blocks with their id tables cached."""
    n_partitions = choose_partition_count(
        rows.sparkSession, n_rows, MIN_PARTITION_ROWS, MAX_PARTITION_ROWS
    )
    agg_exprs = F.expr("count(*) AS n"), F.expr("sum(rating) AS given")
    year_term = F.expr("string(rating_year) AS term")
    by_year = rows.groupBy("rating_year").agg(*agg_exprs)
    year_index = _index_terms(
        by_year.select("*", F.lit("rating_year").alias("kind"), year_term)
    )
    year_lookup = Lookup.of(
        year_index.selectExpr("int(term) AS rating_year", "at"), "rating_year"
    )

    def aggregate_by_id(key: str) -> DataFrame:
        id_year_stats = year_lookup.attach(rows).groupBy(key, "at").agg(*agg_exprs)
        total_exprs = (
            "sum(n) AS n",
            "sum(given) AS given",
            f"sum(n) + {penalty}D AS stiffness",
        )
        year_counts = F.expr("sort_array(collect_list(struct(at, n))) AS years")
        return id_year_stats.groupBy(key).agg(*map(F.expr, total_exprs), year_counts)

    def repartition_and_cache(
        ids: DataFrame, key: str
    ) -> AbstractContextManager[DataFrame]:
        # Match the two expressions that Spark partitions by in a null-safe join.
        return cached(
            ids.repartition(n_partitions, F.expr(f"coalesce({key}, 0)"), F.isnull(key))
        )

    items = materialize(aggregate_by_id("item_id"))
    item_terms = _build_item_terms(items.select("item_id", "n", "given"), movies)
    term_index = _index_terms(item_terms)
    terms = (
        Lookup.of(term_index.select("kind", "term", "at"), "kind", "term")
        .attach(item_terms)
        .groupBy(F.col("item_id").alias("id"))
        .agg(F.expr("sort_array(collect_list(struct(at, n))) AS terms"))
    )
    with (
        repartition_and_cache(
            items.join(terms, F.expr("item_id <=> id")).drop("id"), "item_id"
        ) as items,
        repartition_and_cache(
            aggregate_by_id("user_id").withColumnRenamed("years", "terms"), "user_id"
        ) as users,
    ):
        yield (
            _ParameterBlock.of("item_id", items, term_index, penalty, joint=True),
            _ParameterBlock.of("user_id", users, year_index, penalty, joint=False),
        )


def _parse_movie_attributes(movies: DataFrame) -> DataFrame:
    genres = F.array_distinct(listed_genres("genres")).alias("genres")
    return movies.select("item_id", release_year("title").alias("release_year"), genres)


def _build_item_terms(items: DataFrame, movies: DataFrame) -> DataFrame:
    year = "struct('release_year' AS kind, string(release_year) AS term)"
    genres = "transform(coalesce(genres, array()), name -> struct('genre' AS kind, name AS term))"
    joined = items.join(_parse_movie_attributes(movies), "item_id", "left")
    return materialize(
        joined.selectExpr(*items.columns, f"inline(array_append({genres}, {year}))")
    )


def _index_terms(terms: DataFrame) -> DataFrame:
    """Aggregate by ``kind`` and ``term``, and add each term's index ``at`` in the linear system."""
    agg_exprs = F.expr("sum(n) AS n"), F.expr("sum(given) AS given")
    term_stats = materialize(terms.groupBy("kind", "term").agg(*agg_exprs))
    if term_stats.count() > MAX_SHARED_TERMS:
        raise ValueError(f"the ratings have over {MAX_SHARED_TERMS} years and genres")
    return rank_small_table(term_stats, ["kind", "term"]).withColumn(
        "at", F.col("place") - 1
    )


def _compute_schur_entries(ids: DataFrame, joint: bool) -> DataFrame:
    """Compute term co-occurrence counts (if ``joint``) minus the correction for eliminated ids."""
    return (
        ids.selectExpr("terms", f"{int(joint)} / n - 1 / stiffness AS scale")
        .withColumn("a", F.explode("terms"))
        .withColumn("b", F.explode("terms"))
        .groupBy(F.expr("a.at AS one"), F.expr("b.at AS other"))
        .agg(F.expr("sum(scale * a.n * b.n) AS entry"))
    )


def _aggregate_by_term(ids: DataFrame, terms_col: str, *agg_exprs: str) -> np.ndarray:
    """Aggregate by term into an array with one row per expression and one column per term."""
    exploded = ids.withColumn("term", F.explode(terms_col))
    term_stats = exploded.groupBy("term.at").agg(*map(F.expr, agg_exprs)).collect()
    return np.array(sorted(term_stats)).reshape(-1, 1 + len(agg_exprs)).T[1:]


def _sum_term_weights(terms_col: str, weights: np.ndarray) -> Column:
    """Sum the weights of the terms in ``terms_col``, each multiplied by its count."""
    weight_array = _to_array_literal(weights)
    return F.aggregate(
        terms_col, F.lit(0.0), lambda acc, term: acc + term.n * weight_array[term.at]
    )


def _to_array_literal(weights: np.ndarray) -> Column:
    return F.expr(
        f"CAST(array({', '.join(f'{w!r}D' for w in weights.tolist())}) AS array<double>)"
    )
