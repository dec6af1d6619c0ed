"""Experiments that compare many variants of the item-and-user model.

Fitting the variants separately would scan the ratings three times per variant. Instead, each key
holds an array with one effect per variant, so all variants are fitted in the same three passes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.models.evaluation import rmse_sort_order
from halfstar.operators.features import with_rating_year
from halfstar.operators.grid import grid_of
from halfstar.operators.lookups import Lookup, join_lookups
from halfstar.operators.ranking import rank_small_table
from halfstar.operators.splitting import ticket
from halfstar.sources.scratch import materialize

# Enough for one variant per year over the whole range of 32-bit epoch seconds.
MAX_VARIANTS = 140
# Backtest aggregates per user and year: errors of the item means before and during that year.
YEARLY_SUM_COLUMNS = ("n_before", "errors_before", "n", "errors", "squares")
# A sum of squared deviations below this fraction of the sum of squares is floating-point noise.
ROUNDING_TOLERANCE = 1e-14


@dataclass(frozen=True)
class Variant:
    """A SQL predicate selecting the training rows, and a penalty added to each key's row count."""

    rows: str = "true"
    penalty: float = 0

    def effect(self, residual: str) -> str:
        """Return SQL for a key's regularized mean ``residual``, or 0 if it has no training rows."""
        total = f"sum({residual}) FILTER (WHERE {self.rows})"
        count = f"count(*) FILTER (WHERE {self.rows})"
        return f"coalesce(try_divide({total}, {count} + {self.penalty}D), 0D)"


@dataclass(frozen=True)
class FittedVariants:
    """Each variant's training row count and mean, and the per-key arrays of effects."""

    counts: list[int]
    means: list[float | None]
    items: Lookup
    users: Lookup

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the ``item_effects`` and ``user_effects`` arrays, which are null for unseen keys."""
        return join_lookups(df, [self.items, self.users])

    def errors(self, test: DataFrame) -> DataFrame:
        """Return one row per zero-based ``variant`` index, with its ``n_scored`` and ``rmse``."""
        errors = [
            f"(rating - {_sql_double(mean)}"
            f" - coalesce(item_effects[{i}], 0) - coalesce(user_effects[{i}], 0))"
            for i, mean in enumerate(self.means)
        ]
        rmse_exprs = ", ".join(f"sqrt(avg({error} * {error}))" for error in errors)
        return self.attach(test).selectExpr(
            f"posexplode(array({rmse_exprs})) AS (variant, rmse)",
            "count(rating) AS n_scored",
        )


def fit_variants(train: DataFrame, variants: Sequence[Variant]) -> FittedVariants:
    """Fit the mean, the item effects and then the user effects of every variant."""
    if not 0 < len(variants) <= MAX_VARIANTS:
        raise ValueError(
            f"between 1 and {MAX_VARIANTS} variants can be fitted together"
        )
    rated = train.filter("rating IS NOT NULL")
    counts, means = rated.selectExpr(
        _sql_array(f"count(*) FILTER (WHERE {variant.rows})" for variant in variants),
        _sql_array(
            f"avg(rating) FILTER (WHERE {variant.rows})" for variant in variants
        ),
    ).first()

    deviations = [f"rating - {_sql_double(mean)}" for mean in means]
    item_effects = _sql_array(map(Variant.effect, variants, deviations))
    by_item = rated.groupBy("item_id").agg(F.expr(f"{item_effects} AS item_effects"))
    items = Lookup.of(materialize(by_item), "item_id")

    residuals = [
        f"{deviation} - item_effects[{i}]" for i, deviation in enumerate(deviations)
    ]
    user_effects = _sql_array(map(Variant.effect, variants, residuals))
    by_user = (
        items.attach(rated)
        .groupBy("user_id")
        .agg(F.expr(f"{user_effects} AS user_effects"))
    )
    return FittedVariants(counts, means, items, Lookup.computed(by_user, "user_id"))


def shrinkage_sweep(
    train: DataFrame, test: DataFrame, penalties: Sequence[int] = range(11)
) -> DataFrame:
    """Compute the test RMSE for each penalty, which shrinks the effects of rare keys towards 0."""
    metrics = fit_variants(
        train, [Variant(penalty=penalty) for penalty in penalties]
    ).errors(test)
    labelled = metrics.withColumn("penalty", F.get(F.lit(list(penalties)), "variant"))
    return rank_small_table(labelled, rmse_sort_order("penalty")).selectExpr(
        "penalty", "n_scored", "rmse", "place = 1 AS is_best"
    )


def evaluate_sampled_fits(
    train: DataFrame,
    test: DataFrame,
    percentages: Sequence[int] = (20, 50, 100),
    seed: int = 1,
) -> DataFrame:
    """Compute the test RMSE of models fitted on nested random samples of the training set."""
    bucketed = train.withColumn(
        "percentile", F.pmod(ticket(seed, "sample"), F.lit(100))
    )
    fitted = fit_variants(
        bucketed, [Variant(f"percentile < {pct}") for pct in percentages]
    )
    return fitted.errors(test).select(
        F.get(F.lit(list(percentages)), "variant").alias("sample_pct"),
        F.get(F.lit(fitted.counts), "variant").cast("bigint").alias("n_sample"),
        F.get(F.lit(fitted.means), "variant").cast("double").alias("mu"),
        "n_scored",
        "rmse",
    )


def yearly_backtest(ratings: DataFrame) -> DataFrame:
    """Evaluate each year after the first with a model fitted on all earlier years.

    The global mean plus an item's effect equals the item mean. A single pass sums the errors of
    the item means by user and year. Errors before a year give the user's effect, and errors during
    that year give the test error once that effect is applied.
    """
    dated = with_rating_year(ratings).filter(
        "rating IS NOT NULL AND rating_year IS NOT NULL"
    )
    years = materialize(_compute_yearly_means(dated))
    year_rows = years.orderBy("at").take(MAX_VARIANTS + 1)
    if len(year_rows) > MAX_VARIANTS:
        raise ValueError(
            f"between 1 and {MAX_VARIANTS} variants can be fitted together"
        )
    indexed_ratings = dated.join(
        F.broadcast(years.select("rating_year", "at")), "rating_year"
    )
    # With fewer than two years, use one placeholder model so that the result is an empty table.
    means = [year.mean for year in year_rows[1:]] or [0.0]

    item_means = _sql_array(
        f"coalesce(sum(total) FILTER (WHERE at < {i}) / sum(n) FILTER (WHERE at < {i}), {mean})"
        for i, mean in enumerate(map(_sql_double, means), 1)
    )
    items = (
        indexed_ratings.groupBy("item_id", "at")
        .agg(F.expr("count(*) AS n"), F.expr("sum(rating) AS total"))
        .groupBy("item_id")
        .agg(F.expr(f"{item_means} AS means"))
    )
    with grid_of(
        indexed_ratings, "item_id", "user_id", ["rating", "at"], len(means)
    ) as grid:
        user_sums = grid.sums(
            items, _generate_year_terms, len(means) * len(YEARLY_SUM_COLUMNS)
        )
        errors = materialize(_compute_yearly_errors(user_sums, len(means)))
    return years.join(errors, "at").drop("at", "mean")


def _compute_yearly_means(ratings: DataFrame) -> DataFrame:
    """Compute each year's index ``at``, the ``mean`` of all earlier years, and that mean's RMSE."""
    year_window = Window.orderBy("rating_year")
    prior_years = year_window.rowsBetween(Window.unboundedPreceding, -1)
    agg_exprs = (
        "count(*) AS n_test",
        "sum(rating) AS total",
        "var_pop(rating) AS spread",
    )
    rmse_expr = "sqrt(spread + pow(total / n_test - mean, 2)) AS rmse_mean"
    return (
        ratings.groupBy("rating_year")
        .agg(*map(F.expr, agg_exprs))
        .withColumn("at", F.row_number().over(year_window) - 1)
        .withColumn("n_train", F.sum("n_test").over(prior_years))
        .withColumn("mean", F.sum("total").over(prior_years) / F.col("n_train"))
        .selectExpr("at", "mean", "rating_year", "n_train", "n_test", rmse_expr)
    )


def _generate_year_terms(
    item_means: np.ndarray, labels: np.ndarray
) -> Iterator[np.ndarray]:
    ratings, year_indices = labels
    for i, means in enumerate(item_means, 1):
        errors = ratings - means
        is_train = year_indices < i
        is_test = year_indices == i
        yield from (
            is_train,
            errors * is_train,
            is_test,
            errors * is_test,
            errors * errors * is_test,
        )


def _compute_yearly_errors(user_sums: DataFrame, n_models: int) -> DataFrame:
    """Compute yearly RMSEs, deriving each user's squared error from residual mean and variance."""
    stride = len(YEARLY_SUM_COLUMNS)
    sum_cols = [
        f"sums[(at - 1) * {stride} + {offset}] AS {name}"
        for offset, name in enumerate(YEARLY_SUM_COLUMNS)
    ]
    centered_ss = "squares - errors * errors / n"
    bias = "errors / n - errors_before / greatest(n_before, 1)"
    sse = f"if({centered_ss} > {ROUNDING_TOLERANCE} * squares, {centered_ss}, 0) + n * pow({bias}, 2)"
    return (
        user_sums.selectExpr("sums", f"explode(sequence(1, {n_models})) AS at")
        .selectExpr("at", *sum_cols)
        .filter("n > 0")
        .groupBy("at")
        .agg(
            F.expr("sqrt(sum(squares) / sum(n)) AS rmse_item"),
            F.expr(f"sqrt(sum({sse}) / sum(n)) AS rmse_user"),
        )
    )


def _sql_array(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def _sql_double(value: float | None) -> str:
    return "double(NULL)" if value is None else f"{value!r}D"
