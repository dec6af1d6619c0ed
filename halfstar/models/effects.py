"""Additive effects model: a global mean plus one effect for each of several keys.

Effects are fitted once, in order. Each is the per-key mean residual after subtracting the global
mean and the earlier effects. Null is treated as a regular key value, and nothing is clamped. An
unseen key contributes 0, or makes the prediction null in ``strict`` mode.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.dates import epoch_to_date
from halfstar.models.evaluation import evaluate_methods, rmse
from halfstar.operators.grid import grid_of
from halfstar.operators.lookups import FactTable, Lookup
from halfstar.operators.relational import union_all
from halfstar.operators.sizing import settle
from halfstar.operators.summaries import global_mean
from halfstar.sources.outputs import CommitLog, read_stored_table, write_all
from halfstar.sources.scratch import materialize

ID_KEYS = ("item_id", "user_id")
FULL_KEYS = (*ID_KEYS, "release_year", "rating_year")
# Labels in the results tables for the models that use the first 0 to 4 of FULL_KEYS.
METHODS = (
    "just the avg",
    "movie_eff",
    "movie_user_eff",
    "movie_user_rel_eff",
    "movie_user_year_eff",
)


@dataclass(frozen=True)
class EffectsModel:
    """The training mean, and for each key a table of its row count ``n`` and its ``effect``.

    The ``attributes`` argument is an item-level lookup that supplies keys missing from the input,
    such as the release year. Its join shares a shuffle with the item effects join.
    """

    mean: float | None
    effects: tuple[Lookup, ...]

    @property
    def keys(self) -> list[str]:
        """The keys, in the order they were fitted."""
        return [lookup.keys[0] for lookup in self.effects]

    def table(self, key: str) -> DataFrame:
        """Return the table of fitted effects for ``key``."""
        return self.effects[self.keys.index(key)].table

    def at_depth(self, depth: int) -> EffectsModel:
        """Return a model with only the first ``depth`` effects."""
        return EffectsModel(self.mean, self.effects[:depth])

    def shuffled_for(self, df: DataFrame) -> EffectsModel:
        """Return a copy that shuffle-joins its item and user effects to a large holdout set."""
        effects = (
            e.shuffled_for(df) if e.keys[0] in ID_KEYS else e for e in self.effects
        )
        return EffectsModel(self.mean, tuple(effects))

    def predict(
        self, df: DataFrame, attributes: Lookup | None = None, strict: bool = False
    ) -> DataFrame:
        """Add a ``prediction`` column: the mean plus all effects."""
        prediction = F.col(f"pred_{len(self.effects)}").alias("prediction")
        return self.predict_depths(df, attributes, strict).select(
            *df.columns, prediction
        )

    def predict_depths(
        self, df: DataFrame, attributes: Lookup | None = None, strict: bool = False
    ) -> DataFrame:
        """Add ``pred_0``, ``pred_1``, etc., where ``pred_k`` is the mean plus the first k effects.

        If ``strict``, also add ``unseen_keys``, naming each row's keys that have no fitted effect.
        """
        predictions = [F.lit(self.mean).cast("double")]
        for key in self.keys:
            predictions.append(
                predictions[-1]
                + (_effect_or_null(key) if strict else _effect_or_zero(key))
            )
        output_cols = [
            column.alias(f"pred_{depth}") for depth, column in enumerate(predictions)
        ]
        if strict:
            unseen = [F.when(_effect_or_null(key).isNull(), key) for key in self.keys]
            output_cols.append(F.array_compact(F.array(*unseen)).alias("unseen_keys"))
        joined = _join_effects(FactTable(df), self.effects, self.keys, attributes)
        return joined.select(*df.columns, *output_cols)

    def errors(self, test: DataFrame, attributes: Lookup | None = None) -> DataFrame:
        """Evaluate every depth, by method name. The keys must be a prefix of ``FULL_KEYS``."""
        if self.keys != list(FULL_KEYS[: len(self.keys)]):
            raise ValueError(f"methods are named for the keys {FULL_KEYS} only")
        columns = {
            METHODS[depth]: f"pred_{depth}" for depth in range(len(self.keys) + 1)
        }
        return evaluate_methods(self.predict_depths(test, attributes), columns)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the mean and the effect tables in a single commit."""
        tables = {key: self.table(key) for key in self.keys}
        metadata = {"mean": self.mean, "keys": self.keys}
        CommitLog(spark, folder).commit(partial(write_all, tables), metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> EffectsModel:
        """Load a saved model."""
        commit_log = CommitLog(spark, folder)
        metadata = commit_log.details()
        path = commit_log.latest_path()
        effects = [
            Lookup.of(read_stored_table(spark, f"{path}/{key}"), key)
            for key in metadata["keys"]
        ]
        return cls(metadata["mean"], tuple(effects))


def fit_effects(
    train: DataFrame,
    keys: Sequence[str] = ID_KEYS,
    attributes: Lookup | None = None,
    penalty: float = 0,
) -> EffectsModel:
    """Fit the mean and one effect per key on the rows that have a rating.

    ``penalty`` is added to each key's row count, which shrinks the effects of rare keys towards 0.
    """
    facts = FactTable(_prepare_rated_rows(train))
    first_key = keys[:1]
    # Derive the global mean from the first key's sums to avoid an extra pass.
    sums = materialize(
        _sum_by(_remove_effects(facts, [], first_key, attributes), first_key)
    )
    mean = sums.selectExpr("sum(total) / sum(n)").first()[0]
    effect = _effect_from_sums(mean, penalty)
    fitted = [Lookup.of(sums.select(key, "n", effect), key) for key in first_key]
    return EffectsModel(
        mean, (*fitted, *_fit_sequentially(facts, fitted, keys[1:], attributes, effect))
    )


def backfit_effects(train: DataFrame, sweeps: int = 10) -> EffectsModel:
    """Fit item and user effects alternately, each against the other's latest values.

    One sweep gives the plain item-and-user model. Further sweeps correct each item's effect for
    the biases of the users who rated it. Only deltas are propagated: a key's effect decreases by
    the other side's latest deltas, averaged over that key's ratings.
    """
    if sweeps < 1:
        raise ValueError("backfitting needs at least one sweep")
    model = fit_effects(train)
    rated = _prepare_rated_rows(train)
    deltas = {key: [model.table(key)] for key in ID_KEYS}
    with (
        grid_of(rated, "user_id", "item_id") as users_to_items,
        grid_of(rated, "item_id", "user_id") as items_to_users,
    ):
        for grid in [users_to_items, items_to_users] * (sweeps - 1):
            delta_sums = grid.totals(deltas[grid.source][-1], "effect")
            delta = delta_sums.selectExpr(grid.target, "n", "-total / n AS effect")
            deltas[grid.target].append(materialize(delta))

    def sum_deltas(key: str) -> Lookup:
        effects = (
            union_all(deltas[key])
            .groupBy(key, "n")
            .agg(F.sum("effect").alias("effect"))
        )
        return Lookup.of(materialize(effects), key)

    return EffectsModel(model.mean, tuple(map(sum_deltas, ID_KEYS)))


def smooth_date_effect(scored: DataFrame, reach_days: int = 182) -> DataFrame:
    """Compute each day's mean residual, and a weighted mean of residuals within ``reach_days``.

    Weights decay linearly with the distance in calendar days. Smoothing runs on daily aggregates,
    so its cost depends on the date range rather than the number of ratings.
    """
    daily_sums = (
        scored.dropna(subset=["rating", "ts"])
        .groupBy(epoch_to_date("ts").alias("day"))
        .agg(F.expr("count(*) AS n"), F.expr("sum(rating - prediction) AS residual"))
    )
    weight = f"({reach_days + 1} - abs(distance))"
    return (
        daily_sums.selectExpr(
            "*", f"explode(sequence(-{reach_days}, {reach_days})) AS distance"
        )
        .groupBy(F.expr("day + distance AS rating_date"))
        .agg(
            F.expr("sum(n) FILTER (WHERE distance = 0) AS n"),
            F.expr("sum(residual / n) FILTER (WHERE distance = 0) AS day_effect"),
            F.expr(f"sum({weight} * residual) / sum({weight} * n) AS smooth_effect"),
        )
        .filter("n IS NOT NULL")
    )


def evaluate_mean_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return one row with the training mean and the RMSE of predicting it for every test rating."""
    train_stats = global_mean(train).first()
    mean = F.lit(train_stats.mean_rating).cast("double")
    return test.agg(
        F.lit(train_stats.n).cast("bigint").alias("n_train"),
        mean.alias("mean_rating"),
        F.count("rating").alias("n_scored"),
        F.count_if(F.isnull("rating")).alias("n_unscored"),
        rmse(mean).alias("rmse"),
    )


def _prepare_rated_rows(train: DataFrame) -> DataFrame:
    """Return the rated rows as partial aggregates, with count ``n`` and rating sum ``total``."""
    rated = train.filter("rating IS NOT NULL").withColumnRenamed("rating", "total")
    return rated.withColumn("n", F.lit(1))


def _effect_from_sums(mean: float | None, penalty: float = 0) -> Column:
    """Compute a key's effect. The mean is subtracted last so items with equal means tie exactly."""
    shrinkage = F.expr(f"n / (n + {penalty}D)")
    return ((F.expr("total / n") - F.lit(mean)) * shrinkage).alias("effect")


def _fit_sequentially(
    facts: FactTable,
    previous_effects: Sequence[Lookup],
    keys: Sequence[str],
    attributes: Lookup | None,
    effect: Column,
) -> Iterator[Lookup]:
    """Fit each key in a separate pass until only low-cardinality keys remain.

    Those share one final pass: residuals are pre-aggregated by the combination of those keys, and
    the remaining effects are fitted on that small table.
    """
    fitted = list(previous_effects)
    for i, key in enumerate(keys):
        remaining = keys[i:]
        if fitted and len(remaining) > 1 and set(remaining).isdisjoint(ID_KEYS):
            aggregated = _sum_by(
                _remove_effects(facts, fitted, remaining, attributes), remaining
            )
            yield from _fit_sequentially(
                FactTable(materialize(aggregated)), [], remaining, None, effect
            )
            return
        sums = _sum_by(_remove_effects(facts, fitted, [key], attributes), [key])
        read_by_later_passes = len(remaining) > 1 and key in ID_KEYS
        persist = materialize if read_by_later_passes else settle
        fitted.append(Lookup.of(persist(sums.select(key, "n", effect)), key))
        yield fitted[-1]


def _sum_by(rated: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rated.groupBy(*keys).agg(
        F.expr("sum(n) AS n"), F.expr("sum(total) AS total")
    )


def _remove_effects(
    facts: FactTable,
    effects: Sequence[Lookup],
    required_keys: Sequence[str],
    attributes: Lookup | None = None,
) -> DataFrame:
    total = F.col("total")
    for lookup in effects:
        total -= F.col("n") * _effect_or_zero(lookup.keys[0])
    return _join_effects(facts, effects, required_keys, attributes).withColumn(
        "total", total
    )


def _join_effects(
    facts: FactTable,
    effects: Sequence[Lookup],
    required_keys: Sequence[str],
    attributes: Lookup | None,
) -> DataFrame:
    """Join the effects, and also the attributes if the fact table lacks a key in use."""
    lookups = [
        lookup.select(F.col("effect").alias(f"_effect_{lookup.keys[0]}"))
        for lookup in effects
    ]
    used_keys = {*required_keys, *(lookup.keys[0] for lookup in effects)}
    if attributes and not used_keys <= set(facts.table.columns):
        lookups.insert(0, attributes)
    return facts.join(lookups)


def _effect_or_zero(key: str) -> Column:
    return F.expr(f"coalesce(_effect_{key}, 0D)")


def _effect_or_null(key: str) -> Column:
    return F.col(f"_effect_{key}")
