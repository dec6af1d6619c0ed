"""Model error breakdowns, and measurements of target leakage from mean encoding."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.models.boosting import BoostedModel
from halfstar.models.effects import EffectsModel
from halfstar.models.evaluation import evaluate_methods, rmse, squared_error
from halfstar.operators.features import MeanEncoder
from halfstar.operators.lookups import join_lookups
from halfstar.operators.relational import union_all, union_labelled
from halfstar.operators.sizing import settle
from halfstar.operators.summaries import global_mean
from halfstar.operators.tags import explode_listed_genres
from halfstar.sources.tables import MIN_RATINGS, ENTITY_KEYS


def error_by_genre(scored: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the mean error and RMSE of ``prediction`` for each genre."""
    per_item = (
        scored.filter("rating IS NOT NULL")
        .groupBy("item_id")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(rating - prediction) AS errors"),
            F.sum(squared_error()).alias("squares"),
        )
    )
    return (
        explode_listed_genres(
            per_item.join(movies.select("item_id", "genres"), "item_id")
        )
        .groupBy("genre")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(errors) / sum(n) AS mean_error"),
            F.expr("sqrt(sum(squares) / sum(n)) AS rmse"),
        )
    )


def error_by_support(model: EffectsModel, test: DataFrame) -> DataFrame:
    """Compute an item-and-user model's RMSE, bucketed by item and user training rating counts."""
    support_lookups = [
        lookup.select(
            _band(entity).alias(f"{entity}_band"), F.col("effect").alias(entity)
        )
        for entity, lookup in zip(ENTITY_KEYS, model.effects, strict=True)
    ]
    unseen_defaults = {
        "item_band": "unseen",
        "user_band": "unseen",
        "item": 0.0,
        "user": 0.0,
    }
    prediction = F.lit(model.mean) + F.col("item") + F.col("user")
    return (
        join_lookups(test.filter("rating IS NOT NULL"), support_lookups)
        .fillna(unseen_defaults)
        .groupBy("item_band", "user_band")
        .agg(F.count("*").alias("n"), rmse(prediction).alias("rmse"))
    )


def measure_encoding_leakage(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compare the test RMSE of per-key means computed on the test set and on the training set.

    A key's squared error around any value can be derived from its count, mean and variance, so
    only per-key aggregates are joined.
    """
    overall_mean = global_mean(train).select("mean_rating").scalar()

    def measure_key(key: str) -> DataFrame:
        test_stats = (
            test.filter("rating IS NOT NULL")
            .groupBy(key)
            .agg(
                F.expr("count(*) AS n"),
                F.expr("avg(rating) AS own_mean"),
                F.expr("var_pop(rating) AS spread"),
            )
        )
        train_means = train.groupBy(key).agg(F.avg("rating").alias("train_mean"))
        mean_diff = F.col("own_mean") - F.coalesce("train_mean", overall_mean)
        return (
            test_stats.join(
                train_means.withColumnRenamed(key, "known"),
                F.expr(f"{key} <=> known"),
                "left",
            )
            .withColumn("gap", mean_diff)
            .selectExpr(
                "coalesce(sum(n), 0) AS n",
                "count_if(n = 1) AS n_alone",
                "sqrt(sum(n * spread) / sum(n)) AS own_rmse",
                "sqrt(sum(n * (spread + gap * gap)) / sum(n)) AS train_rmse",
            )
        )

    return union_labelled(
        {entity: measure_key(key) for entity, key in ENTITY_KEYS.items()}, "entity"
    )


def measure_boosted_leakage(model: BoostedModel, wide_df: DataFrame) -> DataFrame:
    """Compare the boosted model's error with training means and means leaked from ``wide_df``."""
    models = {
        "training_means": model,
        "own_means": replace(model, means=MeanEncoder.fit(wide_df)),
    }
    # Score in separate jobs so that executors don't hold both sets of means in memory at once.
    return union_all(
        settle(evaluate_methods(variant.predict(wide_df), {name: "prediction"}))
        for name, variant in models.items()
    )


def _band(entity: str) -> Column:
    return F.when(F.col("n") >= MIN_RATINGS[entity], "many").otherwise("few")
