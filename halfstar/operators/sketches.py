"""Approximate aggregations using fixed-size sketches, in one pass and without shuffling by ID."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.dates import epoch_year

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# Capacity of the frequent-items sketch, and its maximum error as a fraction of the row count.
TRACKED_KEYS = 10_000
COUNT_ERROR = 3.5 / TRACKED_KEYS


def estimate_distinct_by_year(ratings: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct user and item counts by rating year.

    Cumulative counts come from merging the yearly sketches, which avoids a second pass.
    """
    yearly_sketches = (
        ratings.filter("ts IS NOT NULL")
        .groupBy(epoch_year("ts").alias("rating_year"))
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("user_id", HLL_PRECISION).alias("users"),
            F.hll_sketch_agg("item_id", HLL_PRECISION).alias("items"),
        )
    )
    cumulative_window = Window.orderBy("rating_year")
    return yearly_sketches.select(
        "rating_year",
        "n",
        F.hll_sketch_estimate("users").alias("n_users"),
        F.hll_sketch_estimate("items").alias("n_items"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(cumulative_window)).alias(
            "users_to_date"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("items").over(cumulative_window)).alias(
            "items_to_date"
        ),
    )


def find_heavy_hitters(
    df: DataFrame, entity_keys: Mapping[str, str], min_share: float = 0.005
) -> DataFrame:
    """Find the IDs in each entity's key column that account for at least ``min_share`` of the rows.

    The result may include false positives that are below the threshold by less than twice the
    sketch's error bound. Null IDs are excluded.
    """
    threshold = min_share - COUNT_ERROR
    if threshold < COUNT_ERROR:
        raise ValueError(f"the sketch cannot resolve a share below {2 * COUNT_ERROR}")
    sketches = [
        F.struct(
            F.lit(entity).alias("entity"),
            F.expr(f"approx_top_k({key}, {TRACKED_KEYS}, {TRACKED_KEYS})").alias(
                "tracked"
            ),
        )
        for entity, key in entity_keys.items()
    ]
    return (
        df.agg(F.count("*").alias("n_total"), F.array(*sketches).alias("sketches"))
        .selectExpr("inline(sketches)", "n_total")
        .selectExpr("entity", "inline(tracked) AS (entity_id, n_estimate)", "n_total")
        .filter(f"entity_id IS NOT NULL AND n_estimate >= {threshold}D * n_total")
    )
