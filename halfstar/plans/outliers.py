"""Detect outlier ratings by applying per-user Tukey fences to a model's residuals.

Outliers may be input errors or come from another person on a shared account. The fences are based
on each user's exact quartiles, which are robust to the outliers themselves.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.lookups import Lookup
from halfstar.operators.running import group_quantiles
from halfstar.sources.outputs import write_stored
from halfstar.sources.scratch import materialize, short_lived_scratch

QUARTILES = {"q1": 0.25, "median_residual": 0.5, "q3": 0.75}
# Residuals more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5
# Prevents floating-point error from producing outliers when all residuals are equal.
FENCE_TOLERANCE = 1e-6


def audit_outliers(
    scored: DataFrame, output_dir: str, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Write the ``outliers`` and ``users`` tables from rows with ``rating`` and ``prediction``.

    Returns each user's five-number summary of residuals, with outlier counts ``n_low`` and
    ``n_high``. Null user IDs form a single group, and rows with a null rating are excluded.
    """
    with short_lived_scratch(scored.sparkSession):
        rated = scored.filter("rating IS NOT NULL")
        residuals = materialize(
            rated.withColumn("residual", F.expr("rating - prediction"))
        )
        user_stats = materialize(
            group_quantiles(residuals, ["user_id"], "residual", QUARTILES)
        )

        margin = iqr_multiplier * (F.col("q3") - F.col("q1")) + FENCE_TOLERANCE
        bounds = [
            (F.col("q1") - margin).alias("low"),
            (F.col("q3") + margin).alias("high"),
        ]
        with_bounds = Lookup.of(
            user_stats.select("user_id", *bounds), "user_id"
        ).attach(residuals)
        outliers = with_bounds.filter("residual < low OR residual > high")
        count_exprs = (
            "count_if(residual < low) AS n_low",
            "count_if(residual > high) AS n_high",
        )
        counts = write_stored(outliers, f"{output_dir}/outliers").groupBy("user_id")
        counts = counts.agg(*map(F.expr, count_exprs))
        report = (
            Lookup.computed(counts, "user_id")
            .attach(user_stats)
            .fillna(0, ["n_low", "n_high"])
        )
        summary_exprs = "min AS min_residual", *QUARTILES, "max AS max_residual"
        report = report.selectExpr("user_id", "n", *summary_exprs, "n_low", "n_high")
        return write_stored(report, f"{output_dir}/users")
