"""Quartiles and histograms of a numeric column. Nulls are ignored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.ranking import with_running_total
from halfstar.operators.summaries import group_counts

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
SUMMARY_COLUMNS = (
    "n_keys",
    "min_value",
    "q1",
    "median_value",
    "mean_value",
    "q3",
    "max_value",
)
# The rank error of an approximate quartile is at most the number of values divided by this.
QUARTILE_ACCURACY = 10_000
# Bin positions are rounded first so that floating-point error cannot change a value's bin.
POSITION_DECIMALS = 9
# A single task generates all bins, including empty ones. A width that needs more raises an error.
MAX_BINS = 1_000_000


def six_number_summary(
    df: DataFrame, column: str, weight: str | None = None
) -> DataFrame:
    """Return the count, minimum, exact interpolated quartiles, mean and maximum as one row.

    Spark's ``percentile`` collects all distinct values in one task. This keeps them distributed
    and locates each quartile with a cumulative count over the sorted values.
    """
    counts = group_counts(_select_valid_values(df, column, weight), ["value"], "n")
    cumulative_counts = with_running_total(counts, ["value"], "n")
    return cumulative_counts.agg(
        F.expr("coalesce(sum(n), 0) AS n_keys"),
        F.expr("min(value) AS min_value"),
        F.expr("sum(value * n) / sum(n) AS mean_value"),
        F.expr("max(value) AS max_value"),
        *[
            _interpolate_quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ],
    ).select(*SUMMARY_COLUMNS)


def approx_six_number_summary(df: DataFrame, column: str) -> DataFrame:
    """Compute :func:`six_number_summary` in a single pass, using approximate quartiles."""
    probabilities = list(QUARTILES.values())
    estimates = F.percentile_approx("value", probabilities, QUARTILE_ACCURACY)
    summary = _select_valid_values(df, column).agg(
        F.count("*").alias("n_keys"),
        F.min("value").alias("min_value"),
        F.avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
        *[estimates[i].alias(name) for i, name in enumerate(QUARTILES)],
    )
    return summary.select(*SUMMARY_COLUMNS)


def histogram(
    df: DataFrame, column: str, bins: int = 30, weight: str | None = None
) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, including empty bins.

    Bins are left-closed, and the last also includes the maximum. A constant column yields one bin.
    """
    if bins < 1:
        raise ValueError("a histogram needs at least one bin")
    values = _select_valid_values(df, column, weight)
    bounds = values.selectExpr("min(value) AS low", "max(value) AS high")
    position = (
        f"round(try_divide({bins} * (value - low), high - low), {POSITION_DECIMALS})"
    )
    binned = (
        values.withColumn("bounds", bounds.select(F.struct("*")).scalar())
        .select("value", "n", "bounds.*")
        .selectExpr(
            "low",
            "high",
            f"least(1 + int(coalesce({position}, 0)), {bins}) AS bin",
            "n",
        )
    )
    all_bins = bounds.filter("low IS NOT NULL").selectExpr(
        "low",
        "high",
        f"explode(sequence(1, if(low = high, 1, {bins}))) AS bin",
        "0 AS n",
    )
    return group_counts(
        binned.unionByName(all_bins), ["low", "high", "bin"], "n"
    ).selectExpr(
        "bin",
        f"low + (high - low) * (bin - 1) / {bins} AS bin_low",
        f"low + (high - low) * bin / {bins} AS bin_high",
        "n",
    )


def log_histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Build a log-scale histogram of the positive values, with bin edges in the original units."""
    log_values = df.select(F.log10(column).alias("exponent"))
    edges = {edge: F.pow(F.lit(10.0), edge) for edge in ("bin_low", "bin_high")}
    return histogram(log_values, "exponent", bins).withColumns(edges)


def histogram_by_width(
    df: DataFrame, column: str, width: float, weight: str | None = None
) -> DataFrame:
    """Count values in right-closed bins centred on multiples of ``width``, including empty bins."""
    if width <= 0:
        raise ValueError("a bin needs a positive width")
    binned = _select_valid_values(df, column, weight).withColumn(
        "step", F.ceil(F.col("value") / width - 0.5)
    )
    counts = group_counts(binned, ["step"], "n")
    # Referencing n in both branches of the plan lets them share one scan of the input.
    bounds = counts.filter("n >= 0").selectExpr("min(step) AS low", "max(step) AS high")
    error_sql = f"raise_error('a width of {width} needs more than {MAX_BINS} bins')"
    last_bin = f"if(high - low >= {MAX_BINS}, {error_sql}, high)"
    all_bins = bounds.selectExpr(
        f"explode(sequence(low, {last_bin})) AS step", "0 AS n"
    )
    filled = group_counts(counts.unionByName(all_bins), ["step"], "n")
    return filled.select((F.col("step") * float(width)).alias("bin_centre"), "n")


def _select_valid_values(
    df: DataFrame, column: str, weight: str | None = None
) -> DataFrame:
    row_weight = F.col(weight) if weight else F.lit(1)
    values = df.select(
        F.col(column).cast("double").alias("value"), row_weight.alias("n")
    )
    return values.filter("value IS NOT NULL AND NOT isnan(value)")


def _interpolate_quantile(probability: float) -> Column:
    """Interpolate the sorted values at the 0-based position ``probability * (total - 1)``."""
    position = f"{probability}D * (total - 1)"
    lower = f"min(value) FILTER (WHERE running > floor({position}))"
    upper = f"min(value) FILTER (WHERE running > ceil({position}))"
    return F.expr(f"{lower} + max({position} % 1) * ({upper} - {lower})")
