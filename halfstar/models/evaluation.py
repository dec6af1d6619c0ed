"""Error metrics and model comparison. Rows with a null rating are excluded from all metrics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import ColumnOrName, as_column
from halfstar.operators.ranking import rank_small_table

# A model is acceptable if its RMSE is below this threshold.
RMSE_TARGET = 0.8775
# Compare errors at this many decimals so floating-point summation order cannot affect rankings.
COMPARED_DECIMALS = 9


def squared_error(
    prediction: ColumnOrName = "prediction", actual: str = "rating"
) -> Column:
    """Return the per-row squared error."""
    error = F.col(actual) - as_column(prediction)
    return error * error


def rmse(prediction: ColumnOrName = "prediction", actual: str = "rating") -> Column:
    """Return the root mean squared error as an aggregate expression."""
    return F.sqrt(F.avg(squared_error(prediction, actual)))


def residuals(
    df: DataFrame, terms: Sequence[ColumnOrName], actual: str = "rating"
) -> DataFrame:
    """Add a ``residual`` column: ``actual`` minus the sum of ``terms``."""
    return df.withColumn("residual", F.col(actual) - sum(map(as_column, terms)))


def error_metrics(
    prediction: ColumnOrName = "prediction", actual: str = "rating"
) -> list[Column]:
    """Return the aggregates ``n_scored``, ``n_unscored`` (rated but not predicted) and ``rmse``."""
    n_scored = F.count(squared_error(prediction, actual))
    return [
        n_scored.alias("n_scored"),
        (F.count(actual) - n_scored).alias("n_unscored"),
        rmse(prediction, actual).alias("rmse"),
    ]


def evaluate_methods(
    scored: DataFrame, predictions: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Return one row of :func:`error_metrics` per named prediction, computed in a single pass."""
    metrics = [
        F.struct(F.lit(method).alias("method"), *error_metrics(prediction))
        for method, prediction in predictions.items()
    ]
    return scored.agg(F.inline(F.array(*metrics)))


def rmse_sort_order(tie_break: ColumnOrName) -> list[ColumnOrName]:
    """Return the sort keys: rounded ``rmse`` ascending with nulls last, then ``tie_break``."""
    return [F.round("rmse", COMPARED_DECIMALS).asc_nulls_last(), tie_break]


def build_leaderboard(metrics: DataFrame, methods: Sequence[str]) -> DataFrame:
    """Return each method's ``n_scored``, ``rmse`` and rank (``place``).

    Ties are broken by position in ``methods``, earliest first.
    """
    method_position = F.array_position(F.lit(list(methods)), F.col("method"))
    return rank_small_table(
        metrics.drop("n_unscored"), rmse_sort_order(method_position)
    )
