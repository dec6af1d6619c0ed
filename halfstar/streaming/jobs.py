"""Streaming jobs. Each ``start_`` function returns the running query.

A job restarted with the same output directory resumes with exactly-once semantics. Rows are
processed by the same operators as in batch jobs, so results do not depend on arrival order or
micro-batch boundaries. See ``start_foreach_batch`` for the meaning of ``interval``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.dates import SECONDS_PER_DAY, epoch_to_date
from halfstar.models.boosting import BoostedModel
from halfstar.models.effects import EffectsModel
from halfstar.models.evaluation import RMSE_TARGET, squared_error
from halfstar.operators.features import (
    build_feature_encoder,
    build_release_year_lookup,
    with_rating_year,
)
from halfstar.operators.lookups import Lookup
from halfstar.operators.tags import Vocabulary, explode_listed_genres
from halfstar.session import run_together
from halfstar.sources.outputs import StoredTable
from halfstar.sources.raw import parse_rating_lines
from halfstar.streaming.sinks import (
    RunningSums,
    append_batch,
    start_append_query,
    start_foreach_batch,
)

# A rating is late if it arrives more than this many seconds after its event time.
LATE_THRESHOLD_SECONDS = SECONDS_PER_DAY


def start_ingestion(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append valid ratings to the ``rows`` table and rejected lines to ``quarantine``."""
    spark = lines.sparkSession
    rows_table, quarantine_table = (
        StoredTable(spark, f"{output_dir}/{name}") for name in ("rows", "quarantine")
    )
    for table, df in zip((rows_table, quarantine_table), parse_rating_lines(lines)):
        table.create(df.schema)

    def write_batch(batch: DataFrame, label: str) -> None:
        parsed = parse_rating_lines(batch)
        run_together(
            spark,
            lambda: append_batch(rows_table, parsed.rows, label),
            lambda: append_batch(quarantine_table, parsed.rejected, label),
        )

    return start_foreach_batch(lines, output_dir, write_batch, interval)


def start_features(
    feed: DataFrame,
    vocabulary: Vocabulary,
    movies: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Encode each event in the wide training schema and append it to the ``rows`` table."""
    encode = build_feature_encoder(vocabulary, movies)
    return start_append_query(
        feed, output_dir, lambda batch: encode(batch.drop("arrived_ts")), interval
    )


def start_effect_scoring(
    feed: DataFrame,
    model: EffectsModel,
    movies: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the additive effects model's prediction for each event to the ``rows`` table."""
    release_years = build_release_year_lookup(movies)

    def score_batch(batch: DataFrame) -> DataFrame:
        scored = model.predict(with_rating_year(batch), release_years)
        return scored.select("row_id", "rating", "prediction")

    return start_append_query(feed, output_dir, score_batch, interval)


def start_boosted_scoring(
    feed: DataFrame,
    model: BoostedModel,
    movies: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each event's item and user means and boosted-tree prediction to the ``rows`` table."""
    encode = build_feature_encoder(model.vocabulary, movies)

    def score_batch(batch: DataFrame) -> DataFrame:
        scored = model.shuffled_for(batch).predict(encode(batch))
        return scored.select("row_id", "rating", "item_avg", "user_avg", "prediction")

    return start_append_query(feed, output_dir, score_batch, interval)


def start_item_effects(
    feed: DataFrame, history: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a running count and sum of ratings per item, initialized from ``history``."""
    sums = _open_item_sums(feed.sparkSession, output_dir)

    def to_deltas(ratings: DataFrame, is_new: bool) -> DataFrame:
        return ratings.filter("rating IS NOT NULL").selectExpr(
            "item_id", "1 AS n", f"{int(is_new)} AS n_new", "rating AS total"
        )

    sums.add(to_deltas(history, is_new=False), "history")
    return start_foreach_batch(
        feed,
        output_dir,
        lambda batch, label: sums.add(to_deltas(batch, is_new=True), label),
        interval,
    )


def read_item_effects(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each item's counts, mean rating and effect as of the latest batch.

    Every new rating changes the global mean, and therefore all effects. Computing them at read
    time avoids rewriting every item in each batch.
    """
    sums = _open_item_sums(spark, output_dir).read()
    global_mean = sums.selectExpr("sum(total) / sum(n)").scalar()
    means = sums.selectExpr("item_id", "n", "n_new", "total / n AS mean_rating")
    return means.withColumn("effect", F.col("mean_rating") - global_mean)


def start_daily_genre_counts(
    feed: DataFrame, movies: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Count ratings by genre and event date. Late ratings update their original event date."""
    sums = _open_daily_genre_sums(feed.sparkSession, output_dir)
    genre_lookup = Lookup.of(movies.select("item_id", "genres"), "item_id")

    def write_batch(batch: DataFrame, label: str) -> None:
        joined = genre_lookup.attach(batch.dropna(subset=["rating", "ts"]))
        deltas = explode_listed_genres(joined).select(
            epoch_to_date("ts").alias("rating_date"),
            "genre",
            F.lit(1).alias("n"),
            F.col("rating").alias("total"),
            F.expr(f"int(arrived_ts - ts > {LATE_THRESHOLD_SECONDS}) AS n_late"),
        )
        sums.add(deltas, label)

    return start_foreach_batch(feed, output_dir, write_batch, interval)


def read_daily_genre_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the count, mean rating and late count per date and genre as of the latest batch."""
    sums = _open_daily_genre_sums(spark, output_dir).read()
    return sums.selectExpr(
        "rating_date", "genre", "n", "total / n AS mean_rating", "n_late"
    )


def start_daily_error(
    feed: DataFrame, model: EffectsModel, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Sum the squared errors of an item and user effects model by arrival date."""
    sums = _open_error_sums(feed.sparkSession, output_dir)

    def write_batch(batch: DataFrame, label: str) -> None:
        deltas = model.predict(batch.filter("rating IS NOT NULL")).select(
            epoch_to_date("arrived_ts").alias("arrival_date"),
            F.lit(1).alias("n"),
            squared_error().alias("squares"),
        )
        sums.add(deltas, label)

    return start_foreach_batch(feed, output_dir, write_batch, interval)


def read_daily_error(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return daily and cumulative RMSE, and whether the daily RMSE meets the target."""
    cumulative_window = "OVER (ORDER BY arrival_date)"
    return (
        _open_error_sums(spark, output_dir)
        .read()
        .selectExpr(
            "arrival_date",
            "n",
            "sqrt(squares / n) AS rmse",
            f"sqrt(sum(squares) {cumulative_window} / sum(n) {cumulative_window}) AS rmse_to_date",
        )
        .withColumn("meets_target", F.col("rmse") < RMSE_TARGET)
    )


def _open_item_sums(spark: SparkSession, output_dir: str) -> RunningSums:
    return RunningSums(spark, f"{output_dir}/items", ["item_id"])


def _open_daily_genre_sums(spark: SparkSession, output_dir: str) -> RunningSums:
    return RunningSums(spark, f"{output_dir}/genre_days", ["rating_date", "genre"])


def _open_error_sums(spark: SparkSession, output_dir: str) -> RunningSums:
    return RunningSums(spark, f"{output_dir}/errors", ["arrival_date"])
