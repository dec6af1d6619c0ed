"""Incrementally load batches of new ratings into stored tables.

Each batch is committed atomically and identified by a content fingerprint. A batch with the same
label and rows is skipped, and a batch that has grown adds only its new rows. Loads are therefore
idempotent and can be rerun after an interruption or partway through a month.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.dates import SECONDS_PER_DAY, epoch_to_date
from halfstar.operators.relational import build_key_lookup
from halfstar.sources.outputs import StoredTable
from halfstar.sources.tables import RATING_COLUMNS

INITIAL, FEED = "ratings", "feed"
USER_ITEM_KEYS = ("user_id", "item_id")


def split_feed_by_month(feed: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield a ``(label, batch)`` pair per UTC arrival month, with labels such as ``2009-10``.

    32-bit timestamps span at most 1,634 months, so the months are safe to collect. Each batch is a
    range filter on ``arrived_ts``, which allows data skipping using Parquet statistics.
    """
    months = (
        feed.select(F.trunc(epoch_to_date("arrived_ts"), "month").alias("month"))
        .distinct()
        .selectExpr(
            "left(string(month), 7) AS label",
            f"unix_date(month) * {SECONDS_PER_DAY}L AS start",
            f"unix_date(add_months(month, 1)) * {SECONDS_PER_DAY}L AS end",
        )
    )
    for label, start, end in sorted(months.collect()):
        yield label, feed.filter(F.col("arrived_ts").between(start, end - 1))


class RatingLog:
    """Append-only log of all received ratings, with feed messages deduplicated."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = StoredTable(spark, folder)

    def start_from(self, ratings: DataFrame) -> None:
        """Write the initial ratings if they have not already been loaded."""
        self._table.append(_tag_with_source(ratings, INITIAL), "initial")

    def append(self, label: str, batch: DataFrame) -> None:
        """Append the messages in ``batch`` that are not already in the log.

        Deduplication only checks stored messages within the batch's ``row_id`` range, so the cost
        scales with the size of the batch rather than the log.
        """
        label = _append_fingerprint(label, batch)
        if self._table.has(label):
            return
        min_id, max_id = (
            batch.agg(agg_fn("row_id")).scalar() for agg_fn in (F.min, F.max)
        )
        existing_rows = self.read().filter(
            (F.col("source") == FEED) & F.col("row_id").between(min_id, max_id)
        )
        new_rows = (
            _tag_with_source(batch, FEED)
            .distinct()
            .join(existing_rows, "row_id", "left_anti")
        )
        self._table.append(new_rows.select(*existing_rows.columns), label)

    def read(self) -> DataFrame:
        """Return all stored rows, including their ``source``."""
        return self._table.read()


class CurrentRatings:
    """Merge-on-read table of the latest rating for each user and item.

    The row with the highest ``ts`` is kept, with null treated as oldest. Ties prefer feed rows,
    then the higher ``row_id``. Taking a maximum makes this independent of duplicates and batch order.

    A merge writes only the batch's latest rating per key, and reads apply these changes to the base
    table. Batches take effect immediately without a rewrite; :meth:`compact` rewrites them in bulk.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = StoredTable(spark, folder)

    def start_from(self, ratings: DataFrame) -> None:
        """Write the initial table if it does not already exist."""
        if not self._table.exists():
            self._table.replace(_get_latest_ratings(_tag_with_source(ratings, INITIAL)))

    def merge(self, label: str, batch: DataFrame) -> None:
        """Upsert a batch, inserting new user-item pairs and updating superseded ratings."""
        if not self._table.exists():
            raise FileNotFoundError(
                f"{self._table.folder} has no initial table to merge into"
            )
        latest_ratings = _get_latest_ratings(_tag_with_source(batch, FEED))
        self._table.append(
            latest_ratings,
            _append_fingerprint(label, batch),
            reader=type(self).__name__,
        )

    def read(self) -> DataFrame:
        """Return one row per user and item, shuffling only changed keys if they can be broadcast."""
        base_part, *change_parts = self._table.current()
        base = self._table.read([base_part])
        if not change_parts:
            return base
        changes = self._table.read(change_parts)
        changed_keys = build_key_lookup(changes, *USER_ITEM_KEYS)
        if not changed_keys.fits_broadcast:
            return _get_latest_ratings(base.unionByName(changes))
        merge_candidates = changed_keys.matching(base).unionByName(changes)
        return changed_keys.missing(base).unionByName(
            _get_latest_ratings(merge_candidates)
        )

    def compact(self) -> None:
        """Compact the base table and merged batches into a new base table."""
        if len(self._table.current()) > 1:
            self._table.replace(self.read())


def _append_fingerprint(label: str, batch: DataFrame) -> str:
    """Append the batch's row count and order-independent sum of row hashes to ``label``."""
    row_hash = F.xxhash64("row_id", *RATING_COLUMNS).cast("decimal(38)")
    n_rows, hash_sum = batch.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{label}.{n_rows}.{int(hash_sum or 0) % 2**64:016x}"


def _tag_with_source(ratings: DataFrame, source: str) -> DataFrame:
    return ratings.select(F.lit(source).alias("source"), "row_id", *RATING_COLUMNS)


def _get_latest_ratings(ratings: DataFrame) -> DataFrame:
    recency_key = f"struct(ts, source = '{FEED}' AS from_feed, row_id, rating)"
    return (
        ratings.dropna(subset=[*USER_ITEM_KEYS, "rating"])
        .groupBy(*USER_ITEM_KEYS)
        .agg(F.expr(f"max({recency_key}) AS winner"))
        .selectExpr(
            *USER_ITEM_KEYS,
            "winner.rating",
            "winner.ts",
            "winner.row_id",
            f"if(winner.from_feed, '{FEED}', '{INITIAL}') AS source",
        )
    )
