"""Readers for the raw export: headerless, unquoted text files of ratings and catalogue items."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from halfstar.functions.text import UNSIGNED_DECIMAL_PATTERN, parse_as, split_literal
from halfstar.operators.lookups import Lookup
from halfstar.operators.sizing import settle
from halfstar.sources.lines import LoadResult, read_lines

SEPARATOR = "::"
RATING_FIELDS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("item_id", LongType()),
        StructField("rating", DoubleType()),
        StructField("ts", LongType()),
    ]
)
# Ratings from 0.5 to 5 in steps of 0.5, matched as strings so invalid values can't round to valid.
HALF_STEP_PATTERN = r"0*(?:[0-4]\.50*|[1-5](?:\.0+)?)"
# Up to 18 digits always fit in a 64-bit integer.
SHORT_INTEGER_PATTERN = r"[0-9]{1,18}+"

BAD_SHAPE, BAD_NUMBER, OFF_SCALE = RATING_FAULTS = (
    "bad_shape",
    "bad_number",
    "off_scale",
)
BAD_ID = "bad_id"
CONFLICTING_ID = "conflicting_id"


def read_ratings(
    spark: SparkSession, path: str, separator: str = SEPARATOR
) -> LoadResult:
    """Read ``user_id::item_id::rating::ts`` files. Every line is either parsed or rejected."""
    return parse_rating_lines(read_lines(spark, path), separator)


def parse_rating_lines(lines: DataFrame, separator: str = SEPARATOR) -> LoadResult:
    """Parse rating lines into typed rows and rejects. Columns other than ``line`` pass through."""
    reason = _get_rejection_reason(separator)
    typed_cols = {
        field.name: raw_col.try_cast(field.dataType)
        for field, raw_col in zip(RATING_FIELDS, _split_rating_fields(separator))
    }
    return LoadResult(
        rows=lines.filter(reason.isNull()).withColumns(typed_cols).drop("line"),
        rejected=lines.filter(reason.isNotNull()).withColumn("reason", reason),
    )


def audit_rating_lines(lines: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Count total lines, valid lines and rejections by reason for each ``file_name``."""
    reason = F.col("reason")
    return (
        lines.withColumn("reason", _get_rejection_reason(separator))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            *[F.count_if(reason == code).alias(f"n_{code}") for code in RATING_FAULTS],
            F.count_if(reason.isNull()).alias("n_good"),
        )
    )


def _split_rating_fields(separator: str) -> list[Column]:
    """Split a rating line into four trimmed fields, plus a fifth holding any remainder."""
    n_parts = len(RATING_FIELDS) + 1
    fields = split_literal("line", separator, n_parts)
    return [F.trim(F.get(fields, i)) for i in range(n_parts)]


def _get_rejection_reason(separator: str) -> Column:
    """Return the rejection reason for a rating line, or null if it is valid.

    Nearly all lines pass a single fast-path regex. Only the rest are validated field by field.
    """
    fast_path_pattern = re.escape(separator).join(
        [
            SHORT_INTEGER_PATTERN,
            SHORT_INTEGER_PATTERN,
            HALF_STEP_PATTERN,
            SHORT_INTEGER_PATTERN,
        ]
    )
    user, item, rating, ts, remainder = _split_rating_fields(separator)
    bad_user, bad_item, bad_ts = (
        parse_as(col, LongType()).isNull() for col in (user, item, ts)
    )
    return (
        F.when(F.col("line").rlike(rf"\A{fast_path_pattern}\z"), None)
        .when(ts.isNull() | remainder.isNotNull(), BAD_SHAPE)
        .when(
            bad_user | bad_item | bad_ts | ~rating.rlike(UNSIGNED_DECIMAL_PATTERN),
            BAD_NUMBER,
        )
        .when(~rating.rlike(rf"\A{HALF_STEP_PATTERN}\z"), OFF_SCALE)
    )


def read_items(spark: SparkSession, path: str, separator: str = SEPARATOR) -> DataFrame:
    """Read ``item_id::title::genres`` files into one row per ``line``.

    Title and genres are preserved verbatim and default to empty strings. Any extra separators
    remain in genres. An unparseable id becomes null.
    """
    fields = split_literal("line", separator, 3)
    return read_lines(spark, path).select(
        parse_as(F.trim(F.get(fields, 0)), LongType()).alias("item_id"),
        F.coalesce(F.get(fields, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(fields, 2), F.lit("")).alias("genres"),
        "line",
    )


def deduplicate_items(entries: DataFrame) -> LoadResult:
    """Deduplicate the output of :func:`read_items` by item id.

    Identical entries collapse to one row. If an id has conflicting entries, none can be trusted
    and all are rejected. Comparing min and max detects conflicts without collecting the entries.
    """
    entry = F.struct("title", "genres")
    items = settle(
        entries.filter("item_id IS NOT NULL")
        .groupBy("item_id")
        .agg(
            F.min(entry).alias("entry"),
            (F.min(entry) != F.max(entry)).alias("conflicting"),
        )
    )
    conflicts = Lookup.of(items.filter("conflicting").drop("entry"), "item_id")
    reason = F.when(F.isnull("item_id"), BAD_ID).when(
        F.col("conflicting"), CONFLICTING_ID
    )
    checked_lines = conflicts.attach(entries).select("line", reason.alias("reason"))
    return LoadResult(
        rows=items.filter("NOT conflicting").select("item_id", "entry.*"),
        rejected=checked_lines.filter("reason IS NOT NULL"),
    )
