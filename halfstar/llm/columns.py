"""Column helpers that let operators work safely with arbitrary input columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import ColumnOrName, as_column

# Number of hash buckets for ids. One number per bucket takes 32 MB, small enough to broadcast.
N_HASH_BUCKETS = 2**21


def text_or_empty(column: ColumnOrName = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(as_column(column)), F.lit(""))


def named(name: str) -> Column:
    """Reference a column by its literal name, quoting it so dots are not parsed as field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten ``struct`` into top-level columns, overwriting existing columns of the same name.

    Uses a generator expression so a downstream filter cannot make Spark evaluate the struct twice.
    """
    fields = F.inline(F.array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *[named(name) for name in df.columns if name.lower() not in field_names], fields
    )


def hash_bucket(key: ColumnOrName) -> Column:
    """Return the key's hash bucket. A bucket set can represent any key set, with false positives."""
    return F.pmod(F.xxhash64(key), F.lit(N_HASH_BUCKETS))
