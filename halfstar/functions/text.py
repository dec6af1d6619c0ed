"""String cleaning and numeric parsing."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

from halfstar.functions.columns import ColumnOrName, as_column

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Strict numeric formats. A plain cast also accepts "+1", "1e3", "NaN" and padded strings.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
UNSIGNED_DECIMAL_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip Unicode whitespace from both ends; Spark's ``trim`` strips ASCII spaces only."""
    return F.btrim(text, F.lit(WHITESPACE))


def split_literal(text: ColumnOrName, separator: str, limit: int = -1) -> Column:
    """Split on a literal separator, left to right, into at most ``limit`` elements.

    Empty elements are preserved, and the last element contains the unsplit remainder.
    """
    return F.split(text, re.escape(separator), limit)


def parse_as(
    text: ColumnOrName, data_type: DataType, decimal_pattern: str = DECIMAL_PATTERN
) -> Column:
    """Parse text as ``data_type``, returning null for malformed or out-of-range values."""
    text = as_column(text)
    value = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(INTEGER_PATTERN), value)
    if isinstance(data_type, FractionalType):
        return F.when(text.rlike(decimal_pattern), value)
    return value
