"""Taking a title such as ``Long Run (2007-2009)`` apart."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.functions.columns import ColumnOrName
from halfstar.functions.text import trim_whitespace

# Matches a name, a space, and a year or year range in parentheses.
TITLE_YEARS_PATTERN = r"(?s)^(.*) \(([0-9 -]*)\)$"


def split_title(title: ColumnOrName) -> Column:
    """Split a title into a struct of ``name`` and ``years``, or null if it has no year suffix."""
    trimmed = trim_whitespace(title)
    parts = F.struct(
        F.regexp_extract(trimmed, TITLE_YEARS_PATTERN, 1).alias("name"),
        F.regexp_extract(trimmed, TITLE_YEARS_PATTERN, 2).alias("years"),
    )
    return F.when(trimmed.rlike(TITLE_YEARS_PATTERN), parts)


def clean_title(title: ColumnOrName) -> Column:
    """Strip surrounding whitespace and the year suffix from a title."""
    return F.coalesce(split_title(title)["name"], trim_whitespace(title))


def release_year(title: ColumnOrName) -> Column:
    """Extract the title's trailing year (the start year for a range), or null if there is none."""
    years = F.regexp_extract(trim_whitespace(title), TITLE_YEARS_PATTERN, 2)
    # Keep strings of up to four characters as is; truncate longer ones at the first hyphen.
    first_year = F.regexp_extract(years, r"\A(.{0,4}\z|[^-]*)", 1)
    return F.trim(first_year).try_cast("int")
