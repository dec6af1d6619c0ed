"""Extract UTC date fields from epoch seconds.

Dates are computed arithmetically, without a timestamp cast, so the session time zone has no effect.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400


def epoch_to_date(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        F.floor(as_column(seconds) / SECONDS_PER_DAY).try_cast("int")
    )


def epoch_year(seconds: ColumnOrName) -> Column:
    """Extract the UTC year from epoch seconds. For example, -1 returns 1969."""
    return F.year(epoch_to_date(seconds))
