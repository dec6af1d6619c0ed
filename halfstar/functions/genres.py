"""Parse delimited genre strings such as ``Farce|Heist``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.functions.columns import ColumnOrName
from halfstar.functions.text import split_literal

# The catalogue's genre delimiter and its placeholder for movies with no genres.
GENRE_SEPARATOR = "|"
NO_GENRE_MARKER = "(no genres listed)"


def listed_genres(genres: ColumnOrName) -> Column:
    """Split into raw genre names, dropping empty strings and the placeholder but not duplicates."""
    return F.array_remove(
        F.array_remove(split_literal(genres, GENRE_SEPARATOR), ""), NO_GENRE_MARKER
    )
