"""Convert a delimited genres column to long (exploded) or wide (multi-hot) format."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.columns import ColumnOrName
from halfstar.functions.genres import GENRE_SEPARATOR, listed_genres
from halfstar.functions.text import split_literal
from halfstar.sources.outputs import load_document, save_document

# Each genre becomes a column. Exceeding this limit indicates a corrupt catalogue and raises an error.
MAX_VOCABULARY = 10_000
GENRES_PER_MASK = 31


def explode_tags(
    df: DataFrame,
    column: str = "genres",
    separator: str = GENRE_SEPARATOR,
    name: str = "genre",
) -> DataFrame:
    """Explode a delimited string into raw tokens numbered from 1. Null yields one null token."""
    tokens = F.coalesce(
        split_literal(column, separator), F.array(F.lit(None).cast("string"))
    )
    exploded = df.select("*", F.posexplode(tokens).alias("piece_no", name)).drop(column)
    return exploded.withColumn("piece_no", F.col("piece_no") + 1)


def explode_listed_genres(df: DataFrame) -> DataFrame:
    """Explode ``genres`` into one row per ``genre``, dropping rows with no genres."""
    return df.withColumn("genre", F.explode(listed_genres("genres"))).drop("genres")


@dataclass(frozen=True)
class Vocabulary:
    """The genres seen in training, in indicator column order.

    Intermediate rows store genres as bitmasks, which are expanded to indicators only at the end.
    """

    genres: tuple[str, ...]

    @classmethod
    def fit(cls, df: DataFrame) -> Vocabulary:
        """Build a vocabulary from the distinct names in ``genres``, sorted by code point."""
        distinct_genres = explode_listed_genres(df.select("genres")).distinct()
        rows = distinct_genres.orderBy("genre").take(MAX_VOCABULARY + 1)
        if len(rows) > MAX_VOCABULARY:
            raise ValueError(
                f"more than {MAX_VOCABULARY} genres cannot each have a column"
            )
        return cls(tuple(row.genre for row in rows))

    @classmethod
    def of_rated(cls, ratings: DataFrame, movies: DataFrame) -> Vocabulary:
        """Build a vocabulary from the movies that appear in ``ratings``."""
        return cls.fit(movies.join(ratings.select("item_id").distinct(), "item_id"))

    @property
    def columns(self) -> list[str]:
        """Indicator column names, numbered because Spark column names are case-insensitive."""
        sanitized_names = (
            re.sub(r"\W+", "_", genre, flags=re.ASCII).lower() for genre in self.genres
        )
        return [
            f"genre_{i}_{name.strip('_')}" for i, name in enumerate(sanitized_names, 1)
        ]

    @property
    def mask_columns(self) -> list[str]:
        """Bitmask column names. Only large vocabularies need more than one."""
        return [
            f"genre_mask_{i}" for i in range(len(self.genres) // GENRES_PER_MASK + 1)
        ]

    def masks(self, genres: ColumnOrName) -> list[Column]:
        """Encode a genres string as bitmasks, setting one bit for each known genre it contains."""
        return [
            _genre_bitmask(genres, mask_genres).alias(mask)
            for mask, mask_genres in self._by_mask(self.genres)
        ]

    def indicators(self) -> list[str]:
        """Return one SQL expression per genre that extracts its 0/1 indicator from the bitmasks.

        Branchless expressions keep the generated code small enough for the JVM to compile.
        """
        return [
            f"(shiftright(coalesce({mask}, 0), {bit}) & 1)"
            for mask, mask_genres in self._by_mask(self.genres)
            for bit in range(len(mask_genres))
        ]

    def has_any_genre(self) -> Column:
        """Return a predicate that is true when at least one genre bit is set."""
        return F.expr(f"({' | '.join(self.mask_columns)}) <> 0")

    def spread(self, df: DataFrame) -> DataFrame:
        """Replace the bitmask columns with one 0/1 indicator column per genre."""
        indicator_exprs = [
            f"{expr} AS {name}" for expr, name in zip(self.indicators(), self.columns)
        ]
        return df.selectExpr("*", *indicator_exprs).drop(*self.mask_columns)

    def gather(self, df: DataFrame) -> DataFrame:
        """Replace the indicator columns with bitmasks. Inverse of :meth:`spread`."""
        mask_exprs = []
        for mask, indicator_cols in self._by_mask(self.columns):
            bit_exprs = [
                f"shiftleft({column}, {bit})"
                for bit, column in enumerate(indicator_cols)
            ]
            mask_exprs.append(f"{' | '.join(bit_exprs) or 0} AS {mask}")
        return df.selectExpr("*", *mask_exprs).drop(*self.columns)

    def pack(self, df: DataFrame) -> DataFrame:
        """Replace the indicator columns with a single ``genre_flags`` array column."""
        flags_expr = (
            f"CAST(array({', '.join(self.columns)}) AS array<int>) AS genre_flags"
        )
        return df.selectExpr("*", flags_expr).drop(*self.columns)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the ordered genres and their indicator column names."""
        save_document(spark, {"genres": self.genres, "columns": self.columns}, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Vocabulary:
        """Load a saved vocabulary."""
        return cls(tuple(load_document(spark, folder)["genres"]))

    def _by_mask(self, names: Sequence[str]) -> Iterator[tuple[str, Sequence[str]]]:
        for i, mask in enumerate(self.mask_columns):
            yield mask, names[i * GENRES_PER_MASK : (i + 1) * GENRES_PER_MASK]


def multi_hot(
    df: DataFrame, vocabulary: Vocabulary, column: str = "genres"
) -> DataFrame:
    """Replace a genres string with one 0/1 column per known genre. Unknown genres are ignored."""
    return vocabulary.spread(df.select("*", *vocabulary.masks(column)).drop(column))


def _genre_bitmask(genres: ColumnOrName, mask_genres: tuple[str, ...]) -> Column:
    names = F.lit(list(mask_genres)).cast("array<string>")
    bit_by_genre = F.map_from_arrays(
        names, F.lit([1 << i for i in range(len(mask_genres))]).cast("array<int>")
    )

    def set_bit(mask: Column, name: Column) -> Column:
        return mask.bitwiseOR(F.coalesce(bit_by_genre[name], F.lit(0)))

    return F.aggregate(listed_genres(genres), F.lit(0), set_bit)
