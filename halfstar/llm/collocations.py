"""Mine collocations per language: phrases whose words co-occur far more often than by chance.

Each phrase is split at every space, and its count is compared with the count expected if the two
sides were independent. The minimum score across splits is used, so every word must be associated.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.phrase_counts import (
    DEFAULT_SETTINGS,
    PhraseSettings,
    find_frequent_phrases,
)
from halfstar.operators.lookups import Lookup, join_lookups
from halfstar.sources.scratch import materialize

TOP_PHRASES = 2_000
# Rank within salt buckets first, so each language's final task sees only the top rows per bucket.
N_SALT_BUCKETS = 256


def mine_collocations(
    docs: DataFrame,
    settings: PhraseSettings = DEFAULT_SETTINGS,
    top_k: int = TOP_PHRASES,
) -> DataFrame:
    """Return the ``top_k`` rows of :func:`score_phrases` per ``lang``, with a 1-based ``rank``.

    Score ties are broken by descending count, then by phrase in UTF-8 order. A null ``lang`` becomes
    ``und``, null and empty texts are ignored, and duplicate rows are each counted. Texts are never
    truncated, no other columns are read, and empty input produces empty output.
    """

    def rank_top_k(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), F.desc("count"), "phrase"
        )
        return df.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= top_k
        )

    scored_df = score_phrases(find_frequent_phrases(docs, settings))
    salted_df = scored_df.withColumn(
        "lane", F.pmod(F.xxhash64("phrase"), F.lit(N_SALT_BUCKETS))
    )
    return rank_top_k(rank_top_k(salted_df, "lang", "lane").drop("lane"), "lang")


def score_phrases(phrases_df: DataFrame) -> DataFrame:
    """Score each frequent multiword phrase not subsumed by a longer one at its lowest-scoring ``cut``.

    The ``score`` is ``1000 * count * total / (left_count * right_count)``, floored using exact
    arithmetic, where ``total`` is the language's word count. Ties go to the earliest split point.
    """
    counts_lookup = Lookup.of(
        phrases_df.select("lang", "phrase", "count"), "lang", "phrase"
    )

    def make_count_lookup(key_col: str, count_col: str) -> Lookup:
        return Lookup(
            counts_lookup.table.toDF("lang", key_col, count_col),
            ("lang", key_col),
            counts_lookup.hint,
        )

    totals_df = phrases_df.filter("n_words = 0").selectExpr("lang", "count AS total")
    splits_df = materialize(
        phrases_df.filter("n_words > 1 AND NOT absorbed")
        .selectExpr("*", "explode(sequence(1, n_words - 1)) AS cut")
        .selectExpr(
            "lang",
            "phrase",
            "count",
            "cut",
            "substring_index(phrase, ' ', cut) AS head",
            "substring_index(phrase, ' ', cut - n_words) AS tail",
        )
    )
    subphrase_lookups = [
        make_count_lookup("head", "left_count"),
        make_count_lookup("tail", "right_count"),
    ]
    cast_decimal = "CAST({} AS decimal(19, 0))".format
    score_expr = f"(1000 * {cast_decimal('count')} * total) DIV ({cast_decimal('left_count')} * right_count) AS score"
    return (
        join_lookups(splits_df, [Lookup.of(totals_df, "lang"), *subphrase_lookups])
        .groupBy("lang", "phrase", "count", "total")
        .agg(
            F.expr(
                f"min(struct({score_expr}, cut, left_count, right_count)) AS weakest"
            )
        )
        .select("lang", "phrase", "count", "total", "weakest.*")
    )
