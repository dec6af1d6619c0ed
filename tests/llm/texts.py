"""Synthetic text generators and document DataFrame helpers for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ka lo mi ren tu sa vel or ni ba che dü ém".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "no\u00a0break\u2003wide\x1cspace\x85here",
    "\ufeffÄÖÜ İß ſ K \U0001f9ea\U0001f9ea 漢字 \x00 end\n",
    "x" * 50_000,
]


def make_prose(n_words: int, seed: int) -> str:
    """Generate sentences of random synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 2, 1], k=n_words)
    return "".join(word + sep for word, sep in zip(words, separators)).strip()


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    """Replace ``n_replacements`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_replacements):
        words[i] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_corrupted_text(seed: int) -> str:
    """Generate prose corrupted with symbols, uppercase or repetition, depending on the seed."""
    words = make_prose(60 + seed % 90, seed).split()
    corrupted_variants = [
        [f"{word}$$$" for word in words],
        [f"{word.upper()}!!" for word in words],
        [word for word in words[:20] for _ in range(6)],
    ]
    return " ".join(corrupted_variants[seed % 3])


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return make_df(spark, enumerate(texts), DOCUMENTS_SCHEMA).coalesce(2)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]
