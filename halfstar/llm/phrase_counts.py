"""Compute exact counts of all frequent phrases using an FM-index per corpus shard.

Each task indexes its own texts, with one language per shard, and the indexes are persisted. The
first pass aggregates unigram and bigram counts by hash across shards. Each later pass extends by
one word the phrases that a size-bounded Bloom filter marks as possibly frequent in the corpus. The
final pass decodes the remaining candidates and aggregates them by text, so neither hash collisions
nor false positives affect the counts.

A shard's counts are shuffled as one row of lists per hash bin. Tasks aggregate one bin at a time.

ASCII letters are lowercased. Phrases stay within *segments*, split at punctuation and line breaks.
"""

from __future__ import annotations

import math
import string
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from halfstar.llm.arrays import mix64, run_start_mask, stable_argsort
from halfstar.llm.columns import text_or_empty
from halfstar.llm.fm_index import BOUNDARY, FmIndex, PhraseIntervals
from halfstar.llm.key_filter import MAX_FILTER_BYTES, KeyBloomFilter
from halfstar.llm.tasks import map_batches
from halfstar.llm.words import TokenizedTexts
from halfstar.sources.scratch import (
    materialize_with_cleanup,
    materialize,
    create_scratch_dir,
)

SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
UNKNOWN_LANGUAGE = "und"
# Allocate one bin per BIN_WORDS corpus words. Each word starts one phrase of a given length.
BIN_WORDS, MIN_BINS = 500_000, 512
SHARD_SCHEMA = "lang string, size bigint, words binary, word_keys binary, forward binary, backward binary"
HASH_COUNTS_SCHEMA = "key array<bigint>, count array<int>"
PHRASE_COUNTS_SCHEMA = (
    "phrase string, count array<int>, before array<bigint>, after array<bigint>"
)
# Each shard is one large row. Have Parquet check sizes after every row so row groups hold only a few.
SHARD_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}

_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + SEGMENT_DELIMITERS,
    string.ascii_lowercase.encode() + b"\n" * len(SEGMENT_DELIMITERS),
)


@dataclass(frozen=True)
class PhraseSettings:
    """Frequent-phrase thresholds. The two byte limits bound memory use and do not affect results."""

    max_words: int = 5
    min_count: int = 100
    shard_bytes: int = 8 * 1024 * 1024
    filter_bytes: int = MAX_FILTER_BYTES

    def __post_init__(self):
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError(
                "a phrase has at least two words, and occurs at least once"
            )


DEFAULT_SETTINGS = PhraseSettings()


class _NgramLevel(NamedTuple):
    """A shard's n-grams of one length, with their hashes and their (n-1)-word prefix hashes."""

    phrases: PhraseIntervals
    keys: np.ndarray
    without_last: np.ndarray


def find_frequent_phrases(
    docs: DataFrame, settings: PhraseSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return frequent words and phrases per ``lang`` as ``phrase``, ``n_words`` and ``count``.

    A phrase is ``absorbed`` if a longer phrase in the result contains it and has the same count,
    meaning it is always preceded, or always followed, by the same word. The empty phrase holds the
    total word count.

    Overlapping occurrences and duplicate rows are all counted. A null ``lang`` becomes ``und``. Null
    and empty texts are ignored, and empty input produces no rows. Other columns are not read.
    """
    spark, filters = docs.sparkSession, []

    def count_phrases() -> DataFrame:
        shards = _materialise_shards(docs, settings)
        n_bins = max(
            math.ceil((shards.agg(F.sum("size")).first()[0] or 0) / BIN_WORDS), MIN_BINS
        )

        def group_by_bin(
            df: DataFrame, counts_of: Callable, counts_schema: str
        ) -> GroupedData:
            partition_fn = partial(
                _partition_counts, partial(counts_of, tuple(filters)), n_bins
            )
            return map_batches(
                df, partition_fn, f"lang string, bin bigint, {counts_schema}"
            ).groupBy("bin")

        for _ in range(2, settings.max_words):
            hash_counts = group_by_bin(
                shards.select("lang", "word_keys", "forward"),
                _count_by_hash,
                HASH_COUNTS_SCHEMA,
            )
            frequent_keys = hash_counts.applyInArrow(
                lambda rows: _aggregate_hash_counts(rows, settings), "key bigint"
            )
            bloom_filter = KeyBloomFilter.of(
                materialize(frequent_keys), settings.filter_bytes
            )
            filters.append(spark.sparkContext.broadcast(bloom_filter))
        schema = "lang string, phrase string, count bigint, absorbed boolean"
        return (
            group_by_bin(shards, _count_by_phrase, PHRASE_COUNTS_SCHEMA)
            .applyInArrow(lambda rows: _aggregate_phrase_counts(rows, settings), schema)
            .withColumn("n_words", F.regexp_count("phrase", F.lit("[^ ]+")))
        )

    try:
        return materialize_with_cleanup(spark, count_phrases)
    finally:
        for broadcast in filters:
            broadcast.destroy()


def _materialise_shards(docs: DataFrame, settings: PhraseSettings) -> DataFrame:
    spark = docs.sparkSession
    lang = F.coalesce(F.make_valid_utf8("lang"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(
        lang.alias("lang"), text_or_empty().cast("binary").alias("text")
    )
    path = f"{create_scratch_dir(spark)}/shards"
    shards = map_batches(texts, partial(_index_shards, settings), SHARD_SCHEMA)
    shards.write.options(**SHARD_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(SHARD_SCHEMA).parquet(path)


def _index_shards(
    settings: PhraseSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer texts by language, indexing the largest buffer when the total reaches ``shard_bytes``."""
    buffers: dict[str, list[bytes]] = defaultdict(list)
    buffer_sizes: Counter[str] = Counter()
    n_bytes = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            for chunk in _split_at_delimiters(
                text.as_py().translate(_NORMALISATION_TABLE), settings.shard_bytes
            ):
                buffers[lang].append(chunk)
                buffer_sizes[lang] += len(chunk)
                n_bytes += len(chunk)
                if n_bytes >= settings.shard_bytes:
                    ((largest_lang, _),) = buffer_sizes.most_common(1)
                    n_bytes -= buffer_sizes.pop(largest_lang)
                    yield _build_shard_index(
                        largest_lang, buffers.pop(largest_lang), settings.max_words
                    )
    for lang, buffer in buffers.items():
        yield _build_shard_index(lang, buffer, settings.max_words)


def _split_at_delimiters(text: bytes, shard_bytes: int) -> Iterator[bytes]:
    start = 0
    while start < len(text):
        end = text.find(b"\n", start + shard_bytes // 8) + 1 or len(text)
        yield text[start:end]
        start = end


def _build_shard_index(lang: str, texts: list[bytes], max_words: int) -> pa.RecordBatch:
    segments = TokenizedTexts.of(
        pc.split_pattern(pa.array(texts, pa.string()), "\n").flatten()
    )
    index = FmIndex.build(
        np.insert(segments.ids + 1, segments.bounds[1:], BOUNDARY), max_words - 1
    )
    words = segments.vocabulary.cast(pa.binary()).to_pylist()
    seed = xxhash.xxh3_64_intdigest(lang)
    keys = np.array(
        [0, *(xxhash.xxh3_64_intdigest(word, seed) for word in words)], np.uint64
    )
    arrays = {"word_keys": keys, "forward": index.forward, "backward": index.backward}
    serialized = {name: [values.tobytes()] for name, values in arrays.items()}
    vocab_bytes = b" ".join([b"", *words])
    return pa.record_batch(
        {"lang": [lang], "size": [len(segments.ids)], "words": [vocab_bytes]}
        | serialized
    )


def _iter_candidate_levels(
    index: FmIndex, word_keys: np.ndarray, filters: Sequence[Broadcast]
) -> Iterator[_NgramLevel]:
    """Yield candidate frequent phrases by length, up to the first length that has no filter.

    Uses Apriori pruning: an n-gram can be frequent only if its (n-1)-word prefix and suffix both
    are. The first filter covers both unigrams and bigrams.
    """
    predicates = [broadcast.value.passes for broadcast in (*filters[:1], *filters)]
    phrases = index.single_words()
    keys = word_keys[phrases.word]
    prefix_keys = np.zeros(len(phrases.word), dtype=np.uint64)
    for may_be_frequent in predicates or [partial(np.ones_like, dtype=bool)]:
        is_candidate = may_be_frequent(keys)
        phrases = phrases.only(is_candidate)
        keys = keys[is_candidate]
        prefix_keys = prefix_keys[is_candidate]
        yield _NgramLevel(phrases, keys, prefix_keys)
        phrases = index.extend_left(phrases)
        prefix_keys = mix64(prefix_keys)[phrases.parent] + word_keys[phrases.word]
        is_candidate = may_be_frequent(prefix_keys)
        phrases = phrases.only(is_candidate)
        prefix_keys = prefix_keys[is_candidate]
        keys = mix64(keys)[phrases.parent] + word_keys[phrases.word]
    yield _NgramLevel(phrases, keys, prefix_keys)


def _count_by_hash(
    filters: Sequence[Broadcast], shard: pa.StructScalar
) -> Iterator[dict]:
    """Yield the hashes and counts of candidate phrases whose length has no filter yet."""
    index = FmIndex(_binary_to_numpy(shard["forward"], np.int32))
    levels = list(
        _iter_candidate_levels(
            index, _binary_to_numpy(shard["word_keys"], np.uint64), filters
        )
    )
    for phrases, keys, _ in levels[-1:] if filters else levels:
        yield {
            "hash": keys,
            "key": keys.view(np.int64),
            "count": phrases.count.astype(np.int32),
        }


def _count_by_phrase(
    filters: Sequence[Broadcast], shard: pa.StructScalar
) -> Iterator[dict]:
    """Yield each phrase's text, count and the hash of its unique neighbour per side (0 if none)."""
    index = FmIndex(
        *(_binary_to_numpy(shard[name], np.int32) for name in ("forward", "backward"))
    )
    word_keys = _binary_to_numpy(shard["word_keys"], np.uint64)
    words, phrase_texts = pc.split_pattern(shard["words"], " ").values.cast(
        pa.string()
    ), pa.array([""])

    def build_columns(
        keys: np.ndarray, counts: np.ndarray, neighbours: Sequence[np.ndarray] = ()
    ) -> dict:
        before, after = word_keys.view(np.int64)[
            np.stack(neighbours or [np.zeros_like(counts)] * 2)
        ]
        counts = counts.astype(np.int32)
        return {
            "hash": keys,
            "phrase": phrase_texts,
            "count": counts,
            "before": before,
            "after": after,
        }

    yield build_columns(word_keys[:1], np.array([shard["size"].as_py()]))
    levels = list(_iter_candidate_levels(index, word_keys, filters))
    for n_words, ((phrases, keys, _), next_level) in enumerate(
        zip_longest(levels, levels[1:]), 1
    ):
        parts = words.take(phrases.word), phrase_texts.take(phrases.parent)
        phrase_texts = pc.binary_join_element_wise(*parts, " " if n_words > 1 else "")
        neighbours = index.sole_neighbours(phrases) if next_level else ()
        if next_level:
            # Only a frequent phrase can absorb another, so most neighbours need not be shuffled.
            neighbours[0][
                ~np.isin(np.arange(len(keys)), next_level.phrases.parent)
            ] = BOUNDARY
            neighbours[1][~np.isin(keys, next_level.without_last)] = BOUNDARY
        yield build_columns(keys, phrases.count, neighbours)


def _partition_counts(
    counts_of: Callable, n_bins: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch.to_struct_array()):
        counts = pa.concat_batches(
            [pa.record_batch(columns) for columns in counts_of(shard)]
        )
        bins = (counts["hash"].to_numpy() % n_bins).view(np.int64)
        order = stable_argsort(bins)
        counts, bins = counts.drop_columns("hash").take(order), bins[order]
        starts = np.flatnonzero(run_start_mask(bins))
        packed = (
            _pack_values(values, np.append(starts, len(bins))) for values in counts
        )
        columns = [pa.repeat(shard["lang"], len(starts)), bins[starts], *packed]
        yield pa.record_batch(columns, names=["lang", "bin", *counts.column_names])


def _pack_values(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Pack numbers into lists and strings into newline-delimited text.

    Delimited text takes half the space of a list of short strings.
    """
    lists = pa.ListArray.from_arrays(offsets, values)
    return pc.binary_join(lists, "\n") if pa.types.is_string(values.type) else lists


def _aggregate_hash_counts(rows: pa.Table, settings: PhraseSettings) -> pa.Table:
    entries = pa.table({name: pc.list_flatten(rows[name]) for name in ("key", "count")})
    totals = entries.group_by("key", use_threads=False).aggregate([("count", "sum")])
    return totals.select(["key"]).filter(
        pc.greater_equal(totals["count_sum"], settings.min_count)
    )


def _aggregate_phrase_counts(rows: pa.Table, settings: PhraseSettings) -> pa.Table:
    entries = {
        name: pc.list_flatten(rows[name]) for name in ("count", "before", "after")
    }
    entries["phrase"] = pc.list_flatten(pc.split_pattern(rows["phrase"], "\n"))
    entries["lang"] = rows["lang"].take(
        pc.list_parent_indices(rows["count"].combine_chunks())
    )
    neighbour_aggs = [
        (side, agg) for side in ("before", "after") for agg in ("min", "max")
    ]
    groups = pa.table(entries).group_by(["lang", "phrase"], use_threads=False)
    totals = groups.aggregate([("count", "sum"), *neighbour_aggs]).rename_columns(
        {"count_sum": "count"}
    )

    def has_unique_neighbour(side: str) -> np.ndarray:
        min_hash = totals[f"{side}_min"].to_numpy()
        max_hash = totals[f"{side}_max"].to_numpy()
        return (min_hash == max_hash) & (min_hash != 0)

    absorbed = pa.array(has_unique_neighbour("before") | has_unique_neighbour("after"))
    keep_mask = pc.or_(
        pc.greater_equal(totals["count"], settings.min_count),
        pc.equal(totals["phrase"], ""),
    )
    return (
        totals.select(["lang", "phrase", "count"])
        .append_column("absorbed", absorbed)
        .filter(keep_mask)
    )


def _binary_to_numpy(scalar: pa.BinaryScalar, dtype: type) -> np.ndarray:
    return np.frombuffer(scalar.as_buffer(), dtype)
