"""Detect leaks from a benchmark too large to broadcast by joining on hashed substrings (seeds).

The first pass over the corpus emits seeds that pass a size-capped Bloom filter of benchmark seeds.
Joining them to the benchmark seeds gives candidate match positions. The second pass fetches each
text with candidates once, however many it has, and verifies them with Myers' edit distance. The
benchmark remains a DataFrame throughout, and the corpus is never copied.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.columns import hash_bucket, text_or_empty
from halfstar.llm.edit_matching import (
    Match,
    find_best_occurrence,
    map_to_original_offsets,
    normalise,
)
from halfstar.llm.key_filter import KeyBloomFilter
from halfstar.llm.piece_seeds import (
    compute_pattern_seeds,
    piece_length,
    find_text_seeds,
)
from halfstar.llm.tasks import make_batch_udf, bounded, map_batches
from halfstar.operators.lookups import Lookup
from halfstar.sources.scratch import materialize_with_cleanup, materialize


def text_digest() -> Column:
    """Return a hash of the row's text, so that duplicate texts are verified only once."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def find_leaks_by_join(
    docs: DataFrame, items: DataFrame, filter_bytes: int
) -> DataFrame:
    """Return the ``digest`` and ``leaks`` of each text that contains a benchmark item.

    ``items`` has a numeric ``item``, an ``item_id``, a normalised ``pattern`` and an edit ``budget``.
    """
    texts = docs.select(text_digest().alias("digest"), text_or_empty().alias("text"))

    def compute_leaks() -> DataFrame:
        item_lookup = Lookup.of(items, "item")
        candidates = _find_candidate_ranges(texts, items, filter_bytes)
        buckets = F.broadcast(
            candidates.select(hash_bucket("digest").alias("cell")).distinct()
        )
        candidate_texts = texts.join(
            buckets, hash_bucket("digest") == F.col("cell"), "left_semi"
        )
        # Each text row sorts before its candidates, so they can be verified in one streaming pass.
        sorted_rows = (
            item_lookup.select("pattern", "budget")
            .attach(candidates)
            .unionByName(
                candidate_texts.dropDuplicates(["digest"]), allowMissingColumns=True
            )
            .repartition("digest")
            .sortWithinPartitions("digest", "item", "first")
        )
        schema = "digest binary, item bigint, distance bigint, start bigint, end bigint"
        fields = ", ".join(f"int({name}) AS {name}" for name in Match._fields[1:])
        leak_struct = f"struct(item_id, {fields}, n_chars)"
        return (
            item_lookup.select("item_id", F.length("pattern").alias("n_chars"))
            .attach(materialize(map_batches(sorted_rows, _verify_candidates, schema)))
            .groupBy("digest")
            .agg(F.expr(f"sort_array(collect_list({leak_struct})) AS leaks"))
        )

    return materialize_with_cleanup(docs.sparkSession, compute_leaks)


def _find_candidate_ranges(
    texts: DataFrame, items: DataFrame, filter_bytes: int
) -> DataFrame:
    """Return ``first`` and ``last`` candidate starts per ``digest`` and ``item`` sharing a seed.

    Repetitive texts have many starts, so those within one item length are grouped into a row. The
    search windows at ``first`` and ``last`` overlap, so they cover every start in between.
    """
    spark = texts.sparkSession
    seed_schema = (
        "length int, seed array<bigint>, piece array<bigint>, offset array<bigint>"
    )
    seed_udf = make_batch_udf(spark, partial(map, _build_item_seeds), seed_schema)
    seed_cols = F.inline(F.array(seed_udf(F.struct("pattern", "budget"))))
    item_seeds = materialize(
        items.select("item", F.length("pattern").alias("n_chars"), seed_cols)
    )
    lengths = [row.length for row in item_seeds.select("length").distinct().collect()]
    keys = item_seeds.select(F.explode(F.array_union("seed", "piece")).alias("key"))
    bloom_bc = spark.sparkContext.broadcast(KeyBloomFilter.of(keys, filter_bytes))

    seeds = item_seeds.select(
        "item", "n_chars", F.inline(F.arrays_zip("seed", "offset"))
    )
    hits = map_batches(
        texts,
        partial(_find_seed_hits, lengths, bloom_bc),
        "digest binary, seed long, at long",
    )
    # Both sides are plain shuffles, so AQE can split partitions skewed by frequent seeds.
    candidates = (
        hits.join(seeds.hint("merge"), "seed")
        .groupBy("digest", "item", F.expr("floor((at - offset) / n_chars) AS stretch"))
        .agg(F.expr("min(at - offset) AS first"), F.expr("max(at - offset) AS last"))
    )
    try:
        return materialize(candidates.drop("stretch"))
    finally:
        bloom_bc.destroy()


def _build_item_seeds(item: dict) -> tuple:
    pattern, budget = item.values()
    arrays = (
        values.view(np.int64) for values in compute_pattern_seeds(pattern, budget)
    )
    return piece_length(len(pattern), budget), *arrays


def _find_seed_hits(
    lengths: Sequence[int], shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chain.from_iterable(map(bounded, batches)):
        normalised = [normalise(text)[0] for text in batch["text"].to_pylist()]
        offsets = np.cumsum([0, *(len(text) + 1 for text in normalised)])
        for seeds, starts in find_text_seeds(
            "\n".join(normalised), lengths, shared.value.passes
        ):
            row_idx = np.searchsorted(offsets, starts, side="right") - 1
            columns = (
                batch["digest"].take(row_idx),
                seeds.view(np.int64),
                starts - offsets[row_idx],
            )
            yield pa.record_batch(list(columns), names=["digest", "seed", "at"])


def _verify_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = chain.from_iterable(map(bounded, batches))
    rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    for digest, group in groupby(rows, itemgetter("digest")):
        text, matches = next(group)["text"], []
        normalised, _ = normalise(text)
        for (item, *query), candidates in groupby(
            group, itemgetter("item", "pattern", "budget")
        ):
            starts = chain.from_iterable(map(itemgetter("first", "last"), candidates))
            if best := find_best_occurrence(*query, normalised, starts):
                matches.append(Match(item, *best))
        if matches:
            columns = [
                [digest] * len(matches),
                *zip(*map_to_original_offsets(text, matches)),
            ]
            yield pa.record_batch(columns, names=["digest", "item", *Match._fields[1:]])
