"""Prefix filtering: find near-duplicate candidates by rarest shingles, with no false negatives.

Every shingle set is sorted in the same global order, rarest first. Two similar sets must share a
shingle in their prefixes, since the remainder is too short to reach the threshold (Xiao, Wang, Lin
and Yu, WWW 2008). At 80% similarity, that shingle is in the first fifth of both sets (the probing
prefix) and the first ninth of the smaller set (the indexing prefix, flagged by ``leads``). Pages
from the same template start with their own rare shingles, so they seldom become candidate pairs.

Shingle frequencies are exact counts over the input nodes.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.minhash import MinHash
from halfstar.llm.tasks import make_batch_udf
from halfstar.operators.lookups import Lookup, join_lookups
from halfstar.sources.scratch import materialize_with_cleanup, materialize


def group_by_rare_shingles(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign nodes to candidate groups, returning ``group``, ``node``, ``label`` and ``leads``.

    ``nodes`` needs ``node``, ``label`` and ``text`` columns. Any two near duplicates with different
    labels share a group in which ``leads`` is true for at least one of them.
    """
    return materialize_with_cleanup(
        nodes.sparkSession,
        lambda: _group_prefixes(materialize(_compute_prefixes(nodes, minhash))),
    )


def _compute_prefixes(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each node's prefix shingles, excluding those unique to that node."""
    hash_udf = make_batch_udf(
        nodes.sparkSession, partial(_hash_shingles, minhash), "array<bigint>"
    )
    sets = materialize(nodes.select("node", "label", hash_udf("text").alias("hashes")))
    exploded = sets.selectExpr(
        "node", "label", "size(hashes) AS n", "explode(hashes) AS shingle"
    )
    shared_shingles = materialize(
        exploded.groupBy("shingle").count().filter("count > 1")
    )

    # Minimum overlap with any near duplicate, and with one of equal or larger size.
    min_overlap = f"(bigint(n) * {minhash.percent} + 99) DIV 100"
    min_overlap_larger = (
        f"(bigint(n) * {2 * minhash.percent} - 1) DIV {100 + minhash.percent} + 1"
    )
    prefix = (
        f"slice(shared.shingle, 1, int(greatest(size(shared) - {min_overlap} + 1, 0)))"
    )
    return (
        join_lookups(exploded, [Lookup.of(shared_shingles, "shingle")], "inner")
        .groupBy("node", "label", "n")
        .agg(F.expr("sort_array(collect_list(struct(count, shingle))) AS shared"))
        .selectExpr(
            "node",
            "label",
            f"size(shared) - ({min_overlap_larger}) AS last",
            f"{prefix} AS early",
        )
        .selectExpr("node", "label", "last", "posexplode(early) AS (place, shingle)")
        .selectExpr("node", "label", "shingle", "place <= last AS leads")
    )


def _group_prefixes(prefixes: DataFrame) -> DataFrame:
    """Group shingles with the same min and max node to avoid duplicate candidate pairs."""
    groups = materialize(
        prefixes.groupBy("shingle")
        .agg(
            F.expr("xxhash64(min(node), max(node)) AS group"),
            F.expr("bool_or(leads) AND min(label) < max(label) AS is_open"),
        )
        .filter("is_open")
        .drop("is_open")
    )
    members = join_lookups(prefixes, [Lookup.of(groups, "shingle")], "inner")
    return members.groupBy("group", "node", "label").agg(
        F.bool_or("leads").alias("leads")
    )


def _hash_shingles(minhash: MinHash, texts: list[str]) -> list[np.ndarray]:
    return [minhash.shingle_hashes(text).view(np.int64) for text in texts]
