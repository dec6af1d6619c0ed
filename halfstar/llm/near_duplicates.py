"""Near-duplicate detection using b-bit MinHash, with verification on the full shingle sets.

1. Compute a sketch of every text. Documents with identical shingle sets collapse into one *node*,
   so exact duplicates add no further cost.
2. Nodes that share an LSH band key are candidates. Each is assigned to the *group* of its bucket's
   minimum node, which consolidates the many buckets containing the same few nodes.
3. Partition groups into *tiles* of bounded size. A task estimates similarities within a tile from
   the signatures. Texts are fetched and compared only for *families* (clusters of likely matches).
4. Store verified links as star graphs rather than all pairs, and compute connected components.

An oversized group is first randomly partitioned into tiles twice, which connects a large cluster of
near duplicates at linear cost. If several components remain, as with pages sharing a template, its
nodes are compared only where the exact filter in :mod:`halfstar.llm.prefix_filter` cannot rule out
a match. A candidate is skipped only if it is already connected or provably not a match, and bucket
sizes are never capped.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.columns import hash_bucket, named, text_or_empty, unique_column_name
from halfstar.llm.components import connected_components
from halfstar.llm.minhash import Matcher, MinHash, merge_matching_labels
from halfstar.llm.prefix_filter import group_by_rare_shingles
from halfstar.llm.tasks import make_batch_udf, map_groups
from halfstar.operators.lookups import Lookup
from halfstar.sources.scratch import materialize_with_cleanup, materialize

DEFAULT_MINHASH = MinHash()
# Approximate bytes of text per block; a tile holds at most two blocks. Each node is weighted by its
# text size plus a fixed overhead, which also bounds nodes per block and comparisons per tile.
BLOCK_BYTES = 2 * 1024 * 1024
NODE_BYTES = 24 * 1024

# Identifies a row's text even when ids are null or duplicated. Rows with an id sort first.
_ROW_KEY = "struct(doc_id IS NULL AS no_id, doc_id, xxhash64(text) AS text_hash)"
# Per-node columns needed for comparisons within a tile.
_SKETCH_COLUMNS = ("key", "n_shingles", "signature", "parities")


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    The component id is the minimum ``doc_id`` in the connected component, and that document is
    kept. Null texts and texts without words match nothing. Duplicate rows each produce a row with
    the same result. A document with a null id is kept only if all ids in its component are null.
    Texts are never truncated, other columns are not read, and empty input produces no rows.
    """
    return _assign_survivors(docs, minhash, block_bytes).selectExpr(
        "key.doc_id",
        "n_shingles",
        "survivor.doc_id AS component_id",
        "key.doc_id <=> survivor.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Keep exactly one row per component, with the minimum ``doc_id``, and all rows without words.

    Ties between rows with the same id and text go to the row whose JSON representation sorts first.
    All columns are preserved regardless of their names, and empty input produces no rows.
    """
    key_col = unique_column_name(docs, "key")
    is_survivor_col = unique_column_name(docs, "stays")
    duplicate_keys = materialize(
        _assign_survivors(docs, minhash, block_bytes)
        .filter("n_shingles > 0")
        .groupBy(
            F.col("key").alias(key_col), F.expr("key = survivor").alias(is_survivor_col)
        )
        .count()
        .filter(f"count > 1 OR NOT {is_survivor_col}")
        .drop("count")
    )
    flagged = Lookup.of(duplicate_keys, key_col).attach(
        docs.withColumn(key_col, F.expr(_ROW_KEY))
    )
    unique = flagged.filter(F.col(is_survivor_col).isNull()).drop(
        key_col, is_survivor_col
    )
    if duplicate_keys.filter(is_survivor_col).isEmpty():
        return unique
    row = F.struct(*map(named, docs.columns))
    deduplicated = (
        flagged.filter(is_survivor_col)
        .groupBy(key_col)
        .agg(F.min_by(row, F.to_json(row)).alias("row"))
    )
    return unique.union(deduplicated.select("row.*"))


def _assign_survivors(docs: DataFrame, minhash: MinHash, block_bytes: int) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, and the key of its component's ``survivor``."""
    texts = docs.select(F.expr(_ROW_KEY).alias("key"), text_or_empty().alias("text"))

    def compute() -> DataFrame:
        sketches = materialize(_compute_sketches(texts, minhash))
        nodes = materialize(_build_nodes(sketches))
        roots = _cluster_nodes(nodes, texts, minhash, block_bytes)
        survivors = Lookup.of(materialize(_select_survivors(nodes, roots)), "digest")
        joined = survivors.attach(sketches.select("key", "n_shingles", "digest"))
        return joined.selectExpr(
            "key", "n_shingles", "coalesce(survivor, key) AS survivor"
        )

    return materialize_with_cleanup(docs.sparkSession, compute)


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    schema = "n_shingles long, digest binary, signature binary, bands array<long>, parities binary"
    sketch_udf = make_batch_udf(
        texts.sparkSession, partial(map, minhash.sketch), schema
    )
    weight = (F.octet_length("text").cast("bigint") + NODE_BYTES).alias("weight")
    return texts.select("key", weight, F.inline(F.array(sketch_udf("text"))))


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Build one node per distinct shingle set, with the minimum ``key`` of its ``n_rows`` rows.

    Node ids are arbitrary and are stable only after the result is materialized.
    """
    first = F.min(F.struct(*_SKETCH_COLUMNS, "weight", "bands")).alias("first")
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first, F.count("*").alias("n_rows"))
        .select(
            F.monotonically_increasing_id().alias("node"), "digest", "n_rows", "first.*"
        )
    )


def _assign_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return distinct ``(group, node)`` pairs. Band keys are shuffled without the signatures."""
    node_buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("group"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    # Both sides are plain shuffles of tables, so adaptive query execution splits skewed buckets.
    return (
        node_buckets.join(shared_buckets, "bucket").select("group", "node").distinct()
    )


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash, block_bytes: int
) -> DataFrame:
    """Return the component ``root`` of every ``node`` connected to a node with a smaller id."""
    sketches = nodes.select("node", "weight", *_SKETCH_COLUMNS)
    members = materialize(_assign_candidate_groups(nodes).join(sketches, "node"))
    n_blocks = F.ceil(F.sum("weight") / block_bytes).alias("n")
    oversized_groups = materialize(
        members.groupBy("group").agg(n_blocks).filter("n > 1")
    )
    group_sizes = Lookup.of(oversized_groups, "group")
    random_tiles = _build_random_tiles(group_sizes.attach(members)).withColumn(
        "label", F.col("node")
    )
    roots = connected_components(_find_verified_links(random_tiles, texts, minhash))
    if oversized_groups.isEmpty():
        return roots

    labelled = group_sizes.matching(members).join(roots, "node", "left")
    labelled = materialize(
        labelled.selectExpr("group", "node", "key", "nvl(root, node) AS label")
    )
    mixed_groups = (
        labelled.groupBy("group")
        .agg(F.expr("min(label) < max(label) AS mixed"))
        .filter("mixed")
    )
    unresolved = materialize(
        labelled.join(mixed_groups, "group", "left_semi").drop("group").distinct()
    )
    if unresolved.isEmpty():
        return roots
    candidates = group_by_rare_shingles(_join_texts(unresolved, texts), minhash).join(
        sketches, "node"
    )
    tiles = _build_remaining_tiles(materialize(candidates), block_bytes)
    new_links = materialize(_find_verified_links(tiles, texts, minhash))
    return (
        roots if new_links.isEmpty() else connected_components(roots.union(new_links))
    )


def _build_random_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each group of ``n`` blocks twice so tiles overlap. Small groups get one tile."""
    tile_exprs = ", ".join(
        f"{salt} * n + pmod(xxhash64(node, group, {salt}), n)" for salt in (0, 1)
    )
    return members.withColumn(
        "tile", F.expr(f"explode(if(n IS NULL, array(0L), array({tile_exprs})))")
    )


def _build_remaining_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles pairing each leader (``leads``) with all differently labelled nodes in its group.

    A small group is a single tile. In a large group, the largest component is the core, and nodes
    fall into four categories (the ``sort`` column): non-core leaders, other non-core nodes, core
    leaders and other core nodes. Blocks in the first category are paired with all blocks, and those
    in the second are paired with those in the third.
    """
    weight_aggs = [
        F.expr("sum(weight) AS weight"),
        F.expr("sum(if(leads, weight, 0)) AS leaders"),
    ]
    category_weights = (
        "leaders - core.leaders",
        "weight - leaders - core.weight + core.leaders",
        "core.leaders",
        "core.weight - core.leaders",
    )
    n_blocks = [f"ceil(({weight}) / {block_bytes})" for weight in category_weights]
    block_offsets = ", ".join(
        " + ".join(["0L", *n_blocks[:i]]) for i in range(len(category_weights) + 1)
    )
    tiling_plans = (
        members.groupBy("group", "label")
        .agg(*weight_aggs)
        .groupBy("group")
        .agg(
            F.max(F.struct("weight", "label", "leaders")).alias("core"),
            *[F.sum(name).alias(name) for name in ("weight", "leaders")],
        )
        .filter(f"weight > {2 * block_bytes}")
        .selectExpr("group", "core.label AS core", f"array({block_offsets}) AS firsts")
    )
    paired_bounds = "firsts[array(0, 2, 1, 0)[sort]]", "firsts[array(4, 3, 2, 0)[sort]]"
    format_range = "slice(sequence({0}, {1}), 1, int({1} - {0}))".format
    paired_blocks = f"array_union({format_range('0L', 'firsts[1]')}, {format_range(*paired_bounds)})"
    tile_expr = "least(block, other) * firsts[4] + greatest(block, other)"
    return (
        Lookup.of(materialize(tiling_plans), "group")
        .attach(members)
        .withColumn("sort", F.expr("2 * int(label = core) + int(NOT leads)"))
        .withColumn("n", F.expr("firsts[sort + 1] - firsts[sort]"))
        .withColumn("block", F.expr("firsts[sort] + pmod(xxhash64(node), n)"))
        .withColumn(
            "tiles", F.expr(f"transform({paired_blocks}, other -> {tile_expr})")
        )
        .withColumn("tile", F.expr("explode(if(firsts IS NULL, array(0L), tiles))"))
    )


def _find_verified_links(
    tiles: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return links between the labels of verified near duplicates that share a tile."""

    def build_prefilters(rows: pa.Table) -> tuple[Matcher, Matcher]:
        sizes = rows["n_shingles"].to_numpy()
        parities = rows["parities"].to_pylist()
        return minhash.plausible(rows["signature"].to_pylist()), minhash.possible(
            sizes, parities
        )

    def find_candidates(rows: pa.Table, tile_ids: np.ndarray) -> pa.Table:
        labels = rows["label"].to_numpy()
        merged = merge_matching_labels(labels, *build_prefilters(rows), tiles=tile_ids)
        family_ids = tile_ids * len(rows) + np.unique(merged, return_inverse=True)[1]
        is_candidate = np.isin(family_ids, family_ids[merged != labels])
        return rows.append_column("family", pa.array(merged)).filter(is_candidate)

    def verify_candidates(rows: pa.Table, family_ids: np.ndarray) -> pa.Table:
        labels = rows["label"].to_numpy()
        text_matcher = minhash.confirmed(rows["text"].to_pylist())
        merged = merge_matching_labels(
            labels, *build_prefilters(rows), text_matcher, tiles=family_ids
        )
        return pa.table({"node": labels, "root": merged}).filter(labels != merged)

    projected = tiles.select("group", "tile", "label", *_SKETCH_COLUMNS)
    schema = projected.withColumn("family", F.col("label")).schema.toNullable()
    candidates = materialize(
        map_groups(projected, ["group", "tile"], find_candidates, schema)
    )
    keys = ["group", "tile", "family"]
    return map_groups(
        _join_texts(candidates, texts),
        keys,
        verify_candidates,
        "node bigint, root bigint",
    )


def _join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join texts on ``key``. A bounded broadcast filter avoids shuffling most unneeded texts."""
    key_buckets = F.broadcast(df.select(hash_bucket("key").alias("cell")).distinct())
    filtered_texts = texts.join(
        key_buckets, hash_bucket("key") == F.col("cell"), "left_semi"
    ).dropDuplicates(["key"])
    return df.join(filtered_texts, "key")


def _select_survivors(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the ``survivor`` key for each ``digest`` in a component with multiple rows."""
    node_roots = roots.union(roots.select("root", "root").distinct())
    members = materialize(
        nodes.join(node_roots, "node", "left")
        .filter("root IS NOT NULL OR n_rows > 1")
        .selectExpr("digest", "key", "coalesce(root, node) AS root")
    )
    survivors = materialize(members.groupBy("root").agg(F.min("key").alias("survivor")))
    return Lookup.of(survivors, "root").attach(members).select("digest", "survivor")
