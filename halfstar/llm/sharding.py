"""Assign records to shards of roughly equal byte size using a fixed number of virtual slots.

A record's slot is a stable hash of its id and text. A small, versioned map assigns each slot to a
shard. Rebalancing updates that map, so only the records in reassigned slots move.
With ``by_text``, only the text is hashed, which co-locates identical texts in one shard.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.llm.columns import text_or_empty, unique_column_name
from halfstar.operators.running import with_running_sums
from halfstar.sources.outputs import CommitLog, load_document, save_document

N_SLOTS = 4_096
# Caps the size of the slot map and slot totals, the only data that is collected or broadcast.
MAX_SLOTS = 2**20
# Shards are balanced when the largest and smallest differ by at most this fraction of the mean.
TOLERANCE = 0.01


@dataclass(frozen=True)
class SlotTotals:
    """Row and byte counts per slot."""

    n_rows: tuple[int, ...]
    n_bytes: tuple[int, ...]

    @classmethod
    def of(cls, slotted_docs: DataFrame, n_slots: int) -> SlotTotals:
        """Aggregate all records in a single pass that shuffles only partial sums."""
        totals = slotted_docs.groupBy("virtual_slot").agg(F.count("*"), F.sum("size"))
        totals_by_slot = {slot: sums for slot, *sums in totals.collect()}
        return cls(*zip(*[totals_by_slot.get(slot, (0, 0)) for slot in range(n_slots)]))


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping, where ``shards[slot]`` is the slot's shard."""

    version: int
    n_shards: int
    shards: tuple[int, ...]

    @classmethod
    def initial(cls, n_shards: int, n_slots: int = N_SLOTS) -> SlotMap:
        """Create version 0, which assigns slots to shards round-robin."""
        _validate_shard_counts(n_shards, n_slots)
        return cls(0, n_shards, tuple(slot % n_shards for slot in range(n_slots)))

    def rebalanced(
        self, slot_bytes: Sequence[int], n_shards: int, tolerance: float = TOLERANCE
    ) -> SlotMap:
        """Return the next, rebalanced version of the map, or ``self`` if nothing changes.

        Slots of removed shards are reassigned first. Slots then move one at a time from the largest
        eligible shard to the smallest, until shards are balanced or no slot is small enough to help.
        """
        _validate_shard_counts(n_shards, len(self.shards))
        shards = [
            shard if shard < n_shards else slot % n_shards
            for slot, shard in enumerate(self.shards)
        ]
        slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
        for size, slot in sorted(
            (size, slot) for slot, size in enumerate(slot_bytes) if size
        ):
            slots_by_shard[shards[slot]].append((size, slot))
        loads = [sum(size for size, _ in slots) for slots in slots_by_shard]
        allowed_gap = tolerance * sum(loads) / n_shards
        while move := _find_rebalance_move(slots_by_shard, loads, allowed_gap):
            source, target, idx = move
            size, slot = slots_by_shard[source].pop(idx)
            insort(slots_by_shard[target], (size, slot))
            loads[source] -= size
            loads[target] += size
            shards[slot] = target
        if (n_shards, tuple(shards)) == (self.n_shards, self.shards):
            return self
        return SlotMap(self.version + 1, n_shards, tuple(shards))

    def moved_since(self, previous: SlotMap) -> list[int]:
        """Return the slots that are assigned to a different shard than in ``previous``."""
        pairs = zip(self.shards, previous.shards, strict=True)
        return [
            slot
            for slot, (new_shard, old_shard) in enumerate(pairs)
            if new_shard != old_shard
        ]

    def save(self, spark: SparkSession, map_dir: str) -> None:
        """Save this version, retaining previous versions."""
        save_document(spark, asdict(self), map_dir)

    @classmethod
    def load(cls, spark: SparkSession, map_dir: str) -> SlotMap | None:
        """Load the latest saved version, or return ``None`` if there is none."""
        if not CommitLog(spark, map_dir).exists():
            return None
        stored = load_document(spark, map_dir)
        return cls(stored["version"], stored["n_shards"], tuple(stored["shards"]))


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    map_dir: str,
    n_slots: int = N_SLOTS,
    tolerance: float = TOLERANCE,
    by_text: bool = False,
) -> DataFrame:
    """Rebalance the slot map in ``map_dir`` for ``docs`` and assign each record to a shard.

    Adds the columns of :func:`with_slots`, the ``shard``, a contiguous zero-based ``position``
    within the shard, and the ``map_version``. ``n_slots`` applies only if no map exists yet.

    Duplicate texts are distributed by id, and records with a null id by text. Rows with the same
    id and text share a slot and get adjacent positions. Empty input returns no rows, and existing
    columns with the added names are replaced. ``by_text`` co-locates all duplicates of a text, even
    if that skews their shard; row numbering within a slot is then spread across many tasks.
    """
    spark = docs.sparkSession
    stored_map = SlotMap.load(spark, map_dir)
    base_map = stored_map or SlotMap.initial(n_shards, n_slots)
    slotted_docs = with_slots(docs, len(base_map.shards), by_text)
    totals = SlotTotals.of(slotted_docs, len(base_map.shards))
    slot_map = base_map.rebalanced(totals.n_bytes, n_shards, tolerance)
    if slot_map != stored_map:
        slot_map.save(spark, map_dir)

    placement_col = unique_column_name(docs, "place")
    placements = spark.createDataFrame(_build_slot_placements(slot_map, totals)).select(
        "virtual_slot", F.struct("shard", "first_position").alias(placement_col)
    )
    joined = slotted_docs.join(F.broadcast(placements), "virtual_slot")
    order_cols = ["doc_id", "checksum"]
    offset_in_slot = (
        F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order_cols)) - 1
    )
    counter_cols = [
        unique_column_name(docs, "_row") + suffix
        for suffix in ("", "_before", "_total")
    ] * by_text
    if by_text:
        with_counter = joined.withColumn(counter_cols[0], F.lit(1))
        joined = with_running_sums(
            with_counter, ["virtual_slot"], order_cols, counter_cols[:1]
        )
        offset_in_slot = F.col(counter_cols[1])
    return joined.withColumns(
        {
            "shard": F.col(placement_col).shard.cast("int"),
            "position": F.col(placement_col).first_position + offset_in_slot,
            "map_version": F.lit(slot_map.version),
        }
    ).drop(placement_col, *counter_cols)


def with_slots(
    docs: DataFrame, n_slots: int = N_SLOTS, by_text: bool = False
) -> DataFrame:
    """Add the ``size``, ``checksum`` and ``virtual_slot`` columns.

    ``size`` is the text's UTF-8 byte length plus one for a separator; ``checksum`` is its CRC-32.
    """
    checksum = F.crc32(text_or_empty().cast("binary"))
    slot_hash = F.xxhash64(checksum) if by_text else F.xxhash64("doc_id", checksum)
    return docs.withColumns(
        {
            "size": F.octet_length(text_or_empty()).cast("bigint") + 1,
            "checksum": checksum,
            "virtual_slot": F.pmod(slot_hash, F.lit(n_slots)),
        }
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> str:
    """Write the records as a new commit, partitioned by shard, and return the commit's path."""
    commit_log = CommitLog(sharded_docs.sparkSession, output_dir)
    sorted_docs = sharded_docs.sortWithinPartitions("shard", "position")
    commit_log.commit(sorted_docs.write.partitionBy("shard").parquet)
    return commit_log.latest_path()


def _validate_shard_counts(n_shards: int, n_slots: int) -> None:
    if not 1 <= n_shards <= n_slots <= MAX_SLOTS:
        raise ValueError(
            f"cannot make {n_shards} shards of {n_slots} slots (at most {MAX_SLOTS})"
        )


def _find_rebalance_move(
    slots_by_shard: list[list[tuple[int, int]]], loads: list[int], allowed_gap: float
) -> tuple[int, int, int] | None:
    """Return source and target shards, and the index of the source slot that best balances them."""
    target, *sources = sorted(range(len(loads)), key=loads.__getitem__)
    for source in reversed(sources):
        gap, slots = loads[source] - loads[target], slots_by_shard[source]
        if gap <= allowed_gap:
            break
        half_gap_idx = bisect_left(slots, (gap / 2,))
        candidates = range(max(half_gap_idx - 1, 0), min(half_gap_idx + 1, len(slots)))
        best_idx = min(candidates, key=lambda idx: abs(gap - 2 * slots[idx][0]))
        if slots[best_idx][0] < gap:
            return source, target, best_idx
    return None


def _build_slot_placements(slot_map: SlotMap, totals: SlotTotals) -> pa.Table:
    """Build a lookup table of each slot's shard and its starting position within that shard."""
    shard_row_counts = [0] * slot_map.n_shards
    first_positions = []
    for shard, n_rows in zip(slot_map.shards, totals.n_rows):
        first_positions.append(shard_row_counts[shard])
        shard_row_counts[shard] += n_rows
    slots = range(len(slot_map.shards))
    return pa.table(
        {
            "virtual_slot": slots,
            "shard": slot_map.shards,
            "first_position": first_positions,
        }
    )
