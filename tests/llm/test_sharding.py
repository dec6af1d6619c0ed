import random
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from halfstar.llm.queries import document_shards
from halfstar.llm.sharding import SlotMap, assign_shards, write_shards
from halfstar.llm.tables import read_text_table
from tests.llm.texts import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, documents
from tests.support import assert_rows, make_df

SLOT_BYTES = [random.Random(slot).randrange(1_000) for slot in range(4_096)]


def spread(slot_map, slot_bytes):
    shard_bytes = [0] * slot_map.n_shards
    for shard, size in zip(slot_map.shards, slot_bytes):
        shard_bytes[shard] += size
    return sorted(shard_bytes)


def assert_contiguous_positions(shard_positions):
    counts = Counter(shard for shard, _ in shard_positions)
    assert sorted(shard_positions) == sorted(
        (shard, i) for shard, n in counts.items() for i in range(n)
    )


def test_adding_a_shard_moves_only_its_share_of_data():
    before = SlotMap.initial(8).rebalanced(SLOT_BYTES, 8)
    after = before.rebalanced(SLOT_BYTES, 9)
    shard_bytes = spread(after, SLOT_BYTES)
    assert shard_bytes[-1] - shard_bytes[0] <= 0.01 * sum(shard_bytes) / 9
    assert (
        sum(SLOT_BYTES[slot] for slot in after.moved_since(before))
        < 1.05 * sum(shard_bytes) / 9
    )
    assert after.version == before.version + 1
    assert after.rebalanced(SLOT_BYTES, 9) is after


def test_removing_shards_redistributes_their_slots():
    shard_bytes = spread(SlotMap.initial(8).rebalanced(SLOT_BYTES, 3), SLOT_BYTES)
    assert shard_bytes == pytest.approx([sum(SLOT_BYTES) / 3] * 3, rel=0.01)


def test_skewed_slot_gets_dedicated_shard_and_others_stay_balanced():
    slot_bytes = [sum(SLOT_BYTES), *SLOT_BYTES[1:]]
    *others, largest = spread(SlotMap.initial(4).rebalanced(slot_bytes, 4), slot_bytes)
    assert largest == slot_bytes[0]
    assert others[-1] < 1.02 * others[0]


def test_rejects_more_shards_than_slots():
    with pytest.raises(ValueError, match="cannot make"):
        SlotMap.initial(9, n_slots=8)


def test_resharding_updates_stored_slot_map_and_writes_shards(spark, tmp_path):
    docs = documents(spark, ["the same text"] * 900 + ["x" * i for i in range(600)])
    map_dir = f"{tmp_path}/map"
    before = {row.doc_id: row for row in assign_shards(docs, 3, map_dir).collect()}
    resharded_df = assign_shards(docs, 4, map_dir)
    after = resharded_df.collect()
    moved_bytes = sum(
        row.size for row in after if row.shard != before[row.doc_id].shard
    )
    assert moved_bytes == pytest.approx(sum(row.size for row in after) / 4, rel=0.1)
    assert all(row.virtual_slot == before[row.doc_id].virtual_slot for row in after)
    assert (
        SlotMap.load(spark, map_dir).version
        == after[0].map_version
        == before[0].map_version + 1
    )
    written_df = spark.read.parquet(write_shards(resharded_df, f"{tmp_path}/shards"))
    assert_rows(written_df.select(*resharded_df.columns), after)


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] + [(1, "twice"), (1, "twice")]
    conflicting_columns = {
        name: F.lit("old") for name in ("size", "shard", "place", "virtual_slot")
    }
    docs = make_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(conflicting_columns)
    sharded_rows = assign_shards(docs, 2, f"{tmp_path}/odd").collect()
    sizes = [len((text or "").encode()) + 1 for _, text in rows]
    assert sorted(row.size for row in sharded_rows) == sorted(sizes)
    assert {row.place for row in sharded_rows} == {"old"}
    assert_contiguous_positions([(row.shard, row.position) for row in sharded_rows])
    assert assign_shards(docs.limit(0), 2, f"{tmp_path}/empty").isEmpty()


def test_sharding_by_text_colocates_duplicates_despite_skew(spark, tmp_path, any_size):
    docs = documents(
        spark, ["the same text"] * 900 + ["x" * (i % 200) for i in range(600)]
    )
    sharded_rows = assign_shards(docs, 4, str(tmp_path), by_text=True).collect()
    assert len({(row.text, row.shard) for row in sharded_rows}) == 201
    assert (len(sharded_rows), len({row.shard for row in sharded_rows})) == (1_500, 4)
    assert_contiguous_positions([(row.shard, row.position) for row in sharded_rows])


def test_shard_assignment_follows_hash_and_slot_map_on_sample_data(spark, data_dir):
    def compute_slot(doc):
        hash_value = 42
        for value in (doc.doc_id, zlib.crc32(doc.text.encode())):
            hash_value = xxhash.xxh64_intdigest(value.to_bytes(8, "little"), hash_value)
        return hash_value % 4_096

    docs = read_text_table(spark, data_dir, "documents").collect()
    slot_bytes = [0] * 4_096
    shard_counts = Counter()
    expected = []
    for doc in docs:
        slot_bytes[compute_slot(doc)] += len(doc.text.encode()) + 1
    shards = SlotMap.initial(8).rebalanced(slot_bytes, 8).shards
    for slot, doc_id in sorted((compute_slot(doc), doc.doc_id) for doc in docs):
        expected.append((doc_id, shards[slot], shard_counts[shards[slot]]))
        shard_counts[shards[slot]] += 1
    assert_rows(
        document_shards(spark, data_dir).select("doc_id", "shard", "slot"), expected
    )


def test_sample_data_is_balanced_across_eight_shards(spark, data_dir):
    rows = document_shards(spark, data_dir).collect()
    docs = read_text_table(spark, data_dir, "documents").collect()
    texts = {doc.doc_id: doc.text.encode() for doc in docs}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    shard_bytes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(8)
    ]
    assert max(shard_bytes) < 1.03 * min(shard_bytes)
    assert_contiguous_positions([(row.shard, row.slot) for row in rows])
