"""All credentials in this module are fake test values."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from halfstar.llm import secret_index
from halfstar.llm.secret_index import find_candidate_blocks, index_files, scan_files
from halfstar.llm.secret_scan import BASE_RULES, FORMAT_RULES
from halfstar.llm.trigrams import build_trigram_query
from halfstar.sources.outputs import StoredTable
from tests.llm.test_secret_scan import (
    SAMPLE_SECRETS,
    TEXT_FRAGMENTS,
    holds,
    plain_secrets,
)
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support import assert_rows, get_executed_plan

RANDOM_TEXTS = [
    "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=30)) for seed in range(400)
]
FILES = [
    RANDOM_TEXTS[:70],
    RANDOM_TEXTS[70:140],
    RANDOM_TEXTS[140:] + RANDOM_TEXTS[-9:],
]
FILES += [[*EDGE_CASE_TEXTS, SAMPLE_SECRETS["github"]], [None]]
CONFLICTING_COLUMNS = ["place", "rows", "file", "_metadata", "a.b"]


def write_file(directory, file_id, texts):
    columns = {
        name: [file_id] * len(texts) for name in [*CONFLICTING_COLUMNS, "secrets"]
    }
    schema = pa.schema(
        [("text", pa.string()), *((name, pa.int64()) for name in columns)]
    )
    pq.write_table(
        pa.table({"text": texts, **columns}, schema),
        directory / f"part {file_id}.parquet",
    )


def reference_rows(files, kinds):
    for file_id, texts in enumerate(files):
        for text in texts:
            if spans := [span for span in plain_secrets(text) if span[0] in kinds]:
                yield text, *[file_id] * len(CONFLICTING_COLUMNS), spans


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for file_id, texts in enumerate(FILES):
        write_file(corpus_dir, file_id, texts)
    docs = spark.read.parquet(str(corpus_dir))
    return docs, index_files(docs, str(tmp_path_factory.mktemp("index")))


@pytest.fixture
def waves(monkeypatch):
    """Record each scan wave's files, executed plan, and file count after Spark's pruning."""
    calls, original_scan = [], secret_index._scan_wave

    def scan_spy(docs, candidates, wave, *args):
        result_df = original_scan(docs, candidates, wave, *args)
        scan_node = result_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
        calls.append(
            (
                wave,
                get_executed_plan(result_df),
                scan_node.selectedPartitions().totalNumberOfFiles(),
            )
        )
        return result_df

    monkeypatch.setattr(secret_index, "_scan_wave", scan_spy)
    return calls


def test_candidate_count_equals_rows_matching_query(stored):
    queries = [build_trigram_query(rule.pattern) for rule in BASE_RULES[:2]]
    blocks = find_candidate_blocks(stored[1], queries).collect()
    for i, query in enumerate(queries):
        n_candidates = sum((block.rows[i] % 2**64).bit_count() for block in blocks)
        assert n_candidates == sum(
            holds(query, text or "") for texts in FILES for text in texts
        )


def test_indexed_scan_matches_reference_scan(stored):
    assert_rows(
        scan_files(*stored, BASE_RULES),
        reference_rows(FILES, ["assign", "access", "hex"]),
    )


def test_small_wave_size_does_not_change_results(stored, waves):
    result_df = scan_files(
        *stored, BASE_RULES[:2], wave_bytes=3 * (secret_index.BLOCK_BYTES + 16)
    )
    assert_rows(result_df, reference_rows(FILES, ["assign", "access"]))
    assert [sum(file.n_blocks for file in wave) for wave, *_ in waves] == [2, 2]


def test_selective_rule_scans_one_file_without_python_udfs_or_shuffle(stored, waves):
    assert_rows(
        scan_files(*stored, FORMAT_RULES).select("secrets"), [([("github", 0, 40)],)]
    )
    ((_, plan, n_files),) = waves
    assert not re.search("Python|Arrow|Pandas|hashpartitioning", plan)
    assert n_files == 1


def test_new_and_modified_files_are_fully_scanned_then_indexed_incrementally(
    spark, tmp_path
):
    corpus_dir = tmp_path / "corpus"
    index_dir = str(tmp_path / "index")
    kinds = ["assign", "access"]
    corpus_dir.mkdir()
    files = [RANDOM_TEXTS[:70], RANDOM_TEXTS[70:140], RANDOM_TEXTS[140:]]
    for file_id, texts in enumerate([files[0], ["nothing yet"]]):
        write_file(corpus_dir, file_id, texts)
    stale_index = index_files(spark.read.parquet(str(corpus_dir)), index_dir)
    for file_id in (1, 2):
        write_file(corpus_dir, file_id, files[file_id])
    docs = spark.read.parquet(str(corpus_dir))
    assert_rows(
        scan_files(docs, stale_index, BASE_RULES[:2]), reference_rows(files, kinds)
    )

    index_files(docs, index_dir)
    index = index_files(docs, index_dir)
    assert_rows(scan_files(docs, index, BASE_RULES[:2]), reference_rows(files, kinds))
    table = StoredTable(spark, index_dir)
    files_per_commit = [
        table.read([commit]).select("file").distinct().count()
        for commit in table.current()
    ]
    assert files_per_commit == [0, 2, 2]


def test_empty_table_returns_no_rows(spark, tmp_path):
    write_file(tmp_path, 0, [])
    docs = spark.read.parquet(str(tmp_path / "part 0.parquet"))
    result_df = scan_files(docs, index_files(docs, str(tmp_path / "index")))
    assert result_df.columns == docs.columns
    assert result_df.isEmpty()
