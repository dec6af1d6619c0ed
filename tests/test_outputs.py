import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from halfstar.session import run_together, session_settings
from halfstar.sources import folders, scratch
from halfstar.sources.folders import exists, release_temporary
from halfstar.sources.outputs import (
    StoredTable,
    load_document,
    read_stored_table,
    save_document,
    write_stored,
)
from halfstar.sources.scratch import (
    materialize_with_cleanup,
    materialize,
    create_scratch_dir,
    get_shared_dir,
    short_lived_scratch,
)
from halfstar.streaming.sinks import RunningSums
from tests.support import assert_rows


def test_new_version_supersedes_previous_without_modifying_it(spark, tmp_path):
    first_version = write_stored(spark.range(2), str(tmp_path))
    write_stored(first_version.selectExpr("id + 10 AS other"), str(tmp_path))
    assert_rows(read_stored_table(spark, str(tmp_path)).select("other"), [(10,), (11,)])
    assert_rows(first_version, [(0,), (1,)])


def test_append_is_idempotent_per_label_after_replace(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(spark.range(1), "first")
    table.replace(table.read())
    reopened = StoredTable(spark, str(tmp_path))
    reopened.append(spark.range(1), "first")
    reopened.append(spark.range(5, 6), "second")
    assert_rows(reopened.read(), [(0,), (5,)])


def test_interrupted_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    def write_then_fail(path: str) -> None:
        spark.range(1, 2).write.parquet(path)
        raise InterruptedError

    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    with pytest.raises(InterruptedError):
        table.commit(write_then_fail, kind="added", label="delivery")
    assert_rows(read_stored_table(spark, str(tmp_path)), [(0,)])
    StoredTable(spark, str(tmp_path)).append(spark.range(1, 2), "delivery")
    assert_rows(read_stored_table(spark, str(tmp_path)), [(0,), (1,)])


def test_appends_compact_in_tiers_and_reopen_skips_superseded_commits(
    spark, tmp_path, monkeypatch
):
    for batch_id in range(13):
        table = StoredTable(spark, f"{tmp_path}/a,b")
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"batch-{batch_id}"
        )
        table.merge_additions(3)
    exists_calls = []
    monkeypatch.setattr(
        folders, "exists", lambda *args: exists_calls.append(args) or exists(*args)
    )
    reopened = StoredTable(spark, table.folder)
    assert [commit.tier for commit in reopened.current()] == [2, 1, 0]
    assert len(exists_calls) == 3
    reopened.append(spark.range(99), "batch-0")
    assert_rows(reopened.read(), [(batch_id,) for batch_id in range(13)])


def test_running_sums_are_aggregated_on_read(spark, tmp_path):
    sums = RunningSums(spark, str(tmp_path), ["id"])
    for label in ("first", "second"):
        sums.add(spark.range(2).selectExpr("id", "id + 1 AS n"), label)
    assert_rows(read_stored_table(spark, str(tmp_path)), [(0, 2), (1, 4)])


def test_table_is_readable_only_after_create(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/new")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(spark.range(1).schema)
    assert table.read().columns == ["id"]
    assert table.read().isEmpty()


def test_append_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        StoredTable(spark, str(tmp_path)).append(spark.range(1), "../elsewhere")


def test_load_document_returns_latest_version(spark, tmp_path):
    for content in ({"genres": ["Farce"]}, {"genres": ["Épopée"], "mean": 1 / 3}):
        save_document(spark, content, str(tmp_path))
        assert load_document(spark, str(tmp_path)) == content


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in path for path in files)


def test_cleanup_removes_only_scratch_dirs_created_in_scope(spark, tmp_path):
    outer_dir = create_scratch_dir(spark)
    with short_lived_scratch(spark):
        inner_dir = create_scratch_dir(spark)
    release_temporary(spark, str(tmp_path))
    assert [exists(spark, path) for path in (outer_dir, inner_dir, str(tmp_path))] == [
        True,
        False,
        True,
    ]


def test_materialize_with_cleanup_keeps_result_and_removes_scratch_across_threads(
    spark,
):
    scratch_dirs = []

    def compute():
        scratch_dirs.extend(run_together(spark, lambda: create_scratch_dir(spark)))
        return materialize(spark.range(2))

    assert_rows(materialize_with_cleanup(spark, compute), [(0,), (1,)])
    assert not exists(spark, *scratch_dirs)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_session_settings_are_restored_on_exit(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "halfstar.other": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("halfstar.other", None) is None


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_together(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_together(spark, spark.range(1).count, lambda: 1 / 0)


def test_long_running_write_cleans_up_its_shuffle_files(spark, monkeypatch):
    def list_shuffle_files():
        roots = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirs()
        )
        return {
            file for root in roots for file in Path(root.getPath()).glob("*/shuffle_*")
        }

    monkeypatch.setattr(scratch, "LONG_WORK_SECONDS", 0)
    files_before = list_shuffle_files()
    materialize(spark.range(100).repartition(3, "id"))
    deadline = time.monotonic() + 20
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
