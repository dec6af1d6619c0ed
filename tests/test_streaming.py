"""Tests for streaming jobs over multiple micro-batches, including mid-batch failure recovery."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from halfstar.models.effects import FULL_KEYS, EffectsModel, fit_effects
from halfstar.operators.features import build_release_year_lookup, with_rating_year
from halfstar.operators.lookups import Lookup
from halfstar.operators.tags import Vocabulary
from halfstar.queries import streams_sql
from halfstar.session import session_settings
from halfstar.sources import folders
from halfstar.sources.outputs import read_stored_table
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import read_table, read_tables
from halfstar.streaming import jobs, sinks
from halfstar.streaming.sources import read_feed_stream, read_line_stream
from tests.support import assert_matches_sql, assert_rows, write_lines, write_table


@pytest.fixture
def run_with_stops(spark, monkeypatch):
    """Run a job, injecting failures just before batch 0 commits and just after batch 1 commits.

    Compaction runs as often as possible, so the second failure occurs just before a compaction.
    """
    write_json = folders.write_json
    fail_before, fail_after = ["batch-0"], ["batch-1"]

    def failing_write(spark, path, content):
        if fail_before and fail_before[0] in path:
            raise InterruptedError(fail_before.pop())
        write_json(spark, path, content)
        if fail_after and fail_after[0] in path:
            raise InterruptedError(fail_after.pop())

    def run(start_query):
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    monkeypatch.setattr(folders, "write_json", failing_write)
    monkeypatch.setattr(sinks, "MAX_PENDING_COMMITS", 1)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run


@pytest.fixture(scope="module")
def feed(spark, odd_dir, tmp_path_factory):
    """Split the feed randomly into three micro-batches so that duplicate messages span batches."""
    landing = tmp_path_factory.mktemp("landing")
    messages = read_table(spark, odd_dir, "rating_feed").collect()
    random.Random(1).shuffle(messages)
    for batch_index in range(3):
        write_table(landing / str(batch_index), "rating_feed", messages[batch_index::3])
    return read_feed_stream(spark, f"{landing}/*", files_per_batch=1)


def test_features(spark, odd_dir, feed, run_with_stops, tmp_path):
    ratings, movies = read_tables(spark, odd_dir, "ratings", "movies")
    vocabulary = Vocabulary.of_rated(ratings, movies)
    run_with_stops(lambda: jobs.start_features(feed, vocabulary, movies, str(tmp_path)))
    stored = vocabulary.pack(read_stored_table(spark, f"{tmp_path}/rows"))
    assert_matches_sql(stored, streams_sql.STREAM_PREPARE_FEATURES, odd_dir)
    assert any((tmp_path / "rows").glob("*-merged-*"))
    state = spark.read.format("statestore").load(f"{tmp_path}/checkpoint")
    state_dtypes = state.select("key.*", "value.*").dtypes
    assert [name for name, dtype in state_dtypes if dtype != "void"] == ["row_id"]


def test_item_effects(spark, odd_dir, feed, run_with_stops, tmp_path):
    ratings = read_table(spark, odd_dir, "ratings")
    run_with_stops(lambda: jobs.start_item_effects(feed, ratings, str(tmp_path)))
    stored = jobs.read_item_effects(spark, str(tmp_path))
    assert_matches_sql(stored, streams_sql.STREAM_ITEM_EFFECTS, odd_dir)


def test_daily_genre_counts(spark, odd_dir, feed, run_with_stops, tmp_path):
    movies = read_table(spark, odd_dir, "movies")
    run_with_stops(lambda: jobs.start_daily_genre_counts(feed, movies, str(tmp_path)))
    stored = jobs.read_daily_genre_counts(spark, str(tmp_path))
    assert_matches_sql(stored, streams_sql.STREAM_DAILY_GENRE_COUNTS, odd_dir)


def test_effect_scores(spark, odd_dir, feed, run_with_stops, tmp_path):
    ratings, movies = read_tables(spark, odd_dir, "ratings", "movies")
    model = fit_effects(
        with_rating_year(ratings), FULL_KEYS, build_release_year_lookup(movies)
    )
    run_with_stops(
        lambda: jobs.start_effect_scoring(feed, model, movies, str(tmp_path))
    )
    stored = read_stored_table(spark, f"{tmp_path}/rows")
    assert_matches_sql(stored, streams_sql.STREAM_SCORE_EFFECTS, odd_dir)


def test_daily_error(spark, odd_dir, feed, run_with_stops, tmp_path):
    model = fit_effects(read_table(spark, odd_dir, "ratings"))
    run_with_stops(lambda: jobs.start_daily_error(feed, model, str(tmp_path)))
    stored = jobs.read_daily_error(spark, str(tmp_path))
    assert_matches_sql(stored, streams_sql.STREAM_DAILY_ERROR, odd_dir)


def test_model_too_large_to_broadcast_is_filtered_per_batch(
    spark, odd_dir, feed, tmp_path, monkeypatch
):
    fitted = fit_effects(read_table(spark, odd_dir, "ratings"))
    unused_keys = spark.range(10_000, 60_000).selectExpr("id", "1L", "id / 7")
    released = []
    monkeypatch.setattr(
        folders, "release_temporary", lambda spark, folder: released.append(folder)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        padded = [
            materialize(fitted.table(key).union(unused_keys)) for key in fitted.keys
        ]
        model = EffectsModel(fitted.mean, tuple(map(Lookup.of, padded, fitted.keys)))
        jobs.start_daily_error(feed, model, str(tmp_path)).awaitTermination()
    stored = jobs.read_daily_error(spark, str(tmp_path))
    assert_matches_sql(stored, streams_sql.STREAM_DAILY_ERROR, odd_dir)
    # Each of the three batches filters both lookups to its own keys, then releases those copies.
    assert len(released) == 6


def test_new_files_are_ingested_exactly_once(spark, run_with_stops, tmp_path):
    landing = tmp_path / "landing"
    output = f"{tmp_path}/out"
    landing.mkdir()

    def start_query():
        return jobs.start_ingestion(
            read_line_stream(spark, str(landing), files_per_batch=1), output
        )

    def write_input_file(name):
        # The last line is intentionally malformed.
        write_lines(landing / name, ["1::2::3::4", "1::2::3::4", "1::2"])

    start_query().awaitTermination()
    assert read_stored_table(spark, f"{output}/rows").isEmpty()

    names = ["first.dat", "second part+1%.dat", "third.dat"]
    write_input_file(names[0])
    write_input_file(names[1])
    run_with_stops(start_query)
    write_input_file(names[2])
    start_query().awaitTermination()
    assert_rows(
        read_stored_table(spark, f"{output}/rows"),
        [(name, 1, 2, 3.0, 4) for name in 2 * names],
    )
    rejected = [(name, "1::2", "bad_shape") for name in names]
    assert_rows(read_stored_table(spark, f"{output}/quarantine"), rejected)


def test_query_with_trigger_interval_stays_active(spark, tmp_path):
    write_lines(tmp_path / "landing/a.dat", ["1::2::3::4"])
    query = jobs.start_ingestion(
        read_line_stream(spark, f"{tmp_path}/landing"),
        f"{tmp_path}/out",
        "100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_rows(
        read_stored_table(spark, f"{tmp_path}/out/rows"), [("a.dat", 1, 2, 3.0, 4)]
    )
