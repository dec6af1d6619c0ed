import pytest
from pyspark.sql import functions as F

from halfstar.operators import relational, sizing
from halfstar.operators.lookups import FactTable, Lookup, join_lookups
from halfstar.operators.sizing import is_small, measure_bytes
from halfstar.session import session_settings
from halfstar.sources.scratch import materialize
from tests.support import assert_rows, get_executed_plan, make_df

PAIRS_SCHEMA = "user_id bigint, item_id bigint"


def test_lookup_joins_are_null_safe(spark, any_size):
    df = make_df(spark, [(None,), (0,), (1,), (1,), (2,)], "key bigint")
    for mapping in ({None: "null", 1: "one"}, {0: "zero"}, {None: "null", 0: "zero"}):
        lookup = Lookup.of(
            make_df(spark, mapping.items(), "key bigint, value string"), "key"
        )
        keys = [row.key for row in df.collect()]
        assert_rows(lookup.attach(df), [(key, mapping.get(key)) for key in keys])
        assert_rows(lookup.matching(df), [(key,) for key in keys if key in mapping])
        assert_rows(lookup.missing(df), [(key,) for key in keys if key not in mapping])


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salting_spreads_duplicate_hot_key_rows_across_partitions(
    spark, as_if_large, hot_key
):
    n_rows = 90_000
    df = spark.range(n_rows, numPartitions=8).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    # The lookup key has a narrower type (int vs. bigint), which must not affect hot key detection.
    lookup = Lookup.of(df.distinct().selectExpr("int(key) AS key", "1 AS found"), "key")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_counts = (
            lookup.attach(df).groupBy(F.spark_partition_id()).sum("found").collect()
        )
    sizes = [size for _, size in partition_counts]
    assert sum(sizes) == n_rows
    assert max(sizes) < 1.25 * n_rows / 8


@pytest.mark.parametrize("id_column", ["row_id", "other"])
def test_salting_is_deterministic_across_task_retries(spark, as_if_large, id_column):
    lookup = Lookup.of(make_df(spark, [(7,)], "key bigint"), "key")

    def get_partition_ids(*bounds):
        df = spark.range(*bounds, numPartitions=1).selectExpr(
            f"id AS {id_column}", "7L AS key"
        )
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            joined = lookup.attach(materialize(df))
            return dict(joined.select(id_column, F.spark_partition_id()).collect())

    partition_ids = get_partition_ids(0, 5_000)
    assert len(set(partition_ids.values())) == 8
    assert get_partition_ids(4_999, -1, -1) == partition_ids


def test_lookups_on_same_key_shuffle_fact_table_once(spark, as_if_large):
    df = spark.range(10_000).selectExpr("if(id % 2 = 0, NULL, id) AS key")
    lookups = [
        Lookup.of(spark.range(99).selectExpr("id AS key", "id AS a"), "key"),
        Lookup.of(spark.range(99).selectExpr("nullif(id, 0) AS key", "id AS b"), "key"),
    ]
    assert (
        get_executed_plan(join_lookups(df, lookups)).count("Exchange hashpartitioning")
        == 3
    )


def test_join_key_can_come_from_earlier_lookup(spark, any_size):
    genres = make_df(spark, [(1, "Farce")], "item_id bigint, genres string")
    effects = make_df(
        spark, [("Farce", 0.5), (None, -1.0)], "genres string, effect double"
    )
    lookups = [Lookup.of(genres, "item_id"), Lookup.of(effects, "genres")]
    joined = join_lookups(make_df(spark, [(1,), (2,)], "item_id bigint"), lookups)
    assert_rows(joined, [(1, "Farce", 0.5), (2, None, -1.0)])


def test_join_strategy_depends_on_measured_lookup_size(spark, monkeypatch):
    narrow = materialize(spark.range(4_000).selectExpr("xxhash64(id) AS key"))
    wide = narrow.selectExpr("key", "repeat('x', 100) AS text")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert not is_small(narrow)
        assert "BroadcastHashJoin" in get_executed_plan(
            Lookup.of(narrow, "key").matching(narrow)
        )
        assert "ShuffledHashJoin" in get_executed_plan(
            Lookup.of(wide, "key").attach(narrow)
        )
        monkeypatch.setattr(sizing, "MAX_HASHED_BYTES", 1_000)
        assert "SortMergeJoin" in get_executed_plan(
            Lookup.of(wide, "key").attach(narrow)
        )


def test_highly_compressed_long_titles_are_not_broadcast(spark):
    titles = spark.range(3_000, numPartitions=1).selectExpr(
        "id AS item_id", "space(5000) AS title"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        movies = materialize(titles)
        assert is_small(movies)
        joined = relational.enrich_ratings(spark.range(10**6).toDF("item_id"), movies)
        assert "BroadcastHashJoin" not in get_executed_plan(
            joined.agg(F.sum(F.length("title")))
        )


def test_highly_compressed_large_maps_are_not_broadcast(spark):
    notes = spark.range(3_000, numPartitions=1).selectExpr(
        "id", "map('a', space(5000)) AS notes"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        df = materialize(notes)
        assert is_small(df)
        assert not Lookup.of(df, "id").fits_broadcast
    assert measure_bytes(df.selectExpr("if(id > 0, NULL, notes) AS notes")) > 5_000


def test_large_lookup_is_not_shuffled_for_small_input(spark):
    large_df = materialize(
        spark.range(50_000).selectExpr("nullif(id, 1) AS key", "id AS value")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        lookup = Lookup.of(large_df, "key")
        joined = lookup.attach(
            make_df(spark, [(None,), (0,), (0,), (-1,)], "key bigint")
        )
        assert not lookup.fits_broadcast
        assert "Exchange hashpartitioning" not in get_executed_plan(joined)
    assert_rows(joined, [(None, 1), (0, 0), (0, 0), (-1, None)])


@pytest.mark.parametrize("key", ["id", "if(id % 3 = 0, NULL, id)"])
def test_prepartitioned_fact_table_is_not_reshuffled(spark, as_if_large, key):
    df = spark.range(90_000).selectExpr("id AS row_id", f"{key} AS key")
    lookup = Lookup.of(
        materialize(df.selectExpr("key", "1 AS found").distinct()), "key"
    )
    with FactTable(df).arranged_for(lookup) as partitioned:
        match_count = partitioned.join([lookup]).agg(F.sum("found"))
        assert get_executed_plan(match_count).count("ENSURE_REQUIREMENTS") == len(
            ["lookup", "sum"]
        )
        assert_rows(match_count, [(90_000,)])


def test_measure_bytes_includes_strings_and_arrays(spark):
    schema = "text string, numbers array<double>"
    base_bytes = measure_bytes(make_df(spark, [(None, None)], schema))
    assert (
        measure_bytes(make_df(spark, [("é" * 50, [0.0] * 10)], schema))
        == base_bytes + 100 + 80
    )


def test_filter_known_keys_checks_each_key_independently(spark, any_size):
    known_df = make_df(spark, [(1, 10), (2, 20), (2, 20), (None, 20)], PAIRS_SCHEMA)
    df = make_df(
        spark, [(1, 20), (1, 20), (None, 10), (3, 10), (1, 30), (1, None)], PAIRS_SCHEMA
    )
    filtered = relational.filter_known_keys(df, known_df, ["item_id", "user_id"])
    assert_rows(filtered, [(1, 20), (1, 20), (None, 10)])


def test_anti_join_matches_on_all_shared_columns(spark, any_size):
    left = make_df(
        spark, [(1, None), (1, None), (None, 1), (0, 0), (0, 0), (1, 0)], PAIRS_SCHEMA
    )
    right = make_df(spark, [(1, None), (None, None)], PAIRS_SCHEMA).withColumn(
        "other", F.lit(1)
    )
    assert_rows(
        relational.anti_join_on_shared_columns(left, right),
        [(None, 1), (0, 0), (0, 0), (1, 0)],
    )


def test_natural_join_raises_without_shared_columns(spark):
    with pytest.raises(ValueError, match="share no column"):
        relational.natural_left_join(spark.range(1), spark.range(1).toDF("other"))


def test_first_per_key_preserves_nulls(spark):
    rows = [(2, 7, "later"), (1, 7, None), (3, None, "only")]
    result = relational.first_per_key(
        make_df(spark, rows, "row_id int, key int, x string"), ["key"]
    )
    assert_rows(result, [(7, 1, None), (None, 3, "only")])


def test_selects_columns_by_position(spark):
    df = make_df(spark, [], "a int, b int, c int")
    assert relational.select_by_position(df, [3, 1, 9]).columns == ["c", "a"]
    assert relational.select_by_position(df, [1, 9], exclude=True).columns == ["b", "c"]
    with pytest.raises(ValueError, match="from 1"):
        relational.select_by_position(df, [0])


def test_conform_schema_casts_invalid_values_to_null(spark):
    df = make_df(spark, [("1", 2**40), ("one", 5)], "a string, b bigint")
    conformed = relational.conform_schema(df, "id bigint, small int")
    assert conformed.dtypes == [("id", "bigint"), ("small", "int")]
    assert_rows(conformed, [(1, None), (None, 5)])
