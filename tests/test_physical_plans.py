"""Check physical plans with broadcast joins disabled, simulating a very large ratings table."""

import re

import pytest

from halfstar.queries import get_all_queries
from tests.support import get_executed_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan(spark, data_dir):
    return lambda name: get_executed_plan(get_all_queries()[name](spark, data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "assemble_model_input",
        "first_rating_per_item",
        "holdout_not_in_ratings",
        "user_genre_profiles",
        "user_rating_stats",
    ],
)
def test_large_results_avoid_single_partitions_cross_joins_and_python_udfs(plan, name):
    assert not re.findall(
        "SinglePartition|CartesianProduct|NestedLoop|Python|Pandas", plan(name)
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("most_active_users", {"user_id"}),
        ("ratings_per_year", {"ts"}),
        ("genre_rating_stats", {"item_id", "rating", "genres"}),
        ("audit_rating_files", {"file_name", "line"}),
    ],
)
def test_scans_prune_unused_columns(plan, name, columns):
    schemas = ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan(name)))
    assert set(re.findall(r"(\w+):", schemas)) == columns


def test_top_k_avoids_global_sort(plan):
    assert "TakeOrderedAndProject(limit=6" in plan("most_rated_items")


@pytest.mark.parametrize("name", ["mean_rating_histograms", "ratings_per_year"])
def test_histogram_reuses_exchange_for_bounds_and_counts(plan, name):
    assert "ReusedExchange" in plan(name)


@pytest.mark.parametrize(
    ("name", "n_scans"), [("ratings_shape_and_missing", 1), ("item_effects", 0)]
)
def test_summary_does_not_rescan_ratings(plan, name, n_scans):
    assert len(re.findall(r"FileScan.*rating:double", plan(name))) == n_scans
