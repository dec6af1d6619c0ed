"""Check that every query with a reference SQL statement matches DuckDB's result for it."""

from functools import partial

import pytest

from halfstar.queries import get_all_queries
from halfstar.session import session_settings
from tests.support import NO_BROADCAST, assert_matches_sql, get_sql_statements, started

QUERIES = get_all_queries()
STATEMENTS = get_sql_statements()
# Run the edge-case data through the salted joins and range-partitioned sorts used for large tables.
SETTINGS = {"data_dir": {}, "odd_dir": NO_BROADCAST}


@pytest.fixture(scope="module", params=SETTINGS)
def comparisons(request, spark):
    folder = request.getfixturevalue(request.param)
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]

    def compare(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, folder), STATEMENTS[name], folder)

    with session_settings(spark, SETTINGS[request.param]):
        with started(
            {name: partial(compare, name) for name in selected_queries}
        ) as futures:
            yield futures


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()
