"""Helpers for building small test inputs and comparing results."""

import importlib
import importlib.util
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.queries import MODULES, get_module_queries
from halfstar.sources.tables import SCHEMAS, table_path

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TOLERANCE = 1e-9


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_table(data_dir: Path, name: str, rows: Iterable[Sequence]) -> None:
    data_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, SCHEMAS[name]), table_path(str(data_dir), name)
    )


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(statement).fetchall()


def get_sql_statements() -> dict[str, str]:
    """Map each query name to its uppercase SQL constant in ``<module>_sql``, if one exists."""
    statements = {}
    for module in MODULES:
        if importlib.util.find_spec(f"{module.__name__}_sql"):
            constants = vars(importlib.import_module(f"{module.__name__}_sql"))
            names = [
                name for name in get_module_queries(module) if name.upper() in constants
            ]
            statements.update({name: constants[name.upper()] for name in names})
    return statements


@contextmanager
def started(checks: Mapping[str, Callable[[], object]]) -> Iterator[dict[str, Future]]:
    """Run slow, independent checks concurrently; scheduling overhead dominates small Spark jobs."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(check) for name, check in checks.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema)
    assert df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    assert_rows(df, [tuple(row.values()) for row in expected.to_pylist()])


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has the expected rows in any order, within floating-point tolerance."""
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:20]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def root_mean_square(errors: Iterable[float]) -> float:
    squares = [error * error for error in errors]
    return math.sqrt(sum(squares) / len(squares))


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first so that floating-point error cannot change the row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _close(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float | int):
        return math.isclose(ours, theirs, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    if isinstance(ours, list | tuple) and isinstance(theirs, list | tuple):
        return len(ours) == len(theirs) and all(map(_close, ours, theirs))
    return ours == theirs
