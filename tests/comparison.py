"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from math import isclose

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from guildhall.sources.parquet import plain_parquet_path
from tests.samples import ALL_TABLES

Query = Callable[[SparkSession, str], DataFrame]


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for spec in ALL_TABLES:
        connection.execute(
            f"CREATE VIEW {spec.name} AS FROM '{plain_parquet_path(data_dir, spec)}'"
        )
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    return connect(data_dir).execute(sql).fetchall()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as sorted tuples, nulls last."""
    collected = (tuple(row) for row in df.select(*(columns or ["*"])).collect())
    return sorted(collected, key=lambda row: [(value is None, value) for value in row])


def run_queries(
    spark: SparkSession, queries: Iterable[Query], data_dir: str
) -> dict[Query, Future]:
    """Return a future per query. They run concurrently because each mostly waits on tiny tables."""

    def run(query: Query) -> pa.Table:
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(run, query) for query in queries}


def _sorted(table: pa.Table) -> pa.Table:
    sort_columns = sorted(
        table.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    return table.sort_by([(column.name, "ascending") for column in sort_columns])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    schemas = [
        [(column.name, column.type) for column in t.schema] for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], [
        pair for pair in zip(*schemas) if pair[0] != pair[1]
    ]
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual, expected = _sorted(actual), _sorted(expected)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
        for i, (value, expected_value) in enumerate(pairs):
            both_floats = isinstance(value, float) and isinstance(expected_value, float)
            matches = (
                isclose(value, expected_value, rel_tol=1e-9)
                if both_floats
                else value == expected_value
            )
            assert matches, (
                name,
                value,
                expected_value,
                actual.slice(i, 1).to_pylist(),
            )


def assert_matches_sql(
    actual: pa.Table, sql: str, data_dir: str, surrogate_key: str | None = None
) -> None:
    """Assert ``actual`` matches the SQL result. ``surrogate_key`` need only be unique and non-null."""
    expected = connect(data_dir).sql(sql).to_arrow_table()
    if surrogate_key:
        assert len(actual[surrogate_key].drop_null().unique()) == actual.num_rows
        compared_columns = [
            name for name in expected.column_names if name != surrogate_key
        ]
        actual, expected = actual.select(compared_columns), expected.select(
            compared_columns
        )
    assert_same_table(actual, expected)
