"""Check the corpus queries that have a SQL equivalent against DuckDB."""

import duckdb
import pytest

from guildhall.llm import queries, sql
from tests.comparison import assert_same_table


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.nearest_embeddings, sql.NEAREST_EMBEDDINGS),
        (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{medium_dir}/{name}.parquet'")
    expected = connection.sql(statement).to_arrow_table()
    assert_same_table(query(spark, medium_dir).toArrow(), expected)
