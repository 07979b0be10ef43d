"""Persistent views over a table's current files, for consumers that use SQL and the catalog."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from guildhall.schemas import TableSpec


def parquet_source_sql(location: str, subfolders: Sequence[str] = ()) -> str:
    """Return a SQL table reference to the Parquet files at a location or in given subfolders."""
    path = f"{location}/{{{','.join(subfolders)}}}" if subfolders else location
    return f"parquet.{_quote_identifier(path)}"


def union_sources_sql(spec: TableSpec, sources: Sequence[str]) -> str:
    """Return a query that unions the declared columns of zero or more ``sources``."""
    columns = [
        (_quote_identifier(column.name), column.dataType.simpleString())
        for column in spec.schema
    ]
    projection = ", ".join(
        f"CAST({name if sources else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in columns
    )
    queries = [f"SELECT {projection} FROM {source}" for source in sources]
    return " UNION ALL ".join(queries) or f"SELECT {projection} WHERE false"


def show(spark: SparkSession, name: str, query: str) -> None:
    """Create the view ``schema.table``, or alter it in place so it stays available to readers."""
    *schema, table = map(_quote_identifier, name.split("."))
    view = ".".join([*schema, table])
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {'.'.join(schema)}")
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
    )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
