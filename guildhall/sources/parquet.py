"""Read tables from a directory using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from guildhall.schemas import TableSpec
from guildhall.storage.constraints import require_columns
from guildhall.storage.table import Table


def plain_parquet_path(folder: str, spec: TableSpec) -> str:
    """Return the path of a table delivered as plain Parquet."""
    return f"{folder}/{spec.name}.parquet"


def read_table(
    spark: SparkSession, folder: str, spec: TableSpec, check: bool = False
) -> DataFrame:
    """Read ``spec`` from ``folder`` as a stored ``Table``, falling back to plain Parquet.

    If ``check`` is set, plain Parquet that is missing a declared column is rejected.
    """
    table = Table(spark, folder, spec)
    if table.exists:
        return table.read()
    path = plain_parquet_path(folder, spec)
    if check:
        require_columns(spark.read.parquet(path), spec)
    return spark.read.schema(spec.schema).parquet(path)
