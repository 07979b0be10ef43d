"""Quarantine staged orders with an incomplete natural key.

Null keys never match in a join, so such an order would be reinserted on every load and never match
its dimension rows. Instead, it is written once to the rejects table with the rejection reason.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull
from pyspark.sql.types import StructType

from guildhall.functions.nulls import any_null, concat_matching_names
from guildhall.operators.merge import append_new_rows
from guildhall.schemas import ORDER_NATURAL_KEY, STAGING, TEXT, TableSpec, required
from guildhall.sources.staging import union_source_orders, read_extracts
from guildhall.storage.scratch import new_scratch_path
from guildhall.warehouse.store import Warehouse

REJECTS = TableSpec(
    "rejected_orders", StructType(STAGING.schema.fields + required(reasons=TEXT))
)


def quarantine_incomplete(
    warehouse: Warehouse, staged: DataFrame, key: list[str] = ORDER_NATURAL_KEY
) -> None:
    """Append staged rows with a null in any ``key`` column to ``REJECTS``, skipping duplicates."""
    reasons = concat_matching_names(
        {column: isnull(column) for column in ORDER_NATURAL_KEY}
    )
    rejected = staged.filter(any_null(key)).withColumn("reasons", reasons)
    append_new_rows(warehouse.table(REJECTS), rejected)


def load_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return staged orders with incomplete keys, listing their null key columns."""
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark))
    quarantine_incomplete(
        warehouse, union_source_orders(read_extracts(spark, data_dir))
    )
    return warehouse.table(REJECTS).read()
