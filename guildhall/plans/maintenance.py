"""Maintenance jobs: migration, repairs, housekeeping and ad hoc queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from guildhall.report.store import ReportStore
from guildhall.schemas import WAREHOUSE_TABLES
from guildhall.storage.compaction import ROWS_PER_FILE, CompactionResult, compact
from guildhall.storage.scratch import scratch_scope
from guildhall.storage.table import Table, stored_tables
from guildhall.warehouse import facts, twins
from guildhall.warehouse.star import ORDER_DETAILS
from guildhall.warehouse.store import Warehouse


def adopt_warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str) -> None:
    """Initialize a warehouse from four existing Parquet tables without copying or changing them."""
    Warehouse(spark, warehouse_dir).adopt(data_dir)


def repair_twins(spark: SparkSession, warehouse_dir: str) -> None:
    """Deduplicate dimension rows by natural key, along with the duplicate orders they caused."""
    with scratch_scope(spark):
        twins.deduplicate_dimensions(Warehouse(spark, warehouse_dir))


def release_orders(spark: SparkSession, warehouse_dir: str, run_time: datetime) -> int:
    """Merge pending orders whose dimension rows have arrived and return the number inserted."""
    with scratch_scope(spark):
        return facts.retry_pending_orders(
            Warehouse(spark, warehouse_dir), run_time
        ).inserted


def compact_table(
    spark: SparkSession, root_dir: str, table: str, file_rows: int = ROWS_PER_FILE
) -> CompactionResult:
    """Compact the month partitions that have many small files, and apply the table's amendments."""
    return compact(Table.open(spark, root_dir, table), file_rows)


def publish_catalog(
    spark: SparkSession, warehouse_dir: str, report_dir: str, schema: str = "dwh"
) -> list[str]:
    """Register the warehouse, order details and report tables permanently in Spark's catalog.

    Later writes keep the entries up to date, so SQL queries need no paths. Returns the table names.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    store = ReportStore(spark, report_dir)
    tables = {spec.name: warehouse.table(spec) for spec in WAREHOUSE_TABLES}
    detail_tables = (
        t for t in stored_tables(spark, warehouse_dir) if t.spec.name == ORDER_DETAILS
    )
    tables |= {ORDER_DETAILS: table for table in detail_tables}
    tables["customer_report_datamart"] = store.report
    tables["load_dates_customer_report_datamart"] = store.control
    for name, table in tables.items():
        table.name_in_catalog(f"{schema}.{name}")
    return [f"{schema}.{name}" for name in tables]


def list_retired_folders(spark: SparkSession, root_dir: str) -> list[str]:
    """List the folders with no current rows, which can be deleted once no job uses the tables."""
    tables = stored_tables(spark, root_dir)
    return [folder for table in tables for folder in table.retired_folders()]


def run_sql(spark: SparkSession, root_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL query with the tables under ``root_dir`` registered as temporary views."""
    for table in stored_tables(spark, root_dir):
        table.read().createOrReplaceTempView(table.spec.name)
    return spark.sql(statement)
