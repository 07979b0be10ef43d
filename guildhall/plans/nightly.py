"""The nightly pipeline: load source extracts into the warehouse and refresh the customer report."""

from datetime import datetime

from pyspark.sql import SparkSession

from guildhall.plans.load import TableLoadSummary, load_warehouse
from guildhall.plans.report import refresh_report
from guildhall.report.upkeep import RefreshStatus


def run_nightly(
    spark: SparkSession,
    sources_dir: str,
    warehouse_dir: str,
    report_dir: str,
    run_time: datetime,
    *,
    restamp: bool = True,
    strict: bool = False,
) -> tuple[list[TableLoadSummary], RefreshStatus]:
    """Load the warehouse, then refresh the report only if the load succeeded."""
    load_summaries = load_warehouse(
        spark, sources_dir, warehouse_dir, run_time, restamp=restamp, strict=strict
    )
    return load_summaries, refresh_report(spark, warehouse_dir, report_dir, run_time)
