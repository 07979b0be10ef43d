"""Report jobs: setup, full rebuild, incremental refresh, backfill and data quality checks."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from guildhall.report import checks, delta, upkeep
from guildhall.report.store import ReportStore
from guildhall.report.upkeep import RefreshStatus
from guildhall.storage.scratch import scratch_scope
from guildhall.warehouse.star import StarSchema


def reset_report(spark: SparkSession, report_dir: str) -> None:
    """Drop and recreate the report tables, so the next refresh processes the full history."""
    ReportStore(spark, report_dir).reset()


def rebuild_report(
    spark: SparkSession, warehouse_dir: str, report_dir: str, run_time: datetime
) -> None:
    """Rebuild the report from scratch using the entire warehouse."""
    with scratch_scope(spark):
        upkeep.rebuild(
            ReportStore(spark, report_dir),
            StarSchema.read(spark, warehouse_dir),
            run_time,
        )


def refresh_report(
    spark: SparkSession,
    warehouse_dir: str,
    report_dir: str,
    run_time: datetime,
    *,
    follow_orders: bool = False,
) -> RefreshStatus:
    """Recompute the customers whose orders changed since the watermark, then advance it.

    The watermark tracks the dimensions' load times. Set ``follow_orders`` to also track order load
    times when orders are merged separately; otherwise every refresh reprocesses those orders.
    """
    with scratch_scope(spark):
        star = StarSchema.read(spark, warehouse_dir)
        status, _ = upkeep.refresh(
            ReportStore(spark, report_dir), star, run_time, follow_orders
        )
        return status


def backfill_report(
    spark: SparkSession,
    warehouse_dir: str,
    report_dir: str,
    first_month: date,
    last_month: date,
) -> None:
    """Recompute an inclusive range of months, leaving the rest of the report unchanged."""
    with scratch_scope(spark):
        star = StarSchema.read(spark, warehouse_dir)
        upkeep.backfill(ReportStore(spark, report_dir), star, first_month, last_month)


def append_new_customers(
    spark: SparkSession, warehouse_dir: str, report_dir: str
) -> int:
    """Append new customers to the report between refreshes and return the number of rows added."""
    with scratch_scope(spark):
        star = StarSchema.read(spark, warehouse_dir)
        return upkeep.append_new_customers(ReportStore(spark, report_dir), star).count()


def pending_customers(
    spark: SparkSession, warehouse_dir: str, report_dir: str
) -> DataFrame:
    """Return the customers the next refresh will recompute, and how much history that requires."""
    store = ReportStore(spark, report_dir)
    star = StarSchema.read(spark, warehouse_dir)
    return delta.classify_changed_customers(
        star, store.report.read(), store.watermark()
    )


def stale_report_rows(
    spark: SparkSession, warehouse_dir: str, report_dir: str
) -> DataFrame:
    """Return the rows that differ between the stored report and a full rebuild."""
    report_df = ReportStore(spark, report_dir).report.read()
    return checks.find_stale_rows(report_df, StarSchema.read(spark, warehouse_dir))


def reconcile_report(
    spark: SparkSession, warehouse_dir: str, report_dir: str
) -> DataFrame:
    """Reconcile monthly order counts between the warehouse and the stored report."""
    return checks.reconcile_order_counts(
        ReportStore(spark, report_dir), StarSchema.read(spark, warehouse_dir)
    )
