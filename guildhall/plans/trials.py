"""Dry runs that execute the real jobs against a new path in the shared scratch directory.

They preview the effect of a batch before it reaches production. ``data_dir`` holds the extracts
and the warehouse as plain Parquet, and is never modified.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from guildhall import defaults
from guildhall.functions.dates import timestamp_ntz_literal
from guildhall.plans import load
from guildhall.plans.maintenance import release_orders
from guildhall.plans.report import rebuild_report
from guildhall.quality.warehouse import require_dimension_rows
from guildhall.report.store import ReportStore
from guildhall.schemas import FACT, LONG, STAGING, TEXT, WAREHOUSE_TABLES, required
from guildhall.storage.literals import create_dataframe
from guildhall.storage.scratch import new_scratch_path, scratch_scope
from guildhall.warehouse.facts import hold_back_unresolved
from guildhall.warehouse.star import StarSchema
from guildhall.warehouse.store import Warehouse


def warehouse_load(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Run the load and return the resulting fact rows; ``old_order_id`` is null for new orders."""
    warehouse = Warehouse.trial(spark, data_dir)
    is_existing = col("order_id") <= warehouse.table(FACT).last_id
    load.load_warehouse(spark, data_dir, warehouse.root, run_time)
    output_cols = [
        "craftsman_email",
        "customer_email",
        "product_name",
        "product_price",
        "order_created_date",
        "order_completion_date",
        "order_status",
        "load_dttm",
    ]
    orders = StarSchema.read(spark, warehouse.root).flat_orders(
        "left", ["order_id", *output_cols]
    )
    old_id = when(is_existing, col("order_id"))
    return orders.select("order_id", old_id.alias("old_order_id"), *output_cols)


def warehouse_first_load(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Run an initial load and return the denormalized orders without surrogate keys."""
    root = new_scratch_path(spark)
    load.load_warehouse(spark, data_dir, root, run_time)
    star = StarSchema.read(spark, root)
    require_dimension_rows(star)
    ids = {spec.id_column for spec in WAREHOUSE_TABLES}
    return star.flat_orders(
        columns=[*(c for c in STAGING.columns if c not in ids), "load_dttm"]
    )


def warehouse_load_summary(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Run the load and return its inserted, updated, re-stamped, unchanged and rejected counts."""
    root = Warehouse.trial(spark, data_dir).root
    load.load_warehouse(spark, data_dir, root, run_time)
    return Warehouse(spark, root).table(load.LOAD_LOG).read().drop("run_time")


def warehouse_load_restart(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Simulate recovery from a failed load and return each table's row count at every stage.

    The load stops between the dimensions and the fact table, is restarted an hour later using only
    the persisted tables, and is rerun the next day.
    """
    warehouse = Warehouse.trial(spark, data_dir)
    root = warehouse.root
    next_day = run_time + timedelta(days=1)
    counts = {"rows_before": warehouse.star().row_counts()}
    with scratch_scope(spark):
        load.load_dimensions(warehouse, load.stage_extracts(spark, data_dir), run_time)

    restart_stats = load.load_warehouse(
        spark, data_dir, root, run_time + timedelta(hours=1)
    )
    rerun_stats = load.load_warehouse(spark, data_dir, root, next_day)
    counts["rows_stopped"] = {
        stats.table_name: stats.rows_before for stats in restart_stats
    }
    counts["rows_restarted"] = {
        stats.table_name: stats.rows_before for stats in rerun_stats
    }
    counts["rows_repeated"] = StarSchema.read(spark, root).row_counts()
    loaded_in_rerun = col("load_dttm") == timestamp_ntz_literal(next_day)
    counts["stamped_last"] = StarSchema.read(spark, root).row_counts(loaded_in_rerun)

    rows = [
        {
            "table_name": spec.name,
            **{stage: counts[stage][spec.name] for stage in counts},
        }
        for spec in WAREHOUSE_TABLES
    ]
    schema = StructType(required(table_name=TEXT, **dict.fromkeys(counts, LONG)))
    return create_dataframe(spark, rows, schema)


def release_held_back_orders(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Hold back orders with late-arriving dimensions, load the dimensions, then release the orders.

    Returns the fact rows written by the release, labeled inserted or updated, without ``order_id``.
    """
    warehouse = Warehouse.trial(spark, data_dir)
    is_new = col("order_id") > warehouse.table(FACT).last_id
    with scratch_scope(spark):
        staged = load.stage_extracts(spark, data_dir)
        hold_back_unresolved(warehouse, staged, warehouse.star(), run_time)
        load.load_dimensions(warehouse, staged, run_time)
    release_orders(spark, warehouse.root, run_time)
    orders = StarSchema.read(spark, warehouse.root).orders
    released_orders = orders.filter(col("load_dttm") == timestamp_ntz_literal(run_time))
    action = when(is_new, "inserted").otherwise("updated")
    return released_orders.withColumn("action", action).drop("order_id")


def customer_report_rebuild(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Run a full rebuild of the monthly customer report and return the stored table."""
    root = new_scratch_path(spark)
    rebuild_report(spark, data_dir, root, run_time)
    return ReportStore(spark, root).report.read()
