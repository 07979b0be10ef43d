"""Report checks for quarantined rows, stale rows and reconciliation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from guildhall.functions import money
from guildhall.functions.nulls import any_null, concat_matching_names
from guildhall.functions.orders import report_period
from guildhall.operators.joins import union_all
from guildhall.report.measures import REPORT_VALUES
from guildhall.report.screening import has_violations, build_validated_rows
from guildhall.report.store import INITIAL_WATERMARK, QUARANTINE, ReportStore
from guildhall.schemas import DIMENSIONS, REPORT_KEY, TEXT, required
from guildhall.storage.literals import create_dataframe
from guildhall.storage.table import publish
from guildhall.warehouse.star import StarSchema


def report_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the customer-months that violate report constraints, listing the invalid columns."""
    invalid_rows = build_validated_rows(StarSchema.read(spark, data_dir)).filter(
        has_violations()
    )
    return publish(invalid_rows.select(QUARANTINE.columns), QUARANTINE.name, output_dir)


def find_stale_rows(report: DataFrame, star: StarSchema) -> DataFrame:
    """Diff the stored and recomputed reports, labeling keys 'missing', 'surplus' or 'different'."""
    value_cols = sorted(set(REPORT_VALUES) - set(REPORT_KEY))
    stored = report.select(*REPORT_KEY, struct(*value_cols).alias("stored"))
    valid_rows = build_validated_rows(star).filter(~has_violations())
    fresh = valid_rows.select(
        col("customer_id").alias("fresh_customer"),
        col("report_period").alias("fresh_period"),
        struct(*value_cols).alias("fresh"),
    )
    # The recomputed rows are already partitioned by customer. Adding the month to the join key
    # would reshuffle them, so match each customer's few months with a non-equi condition instead.
    same_month = datediff("report_period", "fresh_period") == 0
    diff_type = (
        when(isnull("stored"), "missing")
        .when(isnull("fresh"), "surplus")
        .otherwise("different")
    )
    differing_cols = concat_matching_names(
        {
            name: ~col(f"stored.{name}").eqNullSafe(col(f"fresh.{name}"))
            for name in value_cols
        }
    )
    return (
        stored.join(
            fresh, (col("customer_id") == col("fresh_customer")) & same_month, "full"
        )
        .filter(~col("stored").eqNullSafe(col("fresh")))
        .select(
            coalesce("customer_id", "fresh_customer").alias("customer_id"),
            coalesce("report_period", "fresh_period").alias("report_period"),
            diff_type.alias("finding"),
            when(diff_type == "different", differing_cols).alias("differing_columns"),
            col("stored.customer_ltv").alias("stored_ltv"),
            col("fresh.customer_ltv").alias("fresh_ltv"),
        )
    )


def reconcile_order_counts(store: ReportStore, star: StarSchema) -> DataFrame:
    """Reconcile each month's orders as reported, quarantined, orphaned or unaccounted for.

    A report row retained because its replacement was quarantined isn't double-counted; its orders
    are shown as ``stale``. Much cheaper than ``find_stale_rows``, as no metrics are recomputed.
    """
    orders = star.orders
    for dimension in DIMENSIONS:
        dim_keys = star.members(dimension).select(
            dimension.id, lit(True).alias(dimension.name)
        )
        orders = star.look_up(orders, dim_keys, dimension, "left")
    is_orphan = any_null(dimension.name for dimension in DIMENSIONS).cast("long")
    order_count = col("count_month_orders")
    quarantine = store.quarantine.read()
    quarantined_keys = quarantine.select(*REPORT_KEY, lit(True).alias("refused"))
    report_counts = (
        store.report.read()
        .join(quarantined_keys, REPORT_KEY, "left")
        .select(
            "report_period",
            when(isnull("refused"), order_count).alias("reported"),
            when(col("refused"), order_count).alias("stale"),
        )
    )
    all_counts = union_all(
        [
            orders.select(
                report_period(), lit(1).alias("orders"), is_orphan.alias("orphaned")
            ),
            report_counts,
            quarantine.select("report_period", order_count.alias("quarantined")),
        ]
    )
    category_cols = ["reported", "quarantined", "orphaned"]
    return (
        all_counts.fillna(0)
        .groupBy("report_period")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ["orders", *category_cols, "stale"]
            )
        )
        .withColumn("unaccounted", col("orders") - sum(map(col, category_cols)))
    )


def control_totals(stores: Mapping[str, ReportStore], label_col: str) -> DataFrame:
    """Return control totals for each report snapshot, such as before and after a job."""
    snapshots = union_all(
        table.read().withColumn(label_col, lit(name))
        for name, store in stores.items()
        for table in (store.report, store.control)
    )
    schema = StructType(required(**{label_col: TEXT}))
    labels = create_dataframe(
        snapshots.sparkSession, [{label_col: name} for name in stores], schema
    )
    return (
        union_all([snapshots, labels])
        .groupBy(label_col)
        .agg(
            count("report_period").alias("report_rows"),
            coalesce(F.sum("count_month_orders"), lit(0)).alias("orders"),
            money.total("platform_income_month").alias("platform_income"),
            count("load_dttm").alias("control_rows"),
            coalesce(F.max("load_dttm"), lit(INITIAL_WATERMARK)).alias("watermark"),
        )
    )
