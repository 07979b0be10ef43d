"""Standalone views of the report metrics, computed directly from the warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    row_number,
    struct,
    try_element_at,
    when,
)

from guildhall import defaults
from guildhall.functions import money
from guildhall.functions.dates import month_range
from guildhall.functions.orders import has_created_date, is_done, report_period
from guildhall.operators.favourites import get_most_frequent
from guildhall.report import measures
from guildhall.schemas import CRAFTSMAN, PRICE, REPORT_KEY
from guildhall.warehouse.star import StarSchema


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total and completed order value, or zeros if they have no orders."""
    star = StarSchema.read(spark, data_dir)
    totals = (
        star.priced_orders(CRAFTSMAN)
        .groupBy("customer_id")
        .agg(
            count("*").alias("orders"),
            F.sum("product_price").alias("ordered"),
            F.sum(when(is_done(), col("product_price"))).alias("done"),
            F.min("order_created_date").alias("first_order_date"),
            F.max("order_created_date").alias("last_order_date"),
        )
    )
    return star.customers.join(totals, "customer_id", "left").select(
        "customer_id",
        coalesce("orders", lit(0)).alias("orders"),
        money.amount_or_zero("ordered").alias("customer_ltv"),
        money.amount_or_zero("done").alias("done_value"),
        "first_order_date",
        "last_order_date",
    )


def customer_month_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return income, order and status counts, mean price and median lead time by customer-month."""
    star = StarSchema.read(spark, data_dir)
    orders = star.priced_orders(CRAFTSMAN).filter(has_created_date())
    monthly_metrics = measures.compute_monthly_metrics(
        measures.ensure_parallelism(orders)
    )
    return monthly_metrics.drop("top_month_product_category").join(
        star.customers, "customer_id", "semi"
    )


def customer_month_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most ordered category per month and the number of tied categories."""
    star = StarSchema.read(spark, data_dir)
    orders = star.priced_orders(CRAFTSMAN).filter(has_created_date())
    # Pre-aggregate so each window partition has one row per category, regardless of order volume.
    category_counts = orders.groupBy(
        "customer_id", report_period(), "product_type"
    ).count()
    month_window = Window.partitionBy("customer_id", "report_period")
    rank_window = month_window.orderBy(desc("count"), asc_nulls_last("product_type"))
    return (
        category_counts.withColumn("place", row_number().over(rank_window))
        .withColumn("tied_types", count("*").over(month_window.orderBy(desc("count"))))
        .withColumn("month_orders", F.sum("count").over(month_window))
        .filter(col("place") == 1)
        .drop("place")
        .withColumnRenamed("count", "top_orders")
        .join(star.customers, "customer_id", "semi")
    )


def customer_top_craftsman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's all-time most frequent craftsman and that craftsman's order share."""
    star = StarSchema.read(spark, data_dir)
    return (
        get_most_frequent(
            star.priced_orders(CRAFTSMAN), ["customer_id"], "craftsman_id"
        )
        .join(star.customers, "customer_id", "semi")
        .join(star.craftsmen, "craftsman_id")
        .select(
            "customer_id",
            "craftsman_id",
            "craftsman_name",
            col("top_rows").alias("top_orders"),
            col("ties").alias("tied_craftsmen"),
            (col("top_rows") / col("group_rows")).alias("order_share"),
        )
    )


def report_with_idle_months(
    spark: SparkSession,
    data_dir: str,
    first_month: date = defaults.FIRST_TRADING_DAY,
    last_month: date = defaults.AS_OF,
) -> DataFrame:
    """Return a row for every customer-month, filling months without orders with zeros and nulls.

    Each customer's active months are collected into one map, so inactive months are never shuffled.
    """
    star = StarSchema.read(spark, data_dir)
    months = month_range(first_month, last_month)
    orders = measures.prepare_priced_orders(star, CRAFTSMAN)
    monthly_metrics = measures.compute_monthly_metrics(
        orders.filter(report_period().between(months[0], months[-1]))
    )
    map_entry = struct(
        "report_period", struct(*monthly_metrics.drop(*REPORT_KEY).columns)
    )
    metrics_by_month = map_from_entries(collect_list(map_entry)).alias("by_month")
    customer_months = (
        star.customers.join(
            measures.compute_lifetime_metrics(orders), "customer_id", "left"
        )
        .join(
            monthly_metrics.groupBy("customer_id").agg(metrics_by_month),
            "customer_id",
            "left",
        )
        .withColumn("report_period", explode(lit(months)))
        .withColumn("figures", try_element_at("by_month", "report_period"))
        .select(*REPORT_KEY, "customer_ltv", "top_craftsman_id", "figures.*")
    )
    has_orders = isnotnull("count_month_orders")
    return customer_months.select(
        "customer_id",
        "report_period",
        money.amount_or_zero("customer_ltv").alias("customer_ltv"),
        money.amount_or_zero("platform_income_month").alias("platform_income_month"),
        "count_month_orders",
        coalesce("avg_month_price_order", lit(0))
        .cast(PRICE)
        .alias("avg_month_price_order"),
        "median_month_order_lead_time_days",
        "top_month_product_category",
        when(has_orders, col("top_craftsman_id")).alias("top_craftsman_id"),
        *measures.STATUS_COUNTS,
    ).fillna(0, ["count_month_orders", *measures.STATUS_COUNTS])
