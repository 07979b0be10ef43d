"""Fulfilment analytics: lead times, backlog and overdue orders.

There are far fewer distinct days than orders, so each job pre-aggregates by lead time or date.
This bounds the group sizes of later windows and percentiles by the number of days.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    lit,
    percentile,
    sequence,
    struct,
)

from guildhall import defaults
from guildhall.functions import money
from guildhall.functions.orders import is_open, lead_days, report_period
from guildhall.operators.joins import join_aggregate
from guildhall.schemas import FACT
from guildhall.sources.parquet import read_table
from guildhall.warehouse.star import StarSchema

PERCENTILES = (50, 90, 99)


def lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact, interpolated percentiles of days to completion per category and month."""
    histogram = (
        StarSchema.read(spark, data_dir)
        .priced_orders()
        .filter(lead_days().isNotNull())
        .groupBy("product_type", report_period(), lead_days())
        .count()
    )
    percentiles = percentile(
        "lead_days", [pct / 100 for pct in PERCENTILES], col("count")
    )
    return histogram.groupBy("product_type", "report_period").agg(
        F.sum("count").alias("orders"),
        *(percentiles[i].alias(f"p{pct}") for i, pct in enumerate(PERCENTILES)),
        F.max("lead_days").alias("max_days"),
    )


def open_order_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = defaults.FIRST_TRADING_DAY,
    last_day: date = defaults.AS_OF,
) -> DataFrame:
    """Compute the count and value of open orders at the end of each day, per category.

    Each order becomes an open event and a close event, which avoids one row per order per day.
    """
    created = col("order_created_date")
    completed = col("order_completion_date")
    events = array(
        struct(created.alias("day"), lit(1).alias("step")),
        struct(completed.alias("day"), lit(-1).alias("step")),
    )
    daily_deltas = (
        StarSchema.read(spark, data_dir)
        .priced_orders()
        .filter(created.isNotNull() & ((completed > created) | is_open()))
        .select("product_type", "product_price", inline(events))
        .filter(col("day") <= last_day)
        .groupBy("product_type", greatest("day", lit(first_day)).alias("day"))
        .agg(
            F.sum("step").alias("orders"),
            F.sum(col("step") * col("product_price")).alias("value"),
        )
    )
    by_day = Window.partitionBy("product_type").orderBy("day")
    next_event_date = coalesce(
        lead("day").over(by_day), lit(last_day + timedelta(days=1))
    )
    intervals = daily_deltas.select(
        sequence("day", date_sub(next_event_date, 1)).alias("days"),
        "product_type",
        F.sum("orders").over(by_day).alias("open_orders"),
        money.amount_or_zero(F.sum("value").over(by_day)).alias("open_value"),
    )
    return intervals.filter(col("open_orders") > 0).select(
        explode("days").alias("backlog_date"),
        "product_type",
        "open_orders",
        "open_value",
    )


def overdue_open_orders(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF, percent: int = 90
) -> DataFrame:
    """Return open orders older than the ``percent`` percentile of their craftsman's lead times."""
    orders = read_table(spark, data_dir, FACT)
    histogram = (
        orders.filter(lead_days().isNotNull())
        .groupBy("craftsman_id", lead_days())
        .count()
    )
    window = Window.partitionBy("craftsman_id")
    running_count = F.sum("count").over(window.orderBy("lead_days"))
    cutoffs = (
        histogram.withColumn(
            "enough", running_count * 100 >= F.sum("count").over(window) * percent
        )
        .filter("enough")
        .groupBy("craftsman_id")
        .agg(F.min("lead_days").alias("usual_days"))
    )
    age = datediff(lit(as_of), "order_created_date")
    return (
        join_aggregate(
            orders.filter(is_open()).withColumn("age_days", age),
            cutoffs,
            "craftsman_id",
        )
        .filter(col("age_days") > col("usual_days"))
        .select(
            "order_id",
            "craftsman_id",
            "customer_id",
            "order_status",
            "age_days",
            "usual_days",
        )
    )
