"""Data marts maintained incrementally from the stream of warehouse orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, datediff
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from guildhall.functions import money
from guildhall.functions.dates import month_start
from guildhall.functions.orders import has_created_date, is_done
from guildhall.operators.joins import union_all
from guildhall.report.store import ReportStore
from guildhall.report.upkeep import recompute_customers
from guildhall.schemas import (
    AMOUNT,
    DATE,
    FACT,
    LONG,
    TEXT,
    TableSpec,
    optional,
    required,
)
from guildhall.storage.scratch import materialize, materialize_with_metrics
from guildhall.storage.table import Batch, Table
from guildhall.streaming.batches import start_foreach_batch
from guildhall.warehouse.star import StarSchema

REPORTED_ORDERS = TableSpec("reported_orders", FACT.schema, bucket_column="customer_id")
DAILY_INCOME = TableSpec(
    "daily_income",
    StructType(
        required(order_created_date=DATE)
        + optional(product_type=TEXT)
        + required(
            orders=LONG, done_orders=LONG, revenue=AMOUNT, platform_income=AMOUNT
        )
    ),
)
SHOPPING_SESSIONS = TableSpec(
    "shopping_spells",
    StructType(
        required(customer_id=LONG, first_date=DATE, last_date=DATE, orders=LONG)
    ),
    month_column="last_date",
)
# Maximum gap, in days, between consecutive orders in the same session.
SESSION_GAP_DAYS = 30


def maintain_customer_report(
    orders_df: DataFrame,
    warehouse_dir: str,
    root: str,
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Keep the customer report in ``root`` equal to a full rebuild over all orders seen so far.

    Each batch recomputes only its own customers, from their buckets of the order history, and
    writes only their rows. A row that now violates a constraint is moved from the report to
    quarantine.
    """
    spark = orders_df.sparkSession

    def update_report(batch_df: DataFrame, batch: Batch) -> None:
        order_history = Table(spark, root, REPORTED_ORDERS)
        order_history.append(batch_df, batch)
        customer_ids_df = materialize(batch_df.select("customer_id").distinct())
        star = StarSchema.read(spark, warehouse_dir).with_orders(
            order_history.read_beside(customer_ids_df)
        )
        recompute_customers(
            ReportStore(spark, root), star, customer_ids_df, remove_faulty=True
        )

    return [
        start_foreach_batch(
            orders_df, update_report, root, "customer_report", trigger_interval
        )
    ]


def maintain_daily_income(
    orders_df: DataFrame,
    warehouse_dir: str,
    root: str,
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Accumulate order counts and income in ``DAILY_INCOME`` by creation date and product type."""
    spark = orders_df.sparkSession

    def update_totals(batch_df: DataFrame, batch: Batch) -> None:
        product_counts_df = batch_df.groupBy("order_created_date", "product_id").agg(
            count("*").alias("orders"), count_if(is_done()).alias("done_orders")
        )
        priced_df = (
            StarSchema.read(spark, warehouse_dir)
            .with_orders(product_counts_df)
            .priced_orders()
        )
        revenue = money.amount_or_zero(col("orders") * col("product_price"))
        table = Table(spark, root, DAILY_INCOME)
        totals_df = (
            union_all([table.read(), priced_df.withColumn("revenue", revenue)])
            .groupBy("order_created_date", "product_type")
            .agg(
                F.sum("orders").alias("orders"),
                F.sum("done_orders").alias("done_orders"),
                money.total("revenue").alias("revenue"),
            )
            .withColumn("platform_income", money.platform_income("revenue"))
        )
        table.replace(totals_df, batch=batch)

    dated_orders_df = orders_df.filter(has_created_date()).select(
        "order_created_date", "product_id", "order_status"
    )
    return [
        start_foreach_batch(
            dated_orders_df, update_totals, root, DAILY_INCOME.name, trigger_interval
        )
    ]


def merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge each customer's sessions that overlap or are at most ``SESSION_GAP_DAYS`` apart."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        "first_date", "last_date"
    )
    previous_end = F.max("last_date").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "after_pause", datediff("first_date", previous_end) > SESSION_GAP_DAYS
        )
        .withColumn("spell", count_if("after_pause").over(customer_window))
        .groupBy("customer_id", "spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("orders").alias("orders"),
        )
        .select(SHOPPING_SESSIONS.columns)
    )


def maintain_shopping_sessions(
    orders_df: DataFrame, root: str, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Sessionize each customer's orders into ``SHOPPING_SESSIONS``.

    A late order may merge two sessions. Each batch is pre-aggregated into one-day sessions, so the
    number of calendar days bounds each customer's window size. Sessions that ended too long before
    the batch's earliest order are neither read nor rewritten.
    """
    spark = orders_df.sparkSession

    def update_sessions(batch_df: DataFrame, batch: Batch) -> None:
        daily_df, metrics = materialize_with_metrics(
            batch_df.groupBy(batch_df.columns).agg(count("*").alias("orders")),
            reach=month_start(date_sub(F.min("first_date"), SESSION_GAP_DAYS)).cast(
                "string"
            ),
        )
        if not metrics["reach"]:
            return
        table = Table(spark, root, SHOPPING_SESSIONS)
        months = [month for month in table.parts() if month >= metrics["reach"]]
        existing_df = table.read(months)
        merged_df = merge_sessions(
            existing_df.join(daily_df, "customer_id", "semi").unionByName(daily_df)
        )
        table.replace(
            existing_df.join(daily_df, "customer_id", "anti").unionByName(merged_df),
            months,
            batch,
        )

    order_date = col("order_created_date")
    dated_orders_df = orders_df.filter(has_created_date()).select(
        "customer_id", order_date.alias("first_date"), order_date.alias("last_date")
    )
    return [
        start_foreach_batch(
            dated_orders_df,
            update_sessions,
            root,
            SHOPPING_SESSIONS.name,
            trigger_interval,
        )
    ]
