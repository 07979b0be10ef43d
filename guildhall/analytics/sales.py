"""Sales analytics: revenue by craftsman, category and product, and price changes."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    month,
    row_number,
    try_divide,
    when,
    year,
)

from guildhall.functions import money
from guildhall.functions.nulls import all_not_null
from guildhall.functions.orders import has_created_date, is_done, report_period
from guildhall.operators.ordering import with_lag, with_running_totals
from guildhall.report import measures
from guildhall.schemas import AMOUNT, CUSTOMER, PRODUCT
from guildhall.storage.scratch import materialize_with_metrics
from guildhall.storage.table import publish
from guildhall.warehouse.star import StarSchema

ROLLUP_LEVELS = {
    "month_category": ["order_year", "order_month", "product_type"],
    "month": ["order_year", "order_month"],
    "year": ["order_year"],
    "category": ["product_type"],
    "total": [],
}
# Cumulative revenue share thresholds for classes A and B.
CLASS_A_SHARE = Decimal("0.80")
CLASS_B_SHARE = Decimal("0.95")


def craftsman_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the seller equivalent of the customer report: one row per craftsman and month."""
    star = StarSchema.read(spark, data_dir)
    orders = measures.prepare_priced_orders(star, CUSTOMER).filter(has_created_date())
    grouped_orders = orders.groupBy("craftsman_id", report_period())
    monthly_stats = grouped_orders.agg(
        count("*").alias("orders"),
        money.total("product_price").alias("revenue"),
        measures.median_lead_days().alias("median_lead_days"),
        measures.top_category().alias("top_category"),
        count_if(is_done()).alias("done_orders"),
        count_if(~is_done()).alias("not_done_orders"),
    )
    # Count separately to avoid keeping median and top-category aggregation buffers per customer.
    customer_counts = grouped_orders.agg(
        count_distinct("customer_id").alias("customers")
    )
    commission = money.platform_income("revenue")
    report = (
        monthly_stats.join(customer_counts, ["craftsman_id", "report_period"])
        .join(star.craftsmen, "craftsman_id")
        .select(
            "craftsman_id",
            "report_period",
            "craftsman_name",
            "orders",
            "customers",
            "revenue",
            commission.alias("platform_income"),
            money.amount_or_zero(col("revenue") - commission).alias("craftsman_income"),
            "median_lead_days",
            "top_category",
            "done_orders",
            "not_done_orders",
        )
    )
    return publish(report, "craftsman_report", output_dir)


def platform_income_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers, revenue and commission by month and category, with subtotals."""
    orders = StarSchema.read(spark, data_dir).priced_orders().filter(has_created_date())
    date_columns = {
        "order_year": year("order_created_date"),
        "order_month": month("order_created_date"),
    }
    keys = ROLLUP_LEVELS["month_category"]
    level = lit(None)
    for name, level_keys in ROLLUP_LEVELS.items():
        bitmask = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in level_keys
        )
        level = when(grouping_id() == bitmask, name).otherwise(level)
    return (
        orders.withColumns(date_columns)
        .groupingSets(list(ROLLUP_LEVELS.values()), *keys)
        .agg(
            level.alias("level"),
            count("*").alias("orders"),
            count_distinct("customer_id").alias("customers"),
            money.total("product_price").alias("revenue"),
        )
        .select("level", *keys, "orders", "customers", "revenue")
        .withColumn("platform_income", money.platform_income("revenue"))
    )


def top_products_by_category_month(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the most ordered products per category and month, breaking ties by lowest ID."""
    star = StarSchema.read(spark, data_dir)
    grouped_orders = star.orders.filter(has_created_date()).groupBy(
        "product_id", report_period()
    )
    rank_window = Window.partitionBy("report_period", "product_type").orderBy(
        desc("orders"), "product_id"
    )
    return (
        grouped_orders.agg(count("*").alias("orders"))
        .join(star.products, "product_id")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select(
            "report_period",
            "product_type",
            "place",
            "product_id",
            "product_name",
            "orders",
            money.amount_or_zero(col("orders") * col("product_price")).alias("revenue"),
        )
    )


def craftsman_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank craftsmen with positive revenue and assign ABC classes.

    Each craftsman's class depends on the cumulative revenue share of those ranked above them.
    """
    revenues, metrics = materialize_with_metrics(
        StarSchema.read(spark, data_dir)
        .priced_orders()
        .groupBy("craftsman_id")
        .agg(money.total("product_price").alias("revenue"))
        .filter(col("revenue") > 0),
        total=money.total("revenue"),
    )
    ranked = with_running_totals(
        revenues, [desc("revenue"), "craftsman_id"], place=lit(1), so_far=col("revenue")
    )
    total_revenue = lit(metrics["total"]).cast(AMOUNT)
    preceding_revenue = money.amount_or_zero(col("so_far") - col("revenue"))
    revenue_class = (
        when(preceding_revenue < total_revenue * lit(CLASS_A_SHARE), "A")
        .when(preceding_revenue < total_revenue * lit(CLASS_B_SHARE), "B")
        .otherwise("C")
    )
    return ranked.select(
        "craftsman_id",
        "revenue",
        "place",
        (col("so_far").cast("double") / total_revenue.cast("double")).alias(
            "cumulative_share"
        ),
        revenue_class.alias("revenue_class"),
    )


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's price changes, sequencing prices by their first order date.

    The dimension assigns a new ID to each price, so products are matched by name and description.
    """
    star = StarSchema.read(spark, data_dir)
    versions = (
        star.orders.filter(has_created_date())
        .groupBy("product_id")
        .agg(F.min("order_created_date").alias("first"), count("*").alias("orders"))
        .join(star.products.filter(all_not_null(PRODUCT.key)), "product_id")
        .groupBy(PRODUCT.key)
        .agg(F.min("first").alias("first_order_date"), F.sum("orders").alias("orders"))
    )
    history = with_lag(
        versions,
        group=["product_name", "product_description"],
        order=["first_order_date", "product_price"],
        value="product_price",
        name="previous_price",
    )
    previous_price = col("previous_price")
    price_change = (col("product_price") - previous_price).cast("double")
    return history.filter(previous_price.isNotNull()).withColumn(
        "relative_change", try_divide(price_change, previous_price.cast("double"))
    )
