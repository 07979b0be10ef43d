"""Detect warehouse changes since the report's watermark."""

from collections.abc import Mapping
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    pmod,
    shiftright,
    when,
)

from guildhall import defaults
from guildhall.functions.dates import timestamp_ntz_literal
from guildhall.functions.nulls import any_of
from guildhall.functions.orders import report_period
from guildhall.operators.bitmaps import bitmap_semi_join, with_flags
from guildhall.schemas import CRAFTSMAN, CUSTOMER, DIMENSIONS, FACT, PRODUCT
from guildhall.storage.files import is_large
from guildhall.storage.scratch import materialize_with_metrics
from guildhall.warehouse.star import LOAD_DAYS, StarSchema, load_day

# Maximum number of 64-bit words in the broadcast bitmap of a dimension's changed ids. This takes
# tens of megabytes and covers 268 million consecutive ids without collisions.
BITMAP_WORDS = 1 << 22
ORDER_LOAD_DAY = "order_load_day"


def _loaded_after(watermark: date, column: str = "load_dttm") -> Column:
    return col(column) > timestamp_ntz_literal(watermark)


def _change_flags(watermark: date) -> dict[str, Column]:
    """Flag whether an order and each of its dimension rows loaded after the watermark (00:00)."""
    columns = {"order": "load_dttm"} | {
        d.name: f"{d.name}_load_dttm" for d in DIMENSIONS
    }
    return {
        f"{name}_changed": coalesce(_loaded_after(watermark, column), lit(False))
        for name, column in columns.items()
    }


def _candidate_orders(
    star: StarSchema, watermark: date, bitmap_words: int
) -> DataFrame:
    """Return a superset of the changed orders in one scan, without shuffling the fact table.

    A predicate spanning four tables can't be pushed below their joins. Instead, each dimension's
    changed ids are aggregated into a bounded bitmap that prefilters the fact table. Bit collisions
    only cause false positives.
    """
    orders = star.orders
    for dimension in DIMENSIONS:
        word_index = pmod(shiftright(dimension.id, 6), lit(bitmap_words))
        mask = expr(f"shiftleft(1L, int({dimension.id} & 63))")
        changed_rows = star.members(dimension).filter(_loaded_after(watermark))
        bitmap = changed_rows.groupBy(word_index.alias("word")).agg(
            bit_or(mask).alias("bits")
        )
        orders = (
            orders.join(broadcast(bitmap), word_index == col("word"), "left")
            .withColumn(dimension.name, col("bits").bitwiseAND(mask) != 0)
            .drop("word", "bits")
        )
    dim_flags = (col(dimension.name) for dimension in DIMENSIONS)
    return orders.filter(_loaded_after(watermark) | any_of(dim_flags)).select(
        FACT.columns
    )


def orders_changed_since(
    star: StarSchema, watermark: date, bitmap_words: int = BITMAP_WORDS
) -> DataFrame:
    """Return denormalized orders changed since the watermark, with a change flag for each table."""
    flags = _change_flags(watermark)
    filtered_star = star.with_orders(_candidate_orders(star, watermark, bitmap_words))
    return (
        filtered_star.flat_orders().withColumns(flags).filter(any_of(map(col, flags)))
    )


def summarize_delta_by(delta: DataFrame, *group_cols: str) -> DataFrame:
    """Return the changed order count and each table's latest load date per group."""
    return delta.groupBy(*group_cols).agg(
        count("*").alias("changed_orders"),
        F.max("load_dttm").cast("date").alias(ORDER_LOAD_DAY),
        *(load_day(d, F.max(f"{d.name}_load_dttm")) for d in DIMENSIONS),
    )


def customers_changed_since(
    star: StarSchema, watermark: date
) -> tuple[DataFrame, dict[str, Any]]:
    """Return the ids of customers with changed orders, along with metrics for the delta.

    The metrics are the ``customers`` and ``orders`` counts and the latest load date per table.
    """
    if is_large(star.orders):
        return _delta_by_bitmaps(star, watermark)
    customers, metrics = materialize_with_metrics(
        summarize_delta_by(orders_changed_since(star, watermark), CUSTOMER.id),
        customers=count("*"),
        orders=coalesce(F.sum("changed_orders"), lit(0)),
        **{day: F.max(day) for day in (*LOAD_DAYS, ORDER_LOAD_DAY)},
    )
    return customers.select(CUSTOMER.id), metrics


def _delta_by_bitmaps(
    star: StarSchema, watermark: date
) -> tuple[DataFrame, dict[str, Any]]:
    """Compute the delta using two bits per dimension row: one for existence and one for change."""
    is_recent = _loaded_after(watermark)
    orders = star.orders.withColumn("changed", is_recent)
    for dimension in DIMENSIONS:
        dim_df = star.members(dimension)
        orders = with_flags(
            orders, dim_df, dimension.id, known=lit(True), recent=is_recent
        )
        orders = orders.filter("known").withColumn(
            "changed", col("changed") | col("recent")
        )
        orders = orders.drop("known", "recent")
    delta = orders.filter("changed")
    max_load_date = F.max("load_dttm").cast("date")
    totals = delta.agg(count("*").alias("orders"), max_load_date.alias(ORDER_LOAD_DAY))
    metrics = totals.first().asDict()
    dim_dfs = {
        d.name: bitmap_semi_join(star.members(d), delta, d.id) for d in DIMENSIONS
    }
    counts = {}
    for day, (name, dim_df) in zip(LOAD_DAYS, dim_dfs.items()):
        counts[name], metrics[day] = dim_df.agg(count("*"), max_load_date).first()
    return dim_dfs[CUSTOMER.name].select(CUSTOMER.id), metrics | {
        "customers": counts[CUSTOMER.name]
    }


def next_watermark(
    last_load_dates: Mapping[str, Any], run_time: datetime, include_orders: bool = False
) -> date:
    """Return the latest dimension load date, substituting the run date for any that is missing.

    Orders that arrive without dimension rows, such as streamed orders, advance the watermark only
    if ``include_orders`` is set. The watermark is a date, so the next run reprocesses that day.
    This is safe because recomputing a customer is idempotent.
    """
    dates = [last_load_dates[day] or run_time.date() for day in LOAD_DAYS]
    if include_orders and last_load_dates[ORDER_LOAD_DAY]:
        dates.append(last_load_dates[ORDER_LOAD_DAY])
    return max(dates)


def compute_delta_stats(
    star: StarSchema, watermark: date, run_time: datetime
) -> tuple[int, date]:
    """Return the number of orders changed since ``watermark``, and the next watermark."""
    totals = summarize_delta_by(orders_changed_since(star, watermark)).first().asDict()
    return totals["changed_orders"], next_watermark(totals, run_time)


def classify_changed_customers(
    star: StarSchema, report: DataFrame, watermark: date
) -> DataFrame:
    """Classify the customers to refresh as new or existing, with their order history counts.

    Orders are aggregated before the customer join, which reduces each hot key to a single row.
    """
    orders = star.orders.withColumn("changed", _loaded_after(watermark))
    for dimension in (CRAFTSMAN, PRODUCT):
        dim_changed = _loaded_after(watermark).alias("own")
        dim_df = star.members(dimension).select(dimension.id, dim_changed)
        orders = star.look_up(orders, dim_df, dimension)
        orders = orders.withColumn("changed", col("changed") | col("own")).drop("own")
    n_changed = when(_loaded_after(watermark), col("history_orders")).otherwise(
        col("changed")
    )
    history = (
        orders.groupBy("customer_id")
        .agg(
            count_if("changed").alias("changed"),
            count("*").alias("history_orders"),
            count_distinct(report_period()).alias("history_months"),
        )
        .join(star.customers, "customer_id")
        .withColumn("changed_orders", n_changed)
        .filter(col("changed_orders") > 0)
    )
    return history.join(
        report.groupBy("customer_id").count(), "customer_id", "left"
    ).select(
        "customer_id",
        when(isnull("count"), "new").otherwise("existing").alias("route"),
        coalesce("count", lit(0)).alias("stored_months"),
        "changed_orders",
        "history_orders",
        "history_months",
    )


def changed_orders(
    spark: SparkSession, data_dir: str, watermark: date = defaults.WATERMARK
) -> DataFrame:
    """Return orders whose fact row or any dimension row was loaded after the watermark."""
    return orders_changed_since(StarSchema.read(spark, data_dir), watermark).select(
        "order_id",
        "customer_id",
        "craftsman_id",
        "product_id",
        report_period(),
        "order_changed",
        "craftsman_changed",
        "customer_changed",
        "product_changed",
    )
