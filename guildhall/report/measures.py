"""Metrics for the monthly customer report.

Every metric supports partial aggregation before the shuffle, including the exact median and the
top category, whose buffers hold one count per distinct lead time or category. This avoids task
skew even when a single customer has a third of all orders.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    median,
    mode,
    rint,
    struct,
    substr,
    when,
)

from guildhall.functions import money
from guildhall.functions.orders import STATUSES, is_done, lead_days, report_period
from guildhall.operators.hot_keys import SkewJoiner
from guildhall.operators.joins import repartition_if_small
from guildhall.schemas import CRAFTSMAN, CUSTOMER, REPORT, Dimension
from guildhall.storage.files import is_large
from guildhall.storage.scratch import materialize
from guildhall.warehouse.star import LOAD_DAYS, StarSchema, load_day

STATUS_COUNTS = [
    *(f"count_month_order_{status.replace(' ', '_')}" for status in STATUSES),
    "count_month_order_not_done",
]
REPORT_VALUES = [column for column in REPORT.columns if column != REPORT.id_column]


def median_lead_days() -> Column:
    """Aggregate to the exact median lead time, rounded half to even, or null if there is none."""
    return rint(median(lead_days())).cast("int")


def top_category() -> Column:
    """Aggregate to the most frequent product type, including null; ties: ascending, nulls last."""
    # ``mode`` ignores nulls, so prefix each type with "0" and encode null as the sentinel "1".
    encoded_type = coalesce(concat(lit("0"), "product_type"), lit("1"))
    encoded_mode = mode(encoded_type, deterministic=True)
    return when(encoded_mode != "1", substr(encoded_mode, lit(2)))


def compute_monthly_metrics(orders: DataFrame) -> DataFrame:
    """Aggregate priced orders by customer and month, grouping undated orders under a null month."""
    revenue = F.sum("product_price")
    conditions = [*(col("order_status") == status for status in STATUSES), ~is_done()]
    return orders.groupBy("customer_id", report_period()).agg(
        money.platform_income(revenue).alias("platform_income_month"),
        count("*").alias("count_month_orders"),
        money.mean_price(revenue, count("product_price")).alias(
            "avg_month_price_order"
        ),
        median_lead_days().alias("median_month_order_lead_time_days"),
        top_category().alias("top_month_product_category"),
        *(
            count_if(condition).alias(name)
            for name, condition in zip(STATUS_COUNTS, conditions)
        ),
    )


def compute_lifetime_metrics(orders: DataFrame) -> DataFrame:
    """Return each customer's total spend and top craftsman by order count (smallest id on ties).

    Also returns the maximum of each ``LOAD_DAYS`` column present in ``orders``.
    """
    load_dates = [F.max(day).alias(day) for day in LOAD_DAYS if day in orders.columns]
    per_craftsman = orders.groupBy("customer_id", "craftsman_id").agg(
        count("*").alias("orders"), F.sum("product_price").alias("spend"), *load_dates
    )
    top_id = F.min(struct(-col("orders"), "craftsman_id"))["craftsman_id"]
    return per_craftsman.groupBy("customer_id").agg(
        money.total("spend").alias("customer_ltv"),
        top_id.alias("top_craftsman_id"),
        *load_dates,
    )


def ensure_parallelism(orders: DataFrame) -> DataFrame:
    """Repartition small inputs so that medians and modes aren't computed in a single task."""
    return repartition_if_small(orders, "customer_id", report_period())


def prepare_priced_orders(star: StarSchema, required_dimension: Dimension) -> DataFrame:
    """Materialize priced orders so that their joins run once for both downstream aggregations."""
    orders = star.priced_orders(required_dimension).drop(
        "order_id", "product_id", "load_dttm"
    )
    return materialize(ensure_parallelism(orders))


def report_rows(star: StarSchema) -> DataFrame:
    """Compute report rows and their ``LOAD_DAYS`` from orders that match all three dimensions.

    The rows have no surrogate key yet, use wider types than the stored report, and may still
    violate its constraints.
    """
    orders = prepare_priced_orders(star, CRAFTSMAN)
    customers = star.customers.select("*", load_day(CUSTOMER))
    if not is_large(orders):
        return _compute_report_metrics(orders, customers)
    # For non-skewed customers, the raw orders are smaller than the partial aggregation state.
    # Repartition them by customer first, so the aggregations and joins need no further shuffle.
    is_hot = SkewJoiner(orders, [CUSTOMER.id]).is_hot([CUSTOMER.id])
    non_skewed = _compute_report_metrics(
        orders.filter(~is_hot).repartition(CUSTOMER.id), customers
    )
    return non_skewed.union(
        _compute_report_metrics(orders.filter(is_hot), customers.filter(is_hot))
    )


def _compute_report_metrics(orders: DataFrame, customers: DataFrame) -> DataFrame:
    # Broadcasting the monthly metrics would limit parallelism to the few tasks that scan customers.
    lifetime = (
        compute_lifetime_metrics(orders).join(customers, "customer_id").hint("merge")
    )
    return (
        compute_monthly_metrics(orders)
        .join(lifetime, "customer_id")
        .select(*REPORT_VALUES, *LOAD_DAYS)
    )
