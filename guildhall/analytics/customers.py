"""Customer analytics: cohort retention, RFM scores, running spend and category mix."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    lag,
    lit,
    months_between,
    posexplode,
    row_number,
    unix_date,
    when,
)

from guildhall import defaults
from guildhall.functions import money
from guildhall.functions.dates import age_in_years
from guildhall.functions.orders import has_created_date, report_period
from guildhall.operators.ordering import (
    PARTITION_ID,
    first_row_per_partition,
    repartition_by_partition_id,
    range_partition,
    with_running_totals,
)
from guildhall.schemas import AMOUNT, CUSTOMER, FACT
from guildhall.sources.parquet import read_table
from guildhall.storage.scratch import materialize, materialize_with_metrics
from guildhall.warehouse.star import StarSchema

RFM_SCORE_LEVELS = 5


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    active_months = (
        read_table(spark, data_dir, FACT)
        .filter(has_created_date())
        .groupBy("customer_id")
        .agg(collect_set(report_period()).alias("months"))
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def compute_rfm_metrics(star: StarSchema, as_of: date) -> DataFrame:
    """Compute each buying customer's recency in days, order count and spend at ``as_of``."""
    return (
        star.priced_orders()
        .filter(col("order_created_date") <= as_of)
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("order_created_date")).alias("recency_days"),
            F.count("*").alias("orders"),
            money.total("product_price").alias("spend"),
        )
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Score each buying customer from 1 to 5 on recency, frequency and spend.

    A score increases by one for each full 20% of customers who rank strictly lower. The four
    quintile boundaries are computed exactly, then each customer is compared against them.
    """
    customers, metrics = materialize_with_metrics(
        compute_rfm_metrics(StarSchema.read(spark, data_dir), as_of), count=F.count("*")
    )
    measures = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("orders"),
        "spend_score": col("spend"),
    }
    scores = dict.fromkeys(measures, lit(1))
    for index, boundary, increment in _compute_score_boundaries(
        customers, metrics["count"], list(measures.values())
    ):
        name = list(measures)[index]
        scores[name] += when(measures[name] > lit(boundary), increment).otherwise(0)
    return customers.withColumns(scores)


def _compute_score_boundaries(
    customers: DataFrame, count: int, measures: list[Column]
) -> list:
    """Collect up to five (measure index, boundary, score increment) rows per measure.

    The increment applies to values strictly greater than the boundary.
    """
    values = posexplode(array(*(measure.cast(AMOUNT) for measure in measures)))
    keys = ["measure", "value"]
    histogram = customers.select(values.alias(*keys)).groupBy(keys).count()
    cumulative = with_running_totals(histogram, keys, through=col("count"))
    # Each measure counts every customer once, so one running total aligns with all their quintiles.
    after, before = (
        expr(f"{RFM_SCORE_LEVELS} * ({n}) div {count}") for n in ("through", "below")
    )
    boundaries = cumulative.withColumn("below", col("through") - col("count")).select(
        *keys, (after - before).alias("grades")
    )
    return boundaries.filter(col("grades") > 0).collect()


def customer_running_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its customer's running spend, 90-day spend and days since last order.

    Orders are range-partitioned into task-sized partitions, and windows over orders stay within
    one partition. For the few customers spanning partitions, offsets come from their daily totals.
    """
    dated_orders = (
        StarSchema.read(spark, data_dir).priced_orders().filter(has_created_date())
    )
    day = unix_date("order_created_date")
    spend = col("product_price")
    orders, num_partitions = range_partition(
        dated_orders.select(
            "customer_id", day.alias("day"), "order_id", spend.alias("spend")
        ),
        ["customer_id", "day", "order_id"],
    )
    boundary_ids = broadcast(first_row_per_partition(orders).select("customer_id"))
    offsets = materialize(
        _compute_slice_offsets(orders.join(boundary_ids, "customer_id", "semi"))
    )

    partition_window = Window.partitionBy("customer_id", PARTITION_ID)
    order_window = partition_window.orderBy("day", "order_id")
    running_spend = F.sum("spend").over(
        order_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    measures = {
        "order_number": coalesce("orders_before", lit(0))
        + row_number().over(order_window),
        "running_spend": money.amount_or_zero(
            money.amount_or_zero("spend_before") + money.amount_or_zero(running_spend)
        ),
        "days_since_previous": coalesce(
            col("day") - lag("day").over(order_window), "gap"
        ),
    }
    return (
        repartition_by_partition_id(
            orders.join(offsets, ["customer_id", "day", PARTITION_ID], "left"),
            num_partitions,
        )
        .withColumns(measures)
        .withColumn(
            "spend_90_days", coalesce("recent_spend", _rolling_spend(partition_window))
        )
        .withColumn("order_created_date", date_from_unix_date("day"))
        .select(
            "order_id", "customer_id", "order_created_date", *measures, "spend_90_days"
        )
    )


def _compute_slice_offsets(orders: DataFrame) -> DataFrame:
    """Compute the values that depend on other partitions, per customer, day and partition."""
    keys = ["customer_id", "day", PARTITION_ID]
    by_customer = Window.partitionBy("customer_id")
    prior_partitions = by_customer.orderBy(PARTITION_ID).rangeBetween(
        Window.unboundedPreceding, -1
    )
    totals = orders.groupBy(keys).agg(
        F.count("*").alias("orders"), F.sum("spend").alias("spend")
    )
    return totals.select(
        *keys,
        F.sum("orders").over(prior_partitions).alias("orders_before"),
        F.sum("spend").over(prior_partitions).alias("spend_before"),
        (col("day") - lag("day").over(by_customer.orderBy(PARTITION_ID, "day"))).alias(
            "gap"
        ),
        _rolling_spend(by_customer).alias("recent_spend"),
    )


def _rolling_spend(window: WindowSpec) -> Column:
    """Compute rolling 90-day spend as the difference of two running sums.

    This avoids a sliding frame, which Spark would re-aggregate for every day.
    """

    def cumulative_spend(days_ago: int) -> Column:
        frame = window.orderBy("day").rangeBetween(Window.unboundedPreceding, -days_ago)
        return money.amount_or_zero(F.sum("spend").over(frame))

    return money.amount_or_zero(cumulative_spend(0) - cumulative_spend(90))


def category_mix_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the category mix per ten-year age group, using customer age on the order date."""
    star = StarSchema.read(spark, data_dir)
    age = age_in_years("customer_birthday", "order_created_date")
    age_group = (age - age % 10).alias("age_group")
    group_orders = F.sum("orders").over(Window.partitionBy("age_group"))
    birthdays = star.customers.select(CUSTOMER.id, "customer_birthday")
    return (
        star.with_orders(
            star.look_up(star.orders.filter(has_created_date()), birthdays, CUSTOMER)
        )
        .priced_orders()
        .groupBy(age_group, "product_type")
        .agg(
            F.count("*").alias("orders"),
            count_distinct("customer_id").alias("customers"),
        )
        .withColumn("order_share", col("orders") / group_orders)
    )
