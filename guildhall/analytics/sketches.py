"""Approximate aggregations that shuffle only fixed-size sketches."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    trunc,
    when,
    xxhash64,
)

from guildhall.analytics.fulfilment import PERCENTILES
from guildhall.functions.nulls import all_not_null
from guildhall.functions.orders import has_created_date, lead_days, report_period
from guildhall.schemas import CUSTOMER, DIMENSIONS, FACT, PRICE
from guildhall.session import run_in_parallel
from guildhall.sources.parquet import read_table
from guildhall.sources.staging import SYSTEM_NAMES, read_customer_records
from guildhall.storage.table import publish
from guildhall.warehouse.star import StarSchema

# 2^14 registers or entries per sketch: a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def build_monthly_customer_sketches(orders: DataFrame) -> DataFrame:
    """Compute each month's order count and a HyperLogLog sketch of its customers."""
    return (
        orders.filter(has_created_date())
        .groupBy(report_period())
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per month, per year and overall by merging monthly sketches."""
    period_starts = {
        "month": col("report_period"),
        "year": trunc("report_period", "year"),
        "total": lit(None).cast("date"),
    }
    periods = [
        struct(lit(level).alias("level"), start.alias("period_start"))
        for level, start in period_starts.items()
    ]
    return (
        sketches.select(inline(array(*periods)), "orders", "sketch")
        .groupBy("level", "period_start")
        .agg(
            F.sum("orders").alias("orders"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly customer sketches and estimate monthly, yearly and total active customers."""
    sketches = build_monthly_customer_sketches(read_table(spark, data_dir, FACT))
    return estimate_active_customers(
        publish(sketches, "monthly_customer_sketches", output_dir)
    )


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of order value and lead time per category over the whole history."""
    orders = StarSchema.read(spark, data_dir).priced_orders()
    measures = [
        col("product_price").alias("price"),
        lead_days().cast(PRICE).alias("lead_days"),
    ]
    estimates = percentile_approx(
        "value", [pct / 100 for pct in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        orders.select("product_type", *measures)
        .unpivot("product_type", None, "measure", "value")
        .filter(isnotnull("value"))
        .groupBy("product_type", "measure")
        .agg(
            count("*").alias("n"),
            map_from_arrays(lit(list(PERCENTILES)), estimates).alias("estimates"),
        )
        .select("*", explode("estimates").alias("pct", "estimate"))
        .select("product_type", "measure", "pct", "n", "estimate")
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, percent: float = 1
) -> DataFrame:
    """Find customers, craftsmen and products that account for at least ``percent``% of orders.

    A frequent-items sketch yields a few hundred candidates with no false negatives. Only those
    candidates are then counted.
    """
    orders = read_table(spark, data_dir, FACT)
    columns = [dimension.id for dimension in DIMENSIONS]
    candidates, total_rows = run_in_parallel(
        spark, orders.freqItems(columns, support=percent / 200).first, orders.count
    )
    keys = [
        when(col(c).isin(ids), col(c)).alias(c) for c, ids in zip(columns, candidates)
    ]
    return (
        orders.select(keys)
        .unpivot([], columns, "column_name", "key_value")
        .filter(isnotnull("key_value"))
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("estimated_rows"))
        .filter(col("estimated_rows") * 100 >= total_rows * percent)
        .withColumn("total_rows", lit(total_rows).cast("long"))
    )


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer overlap for each pair of source systems by intersecting theta sketches."""
    records = read_customer_records(spark, data_dir).filter(all_not_null(CUSTOMER.key))
    key_hash = xxhash64(*CUSTOMER.key)
    sketches = records.agg(
        *(
            theta_sketch_agg(
                when(col("source") == name, key_hash), HLL_LG_CONFIG_K
            ).alias(name)
            for name in SYSTEM_NAMES
        )
    )

    def estimate_overlap(left: str, right: str) -> Column:
        return struct(
            lit(left).alias("left_source"),
            lit(right).alias("right_source"),
            theta_sketch_estimate(left).alias("left_customers"),
            theta_sketch_estimate(right).alias("right_customers"),
            theta_sketch_estimate(theta_intersection(left, right)).alias(
                "shared_customers"
            ),
        )

    overlaps = [
        estimate_overlap(left, right) for left, right in combinations(SYSTEM_NAMES, 2)
    ]
    return sketches.select(inline(array(*overlaps)))
