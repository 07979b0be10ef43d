"""Market basket analysis of product categories."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_set,
    count,
    isnotnull,
    size,
)

from guildhall.functions.orders import has_created_date, report_period
from guildhall.storage.scratch import materialize_with_metrics
from guildhall.warehouse.star import StarSchema


def frequent_category_sets(
    spark: SparkSession,
    data_dir: str,
    min_support: Fraction = Fraction(1, 200),
    min_baskets: int = 5,
) -> DataFrame:
    """Find frequent category itemsets of any size, using one basket per customer and month."""
    baskets, metrics = materialize_with_metrics(
        StarSchema.read(spark, data_dir)
        .priced_orders()
        .filter(has_created_date() & isnotnull("product_type"))
        .groupBy("customer_id", report_period())
        .agg(collect_set("product_type").alias("items"))
        .select("items"),
        count=count("*"),
    )
    min_count = max(ceil(min_support * metrics["count"]), min_baskets)
    # FP-growth rounds fractional support up to a count; subtract 0.5 so it gets exactly min_count.
    adjusted_support = (min_count - 0.5) / max(metrics["count"], min_count)
    itemsets = FPGrowth(minSupport=adjusted_support).fit(baskets).freqItemsets
    return itemsets.filter(col("freq") >= min_count).select(
        array_join(array_sort("items"), "|").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("baskets"),
        (col("freq") / metrics["count"]).alias("support"),
    )
