"""Customer address history and source system ids, which the customer dimension does not retain."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lag, lead, row_number

from guildhall.functions.nulls import all_not_null
from guildhall.schemas import CUSTOMER
from guildhall.sources.parquet import read_table
from guildhall.sources.staging import (
    union_source_orders,
    read_customer_records,
    read_extracts,
)
from guildhall.storage.table import publish


def build_address_history(staged: DataFrame) -> DataFrame:
    """Return each customer's addresses as consecutive validity periods; ``valid_to`` is exclusive.

    Orders are first aggregated to one address per customer and day to bound window partition size.
    """
    daily_addresses = (
        staged.filter(
            all_not_null([*CUSTOMER.key, "customer_address", "order_created_date"])
        )
        .groupBy(*CUSTOMER.key, col("order_created_date").alias("valid_from"))
        .agg(F.max("customer_address").alias("customer_address"))
    )
    window = Window.partitionBy(CUSTOMER.key).orderBy("valid_from")
    address_changed = (
        ~lag("customer_address").over(window).eqNullSafe(col("customer_address"))
    )
    return (
        daily_addresses.withColumn("moved", address_changed)
        .filter("moved")
        .select(
            *CUSTOMER.key,
            row_number().over(window).alias("version"),
            "customer_address",
            "valid_from",
            lead("valid_from").over(window).alias("valid_to"),
        )
    )


def customer_address_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the customer address history derived from the staged orders."""
    periods = build_address_history(union_source_orders(read_extracts(spark, data_dir)))
    return publish(periods, "customer_address_history", output_dir)


def customer_id_crosswalk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mapping from source system customer ids to warehouse ids (null if unmatched)."""
    source_customers = (
        read_customer_records(spark, data_dir)
        .filter(isnotnull("customer_id"))
        .groupBy(
            "source", col("customer_id").alias("source_customer_id"), *CUSTOMER.key
        )
        .count()
    )
    warehouse_customers = read_table(spark, data_dir, CUSTOMER.table).select(
        *CUSTOMER.key, col(CUSTOMER.id).alias("warehouse_customer_id")
    )
    crosswalk = (
        source_customers.join(warehouse_customers, CUSTOMER.key, "left")
        .groupBy("source", "source_customer_id", "warehouse_customer_id")
        .agg(F.sum("count").alias("source_rows"))
    )
    return publish(crosswalk, "customer_id_crosswalk", output_dir)
