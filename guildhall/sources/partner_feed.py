"""JSON Lines ingestion for the external partner's orders and customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from guildhall.operators.joins import to_row_struct
from guildhall.schemas import EXT_CUSTOMERS, EXT_ORDERS, STAGING, optional
from guildhall.sources.landing import FileFormat, land_new_files
from guildhall.sources.staging import EXT
from guildhall.storage.table import Table, publish
from guildhall.streaming.batches import await_all


def _fields_with_prefix(prefix: str) -> StructType:
    return StructType(
        [field for field in EXT_ORDERS.schema if field.name.startswith(prefix)]
    )


# Each order record has its craftsman and product as nested objects. Missing fields are null.
ORDER_LINE = StructType(
    _fields_with_prefix("order_").fields
    + optional(
        craftsman=_fields_with_prefix("craftsman_"),
        product=_fields_with_prefix("product_"),
    )
    + _fields_with_prefix("customer_").fields
)


def _flatten_order_lines(lines: DataFrame) -> DataFrame:
    return lines.select("*", "craftsman.*", "product.*")


def stage_partner_feed(
    spark: SparkSession, orders_dir: str, customers_dir: str, landing_dir: str
) -> DataFrame:
    """Ingest the feed's new files and publish all its orders in the staging schema.

    Malformed lines are quarantined in full; partially parsed values are never used.
    """
    order_format = FileFormat("json", ORDER_LINE)
    customer_format = FileFormat("json", EXT_CUSTOMERS.schema)
    orders_query = land_new_files(
        spark, order_format, orders_dir, landing_dir, EXT_ORDERS, _flatten_order_lines
    )
    customers_query = land_new_files(
        spark, customer_format, customers_dir, landing_dir, EXT_CUSTOMERS
    )
    await_all([orders_query, customers_query])
    extracts = {
        spec.name: Table(spark, landing_dir, spec).read() for spec in EXT.tables
    }
    staged_orders = (
        to_row_struct(EXT.wide_orders(extracts), STAGING.columns)
        .distinct()
        .select("row.*")
    )
    return publish(staged_orders, "staged_partner_orders", landing_dir)
