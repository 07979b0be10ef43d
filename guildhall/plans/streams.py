"""Streaming jobs that read Parquet files arriving in ``<arrivals_dir>/<table name>/``.

``every`` is the trigger interval, such as "5 minutes". If it is set, a job runs until stopped;
otherwise it processes the available files and exits, and the next run resumes from there.
``files_per_batch`` limits the size of a micro-batch.
"""

from pyspark.sql import SparkSession

from guildhall.schemas import CUSTOMER, FACT, SRC1_ORDERS
from guildhall.sources.staging import SRC2, SYSTEMS
from guildhall.streaming import marts, staging, upserts
from guildhall.streaming.batches import await_all, read_stream


def stream_staging(
    spark: SparkSession,
    arrivals_dir: str,
    sources_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Stage the four source systems' order streams, enriched from their other extracts."""
    order_streams = {
        system.orders.name: read_stream(
            spark, arrivals_dir, system.orders, files_per_batch
        )
        for system in SYSTEMS
    }
    await_all(
        staging.stage_order_streams(order_streams, sources_dir, output_dir, every)
    )


def stream_catalogue_matches(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Join the order stream to the catalogue stream, regardless of which side arrives first."""
    orders_df, catalogue_df = (
        read_stream(spark, arrivals_dir, t, files_per_batch) for t in SRC2.tables
    )
    await_all(
        staging.match_orders_to_catalogue(orders_df, catalogue_df, output_dir, every)
    )


def stream_customers(
    spark: SparkSession,
    arrivals_dir: str,
    warehouse_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Upsert the customer dimension from a stream of denormalized orders."""
    orders_df = read_stream(spark, arrivals_dir, SRC1_ORDERS, files_per_batch)
    await_all(upserts.merge_member_stream(orders_df, CUSTOMER, warehouse_dir, every))


def stream_orders(
    spark: SparkSession,
    arrivals_dir: str,
    warehouse_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Upsert the order fact table from a stream of denormalized orders."""
    orders_df = read_stream(spark, arrivals_dir, SRC1_ORDERS, files_per_batch)
    await_all(upserts.merge_order_stream(orders_df, warehouse_dir, every))


def stream_report(
    spark: SparkSession,
    arrivals_dir: str,
    warehouse_dir: str,
    report_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Incrementally update a customer report from a stream of fact rows."""
    orders_df = read_stream(spark, arrivals_dir, FACT, files_per_batch)
    await_all(
        marts.maintain_customer_report(orders_df, warehouse_dir, report_dir, every)
    )


def stream_income(
    spark: SparkSession,
    arrivals_dir: str,
    warehouse_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Incrementally update income per day and category from a stream of fact rows."""
    orders_df = read_stream(spark, arrivals_dir, FACT, files_per_batch)
    await_all(marts.maintain_daily_income(orders_df, warehouse_dir, output_dir, every))


def stream_spells(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Incrementally update customers' shopping sessions from a stream of fact rows."""
    orders_df = read_stream(spark, arrivals_dir, FACT, files_per_batch)
    await_all(marts.maintain_shopping_sessions(orders_df, output_dir, every))
