"""Streaming upserts of wide orders into the warehouse, where late rows never overwrite newer ones.

A stateful aggregation tracks the latest version of each key and emits it whenever the key recurs.
Each micro-batch is then a regular merge of those versions. Lateness is unbounded, so keys are never
evicted; the state is stored on disk and has a fixed size of roughly 100 bytes per order.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from guildhall.functions.dates import utc_now
from guildhall.functions.nulls import any_null
from guildhall.schemas import Dimension
from guildhall.session import configure_state_store
from guildhall.storage.table import Batch
from guildhall.streaming.batches import start_foreach_batch
from guildhall.warehouse import facts
from guildhall.warehouse.dimensions import get_latest_versions, merge_members
from guildhall.warehouse.rejects import quarantine_incomplete
from guildhall.warehouse.store import Warehouse

Clock = Callable[[], datetime]


def merge_member_stream(
    orders: DataFrame,
    dimension: Dimension,
    warehouse_dir: str,
    trigger_interval: str | None = None,
    clock: Clock = utc_now,
) -> list[StreamingQuery]:
    """Upsert dimension members from a wide order stream, quarantining rows with incomplete keys."""
    spark = orders.sparkSession
    configure_state_store(spark)

    def merge_batch(versions: DataFrame, _: Batch) -> None:
        merge_members(
            Warehouse(spark, warehouse_dir), dimension, versions, clock(), amend=True
        )

    def quarantine_batch(rejected: DataFrame, _: Batch) -> None:
        quarantine_incomplete(Warehouse(spark, warehouse_dir), rejected, dimension.key)

    latest_versions = get_latest_versions(orders, dimension)
    incomplete = orders.filter(any_null(dimension.key))
    return [
        start_foreach_batch(
            latest_versions,
            merge_batch,
            warehouse_dir,
            f"{dimension.name}_merge",
            trigger_interval,
        ),
        start_foreach_batch(
            incomplete,
            quarantine_batch,
            warehouse_dir,
            f"{dimension.name}_rejects",
            trigger_interval,
        ),
    ]


def merge_order_stream(
    orders: DataFrame,
    warehouse_dir: str,
    trigger_interval: str | None = None,
    clock: Clock = utc_now,
) -> list[StreamingQuery]:
    """Upsert a wide order stream into the fact table, saving unresolved orders as pending."""
    spark = orders.sparkSession
    configure_state_store(spark)

    def merge_batch(states: DataFrame, _: Batch) -> None:
        warehouse = Warehouse(spark, warehouse_dir)
        resolved = facts.resolve_fingerprints(states, warehouse.star())
        facts.merge_resolved(warehouse, resolved, clock())

    def save_pending_orders(batch_df: DataFrame, _: Batch) -> None:
        warehouse = Warehouse(spark, warehouse_dir)
        facts.hold_back_unresolved(warehouse, batch_df, warehouse.star(), clock())

    latest_states = facts.get_latest_states_by_fingerprint(orders)
    return [
        start_foreach_batch(
            latest_states, merge_batch, warehouse_dir, "order_merge", trigger_interval
        ),
        start_foreach_batch(
            orders,
            save_pending_orders,
            warehouse_dir,
            "order_hold_back",
            trigger_interval,
        ),
    ]
