"""Streaming ingestion of orders into staging tables.

Previously ingested rows are looked up in the stored tables rather than in streaming state. Lateness
is unbounded, so that state could never be evicted, and it would pin a hot key to a single task.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, StructType

from guildhall.functions.text import fingerprint
from guildhall.operators.bitmaps import bitmap_anti_join
from guildhall.operators.joins import find_existing_keys
from guildhall.operators.ordering import ROW_ID, materialize_with_row_ids
from guildhall.schemas import SRC2_CATALOGUE, SRC2_ORDERS, STAGING, TableSpec, required
from guildhall.session import run_in_parallel
from guildhall.sources.staging import SRC2, SYSTEMS, consolidate, read_extracts
from guildhall.storage.scratch import materialize
from guildhall.storage.table import Batch, Table
from guildhall.streaming.batches import (
    start_foreach_batch,
    multiplex_streams,
    demultiplex_batch,
)

FINGERPRINT = "fingerprint"
STREAMED_STAGING = TableSpec(
    "streamed_orders",
    StructType(STAGING.schema.fields + required(fingerprint=BinaryType())),
    month_column="order_created_date",
)
_MATCH_COLUMNS = [
    "order_id",
    "order_created_date",
    "order_status",
    "customer_id",
    "craftsman_id",
    "product_id",
    "craftsman_name",
    "product_name",
    "product_price",
]


def _match_table_spec(
    name: str, source: TableSpec, bucket_column: str | None = None
) -> TableSpec:
    fields = [
        source.schema[column] for column in _MATCH_COLUMNS if column in source.columns
    ]
    return TableSpec(name, StructType(fields), bucket_column=bucket_column)


CATALOGUE_MATCHES = _match_table_spec("orders_with_catalogue", STAGING)
PAST_ORDERS = _match_table_spec("past_catalogue_orders", SRC2_ORDERS, "product_id")
PAST_ENTRIES = _match_table_spec("past_catalogue_entries", SRC2_CATALOGUE, "product_id")


def stage_order_streams(
    order_streams: Mapping[str, DataFrame],
    lookups_dir: str,
    root: str,
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Append the four source systems' order streams, keyed by table name, to ``STREAMED_STAGING``.

    Orders are enriched from the lookup tables in ``lookups_dir``, which are materialized once at
    stream start. Rows that are already staged are dropped. This deduplication reads only the
    SHA-256 fingerprints from the batch's month partitions, not the full rows.
    """
    stream = multiplex_streams(order_streams)
    spark = stream.sparkSession
    lookups = [lookup for system in SYSTEMS for lookup in system.lookups]
    extracts = read_extracts(spark, lookups_dir, [lookup.table for lookup in lookups])
    tasks = (
        partial(materialize, lookup.folded(extracts[lookup.table.name]))
        for lookup in lookups
    )
    lookup_dfs = dict(zip(extracts, run_in_parallel(spark, *tasks)))

    def stage_batch(batch_df: DataFrame, _: Batch) -> None:
        table = Table(spark, root, STREAMED_STAGING)
        order_dfs = {
            system.orders.name: demultiplex_batch(batch_df, system.orders)
            for system in SYSTEMS
        }
        staged = consolidate(lookup_dfs | order_dfs)
        staged = staged.withColumn(FINGERPRINT, fingerprint(STAGING.columns))
        staged, metrics = materialize_with_row_ids(
            staged, spark, months=collect_set(table.part())
        )
        existing_keys = find_existing_keys(
            table.read(metrics["months"]), staged, [FINGERPRINT]
        )
        # Filter out duplicates by row id to avoid shuffling the full rows.
        duplicates = staged.join(existing_keys, FINGERPRINT, "semi")
        table.append(bitmap_anti_join(staged, duplicates, ROW_ID))

    return [
        start_foreach_batch(
            stream, stage_batch, root, STREAMED_STAGING.name, trigger_interval
        )
    ]


def match_orders_to_catalogue(
    orders: DataFrame,
    catalogue: DataFrame,
    root: str,
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Join orders to catalogue entries and append each match to ``CATALOGUE_MATCHES`` exactly once.

    Either side may arrive first; a match is emitted in the batch that contains the later one. Both
    history tables are hash-bucketed by product id, and a batch reads only its products' buckets.
    """
    spark = orders.sparkSession
    [join_keys] = (lookup.ids for lookup in SRC2.lookups)

    def match_batch(batch_df: DataFrame, batch: Batch) -> None:
        past_orders = Table(spark, root, PAST_ORDERS)
        past_entries = Table(spark, root, PAST_ENTRIES)
        new_orders = demultiplex_batch(batch_df, PAST_ORDERS)
        new_entries = demultiplex_batch(batch_df, PAST_ENTRIES)
        stored_entries, stored_orders = run_in_parallel(
            spark,
            lambda: past_entries.read_beside(new_orders),
            lambda: past_orders.read_beside(new_entries),
        )
        matches = new_orders.join(stored_entries.union(new_entries), join_keys)
        matches = matches.unionByName(stored_orders.join(new_entries, join_keys))
        # Write the matches first: once the inputs are stored, a retry would read them as history.
        Table(spark, root, CATALOGUE_MATCHES).append(matches, batch)
        run_in_parallel(
            spark,
            lambda: past_orders.append(new_orders, batch),
            lambda: past_entries.append(new_entries, batch),
        )

    stream = multiplex_streams(
        {
            PAST_ORDERS.name: orders.select(PAST_ORDERS.columns),
            PAST_ENTRIES.name: catalogue.select(PAST_ENTRIES.columns),
        }
    )
    return [
        start_foreach_batch(
            stream, match_batch, root, CATALOGUE_MATCHES.name, trigger_interval
        )
    ]
