"""Upsert staged craftsmen, products and customers into their dimensions.

Members are matched by natural key, since source ids are only meaningful within their own system.
Matched rows are overwritten (SCD Type 1); unmatched rows are inserted with a new surrogate id.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from guildhall import defaults
from guildhall.functions.nulls import all_not_null
from guildhall.operators import merge
from guildhall.operators.merge import CHANGED, UNCHANGED, MergeResult
from guildhall.schemas import CRAFTSMAN, CUSTOMER, PRODUCT, Dimension
from guildhall.session import run_in_parallel
from guildhall.sources.staging import union_source_orders, read_extracts
from guildhall.storage.table import publish
from guildhall.warehouse.rejects import quarantine_incomplete
from guildhall.warehouse.store import Warehouse


def get_latest_versions(staged: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the attributes from the latest order for each complete natural key.

    Ties are broken by the greatest attribute values. ``max`` is partially aggregated before the
    shuffle and is independent of arrival order, so it suits both skewed keys and streams.
    """
    version = struct("order_created_date", *dimension.attributes)
    return (
        staged.filter(all_not_null(dimension.key))
        .groupBy(dimension.key)
        .agg(F.max(version).alias("version"))
        .select(
            *dimension.key, *(f"version.{column}" for column in dimension.attributes)
        )
    )


def merge_members(
    warehouse: Warehouse,
    dimension: Dimension,
    versions: DataFrame,
    run_time: datetime,
    *,
    restamp: bool = True,
    amend: bool = False,
) -> MergeResult:
    """Upsert one version per member into the dimension table.

    With ``restamp``, the load timestamp of every matched row is set to ``run_time``; otherwise only
    changed rows get it, which keeps the next report refresh small. New members are assigned ids in
    key order, since ids break ties in reports and must not depend on input partitioning.
    Set ``amend`` for small batches to avoid rewriting the whole dimension.
    """
    table = warehouse.table(dimension.table)
    key = dimension.key
    return merge.upsert(
        table, versions, key, run_time, restamp=restamp, in_order=True, amend=amend
    )


def _dry_run_merge(
    spark: SparkSession,
    data_dir: str,
    dimension: Dimension,
    run_time: datetime,
    restamp: bool,
) -> tuple[Warehouse, MergeResult]:
    warehouse, staged = run_in_parallel(
        spark,
        lambda: Warehouse.trial(spark, data_dir, [dimension.table]),
        lambda: union_source_orders(read_extracts(spark, data_dir)),
    )
    versions = get_latest_versions(staged, dimension)
    merge_result, _ = run_in_parallel(
        spark,
        lambda: merge_members(
            warehouse, dimension, versions, run_time, restamp=restamp
        ),
        lambda: quarantine_incomplete(warehouse, staged, dimension.key),
    )
    return warehouse, merge_result


def _dry_run_upsert(
    spark: SparkSession, data_dir: str, dimension: Dimension, run_time: datetime
) -> DataFrame:
    warehouse, merge_result = _dry_run_merge(
        spark, data_dir, dimension, run_time, restamp=True
    )
    old_id = when(col("action") != "inserted", col(dimension.id))
    members = merge.with_actions(warehouse.table(dimension.table), merge_result)
    return members.select(*dimension.table.columns, old_id.alias("old_id"), "action")


def upsert_craftsman(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Dry-run the upsert of staged craftsmen and return each dimension row with its action."""
    return _dry_run_upsert(spark, data_dir, CRAFTSMAN, run_time)


def upsert_product(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Dry-run the upsert of staged products and return each dimension row with its action."""
    return _dry_run_upsert(spark, data_dir, PRODUCT, run_time)


def upsert_customer(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Dry-run the upsert of staged customers and return each dimension row with its action."""
    return _dry_run_upsert(spark, data_dir, CUSTOMER, run_time)


def customer_change_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Dry-run the customer merge and publish inserted and changed rows with old and new values.

    Unchanged rows keep their load timestamp.
    """
    warehouse, merge_result = _dry_run_merge(
        spark, data_dir, CUSTOMER, run_time, restamp=False
    )
    feed = merge_result.rows.filter(col("outcome") != UNCHANGED).select(
        when(col("outcome") == CHANGED, col(CUSTOMER.id)).alias("old_id"),
        *CUSTOMER.key,
        col("outcome").alias("action"),
        col("old_customer_address").alias("old_address"),
        col("customer_address").alias("new_address"),
        col("old_customer_birthday").alias("old_birthday"),
        col("customer_birthday").alias("new_birthday"),
    )
    return publish(feed, "customer_change_feed", output_dir or warehouse.root)
