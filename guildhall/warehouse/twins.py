"""Deduplicate dimension rows that share a natural key, which cause loads to duplicate orders."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when
from pyspark.sql.types import StructType

from guildhall.functions.nulls import all_not_null
from guildhall.functions.orders import has_created_date
from guildhall.operators.joins import join_aggregate, union_all
from guildhall.operators.merge import append_new_rows
from guildhall.schemas import (
    DIMENSIONS,
    FACT,
    FACT_KEY,
    LONG,
    TEXT,
    Dimension,
    TableSpec,
    required,
)
from guildhall.session import run_in_parallel
from guildhall.storage.scratch import materialize
from guildhall.warehouse.facts import ORDER_STATE
from guildhall.warehouse.store import Warehouse

DUPLICATE_ID_MAP = TableSpec(
    "twin_id_map",
    StructType(required(dimension=TEXT, removed_id=LONG, surviving_id=LONG)),
)


def _find_duplicate_ids(dim_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each duplicate id to the smallest id with the same fully non-null natural key."""
    keyed_df = dim_df.filter(all_not_null(dimension.key))
    duplicate_keys = (
        keyed_df.groupBy(dimension.key)
        .agg(F.min(dimension.id).alias("surviving_id"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    return (
        join_aggregate(keyed_df, duplicate_keys, dimension.key)
        .filter(col(dimension.id) != col("surviving_id"))
        .select(
            lit(dimension.name).alias("dimension"),
            col(dimension.id).alias("removed_id"),
            "surviving_id",
        )
    )


def _removed(id_map: DataFrame, dimension: Dimension) -> DataFrame:
    ids = id_map.filter(col("dimension") == dimension.name)
    return ids.select(col("removed_id").alias(dimension.id), "surviving_id")


def _remap_foreign_keys(orders: DataFrame, id_map: DataFrame) -> DataFrame:
    for dimension in DIMENSIONS:
        orders = (
            orders.join(_removed(id_map, dimension), dimension.id, "left")
            .withColumn(dimension.id, coalesce("surviving_id", dimension.id))
            .drop("surviving_id")
        )
    return orders


def _deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Keep the most recently loaded row per merge key. Undated rows are never merged."""
    undated_order_id = when(~has_created_date(), col("order_id"))
    latest = F.max(struct("load_dttm", "order_id", *ORDER_STATE))
    return (
        orders.groupBy(*FACT_KEY, undated_order_id)
        .agg(latest.alias("latest"), count("*").alias("merged_rows"))
        .select(*FACT_KEY, "latest.*", "merged_rows")
        .select(*FACT.columns, "merged_rows")
    )


def deduplicate_dimensions(warehouse: Warehouse) -> DataFrame:
    """Merge duplicates into the row with the smallest id and return the fact with ``merged_rows``.

    The id map is written first, then the fact, then the dimensions. This way no order ever
    references a deleted row, and an interrupted run can safely be retried.
    """
    star = warehouse.star()
    map_table = warehouse.table(DUPLICATE_ID_MAP)
    append_new_rows(
        map_table,
        union_all(_find_duplicate_ids(star.members(d), d) for d in DIMENSIONS),
    )
    id_map = map_table.read()

    repaired_orders = materialize(
        _deduplicate_orders(_remap_foreign_keys(star.orders, id_map))
    )
    warehouse.table(FACT).replace(repaired_orders)

    def drop_duplicates(dimension: Dimension) -> None:
        deduped_df = star.members(dimension).join(
            _removed(id_map, dimension), dimension.id, "anti"
        )
        warehouse.table(dimension.table).replace(deduped_df)

    run_in_parallel(
        warehouse.spark,
        *(partial(drop_duplicates, dimension) for dimension in DIMENSIONS)
    )
    return repaired_orders


def dimension_twin_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the dimensions of a scratch warehouse and return the remaining orders."""
    return deduplicate_dimensions(Warehouse.trial(spark, data_dir))
