"""Read the order fact table and join it to its dimensions."""

from collections.abc import Callable, Iterable, Sequence
from functools import cache, cached_property, partial
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from guildhall.functions.orders import lead_days, report_period
from guildhall.operators.bitmaps import bitmap_semi_join, join_packed, pack
from guildhall.operators.hot_keys import SkewJoiner, is_broadcastable
from guildhall.operators.joins import union_all
from guildhall.schemas import (
    CRAFTSMAN,
    CUSTOMER,
    DIMENSIONS,
    FACT,
    PRODUCT,
    WAREHOUSE_TABLES,
    Dimension,
    TableSpec,
)
from guildhall.sources.parquet import read_table
from guildhall.storage.files import is_large
from guildhall.storage.table import publish

ORDER_DETAILS = "order_details"
LOAD_DAYS = [f"{dimension.name}_load_day" for dimension in DIMENSIONS]
# Sorting this many orders with their dimensions' string columns takes a few hundred megabytes.
ORDERS_PER_TASK = 1 << 20


def load_day(dimension: Dimension, load_time: Column | None = None) -> Column:
    """Return a dimension row's load date, aliased to its name in ``LOAD_DAYS``."""
    timestamp = col("load_dttm") if load_time is None else load_time
    return timestamp.cast("date").alias(f"{dimension.name}_load_day")


class StarSchema:
    """The four warehouse tables, opened lazily.

    All dimensions grow with the business, so each is broadcast only while its measured size, raw
    or packed, is small enough. Otherwise it uses a shuffle join that splits skewed keys.
    """

    def __init__(self, open_table: Callable[[TableSpec], DataFrame]):
        self.table = cache(open_table)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        return cls(partial(read_table, spark, data_dir))

    def with_orders(self, orders: DataFrame) -> Self:
        """Return a star schema with the same dimensions and ``orders`` as its fact table."""
        return type(self)(lambda spec: orders if spec == FACT else self.table(spec))

    def members(self, dimension: Dimension) -> DataFrame:
        return self.table(dimension.table)

    @property
    def craftsmen(self) -> DataFrame:
        return self.members(CRAFTSMAN)

    @property
    def products(self) -> DataFrame:
        return self.members(PRODUCT)

    @property
    def customers(self) -> DataFrame:
        return self.members(CUSTOMER)

    @property
    def orders(self) -> DataFrame:
        return self.table(FACT)

    @cached_property
    def _hot_keys(self) -> SkewJoiner:
        id_columns = (dimension.id for dimension in DIMENSIONS)
        return SkewJoiner(
            self.orders, *([name] for name in id_columns if name in self.orders.columns)
        )

    def look_up(
        self,
        orders: DataFrame,
        dim_df: DataFrame,
        dimension: Dimension,
        how: str = "inner",
    ) -> DataFrame:
        """Join fact rows to dimension rows on the dimension's id."""
        return self._hot_keys.join(orders, dim_df, [dimension.id], how)

    def _look_up_all(
        self,
        lookups: Iterable[tuple[Dimension, DataFrame]],
        how: str,
        by_date: bool = False,
    ) -> DataFrame:
        """Join the orders to selected columns of several dimensions.

        Broadcastable dimensions are joined last so that their columns are never shuffled.
        """
        orders = self.orders
        broadcast_lookups = []
        packed_lookups = {}
        can_broadcast_orders = is_broadcastable(orders)
        for dimension, dim_df in lookups:
            if can_broadcast_orders or is_broadcastable(dim_df):
                broadcast_lookups.append((dimension, dim_df))
            elif (packed_dim := pack(dim_df, dimension.id)) is not None:
                packed_lookups[dimension.id] = packed_dim
            else:
                orders = self.look_up(orders, dim_df, dimension, how)
        if by_date and orders is self.orders and is_large(orders):
            num_partitions = max(ceil(orders.count() / ORDERS_PER_TASK), 1)
            orders = orders.repartitionByRange(
                num_partitions, FACT.month_column, FACT.id_column
            )
        for dimension, dim_df in broadcast_lookups:
            orders = self.look_up(orders, dim_df, dimension, how)
        for id_column, packed_dim in packed_lookups.items():
            orders = join_packed(orders, packed_dim, id_column, how)
        return orders

    def orders_of(self, dim_df: DataFrame, dimension: Dimension) -> DataFrame:
        """Return the fact rows that reference a row in ``dim_df``."""
        if is_large(self.orders):
            return bitmap_semi_join(self.orders, dim_df, dimension.id)
        return self.look_up(self.orders, dim_df, dimension, "semi")

    def priced_orders(self, *required_dims: Dimension) -> DataFrame:
        """Return orders with product type and price, inner-joined to ``required_dims``.

        Each joined dimension adds its ``load_day``. A job that groups by customer or craftsman
        should omit that dimension here and join it after aggregating, once its skewed key has
        been reduced to a few rows.
        """
        lookups = [
            (d, self.members(d).select(d.id, load_day(d))) for d in required_dims
        ]
        columns = PRODUCT.id, "product_type", "product_price", load_day(PRODUCT)
        return self._look_up_all(
            [*lookups, (PRODUCT, self.products.select(*columns))], "inner"
        )

    def flat_orders(
        self, how: str = "inner", columns: Sequence[str] = (), by_date: bool = False
    ) -> DataFrame:
        """Return denormalized orders, with dimension load times renamed to ``<name>_load_dttm``.

        Passing ``columns`` avoids most shuffles of a large fact table. Callers that partition
        their output by month should set ``by_date``: if no shuffle remains, it range-partitions
        the orders before the joins, as a whole file split would be too wide to sort in memory.
        """

        def project_dimension(dimension: Dimension) -> DataFrame:
            dim_df = self.members(dimension)
            renamed = dim_df.withColumnRenamed(
                "load_dttm", f"{dimension.name}_load_dttm"
            )
            unused_columns = (
                set(renamed.columns) - {dimension.id, *columns} if columns else ()
            )
            return renamed.drop(*unused_columns)

        if columns:
            # Join customers last: they are least likely to broadcast and their strings compress worst.
            lookups = (
                (d, project_dimension(d)) for d in (CRAFTSMAN, PRODUCT, CUSTOMER)
            )
            return self._look_up_all(lookups, how, by_date).select(*columns)
        orders = self.orders
        # Join customers first: grouping by customer right after that join would block skew splitting.
        for dimension in (CUSTOMER, CRAFTSMAN, PRODUCT):
            orders = self.look_up(orders, project_dimension(dimension), dimension, how)
        return orders

    def row_counts(self, where: Column | None = None) -> dict[str, int]:
        """Count the rows in each of the four tables, optionally filtered by ``where``."""
        all_rows = union_all(
            self.table(spec).select(lit(spec.name).alias("table"), "load_dttm")
            for spec in WAREHOUSE_TABLES
        )
        counts = (
            (all_rows if where is None else all_rows.filter(where))
            .groupBy("table")
            .count()
        )
        return {spec.name: 0 for spec in WAREHOUSE_TABLES} | dict(counts.collect())


def order_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a denormalized order table for analysts, partitioned by reporting month."""
    columns = [
        "order_id",
        "customer_id",
        "customer_name",
        "customer_email",
        "craftsman_id",
        "craftsman_name",
        "product_id",
        "product_name",
        "product_type",
        "product_price",
        "order_created_date",
        "order_completion_date",
        "order_status",
    ]
    orders = StarSchema.read(spark, data_dir).flat_orders(columns=columns, by_date=True)
    details = orders.select("*", lead_days(), report_period())
    return publish(details, ORDER_DETAILS, output_dir, month_column="report_period")
