"""Warehouse storage: the four star schema tables and the auxiliary tables maintained by loads."""

from collections.abc import Collection
from copy import copy
from functools import partial
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from guildhall.schemas import DIMENSIONS, FACT, WAREHOUSE_TABLES, TableSpec
from guildhall.session import run_in_parallel
from guildhall.sources.parquet import plain_parquet_path, read_table
from guildhall.storage.scratch import new_scratch_path
from guildhall.storage.table import Table
from guildhall.warehouse.star import StarSchema


class Warehouse:
    """The tables under one root directory, opened lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._tables: dict[str, Table] = {}

    @classmethod
    def trial(
        cls,
        spark: SparkSession,
        data_dir: str,
        tables: Collection[TableSpec] = WAREHOUSE_TABLES,
    ) -> Self:
        """Create a warehouse in shared scratch space from ``data_dir``, which is never modified."""
        warehouse = cls(spark, new_scratch_path(spark))
        warehouse.adopt(data_dir, tables)
        return warehouse

    def table(self, spec: TableSpec) -> Table:
        if spec.name not in self._tables:
            self._tables.setdefault(spec.name, Table(self.spark, self.root, spec))
        return self._tables[spec.name]

    def create(self) -> None:
        """Create any missing star schema tables as empty tables."""
        for table in map(self.table, WAREHOUSE_TABLES):
            if not table.exists:
                table.recreate()

    def adopt(
        self, data_dir: str, tables: Collection[TableSpec] = WAREHOUSE_TABLES
    ) -> None:
        """Initialize from the plain Parquet tables in ``data_dir`` without copying them.

        New dimension ids also start above any id referenced by the fact table, so an orphaned
        order is never linked to a newly inserted dimension row.
        """
        max_ids = {}
        if FACT in tables and (
            id_columns := [d.id for d in DIMENSIONS if d.table in tables]
        ):
            orders = read_table(self.spark, data_dir, FACT)
            max_ids = (
                orders.agg(*(F.max(column).alias(column) for column in id_columns))
                .first()
                .asDict()
            )

        def adopt_table(spec: TableSpec) -> None:
            self.table(spec).adopt(
                plain_parquet_path(data_dir, spec), max_ids.get(spec.id_column) or 0
            )

        run_in_parallel(self.spark, *(partial(adopt_table, spec) for spec in tables))

    def star(self) -> StarSchema:
        """Return a snapshot of the four tables that is unaffected by later writes."""
        tables = {spec.name: copy(self.table(spec)) for spec in WAREHOUSE_TABLES}
        return StarSchema(lambda spec: tables[spec.name].read())
