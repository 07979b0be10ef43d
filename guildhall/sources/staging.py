"""Conform the four source systems to a common staging schema."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from guildhall import schemas
from guildhall.operators.hot_keys import SkewJoiner
from guildhall.operators.joins import union_all
from guildhall.schemas import LONG, STAGING, TableSpec
from guildhall.session import run_in_parallel
from guildhall.sources.parquet import read_table
from guildhall.storage.table import publish

Extracts = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Lookup:
    """A source lookup table for the entity named by ``record``, joined to orders on ``ids``."""

    record: str
    table: TableSpec
    ids: list[str]

    def folded(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows, adding a count column named by ``record``; no-op if it exists."""
        if self.record in df.columns:
            return df
        return df.groupBy(self.table.columns).agg(count("*").alias(self.record))


@dataclass(frozen=True)
class SourceSystem:
    """A source system's order table, lookup tables and the table containing its customers."""

    name: str
    orders: TableSpec
    lookups: list[Lookup]
    customers: TableSpec

    @property
    def tables(self) -> list[TableSpec]:
        return [self.orders, *(lookup.table for lookup in self.lookups)]

    def wide_orders(self, extracts: Extracts) -> DataFrame:
        """Denormalize orders into the staging schema, dropping those missing a lookup match.

        Lookups are deduplicated before the join to avoid fan-out; ``copies`` is the number of
        identical rows that each output row represents.
        """
        orders = extracts[self.orders.name]
        copies = lit(1).cast(LONG)
        skew_joiner = SkewJoiner(orders, *(lookup.ids for lookup in self.lookups))
        for lookup in self.lookups:
            orders = skew_joiner.join(
                orders, lookup.folded(extracts[lookup.table.name]), lookup.ids
            )
            copies *= col(lookup.record)
        return orders.select(*STAGING.columns, copies.alias("copies"))


SRC1 = SourceSystem("src1", schemas.SRC1_ORDERS, [], customers=schemas.SRC1_ORDERS)
SRC2 = SourceSystem(
    "src2",
    schemas.SRC2_ORDERS,
    [Lookup("product", schemas.SRC2_CATALOGUE, ["product_id", "craftsman_id"])],
    customers=schemas.SRC2_ORDERS,
)
SRC3 = SourceSystem(
    "src3",
    schemas.SRC3_ORDERS,
    [
        Lookup("craftsman", schemas.SRC3_CRAFTSMEN, ["craftsman_id"]),
        Lookup("customer", schemas.SRC3_CUSTOMERS, ["customer_id"]),
    ],
    customers=schemas.SRC3_CUSTOMERS,
)
EXT = SourceSystem(
    "ext",
    schemas.EXT_ORDERS,
    [Lookup("customer", schemas.EXT_CUSTOMERS, ["customer_id"])],
    customers=schemas.EXT_CUSTOMERS,
)
SYSTEMS = (SRC1, SRC2, SRC3, EXT)
SYSTEM_NAMES = sorted(system.name for system in SYSTEMS)
EXTRACT_TABLES = tuple(table for system in SYSTEMS for table in system.tables)


def read_extracts(
    spark: SparkSession, data_dir: str, tables: Iterable[TableSpec] = EXTRACT_TABLES
) -> Extracts:
    """Read extracts keyed by name. Raises ``ConstraintError`` if a declared column is missing."""
    readers = {
        spec.name: partial(read_table, spark, data_dir, spec, check=True)
        for spec in tables
    }
    return dict(zip(readers, run_in_parallel(spark, *readers.values())))


def read_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer records from all systems, with the system name as ``source``."""
    extracts = read_extracts(spark, data_dir, [system.customers for system in SYSTEMS])
    return union_all(
        extracts[system.customers.name].select(
            lit(system.name).alias("source"), *schemas.SRC3_CUSTOMERS.columns
        )
        for system in SYSTEMS
    )


def union_source_orders(extracts: Extracts) -> DataFrame:
    """Union all systems' orders in the staging schema, keeping duplicates and adding ``source``.

    Jobs unaffected by duplicates use this directly to avoid the shuffle in ``consolidate``.
    """
    return union_all(
        system.wide_orders(extracts).withColumn("source", lit(system.name))
        for system in SYSTEMS
    )


def consolidate(extracts: Extracts) -> DataFrame:
    """Return the orders from all systems, deduplicated on all 19 staging columns."""
    return union_source_orders(extracts).select(STAGING.columns).distinct()


def consolidate_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the eight extracts, overwriting the previous run's staging table."""
    return publish(
        consolidate(read_extracts(spark, data_dir)), STAGING.name, output_dir
    )
