"""Versioned Parquet tables with atomic commits.

Spark can't update Parquet in place, and overwriting a folder deletes it before the new data is
durable. Each write therefore goes to a new folder and is committed through a small version file
that lists the active folders::

    <root>/<table>/data/<write>/[month=2024-07-01/]part-*.parquet
    <root>/<table>/versions/0000000007.json

A failed write leaves the table unchanged, and unaffected partitions keep their files.
"""

import json
import logging
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any, NamedTuple, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, when
from pyspark.sql.types import StructType

from guildhall.schemas import TableSpec
from guildhall.storage import amendments, catalog
from guildhall.storage.constraints import (
    conform,
    require_columns,
    require_ids_above,
    require_unique_ids,
)
from guildhall.storage.files import Folder, is_large
from guildhall.storage.literals import create_dataframe
from guildhall.storage.parts import UNDATED, in_months, outside_months, partition_name
from guildhall.storage.scratch import CODEC, new_scratch_path, observe_metrics

log = logging.getLogger(__name__)


class Batch(NamedTuple):
    """Identifies one micro-batch of a named stream."""

    stream: str
    number: int


class PendingWrite(NamedTuple):
    """A staged write that has not been committed to its table yet."""

    folders: list[str]
    rows: int
    greatest_id: int
    measures: dict[str, Any]


@dataclass(frozen=True)
class _Version:
    number: int = 0
    folders: list[str] = field(default_factory=list)
    amendments: list[str] = field(default_factory=list)
    adopted: str | None = None
    adopted_months_replaced: list[str] = field(default_factory=list)
    last_id: int = 0
    last_batches: dict[str, int] = field(default_factory=dict)
    layout: dict = field(default_factory=dict)
    catalog_names: list[str] = field(default_factory=list)

    def emptied(self, parts: Collection[str] | None) -> Self:
        """Return a copy with the given partitions truncated, or all if ``parts`` is None."""
        if parts is None:
            return replace(
                self,
                folders=[],
                amendments=[],
                adopted=None,
                adopted_months_replaced=[],
            )
        return replace(
            self,
            folders=[
                name
                for name in self.folders
                if _parse_partition_name(name) not in parts
            ],
            amendments=[] if parts else self.amendments,
            adopted_months_replaced=sorted({*self.adopted_months_replaced, *parts}),
        )


def _latest_version(versions_folder: Folder) -> _Version:
    name = versions_folder.last_name("*.json")
    return (
        _Version(**json.loads(versions_folder.read_text(name))) if name else _Version()
    )


def _parse_partition_name(folder: str) -> str:
    return folder.partition("=")[2] or UNDATED


class Table:
    """A table snapshot taken at construction, plus the writes made through this instance.

    Writes use optimistic concurrency: if another writer has committed since the snapshot, they
    raise ``FileExistsError`` rather than overwrite that commit. A table that doesn't exist yet
    reads as empty.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.location = f"{root}/{spec.name}"
        self._versions = Folder(spark, f"{self.location}/versions")
        self._version = _latest_version(self._versions)
        self._scans: dict[frozenset[str], DataFrame] = {}
        self._own_writes: list[str] = []

    @classmethod
    def open(cls, spark: SparkSession, root: str, name: str) -> Self:
        """Open an existing table using the spec stored in its latest version."""
        layout = _latest_version(Folder(spark, f"{root}/{name}/versions")).layout
        if not layout:
            raise FileNotFoundError(f"no table {name} in {root}")
        schema = StructType.fromJson(layout["schema"])
        return cls(spark, root, TableSpec(**{**layout, "schema": schema}))

    @property
    def exists(self) -> bool:
        return self._version.number > 0

    @property
    def version(self) -> int:
        """The version number of the last commit."""
        return self._version.number

    @property
    def last_id(self) -> int:
        """The high-water mark of the id column, tracked so that ids are never reused."""
        return self._version.last_id

    def part(self) -> Column:
        """Return an expression for each row's partition name (month or bucket)."""
        return partition_name(self.spec)

    def parts(self) -> list[str]:
        """Return the sorted names of the partitions that have been written to."""
        return sorted(set(map(_parse_partition_name, self._version.folders)))

    def amended_parts(self) -> set[str]:
        """Return the partitions in which amendments supersede base rows."""
        return self._parts_of(self._amendments()) if self._version.amendments else set()

    def folders(self, parts: Collection[str] | None = None) -> list[str]:
        """Return the Parquet folders written for base rows, optionally limited to ``parts``."""
        return [
            self._path(folder)
            for folder in self._version.folders
            if parts is None or _parse_partition_name(folder) in parts
        ]

    def amendment_folders(self) -> list[str]:
        return list(map(self._path, self._version.amendments))

    def retired_folders(self) -> list[str]:
        """Return the unreferenced folders left by superseded or failed writes."""
        active_folders = self._version.folders + self._version.amendments
        active_write_ids = {folder.partition("/")[0] for folder in active_folders}
        write_ids = Folder(self.spark, self._path("")).names()
        return [
            self._path(write_id)
            for write_id in write_ids
            if write_id not in active_write_ids
        ]

    def remove_own_retired_folders(self) -> None:
        """Delete the unreferenced folders written by this instance. No others are ever deleted."""
        retired = self.retired_folders()
        for folder in self._own_writes:
            if folder in retired:
                Folder(self.spark, folder).remove()

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current rows. Given ``parts``, prune other partitions before listing files."""
        if not self._version.amendments or (parts is not None and not parts):
            return self.filed(parts)
        has_multiple_amendments = len(self._version.amendments) > 1
        amendments_df = self._amendments()
        amendments_df = (
            amendments_df
            if parts is None
            else amendments_df.filter(self.part().isin(*parts))
        )
        return amendments.apply(
            self.filed(parts), amendments_df, self.spec, has_multiple_amendments
        ).drop("_version")

    def read_flagged(self, flag_column: str) -> DataFrame:
        """Read the current rows, with ``flag_column`` true for those amended by the last commit."""
        if not self._version.amendments:
            return self.filed().withColumn(flag_column, lit(False))
        has_multiple_amendments = len(self._version.amendments) > 1
        merged_df = amendments.apply(
            self.filed(), self._amendments(), self.spec, has_multiple_amendments
        )
        return merged_df.withColumn(
            flag_column, col("_version").eqNullSafe(self.version)
        ).drop("_version")

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` map to."""
        return self.read(self._parts_of(rows))

    def filed(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the base rows without applying amendments."""
        scans = [self._scan(folders)] if (folders := self.folders(parts)) else []
        if self._version.adopted:
            scans.append(
                self._scan([self._version.adopted]).filter(self._adopted_rows(parts))
            )
        return reduce(DataFrame.union, scans or [self._scan([])])

    def has_taken(self, batch: Batch | None) -> bool:
        """Return whether a micro-batch is already committed, e.g. when replayed after a restart."""
        if batch is None:
            return False
        return batch.number <= self._version.last_batches.get(batch.stream, -1)

    def recreate(self, rows: DataFrame | None = None) -> None:
        """Atomically drop and recreate the table, empty or with ``rows``, resetting its ids."""
        new_version = _Version(catalog_names=self._version.catalog_names)
        if rows is not None:
            pending_write = self.draft(rows)
            new_version = replace(
                new_version,
                folders=pending_write.folders,
                last_id=pending_write.greatest_id,
            )
        self._publish(new_version)

    def adopt(self, path: str, ids_above: int = 0) -> None:
        """Create the table from an existing Parquet dataset, without copying it.

        The dataset is never modified; monthly partitions written later supersede its rows. New ids
        will exceed both its maximum id and ``ids_above``. This call is idempotent until the table
        is first written to.
        """
        source_uri = Folder(self.spark, path).uri()
        if self._version.adopted == source_uri and self._version.number == 1:
            return
        if self.exists:
            raise FileExistsError(self.location)
        if self.spec.bucket_column:
            raise ValueError(
                f"{self.spec.name} is filed in buckets and can't be adopted"
            )
        source_df = self.spark.read.parquet(path)
        require_columns(source_df, self.spec)
        max_id = source_df.agg(F.max(self.spec.id_column or lit(0))).first()[0] or 0
        self._publish(_Version(adopted=source_uri, last_id=max(max_id, ids_above)))

    def name_in_catalog(self, view_name: str) -> None:
        """Register the table as the view ``schema.table``, which is refreshed on every commit."""
        if view_name in self._version.catalog_names:
            self._show_in_catalog()
        else:
            view_names = [*self._version.catalog_names, view_name]
            self._publish(replace(self._version, catalog_names=view_names))

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append rows, whose ids must be new. Passing a ``batch`` makes the append idempotent."""
        if self.spec.id_column:
            rows = require_ids_above(rows, self.spec, self.last_id)
        self.replace(rows, [], batch)

    def replace(
        self,
        rows: DataFrame,
        parts: Collection[str] | None = None,
        batch: Batch | None = None,
        *,
        old_ids_once: bool = False,
        **metrics: Column,
    ) -> dict[str, Any]:
        """Overwrite the whole table, or only the given partitions, with ``rows``.

        Rows in other partitions are appended, and amended partitions are rewritten as well. With
        ``old_ids_once``, the caller guarantees that existing ids are unique, so only new ids are
        checked. Returns the values of the aggregate ``metrics``, which may also reference
        undeclared columns.
        """
        if self.has_taken(batch):
            return {}
        if parts and (
            other_amended_partitions := self.amended_parts().difference(parts)
        ):
            rows = rows.unionByName(
                self.read(other_amended_partitions), allowMissingColumns=True
            )
            parts = other_amended_partitions.union(parts)
        pending_write = self.draft(rows, old_ids_once=old_ids_once, **metrics)
        self.commit(pending_write, parts, batch)
        return pending_write.measures

    def amend(
        self, rows: DataFrame, removed: Column, **metrics: Column
    ) -> dict[str, Any]:
        """Upsert ``rows`` by id, treating those that match ``removed`` as deletes.

        Changes are merged on read and no existing file is rewritten, so a row must stay in its
        partition and may appear only once. Returns the values of the aggregate ``metrics``.
        """
        changes_df = amendments.with_change_metadata(
            rows, self._version.number + 1, removed
        )
        pending_write = self.draft(
            changes_df, amending=True, old_ids_once=True, **metrics
        )
        self.commit(pending_write, [])
        return pending_write.measures

    def draft(
        self,
        rows: DataFrame,
        *,
        amending: bool = False,
        file_rows: int = 0,
        old_ids_once: bool = False,
        **metrics: Column,
    ) -> PendingWrite:
        """Stage ``rows`` and validate their constraints, without committing them.

        When ``amending``, the rows must carry change metadata, and those with existing ids go to
        the amendments folder. If a ``file_rows`` limit is set, the caller must have repartitioned
        the rows already.
        """
        write_id = uuid4().hex
        self._own_writes.append(self._path(write_id))
        id_col = col(self.spec.id_column) if self.spec.id_column else lit(0)
        is_new = id_col > self.last_id
        partition = self.part()
        if amending:
            partition = when(is_new, partition).otherwise(amendments.FOLDER)
        is_partitioned = amending or self.spec.month_column or self.spec.bucket_column
        partition_cols = (
            ["month" if self.spec.month_column else "part"] if is_partitioned else []
        )
        if partition_cols:
            rows = rows.withColumn(*partition_cols, partition)
            # Rebalancing splits a large partition across tasks and gives a small one a single file.
            # Large inputs aren't worth that shuffle: each task writes its own file per partition.
            rows = (
                rows
                if file_rows or is_large(rows)
                else rows.hint("rebalance", *partition_cols)
            )
        rows, observation = observe_metrics(
            rows, **metrics, written=count("*"), top_id=F.max(id_col)
        )
        metadata_cols, exempt = (
            (amendments.METADATA_COLUMNS, "_removed") if amending else ((), "false")
        )
        writer = conform(
            rows, self.spec, *metadata_cols, *partition_cols, exempt=exempt
        ).write
        writer = writer.option("maxRecordsPerFile", file_rows)
        writer.parquet(
            self._path(write_id), partitionBy=partition_cols, compression=CODEC
        )

        metric_values = observation.get
        folders = [write_id]
        if partition_cols:
            folders = [
                f"{write_id}/{name}"
                for name in Folder(self.spark, self._path(write_id)).names()
            ]
        row_count = metric_values.pop("written")
        max_id = metric_values.pop("top_id") or 0
        pending_write = PendingWrite(
            folders if row_count else [], row_count, max_id, metric_values
        )
        if (
            self.spec.id_column
            and row_count > 1
            and (max_id > self.last_id or not old_ids_once)
        ):
            unchecked_df = self.drafted(pending_write).filter(
                is_new | lit(not old_ids_once)
            )
            require_unique_ids(unchecked_df, self.spec)
        return pending_write

    def drafted(self, pending_write: PendingWrite) -> DataFrame:
        """Read a staged write back from its files."""
        return self._scan(map(self._path, pending_write.folders))

    def commit(
        self,
        pending_write: PendingWrite,
        replaced_partitions: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Commit a staged write, overwriting the whole table or only ``replaced_partitions``.

        If given, ``replaced_partitions`` must be empty or include every amended partition.
        """
        base_version = self._version.emptied(replaced_partitions)
        amendment_folders = [
            name
            for name in pending_write.folders
            if _parse_partition_name(name) == amendments.FOLDER
        ]
        self._publish(
            replace(
                base_version,
                folders=base_version.folders
                + [
                    name
                    for name in pending_write.folders
                    if name not in amendment_folders
                ],
                amendments=base_version.amendments + amendment_folders,
                last_id=max(base_version.last_id, pending_write.greatest_id),
                last_batches={
                    **base_version.last_batches,
                    **dict([batch] if batch else []),
                },
            )
        )
        log.info("%s: wrote %d rows", self.location, pending_write.rows)

    def _path(self, folder: str) -> str:
        return f"{self.location}/data/{folder}"

    def _parts_of(self, rows: DataFrame) -> set[str]:
        return set(rows.agg(collect_set(self.part())).first()[0])

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        """Read Parquet folders, caching the file listing since written folders are immutable."""
        if not (paths := frozenset(paths)):
            return create_dataframe(self.spark, [], self.spec.schema.toNullable())
        if paths not in self._scans:
            df = self.spark.read.schema(self.spec.schema).parquet(*sorted(paths))
            self._scans[paths] = df.selectExpr(
                *(f"`{name}`" for name in self.spec.columns)
            )
        return self._scans[paths]

    def _amendments(self) -> DataFrame:
        return amendments.read(self.spark, self.amendment_folders(), self.spec)

    def _adopted_rows(self, months: Collection[str] | None) -> str:
        """Return a SQL predicate for adopted rows not yet superseded, in all or given months."""
        replaced_months = self._version.adopted_months_replaced
        if months is None:
            return outside_months(self.spec, replaced_months)
        return in_months(self.spec, set(months).difference(replaced_months))

    def _publish(self, version: _Version) -> None:
        layout = {**vars(self.spec), "schema": self.spec.schema.jsonValue()}
        version = replace(version, number=self._version.number + 1, layout=layout)
        self._versions.write_once(
            f"{version.number:010}.json", json.dumps(asdict(version))
        )
        self._version = version
        if version.catalog_names:
            self._show_in_catalog()

    def _show_in_catalog(self) -> None:
        version = self._version
        data_uri = Folder(self.spark, self._path("")).uri()
        sources = (
            [catalog.parquet_source_sql(data_uri, version.folders)]
            if version.folders
            else []
        )
        if version.adopted:
            sources.append(
                f"{catalog.parquet_source_sql(version.adopted)} WHERE {self._adopted_rows(None)}"
            )
        query = catalog.union_sources_sql(self.spec, sources)
        if version.amendments:
            query = amendments.apply_in_sql(
                query,
                catalog.parquet_source_sql(data_uri, version.amendments),
                self.spec,
            )
        for view_name in version.catalog_names:
            catalog.show(self.spark, view_name, query)


def stored_tables(spark: SparkSession, root: str) -> list[Table]:
    """Return all tables under a root folder."""
    folder = Folder(spark, root)
    table_names = (
        name for name in folder.names() if folder.last_name(f"{name}/versions/*.json")
    )
    return [Table.open(spark, root, name) for name in table_names]


def publish(
    rows: DataFrame, name: str, root: str | None = None, month_column: str | None = None
) -> DataFrame:
    """Overwrite the table ``name`` with ``rows`` and read it back.

    Without a ``root``, the table is written to a new scratch path.
    """
    spark = rows.sparkSession
    spec = TableSpec(name, rows.schema.toNullable(), month_column=month_column)
    table = Table(spark, root or new_scratch_path(spark), spec)
    table.replace(rows)
    return table.read()
