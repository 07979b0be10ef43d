"""Compaction of table partitions that have many small files or pending amendments."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    inline,
    input_file_name,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    size,
    struct,
    xxhash64,
)

from guildhall.storage.constraints import ConstraintError
from guildhall.storage.files import Folder
from guildhall.storage.table import Table

ROWS_PER_FILE = 1_000_000
AMENDMENTS_BETWEEN_LOOKS = 16


@dataclass(frozen=True)
class CompactionResult:
    """Compaction summary. ``retired_folders`` can be deleted once no job is reading the table."""

    files_before: int
    files_after: int
    parts_rewritten: list[str]
    retired_folders: list[str]


def compact(table: Table, file_rows: int = ROWS_PER_FILE) -> CompactionResult:
    """Rewrite each partition into its own files of about ``file_rows / 2`` to ``file_rows`` rows.

    Partitions that are already compact are skipped. The rewrite is committed only if its row count
    and checksum match the original data.
    """
    files_before = len(table.read().inputFiles())
    row_counts = _find_fragmented_partitions(table, file_rows)
    if row_counts:
        original_df = table.read(row_counts)
        partition = table.part()
        file_counts = [
            -(-row_count // file_rows) or 1 for row_count in row_counts.values()
        ]
        # The per-file row limit splits any salted group that turns out too large.
        salt = pmod(
            _row_hash(original_df),
            map_from_arrays(lit(list(row_counts)), lit(file_counts))[partition],
        )
        pending_write = table.draft(
            original_df.repartition(sum(file_counts), partition, salt),
            file_rows=file_rows,
        )
        if _checksum(table.drafted(pending_write)) != _checksum(original_df):
            raise ConstraintError(f"compacting {table.spec.name} would change its rows")
        is_full_rewrite = pending_write.rows == table.read().count()
        table.commit(pending_write, None if is_full_rewrite else list(row_counts))
        table.remove_own_retired_folders()
    files_after = len(table.read().inputFiles())
    return CompactionResult(
        files_before, files_after, sorted(row_counts), table.retired_folders()
    )


def compact_if_needed(table: Table) -> None:
    """Compact once amendments outgrow the base files, so it costs about as much as writing them."""

    def total_bytes(folders: list[str]) -> int:
        return sum(Folder(table.spark, folder).size() for folder in folders)

    amendment_folders = table.amendment_folders()
    if amendment_folders and len(amendment_folders) % AMENDMENTS_BETWEEN_LOOKS == 0:
        if total_bytes(amendment_folders) > total_bytes(table.folders()):
            compact(table)


def _find_fragmented_partitions(table: Table, file_rows: int) -> dict[str, int]:
    """Return the row count of each partition that needs compaction."""
    row_locations_df = table.filed().select(
        input_file_name().alias("file"), table.part().alias("part")
    )
    partition_stats_df = (
        row_locations_df.groupBy("file", "part")
        .count()
        .groupBy("file")
        .agg(collect_list(struct("part", "count")).alias("content"))
        .select((size("content") > 1).alias("mixed"), inline("content"))
        .groupBy("part")
        .agg(
            F.sum("count"),
            count("*"),
            bool_or(col("mixed") | (col("count") > file_rows)),
        )
    )
    amended_partitions = table.amended_parts()
    return {
        partition: row_count
        for partition, row_count, file_count, has_mixed_or_oversized_file in partition_stats_df.collect()
        if has_mixed_or_oversized_file
        or file_count > 1 + 2 * row_count // file_rows
        or partition in amended_partitions
    }


def _row_hash(rows: DataFrame) -> Column:
    """Hash all columns along with their null flags, since ``xxhash64`` skips nulls."""
    return xxhash64(*rows.columns, *map(isnull, rows.columns))


def _checksum(rows: DataFrame) -> tuple:
    return tuple(
        rows.agg(count("*"), F.sum(_row_hash(rows).cast("decimal(38, 0)"))).first()
    )
