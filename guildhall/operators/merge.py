"""Merge and upsert operations on stored tables.

The incoming batch is materialized first to determine its size and the month partitions it touches,
and only those partitions are read. Spark broadcasts a small batch. A large batch is shuffled along
with the stored rows that pass a bitmap filter on its keys, and adaptive query execution can split
keys that are skewed in the table.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from guildhall.functions.dates import timestamp_ntz_literal
from guildhall.operators.bitmaps import bitmap_anti_join, prefilter_by_key
from guildhall.operators.joins import union_all, to_row_struct
from guildhall.operators.ordering import (
    ROW_ID,
    with_row_numbers,
    materialize_with_row_ids,
)
from guildhall.storage.compaction import compact_if_needed
from guildhall.storage.files import is_large
from guildhall.storage.scratch import materialize_with_metrics
from guildhall.storage.table import Table

INSERTED = "inserted"
CHANGED = "changed"
UNCHANGED = "unchanged"
OUTCOMES = (INSERTED, CHANGED, UNCHANGED)


@dataclass(frozen=True)
class StagedBatch:
    """A materialized batch ready to merge, with its month partitions and observed metrics."""

    rows: DataFrame
    months: list[str]
    measures: dict[str, Any]


@dataclass(frozen=True)
class MergeResult:
    """The result of merging a batch with the given ``keys``.

    ``rows`` holds the matched and inserted rows with their ``outcome``; reading them doesn't
    rescan the table. Inserted rows have ids greater than ``last_old_id``. ``amended_in`` is set
    when the matched rows are known to be exactly those amended in that table version.
    """

    keys: DataFrame
    rows: DataFrame
    last_old_id: int
    inserted: int
    changed: int
    unchanged: int
    amended_in: int | None = None

    @property
    def matched(self) -> int:
        return self.changed + self.unchanged


def stage_batch(table: Table, rows: DataFrame, **metrics: Column) -> StagedBatch:
    """Materialize the rows for a merge, computing the aggregate ``metrics`` in the same pass."""
    staged_df, observed = materialize_with_row_ids(
        rows, table.spark, months=collect_set(table.part()), **metrics
    )
    return StagedBatch(staged_df, observed.pop("months"), observed)


def upsert(
    table: Table,
    source_df: DataFrame,
    key_columns: list[str],
    load_time: datetime,
    *,
    restamp: bool = True,
    in_order: bool = False,
    amend: bool = False,
    known_since: str | None = None,
) -> MergeResult:
    """Update the stored rows that match ``source_df`` by key, and insert rows with new keys.

    ``source_df`` must have one row per key; the table may have several. Matched rows are stamped
    with ``load_time``, but if ``restamp`` is false, only when a value changes. New ids are greater
    than all earlier ones; with ``in_order`` they are consecutive in key order, which requires a
    sort. ``known_since`` names an optional timestamp column of ``source_df``: stored rows loaded
    at or after that time are not updated.

    Month partitions with a match are rewritten; those with only inserts keep their files. For a
    small batch, ``amend`` writes only the batch's own rows, as an amendment to the table.
    """
    if amend:
        compact_if_needed(table)
    batch = stage_batch(table, source_df)
    id_column = table.spec.id_column
    is_updated = isnotnull("outcome")
    target_df = table.read(batch.months)
    candidates_df = (
        prefilter_by_key(target_df, batch.rows, key_columns)
        if is_large(target_df)
        else target_df
    )
    matched_df, observed = materialize_with_metrics(
        _match_stored_rows(
            candidates_df, batch.rows, key_columns, load_time, restamp, known_since
        ),
        months=collect_set(when(is_updated, table.part())),
    )
    unmatched_df = batch.rows.join(
        matched_df.select(key_columns).distinct(), key_columns, "anti"
    )
    if in_order:
        inserts_df = with_row_numbers(
            unmatched_df, key_columns, id_column, after=table.last_id
        )
    else:
        inserts_df = unmatched_df.withColumn(id_column, col(ROW_ID) + table.last_id)
    audit_columns = {
        "load_dttm": timestamp_ntz_literal(load_time),
        "outcome": lit(INSERTED),
    }
    updates_df = matched_df.filter(is_updated)
    merged_df = union_all(
        [updates_df, inserts_df.drop(ROW_ID).withColumns(audit_columns)]
    )

    last_old_id = table.last_id
    if amend:
        counts = table.amend(merged_df, removed=lit(False), **_outcome_counts())
    else:
        retained_df = _exclude_updated_rows(
            table.read(observed["months"]), updates_df, id_column
        )
        counts = table.replace(
            union_all([retained_df, merged_df]),
            observed["months"],
            old_ids_once=True,
            **_outcome_counts(),
        )
    return MergeResult(batch.rows.select(key_columns), merged_df, last_old_id, **counts)


def _exclude_updated_rows(
    target_df: DataFrame, updates_df: DataFrame, id_column: str
) -> DataFrame:
    if is_large(target_df):
        return bitmap_anti_join(target_df, updates_df, id_column)
    return target_df.join(updates_df.select(id_column), id_column, "anti")


def _match_stored_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    key_columns: list[str],
    load_time: datetime,
    restamp: bool,
    known_since: str | None,
) -> DataFrame:
    """Return matched target rows with their new values, and previous values as ``old_<column>``.

    ``outcome`` is null for rows loaded at or after the source row's ``known_since`` timestamp.
    """
    value_columns = [
        column
        for column in source_df.columns
        if column not in (*key_columns, ROW_ID, known_since)
    ]
    source_values = col("sent")
    source_time = col(known_since) if known_since else lit(None)
    has_changed = ~source_values.eqNullSafe(struct(*value_columns))
    outcome = when(col("load_dttm") >= col("since"), None).when(has_changed, CHANGED)
    assignments = {
        **{f"old_{column}": col(column) for column in value_columns},
        **{column: source_values[column] for column in value_columns},
        "load_dttm": when(
            has_changed | restamp, timestamp_ntz_literal(load_time)
        ).otherwise(col("load_dttm")),
        "outcome": outcome.otherwise(UNCHANGED),
    }
    packed_df = source_df.select(
        *key_columns, struct(*value_columns).alias("sent"), source_time.alias("since")
    )
    return (
        target_df.join(packed_df, key_columns)
        .withColumns(assignments)
        .drop("sent", "since")
    )


def apply_changes(
    table: Table, batch: StagedBatch, key_columns: list[str], removed: Column
) -> MergeResult:
    """Amend a uniquely keyed table with full rows, deleting those where ``removed`` is true.

    A matched row inherits the stored row's id and counts as changed even if its values are equal.
    The merge reads only the table's keys and ids, and rewrites none of its files.
    """
    compact_if_needed(table)
    last_old_id = table.last_id
    outcome = col("outcome")
    changes_df = _assign_ids(table, batch.rows, key_columns, batch.months)
    changes_df = changes_df.filter(~removed | (outcome == CHANGED))
    changes_df = changes_df.withColumn("outcome", when(~removed, outcome))
    counts = table.amend(changes_df, removed, **_outcome_counts())
    keys_df = batch.rows.filter(~removed).select(key_columns)
    return MergeResult(
        keys_df,
        changes_df.filter(~removed),
        last_old_id,
        **counts,
        amended_in=table.version,
    )


def replace_months(
    table: Table, rows: DataFrame, key_columns: list[str], months: Collection[str]
) -> None:
    """Overwrite month partitions with the staged ``rows``, preserving the ids of existing keys."""
    table.replace(
        _assign_ids(table, rows, key_columns, months), months, old_ids_once=True
    )


def _assign_ids(
    table: Table, rows: DataFrame, key_columns: list[str], months: Collection[str]
) -> DataFrame:
    id_column = table.spec.id_column
    # An outer join can't broadcast the batch, so filter the table to the batch's keys first.
    existing_ids_df = (
        table.read(months)
        .select(*key_columns, id_column)
        .join(rows, key_columns, "semi")
    )
    return rows.join(existing_ids_df, key_columns, "left").withColumns(
        {
            id_column: coalesce(id_column, col(ROW_ID) + table.last_id),
            "outcome": when(isnull(id_column), INSERTED).otherwise(CHANGED),
        }
    )


def _outcome_counts() -> dict[str, Column]:
    return {name: count_if(col("outcome") == name) for name in OUTCOMES}


def with_actions(table: Table, result: MergeResult) -> DataFrame:
    """Return the merged table with an ``action`` column: 'inserted', 'updated' or 'kept'."""
    if result.amended_in == table.version:
        flagged_df = table.read_flagged("sent")
    else:
        source_keys_df = result.keys.withColumn("sent", lit(True))
        flagged_df = table.read().join(source_keys_df, result.keys.columns, "left")
    action = (
        when(col(table.spec.id_column) > result.last_old_id, "inserted")
        .when(col("sent"), "updated")
        .otherwise("kept")
    )
    return flagged_df.select(*table.spec.columns, action.alias("action"))


def append_new_rows(table: Table, rows: DataFrame, **audit_columns: Column) -> None:
    """Append the distinct rows not already in an auxiliary table, using null-safe comparison.

    ``audit_columns`` are excluded from the comparison and set on the appended rows.
    """
    compare_columns = [
        column for column in table.spec.columns if column not in audit_columns
    ]
    source_df, target_df = (
        to_row_struct(df, compare_columns) for df in (rows, table.read())
    )
    table.append(
        source_df.distinct()
        .join(target_df, "row", "anti")
        .select("row.*")
        .withColumns(audit_columns)
    )
