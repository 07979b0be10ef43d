"""The warehouse load: stage the four source systems, merge the dimensions, then the fact table.

Every step merges by key, so an interrupted load can be recovered by rerunning it, and loading the
same extracts twice adds no rows.
"""

from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if
from pyspark.sql.types import StructType

from guildhall.functions.nulls import any_null
from guildhall.operators.merge import MergeResult
from guildhall.schemas import (
    DIMENSIONS,
    FACT,
    LONG,
    ORDER_NATURAL_KEY,
    STAGING,
    TEXT,
    TIMESTAMP,
    Dimension,
    TableSpec,
    required,
)
from guildhall.session import run_in_parallel
from guildhall.sources.staging import union_source_orders, read_extracts
from guildhall.storage.literals import create_dataframe
from guildhall.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from guildhall.warehouse.dimensions import get_latest_versions, merge_members
from guildhall.warehouse.facts import merge_orders
from guildhall.warehouse.keys import require_no_conflicts
from guildhall.warehouse.rejects import quarantine_incomplete
from guildhall.warehouse.store import Warehouse

LOAD_LOG = TableSpec(
    "load_log",
    StructType(
        required(
            run_time=TIMESTAMP,
            table_name=TEXT,
            rows_before=LONG,
            inserted=LONG,
            changed=LONG,
            restamped=LONG,
            untouched=LONG,
            rejected=LONG,
            rows_after=LONG,
        )
    ),
)


@dataclass(frozen=True)
class TableLoadSummary:
    """Row counts for one table's load. ``restamped`` rows had only their load time updated."""

    table_name: str
    rows_before: int
    inserted: int
    changed: int
    restamped: int
    untouched: int
    rejected: int
    rows_after: int


def stage_extracts(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Join and materialize the extracts once, so each later step reads only the columns it needs.

    Duplicates are kept: every step deduplicates by key anyway, and on much narrower rows.
    """
    return materialize(
        union_source_orders(read_extracts(spark, sources_dir)).select(STAGING.columns)
    )


def load_dimensions(
    warehouse: Warehouse, staged_df: DataFrame, run_time: datetime, restamp: bool = True
) -> dict[str, MergeResult]:
    """Merge the three dimensions in parallel and return the results by table name."""

    def merge_dimension(dimension: Dimension) -> MergeResult:
        latest_df = get_latest_versions(staged_df, dimension)
        return merge_members(warehouse, dimension, latest_df, run_time, restamp=restamp)

    steps = (partial(merge_dimension, dimension) for dimension in DIMENSIONS)
    return dict(
        zip(
            (d.table.name for d in DIMENSIONS), run_in_parallel(warehouse.spark, *steps)
        )
    )


def _reject_incomplete(warehouse: Warehouse, staged_df: DataFrame) -> dict[str, int]:
    """Quarantine rows with a null key column and return the rejected row count per table."""
    keys_by_table = {d.table.name: d.key for d in DIMENSIONS} | {
        FACT.name: ORDER_NATURAL_KEY
    }
    rejected_df, counts = materialize_with_metrics(
        staged_df.filter(any_null(ORDER_NATURAL_KEY)).distinct(),
        **{
            name: count_if(any_null(key_columns))
            for name, key_columns in keys_by_table.items()
        },
    )
    quarantine_incomplete(warehouse, rejected_df)
    return counts


def _load_tables(
    warehouse: Warehouse, staged_df: DataFrame, run_time: datetime, restamp: bool
) -> list[TableLoadSummary]:
    def merge_all() -> dict[str, MergeResult]:
        dimension_results = load_dimensions(warehouse, staged_df, run_time, restamp)
        return dimension_results | {
            FACT.name: merge_orders(warehouse, staged_df, warehouse.star(), run_time)
        }

    initial_snapshot = warehouse.star()
    merge_results, counts_before, rejected_counts = run_in_parallel(
        warehouse.spark,
        merge_all,
        initial_snapshot.row_counts,
        lambda: _reject_incomplete(warehouse, staged_df),
    )

    def build_summary(name: str, result: MergeResult) -> TableLoadSummary:
        restamped = result.unchanged if restamp or name == FACT.name else 0
        return TableLoadSummary(
            table_name=name,
            rows_before=counts_before[name],
            inserted=result.inserted,
            changed=result.changed,
            restamped=restamped,
            untouched=counts_before[name] - result.changed - restamped,
            rejected=rejected_counts[name],
            rows_after=counts_before[name] + result.inserted,
        )

    return [build_summary(name, result) for name, result in merge_results.items()]


def load_warehouse(
    spark: SparkSession,
    sources_dir: str,
    warehouse_dir: str,
    run_time: datetime,
    *,
    restamp: bool = True,
    strict: bool = False,
) -> list[TableLoadSummary]:
    """Load the extracts into the warehouse, creating it if needed, and append to the load log.

    If ``restamp`` is false, unchanged dimension rows keep their load time. With ``strict``, a key
    with conflicting versions fails the load before the warehouse is modified; otherwise the
    version from its latest order is used.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with scratch_scope(spark):
        staged_df = stage_extracts(spark, sources_dir)
        if strict:
            require_no_conflicts(staged_df)
        warehouse.create()
        summaries = _load_tables(warehouse, staged_df, run_time, restamp)
    log_entries = [{"run_time": run_time, **asdict(summary)} for summary in summaries]
    warehouse.table(LOAD_LOG).append(
        create_dataframe(spark, log_entries, LOAD_LOG.schema).coalesce(1)
    )
    return summaries
