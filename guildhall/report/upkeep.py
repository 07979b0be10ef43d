"""Full loads, incremental refreshes and backfills of the stored report from the warehouse.

Each operation is idempotent and safe to retry after a failure: rows are recomputed from the orders
rather than incremented, and the watermark advances only after the report is written.
"""

from dataclasses import asdict, dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull

from guildhall.functions.dates import month_range
from guildhall.operators import merge
from guildhall.operators.merge import MergeResult
from guildhall.operators.ordering import ROW_ID
from guildhall.report import delta
from guildhall.report.screening import has_violations, build_validated_rows
from guildhall.report.store import QUARANTINE, RUN_LOG, ReportStore
from guildhall.schemas import CUSTOMER, FACT, REPORT, REPORT_KEY
from guildhall.session import run_in_parallel
from guildhall.storage.literals import create_dataframe
from guildhall.storage.scratch import materialize
from guildhall.warehouse.star import LOAD_DAYS, StarSchema


@dataclass(frozen=True)
class RefreshStatus:
    """Metrics for one refresh, stored as a row in the run log."""

    run_date: date
    watermark_used: date
    changed_orders: int
    changed_customers: int
    rows_inserted: int
    rows_updated: int
    rows_quarantined: int
    report_rows: int
    watermark_written: date


def load_full_report(store: ReportStore, star: StarSchema) -> dict[str, date | None]:
    """Overwrite the report from all orders, leaving the control table empty.

    Returns each dimension's latest load date among those orders. The report is replaced
    atomically. The control table is cleared first, so that after a failure the next refresh
    reprocesses the full history.
    """
    max_load_dates = {col_name: F.max(col_name) for col_name in LOAD_DAYS}
    batch = merge.stage_batch(
        store.report, build_validated_rows(star, *LOAD_DAYS), **max_load_dates
    )
    valid_rows = batch.rows.filter(~has_violations()).withColumnRenamed(
        ROW_ID, REPORT.id_column
    )
    store.control.recreate()
    store.report.recreate(valid_rows)
    store.quarantine.recreate(batch.rows.filter(has_violations()))
    return batch.measures


def rebuild(store: ReportStore, star: StarSchema, run_time: datetime) -> None:
    """Run ``load_full_report``, then record the first watermark."""
    store.record_watermark(
        delta.next_watermark(load_full_report(store, star), run_time)
    )


def recompute_customers(
    store: ReportStore,
    star: StarSchema,
    customers: DataFrame,
    remove_faulty: bool = False,
) -> tuple[MergeResult, int]:
    """Recompute all months for ``customers``; return the merge result and rejected row count.

    The full history is needed because one order changes its customer's lifetime metrics in every
    month. Only these customers' rows are written. An existing row whose replacement fails
    validation is left unchanged, or deleted if ``remove_faulty`` is set.
    """
    history = star.with_orders(star.orders_of(customers, CUSTOMER))
    batch = merge.stage_batch(
        store.report, build_validated_rows(history), refused=count_if(has_violations())
    )
    staged_rows = batch.rows
    changes = (
        batch
        if remove_faulty
        else replace(batch, rows=staged_rows.filter(~has_violations()))
    )
    retained_quarantine = store.quarantine.read().join(customers, "customer_id", "anti")
    merge_result, _ = run_in_parallel(
        store.spark,
        lambda: merge.apply_changes(
            store.report, changes, REPORT_KEY, removed=has_violations()
        ),
        lambda: _update_quarantine(store, staged_rows, retained_quarantine),
    )
    return merge_result, batch.measures["refused"]


def merge_delta(
    store: ReportStore,
    star: StarSchema,
    run_time: datetime,
    follow_orders: bool = False,
) -> tuple[RefreshStatus, MergeResult]:
    """Recompute the customers changed since the watermark (the first phase of a refresh)."""
    watermark = store.watermark()
    customers, change_stats = delta.customers_changed_since(star, watermark)
    merge_result, rejected_count = recompute_customers(store, star, customers)
    status = RefreshStatus(
        run_date=run_time.date(),
        watermark_used=watermark,
        changed_orders=change_stats["orders"],
        changed_customers=change_stats["customers"],
        rows_inserted=merge_result.inserted,
        rows_updated=merge_result.matched,
        rows_quarantined=rejected_count,
        report_rows=store.report.read().count(),
        watermark_written=delta.next_watermark(change_stats, run_time, follow_orders),
    )
    return status, merge_result


def refresh(
    store: ReportStore,
    star: StarSchema,
    run_time: datetime,
    follow_orders: bool = False,
) -> tuple[RefreshStatus, MergeResult]:
    """Run ``merge_delta``, log the run, and record the next watermark as the final step."""
    status, merge_result = merge_delta(store, star, run_time, follow_orders)
    store.run_log.append(
        create_dataframe(store.spark, [asdict(status)], RUN_LOG.schema)
    )
    store.record_watermark(status.watermark_written)
    return status, merge_result


def backfill(
    store: ReportStore, star: StarSchema, first_month: date, last_month: date
) -> None:
    """Recompute a month range for all customers; other months and the watermark are unchanged."""
    periods = month_range(first_month, last_month)
    in_range = col("report_period").between(periods[0], periods[-1])
    staged_rows = merge.stage_batch(
        store.report, build_validated_rows(star).filter(in_range)
    ).rows
    months = [period.isoformat() for period in periods]
    retained_quarantine = store.quarantine.read().filter(
        ~in_range | isnull("report_period")
    )
    run_in_parallel(
        store.spark,
        lambda: merge.replace_months(
            store.report, staged_rows.filter(~has_violations()), REPORT_KEY, months
        ),
        lambda: _update_quarantine(store, staged_rows, retained_quarantine),
    )


def append_new_customers(store: ReportStore, star: StarSchema) -> DataFrame:
    """Append rows for customers not yet in the report, using only their changed orders.

    This is a fast path for adding first-time buyers between refreshes. The watermark does not
    advance, so the next refresh recomputes them in full. Returns the appended rows.
    """
    existing_customers = store.report.read().select("customer_id")
    changed_orders = delta.orders_changed_since(star, store.watermark())
    orders = materialize(
        changed_orders.join(existing_customers, "customer_id", "anti").select(
            FACT.columns
        )
    )
    staged_rows = merge.stage_batch(
        store.report, build_validated_rows(star.with_orders(orders))
    ).rows
    last_id = store.report.last_id
    valid_rows = staged_rows.filter(~has_violations()).withColumn(
        REPORT.id_column, col(ROW_ID) + last_id
    )
    retained_quarantine = store.quarantine.read().join(
        staged_rows, "customer_id", "anti"
    )
    run_in_parallel(
        store.spark,
        lambda: store.report.append(valid_rows),
        lambda: _update_quarantine(store, staged_rows, retained_quarantine),
    )
    return store.report.read().filter(col(REPORT.id_column) > last_id)


def _update_quarantine(
    store: ReportStore, staged_rows: DataFrame, retained_quarantine: DataFrame
) -> None:
    rejected_rows = staged_rows.filter(has_violations()).select(QUARANTINE.columns)
    store.quarantine.replace(retained_quarantine.unionByName(rejected_rows))
