"""Tests for the streaming jobs. Each job stops between inputs and must resume from saved state."""

from collections import Counter
from datetime import date
from decimal import Decimal
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from guildhall.plans import maintenance, streams
from guildhall.report.store import QUARANTINE
from guildhall.schemas import (
    CUSTOMER,
    EXT_ORDERS,
    FACT,
    REPORT,
    SRC1_ORDERS,
    SRC2_CATALOGUE,
    SRC2_ORDERS,
)
from guildhall.storage.table import Table
from guildhall.streaming import marts, staging
from guildhall.streaming.batches import start_foreach_batch, read_stream
from guildhall.warehouse.facts import PENDING_ORDERS
from guildhall.warehouse.rejects import REJECTS
from tests.comparison import values
from tests.samples import (
    ALL_TABLES,
    customer,
    default_dimensions,
    order,
    product,
    wide_order,
    write_rows,
    write_tables,
)


class LandingDirectory:
    """A streaming source directory that tests write Parquet files to, one at a time."""

    def __init__(self, path):
        self.folder, self._numbers = str(path), count()
        for spec in ALL_TABLES:
            (path / spec.name).mkdir(parents=True)

    def deliver(self, spec, *rows):
        write_rows(
            f"{self.folder}/{spec.name}/{next(self._numbers)}.parquet", spec, list(rows)
        )


@pytest.fixture
def arrivals(tmp_path):
    return LandingDirectory(tmp_path / "arrivals")


@pytest.fixture
def stored(spark, root):
    return lambda spec, *columns: values(Table(spark, root, spec).read(), *columns)


@pytest.fixture
def crash_and_resume(monkeypatch):
    """Run a job with a failure injected right after it commits to a table, then restart it."""

    def run(job, spec):
        original_publish = Table._publish

        def publish_then_fail(table, version):
            original_publish(table, version)
            if table.spec.name == spec.name:
                raise OSError("the cluster went away")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, "_publish", publish_then_fail)
            job()
        job()

    return run


def test_staging_deduplicates_rows_across_batches_and_sources(
    spark, arrivals, stored, crash_and_resume, tmp_path, root
):
    sources_dir = write_tables(tmp_path / "sources", ext_customers=[customer(1)])

    def run_job():
        streams.stream_staging(spark, arrivals.folder, sources_dir, root)

    arrivals.deliver(
        SRC1_ORDERS, wide_order(1), wide_order(1), wide_order(2, None, status=None)
    )
    run_job()
    arrivals.deliver(EXT_ORDERS, wide_order(1), wide_order(2, None, status=None))
    arrivals.deliver(SRC1_ORDERS, wide_order(2, None, status=""))
    crash_and_resume(run_job, staging.STREAMED_STAGING)
    staged_rows = stored(staging.STREAMED_STAGING, "order_id", "order_status")
    assert staged_rows == [(1, "done"), (2, ""), (2, None)]


@pytest.mark.parametrize(
    "last_written", [staging.CATALOGUE_MATCHES, staging.PAST_ORDERS]
)
def test_catalogue_join_matches_late_rows_from_either_stream(
    spark, arrivals, stored, crash_and_resume, root, last_written
):
    def run_job():
        streams.stream_catalogue_matches(spark, arrivals.folder, root)

    arrivals.deliver(SRC2_ORDERS, wide_order(1), wide_order(9, product_id=None))
    arrivals.deliver(
        SRC2_CATALOGUE, wide_order(0) | product(2), wide_order(0, product_id=None)
    )
    run_job()
    assert stored(staging.CATALOGUE_MATCHES) == []
    arrivals.deliver(SRC2_ORDERS, wide_order(2, product_id=2), wide_order(3))
    arrivals.deliver(SRC2_CATALOGUE, wide_order(0), wide_order(0))
    crash_and_resume(run_job, last_written)
    assert [n for (n,) in stored(staging.CATALOGUE_MATCHES, "order_id")] == [
        1,
        1,
        2,
        3,
        3,
    ]


def test_late_order_does_not_overwrite_newer_address(
    spark, arrivals, stored, crash_and_resume, tmp_path, root
):
    maintenance.adopt_warehouse(
        spark, write_tables(tmp_path / "data", **default_dimensions()), root
    )

    def run_job():
        streams.stream_customers(spark, arrivals.folder, root)

    latest_order = wide_order(1, "2024-09-01", customer_address="A newest")
    arrivals.deliver(SRC1_ORDERS, latest_order, wide_order(2) | customer(9))
    run_job()
    late_order = wide_order(3, "2024-08-01", customer_address="Z late")
    address_update = wide_order(4, "2024-10-01") | customer(9, customer_address="moved")
    new_customer = wide_order(5) | customer(5)
    missing_name = wide_order(6, customer_name=None)
    arrivals.deliver(
        SRC1_ORDERS, late_order, address_update, new_customer, missing_name
    )
    crash_and_resume(run_job, CUSTOMER.table)
    addresses = stored(CUSTOMER.table, "customer_id", "customer_address")
    assert addresses == [(1, "A newest"), (2, "moved"), (3, "5 Old Street")]
    assert stored(REJECTS, "order_id", "reasons") == [(6, "customer_name")]


def test_stale_status_does_not_overwrite_newer_streamed_status(
    spark, arrivals, stored, crash_and_resume, tmp_path, root
):
    data_dir = write_tables(
        tmp_path / "data", **default_dimensions(), f_order=[order(1, days=9)]
    )
    maintenance.adopt_warehouse(spark, data_dir, root)

    def run_job():
        streams.stream_orders(spark, arrivals.folder, root)

    arrivals.deliver(
        SRC1_ORDERS, wide_order(1, days=None, status="delivery"), wide_order(7, None)
    )
    run_job()
    stale = wide_order(1, days=None, status="created")
    unmatched = wide_order(8) | customer(8)
    arrivals.deliver(SRC1_ORDERS, stale, wide_order(2, "2024-04-01"), unmatched)
    crash_and_resume(run_job, FACT)
    assert stored(
        FACT, "order_created_date", "order_completion_date", "order_status"
    ) == [
        (date(2024, 3, 10), None, "delivery"),
        (date(2024, 4, 1), date(2024, 4, 4), "done"),
    ]
    assert stored(PENDING_ORDERS, "order_id", "reasons") == [
        (7, "undated"),
        (8, "unknown_customer"),
    ]


def test_report_updates_on_new_orders_and_quarantines_invalid_rows(
    spark, arrivals, stored, crash_and_resume, tmp_path, root
):
    data_dir = write_tables(tmp_path / "data", **default_dimensions())

    def run_job():
        streams.stream_report(spark, arrivals.folder, data_dir, root)

    arrivals.deliver(FACT, order(1, "2024-03-01"), order(2, "2024-04-01"))
    run_job()
    (march_period, march_id), _ = stored(REPORT, "report_period", "id")
    arrivals.deliver(FACT, order(3, "2024-04-02", days=100_000))
    crash_and_resume(run_job, REPORT)
    assert stored(REPORT, "report_period", "id", "customer_ltv") == [
        (march_period, march_id, 30)
    ]
    assert stored(QUARANTINE) == [
        (1, date(2024, 4, 1), 2, "median_month_order_lead_time_days")
    ]


@pytest.fixture
def traffic(monkeypatch):
    """Run a job and return per-table counts of rows written and maximum folders per read."""
    rows_written = Counter()
    folders_read = Counter()
    commit = Table.commit
    folders = Table.folders

    def spy_commit(table, draft, *args):
        rows_written[table.spec.name] += draft.rows
        commit(table, draft, *args)

    def spy_folders(table, parts=None):
        folders_read[table.spec.name] = max(
            folders_read[table.spec.name], len(folders(table, parts))
        )
        return folders(table, parts)

    def run(job):
        monkeypatch.setattr(Table, "commit", spy_commit)
        monkeypatch.setattr(Table, "folders", spy_folders)
        job()
        return +rows_written, folders_read

    return run


def test_small_order_batch_recomputes_report_only_for_affected_customers(
    spark, arrivals, traffic, tmp_path, root
):
    dimensions = default_dimensions() | {"d_customer": list(map(customer, range(200)))}
    data_dir = write_tables(tmp_path / "data", **dimensions)
    run_job = partial(streams.stream_report, spark, arrivals.folder, data_dir, root)
    arrivals.deliver(FACT, *(order(n, customer_id=n) for n in range(200)))
    run_job()
    arrivals.deliver(FACT, order(200, "2024-04-01"))
    rows_written, folders_read = traffic(run_job)
    assert rows_written == {marts.REPORTED_ORDERS.name: 1, REPORT.name: 2}
    assert folders_read[marts.REPORTED_ORDERS.name] == 2


def test_small_order_batch_reads_one_catalogue_bucket_and_no_past_orders(
    spark, arrivals, traffic, root
):
    run_job = partial(streams.stream_catalogue_matches, spark, arrivals.folder, root)
    for spec in (SRC2_ORDERS, SRC2_CATALOGUE):
        arrivals.deliver(spec, *(wide_order(n) | product(n) for n in range(200)))
    run_job()
    arrivals.deliver(SRC2_ORDERS, wide_order(200))
    rows_written, folders_read = traffic(run_job)
    assert rows_written == {
        staging.CATALOGUE_MATCHES.name: 1,
        staging.PAST_ORDERS.name: 1,
    }
    assert +folders_read == {staging.PAST_ENTRIES.name: 1}


def test_small_batch_writes_only_affected_customers(
    spark, arrivals, traffic, tmp_path, root
):
    data_dir = write_tables(
        tmp_path / "data", d_customer=list(map(customer, range(200)))
    )
    maintenance.adopt_warehouse(spark, data_dir, root)
    arrivals.deliver(SRC1_ORDERS, wide_order(1), wide_order(2) | customer(900))
    rows_written, _ = traffic(
        partial(streams.stream_customers, spark, arrivals.folder, root)
    )
    assert rows_written == {CUSTOMER.table.name: 2}


def test_daily_income_counts_each_order_once_and_rounds_only_the_total(
    spark, arrivals, stored, crash_and_resume, tmp_path, root
):
    data_dir = write_tables(tmp_path / "data", d_product=[product(1, "0.04", None)])

    def run_job():
        streams.stream_income(spark, arrivals.folder, data_dir, root)

    arrivals.deliver(FACT, order(1), order(2, None), order(3, product_id=9))
    run_job()
    arrivals.deliver(FACT, order(4, status="Done"))
    crash_and_resume(run_job, marts.DAILY_INCOME)
    cent = Decimal("0.01")
    assert stored(marts.DAILY_INCOME) == [
        (date(2024, 3, 10), None, 2, 1, 8 * cent, cent)
    ]


def test_batch_from_new_checkpoint_is_not_skipped_as_replay(
    spark, arrivals, stored, root
):
    def append_batch(batch_df, batch):
        Table(spark, root, marts.REPORTED_ORDERS).append(batch_df, batch)

    arrivals.deliver(FACT, order(1))
    orders_df = read_stream(spark, arrivals.folder, FACT)
    for checkpoint_dir in ("old", "old", "new"):
        start_foreach_batch(
            orders_df, append_batch, f"{root}/{checkpoint_dir}", "orders"
        ).awaitTermination()
    assert len(stored(marts.REPORTED_ORDERS)) == 2


def test_late_order_merges_two_sessions(
    spark, arrivals, stored, crash_and_resume, root
):
    def run_job():
        streams.stream_spells(spark, arrivals.folder, root)

    order_dates = ["2023-01-15", "2024-03-01", "2024-04-30", "2024-05-31"]
    arrivals.deliver(
        FACT, *(order(n, order_date) for n, order_date in enumerate(order_dates))
    )
    run_job()
    assert len(stored(marts.SHOPPING_SESSIONS)) == 4
    arrivals.deliver(FACT, order(8, "2024-03-31"), order(9, None))
    crash_and_resume(run_job, marts.SHOPPING_SESSIONS)
    assert stored(marts.SHOPPING_SESSIONS) == [
        (1, date(2023, 1, 15), date(2023, 1, 15), 1),
        (1, date(2024, 3, 1), date(2024, 4, 30), 3),
        (1, date(2024, 5, 31), date(2024, 5, 31), 1),
    ]
