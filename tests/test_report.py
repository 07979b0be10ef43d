"""Test the customer report's measures and incremental refresh on hand-written data."""

from dataclasses import astuple
from datetime import date, datetime
from decimal import Decimal
from itertools import count

import pytest

from guildhall.plans import maintenance, nightly
from guildhall.plans import report as jobs
from guildhall.report import checks, delta
from guildhall.report.screening import build_validated_rows
from guildhall.report.store import INITIAL_WATERMARK, ReportStore
from guildhall.schemas import REPORT
from guildhall.storage.table import Table
from guildhall.warehouse.star import StarSchema
from tests.comparison import values
from tests.samples import (
    LOAD_TIME,
    craftsman,
    customer,
    default_dimensions,
    order,
    product,
    write_tables,
)

LATER = datetime(2024, 7, 1, 3)
RUN_TIME = datetime(2024, 8, 1, 3)
# Predates the first recorded watermark, so later refreshes treat these rows as unchanged.
FIXED_LOAD_METADATA = {"load_dttm": datetime(2024, 5, 1, 3)}
MARCH, APRIL, MAY = (date(2024, month, 1) for month in (3, 4, 5))


@pytest.fixture
def warehouse(tmp_path):
    """Return a function that writes a new warehouse snapshot and returns its directory."""
    snapshot_ids = count()
    return lambda **tables: write_tables(
        tmp_path / str(next(snapshot_ids)), **default_dimensions() | tables
    )


@pytest.fixture
def measure(spark, warehouse):
    def compute_measures(*columns, **tables):
        df = build_validated_rows(StarSchema.read(spark, warehouse(**tables)))
        return [row[2:] for row in values(df, "customer_id", "report_period", *columns)]

    return compute_measures


@pytest.fixture
def grown(spark, warehouse, root):
    """Build the report for two customers, then return a warehouse with three newer orders."""
    dimensions = {
        "d_craftsman": [craftsman(1, **FIXED_LOAD_METADATA)],
        "d_product": [product(1, **FIXED_LOAD_METADATA)],
        "d_customer": [
            customer(1),
            customer(2, **FIXED_LOAD_METADATA),
            customer(3, load_dttm=LATER),
        ],
    }
    old_orders = [
        order(1, **FIXED_LOAD_METADATA),
        order(2, customer_id=2, **FIXED_LOAD_METADATA),
    ]
    jobs.rebuild_report(
        spark, warehouse(**dimensions, f_order=old_orders), root, LOAD_TIME
    )
    new_orders = [
        order(3, "2024-04-30", load_dttm=LATER),
        order(4, "2024-05-01", customer_id=3, load_dttm=LATER),
        order(5, None, customer_id=3, load_dttm=LATER),
    ]
    return warehouse(**dimensions, f_order=old_orders + new_orders)


def read_report_values(spark, root, *columns):
    return values(ReportStore(spark, root).report.read(), *columns)


def read_lifetime_values(spark, root):
    return read_report_values(
        spark, root, "customer_id", "report_period", "customer_ltv"
    )


def test_money_rounds_half_away_from_zero_and_skips_null_prices(measure):
    prices = ["0.02", "0.03", "-0.02", "-0.03", None]
    products_by_month = {1: [1, 2, 5], 2: [3, 4], 3: [5]}
    measures = measure(
        "platform_income_month",
        "avg_month_price_order",
        "count_month_orders",
        d_product=[product(n, price) for n, price in enumerate(prices, 1)],
        f_order=[
            order(10 * month + n, f"2024-0{month}-01", product_id=n)
            for month, product_ids in products_by_month.items()
            for n in product_ids
        ],
    )
    cent = Decimal("0.01")
    assert measures == [(cent, 3 * cent, 3), (-cent, -3 * cent, 2), (0, 0, 1)]


def test_median_rounds_half_to_even_and_uses_only_positive_lead_times(measure):
    lead_times_by_month = {
        1: [2, 3],
        2: [3, 4],
        3: [0, -2, None, 9],
        4: [0, None],
        5: [1, 1, 40],
    }
    orders = [
        order(10 * month + n, f"2024-0{month}-01", days)
        for month, lead_times in lead_times_by_month.items()
        for n, days in enumerate(lead_times)
    ]
    medians = measure("median_month_order_lead_time_days", f_order=orders)
    assert medians == [(2,), (4,), (9,), (None,), (1,)]


def test_top_category_counts_nulls_but_ranks_them_last_in_ties(measure):
    categories = ["toys", "Toys", None, "", *(f"kind {n}" for n in range(40))]
    products_by_month = {
        1: [0, 1],
        2: [2, 2, 0],
        3: [2, 0],
        4: [3, 0],
        5: [*range(4, 44), 30, 30, 9, 20],
    }
    top_categories = measure(
        "top_month_product_category",
        d_product=[product(n, kind=category) for n, category in enumerate(categories)],
        f_order=[
            order(100 * month + n, f"2024-0{month}-01", product_id=product_id)
            for month, product_ids in products_by_month.items()
            for n, product_id in enumerate(product_ids)
        ],
    )
    assert top_categories == [("Toys",), (None,), ("toys",), ("",), ("kind 26",)]


def test_status_counts_use_exact_match_and_exclude_nulls(measure):
    statuses = [
        "created",
        "in progress",
        "delivery",
        "delivery",
        "done",
        "Done",
        "",
        None,
    ]
    counts = measure(
        *(column for column in REPORT.columns if column.startswith("count_")),
        f_order=[order(n, status=status) for n, status in enumerate(statuses)],
    )
    assert counts == [(8, 1, 1, 2, 1, 6)]


def test_lifetime_measures_include_undated_orders_and_exclude_orphans(measure):
    measures = measure(
        "customer_ltv",
        "top_craftsman_id",
        "violations",
        d_craftsman=[craftsman(1), craftsman(2)],
        f_order=[
            order(1, craftsman_id=2, status="cancelled"),
            order(2, None),
            order(3, craftsman_id=2, product_id=9),
            *(order(n, craftsman_id=9) for n in (4, 5)),
        ],
    )
    assert measures == [(20, 1, ""), (20, 1, "report_period")]


def test_violations_list_null_and_overflowing_columns(measure):
    violations = measure(
        "violations",
        d_customer=[
            customer(1),
            customer(2),
            customer(3, customer_address=None, customer_name=""),
        ],
        d_product=[product(1, "99999999.99"), product(2, "5000000000000.00")],
        f_order=[
            order(1, days=32767),
            *(order(n, customer_id=2, product_id=2) for n in (2, 3)),
            order(4, days=32768, customer_id=3),
        ],
    )
    assert violations == [
        ("",),
        ("customer_ltv,avg_month_price_order",),
        ("customer_address,median_month_order_lead_time_days",),
    ]


@pytest.mark.parametrize("bitmap_words", [1, delta.BITMAP_WORDS])
def test_change_detection_requires_load_strictly_after_midnight(
    spark, warehouse, bitmap_words, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    midnight = datetime(2024, 7, 1)
    load_times = [None, midnight, midnight.replace(microsecond=1)]
    orders = [
        order(10 * n + m, product_id=m, load_dttm=load_times[n])
        for n in range(3)
        for m in range(3)
    ]
    data_dir = warehouse(
        d_product=[
            product(n, load_dttm=load_time) for n, load_time in enumerate(load_times)
        ],
        f_order=[*orders, order(99, product_id=2, customer_id=9)],
    )
    changed_df = delta.orders_changed_since(
        StarSchema.read(spark, data_dir), midnight.date(), bitmap_words
    )
    assert [n for (n,) in values(changed_df, "order_id")] == [2, 12, 20, 21, 22]


def test_refresh_recomputes_only_changed_customers_and_preserves_ids(
    spark, grown, root
):
    old_ids = read_report_values(spark, root, "id", "customer_id", "report_period")
    status = jobs.refresh_report(spark, grown, root, RUN_TIME)
    assert astuple(status) == (
        RUN_TIME.date(),
        LOAD_TIME.date(),
        4,
        2,
        2,
        1,
        1,
        4,
        LATER.date(),
    )
    assert read_lifetime_values(spark, root) == [
        (1, MARCH, 20),
        (1, APRIL, 20),
        (2, MARCH, 10),
        (3, MAY, 20),
    ]
    assert (
        read_report_values(spark, root, "id", "customer_id", "report_period")[:2]
        == old_ids
    )
    assert values(ReportStore(spark, root).quarantine.read()) == [
        (3, None, 1, "report_period")
    ]


def test_refresh_retry_is_idempotent_after_watermark_write_fails(
    spark, grown, root, monkeypatch
):
    def fail(*_):
        raise OSError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ReportStore, "record_watermark", fail)
        jobs.refresh_report(spark, grown, root, RUN_TIME)
    rows_after_failure = read_report_values(spark, root)
    assert ReportStore(spark, root).watermark() == LOAD_TIME.date()

    assert jobs.refresh_report(spark, grown, root, RUN_TIME).rows_inserted == 0
    assert read_report_values(spark, root) == rows_after_failure
    control_df = ReportStore(spark, root).control.read()
    assert values(control_df) == [(1, LOAD_TIME.date()), (2, LATER.date())]


@pytest.mark.parametrize(
    ("follow_orders", "last_load"), [(False, LOAD_TIME), (True, LATER)]
)
def test_orders_advance_watermark_only_when_enabled(
    spark, warehouse, root, follow_orders, last_load
):
    data_dir = warehouse(f_order=[order(1, load_dttm=LATER)])
    status = jobs.refresh_report(
        spark, data_dir, root, RUN_TIME, follow_orders=follow_orders
    )
    assert status.watermark_written == last_load.date()


def test_refresh_writes_only_changed_customer_rows_when_all_months_are_affected(
    spark, warehouse, root
):
    dimensions = {
        "d_craftsman": [craftsman(1, **FIXED_LOAD_METADATA)],
        "d_product": [product(1, **FIXED_LOAD_METADATA)],
        "d_customer": [
            customer(1),
            *(customer(n, **FIXED_LOAD_METADATA) for n in range(2, 9)),
        ],
    }
    old_orders = [
        order(
            100 * n + month, f"2023-{month:02}-05", customer_id=n, **FIXED_LOAD_METADATA
        )
        for n in range(1, 9)
        for month in range(1, 13)
    ]
    jobs.rebuild_report(
        spark, warehouse(**dimensions, f_order=old_orders), root, LOAD_TIME
    )
    ids = read_report_values(spark, root, "id", "customer_id", "report_period")
    files_before = set(ReportStore(spark, root).report.read().inputFiles())

    updated_dir = warehouse(
        **dimensions, f_order=[*old_orders, order(1, "2023-12-06", load_dttm=LATER)]
    )
    jobs.refresh_report(spark, updated_dir, root, RUN_TIME)
    files_after = set(ReportStore(spark, root).report.read().inputFiles())
    assert files_before < files_after
    written_df = spark.read.parquet(*files_after - files_before)
    assert values(written_df, "customer_id", "customer_ltv") == 12 * [(1, 130)]
    assert read_report_values(spark, root, "id", "customer_id", "report_period") == ids
    assert jobs.stale_report_rows(spark, updated_dir, root).isEmpty()


def test_failed_rebuild_preserves_existing_report(spark, grown, root, monkeypatch):
    def fail(*_, **__):
        raise OSError("the cluster went away")

    rows_before = read_report_values(spark, root)
    monkeypatch.setattr(Table, "draft", fail)
    with pytest.raises(OSError):
        jobs.rebuild_report(spark, grown, root, RUN_TIME)
    assert (
        read_report_values(spark, root) == rows_before
        and ReportStore(spark, root).watermark() == INITIAL_WATERMARK
    )


def test_delta_stats_for_initial_incremental_and_empty_loads(spark, grown):
    star = StarSchema.read(spark, grown)
    run_date = RUN_TIME.date()
    assert delta.compute_delta_stats(star, INITIAL_WATERMARK, RUN_TIME) == (
        5,
        LATER.date(),
    )
    assert delta.compute_delta_stats(star, date(2024, 6, 2), RUN_TIME) == (
        3,
        LATER.date(),
    )
    assert delta.compute_delta_stats(star, date(2024, 7, 2), RUN_TIME) == (0, run_date)


def test_run_log_and_control_totals_track_each_refresh(spark, warehouse, root):
    initial_dir = warehouse(f_order=[order(1)])
    updated_dir = warehouse(
        d_customer=[customer(1), customer(2, load_dttm=LATER)],
        f_order=[order(1), order(2, customer_id=2), order(3, None, customer_id=2)],
    )
    stores = {"0": ReportStore(spark, root)}
    for day, data_dir in enumerate([initial_dir, updated_dir, updated_dir], 1):
        jobs.refresh_report(spark, data_dir, root, RUN_TIME.replace(day=day))
        stores[str(day)] = ReportStore(spark, root)
    june, july = LOAD_TIME.date(), LATER.date()
    assert values(stores["3"].run_log.read()) == [
        (date(2024, 8, 1), INITIAL_WATERMARK, 1, 1, 1, 0, 0, 1, june),
        (date(2024, 8, 2), june, 3, 2, 1, 1, 1, 2, july),
        (date(2024, 8, 3), july, 2, 1, 0, 1, 1, 2, july),
    ]
    assert values(checks.control_totals(stores, "run")) == [
        ("0", 0, 0, 0, 0, INITIAL_WATERMARK),
        ("1", 1, 1, 1, 1, june),
        ("2", 2, 2, 2, 2, july),
        ("3", 2, 2, 2, 3, july),
    ]


def test_reconciliation_counts_stale_row_and_quarantined_update_once(
    spark, warehouse, root
):
    orders = [order(1), order(2)]
    jobs.rebuild_report(spark, warehouse(f_order=orders), root, LOAD_TIME)
    customer_without_address = customer(1, customer_address=None, load_dttm=LATER)
    updated_dir = warehouse(f_order=orders, d_customer=[customer_without_address])
    jobs.refresh_report(spark, updated_dir, root, RUN_TIME)
    count_columns = "orders", "reported", "quarantined", "stale", "unaccounted"
    assert values(jobs.reconcile_report(spark, updated_dir, root), *count_columns) == [
        (2, 0, 2, 2, 0)
    ]


def test_backfill_preserves_other_months_and_watermark(spark, grown, root):
    store_before = ReportStore(spark, root)
    jobs.backfill_report(spark, grown, root, APRIL, APRIL)
    first_run_rows = read_report_values(spark, root)
    assert read_lifetime_values(spark, root) == [
        (1, MARCH, 10),
        (1, APRIL, 20),
        (2, MARCH, 10),
    ]
    jobs.backfill_report(spark, grown, root, APRIL, APRIL)
    store_after = ReportStore(spark, root)
    assert read_report_values(spark, root) == first_run_rows
    assert store_after.report.folders(["2024-03-01"]) == store_before.report.folders()
    assert store_after.control.folders() == store_before.control.folders()


def test_append_new_customers_is_idempotent(spark, grown, root):
    assert [jobs.append_new_customers(spark, grown, root) for _ in range(2)] == [1, 0]
    assert read_lifetime_values(spark, root) == [
        (1, MARCH, 10),
        (2, MARCH, 10),
        (3, MAY, 20),
    ]


def test_checks_detect_stale_and_missing_report_rows(spark, grown, root):
    assert values(jobs.pending_customers(spark, grown, root)) == [
        (1, "existing", 1, 2, 2, 2),
        (3, "new", 0, 2, 2, 1),
    ]
    assert values(jobs.stale_report_rows(spark, grown, root)) == [
        (1, MARCH, "different", "customer_ltv", 10, 20),
        (1, APRIL, "missing", None, None, 20),
        (3, MAY, "missing", None, None, 20),
    ]
    unaccounted_by_month = values(
        jobs.reconcile_report(spark, grown, root), "report_period", "unaccounted"
    )
    assert unaccounted_by_month == [(MARCH, 0), (APRIL, 1), (MAY, 1), (None, 1)]


def test_refresh_after_reset_loads_full_history(spark, grown, root):
    for _ in range(2):
        jobs.reset_report(spark, root)
    store = ReportStore(spark, root)
    assert store.report.read().schema == REPORT.schema.toNullable()
    assert (store.report.read().count(), store.watermark()) == (0, INITIAL_WATERMARK)
    assert jobs.refresh_report(spark, grown, root, RUN_TIME).rows_inserted == 4


def test_nightly_run_matches_full_rebuild(spark, small_dir, root):
    maintenance.adopt_warehouse(spark, small_dir, root)
    jobs.rebuild_report(spark, root, root, datetime(2024, 12, 15, 4))
    maintenance.publish_catalog(spark, root, root, "nightly")
    loads, status = nightly.run_nightly(
        spark, small_dir, root, root, datetime(2025, 1, 1, 3)
    )
    row_counts = {load.table_name: load.rows_after for load in loads}
    row_counts["customer_report_datamart"] = status.report_rows
    assert {
        name: spark.newSession().table(f"nightly.{name}").count() for name in row_counts
    } == row_counts
    assert status.rows_inserted and 0 < status.rows_updated < status.report_rows

    # An existing row is retained when its update is quarantined; no other rows may differ.
    quarantined_df = ReportStore(spark, root).quarantine.read()
    stale_df = jobs.stale_report_rows(spark, root, root)
    assert stale_df.join(
        quarantined_df, ["customer_id", "report_period"], "anti"
    ).isEmpty()
