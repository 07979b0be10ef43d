"""Tests for warehouse load merge rules and post-failure state, using handwritten cases."""

from dataclasses import astuple
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from guildhall.plans import load, maintenance, nightly
from guildhall.report.store import ReportStore
from guildhall.schemas import FACT, WAREHOUSE_TABLES
from guildhall.sources.staging import consolidate_sources
from guildhall.storage.constraints import ConstraintError
from guildhall.warehouse import facts
from guildhall.warehouse.keys import MergeConflictError
from guildhall.warehouse.rejects import REJECTS
from guildhall.warehouse.star import StarSchema
from guildhall.warehouse.store import Warehouse
from guildhall.warehouse.twins import DUPLICATE_ID_MAP
from tests.comparison import values
from tests.samples import (
    LOAD_TIME,
    craftsman,
    customer,
    default_dimensions,
    order,
    product,
    wide_order,
    write_tables,
)

NIGHT = datetime(2025, 1, 1, 3)
NEXT_NIGHT = datetime(2025, 1, 2, 3)


@pytest.fixture
def given(spark, tmp_path, root):
    """Provide a helper that writes tables, seeds the ``root`` warehouse and returns the data path."""

    def prepare(**tables):
        data_dir = write_tables(tmp_path / "data", **default_dimensions() | tables)
        maintenance.adopt_warehouse(spark, data_dir, root)
        return data_dir

    return prepare


def read_warehouse_contents(spark, root):
    star = StarSchema.read(spark, root)
    return [values(star.table(spec).drop("load_dttm")) for spec in WAREHOUSE_TABLES]


def fail(*_):
    raise OSError("the cluster went away")


def test_staging_joins_each_source_and_deduplicates_rows(spark, given):
    data_dir = given(
        src1_orders_wide=[
            wide_order(1),
            wide_order(1),
            wide_order(1, status="delivery"),
        ],
        src2_orders_customers=[wide_order(2), wide_order(20, product_id=9)],
        src2_craftsman_products=[wide_order(0), wide_order(0)],
        src3_orders=[wide_order(3), wide_order(30, customer_id=None)],
        src3_craftsmen=[craftsman(1)],
        src3_customers=[customer(1), customer(1, customer_address="2 New Street")],
        ext_product_orders=[wide_order(1), wide_order(4)],
        ext_customers=[customer(1)],
    )
    staged_df = consolidate_sources(spark, data_dir)
    assert [n for (n,) in values(staged_df, "order_id")] == [1, 1, 2, 3, 3, 4]


def test_dimension_upsert_matches_on_natural_key_and_keeps_latest_version(
    spark, given, root
):
    data_dir = given(
        d_customer=[customer(1), customer(1, customer_id=4), customer(2)],
        f_order=[order(1, customer_id=50)],
        src1_orders_wide=[
            wide_order(
                1, "2024-07-01", customer_id=77, customer_address="Z older order"
            ),
            wide_order(
                2, "2024-07-02", customer_id=78, customer_address="A newer order"
            ),
            wide_order(3, "2024-07-02", customer_address=None),
            wide_order(4, customer_name="Customer 1", product_price=Decimal("11.00")),
        ],
    )
    load.load_warehouse(spark, data_dir, root, NIGHT)
    star = StarSchema.read(spark, root)
    assert values(star.customers, "customer_id", "customer_address", "load_dttm") == [
        (1, "A newer order", NIGHT),
        (2, "2 Old Street", LOAD_TIME),
        (4, "A newer order", NIGHT),
        (51, "1 Old Street", NIGHT),
    ]
    assert values(star.products, "product_id", "product_price") == [(1, 10), (2, 11)]


def test_load_keeps_most_advanced_order_state_and_reports_row_counts(
    spark, given, root
):
    data_dir = given(
        f_order=[
            order(10, days=None, status="created"),
            order(11, days=5, status="delivery"),
            order(12, "2024-04-01"),
        ],
        src1_orders_wide=[
            wide_order(1, days=None, status="done"),
            wide_order(1, days=5, status="lost"),
            wide_order(1, days=5, status="delivery"),
            wide_order(2, "2022-01-05"),
            wide_order(3, None),
            *[wide_order(4, customer_email=None)] * 2,
        ],
    )
    summary = load.load_warehouse(spark, data_dir, root, NIGHT)
    assert [astuple(table) for table in summary[2:]] == [
        ("d_customer", 1, 0, 0, 1, 0, 1, 1),
        ("f_order", 3, 1, 1, 1, 1, 2, 4),
    ]
    warehouse = Warehouse(spark, root)
    *existing_rows, inserted_row = values(
        warehouse.star().orders, "order_id", *facts.ORDER_STATE, "load_dttm"
    )
    assert existing_rows == [
        (10, date(2024, 3, 15), "delivery", NIGHT),
        (11, date(2024, 3, 15), "delivery", NIGHT),
        (12, date(2024, 4, 4), "done", LOAD_TIME),
    ]
    assert inserted_row[1:] == (date(2022, 1, 8), "done", NIGHT)
    assert values(warehouse.table(REJECTS).read(), "order_id", "reasons") == [
        (3, "order_created_date"),
        (4, "customer_email"),
    ]


def test_failed_load_is_restartable_and_reruns_are_idempotent(
    spark, given, root, monkeypatch
):
    new_customer_order = wide_order(2) | customer(2)
    data_dir = given(
        f_order=[order(1)], src1_orders_wide=[new_customer_order, wide_order(3, None)]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(load, "merge_orders", fail)
        load.load_warehouse(spark, data_dir, root, NIGHT)
    after_failure = read_warehouse_contents(spark, root)
    assert list(map(len, after_failure)) == [1, 1, 2, 1]

    load.load_warehouse(spark, data_dir, root, NIGHT)
    after_restart = read_warehouse_contents(spark, root)
    assert after_restart[:3] == after_failure[:3] and len(after_restart[3]) == 2
    load.load_warehouse(spark, data_dir, root, NEXT_NIGHT)
    assert read_warehouse_contents(spark, root) == after_restart
    assert Warehouse(spark, root).table(REJECTS).read().count() == 1


def test_incremental_load_rewrites_only_changed_data(spark, tmp_path, root):
    *earlier_orders, april_order = (
        wide_order(n, f"2024-0{n}-01", status="delivery") for n in (2, 3, 4)
    )
    first_batch_dir = write_tables(
        tmp_path / "first", src1_orders_wide=[*earlier_orders, april_order]
    )
    load.load_warehouse(spark, first_batch_dir, root, NIGHT)
    before = Warehouse(spark, root).table(FACT)

    updated_order = april_order | {
        "order_status": "done",
        "customer_address": "2 New Street",
    }
    late_order = updated_order | {"order_created_date": date(2024, 2, 2)}
    second_batch_dir = write_tables(
        tmp_path / "second", src1_orders_wide=[updated_order, late_order]
    )
    load.load_warehouse(spark, second_batch_dir, root, NEXT_NIGHT, restamp=False)
    after = Warehouse(spark, root).table(FACT)
    star = StarSchema.read(spark, root)
    assert after.folders(["2024-03-01"]) == before.folders(["2024-03-01"])
    assert set(after.folders(["2024-02-01"])) > set(before.folders(["2024-02-01"]))
    assert set(after.folders()).isdisjoint(before.folders(["2024-04-01"]))
    assert star.orders.count() == 4
    assert values(star.customers, "load_dttm") == [(NEXT_NIGHT,)]
    assert values(star.craftsmen, "load_dttm") == [(NIGHT,)]


def test_strict_load_raises_on_merge_conflicts_before_writing(spark, tmp_path, root):
    conflicting_orders = [
        wide_order(1),
        wide_order(2, customer_address=None, product_type="games"),
    ]
    data_dir = write_tables(tmp_path / "data", src1_orders_wide=conflicting_orders)
    with pytest.raises(MergeConflictError, match="2 natural keys"):
        load.load_warehouse(spark, data_dir, root, NIGHT, strict=True)
    assert not Warehouse(spark, root).table(FACT).exists


def test_missing_source_column_aborts_nightly_run(spark, given, root):
    data_dir = given(f_order=[order(1)])
    path = f"{data_dir}/ext_customers.parquet"
    pq.write_table(pq.read_table(path).drop_columns("customer_email"), path)
    with pytest.raises(ConstraintError, match="ext_customers lacks .* customer_email"):
        nightly.run_nightly(spark, data_dir, root, root, NIGHT)
    assert not ReportStore(spark, root).control.exists


def test_dimension_deduplication_merges_duplicates_and_is_idempotent(
    spark, given, root
):
    given(
        d_customer=[customer(1), customer(1, customer_id=2)],
        f_order=[
            order(1),
            order(2, customer_id=2),
            order(3, None),
            order(4, None, customer_id=2),
        ],
    )
    maintenance.repair_twins(spark, root)
    deduplicated = read_warehouse_contents(spark, root)
    assert [(row[0], row[3]) for row in deduplicated[3]] == [(2, 1), (3, 1), (4, 1)]
    maintenance.repair_twins(spark, root)
    assert read_warehouse_contents(spark, root) == deduplicated
    assert values(Warehouse(spark, root).table(DUPLICATE_ID_MAP).read()) == [
        ("customer", 2, 1)
    ]


@pytest.mark.parametrize(("days", "status"), [(3, "done"), (None, "cancelled")])
def test_retried_pending_orders_do_not_overwrite_newer_state(
    spark, given, root, tmp_path, days, status
):
    stale_order, pending_order = (
        wide_order(n, f"2024-03-0{n}", None, "created") | product(2) for n in (1, 2)
    )
    first_batch_dir = given(
        src1_orders_wide=[stale_order, pending_order, wide_order(3) | product(3)]
    )
    warehouse = Warehouse(spark, root)
    facts.hold_back_unresolved(
        warehouse,
        load.stage_extracts(spark, first_batch_dir),
        warehouse.star(),
        LOAD_TIME,
    )
    closed_order = wide_order(1, "2024-03-01", days, status) | product(2)
    second_batch_dir = write_tables(tmp_path / "later", src1_orders_wide=[closed_order])
    load.load_warehouse(spark, second_batch_dir, root, NIGHT)

    assert maintenance.release_orders(spark, root, NEXT_NIGHT) == 1
    warehouse = Warehouse(spark, root)
    assert values(
        warehouse.star().orders, "order_created_date", "order_status", "load_dttm"
    ) == [
        (date(2024, 3, 1), status, NIGHT),
        (date(2024, 3, 2), "created", NEXT_NIGHT),
    ]
    pending_df = warehouse.table(facts.PENDING_ORDERS).read()
    assert values(pending_df, "order_id", "reasons") == [(3, "unknown_product")]


def test_retried_pending_order_overwrites_older_state(spark, given, root):
    data_dir = given(
        f_order=[order(1)], src1_orders_wide=[wide_order(1, status="cancelled")]
    )
    empty_star = Warehouse(spark, f"{root}/elsewhere").star()
    staged_df = load.stage_extracts(spark, data_dir)
    facts.hold_back_unresolved(Warehouse(spark, root), staged_df, empty_star, NIGHT)
    assert maintenance.release_orders(spark, root, NEXT_NIGHT) == 0
    orders_df = StarSchema.read(spark, root).orders
    assert values(orders_df, "order_id", "order_status", "load_dttm") == [
        (1, "cancelled", NEXT_NIGHT)
    ]
