"""Tests for ingesting source data into landing tables."""

import json
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException

from guildhall.schemas import EXT_ORDERS, SRC1_ORDERS
from guildhall.sources.delimited import CSV_FORMAT, land_order_files
from guildhall.sources.landing import malformed_records_spec
from guildhall.sources.parquet import read_table
from guildhall.sources.partner_feed import stage_partner_feed
from guildhall.storage.table import Table
from tests.comparison import values
from tests.samples import write_tables

HEADER = ",".join(SRC1_ORDERS.columns)


def deliver(directory, filename, *lines, end="\n"):
    directory.mkdir(exist_ok=True)
    (directory / filename).write_bytes("".join(line + end for line in lines).encode())
    return str(directory)


def record(**fields):
    return ",".join(str(fields.get(column, "")) for column in SRC1_ORDERS.columns)


def read_quarantined_text(spark, root, spec):
    quarantined_df = Table(spark, root, malformed_records_spec(spec)).read()
    return [text for (text,) in values(quarantined_df, "raw_text")]


def test_csv_round_trip_preserves_edge_case_values(spark, awkward_dir, tmp_path, root):
    orders_df = read_table(spark, awkward_dir, SRC1_ORDERS)
    orders_df.repartition(3).write.options(**CSV_FORMAT).csv(str(tmp_path / "files"))
    assert values(land_order_files(spark, str(tmp_path / "files"), root)) == values(
        orders_df
    )


def test_csv_round_trip_preserves_special_characters_and_nulls(spark, tmp_path, root):
    characters = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "\0",
        "#",
        "\u2028",
        "\ufeff",
        "a",
    ]
    texts = [
        "".join(chars)
        for size in range(4)
        for chars in product(characters, repeat=size)
    ]
    rows = [
        {"order_id": n, "order_status": text, "customer_email": text}
        for n, text in enumerate([*texts, None, "null", "NULL", "\\N"])
    ]
    sources_dir = write_tables(tmp_path / "sources", src1_orders_wide=[*rows, {}])
    orders_df = read_table(spark, sources_dir, SRC1_ORDERS)
    orders_df.write.options(**CSV_FORMAT).csv(str(tmp_path / "files"))
    assert values(land_order_files(spark, str(tmp_path / "files"), root)) == values(
        orders_df
    )


def test_quarantines_malformed_records_and_ingests_each_file_once(
    spark, tmp_path, root
):
    # These synthetic records are intentionally malformed.
    malformed_records = [
        record(order_id=2, product_price="n/a"),
        record(order_id=3, order_created_date="2024-02-30"),
        "4,2024-01-01",
    ]
    input_dir = deliver(
        tmp_path / "files", "a.csv", HEADER, record(order_id=1), *malformed_records
    )
    assert values(land_order_files(spark, input_dir, root), "order_id") == [(1,)]
    assert values(land_order_files(spark, input_dir, root), "order_id") == [(1,)]

    deliver(tmp_path / "files", "b.csv", HEADER, record(order_id=1, order_status='""'))
    landed_df = land_order_files(spark, input_dir, root)
    assert values(landed_df, "order_id", "order_status") == [(1, ""), (1, None)]
    assert read_quarantined_text(spark, root, SRC1_ORDERS) == malformed_records


def test_ingests_lf_and_crlf_files_together(spark, tmp_path, root):
    emails = ["plain", '"quoted, twice"', '""', ""]
    records = [
        record(order_id=n, customer_email=email) for n, email in enumerate(emails)
    ]
    deliver(tmp_path / "files", "unix.csv", HEADER, *records)
    input_dir = deliver(
        tmp_path / "files", "windows [1] 100%.csv", HEADER, *records, end="\r\n"
    )
    rows = values(
        land_order_files(spark, input_dir, root), "order_id", "customer_email"
    )
    assert (
        rows[::2] == rows[1::2] == list(enumerate(["plain", "quoted, twice", "", None]))
    )


def test_rejects_file_with_mismatched_header(spark, tmp_path, root):
    header = HEADER.replace("customer_email", "customer_phone")
    input_dir = deliver(tmp_path / "files", "a.csv", header, record(order_id=1))
    with pytest.raises(StreamingQueryException):
        land_order_files(spark, input_dir, root)
    assert not Table(spark, root, SRC1_ORDERS).exists


def test_malformed_partner_records_are_not_partially_ingested(spark, tmp_path, root):
    valid_record = """{"order_id": 1, "customer_id": 7, "order_created_date": "2024-03-01",
        "product": {"product_name": "", "product_price": 9999999999999.99}}""".replace(
        "\n", ""
    )
    # These synthetic records are intentionally malformed.
    malformed_records = [
        '{"order_id": 2, "customer_id": 7, "product": {"product_na',
        '{"order_id": 3, "customer_id": 7, "order_created_date": "soon"}',
    ]
    orders_dir = deliver(
        tmp_path / "orders",
        "a.json",
        valid_record,
        valid_record,
        '{"order_id": 4}',
        *malformed_records
    )
    customers_dir = deliver(tmp_path / "customers", "a.json", '{"customer_id": 7}')
    staged_df = stage_partner_feed(spark, orders_dir, customers_dir, root)
    columns = [
        "order_id",
        "order_created_date",
        "product_name",
        "product_price",
        "craftsman_name",
    ]
    price = Decimal("9999999999999.99")
    assert values(staged_df, *columns) == [(1, date(2024, 3, 1), "", price, None)]
    assert read_quarantined_text(spark, root, EXT_ORDERS) == malformed_records
