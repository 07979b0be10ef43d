"""Builders for small test tables. All people, addresses and products are fictitious."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from guildhall.schemas import DIMENSIONS, WAREHOUSE_TABLES, TableSpec
from guildhall.sources.parquet import plain_parquet_path
from guildhall.sources.staging import EXTRACT_TABLES

ALL_TABLES = (*EXTRACT_TABLES, *WAREHOUSE_TABLES)
LOAD_TIME = datetime(2024, 6, 1, 3)


def write_rows(path: Path | str, spec: TableSpec, rows: list[dict]) -> None:
    """Write rows to one Parquet file, filling missing columns with null and ignoring extra ones."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(spec.schema.toNullable())), path
    )


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write all extract and warehouse tables and return the directory path.

    Tables not passed in ``rows`` are written empty.
    """
    for spec in ALL_TABLES:
        write_rows(
            plain_parquet_path(str(data_dir), spec), spec, rows.pop(spec.name, [])
        )
    assert not rows, f"unknown tables {list(rows)}"
    return str(data_dir)


def _person(role: str, number: int) -> dict:
    return {
        f"{role}_id": number,
        f"{role}_name": f"{role} {number}",
        f"{role}_address": f"{number} Old Street",
        f"{role}_birthday": date(1990, 1, 1),
        f"{role}_email": f"{role}{number}@example.test",
        "load_dttm": LOAD_TIME,
    }


def craftsman(number: int, **changes) -> dict:
    return _person("craftsman", number) | changes


def customer(number: int, **changes) -> dict:
    return _person("customer", number) | changes


def product(
    number: int, price: str | None = "10.00", kind: str | None = "toys", **changes
) -> dict:
    return {
        "product_id": number,
        "product_name": f"product {number}",
        "product_description": "handmade",
        "product_type": kind,
        "product_price": price and Decimal(price),
        "load_dttm": LOAD_TIME,
    } | changes


def order(
    number: int,
    created: str | None = "2024-03-10",
    days: int | None = 3,
    status: str | None = "done",
    **changes,
) -> dict:
    """Build an order fact row with a lead time of ``days``. All foreign keys default to 1."""
    created_date = created and date.fromisoformat(created)
    return {
        "order_id": number,
        "product_id": 1,
        "craftsman_id": 1,
        "customer_id": 1,
        "order_created_date": created_date,
        "order_completion_date": (
            created_date + timedelta(days)
            if created_date and days is not None
            else None
        ),
        "order_status": status,
        "load_dttm": LOAD_TIME,
    } | changes


def wide_order(*args, **changes) -> dict:
    """Build a denormalized source ``order`` row with craftsman, product and customer columns."""
    return craftsman(1) | product(1) | customer(1) | order(*args, **changes)


def default_dimensions() -> dict[str, list[dict]]:
    """Return dimension tables containing only the rows that a default ``order`` references."""
    return {
        "d_craftsman": [craftsman(1)],
        "d_product": [product(1)],
        "d_customer": [customer(1)],
    }


_NAMES = [
    "Ann",
    "ann",
    "Ann ",
    "Anna",
    "Zoë",
    "Zoë",
    "Яна",
    "🧶",
    "￮",
    "",
    'a,"b"\\\n\tc',
]
_EDGE_CASE_VALUES = {
    "name": _NAMES,
    "email": ["", " A@x.test ", *(f"{letter}@x.test" for letter in "aAbcdefghÉé")],
    "address": ["1 Elm Row", "1 elm row", "", "Ω Quay\r\n2", "🏠"],
    "birthday": [
        date(2000, 2, 29),
        date(1984, 3, 1),
        date(1994, 11, 30),
        date(2024, 11, 5),
    ],
    "description": ["", "knitted", "knitted ", "long " * 2_500],
    "type": ["toys", "toys", "Toys", "", "wall art", "0", "1", "￮", "🧸"],
    "price": [
        *map(
            Decimal,
            ["0", "0.05", "-0.05", "0.14", "19.99", "19.99", "-7.25", "250", "1000.01"],
        ),
        *map(Decimal, ["99999999.99", "9999999999999.99"]),
    ],
    "status": [
        "created",
        "in progress",
        "delivery",
        "done",
        "done",
        "Done",
        "done ",
        "",
        "lost",
    ],
    "dttm": [
        datetime(2024, 9, 1, 3),
        datetime(2024, 9, 2, 3),
        datetime(2024, 10, 20, 3),
        datetime(2024, 12, 1),
        datetime(2024, 12, 1, microsecond=1),
        datetime(2024, 12, 15, 3),
    ],
}
_CREATION_DAYS = [
    *(date(2021, 12, 31), date(2023, 2, 28), date(2023, 3, 1), date(2024, 2, 29)),
    *(date(2024, 10, 1), date(2024, 10, 31), date(2024, 12, 1), date(2024, 12, 20)),
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all twelve tables from a few edge-case values so ties and key collisions are common.

    The data includes nulls throughout, duplicate rows, identical records under different ids,
    orphaned foreign keys, amounts and lead times that overflow the report, ids beyond 32 bits, and
    a skewed customer key that accounts for a third of all orders.
    """
    rng = Random(seed)
    ids = [-3, 0, *range(1, 22), 2**40]

    def sample_value(column: str):
        return rng.choice(_EDGE_CASE_VALUES[column.rpartition("_")[2]])

    def inject_nulls(row: dict) -> dict:
        return {
            name: None if rng.random() < 0.05 else value for name, value in row.items()
        }

    def make_order_state() -> dict:
        created_date = rng.choice(_CREATION_DAYS)
        completion_dates = [
            None,
            None,
            date.max,
            *(created_date + timedelta(days) for days in range(-1, 7)),
        ]
        return {
            "order_created_date": created_date,
            "order_completion_date": rng.choice(completion_dates),
            "order_status": sample_value("status"),
            "load_dttm": sample_value("dttm"),
        }

    tables = {}
    for dim in DIMENSIONS:
        members = [
            inject_nulls({c: sample_value(c) for c in dim.table.columns[1:]})
            for _ in ids[2:]
        ]
        tables[dim.table.name] = [
            row | {dim.id: n} for n, row in zip(ids, members + members)
        ]
    tables["f_order"] = [
        inject_nulls(make_order_state())
        | {dim.id: rng.choice([*ids, 2**40 + 1]) for dim in DIMENSIONS}
        | ({"customer_id": 1} if n % 3 == 0 else {})
        | {"order_id": 7 * n}
        for n in range(300)
    ]
    tables["f_order"] += [
        row | {"order_id": -row["order_id"]} for row in tables["f_order"][1:21]
    ]

    def make_source_row() -> dict:
        fact_row = rng.choice(tables["f_order"][:60])
        row = (
            fact_row
            | make_order_state()
            | {"order_created_date": fact_row["order_created_date"]}
        )
        for dim in DIMENSIONS:
            matches = [
                member
                for member in tables[dim.table.name]
                if member[dim.id] == fact_row[dim.id]
            ]
            row |= (
                matches[0]
                if matches
                else {c: sample_value(c) for c in dim.table.columns[1:]}
            )
            changed_column = rng.choice(dim.table.columns[1:])
            row[changed_column] = (
                sample_value(changed_column)
                if rng.random() < 0.4
                else row[changed_column]
            )
        return inject_nulls(row)

    source_rows = [make_source_row() for _ in range(120)]
    for spec in EXTRACT_TABLES:
        tables[spec.name] = rng.choices(
            source_rows, k=80 if "order_id" in spec.columns else 30
        )
    return tables
