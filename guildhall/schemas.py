"""Schemas for the source extracts, the warehouse and the customer report."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(15, 2)
AMOUNT = DecimalType(25, 2)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and partitioning.

    ``id_column`` is a unique surrogate key generated by the table. Rows are partitioned by the
    month of the date in ``month_column``, or hashed on ``bucket_column`` into ``buckets`` buckets.
    """

    name: str
    schema: StructType
    id_column: str | None = None
    month_column: str | None = None
    bucket_column: str | None = None
    buckets: int = 32

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 1 dimension: ``key`` is the natural key and ``attributes`` are overwritten."""

    name: str
    table: TableSpec
    key: list[str]
    attributes: list[str]

    @property
    def id(self) -> str:
        return self.table.id_column


def optional(**types: DataType) -> list[StructField]:
    """Build nullable fields."""
    return [StructField(name, data_type, True) for name, data_type in types.items()]


def required(**types: DataType) -> list[StructField]:
    """Build non-nullable fields; stored tables enforce the constraint."""
    return [StructField(name, data_type, False) for name, data_type in types.items()]


_ORDER_ID = optional(order_id=LONG)
_CRAFTSMAN_ID = optional(craftsman_id=LONG)
_PRODUCT_ID = optional(product_id=LONG)
_CUSTOMER_ID = optional(customer_id=LONG)
_LOAD_TIME = optional(load_dttm=TIMESTAMP)

_ORDER_DETAILS = optional(
    order_created_date=DATE, order_completion_date=DATE, order_status=TEXT
)
_CRAFTSMAN_DETAILS = optional(
    craftsman_name=TEXT,
    craftsman_address=TEXT,
    craftsman_birthday=DATE,
    craftsman_email=TEXT,
)
_PRODUCT_DETAILS = optional(
    product_name=TEXT, product_description=TEXT, product_type=TEXT, product_price=PRICE
)
_CUSTOMER_DETAILS = optional(
    customer_name=TEXT,
    customer_address=TEXT,
    customer_birthday=DATE,
    customer_email=TEXT,
)

_ORDER = _ORDER_ID + _ORDER_DETAILS
_CRAFTSMAN = _CRAFTSMAN_ID + _CRAFTSMAN_DETAILS
_PRODUCT = _PRODUCT_ID + _PRODUCT_DETAILS
_CUSTOMER = _CUSTOMER_ID + _CUSTOMER_DETAILS

# Source extracts. Their ids are local to each source system.
SRC1_ORDERS = TableSpec(
    "src1_orders_wide", StructType(_ORDER + _CRAFTSMAN + _PRODUCT + _CUSTOMER)
)
SRC2_CATALOGUE = TableSpec("src2_craftsman_products", StructType(_CRAFTSMAN + _PRODUCT))
SRC2_ORDERS = TableSpec(
    "src2_orders_customers",
    StructType(_ORDER + _CRAFTSMAN_ID + _PRODUCT_ID + _CUSTOMER),
)
SRC3_ORDERS = TableSpec(
    "src3_orders", StructType(_ORDER + _CRAFTSMAN_ID + _PRODUCT + _CUSTOMER_ID)
)
SRC3_CRAFTSMEN = TableSpec("src3_craftsmen", StructType(_CRAFTSMAN))
SRC3_CUSTOMERS = TableSpec("src3_customers", StructType(_CUSTOMER))
EXT_ORDERS = TableSpec(
    "ext_product_orders", StructType(_ORDER + _CRAFTSMAN + _PRODUCT + _CUSTOMER_ID)
)
EXT_CUSTOMERS = TableSpec("ext_customers", StructType(_CUSTOMER))

# The common staging schema for all four source systems.
STAGING = TableSpec("staged_orders", SRC1_ORDERS.schema)

CRAFTSMAN = Dimension(
    "craftsman",
    TableSpec(
        "d_craftsman",
        StructType(required(craftsman_id=LONG) + _CRAFTSMAN_DETAILS + _LOAD_TIME),
        id_column="craftsman_id",
    ),
    key=["craftsman_name", "craftsman_email"],
    attributes=["craftsman_address", "craftsman_birthday"],
)
PRODUCT = Dimension(
    "product",
    TableSpec(
        "d_product",
        StructType(required(product_id=LONG) + _PRODUCT_DETAILS + _LOAD_TIME),
        id_column="product_id",
    ),
    key=["product_name", "product_description", "product_price"],
    attributes=["product_type"],
)
CUSTOMER = Dimension(
    "customer",
    TableSpec(
        "d_customer",
        StructType(required(customer_id=LONG) + _CUSTOMER_DETAILS + _LOAD_TIME),
        id_column="customer_id",
    ),
    key=["customer_name", "customer_email"],
    attributes=["customer_address", "customer_birthday"],
)
DIMENSIONS = (CRAFTSMAN, PRODUCT, CUSTOMER)

FACT = TableSpec(
    "f_order",
    StructType(
        required(order_id=LONG, product_id=LONG, craftsman_id=LONG, customer_id=LONG)
        + _ORDER_DETAILS
        + _LOAD_TIME
    ),
    id_column="order_id",
    month_column="order_created_date",
)
WAREHOUSE_TABLES = (CRAFTSMAN.table, PRODUCT.table, CUSTOMER.table, FACT)

# Keys that identify an order in the warehouse and across source systems, respectively.
FACT_KEY = ["order_created_date", "product_id", "craftsman_id", "customer_id"]
ORDER_NATURAL_KEY = ["order_created_date", *CRAFTSMAN.key, *PRODUCT.key, *CUSTOMER.key]

REPORT = TableSpec(
    "customer_report",
    StructType(
        required(
            id=LONG,
            customer_id=LONG,
            customer_name=TEXT,
            customer_address=TEXT,
            customer_birthday=DATE,
            customer_email=TEXT,
            customer_ltv=PRICE,
            platform_income_month=PRICE,
            count_month_orders=LONG,
            avg_month_price_order=DecimalType(10, 2),
        )
        + optional(
            median_month_order_lead_time_days=ShortType(),
            top_month_product_category=TEXT,
            top_craftsman_id=LONG,
        )
        + required(
            count_month_order_created=LONG,
            count_month_order_in_progress=LONG,
            count_month_order_delivery=LONG,
            count_month_order_done=LONG,
            count_month_order_not_done=LONG,
            report_period=DATE,
        )
    ),
    id_column="id",
    month_column="report_period",
)
REPORT_KEY = ["report_period", "customer_id"]

# One row per completed refresh; ``load_dttm`` is the watermark it recorded.
REPORT_CONTROL = TableSpec(
    "customer_report_watermarks",
    StructType(required(id=LONG, load_dttm=DATE)),
    id_column="id",
)
