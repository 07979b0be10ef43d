"""Storage for the report, its control table, quarantine table and run log."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from guildhall.schemas import (
    DATE,
    LONG,
    REPORT,
    REPORT_CONTROL,
    TEXT,
    TableSpec,
    optional,
    required,
)
from guildhall.storage.literals import create_dataframe
from guildhall.storage.table import Table

# Used when the control table is empty. It predates every load, so all history counts as changed.
INITIAL_WATERMARK = date(1900, 1, 1)

QUARANTINE = TableSpec(
    "customer_report_quarantine",
    StructType(
        required(customer_id=LONG)
        + optional(report_period=DATE)
        + required(count_month_orders=LONG, violations=TEXT)
    ),
)
RUN_LOG = TableSpec(
    "customer_report_runs",
    StructType(
        required(
            run_date=DATE,
            watermark_used=DATE,
            changed_orders=LONG,
            changed_customers=LONG,
            rows_inserted=LONG,
            rows_updated=LONG,
            rows_quarantined=LONG,
            report_rows=LONG,
            watermark_written=DATE,
        )
    ),
)


class ReportStore:
    """The report tables stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.report = Table(spark, root, REPORT)
        self.control = Table(spark, root, REPORT_CONTROL)
        self.quarantine = Table(spark, root, QUARANTINE)
        self.run_log = Table(spark, root, RUN_LOG)

    def reset(self) -> None:
        """Drop the report, control and quarantine tables and recreate them empty.

        The control table is reset first so a failure never leaves a watermark for deleted rows.
        """
        for table in (self.control, self.report, self.quarantine):
            table.recreate()

    def watermark(self) -> date:
        """Return the maximum recorded watermark, or ``INITIAL_WATERMARK`` if there is none."""
        latest = self.control.read().orderBy(desc("load_dttm")).first()
        return latest["load_dttm"] if latest else INITIAL_WATERMARK

    def record_watermark(self, watermark: date) -> None:
        row = {"id": self.control.last_id + 1, "load_dttm": watermark}
        self.control.append(create_dataframe(self.spark, [row], REPORT_CONTROL.schema))
