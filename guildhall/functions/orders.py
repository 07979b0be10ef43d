"""Column expressions derived from order dates and status."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, datediff, lit, when

from guildhall.functions.dates import month_start

# Order statuses in lifecycle order. Comparisons use exact matching.
OPEN_STATUSES = ("created", "in progress", "delivery")
DONE = "done"
STATUSES = (*OPEN_STATUSES, DONE)


def report_period() -> Column:
    """Return the order's reporting period, which is the month it was created."""
    return month_start("order_created_date").alias("report_period")


def lead_days() -> Column:
    """Return the number of days from creation to completion, or null if it is not positive."""
    days = datediff("order_completion_date", "order_created_date")
    return when(days > 0, days).alias("lead_days")


def has_created_date() -> Column:
    return col("order_created_date").isNotNull()


def is_done() -> Column:
    """Return true for done orders. A null status yields null: neither done nor not done."""
    return col("order_status") == DONE


def has_open_status() -> Column:
    return col("order_status").isin(*OPEN_STATUSES)


def is_open() -> Column:
    """Return true if the order has an open status and no completion date."""
    return has_open_status() & col("order_completion_date").isNull()


def status_rank() -> Column:
    """Return the status's lifecycle position (1 to 4), 0 if unknown, or null if missing."""
    return array_position(lit(list(STATUSES)), col("order_status"))
