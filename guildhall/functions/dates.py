"""Date and time helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, trunc, when, year


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def age_in_years(birthday: Column | str, as_of: Column | str) -> Column:
    """Return the age in whole years on ``as_of``, or null if that is before the birth date.

    In non-leap years, a 29 February birthday is treated as 1 March.
    """
    start, end = (
        year(d) * 10_000 + F.month(d) * 100 + F.day(d) for d in (birthday, as_of)
    )
    return when(start <= end, floor((end - start) / 10_000).cast("int"))


def timestamp_ntz_literal(value: date) -> Column:
    """Build a ``timestamp_ntz`` literal to match ``load_dttm``. A plain date maps to midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching stored load timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def month_range(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each month in the range, including the start and end months."""
    start, end = (12 * day.year + day.month - 1 for day in (start_date, end_date))
    if end < start:
        raise ValueError(
            f"the range of months ends in {end_date:%Y-%m}, before it starts"
        )
    return [date(month // 12, month % 12 + 1, 1) for month in range(start, end + 1)]
