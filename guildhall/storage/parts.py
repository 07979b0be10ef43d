"""Table partitioning, by the month of a date column or the hash bucket of a key."""

from collections.abc import Collection
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from guildhall.functions.dates import month_start
from guildhall.schemas import TableSpec

# Monthly partitions are named after their first day, e.g. "2024-07-01". This default partition
# holds rows with a null date and all rows of an unpartitioned table.
UNDATED = "undated"


def partition_name(spec: TableSpec) -> Column:
    """Return an expression for each row's partition name."""
    if spec.bucket_column:
        return pmod(xxhash64(spec.bucket_column), lit(spec.buckets)).cast("string")
    if spec.month_column:
        return coalesce(month_start(spec.month_column).cast("string"), lit(UNDATED))
    return lit(UNDATED)


def in_months(spec: TableSpec, months: Collection[str]) -> str:
    """Return a SQL predicate for ``months``, using ranges on the raw column to allow pushdown."""
    if not spec.month_column:
        return str(UNDATED in months)
    null_predicate = f"`{spec.month_column}` IS NULL AND {UNDATED in months}"
    return f"({_month_ranges_sql(spec.month_column, months)} OR {null_predicate})"


def outside_months(spec: TableSpec, months: Collection[str]) -> str:
    """Return a SQL predicate for all rows that ``in_months`` excludes."""
    if not spec.month_column or not months:
        return str(UNDATED not in months)
    outside_ranges = f"NOT ({_month_ranges_sql(spec.month_column, months)})"
    if UNDATED in months:
        return f"({outside_ranges} AND `{spec.month_column}` IS NOT NULL)"
    return f"({outside_ranges} OR `{spec.month_column}` IS NULL)"


def _month_ranges_sql(column: str, months: Collection[str]) -> str:
    def to_ordinal(month: str) -> int:
        year, month_of_year, _ = month.rsplit("-", 2)
        return 12 * int(year) + int(month_of_year)

    indexed_months = enumerate(sorted(set(months) - {UNDATED}, key=to_ordinal))
    ranges = (
        [month for _, month in group]
        for _, group in groupby(indexed_months, lambda m: to_ordinal(m[1]) - m[0])
    )
    predicates = (
        f"`{column}` >= DATE '{r[0]}' AND `{column}` <= last_day('{r[-1]}')"
        for r in ranges
    )
    return " OR ".join(predicates) or "false"
