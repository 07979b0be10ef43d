"""Validate computed rows against the report schema so that an invalid row can't fail the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructField

from guildhall.report.measures import REPORT_VALUES, report_rows
from guildhall.schemas import REPORT
from guildhall.warehouse.star import StarSchema


def _try_cast_sql(column: StructField) -> str:
    """Build SQL that casts the column to its declared type, yielding null if the cast fails."""
    return f"try_cast({column.name} AS {column.dataType.simpleString()})"


def _violation_sql(column: StructField) -> str:
    """Build SQL that yields the column name on a failed cast or NOT NULL violation, else null."""
    requires_value = f"{column.name} IS NOT NULL" if column.nullable else "true"
    return f"if({requires_value} AND {_try_cast_sql(column)} IS NULL, '{column.name}', NULL)"


def build_validated_rows(star: StarSchema, *extra_cols: str) -> DataFrame:
    """Return report rows cast to their declared types, listing invalid columns in ``violations``.

    ``extra_cols`` names additional ``report_rows`` columns to keep that aren't in the schema.
    """
    columns = [REPORT.schema[name] for name in REPORT_VALUES]
    return report_rows(star).selectExpr(
        *(f"{_try_cast_sql(column)} AS {column.name}" for column in columns),
        f"concat_ws(',', {', '.join(map(_violation_sql, columns))}) AS violations",
        *extra_cols,
    )


def has_violations() -> Column:
    """Return a predicate matching the rows that failed validation and should be quarantined."""
    return col("violations") != ""
