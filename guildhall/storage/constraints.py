"""Column, non-null and primary key constraints that plain Parquet doesn't enforce."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructField

from guildhall.schemas import TableSpec


class ConstraintError(ValueError):
    """Raised when data violates a table's schema or constraints."""


def require_columns(df: DataFrame, spec: TableSpec) -> None:
    """Raise if a declared column is missing, since Spark would silently read it as nulls."""
    actual_columns = {name.lower() for name in df.columns}
    if missing := [name for name in spec.columns if name not in actual_columns]:
        raise ConstraintError(
            f"{spec.name} lacks the declared columns {', '.join(missing)}"
        )


def conform(
    df: DataFrame, spec: TableSpec, *extra_columns: str, exempt: str = "false"
) -> DataFrame:
    """Select and cast the declared columns in schema order, followed by ``extra_columns``.

    A null in a non-nullable column fails the job, unless the row matches the SQL predicate
    ``exempt``.
    """

    def build_column_sql(column: StructField) -> str:
        expr = f"CAST(`{column.name}` AS {column.dataType.simpleString()})"
        if not column.nullable:
            error_expr = f"raise_error('{spec.name}.{column.name} must not be null')"
            expr = f"coalesce({expr}, if({exempt}, NULL, {error_expr}))"
        return f"{expr} AS `{column.name}`"

    return df.selectExpr(*map(build_column_sql, spec.schema), *extra_columns)


def require_ids_above(df: DataFrame, spec: TableSpec, last_id: int) -> DataFrame:
    """Add a check that fails the job unless every id exceeds ``last_id``, to prevent id reuse."""
    id_col = col(spec.id_column)
    error_expr = raise_error(f"new rows of {spec.name} need ids above {last_id}")
    return df.withColumn(
        spec.id_column, when(id_col > last_id, id_col).otherwise(error_expr)
    )


def require_unique_ids(df: DataFrame, spec: TableSpec) -> None:
    """Raise if the id column contains duplicates."""
    duplicates_df = df.groupBy(spec.id_column).count().filter(col("count") > 1)
    if duplicate := duplicates_df.orderBy(spec.id_column).first():
        raise ConstraintError(
            f"{spec.name} would repeat the {spec.id_column} {duplicate[0]}"
        )
