"""Merge-on-read updates that change a few rows of a large table without rewriting it.

Changed rows (amendments) are written to a small separate directory. Until compaction merges them
into the base files, reads replace each amended id's base row with its latest amendment.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, StructType

from guildhall.schemas import LONG, TableSpec, optional

FOLDER = "amended"
METADATA_COLUMNS = {"_version": LONG, "_removed": BooleanType()}


def with_change_metadata(df: DataFrame, version: int, is_removed: Column) -> DataFrame:
    return df.withColumns({"_version": lit(version).cast(LONG), "_removed": is_removed})


def read(spark: SparkSession, paths: list[str], spec: TableSpec) -> DataFrame:
    return spark.read.schema(
        StructType(spec.schema.fields + optional(**METADATA_COLUMNS))
    ).parquet(*paths)


def apply(
    base_rows: DataFrame,
    amendments: DataFrame,
    spec: TableSpec,
    has_multiple_versions: bool,
) -> DataFrame:
    """Return the current rows, each with the ``_version`` that last amended it, if any.

    An id can have multiple amendments only if they span several writes (``has_multiple_versions``).
    """
    unchanged_rows = base_rows.join(
        amendments.select(spec.id_column), spec.id_column, "anti"
    )
    if has_multiple_versions:
        # Unlike aggregating whole rows, a join allows column pruning before the shuffle.
        later_versions = amendments.select(spec.id_column, "_version").toDF(
            "_later_id", "_later_version"
        )
        same_id = col(spec.id_column) == col("_later_id")
        is_superseded = same_id & (col("_version") < col("_later_version"))
        amendments = amendments.join(later_versions, is_superseded, "anti")
    amended_rows = amendments.filter("NOT _removed").select(*spec.columns, "_version")
    return unchanged_rows.select(spec.columns).unionByName(
        amended_rows, allowMissingColumns=True
    )


def apply_in_sql(base_sql: str, amendments_relation: str, spec: TableSpec) -> str:
    """Build the SQL equivalent of ``apply`` for use in a view definition."""
    columns = ", ".join(f"latest.`{name}`" for name in spec.columns)
    return f"""
    SELECT filed.* FROM ({base_sql}) filed
    ANTI JOIN {amendments_relation} later ON filed.`{spec.id_column}` = later.`{spec.id_column}`
    UNION ALL
    SELECT {columns} FROM (
        SELECT max_by(struct(*), _version) AS latest FROM {amendments_relation} GROUP BY `{spec.id_column}`
    ) WHERE NOT latest._removed
    """
