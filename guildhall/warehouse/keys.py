"""Detect new and conflicting natural keys in staged data before it is merged.

The keys of all three dimensions are mapped to a common schema and processed in a single pass.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from guildhall.functions.nulls import all_not_null
from guildhall.operators.joins import union_all
from guildhall.operators.ordering import with_row_numbers
from guildhall.schemas import DATE, DIMENSIONS, PRICE, Dimension
from guildhall.session import run_in_parallel
from guildhall.sources.staging import consolidate, union_source_orders, read_extracts
from guildhall.storage.scratch import materialize_with_metrics
from guildhall.warehouse.star import StarSchema

_KEY = ["dimension", "key_name", "key_detail", "key_price"]


class MergeConflictError(ValueError):
    """Raised in strict mode when staged natural keys have conflicting attribute versions."""

    def __init__(self, conflicts: int):
        super().__init__(f"{conflicts} natural keys arrive in more than one version")
        self.conflicts = conflicts


def _key_columns(dimension: Dimension) -> list[Column]:
    columns = [lit(dimension.name), *map(col, dimension.key), lit(None).cast(PRICE)]
    return [column.alias(name) for column, name in zip(columns, _KEY)]


def _version_column(dimension: Dimension) -> Column:
    columns = [*map(col, dimension.attributes), lit(None).cast(DATE)]
    return struct(columns[0].alias("text"), columns[1].alias("day")).alias("version")


def _staged_keys(staged: DataFrame) -> DataFrame:
    """Explode staged rows into one row per complete key, with its attributes as ``version``."""
    members = [
        when(all_not_null(d.key), struct(*_key_columns(d), _version_column(d)))
        for d in DIMENSIONS
    ]
    return staged.select(inline(array(*members))).filter(isnotnull("dimension"))


def _stored_keys(star: StarSchema) -> DataFrame:
    return union_all(
        star.members(d).filter(all_not_null(d.key)).select(_key_columns(d))
        for d in DIMENSIONS
    )


def _same_key() -> list[Column]:
    return [
        col(f"staged.{column}").eqNullSafe(col(f"stored.{column}")) for column in _KEY
    ]


def find_conflicting_keys(staged: DataFrame) -> DataFrame:
    """Return keys with multiple attribute versions, counting ``versions`` and ``staged_rows``."""
    return (
        _staged_keys(staged)
        .groupBy(*_KEY, "version")
        .count()
        .groupBy(_KEY)
        .agg(count("*").alias("versions"), F.sum("count").alias("staged_rows"))
        .filter(col("versions") > 1)
    )


def require_no_conflicts(staged: DataFrame) -> None:
    """Raise ``MergeConflictError`` if any key has multiple attribute versions."""
    if conflicts := find_conflicting_keys(staged).count():
        raise MergeConflictError(conflicts)


def merge_key_conflicts(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the keys that would make a merge ambiguous; with ``strict``, raise if any exist."""
    staged = consolidate(read_extracts(spark, data_dir))
    if strict:
        require_no_conflicts(staged)
    stored_key_counts = (
        _stored_keys(StarSchema.read(spark, data_dir)).groupBy(_KEY).count()
    )
    return (
        find_conflicting_keys(staged)
        .alias("staged")
        .join(stored_key_counts.alias("stored"), _same_key(), "left")
        .select("staged.*", coalesce("stored.count", lit(0)).alias("warehouse_rows"))
    )


def assign_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to new keys in key order, starting after each dimension's max id."""
    star = StarSchema.read(spark, data_dir)
    staged_keys = _staged_keys(
        union_source_orders(read_extracts(spark, data_dir))
    ).select(_KEY)
    new_keys = (
        staged_keys.distinct()
        .alias("staged")
        .join(_stored_keys(star).distinct().alias("stored"), _same_key(), "anti")
    )
    stored_ids = union_all(
        star.members(d).select(lit(d.name).alias("dimension"), col(d.id).alias("id"))
        for d in DIMENSIONS
    )
    count_exprs = {d.name: count_if(col("dimension") == d.name) for d in DIMENSIONS}
    (new_keys, counts), max_ids = run_in_parallel(
        spark,
        lambda: materialize_with_metrics(new_keys, **count_exprs),
        lambda: dict(stored_ids.groupBy("dimension").max("id").collect()),
    )

    # Number rows across all dimensions, then offset each dimension's range to follow its max id.
    offsets, preceding_rows = [], 0
    for name in sorted(counts):
        offsets += [lit(name), lit(max_ids.get(name, 0) - preceding_rows)]
        preceding_rows += counts[name]
    new_id = col("position") + create_map(*offsets)[col("dimension")]
    return with_row_numbers(new_keys, _KEY, "position").select(
        *_KEY, new_id.alias("new_id")
    )
