"""Row numbers, running totals and lag over data too large for a single-partition window.

Rows are range-partitioned by the sort order, one partition per task. Each partition is processed
independently and then offset by the totals of the preceding partitions. Only those totals, one row
per partition, are collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from guildhall.storage.scratch import materialize_with_metrics

ROW_ID = "serial"
PARTITION_ID = "slice"
_ROW_IN_PARTITION = "row_in_slice"
# ``monotonically_increasing_id`` stores a row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1

SortOrder = Sequence[Column | str]


def _materialize_partitions(
    rows: DataFrame, reader_session: SparkSession | None = None, /, **metrics: Column
) -> tuple[DataFrame, int, dict[str, Any]]:
    """Materialize rows with their partition id and index; also return partition count and metrics.

    Materializing is necessary because recomputation after a failure could reposition rows.
    """
    position_columns = {
        PARTITION_ID: spark_partition_id(),
        _ROW_IN_PARTITION: monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
    }
    partitioned_df, observed = materialize_with_metrics(
        rows.withColumns(position_columns),
        reader_session,
        last_slice=F.max(PARTITION_ID),
        **metrics,
    )
    return partitioned_df, (observed.pop("last_slice") or 0) + 1, observed


def range_partition(rows: DataFrame, order: SortOrder) -> tuple[DataFrame, int]:
    """Range-partition and sort ``rows``; return them with ``PARTITION_ID``, and the partition count."""
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned_df, num_partitions, _ = _materialize_partitions(sorted_df)
    return partitioned_df, num_partitions


def repartition_by_partition_id(
    partitioned_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Repartition for a per-partition window; hashing would send several ids to the same task."""
    return partitioned_df.repartitionById(num_partitions, PARTITION_ID)


def first_row_per_partition(partitioned_df: DataFrame) -> DataFrame:
    """Return the first row of each partition."""
    return partitioned_df.filter(col(_ROW_IN_PARTITION) == 0)


def materialize_with_row_ids(
    rows: DataFrame, reader_session: SparkSession | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize_with_metrics``, but also assign each row a unique positive ``ROW_ID``.

    Unlike row numbers, these ids are unordered and have gaps, but they need no shuffle.
    """
    partitioned_df, num_partitions, observed = _materialize_partitions(
        rows, reader_session, **metrics
    )
    row_id = col(_ROW_IN_PARTITION) * num_partitions + col(PARTITION_ID) + 1
    return (
        partitioned_df.withColumn(ROW_ID, row_id).drop(PARTITION_ID, _ROW_IN_PARTITION),
        observed,
    )


def with_row_numbers(
    rows: DataFrame, order: SortOrder, name: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers, starting at ``after + 1``, as the column ``name``."""
    partitioned_df, num_partitions = range_partition(rows, order)
    [offset] = _partition_offsets(partitioned_df, num_partitions, [lit(1)])
    row_number = col(_ROW_IN_PARTITION) + offset + (after + 1)
    return partitioned_df.withColumn(name, row_number).drop(
        PARTITION_ID, _ROW_IN_PARTITION
    )


def with_running_totals(
    rows: DataFrame, order: SortOrder, **amounts: Column
) -> DataFrame:
    """Add a running total, including the current row, for each of the non-null ``amounts``."""
    partitioned_df, num_partitions = range_partition(rows, order)
    offsets = _partition_offsets(partitioned_df, num_partitions, list(amounts.values()))
    running_window = (
        Window.partitionBy(PARTITION_ID)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(value).over(running_window) + offset
        for (name, value), offset in zip(amounts.items(), offsets)
    }
    return (
        repartition_by_partition_id(partitioned_df, num_partitions)
        .withColumns(totals)
        .drop(PARTITION_ID, _ROW_IN_PARTITION)
    )


def with_lag(
    rows: DataFrame, group: list[str], order: list[str], value: str, name: str
) -> DataFrame:
    """Add the previous row's ``value`` within a ``group`` of any size; it must be non-null."""
    partitioned_df, num_partitions = range_partition(rows, [*group, *order])
    local_lag = lag(value).over(
        Window.partitionBy(PARTITION_ID, *group).orderBy(*order)
    )

    # When a group spans partitions, carry the last value of one partition over to the next.
    last_rows_df = partitioned_df.groupBy(PARTITION_ID).agg(
        max_by(struct(*group, value), _ROW_IN_PARTITION).alias("row")
    )
    first_rows_df = first_row_per_partition(partitioned_df).select(PARTITION_ID, *group)
    boundaries_df = last_rows_df.select(PARTITION_ID, "row.*").unionByName(
        first_rows_df, allowMissingColumns=True
    )
    boundary_window = Window.partitionBy(group).orderBy(PARTITION_ID, isnotnull(value))
    carryover_df = boundaries_df.withColumn(
        name, lag(value).over(boundary_window)
    ).filter(isnull(value))
    joined_df = repartition_by_partition_id(
        partitioned_df.join(carryover_df.drop(value), [PARTITION_ID, *group], "left"),
        num_partitions,
    )
    return joined_df.select(*rows.columns, coalesce(local_lag, name).alias(name))


def _partition_offsets(
    partitioned_df: DataFrame, num_partitions: int, amounts: list[Column]
) -> list[Column]:
    """Return, for each amount, an expression for its total over all preceding partitions."""
    if num_partitions == 1:
        return [lit(0) for _ in amounts]
    totals_df = partitioned_df.groupBy(PARTITION_ID).agg(*map(F.sum, amounts))
    totals_by_partition = {row[PARTITION_ID]: row for row in totals_df.collect()}

    def build_offset_expr(field_index: int) -> Column:
        sums = (
            totals_by_partition[n][field_index] if n in totals_by_partition else 0
            for n in range(num_partitions - 1)
        )
        offset_literals = ", ".join(
            f"'{offset}'" for offset in accumulate(sums, initial=0)
        )
        return expr(
            f"CAST(array({offset_literals}) AS array<{totals_df.dtypes[field_index][1]}>)[{PARTITION_ID}]"
        )

    return [
        build_offset_expr(field_index) for field_index in range(1, len(amounts) + 1)
    ]
