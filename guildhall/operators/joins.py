"""Join, union and repartitioning helpers shared across jobs."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from guildhall.storage.files import input_bytes

NUM_SALTS = 1024
BLOCK_ROWS = 256
# Spark's minimum file split size, and the smallest input that justifies a task in a costly step.
SMALLEST_SPLIT_BYTES = 4 << 20
SMALLEST_TASK_BYTES = 512 << 10


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to an aggregate grouped by the join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    the join's own shuffle. An aggregate is already partitioned by its key and would skip that
    shuffle, so ``aggregated``, the small side, is repartitioned to force it.
    """
    columns = [key] if isinstance(key, str) else key
    return rows.join(aggregated.repartition(xxhash64(*columns)), key, how)


def salt(salt_by: Column | str) -> Column:
    """Hash ``salt_by``, which should vary within a key, into one of ``NUM_SALTS`` buckets."""
    return pmod(xxhash64(salt_by), lit(NUM_SALTS)).cast("short")


def with_group_aggregates(
    rows: DataFrame, key: str, salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to each row, dropping rows with a null key.

    A window would process a hot key in one task. Instead, rows are partially aggregated before the
    shuffle and the results joined back on key and salt, replicated only for the salts a key uses.
    """
    salted = rows.withColumn("salt", salt(salt_by))
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    aggregated = salted.groupBy(key).agg(collect_set("salt").alias("salt"), *agg_exprs)
    return salted.join(
        aggregated.withColumn("salt", explode("salt")), [key, "salt"]
    ).drop("salt")


def join_in_blocks(
    left: DataFrame, right: DataFrame, key: list[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Run a many-to-many inner join in blocks. The rows of ``right`` must be distinct.

    AQE only considers a task's input size, so it misses join fan-out. Each key's right rows are
    therefore split into blocks, and each block is joined to a copy of the left rows, spreading the
    work across tasks.
    """
    block_counts = right.groupBy(key).agg(ceil(count("*") / block_rows).alias("blocks"))
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def partition_by_block(df: DataFrame, block_number: Column) -> DataFrame:
        with_blocks = join_aggregate(df, block_counts, key).withColumn(
            "block_number", block_number
        )
        return with_blocks.drop("blocks").repartition(
            num_partitions, *key, "block_number"
        )

    left_copies = partition_by_block(left, explode(sequence(lit(0), col("blocks") - 1)))
    right_blocks = partition_by_block(
        right, pmod(xxhash64(*right.columns), col("blocks"))
    )
    return left_copies.join(right_blocks.hint("merge"), [*key, "block_number"]).drop(
        "block_number"
    )


def to_row_struct(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Wrap ``columns`` in a single ``row`` struct, in which nulls compare as equal.

    Grouping by the struct also forces a separate shuffle. Grouping by the plain columns would reuse
    the partitioning of an upstream join, preventing AQE from splitting that join's hot key.
    """
    return rows.select(struct(*columns).alias("row"))


def find_existing_keys(
    existing: DataFrame, batch: DataFrame, key: list[str]
) -> DataFrame:
    """Return the distinct keys of ``batch`` that are already in ``existing``.

    An anti join can only broadcast its right side, so running one directly against a table shuffles
    the whole table. Filtering it to these keys avoids that shuffle as long as the batch is small.
    """
    return (
        to_row_struct(existing.join(batch, key, "semi"), key).distinct().select("row.*")
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition distinct rows across all cores before a step with high fan-out.

    Spark sizes tasks by their input, so it would otherwise give such a step too few tasks.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(parallelism, xxhash64(*rows.columns))


def repartition_if_small(rows: DataFrame, *key: Column | str) -> DataFrame:
    """Repartition by ``key`` before a costly step if the input is too small to use all cores.

    Inputs large enough to give every core a split are left unchanged, so any shuffle is small.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(rows, at_most=parallelism * SMALLEST_SPLIT_BYTES) or 0
    num_partitions = min(parallelism, size_bytes // SMALLEST_TASK_BYTES)
    return rows.repartition(num_partitions, *key) if num_partitions > 1 else rows
