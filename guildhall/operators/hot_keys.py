"""Salted joins between a skewed DataFrame and a lookup table with few rows per key.

Adaptive query execution (AQE) detects skew by compressed size, and one customer's rows compress so
well that it can miss them. This module finds hot keys by row count and salts them instead. The
sample used to find them affects only partitioning, never the join result.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from guildhall.operators.joins import NUM_SALTS
from guildhall.storage.files import input_bytes

SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 32


class SkewJoiner:
    """Salted joins for ``source``, whose first column must distinguish rows that share a key.

    Hot values for all ``keys`` are detected in a single pass, and only when a join needs them.
    """

    def __init__(self, source: DataFrame, *keys: list[str]):
        self._source, self._keys = source, keys

    def join(
        self, df: DataFrame, lookup: DataFrame, key: list[str], how: str = "inner"
    ) -> DataFrame:
        """Run an inner, left or semi join, replicating hot keys' ``lookup`` rows once per salt."""
        if is_broadcastable(lookup) or not self._copies:
            return df.join(lookup, key, how)
        hashes, counts = (
            lit(list(values)).cast("array<long>") for values in zip(*self._copies)
        )
        hot_key_salts = try_element_at(map_from_arrays(hashes, counts), _hash(key))
        num_salts = coalesce(hot_key_salts, lit(1))
        salted = df.withColumn(
            "salt", pmod(xxhash64(self._source.columns[0]), num_salts)
        )
        replicated = lookup.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
        return salted.join(replicated, [*key, "salt"], how).drop("salt")

    def is_hot(self, key: list[str]) -> Column:
        """Return a predicate matching rows whose ``key`` is one of the detected hot keys."""
        return _hash(key).isin([key_hash for key_hash, _ in self._copies])

    @cached_property
    def _copies(self) -> list[tuple[int, int]]:
        """Return (hash, salt count) for each hot key, scaling the salt count with its row count."""
        hashes = explode(array(*map(_hash, self._keys))).alias("hash")
        key_counts = (
            self._source.sample(SAMPLE_FRACTION, seed=0)
            .select(hashes)
            .groupBy("hash")
            .count()
        )
        hot_keys = (
            key_counts.filter(col("count") > 1)
            .orderBy(desc("count"))
            .take(MAX_HOT_KEYS)
        )
        return [
            (key_hash, min(count, NUM_SALTS * count // hot_keys[0][1] + 1))
            for key_hash, count in hot_keys
        ]


def _hash(key: list[str]) -> Column:
    return xxhash64(lit(",".join(key)), *key)


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a table's input files fit within Spark's auto-broadcast join threshold."""
    spark = table.sparkSession
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if threshold.startswith("-"):
        return False
    max_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        threshold
    )
    return input_bytes(table, at_most=max_bytes) is not None
