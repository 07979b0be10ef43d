"""The most frequent value (mode) per group, with tie counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct


def get_most_frequent(
    df: DataFrame, group_columns: list[str], value_column: str
) -> DataFrame:
    """Return the most frequent value per group, breaking ties by the smallest value.

    ``top_rows`` is that value's row count, ``ties`` is the number of values with that count, and
    ``group_rows`` is the group size. Three successively smaller aggregations replace a ranking
    window, which would sort all values of a skewed group in one task.
    """
    per_value = df.groupBy(*group_columns, value_column).agg(
        count("*").alias("top_rows")
    )
    per_frequency = per_value.groupBy(*group_columns, "top_rows").agg(
        F.min(value_column).alias(value_column), count("*").alias("ties")
    )
    return (
        per_frequency.groupBy(group_columns)
        .agg(
            F.max(struct("top_rows", "ties", value_column)).alias("top"),
            F.sum(col("top_rows") * col("ties")).alias("group_rows"),
        )
        .select(*group_columns, "top.*", "group_rows")
    )
