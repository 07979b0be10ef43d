"""Helpers for building small test corpora. All words, addresses and numbers are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeioué"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\x00",
    "\ufeffé 😀 日本語\u00a0İ",
    "one",
    "one",
]
# Column names that the operators use for intermediate results.
INTERNAL_COLUMN_NAMES = [
    "row",
    "key",
    "found",
    "new",
    "digest",
    "salt",
    "size",
    "label",
    "draw",
    "a.b",
]


def words(count: int, seed: int) -> list[str]:
    rng = Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def make_text(num_words: int, seed: int) -> str:
    return " ".join(words(num_words, seed))


def table(
    spark: SparkSession, ddl: str, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
    return df.repartition(partitions)


def make_documents(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, numbered from zero unless ``ids`` are given."""
    return table(
        spark, "doc_id long, text string", list(zip(ids or range(len(texts)), texts))
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns for ``names`` and ``INTERNAL_COLUMN_NAMES`` to expose name collisions."""
    return df.withColumns(
        {name: lit("extra") for name in [*names, *INTERNAL_COLUMN_NAMES]}
    )


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
