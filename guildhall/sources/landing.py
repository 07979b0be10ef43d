"""Exactly-once file ingestion that quarantines malformed records instead of failing.

Landing tables have the same names and schemas as the extracts, so a landing directory can be used
as the source for the warehouse load.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from guildhall.operators.joins import union_all
from guildhall.schemas import TEXT, TableSpec, optional
from guildhall.session import run_in_parallel
from guildhall.storage.scratch import materialize
from guildhall.storage.table import Batch, Table
from guildhall.streaming.batches import start_foreach_batch

_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")
_PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "raw_text",
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": False,
}


@dataclass(frozen=True)
class FileFormat:
    """A Spark format name, a record schema and a function returning per-file reader options."""

    name: str
    schema: StructType
    options_of: Callable[[str], Mapping[str, object]] = lambda path: {}

    def read(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        """Read records with their source ``file``; malformed records have ``raw_text`` set."""
        paths_by_options = defaultdict(list)
        for path in paths:
            paths_by_options[tuple(self.options_of(path).items())].append(
                _GLOB_METACHARACTERS.sub(r"\\\g<0>", path)
            )
        schema = StructType(self.schema.fields + optional(raw_text=TEXT))
        return union_all(
            spark.read.options(**_PERMISSIVE_OPTIONS, **dict(options))
            .load(escaped_paths, self.name, schema)
            .withColumn("file", col("_metadata.file_path"))
            for options, escaped_paths in paths_by_options.items()
        )


def malformed_records_spec(spec: TableSpec) -> TableSpec:
    """Return the quarantine table spec for a landing table."""
    return TableSpec(
        f"{spec.name}_malformed", StructType(optional(file=TEXT, raw_text=TEXT))
    )


def land_new_files(
    spark: SparkSession,
    file_format: FileFormat,
    files_dir: str,
    landing_dir: str,
    spec: TableSpec,
    flatten: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Start ingesting the files in ``files_dir`` that no previous run has processed.

    File paths are read as a stream so that the checkpoint tracks processed files. The query stops
    once all currently available files are ingested.
    """
    binary_file_schema = (
        "path string, modificationTime timestamp, length long, content binary"
    )
    path_stream = spark.readStream.load(
        files_dir, "binaryFile", binary_file_schema
    ).select("path")

    def process_batch(files: DataFrame, batch: Batch) -> None:
        # Deduplicate: if a path has a glob character, Spark lists the batch's other files twice.
        if not (paths := sorted({file.path for file in files.collect()})):
            return
        parsed = materialize(file_format.read(spark, paths))
        valid_rows = parsed.filter(isnull("raw_text"))
        malformed_rows = parsed.filter(isnotnull("raw_text"))
        run_in_parallel(
            spark,
            lambda: Table(spark, landing_dir, spec).append(flatten(valid_rows), batch),
            lambda: Table(spark, landing_dir, malformed_records_spec(spec)).append(
                malformed_rows, batch
            ),
        )

    return start_foreach_batch(path_stream, process_batch, landing_dir, spec.name)
