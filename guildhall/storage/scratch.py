"""Intermediate results materialized to shared storage so that they survive executor loss."""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from guildhall.storage.files import Folder

CODEC = "zstd"
# Spark sizes input partitions by compressed bytes plus a per-file open cost. Capping file length
# keeps highly compressible data from giving a task more rows than it can sort in memory.
ROWS_PER_FILE = 1 << 17
VALUES_PER_FILE = 1 << 20

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="guildhall-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    context.setCheckpointDir(temp_dir.name)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/guildhall-{uuid4().hex}"


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an ``Observation`` that computes aggregate ``metrics`` while ``rows`` are written.

    No shuffle may follow: Spark counts a retried task exactly once only in a job's final stage.
    """
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        observation,
    )


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using the ``reader`` session if given.

    Unlike caching, this survives executor loss, truncates the lineage and gives the optimiser
    accurate size statistics.
    """
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark)
    if (tracked_paths := _scoped_paths.get()) is not None:
        tracked_paths.append(path)
    rows_per_file = min(ROWS_PER_FILE, VALUES_PER_FILE // len(rows.columns))
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
        path, compression=CODEC
    )
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, reader: SparkSession | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return the result with the values of the aggregate ``metrics``."""
    observed_df, observation = observe_metrics(rows, **metrics)
    return materialize(observed_df, reader), observation.get


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, keeping only the latest iteration."""

    def __init__(self) -> None:
        self._made: list[str] = []

    def store(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Call ``materialize_with_metrics`` on ``rows``, then delete the previous checkpoint."""
        outer_paths = _scoped_paths.get()
        previous_paths = self._made
        with _track_scratch_paths() as self._made:
            result = materialize_with_metrics(rows, **metrics)
        if outer_paths is not None:
            outer_paths.extend(self._made)
        for path in previous_paths:
            Folder(rows.sparkSession, path).remove()
        return result


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created inside the ``with`` block."""
    with _track_scratch_paths() as tracked_paths:
        try:
            yield
        finally:
            for path in tracked_paths:
                Folder(spark, path).remove()


@contextmanager
def _track_scratch_paths() -> Iterator[list[str]]:
    tracked_paths: list[str] = []
    token = _scoped_paths.set(tracked_paths)
    try:
        yield tracked_paths
    finally:
        _scoped_paths.reset(token)
