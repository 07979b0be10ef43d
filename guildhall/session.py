"""Spark session configuration for the jobs, and a helper for running steps concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # One customer or craftsman can account for a third of all orders. Split skewed join partitions
    # even if that adds a shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams accept arbitrarily late data, so their state must be stored on disk.
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Jobs run many small queries, and streams repeat them every micro-batch. Cache the generated
    # code, and list a table's few dozen monthly partitions without launching a Spark job.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with ``SETTINGS``; cluster sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("guildhall").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_state_store(spark: SparkSession) -> None:
    """Use the RocksDB state store in an externally created session, unless a provider is set."""
    if spark.conf.get(STATE_STORE, None) is None:
        spark.conf.set(STATE_STORE, SETTINGS[STATE_STORE])


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so straggler tasks don't leave the cluster idle.

    Returns their results in order. All steps finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
