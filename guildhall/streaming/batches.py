"""Helpers for reading streams and processing their micro-batches with the batch job code.

Spark replays a micro-batch if the stream stopped while processing it. A handler must therefore
either be idempotent, as keyed merges are, or pass its ``Batch`` to the tables that it writes to,
which commit each batch only once.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from guildhall.operators.joins import union_all
from guildhall.schemas import TableSpec
from guildhall.storage.scratch import scratch_scope
from guildhall.storage.table import Batch


def read_stream(
    spark: SparkSession,
    source_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from the table's subfolder, using its declared schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(spec.schema)
        .options(**options)
        .parquet(f"{source_dir}/{spec.name}")
    )


def multiplex_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union several streams, tagged by table name, so that they share a single checkpoint."""
    return union_all(df.withColumn("table", lit(name)) for name, df in streams.items())


def demultiplex_batch(multiplexed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Extract one table's rows from a multiplexed micro-batch."""
    return multiplexed_df.filter(col("table") == spec.name).select(spec.columns)


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, Batch], None],
    root: str,
    name: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch's new or updated rows.

    The query runs at ``trigger_interval``, such as "5 minutes"; without one it processes the
    available input and stops. Its checkpoint is stored under ``root``, next to its target tables.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids restart at 0 with a new checkpoint; the query id tells them apart from replays.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            handler(batch_df, Batch(f"{name}/{query_id}", batch_id))

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
