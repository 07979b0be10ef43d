"""Shared text classifier utilities: bounded, sharded sampling and training by parameter mixing.

Each shard trains a copy of the model in its own task, and Spark averages the updates (McDonald,
Hall and Mann, NAACL 2010). Only the model is ever collected to the driver.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from guildhall.llm.workers import prepare_workers, slice_by_bytes
from guildhall.storage.scratch import materialize_with_metrics

MAX_EXAMPLES = 20_000
SHARD_BYTES = 8 << 20
PIECE_VALUES = 1 << 14
THRESHOLD = 0.7
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Examples:
    """Labelled texts whose shard assignment and order within a shard depend only on the data."""

    rows: DataFrame
    shards: int
    prior_log_odds: float

    def per_shard(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each shard and return the combined output."""
        by_shard = self.rows.repartitionById(self.shards, "shard").groupBy("shard")
        return by_shard.applyInArrow(lambda shard: func(shard.sort_by("draw")), schema)

    def improve(
        self, model: np.ndarray, train: Callable[[np.ndarray, pa.Table], None]
    ) -> np.ndarray:
        """Run ``train`` in place on a copy of ``model`` per shard and average the results."""
        model_bc = self.rows.sparkSession.sparkContext.broadcast(model)

        def compute_delta(shard: pa.Table) -> pa.Table:
            trained = model_bc.value.copy()
            train(trained, shard)
            delta = (trained - model_bc.value).ravel()
            indices = np.flatnonzero(delta)
            return pa.table(
                {"place": indices, "change": delta[indices].astype(np.float64)}
            )

        by_index = self.per_shard(compute_delta, "place long, change double").groupBy(
            "place"
        )
        total = by_index.agg(F.sum("change").alias("change")).toArrow()
        model_bc.destroy()
        averaged = model.copy()
        averaged.ravel()[total["place"].to_numpy()] += (
            total["change"].to_numpy() / self.shards
        )
        return averaged

    def total_change(
        self, initial: np.ndarray, update: Callable[[np.ndarray, pa.Table], None]
    ) -> np.ndarray:
        """Run ``update`` in place on a copy of ``initial`` per shard and sum the deltas.

        Use this when a shard changes millions of values. Deltas are shuffled in chunks, each
        encoded as a bitmap plus its nonzero values, whereas ``improve`` emits one row per value.
        """
        initial_bc = self.rows.sparkSession.sparkContext.broadcast(initial)
        dtype = initial.dtype
        schema = "piece long, changed binary, amounts binary"

        def encode_chunks(chunk_ids: list[int], chunks: np.ndarray) -> pa.Table:
            bitmaps = [np.packbits(chunk != 0).tobytes() for chunk in chunks]
            values = [chunk[chunk != 0].tobytes() for chunk in chunks]
            return pa.table({"piece": chunk_ids, "changed": bitmaps, "amounts": values})

        def decode_chunks(table: pa.Table) -> Iterator[np.ndarray]:
            for bitmap, values in zip(table["changed"], table["amounts"]):
                chunk = np.zeros(PIECE_VALUES, dtype)
                mask = np.unpackbits(np.frombuffer(bitmap.as_py(), np.uint8)).view(bool)
                chunk[mask] = np.frombuffer(values.as_py(), dtype)
                yield chunk

        def compute_delta(shard: pa.Table) -> pa.Table:
            delta = initial_bc.value.copy()
            update(delta, shard)
            delta -= initial_bc.value
            chunks = np.pad(delta.ravel(), (0, -delta.size % PIECE_VALUES)).reshape(
                -1, PIECE_VALUES
            )
            return encode_chunks(list(range(len(chunks))), chunks)

        def sum_chunks(table: pa.Table) -> pa.Table:
            total = np.sum(
                list(decode_chunks(table)), axis=0, dtype=np.float64, keepdims=True
            )
            return encode_chunks([table["piece"][0].as_py()], total.astype(dtype))

        with _shuffle_cleanup(self.rows.sparkSession):
            by_chunk = self.per_shard(compute_delta, schema).groupBy("piece")
            total = by_chunk.applyInArrow(sum_chunks, schema).toArrow().sort_by("piece")
        initial_bc.destroy()
        if not len(total):
            return np.zeros_like(initial)
        return np.concatenate(list(decode_chunks(total)))[: initial.size].reshape(
            initial.shape
        )


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable per-query shuffle cleanup so files don't accumulate across passes."""
    previous = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous)


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    shard_bytes: int = SHARD_BYTES,
    /,
    **inputs: Column,
) -> Examples:
    """Sample at most ``max_examples`` labelled documents by a hash of ``doc_id``.

    ``inputs`` are columns of ``docs`` and must include ``text``. Rows of ``labels`` with a null id
    or a ``label`` other than 0 or 1 are ignored, and conflicting labels are averaged. Documents
    that share an id are deduplicated by taking the minimum of their ``inputs`` struct.
    """
    prepare_workers(docs.sparkSession)
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    doc_labels = doc_labels.withColumn("draw", xxhash64("doc_id"))
    doc_labels, metrics = materialize_with_metrics(doc_labels, n=count("*"))
    # Downsample to about twice the limit first so the top-N stays small for any number of labels.
    candidates = doc_labels.filter(
        (col("draw") / 2.0**64 + 0.5) * metrics["n"] <= 2 * max_examples
    )
    sampled_labels = candidates.orderBy("draw").limit(max_examples)

    input_struct = struct(*(column.alias(name) for name, column in inputs.items()))
    examples, metrics = materialize_with_metrics(
        docs.select("doc_id", input_struct.alias("inputs"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "label")
        .agg(F.min("inputs").alias("inputs"))
        .select("draw", "label", "inputs.*"),
        n=count("*"),
        positives=F.sum("label"),
        size=F.sum(octet_length("text")),
    )
    num_shards = (metrics["size"] or 0) // shard_bytes + 1
    positives = metrics["positives"] or 0
    return Examples(
        examples.withColumn("shard", pmod("draw", lit(num_shards)).cast("int")),
        num_shards,
        float(np.log((positives + 0.5) / (metrics["n"] - positives + 0.5))),
    )


def iter_batches(shard: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield a shard's rows in order, in batches small enough for feature extraction."""
    for batch in shard.to_batches():
        for row_slice in slice_by_bytes(batch["text"]):
            yield batch[row_slice]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def with_prediction(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Add or replace ``score`` and ``predicted`` (1 if ``score >= threshold``, otherwise 0)."""
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )
