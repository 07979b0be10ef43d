"""Helpers for running vectorised code on size-bounded batches in the executors' Python workers."""

from collections.abc import Callable, Iterator
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct

import guildhall
from guildhall.llm.arrays import lengths_to_offsets, run_offsets
from guildhall.storage.files import Folder
from guildhall.storage.scratch import new_scratch_path

ARCHIVE = "guildhall.zip"
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 20

_PACKAGE_DIR = Path(guildhall.__file__).parent
_worker_setup_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Set the Arrow batch byte limit and ship this package, skipping any step already done."""
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))
    with _worker_setup_lock:
        is_shipped = any(
            name.endswith(f"/{ARCHIVE}") for name in spark.sparkContext.listFiles
        )
        if _PACKAGE_DIR.is_dir() and not is_shipped:
            folder = Folder(spark, new_scratch_path(spark))
            folder.write_once(ARCHIVE, _zip_package())
            spark.sparkContext.addPyFile(f"{folder.uri()}/{ARCHIVE}")


def _zip_package() -> bytes:
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                str(path.relative_to(_PACKAGE_DIR.parent)), path.read_bytes()
            )
    return buffer.getvalue()


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return balanced, contiguous slices that exceed ``target_bytes`` by at most one text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    total = int(offsets[-2]) + 1 if len(texts) else 1
    boundaries = run_offsets(offsets[:-1] * -(-total // target_bytes) // total).tolist()
    return [slice(start, end) for start, end in pairwise(boundaries)]


def deduplicate_sorted_batches(
    batches: Iterator[pa.RecordBatch], *key: str
) -> Iterator[pa.RecordBatch]:
    """Yield the first row per key in size-bounded batches. Input must be sorted by ``key``."""
    previous_key = None
    for batch in batches:
        keys = [previous_key, *zip(*(batch[name].to_pylist() for name in key))]
        previous_key = keys[-1]
        deduplicated = batch.filter(
            pa.array([a != b for a, b in pairwise(keys)], pa.bool_())
        )
        for row_slice in slice_by_bytes(deduplicated["text"], BATCH_BYTES):
            yield deduplicated[row_slice]


def apply_text_udf(
    spark: SparkSession,
    kernel: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_columns: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel(texts, *extra_columns)`` as an Arrow UDF.

    Each call receives about ``slice_bytes`` of text. Individual texts are never split, so worker
    memory scales with the larger of the slice size and the longest text.
    """
    prepare_workers(spark)

    @arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in slice_by_bytes(columns[0], slice_bytes):
                yield kernel(*(column[row_slice] for column in columns))

    inputs = (
        column.alias(f"input_{i}") for i, column in enumerate((text, *extra_columns))
    )
    return apply(struct(*inputs))
