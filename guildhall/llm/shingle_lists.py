"""An inverted index of a corpus's word shingles, reduced to what a similarity join needs.

A shingle that occurs in only one text can't contribute to an overlap, so it is only counted.
Shingles that occur in exactly the same texts, such as those of a copied passage, are merged into
one weighted posting list. The result is a small fraction of the corpus, and still gives the exact
overlap of any two texts.

Postings are combined map-side before their single shuffle: a batch emits each shingle once, with
the id of the local group of texts that contain it. A shingle that occurs in every text therefore
costs one posting per batch. Shingles and posting lists are identified by 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sort_array, struct
from pyspark.sql.pandas.types import from_arrow_schema

from guildhall.llm import arrays
from guildhall.llm.words import WHITE_SPACE, hash_ngrams, split_words
from guildhall.llm.workers import prepare_workers, deduplicate_sorted_batches
from guildhall.storage.scratch import materialize

TEXT_BYTES_PER_BUCKET = 6 << 20
BUCKETS_PER_TASK = 3

_MEMBER_FIELDS = [("group", pa.int64()), ("digest", pa.binary()), ("size", pa.int64())]
_PACKED_DTYPES = {"shingles": np.uint64, "groups": np.int32, "holders": np.int32}
# The block that a batch sends to a bucket. The batch's group members are attached to one of its
# blocks, which avoids a second pass over the texts.
_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    [("bucket", pa.int32()), ("first_group", pa.int64())]
    + [(name, pa.binary()) for name in _PACKED_DTYPES]
    + [("members", pa.list_(pa.struct(_MEMBER_FIELDS)))]
)
# Each row maps a group to either a member or a posting list.
_GROUP_STATS_SCHEMA = pa.schema(
    _MEMBER_FIELDS + [(name, pa.int64()) for name in ("list", "holders", "weight")]
)


def build_shared_posting_lists(
    texts: DataFrame, shingle_size: int, min_buckets: int
) -> DataFrame:
    """Return ``size`` and ``lists`` for each ``digest`` whose ``text`` has at least one word.

    ``size`` is the number of distinct shingles. ``lists`` holds the posting lists that may be
    shared with other texts, rarest first, each with its approximate document frequency
    (``holders``), its id (``list``) and its ``weight``.
    """
    prepare_workers(texts.sparkSession)
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(-(-min_buckets // BUCKETS_PER_TASK), n_cores)
    n_buckets = n_tasks * BUCKETS_PER_TASK
    # Sorting makes duplicates adjacent, and ensures that a retried task forms the same groups.
    shuffle_blocks = (
        texts.select("digest", "text")
        .sortWithinPartitions("digest")
        .mapInArrow(
            lambda batches: _partition_shingles(batches, shingle_size, n_buckets),
            from_arrow_schema(_SHUFFLE_BLOCK_SCHEMA),
        )
    )
    group_stats = materialize(
        shuffle_blocks.repartitionById(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(_reduce_shingle_bucket, from_arrow_schema(_GROUP_STATS_SCHEMA))
        .groupBy("group", "digest", "size", "list", "holders")
        .agg(F.sum("weight").alias("weight"))
    )
    members = group_stats.where(col("digest").isNotNull()).select(
        "group", "digest", "size"
    )
    entry = struct("holders", "list", "weight").alias("entry")
    entries = group_stats.where(col("list").isNotNull()).select("group", entry)
    return (
        members.join(entries, "group", "left")
        .groupBy("digest")
        .agg(
            F.max("size").alias("size"), sort_array(collect_set("entry")).alias("lists")
        )
    )


def _extract_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and text index. Short texts are padded to one shingle."""
    words = split_words(texts, WHITE_SPACE)
    n_words = np.diff(words.offsets)
    padded = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], shingle_size - 1), 0
    )
    starts = words.offsets[:-1] + (shingle_size - 1) * np.arange(len(texts))
    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    shingles = hash_ngrams(padded, shingle_size)[arrays.concat_ranges(starts, counts)]
    return shingles, np.repeat(np.arange(len(texts)), counts)


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], shingle_size: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    first_group = TaskContext.get().partitionId() << 36
    for batch in deduplicate_sorted_batches(batches, "digest"):
        shingles, text_indices = _extract_shingles(batch["text"], shingle_size)
        if not len(shingles):
            continue
        codes, first_indices = arrays.number(shingles)
        shingles = shingles[first_indices]
        text_indices, _, offsets = arrays.count_values_per_row(
            codes, text_indices, len(shingles)
        )
        doc_freqs = np.diff(offsets)
        groups, representatives = arrays.number(
            arrays.reduce_rows(arrays.mix64(text_indices), offsets)
        )
        member_indices = text_indices[
            arrays.concat_ranges(offsets[representatives], doc_freqs[representatives])
        ]
        members = arrays.to_struct_array(
            group=first_group
            + np.repeat(np.arange(len(representatives)), doc_freqs[representatives]),
            digest=batch["digest"].take(member_indices).cast(pa.binary()),
            size=np.bincount(text_indices)[member_indices],
        )

        bucket_keys = np.sort(
            (shingles % n_buckets).astype(np.int64) << 32 | np.arange(len(shingles))
        )
        order, bounds = bucket_keys & 0xFFFFFFFF, arrays.run_offsets(bucket_keys >> 32)
        packed_cols = [
            arrays.from_byte_buffer(
                values[order].astype(dtype).tobytes(), bounds * dtype().itemsize
            )
            for values, dtype in zip(
                (shingles, groups, doc_freqs), _PACKED_DTYPES.values()
            )
        ]
        header_cols = [
            bucket_keys[bounds[:-1]] >> 32,
            np.full(len(bounds) - 1, first_group),
        ]
        members_block_index = int(shingles[0]) % (len(bounds) - 1)
        members_col = arrays.to_list_array(
            members, (np.arange(len(bounds)) > members_block_index) * len(members)
        )
        yield pa.record_batch(
            [*header_cols, *packed_cols, members_col], names=_SHUFFLE_BLOCK_SCHEMA.names
        ).cast(_SHUFFLE_BLOCK_SCHEMA)
        first_group += len(representatives)


def _reduce_shingle_bucket(parcels: pa.Table) -> pa.Table:
    shingles, groups, doc_freqs = (
        np.frombuffer(b"".join(parcels[name].to_pylist()), dtype)
        for name, dtype in _PACKED_DTYPES.items()
    )
    posting_counts = [
        len(packed) // shingles.itemsize for packed in parcels["shingles"].to_pylist()
    ]
    groups = groups + np.repeat(parcels["first_group"].to_numpy(), posting_counts)

    codes, _ = arrays.number(shingles)
    total_doc_freqs = np.bincount(codes, doc_freqs).astype(np.int64)
    shared = np.flatnonzero(total_doc_freqs[codes] > 1)
    codes, groups = codes[shared], groups[shared]
    list_ids = np.zeros(len(total_doc_freqs), np.uint64)
    np.add.at(list_ids, codes, arrays.mix64(groups))

    entries = {
        "group": groups,
        "list": list_ids.view(np.int64)[codes],
        "holders": total_doc_freqs[codes],
    }
    weights = pa.table(entries).group_by(list(entries), use_threads=False)
    weights = weights.aggregate([([], "count_all")]).rename_columns(
        {"count_all": "weight"}
    )
    members = pa.Table.from_struct_array(arrays.from_list_array(parcels["members"])[0])
    group_stats = pa.concat_tables([members, weights], promote_options="default")
    return group_stats.select(_GROUP_STATS_SCHEMA.names).cast(_GROUP_STATS_SCHEMA)
