"""Detect benchmark contamination in training text using one FM-index per shard.

A shard is a few megabytes of consecutive documents, indexed by the task that reads them, so the
corpus is never shuffled. Each benchmark window (word n-gram) is located by backward search, and
overlapping matches are merged into spans. Words are compared exactly rather than by hash.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from guildhall.llm import arrays
from guildhall.llm.columns import replace_spans, sanitize_text
from guildhall.llm.fm_index import NO_SYMBOL, FmIndex
from guildhall.llm.words import NON_ALPHANUMERIC_BYTES, to_code_point_spans, split_words
from guildhall.llm.workers import apply_text_udf, prepare_workers
from guildhall.storage.scratch import materialize, materialize_with_metrics

SPANS_SCHEMA = "array<struct<start: int, end: int, first_word: int, n_words: int>>"
MATCHES_SCHEMA = f"struct<n_words: long, n_hit: long, item_ids: array<string>, spans: {SPANS_SCHEMA}>"
BLOCK_SCHEMA = (
    "block int, vocabulary array<binary>, words binary, item_ids array<string>, "
    "items binary, item_offsets binary"
)
END_OF_TEXT, UNKNOWN_WORD, FIRST_WORD = 1, 2, 3


@dataclass(frozen=True)
class OverlapSettings:
    """Settings for contamination detection.

    ``window`` and ``percent`` define contamination; the other fields only affect performance.
    Tasks build the benchmark windows in blocks of about ``block_bytes`` of text, which are then
    broadcast. Each additional block requires another pass over the corpus.
    """

    window: int = 13
    percent: int = 5
    shard_bytes: int = 2 << 20
    block_bytes: int = 4 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    overlap: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated``.

    Words are runs of ASCII letters, digits and non-ASCII code points, with A-Z lowercased. A
    benchmark item's windows are its n-grams of ``window`` words, or the whole item if it is
    shorter. ``n_hit`` counts the words covered by a matching window. A document is contaminated if
    at least one word, and at least ``percent`` percent of its words, match. ``spans`` holds the
    runs of matched words, and ``item_ids`` holds the sorted string ids of the matched items.

    Null text in either table has no words. An item with a null ``item_id`` still matches but isn't
    listed, and duplicate ids are listed once. All documents are preserved, including duplicates,
    and existing columns with the output names are overwritten.
    """
    matches_df = _match_benchmark(docs, benchmark, text_col, overlap)
    match_fields = matches_df.schema["found"].dataType.names
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in match_fields
    ]
    return matches_df.select(*passthrough_cols, "found.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    overlap: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    matches_df = _match_benchmark(docs, benchmark, text_col, overlap)
    return matches_df.filter(~col("found.contaminated")).select("row.*")


def cut_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    overlap: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from each text, keeping all rows."""
    cleaned_text = replace_spans(
        make_valid_utf8(col("row")[text_col]), col("found.spans")
    )
    columns = [
        (cleaned_text if name == text_col else col("row")[name]).alias(name)
        for name in docs.columns
    ]
    return _match_benchmark(docs, benchmark, text_col, overlap).select(columns)


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, text_col: str, overlap: OverlapSettings
) -> DataFrame:
    """Return each document as a ``row`` struct, with its benchmark matches in ``found``."""
    items_df, metrics = materialize_with_metrics(
        benchmark.select(col("item_id").cast("string"), sanitize_text("text"))
        .toDF("item_id", "text")
        .distinct(),
        size=F.sum(octet_length("text") + octet_length(sanitize_text("item_id"))),
    )
    n_blocks = (metrics["size"] or 0) // overlap.block_bytes + 1
    blocks_df = _build_index_blocks(items_df, n_blocks, overlap.window)

    df = docs.select(
        struct("*").alias("row"), lit(None).cast(MATCHES_SCHEMA).alias("found")
    )
    for block_id in range(n_blocks):
        windows = _Windows.from_row(
            blocks_df.filter(col("block") == block_id).toArrow(), overlap.window
        )
        df = _search_block(
            materialize(df) if block_id else df, text_col, windows, overlap.shard_bytes
        )
    n_hit = col("found.n_hit")
    n_words = col("found.n_words")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= overlap.percent * n_words)
    return df.withColumn(
        "found", col("found").withField("contaminated", is_contaminated)
    )


def _build_index_blocks(
    items_df: DataFrame, n_blocks: int, window_size: int
) -> DataFrame:
    """Materialize one row of windows per non-empty block, building each block in its own task."""
    prepare_workers(items_df.sparkSession)

    def build_block(block: pa.Table) -> pa.Table:
        return _Windows.of(block, window_size).as_row(block["block"][0].as_py())

    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks)).cast("int")
    partitioned_df = items_df.withColumn("block", block_id).repartitionById(
        n_blocks, "block"
    )
    return materialize(
        partitioned_df.groupBy("block").applyInArrow(build_block, BLOCK_SCHEMA)
    )


def _search_block(
    df: DataFrame, text_col: str, windows: "_Windows", shard_bytes: int
) -> DataFrame:
    """Search for one block's windows and merge the matches with those from previous blocks."""
    broadcast_windows = df.sparkSession.sparkContext.broadcast(windows)
    matches = apply_text_udf(
        df.sparkSession,
        lambda texts, prev_spans: _search_shard(
            texts, prev_spans, broadcast_windows.value
        ),
        MATCHES_SCHEMA,
        sanitize_text(f"row.`{text_col}`"),
        col("found.spans"),
        slice_bytes=shard_bytes,
    )
    prev_item_ids = coalesce("found.item_ids", array().cast("array<string>"))
    item_ids = sort_array(array_union(prev_item_ids, col("new.item_ids")))
    merged = col("new").withField("item_ids", item_ids)
    return df.withColumn("new", matches).select("row", merged.alias("found"))


@dataclass(frozen=True)
class _Windows:
    """Distinct benchmark windows, encoded as vocabulary indices, and the items containing each."""

    vocabulary: pa.Array
    words: np.ndarray
    item_ids: pa.Array
    items: np.ndarray
    item_offsets: np.ndarray

    @classmethod
    def of(cls, benchmark: pa.Table, window_size: int) -> "_Windows":
        words = split_words(benchmark["text"].combine_chunks(), NON_ALPHANUMERIC_BYTES)
        n_words = np.diff(words.offsets)
        n_windows = np.maximum(n_words - window_size + 1, n_words > 0)
        starts = arrays.concat_ranges(words.offsets[:-1], n_windows)
        item_indices = np.repeat(np.arange(len(n_windows)), n_windows)
        windows = np.full((len(starts), window_size), NO_SYMBOL, np.int32)
        for column in range(window_size):
            has_word = column < n_words[item_indices]
            windows[has_word, column] = words.codes[starts[has_word] + column]
        byte_offsets = np.arange(len(windows) + 1) * window_size * windows.itemsize
        codes, first_indices = arrays.factorize_strings(
            arrays.from_byte_buffer(windows.tobytes(), byte_offsets)
        )
        items, _, offsets = arrays.count_values_per_row(
            codes, item_indices, len(first_indices)
        )
        item_ids = benchmark["item_id"].combine_chunks()
        return cls(words.distinct, windows[first_indices], item_ids, items, offsets)

    def as_row(self, block_id: int) -> pa.Table:
        return pa.table(
            {
                "block": pa.array([block_id], pa.int32()),
                "vocabulary": pa.array(
                    [self.vocabulary.to_pylist()], pa.list_(pa.binary())
                ),
                "words": [self.words.tobytes()],
                "item_ids": pa.array(
                    [self.item_ids.to_pylist()], pa.list_(pa.string())
                ),
                "items": [self.items.tobytes()],
                "item_offsets": [self.item_offsets.tobytes()],
            }
        )

    @classmethod
    def from_row(cls, row: pa.Table, window_size: int) -> "_Windows":
        """Deserialize the output of ``as_row``. An empty table yields no windows."""

        def read_array(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(b"".join(row[name].to_pylist()), dtype)

        return cls(
            arrays.from_list_array(row["vocabulary"])[0].cast(pa.large_binary()),
            read_array("words", np.int32).reshape(-1, window_size),
            arrays.from_list_array(row["item_ids"])[0],
            read_array("items", np.int64),
            read_array("item_offsets", np.int64),
        )


def _search_shard(texts: pa.Array, prev_spans: pa.Array, windows: _Windows) -> pa.Array:
    words = split_words(texts, NON_ALPHANUMERIC_BYTES)
    shard = np.insert(words.codes + FIRST_WORD, words.offsets[1:], END_OF_TEXT)
    index = FmIndex(shard, FIRST_WORD + len(words.distinct))

    codes = pc.index_in(windows.vocabulary, value_set=words.distinct)
    symbols = pc.add(codes, FIRST_WORD).fill_null(UNKNOWN_WORD).to_numpy()
    window_indices, positions = index.find(
        np.append(symbols, NO_SYMBOL).astype(np.int32)[windows.words]
    )
    doc_indices = arrays.find_row_indices(
        positions, words.offsets + np.arange(len(words.offsets))
    )
    lengths = (windows.words[window_indices] != NO_SYMBOL).sum(axis=1)

    flat_prev_spans, offsets = arrays.from_list_array(prev_spans)
    prev_starts = (
        words.offsets[arrays.offsets_to_row_indices(offsets)]
        + flat_prev_spans.field("first_word").to_numpy()
    )
    starts = np.append(positions - doc_indices, prev_starts)
    ends = starts + np.append(lengths, flat_prev_spans.field("n_words").to_numpy())
    starts, ends = arrays.merge_ranges(starts, ends, words.offsets)
    span_offsets = starts.searchsorted(words.offsets)
    spans = arrays.to_struct_array(
        **to_code_point_spans(texts, words.starts[starts], words.ends[ends - 1]),
        first_word=(
            starts - words.offsets[arrays.offsets_to_row_indices(span_offsets)]
        ).astype(np.int32),
        n_words=(ends - starts).astype(np.int32),
    )
    return arrays.to_struct_array(
        n_words=np.diff(words.offsets),
        n_hit=arrays.reduce_rows(ends - starts, span_offsets),
        item_ids=_get_matched_item_ids(
            doc_indices, window_indices, len(texts), windows
        ),
        spans=arrays.to_list_array(spans, span_offsets),
    )


def _get_matched_item_ids(
    doc_indices: np.ndarray, window_indices: np.ndarray, n_docs: int, windows: _Windows
) -> pa.Array:
    """Return the ids of the benchmark items with a matching window in each document."""
    window_indices, _, offsets = arrays.count_values_per_row(
        doc_indices, window_indices, n_docs
    )
    counts = (
        windows.item_offsets[window_indices + 1] - windows.item_offsets[window_indices]
    )
    items = windows.items[
        arrays.concat_ranges(windows.item_offsets[window_indices], counts)
    ]
    has_id = windows.item_ids.is_valid().to_numpy(False)[items]
    doc_indices = np.repeat(arrays.offsets_to_row_indices(offsets), counts)
    items, _, offsets = arrays.count_values_per_row(
        doc_indices[has_id], items[has_id], n_docs
    )
    return arrays.to_list_array(windows.item_ids.take(items), offsets)
