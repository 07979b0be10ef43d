"""Deduplicate text across documents by hashing lines or paragraphs.

Each unit is normalised and hashed, the digests are grouped over the whole corpus, and every
occurrence but the earliest is removed. A passage pasted into the middle of a line changes that
line's digest, so every sliding window of words is also treated as a unit.

Few windows need their own digest. Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) selects a
seed in each window, the same in every copy, and adjacent windows that share a seed are hashed as
one run. If all runs of a seed are equal, the later ones are removed entirely. If they differ, as at
the ends of a pasted passage, a second pass compares their windows individually.

Only digests and positions are grouped. Each batch is deduplicated locally before the shuffle, so a
line that appears in every document costs one row per batch.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    collect_set,
    lit,
    rank,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from guildhall.llm import arrays
from guildhall.llm.columns import replace_spans, sanitize_text
from guildhall.llm.words import (
    WHITE_SPACE,
    Words,
    hash_ngrams,
    to_code_point_spans,
    split_words,
)
from guildhall.llm.workers import (
    apply_text_udf,
    prepare_workers,
    deduplicate_sorted_batches,
)
from guildhall.operators.joins import join_aggregate
from guildhall.storage.scratch import materialize

LINE_FEEDS = {"line": 1, "paragraph": 2}
SPANS_SCHEMA = "array<struct<start: int, end: int>>"
OCCURRENCES_SCHEMA = (
    "doc_id long, version long, first int, stop int, "
    "passage boolean, unsure boolean, seed long, digest binary"
)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class DedupSettings:
    """The unit of comparison and the minimum length of a duplicate span to remove.

    Duplicate passages of at least ``window_words`` words are removed in full. So are duplicate
    lines of any length, unless ``min_words`` is raised to keep headings and stock phrases.
    ``window_gap``, the maximum number of windows per run, only affects performance.
    """

    unit: Literal["line", "paragraph"] = "line"
    window_words: int = 32
    window_gap: int = 19
    min_words: int = 1


def remove_repeated_text(
    docs: DataFrame, text_col: str = "text", units: DedupSettings = DedupSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, its deduplicated ``text``, and the ``removed`` spans.

    Each span is also in one of two lists: ``passages`` if it contains a duplicate of at least
    ``window_words`` words, or ``lines`` if it consists only of shorter lines or paragraphs.

    Spans are offsets into the original text, and include trailing whitespace unless removing it
    would join two lines. Units are compared word by word, ignoring case. Occurrences are ordered by
    ``doc_id`` (nulls last) and then by position, so duplicates within a document are removed too.
    Rows with the same id and text count as one document and get the same result. Null text stays
    null, a text may end up empty, and other columns are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    sanitized_text = sanitize_text(text_col)
    df = docs.select(
        col("doc_id").cast("long"),
        xxhash64(sanitized_text).alias("version"),
        sanitized_text.alias("text"),
        col(text_col).isNull().alias("no_text"),
    )
    ranges = materialize(
        _find_duplicate_ranges(df, lambda batches: _hash_lines_and_runs(batches, units))
    )
    ambiguous_docs = _with_duplicate_ranges(df, ranges.filter("unsure"), "inner")
    window_ranges = _find_duplicate_ranges(
        ambiguous_docs, lambda batches: _hash_single_windows(batches, units)
    )

    joined = _with_duplicate_ranges(
        df, ranges.filter(~col("unsure")).unionByName(window_ranges), "left"
    )
    n_duplicate_words = aggregate(
        "repeats", lit(0), lambda acc, r: acc + r.stop - r.first
    )
    meets_min_words = n_duplicate_words >= units.min_words
    spans = apply_text_udf(
        spark,
        lambda texts, repeats: _compute_removed_spans(texts, repeats, units),
        f"struct<removed: {SPANS_SCHEMA}, passages: {SPANS_SCHEMA}, lines: {SPANS_SCHEMA}>",
        when(meets_min_words, col("text")).otherwise(""),
        when(meets_min_words, col("repeats")),
    )
    deduped_text = when(
        ~col("no_text"), replace_spans(col("text"), col("spans.removed"))
    )
    return joined.withColumn("spans", spans).select(
        "doc_id", deduped_text.alias("text"), "spans.*"
    )


def _find_duplicate_ranges(
    df: DataFrame, hash_fn: Callable[[Batches], Batches]
) -> DataFrame:
    """Return the ranges from ``hash_fn`` that duplicate an earlier one, plus ``unsure`` runs."""
    sort_keys = asc_nulls_last("doc_id"), "version"
    occurrences = df.sortWithinPartitions(*sort_keys).mapInArrow(
        hash_fn, OCCURRENCES_SCHEMA
    )
    seed = col("seed")
    digest = col("digest")
    unsure = col("unsure")
    resolved_locally = digest.isNull()
    match_window = Window.partitionBy(
        seed,
        when(seed.isNull(), digest),
        when(resolved_locally, F.hash("doc_id", "version")),
    ).orderBy(*sort_keys)
    full_window = match_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    digests_differ = F.min(digest).over(full_window) != F.max(digest).over(full_window)
    is_ambiguous = seed.isNotNull() & (digests_differ | F.max(unsure).over(full_window))
    return (
        occurrences.withColumns(
            {"rank": rank().over(match_window), "unsure": unsure | is_ambiguous}
        )
        .filter(unsure | resolved_locally | (col("rank") > 1))
        .select("doc_id", "version", "first", "stop", "passage", "unsure")
    )


def _with_duplicate_ranges(df: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    """Join each document's ``ranges`` to its rows as a ``repeats`` array column."""
    join_key = struct("doc_id", "version").alias("document")
    repeats_agg = collect_set(struct("first", "stop", "passage")).alias("repeats")
    repeats = ranges.groupBy(join_key).agg(repeats_agg)
    joined = join_aggregate(
        df.withColumn("document", join_key), repeats, "document", how
    )
    # Select id and version from the join key so that these joins share one shuffle of the texts.
    return joined.select("document.*", "text", "no_text", "repeats")


def _hash_lines_and_runs(batches: Batches, units: DedupSettings) -> Batches:
    for batch in deduplicate_sorted_batches(batches, "doc_id", "version"):
        lowercased = pc.utf8_lower(batch["text"])
        words = split_words(lowercased, WHITE_SPACE)
        hashes = words.hashes()
        bounds = np.flatnonzero(
            _is_after_break(lowercased, words, LINE_FEEDS[units.unit])
        )
        for ranges in (
            (bounds[:-1], bounds[1:]),
            _winnow(hashes, words.offsets, units),
        ):
            yield _build_occurrences(batch, hashes, words.offsets, units, *ranges)


def _hash_single_windows(batches: Batches, units: DedupSettings) -> Batches:
    for batch in deduplicate_sorted_batches(batches, "doc_id", "version"):
        words = split_words(pc.utf8_lower(batch["text"]), WHITE_SPACE)
        starts, stops, _ = _to_batch_ranges(batch["repeats"], words.offsets)
        starts = np.sort(
            arrays.concat_ranges(starts, stops - starts - units.window_words + 1)
        )
        stops = starts + units.window_words
        yield _build_occurrences(
            batch, words.hashes(), words.offsets, units, starts, stops
        )


def _build_occurrences(
    batch: pa.RecordBatch,
    hashes: np.ndarray,
    offsets: np.ndarray,
    units: DedupSettings,
    starts: np.ndarray,
    stops: np.ndarray,
    seeds: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Return the batch's first word range per digest, plus its duplicates with a null digest.

    Differing runs that share a seed are ``unsure``, and only the first keeps its seed and digest.
    """
    view = memoryview(hashes)
    digests = [
        xxh3_128_digest(view[a:b]) for a, b in zip(starts.tolist(), stops.tolist())
    ]
    digests = pa.array(digests, pa.binary())
    _, first_indices = arrays.factorize_strings(digests)
    is_passage = stops - starts >= units.window_words
    ranges = starts, stops, is_passage
    duplicates = _merge_word_ranges(
        *(np.delete(field, first_indices) for field in ranges), offsets
    )
    starts, stops, is_passage = (
        np.append(a[first_indices], b) for a, b in zip(ranges, duplicates)
    )

    keyed_rows = np.arange(len(first_indices))
    unsure = np.zeros(len(starts), bool)
    if seeds is not None:
        codes, keyed_rows = arrays.number(seeds[first_indices])
        unsure[: len(first_indices)] = np.bincount(codes)[codes] > 1
    key_indices = np.full(len(starts), -1)
    key_indices[keyed_rows] = first_indices[keyed_rows]
    key_indices = pa.array(key_indices, mask=key_indices < 0)
    seeds = pa.nulls(len(digests), pa.int64()) if seeds is None else pa.array(seeds)
    doc_indices = arrays.find_row_indices(starts, offsets)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "version": batch["version"].take(doc_indices),
            "first": (starts - offsets[doc_indices]).astype(np.int32),
            "stop": (stops - offsets[doc_indices]).astype(np.int32),
            "passage": is_passage,
            "unsure": unsure,
            "seed": seeds.take(key_indices),
            "digest": digests.take(key_indices),
        }
    )


def _to_batch_ranges(
    repeats: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten each text's ``repeats`` into batch-relative word ranges and passage flags."""
    ranges, list_offsets = arrays.from_list_array(repeats)
    base_offsets = offsets[arrays.offsets_to_row_indices(list_offsets)]
    starts, stops = (
        base_offsets + ranges.field(name).to_numpy() for name in ("first", "stop")
    )
    return starts, stops, ranges.field("passage").to_numpy(False)


def _merge_word_ranges(
    starts: np.ndarray, stops: np.ndarray, is_passage: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word ranges, and flag those that contain a passage."""
    merged_starts, merged_stops = arrays.merge_ranges(starts, stops, offsets)
    n_passages = np.bincount(
        arrays.find_row_indices(starts[is_passage], merged_starts),
        minlength=len(merged_starts),
    )
    return merged_starts, merged_stops, n_passages > 0


def _is_after_break(texts: pa.Array, words: Words, min_newlines: int) -> np.ndarray:
    """Flag words that start a text or follow at least ``min_newlines``, plus a trailing True."""
    data, _ = arrays.to_byte_buffer(texts)
    newline_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n"))
    newlines_before = np.bincount(
        words.starts.searchsorted(newline_offsets), minlength=len(words.starts) + 1
    )
    newlines_before[words.offsets] = min_newlines
    return newlines_before >= min_newlines


def _winnow(
    hashes: np.ndarray, offsets: np.ndarray, units: DedupSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word range and seed hash of each run of windows that share a seed.

    A window's seed starts at whichever of its first ``window_gap`` words has the lowest n-gram hash.
    """
    gap = min(units.window_gap, units.window_words)
    seed_words = units.window_words - gap + 1
    rolling_min = hash_ngrams(hashes, min(3, seed_words)) << np.uint64(32)
    rolling_min |= np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < gap:
        step = min(width, gap - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step
    windows = arrays.concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - units.window_words + 1, 0)
    )
    min_positions = rolling_min[windows].astype(np.uint32).astype(np.int64)
    runs = arrays.run_offsets(min_positions)
    seed_starts = min_positions[runs[:-1]]
    seeds = np.zeros(len(runs) - 1, np.uint64)
    for i in range(seed_words):
        seeds = arrays.mix64(seeds) + hashes[seed_starts + i]
    return (
        windows[runs[:-1]],
        windows[runs[1:] - 1] + units.window_words,
        seeds.view(np.int64),
    )


def _compute_removed_spans(
    texts: pa.Array, repeats: pa.Array, units: DedupSettings
) -> pa.Array:
    words = split_words(texts, WHITE_SPACE)
    starts, stops, is_passage = _merge_word_ranges(
        *_to_batch_ranges(repeats, words.offsets), words.offsets
    )
    meets_min_words = stops - starts >= units.min_words
    starts, stops, is_passage = (
        starts[meets_min_words],
        stops[meets_min_words],
        is_passage[meets_min_words],
    )

    data, text_bounds = arrays.to_byte_buffer(texts)
    text_ends = text_bounds[arrays.find_row_indices(starts, words.offsets) + 1]
    whitespace_ends = np.minimum(np.append(words.starts, len(data))[stops], text_ends)
    is_line_start = _is_after_break(texts, words, 1)
    ends = np.where(
        is_line_start[stops] & ~is_line_start[starts],
        words.ends[stops - 1],
        whitespace_ends,
    )
    spans = arrays.to_struct_array(
        **to_code_point_spans(texts, words.starts[starts], ends)
    )

    def collect_spans(mask: np.ndarray) -> pa.Array:
        return arrays.to_list_array(
            spans.filter(mask), starts[mask].searchsorted(words.offsets)
        )

    return arrays.to_struct_array(
        removed=collect_spans(np.ones_like(is_passage)),
        passages=collect_spans(is_passage),
        lines=collect_spans(~is_passage),
    )
