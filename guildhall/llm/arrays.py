"""NumPy utilities for ragged arrays, stored as flat values plus row boundary ``offsets``."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert ``n`` row lengths to ``n + 1`` offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values within each row."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def merge_ranges(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent index ranges within each row."""
    size = offsets[-1] + 1
    coverage = np.cumsum(
        np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
    )
    return find_true_runs(coverage[:-1] > 0, offsets)


def find_row_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the row index for each of the given positions in the flat values."""
    return np.searchsorted(offsets, positions, "right") - 1


def number(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize integers, returning codes in order of appearance and each code's first index.

    Sorting uses a fifth of the memory of a hash table when most values are distinct.
    """
    order = np.argsort(values)
    runs = run_offsets(values[order])
    first_indices = reduce_rows(order, runs, np.minimum)
    codes = np.bincount(first_indices, minlength=len(values))
    codes[order] = np.repeat(np.cumsum(codes)[first_indices] - 1, np.diff(runs))
    return codes, np.sort(first_indices)


def factorize_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Factorize strings, returning codes in order of appearance and each code's first index."""
    codes = strings.dictionary_encode().indices.to_numpy()
    return codes, run_offsets(np.maximum.accumulate(codes))[:-1]


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    runs = run_offsets(values)
    return values[runs[:-1]], np.diff(runs)


def count_values_per_row(
    row_indices: np.ndarray, values: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct values per row, counts and offsets. Values must fit in 32 bits."""
    pairs, counts = count_values(
        row_indices.astype(np.int64) << 32 | values.astype(np.int64)
    )
    return (
        pairs & 0xFFFFFFFF,
        counts,
        lengths_to_offsets(np.bincount(pairs >> 32, minlength=n_rows)),
    )


def reduce_rows(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each row with ``ufunc`` (sum by default). Empty rows reduce to zero."""
    reduced = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    reduced[nonempty_rows] = ufunc.reduceat(values, offsets[nonempty_rows])
    return reduced


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def to_byte_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def from_byte_buffer(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from bytes and offsets. Inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array for a Spark array column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return flat values and offsets, treating null lists as empty. Inverts ``to_list_array``."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array for a Spark struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def code_point_offsets(data: bytes) -> np.ndarray:
    """Return the byte offset of each code point in UTF-8 data."""
    return np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
