"""Vectorised word splitting that avoids creating a Python object per token."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from guildhall.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    code_point_offsets,
    lengths_to_offsets,
    find_row_indices,
    mix64,
    find_true_runs,
)

WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOWERCASE_TABLE = bytes(range(256)).lower()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, in order of appearance."""

    distinct: pa.Array
    """The distinct words, as bytes."""
    codes: np.ndarray
    """Each word's index in ``distinct``."""
    offsets: np.ndarray
    """The index of each text's first word."""
    starts: np.ndarray
    """Each word's start byte offset in the concatenated texts."""
    ends: np.ndarray
    """Each word's end byte offset (exclusive)."""

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return hash_strings(self.distinct)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH3 hash of each string's bytes."""
    return np.fromiter(
        map(xxh3_64_intdigest, strings.to_numpy(False)), np.uint64, len(strings)
    )


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts into non-empty words on the ASCII ``separators``, lowercasing A-Z."""
    data, text_offsets = to_byte_buffer(texts)
    is_word_byte = bytes(byte not in separators for byte in range(256))
    starts, ends = find_true_runs(
        np.frombuffer(data.translate(is_word_byte), bool), text_offsets
    )
    word_bytes = data.translate(_LOWERCASE_TABLE, separators)
    encoded = from_byte_buffer(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets, starts, ends)


def to_code_point_spans(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> dict[str, np.ndarray]:
    """Convert batch-wide byte ranges to per-text ``start`` and ``end`` code point offsets."""
    data, text_offsets = to_byte_buffer(texts)
    char_offsets = code_point_offsets(data)
    text_starts = char_offsets.searchsorted(
        text_offsets[find_row_indices(starts, text_offsets)]
    )
    return {
        "start": (char_offsets.searchsorted(starts) - text_starts).astype(np.int32),
        "end": (char_offsets.searchsorted(ends) - text_starts).astype(np.int32),
    }


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each word, ignoring text boundaries."""
    padded = np.append(hashes, np.zeros(n - 1, np.uint64))
    ngram_hashes = hashes
    for shift in range(1, n):
        ngram_hashes = mix64(ngram_hashes)
        ngram_hashes += padded[shift : shift + len(hashes)]
    return ngram_hashes


def split_unicode_words(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of Unicode letters, marks and digits."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return split_words(pc.utf8_lower(cleaned), NON_ALPHANUMERIC_BYTES)
