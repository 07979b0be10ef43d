"""Count tokens with a byte-level BPE file from the ``tokenizers`` library, without building ids.

A piece starts as one symbol per byte and each merge removes one, so its token count is its byte
length minus its merge count. Rows are processed independently, without a shuffle, and only one
number per text is returned from Python.
"""

import json
import re
from functools import lru_cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from guildhall.llm.arrays import from_list_array, reduce_rows
from guildhall.llm.columns import sanitize_text
from guildhall.llm.pair_merging import PairMerger, PieceCache
from guildhall.llm.pretokenizer import split_pieces
from guildhall.llm.vocabulary import broadcast_vocabulary
from guildhall.llm.workers import apply_text_udf

CONTEXT_LIMIT = 1024
# Bytes that the tokenizer file maps to themselves; the rest map to code points from 256 upwards.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    text_col: str = "text",
    limit: int = CONTEXT_LIMIT,
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) columns.

    No tokens are added or truncated. A special token's string counts as one token. Null text is
    treated as empty and has zero tokens. All rows are kept, including duplicates, and existing
    columns with the same names are replaced. Raises ``ValueError`` for other tokenizer types.
    """
    spark = docs.sparkSession
    vocab_broadcast = broadcast_vocabulary(spark, tokenizer_file)
    _require_byte_level_bpe(json.loads(vocab_broadcast.value))
    sanitized_text = sanitize_text(text_col)
    n_tokens = apply_text_udf(
        spark,
        lambda texts: _get_token_counter(vocab_broadcast.value).count(texts),
        "long",
        sanitized_text,
    )
    n_bytes = octet_length(sanitized_text).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": n_tokens, "over_limit": n_tokens > limit}
    )


class TokenCounter:
    """Counts the tokens in each text of a batch."""

    def __init__(self, tokenizer_file: bytes):
        spec = json.loads(tokenizer_file)
        vocab = spec["model"]["vocab"]
        extra_code_points = count(256)
        byte_chars = [
            chr(byte if byte in PRINTABLE_BYTES else next(extra_code_points))
            for byte in range(256)
        ]
        pairs = (
            p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]
        )
        merge_rules = [
            (rank, vocab[left], vocab[right], vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        ]
        self._merger = PairMerger([vocab[char] for char in byte_chars], merge_rules)
        self._cache = PieceCache(self._count_pieces)
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len
        )
        self._specials = "|".join(map(re.escape, reversed(special_tokens)))

    def count(self, texts: pa.Array) -> pa.Array:
        if not self._specials:
            return pa.array(self._count_ordinary(texts))
        parts, offsets = from_list_array(pc.split_pattern_regex(texts, self._specials))
        return pa.array(
            reduce_rows(self._count_ordinary(parts), offsets) + np.diff(offsets) - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        pieces = split_pieces(texts)
        counts = np.array(self._cache.look_up(pieces.distinct), np.int64)
        return reduce_rows(counts.take(pieces.codes), pieces.offsets)

    def _count_pieces(self, pieces: list[bytes]) -> list[int]:
        merge_counts, _ = self._merger.merge(pieces)
        return (np.fromiter(map(len, pieces), np.int64) - merge_counts).tolist()


def _require_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only plain byte-level BPE without a normaliser can be counted"
        )


@lru_cache(maxsize=1)
def _get_token_counter(tokenizer_file: bytes) -> TokenCounter:
    """Return the worker's counter, whose cache is reused across tasks."""
    return TokenCounter(tokenizer_file)
