"""Byte-level BPE encoding and decoding using a tiktoken-format rank file.

Both operations are row-wise and need no shuffle. Each batch is pre-tokenized into pieces with
vectorized scans. Each distinct piece is merged once per worker, and the cached results are gathered
by array lookups.
"""

from base64 import b64decode
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from guildhall.llm import arrays
from guildhall.llm.columns import sanitize_text
from guildhall.llm.pair_merging import TOMBSTONE, PairMerger, PieceCache
from guildhall.llm.pretokenizer import split_pieces
from guildhall.llm.vocabulary import broadcast_vocabulary
from guildhall.llm.workers import apply_text_udf, prepare_workers

TOKENS_SCHEMA = "struct<token_ids: array<int>, token_offsets: array<int>>"


def encode(docs: DataFrame, rank_file: str | Path, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``token_offsets``, the starting UTF-8 byte offset of each token.

    Special token strings are encoded as ordinary text. Null or empty text produces no tokens, and
    long text is never truncated. All rows are preserved, including duplicates, and existing
    columns with the output names are overwritten.
    """
    ranks = broadcast_vocabulary(docs.sparkSession, rank_file)
    tokens = apply_text_udf(
        docs.sparkSession,
        lambda texts: _get_codec(ranks.value).encode(texts),
        TOKENS_SCHEMA,
        sanitize_text(text_col),
    )
    return docs.withColumns(
        {"token_ids": tokens.token_ids, "token_offsets": tokens.token_offsets}
    )


def decode(
    docs: DataFrame, rank_file: str | Path, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids to bytes, adding or overwriting the ``decoded`` column.

    The column is binary because a token sequence may start or end mid-character. Tokens ``i`` to
    ``j`` decode to the text's bytes from ``token_offsets[i]`` to ``token_offsets[j + 1]``. A null
    list decodes to empty bytes, and a list containing a null or unknown id decodes to null.
    """
    prepare_workers(docs.sparkSession)
    ranks = broadcast_vocabulary(docs.sparkSession, rank_file)

    @arrow_udf("binary")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return _get_codec(ranks.value).decode(ids)

    return docs.withColumn("decoded", decode_batch(token_ids_col))


def round_trip(
    docs: DataFrame, rank_file: str | Path, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in a single worker; chaining ``encode`` and ``decode`` would use two.

    Adds or overwrites ``token_ids``, ``decoded`` and ``packed_ids``. The packed ids are
    little-endian unsigned 32-bit integers, matching the training shard format.
    """
    ranks = broadcast_vocabulary(docs.sparkSession, rank_file)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        codec = _get_codec(ranks.value)
        id_lists = codec.encode(texts).field("token_ids")
        ids, offsets = arrays.from_list_array(id_lists)
        packed = arrays.from_byte_buffer(
            ids.to_numpy().astype("<u4").tobytes(), offsets * 4
        )
        return arrays.to_struct_array(
            token_ids=id_lists,
            decoded=codec.decode(id_lists),
            packed_ids=packed.cast(pa.binary()),
        )

    fields = {"token_ids": "array<int>", "decoded": "binary", "packed_ids": "binary"}
    schema = ", ".join(map(" ".join, fields.items()))
    result = apply_text_udf(
        docs.sparkSession, round_trip_batch, schema, sanitize_text(text_col)
    )
    return docs.withColumns({name: result[name] for name in fields})


class Codec:
    """Batch BPE encoder and decoder. Each rank file line holds a Base64 token and its rank."""

    def __init__(self, rank_file: bytes):
        lines = filter(None, map(bytes.split, rank_file.splitlines()))
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        merge_rules = [
            (rank, ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._merger = PairMerger(
            [ranks[bytes([byte])] for byte in range(256)], merge_rules
        )
        tokens = [b""] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._unknown = len(tokens) - 1
        self._tokens = pa.array(tokens, pa.large_binary())
        self._widths = np.array([len(token) for token in tokens])
        self._whole = {token: np.int32(rank).tobytes() for token, rank in ranks.items()}
        self._cache = PieceCache(self._merge)

    def encode(self, texts: pa.Array) -> pa.Array:
        pieces = split_pieces(texts)
        merged = pa.array(self._cache.look_up(pieces.distinct), pa.large_binary())
        packed, piece_offsets = arrays.to_byte_buffer(merged.take(pieces.codes))
        ids = np.frombuffer(packed, np.int32)
        offsets = piece_offsets[pieces.offsets] // ids.itemsize
        starts = arrays.lengths_to_offsets(self._widths.take(ids))
        token_offsets = starts[:-1] - np.repeat(starts[offsets[:-1]], np.diff(offsets))
        return arrays.to_struct_array(
            token_ids=arrays.to_list_array(ids, offsets),
            token_offsets=arrays.to_list_array(token_offsets.astype(np.int32), offsets),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = arrays.from_list_array(id_lists)
        ids = ids.fill_null(self._unknown).to_numpy()
        ids = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        data, starts = arrays.to_byte_buffer(self._tokens.take(ids))
        has_invalid_id = arrays.reduce_rows(
            starts[1:] == starts[:-1], offsets, np.logical_or
        )
        decoded = arrays.from_byte_buffer(data, starts[offsets]).cast(pa.binary())
        return decoded.take(pa.array(np.arange(len(id_lists)), mask=has_invalid_id))

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Return each piece's token ids, packed into one bytes object to keep cache entries small.

        A piece in the vocabulary maps directly to its token, even if no merges produce it.
        """
        _, symbols = self._merger.merge(pieces)
        token_positions = np.flatnonzero(symbols != TOMBSTONE)
        ids = symbols[token_positions].astype(np.int32)
        offsets = token_positions.searchsorted(
            arrays.lengths_to_offsets(np.fromiter(map(len, pieces), np.int64))
        )
        packed = arrays.from_byte_buffer(ids.tobytes(), offsets * ids.itemsize)
        return list(map(self._whole.get, pieces, packed.to_numpy(False)))


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes) -> Codec:
    """Return the per-worker codec, so its piece cache is reused across tasks."""
    return Codec(rank_file)
