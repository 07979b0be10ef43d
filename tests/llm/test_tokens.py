"""Tests for token encoding, decoding and counting against the tiktoken and tokenizers libraries."""

import json
from base64 import b64decode, b64encode
from hashlib import sha256
from itertools import accumulate, pairwise
from random import Random
from struct import pack

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from guildhall.llm import byte_bpe, queries
from guildhall.llm.pair_merging import TOMBSTONE, PairMerger, PieceCache
from guildhall.llm.pretokenizer import split_pieces
from guildhall.llm.token_counts import TokenCounter, count_tokens
from guildhall.llm.vocabulary import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    get_query_plan,
    make_text,
    table,
    with_conflicting_columns,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [
    *"''stdml  \n\t\u00a0\x1c\x00aé1٣½!😀S\u0301",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
]
TRICKY_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
TRICKY_BATCHES = st.lists(TRICKY_TEXTS, min_size=1)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "it's<|endoftext|> they'll",
    "a" * 30_000,
    make_text(250_000, 1),
]
thorough_settings = settings(max_examples=300, deadline=None, database=None)


@pytest.fixture(scope="module")
def rank_file():
    return vocabulary_path(queries.RANK_FILE)


@pytest.fixture(scope="module")
def tokenizer_file():
    return vocabulary_path(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoding(rank_file):
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library_count(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def codec(rank_file):
    return byte_bpe.Codec(rank_file.read_bytes())


@pytest.fixture(scope="module")
def counter(tokenizer_file):
    return TokenCounter(tokenizer_file.read_bytes())


@thorough_settings
@given(texts=TRICKY_BATCHES)
def test_pretokenizer_matches_reference_regex(texts):
    distinct_pieces, codes, offsets = split_pieces(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        pieces = [piece.decode() for piece in distinct_pieces[codes[start:end]]]
        assert pieces == regex.findall(PATTERN, text)


@thorough_settings
@given(texts=TRICKY_BATCHES | st.lists(st.text(), min_size=1))
def test_batch_encoding_and_counts_match_reference_libraries(
    codec, counter, encoding, library_count, texts
):
    ids = codec.encode(pa.array(texts)).field("token_ids")
    assert ids.to_pylist() == [encoding.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]
    assert counter.count(pa.array(texts)).to_pylist() == list(map(library_count, texts))


@thorough_settings
@given(
    pieces=st.lists(st.lists(st.integers(0, 1), max_size=70).map(bytes)),
    ranks=st.permutations(range(7)),
    fewest_in_step=st.sampled_from([1, 10**6]),
)
def test_sequential_and_batched_merges_match_brute_force(pieces, ranks, fewest_in_step):
    pairs = [(0, 0), (0, 1), (1, 0), (2, 2), (3, 0), (1, 4), (2, 3)]
    rules = {
        pair: (rank, merged_id)
        for merged_id, (pair, rank) in enumerate(zip(pairs, ranks), 2)
    }

    def brute_force_merge(symbols):
        while candidates := [
            (*rules[p], i) for i, p in enumerate(pairwise(symbols)) if p in rules
        ]:
            _, merged_id, i = min(candidates)
            symbols[i : i + 2] = [merged_id]
        return symbols

    merger = PairMerger(
        [0, 1], [(rank, *pair, merged_id) for pair, (rank, merged_id) in rules.items()]
    )
    merge_counts, symbols = merger.merge(pieces, fewest_in_step)
    expected = [brute_force_merge(list(piece)) for piece in pieces]
    assert symbols[symbols != TOMBSTONE].tolist() == sum(expected, [])
    assert merge_counts.tolist() == [
        len(piece) - len(merged) for piece, merged in zip(pieces, expected)
    ]


def test_pieces_of_varying_length_match_reference_libraries(
    codec, counter, encoding, library_count
):
    rng = Random(1)
    texts = [
        " ".join("".join(rng.choices("aaeetnsé語", k=size)) for _ in range(40))
        for size in range(1, 140)
    ]
    ids = codec.encode(pa.array(texts)).field("token_ids")
    assert ids.to_pylist() == [encoding.encode_ordinary(text) for text in texts]
    assert counter.count(pa.array(texts)).to_pylist() == list(map(library_count, texts))


def test_piece_in_vocabulary_encodes_without_intermediate_merges():
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    lines = (b"%s %d" % (b64encode(token), rank) for rank, token in enumerate(tokens))
    ids = (
        byte_bpe.Codec(b"\n".join(lines))
        .encode(pa.array(["abc", "abcd"]))
        .field("token_ids")
    )
    assert ids.to_pylist() == [[256], list(b"abcd")]


@pytest.mark.parametrize(
    "sample, group", [("a", r"\p{L}"), ("1", r"\p{N}"), ("\n", r"\s")]
)
def test_character_classes_match_tiktoken_for_all_code_points(sample, group):
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    class_filter = tiktoken.Encoding(
        "own", pat_str=group, mergeable_ranks=byte_ranks, special_tokens={}
    )
    offsets = split_pieces(
        pa.array([sample + char for char in characters])
    ).offsets.tolist()
    class_members = [
        char
        for char, start, end in zip(characters, offsets, offsets[1:])
        if end - start == 1
    ]
    assert "".join(class_members) == class_filter.decode(
        class_filter.encode_ordinary("".join(characters))
    )


def test_edge_case_and_long_texts_round_trip_with_offsets(spark, rank_file, encoding):
    docs = with_conflicting_columns(
        make_documents(spark, TEXTS), "token_ids", "token_offsets", "decoded"
    )
    rows = collect_sorted(byte_bpe.decode(byte_bpe.encode(docs, rank_file), rank_file))
    for text, row in zip(TEXTS, rows, strict=True):
        assert row.token_ids == encoding.encode_ordinary(text or "")
        byte_lengths = map(len, encoding.decode_tokens_bytes(row.token_ids))
        assert row.token_offsets == [0, *accumulate(byte_lengths)][:-1]
        assert (row.text, row.decoded, row.key) == (
            text,
            (text or "").encode(),
            "extra",
        )


def test_unknown_ids_decode_as_null(spark, rank_file):
    id_lists = [None, [], [0], [0, 50256], [-1], [None], [10**9]]
    tokens_df = table(
        spark, "doc_id long, token_ids array<int>", list(enumerate(id_lists))
    )
    decoded = [
        row.decoded for row in collect_sorted(byte_bpe.decode(tokens_df, rank_file))
    ]
    assert decoded == [b"", b"", b"!", None, None, None, None]


def test_invalid_utf8_encodes_as_replacement_character(spark, rank_file, encoding):
    # The 0xff byte is intentionally invalid UTF-8.
    docs = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    [row] = byte_bpe.encode(docs, rank_file).select("token_ids").collect()
    assert row.token_ids == encoding.encode_ordinary("a\ufffdb")


def test_edge_case_and_long_texts_are_counted_without_truncation(
    spark, tokenizer_file, library_count
):
    texts = [*TEXTS, " a" * 1024, " a" * 1025]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "n_tokens", "n_bytes", "over_limit"
    )
    rows = collect_sorted(count_tokens(docs, tokenizer_file))
    assert [row.n_tokens for row in rows] == list(map(library_count, texts))
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]
    assert [row.over_limit for row in rows[-2:]] == [False, True]


@pytest.mark.parametrize("ids", [[], [None, None, 1, 1]])
def test_preserves_row_count_for_empty_input_and_duplicate_rows(
    spark, rank_file, tokenizer_file, ids
):
    docs = make_documents(spark, ["same"] * len(ids), ids)
    assert len(
        byte_bpe.decode(byte_bpe.encode(docs, rank_file), rank_file).collect()
    ) == len(ids)
    assert len(count_tokens(docs, tokenizer_file).collect()) == len(ids)


def test_encode_tokenizes_once_without_shuffle(spark, small_dir, rank_file, capsys):
    docs = queries.read_table(spark, small_dir, "documents")
    plan = get_query_plan(byte_bpe.encode(docs, rank_file), capsys)
    assert plan.count("apply(") == 1 and "Exchange" not in plan


def test_rejects_unsupported_tokenizer(spark, tokenizer_file, tmp_path):
    spec = json.loads(tokenizer_file.read_text()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (unsupported_file := tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_documents(spark, ["text"]), unsupported_file)


def test_cache_does_not_exceed_capacity():
    cache = PieceCache(lambda pieces: map(len, pieces), capacity=3)
    for _ in range(2):
        assert cache.look_up([b"x" * size for size in range(100)]) == list(range(100))
        assert len(cache) <= 3


def test_queries_match_reference_libraries(spark, medium_dir, encoding, library_count):
    texts = (
        pq.read_table(f"{medium_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    encoded_rows = collect_sorted(queries.token_round_trip(spark, medium_dir))
    count_rows = collect_sorted(queries.document_token_counts(spark, medium_dir))
    for text, encoded_row, count_row in zip(
        texts, encoded_rows, count_rows, strict=True
    ):
        ids = encoding.encode_ordinary(text)
        packed = pack(f"<{len(ids)}I", *ids)
        digests = (sha256(data).hexdigest() for data in (packed, text.encode()))
        assert encoded_row[1:] == (len(ids), *digests)
        assert count_row.n_tokens == library_count(text)
