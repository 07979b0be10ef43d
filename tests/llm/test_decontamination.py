"""Tests for the FM-index and benchmark contamination search, checked against a brute-force scan."""

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from guildhall.llm.decontamination import (
    OverlapSettings,
    cut_benchmark_passages,
    drop_contaminated,
    find_contamination,
)
from guildhall.llm.fm_index import NO_SYMBOL, FmIndex, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    make_text,
    table,
    with_conflicting_columns,
)

SYMBOLS = st.sampled_from([1, 1, 1, 2, 3, 256])


def make_benchmark(spark, items):
    return table(spark, "item_id long, text string", items)


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_scan(text, items, ngram_size):
    """Return the word count, the matched word count and the ids of the matching benchmark items."""
    tokens = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        width = min(ngram_size, len(item))
        ngrams = {
            tuple(item[pos : pos + width]) for pos in range(len(item) - width + 1)
        } - {()}
        for pos in range(len(tokens)):
            if tuple(tokens[pos : pos + width]) in ngrams:
                matched_positions.update(range(pos, pos + width))
                matched_ids.add(item_id)
    return len(tokens), len(matched_positions), sorted(map(str, matched_ids - {None}))


@settings(max_examples=200, deadline=None, database=None)
@given(
    part=st.lists(SYMBOLS, max_size=70),
    times=st.integers(1, 4),
    phrases=st.lists(st.lists(SYMBOLS, min_size=1, max_size=4), max_size=8),
)
def test_fm_index_finds_all_occurrences(part, times, phrases):
    text = part * times
    terminated_text = [*text, 0]
    expected_suffix_array = sorted(
        range(len(terminated_text)), key=lambda n: terminated_text[n:]
    )
    assert (
        build_suffix_array(np.array(terminated_text)).tolist() == expected_suffix_array
    )

    padded = np.array(
        [(pattern + 3 * [NO_SYMBOL])[:4] for pattern in phrases], int
    ).reshape(-1, 4)
    matches = FmIndex(np.array(text, int), 257).find(padded)
    assert sorted(zip(*matches)) == [
        (phrase_index, pos)
        for phrase_index, phrase in enumerate(phrases)
        for pos in range(len(text))
        if text[pos : pos + len(phrase)] == phrase
    ]


@pytest.mark.parametrize(
    "overlap",
    [OverlapSettings(5), OverlapSettings(5, shard_bytes=500, block_bytes=200)],
)
def test_contamination_matches_brute_force_regardless_of_sharding(spark, overlap):
    rng = Random(1)

    def make_random_text(length):
        tokens = rng.choices(["a", "A", "b", "é", "É", "7"], k=length)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in tokens)

    items = [(n, make_random_text(rng.randint(3, 9))) for n in range(20)]
    items += [
        items[0],
        (0, make_random_text(4)),
        (None, make_random_text(3)),
        (30, None),
        (31, "?!"),
        (32, "One"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(rng.randint(1, 120)) for _ in range(150)),
    ]
    docs = make_documents(spark, texts)
    benchmark = make_benchmark(spark, items)
    rows = collect_sorted(find_contamination(docs, benchmark, overlap=overlap))
    assert [(r.n_words, r.n_hit, r.item_ids) for r in rows] == [
        brute_force_scan(t, items, 5) for t in texts
    ]
    for row in rows:
        assert row.contaminated == (row.n_hit > 0 and 20 * row.n_hit >= row.n_words)
        for span in row.spans:
            expected = split_words(row.text)[span.first_word :][: span.n_words]
            assert split_words(row.text[span.start : span.end]) == expected


def test_contamination_threshold_is_five_percent_of_words(spark):
    item = make_text(13, 0)
    fragments = item.split(" ", 1)
    texts = [
        f"{make_text(247, 1)} {item}",
        f"{make_text(248, 1)} {item}",
        *fragments,
        None,
        "x " * 300_000,
    ]
    docs = (
        make_documents(spark, 2 * texts, 2 * [0, 1, 2, 3, 4, None])
        .coalesce(1)
        .sort("doc_id")
    )
    docs = with_conflicting_columns(docs, "contaminated", "n_hit", "spans")
    benchmark = with_conflicting_columns(
        make_benchmark(spark, [(1, item), (2, "x " * 20)])
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert [row.doc_id for row in collect_sorted(clean_docs)] == [
        1,
        1,
        2,
        2,
        3,
        3,
        4,
        4,
    ]
    assert collect_sorted(find_contamination(docs, benchmark))[-1].n_hit == 300_000


def test_benchmark_is_tokenized_only_on_executors(spark, monkeypatch):
    # Workers import the library separately, so this removes the function only on the driver.
    monkeypatch.delattr("guildhall.llm.decontamination.split_words")
    items = [(n, make_text(20, n)) for n in range(4)]
    docs = make_documents(spark, [text for _, text in items])
    benchmark = make_benchmark(spark, items)
    rows = collect_sorted(
        find_contamination(docs, benchmark, overlap=OverlapSettings(block_bytes=80))
    )
    assert [(row.n_hit, row.item_ids) for row in rows] == [
        (20, [str(n)]) for n in range(4)
    ]


def test_removes_benchmark_passages_from_text(spark):
    docs = make_documents(spark, ["😀 Two, three! four", None, "two"])
    rows = collect_sorted(
        cut_benchmark_passages(docs, make_benchmark(spark, [(1, "two three")]))
    )
    assert [row.text for row in rows] == ["😀 ! four", None, "two"]


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    [row] = find_contamination(
        make_documents(spark, ["a b"]), make_benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)
