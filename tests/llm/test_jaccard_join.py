"""Tests for near-duplicate clustering, checked against a brute-force pairwise comparison."""

from collections import Counter
from dataclasses import replace
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from guildhall.llm import jaccard_join
from guildhall.llm.arrays import lengths_to_offsets
from guildhall.llm.divide_skip import InvertedIndex, merge_skip
from guildhall.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_similarity_components,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    make_text,
    with_conflicting_columns,
    words,
)

TINY_TASKS = JoinSettings(
    shard_nodes=8, probes_per_task=10, crowded_holders=12, bucket_bytes=20_000
)
WEIGHTED_SETS = st.lists(
    st.tuples(st.sets(st.integers(0, 30), min_size=1), st.integers(1, 5)),
    min_size=1,
    max_size=12,
)


def brute_force_clusters(texts, shingle_size=5, threshold_percent=80):
    """Return each text's index, shingle count, connected component and number of links."""
    shingles = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingles.append({tuple(tokens[pos : pos + shingle_size]) for pos in starts})
    components, link_counts = list(range(len(texts))), Counter()
    for (i, a), (j, b) in combinations(enumerate(shingles), 2):
        if a and 100 * len(a & b) >= threshold_percent * len(a | b):
            link_counts.update([i, j])
            low, high = sorted((components[i], components[j]))
            components = [
                low if component == high else component for component in components
            ]
    return [
        (n, len(shingles[n]), components[n], link_counts[n]) for n in range(len(texts))
    ]


def apply_random_edits(original, num_edits, rng):
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 1)] = words(
            rng.randint(0, 1), rng.getrandbits(30)
        )
    return edited


@pytest.fixture(scope="module")
def texts():
    """Build near-duplicate clusters, a chain, texts sharing a passage, and threshold cases."""
    rng = Random(1)
    corpus = [*EDGE_CASE_TEXTS, "ONE", "a b", "a  B", "É b", "é b", "x " * 9, "x " * 5]
    for seed, (length, copies) in enumerate([(90, 70), (60, 30), (200, 4), (12, 6)]):
        original = words(length, seed)
        corpus += [
            " ".join(apply_random_edits(original, rng.randint(0, 4), rng))
            for _ in range(copies)
        ]
    chain_words = words(300, 10)
    corpus += [" ".join(chain_words[start : start + 80]) for start in range(0, 200, 7)]
    corpus += [
        f"{make_text(rng.randint(1, 20), 100 + n)} {make_text(60, 11)}"
        for n in range(40)
    ]
    corpus += [make_text(count, 12) for count in (84, 104)] + [
        make_text(count, 13) for count in (83, 104)
    ]
    corpus += 100 * [make_text(30, 14)]
    rng.shuffle(corpus)
    return corpus


@settings(max_examples=300, deadline=None, database=None)
@given(lists=WEIGHTED_SETS, needed=st.integers(1, 25), low=st.integers(0, 10))
def test_merge_skip_and_index_search_match_brute_force(lists, needed, low):
    totals = [
        sum(weight for postings, weight in lists if n in postings) for n in range(31)
    ]
    expected = [(n, total) for n, total in enumerate(totals) if total >= needed]
    weights = [weight for _, weight in lists]
    assert (
        list(merge_skip([sorted(postings) for postings, _ in lists], weights, needed))
        == expected
    )

    doc_tokens = [
        [token for token, (postings, _) in enumerate(lists) if n in postings]
        for n in range(31)
    ]
    index = InvertedIndex(
        np.array(sum(doc_tokens, [])), lengths_to_offsets(list(map(len, doc_tokens)))
    )
    query = np.arange(-1, len(lists) + 1), np.array([9, *weights, 9])
    matches = index.search(*query, needed, range(low, 28))
    assert list(zip(*matches)) == [pair for pair in expected if low <= pair[0] < 28]


def test_components_are_exact_when_every_group_is_split(spark, texts, many_tasks):
    rows = collect_sorted(
        find_similarity_components(make_documents(spark, texts), settings=TINY_TASKS)
    )
    assert list(map(tuple, rows)) == [
        expected[:3] for expected in brute_force_clusters(texts)
    ]


@pytest.mark.parametrize("width, percent", [(5, 80), (2, 55)])
def test_every_link_is_counted_once(spark, texts, width, percent):
    join_settings = replace(TINY_TASKS, width=width, percent=percent)
    result = find_similarity_components(
        make_documents(spark, texts), settings=join_settings, count_links=True
    )
    assert list(map(tuple, collect_sorted(result))) == brute_force_clusters(
        texts, width, percent
    )


def test_large_near_duplicate_cluster_avoids_pairwise_search(spark, monkeypatch):
    route_counts = []
    original_search = jaccard_join._search

    def search_spy(indexed, nodes, routes, *args, **kwargs):
        route_counts.append(routes.count())
        return original_search(indexed, nodes, routes, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "_search", search_spy)
    rng, original = Random(2), words(150, 1)
    near_duplicates = [
        " ".join(apply_random_edits(original, 1, rng)) for _ in range(1500)
    ]
    result = find_similarity_components(
        make_documents(spark, near_duplicates), settings=JoinSettings(shard_nodes=16)
    )
    assert {row.component_id for row in result.collect()} == {0}
    assert sum(route_counts) <= len(near_duplicates)


def test_keeps_one_row_per_component(spark):
    long_text = make_text(200_000, 1)
    short_text = make_text(50, 2)
    rows = [
        (7, long_text),
        (3, long_text + " end"),
        (5, short_text),
        (5, short_text),
        (5, short_text.upper() + " x"),
    ]
    rows += [
        (5, short_text + " y"),
        (None, short_text),
        (None, "alone"),
        (8, None),
        (9, None),
        (9, None),
    ]
    ids, texts = map(list, zip(*rows))
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids), "component_id", "leads", "node"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row.doc_id for row in collect_sorted(deduplicated)] == [3, 5, 5, 8, 9, None]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_table_without_words_has_no_links(spark, texts):
    rows = collect_sorted(find_similarity_components(make_documents(spark, texts)))
    assert list(map(tuple, rows)) == [(n, 0, n) for n in range(len(texts))]
