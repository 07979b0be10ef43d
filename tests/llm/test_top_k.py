"""Tests for exact top-k search against a brute-force reference."""

from math import inf, nan
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from guildhall.llm.top_k import ScoreLists, quantize, top_k_inner_products
from tests.llm.corpus import collect_sorted, table, with_conflicting_columns


def brute_force_top_k(queries, rows, k):
    results = []
    for query_id, query in (entry for entry in queries if None not in entry):
        candidates = [
            (i, vector)
            for i, vector in rows
            if None not in (i, vector) and i != query_id
        ]
        exact_scores = (
            (sum(a * b for a, b in zip(query, vector)), i) for i, vector in candidates
        )
        ranked = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), i) for score, i in exact_scores
        )
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


def search(spark, queries, rows, k, **options):
    input_dfs = (
        table(spark, "vec_id long, vector array<long>", records)
        for records in (queries, rows)
    )
    input_dfs = (
        with_conflicting_columns(df, "handle", "cutoff", "score", "rank")
        for df in input_dfs
    )
    return sorted(map(tuple, top_k_inner_products(*input_dfs, k, **options).collect()))


@pytest.mark.parametrize(
    "reach, lists", [(1, 2), (40, 3), (10**6, 1), (10**8, 9), (10**12, 2)]
)
def test_matches_brute_force_for_ties_and_large_values(spark, reach, lists):
    rng = Random(reach)
    rows = [(n, [rng.randint(-reach, reach) for _ in range(7)]) for n in range(300)]
    rows = [(n, rows[0][1] if n % 3 == 0 else vector) for n, vector in rows]
    queries = rows[::2]
    actual = search(spark, queries, rows, 5, lists=lists, block_rows=70)
    assert actual == brute_force_top_k(queries, rows, 5)


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [0, 0]),
        (2, [-1, -2]),
        (2, [-1, -2]),
        (3, [5]),
        (4, []),
        (5, None),
        (None, [9, 9]),
    ]
    assert search(spark, rows, rows, 20, block_rows=2) == brute_force_top_k(
        rows, rows, 20
    )


@pytest.mark.parametrize(
    "queries, rows", [([], []), ([(1, [1])], []), ([], [(1, [1])])]
)
def test_returns_no_rows_when_either_input_is_empty(spark, queries, rows):
    assert search(spark, queries, rows, 3) == []


def test_uniform_threshold_keeps_top_k_and_prunes_most_candidates():
    rng = np.random.default_rng(1)
    queries = rng.integers(-20, 20, (10, 32))
    rows = rng.integers(-20, 20, (5000, 32))
    scores = queries @ rows.T
    cutoffs = np.sort(scores)[:, -5]
    candidates = ScoreLists(queries, rows, 2, cutoffs).within_reach()
    assert set(np.flatnonzero(scores >= cutoffs[:, None])) <= set(candidates)
    assert len(candidates) < scores.size / 20


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001, 0.02], [], None, [1.0, None], [nan], [inf], [-inf]]
    vectors_df = table(spark, "doc_id long, x array<float>", list(enumerate(vectors)))
    actual = collect_sorted(vectors_df.withColumn("x", quantize(col("x"), 64)))
    assert [row.x for row in actual] == [[32, -1, 1], [], None, None, None, None, None]
