"""Tests for the toxicity and quality models: numerics, held-out accuracy and edge cases."""

from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from guildhall.llm import factorisation, queries, training
from guildhall.llm.quality import drop_low_quality, fit_quality, score_quality
from guildhall.llm.toxicity import FtrlOptimizer, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    make_text,
    table,
    with_conflicting_columns,
)

MODELS = [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]
ROWS = factorisation.SparseRows(
    np.array([0, 2, 3, 1, 2]),
    np.array([1.0, 0.5, -2.0, 3.0, 1.0]),
    np.array([0, 3, 3, 5]),
)


def make_labels(spark, rows):
    return table(spark, "doc_id long, label int", list(rows))


def test_log_odds_match_explicit_pairwise_interactions():
    parameters = np.random.default_rng(1).normal(size=(4, 3))
    expected = []
    for start, end in zip(ROWS.offsets, ROWS.offsets[1:]):
        terms = parameters[ROWS.features[start:end]] * ROWS.values[start:end, None]
        expected.append(
            terms[:, 0].sum() + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        )
    assert factorisation.predict_log_odds(parameters, ROWS) == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    parameters = np.random.default_rng(1).normal(0, 0.3, (4, 3))
    labels = np.array([1, 0, 0])

    def loss(weights):
        log_odds = 0.2 + factorisation.predict_log_odds(weights, ROWS)
        return (np.logaddexp(0, log_odds) - labels * log_odds).sum()

    deltas = 1e-6 * np.eye(parameters.size).reshape(-1, *parameters.shape)
    expected = [
        (loss(parameters + delta) - loss(parameters - delta)) / 2e-6 for delta in deltas
    ]
    _, gradient = factorisation.compute_gradient(parameters, ROWS, labels, 0.2)
    assert gradient.ravel() == pytest.approx(expected, abs=1e-6)


def test_ftrl_weight_stays_zero_until_accumulated_gradient_exceeds_l1():
    optimizer = FtrlOptimizer(alpha=1, beta=1, l1=0.6, l2=0)
    state = np.zeros((2, 2))
    optimizer.learn(state, np.array([0, 1]), np.ones(2), 0, 1)
    assert optimizer.weights(state).tolist() == [0, 0]
    optimizer.learn(state, np.array([0]), np.ones(1), 0, 1)
    assert optimizer.weights(state) == pytest.approx([(1 - 0.6) / (1 + 0.5**0.5), 0])


def test_toxicity_learns_skip_gram_across_shards_and_stays_sparse(spark):
    # "you ... gronk" is an insult made up for the test; the same words in reverse are harmless.
    def make_example(n):
        first, last = ("you", "gronk") if n % 3 == 0 else ("gronk", "you")
        return f"{make_text(20, n)} {first} {make_text(1, -n - 1)} {last} {make_text(20, 1000 + n)}"

    docs = make_documents(spark, list(map(make_example, range(600))))
    labels = make_labels(spark, ((n, int(n % 3 == 0)) for n in range(600)))
    model = fit_toxicity(docs, labels, shard_bytes=50_000)
    scores = model.scores(pa.array(map(make_example, range(600, 900)))).to_pylist()
    assert [score >= training.THRESHOLD for score in scores] == [
        n % 3 == 0 for n in range(300)
    ]
    assert len(model.features) < 1000


def test_toxicity_features_are_not_pruned_without_l1_penalty(spark):
    texts = [" ".join(f"w{n}x{pos}" for pos in range(2000)) for n in range(40)]
    docs = make_documents(spark, texts)
    labels = make_labels(spark, ((n, n % 2) for n in range(40)))
    model = fit_toxicity(
        docs, labels, shard_bytes=300_000, optimiser=FtrlOptimizer(l1=0)
    )
    assert len(model.features) > 200_000
    assert [
        round(score) for score in model.scores(pa.array(texts)).to_pylist()
    ] == 20 * [0, 1]


def test_updates_are_summed_across_shards(spark):
    docs = make_documents(spark, 30 * ["text"])
    labels = make_labels(spark, ((n, 1) for n in range(30)))
    examples = training.sample_examples(docs, labels, 30, 40, text=col("text"))
    step = (
        np.arange(2 * (training.PIECE_VALUES + 1), dtype=np.float32).reshape(2, -1) % 7
    )

    def update_state(local_state, shard):
        local_state += len(shard) * step

    assert examples.shards > 1
    assert np.array_equal(
        examples.total_change(np.ones_like(step), update_state), 30 * step
    )


@pytest.mark.parametrize(
    "query, label, folds, fold, least_recall",
    [
        (queries.toxicity_scores, "toxic", 3, 1, 0.7),
        (queries.quality_scores, "quality", 4, 2, 0.98),
    ],
)
def test_held_out_accuracy(spark, medium_dir, query, label, folds, fold, least_recall):
    labels = queries.read_table(spark, medium_dir, "labels")
    rows = query(spark, medium_dir).join(labels, "doc_id", "left").collect()
    assert len(rows) == queries.read_table(spark, medium_dir, "documents").count()
    for row in rows:
        assert row.held_out == (crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    positive_rates = [
        np.mean([r.predicted for r in rows if r.held_out and r[label] == n])
        for n in (0, 1)
    ]
    assert positive_rates[0] <= 0.1 and positive_rates[1] >= least_recall


@pytest.mark.parametrize(
    "query, label",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_scores_ignore_held_out_labels_language_and_source(
    spark, small_dir, root, query, label
):
    baseline = query(spark, small_dir)
    flipped = when(col("held_out"), 1 - col(label)).otherwise(col(label)).alias(label)
    labels = queries.read_table(spark, small_dir, "labels").join(baseline, "doc_id")
    labels.select("doc_id", flipped).write.parquet(f"{root}/labels.parquet")
    docs = queries.read_table(spark, small_dir, "documents").repartition(3)
    docs.withColumns({"lang": lit("x"), "source": lit("y")}).write.parquet(
        f"{root}/documents.parquet"
    )
    scores = [row.score for row in collect_sorted(baseline)]
    assert [row.score for row in collect_sorted(query(spark, root))] == pytest.approx(
        scores, abs=1e-6
    )


def test_sample_is_bounded_and_deduplicated_by_id(spark):
    docs = make_documents(
        spark, 2 * [make_text(5, n) for n in range(200)], 2 * [None, *range(1, 200)]
    )
    label_rows = [(n, label) for n in [None, *range(200)] for label in (0, 1, None, 7)]
    examples = training.sample_examples(
        docs, make_labels(spark, label_rows), 30, 300, text=col("text")
    )
    rows = examples.rows.collect()
    assert len({row.text for row in rows}) == len(rows) == 30
    assert {row.label for row in rows} == {0.5} and examples.shards > 1


@pytest.mark.parametrize("fit, score", MODELS)
def test_fits_and_scores_edge_case_rows(spark, fit, score):
    texts = [*EDGE_CASE_TEXTS, make_text(300_000, 1), "no id", "no id"]
    ids = [*range(len(texts) - 2), None, None]
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids), "score", "predicted", "inputs"
    )
    rows = collect_sorted(
        score(docs, fit(docs, make_labels(spark, ((n, n % 2) for n in range(8)))))
    )
    assert [row.text for row in rows] == texts
    assert all(0 <= row.score <= 1 and row.label == "extra" for row in rows)
    assert rows[0].score == rows[1].score and rows[-1] == rows[-2]


@pytest.mark.parametrize("fit, score", MODELS)
def test_empty_training_set_gives_neutral_score(spark, fit, score):
    model = fit(make_documents(spark, []), make_labels(spark, []))
    assert score(make_documents(spark, []), model).collect() == []
    [row] = score(make_documents(spark, ["any text"]), model).collect()
    assert row.score == pytest.approx(0.5, abs=0.01) and row.predicted == 0


def test_quality_learns_nonlinear_feature_interaction(spark):
    docs = make_documents(spark, ["verse" if n % 2 else "table" for n in range(2000)])
    docs = docs.withColumn("genre", when(col("doc_id") % 4 < 2, "poem"))
    positive_ids = {n for n in range(2000) if n % 4 in (1, 2)}
    labels = make_labels(spark, ((n, int(n in positive_ids)) for n in range(1900)))
    filtered = drop_low_quality(
        docs, fit_quality(docs, labels, metadata=["genre"], shard_bytes=5000)
    )
    assert (
        filtered.columns == docs.columns
        and {row.doc_id for row in filtered.collect()} == positive_ids
    )
