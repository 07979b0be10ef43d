"""Exact top-k by inner product, with the three-phase uniform threshold (Cao and Wang, PODC 2004).

The dimensions are split into groups, each with a list that ranks the rows by partial score.

1. Each list contributes its top rows as candidates. The k-th highest total among a query's
   candidates is a safe cutoff, since k rows are known to reach it.
2. The cutoff is split evenly across the lists, and each reports the entries that meet its
   threshold. Rows that no list reports, or whose upper bound is below the cutoff, are pruned.
3. The remaining rows are scored exactly and ranked.

The work is partitioned into tiles, each pairing a block of queries with a block of rows, so neither
side has to fit in one task. A tile holds all the lists for its rows, so lookups need no shuffle.
Each query produces a few rows per tile between phases, and about k in total after them.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from guildhall.llm import arrays
from guildhall.llm.workers import prepare_workers
from guildhall.storage.scratch import materialize_with_metrics

BLOCK_ROWS = 4096
QUERY_BATCH_SIZE = 128
LOOKUP_BATCH_SIZE = 8192
INT64_INFO = np.iinfo(np.int64)

CandidateSelector = Callable[["ScoreLists"], np.ndarray]


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, NaN or infinite."""
    all_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k_inner_products(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    lists: int = 2,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` top rows per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Rows in which either is null are
    dropped, and other columns are ignored. A query never matches rows with its own id. Ties go to
    the smaller id. Duplicate queries each get their own results, and duplicate rows each get their
    own rank. Shorter vectors are zero-padded, and scores are clamped to the int64 range.
    """
    prepare_workers(rows.sparkSession)
    queries, n_query_blocks = _split_into_blocks(queries, "query_block", block_rows)
    rows, n_row_blocks = _split_into_blocks(rows, "row_block", block_rows)

    def rank_candidates(
        query_df: DataFrame, selector: CandidateSelector, limit: int
    ) -> DataFrame:
        def group_by_tile(df: DataFrame, other_block_col: str, n_blocks: int):
            block_ids = explode(sequence(lit(0), lit(n_blocks - 1)))
            return df.withColumn(other_block_col, block_ids).groupBy(
                "query_block", "row_block"
            )

        matches = (
            group_by_tile(query_df, "row_block", n_row_blocks)
            .cogroup(group_by_tile(rows, "query_block", n_query_blocks))
            .applyInArrow(
                lambda left, right: _search_tile(left, right, lists, selector, limit),
                "handle long, query_id long, vec_id long, score long",
            )
        )
        rank_window = Window.partitionBy("handle").orderBy(desc("score"), "vec_id")
        return matches.withColumn("rank", row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )

    unbounded_queries = queries.withColumn("cutoff", lit(None).cast("long"))
    tile_limit = min(k, 2 * k // n_row_blocks + 1)
    candidates = rank_candidates(
        unbounded_queries, partial(ScoreLists.heads, depth=k), tile_limit
    )
    cutoffs = candidates.filter(F.col("rank") == k).select(
        "handle", F.col("score").alias("cutoff")
    )
    top_k = rank_candidates(
        queries.join(cutoffs, "handle", "left"), ScoreLists.within_reach, k
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _split_into_blocks(
    vectors: DataFrame, block_col: str, block_rows: int
) -> tuple[DataFrame, int]:
    """Assign rows to blocks by hashing a unique row id, so that duplicates can't cause skew."""
    indexed, metrics = materialize_with_metrics(
        vectors.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        )
        .dropna()
        .withColumn("handle", monotonically_increasing_id()),
        rows=F.count("*"),
    )
    n_blocks = metrics["rows"] // block_rows + 1
    block_id = pmod(xxhash64("handle"), lit(n_blocks)).cast("int")
    return indexed.withColumn(block_col, block_id), n_blocks


@dataclass(frozen=True)
class ScoreLists:
    """Partial score lists for a query batch over a block of rows. A cell is a (query, row) pair."""

    queries: np.ndarray
    rows: np.ndarray
    count: int
    cutoffs: np.ndarray

    def heads(self, depth: int) -> np.ndarray:
        """Return the top ``depth`` cells of each list, plus one to allow for a self-match."""
        kth = max(len(self.rows) - depth - 1, 0)
        offsets = np.arange(len(self.queries))[:, None] * len(self.rows)
        top_cells = [
            np.argpartition(scores, kth)[:, kth:] + offsets for scores in self._scores()
        ]
        return arrays.count_values(np.ravel(top_cells))[0]

    def within_reach(self) -> np.ndarray:
        """Return cells that pass any list's threshold and whose upper bound reaches the cutoff."""
        thresholds = -(-self.cutoffs // self.count) - 1
        cells, margins = [], []
        for scores in self._scores():
            hits = np.flatnonzero(scores > thresholds[:, None])
            cells.append(hits)
            margins.append(scores.ravel()[hits] - thresholds[hits // len(self.rows)])
        order = np.argsort(cells := np.concatenate(cells), kind="stable")
        runs = arrays.run_offsets(cells[order])
        cells = cells[order[runs[:-1]]]
        total_margin = arrays.reduce_rows(np.concatenate(margins)[order], runs)
        return cells[
            total_margin
            >= (self.cutoffs - self.count * thresholds)[cells // len(self.rows)]
        ]

    def totals(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute exact scores for the given pairs of query and row indices."""
        totals = np.zeros(len(rows), self.rows.dtype)
        for start in range(0, len(rows), LOOKUP_BATCH_SIZE):
            batch = slice(start, start + LOOKUP_BATCH_SIZE)
            totals[batch] = np.einsum(
                "ij,ij->i", self.queries[queries[batch]], self.rows[rows[batch]]
            )
        if totals.dtype == object:
            totals = totals.clip(INT64_INFO.min, INT64_INFO.max)
        return totals.astype(np.int64)

    def _scores(self) -> Iterator[np.ndarray]:
        for dims in np.array_split(np.arange(self.rows.shape[1]), self.count):
            yield self.queries[:, dims] @ self.rows[:, dims].T


def _search_tile(
    query_block: pa.Table,
    row_block: pa.Table,
    lists: int,
    selector: CandidateSelector,
    limit: int,
) -> pa.Table:
    """Return each query's top ``limit`` candidates from ``selector``, with their exact scores."""
    query_ids = query_block["vec_id"].to_numpy()
    row_ids = row_block["vec_id"].to_numpy()
    queries, rows, min_score = _build_matrices(
        query_block["vector"], row_block["vector"]
    )
    raw_cutoffs = query_block["cutoff"].to_pylist()
    cutoffs = [
        min_score if c in (None, INT64_INFO.min) else max(c, min_score)
        for c in raw_cutoffs
    ]
    cutoffs = np.array([min(c, 1 - min_score) for c in cutoffs], rows.dtype)

    matches = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(queries) if len(rows) else 0, QUERY_BATCH_SIZE):
        batch = slice(start, start + QUERY_BATCH_SIZE)
        score_lists = ScoreLists(queries[batch], rows, lists, cutoffs[batch])
        query_idx, row_idx = np.divmod(selector(score_lists), len(rows))
        scores = score_lists.totals(query_idx, row_idx)
        is_valid = (query_ids[batch][query_idx] != row_ids[row_idx]) & (
            scores >= score_lists.cutoffs[query_idx]
        )
        query_idx = query_idx[is_valid]
        row_idx = row_idx[is_valid]
        scores = scores[is_valid]
        order = np.lexsort((row_ids[row_idx], ~scores, query_idx))
        top_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < limit
        ]
        matches.append(
            np.stack([start + query_idx[top_idx], row_idx[top_idx], scores[top_idx]])
        )

    query_idx, row_idx, scores = np.hstack(matches)
    columns = (
        query_block["handle"].take(query_idx),
        query_ids[query_idx],
        row_ids[row_idx],
        scores,
    )
    return pa.table(list(columns), ["handle", "query_id", "vec_id", "score"])


def _build_matrices(
    *vector_cols: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return both matrices in the fastest dtype that keeps sums exact, and a score lower bound."""
    ragged = [arrays.from_list_array(col) for col in vector_cols]
    n_dims = max(int(np.diff(offsets).max(initial=1)) for _, offsets in ragged)
    matrices, bound = [], n_dims
    for values, offsets in ragged:
        matrix = np.zeros((len(offsets) - 1, n_dims), np.int64)
        matrix[np.arange(n_dims) < np.diff(offsets)[:, None]] = values.fill_null(
            0
        ).to_numpy()
        matrices.append(matrix)
        bound *= max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))
    dtype = np.float32 if bound < 2**22 else np.float64 if bound < 2**51 else object
    return *(matrix.astype(dtype) for matrix in matrices), -bound
