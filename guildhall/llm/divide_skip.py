"""T-occurrence search over weighted posting lists using DivideSkip (Li, Lu and Lu, ICDE 2008).

Any record that meets a query's threshold must appear in at least one of its short posting lists.
The short lists are merged with a heap, skipping records that can't reach the threshold, and only
the resulting candidates are looked up in the long lists.
"""

from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

from guildhall.llm.arrays import offsets_to_row_indices

# Coefficient from the paper that controls how many posting lists are treated as long.
MU = 0.0085


class InvertedIndex:
    """Maps terms to posting lists of zero-based record ids, given each record's terms (``names``)."""

    def __init__(self, names: np.ndarray, offsets: np.ndarray):
        self._stride = len(offsets)
        self._names, term_indices = np.unique(names, return_inverse=True)
        self._postings = np.sort(
            term_indices * self._stride + offsets_to_row_indices(offsets)
        )
        self._members = self._postings % self._stride

    def search(
        self, names: np.ndarray, weights: np.ndarray, needed: int, id_range: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids in ``id_range`` with total matched weight >= ``needed``, and the totals."""
        term_indices = self._names.searchsorted(names)
        starts = self._postings.searchsorted(
            term_indices * self._stride + id_range.start
        )
        ends = self._postings.searchsorted(term_indices * self._stride + id_range.stop)
        matched_terms = np.flatnonzero(
            (self._names.take(term_indices, mode="clip") == names) & (starts < ends)
        )
        if weights[matched_terms].sum() < needed:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)

        longest_first = matched_terms[np.argsort((starts - ends)[matched_terms])]
        bounds = zip(starts[longest_first].tolist(), ends[longest_first].tolist())
        posting_lists = [self._members[start:end] for start, end in bounds]
        weights = weights[longest_first]
        max_long_weight = min(
            needed - 1, needed / (MU * log2(len(posting_lists[0])) + 1)
        )
        n_long = int(np.cumsum(weights).searchsorted(max_long_weight, "right"))

        short_lists = [postings.tolist() for postings in posting_lists[n_long:]]
        merged = merge_skip(
            short_lists, weights[n_long:].tolist(), needed - int(weights[:n_long].sum())
        )
        candidates, totals = np.array(list(merged), np.int64).reshape(-1, 2).T.copy()
        for postings, weight in zip(
            posting_lists[: n_long if len(candidates) else 0], weights.tolist()
        ):
            probed_ids = postings.take(postings.searchsorted(candidates), mode="clip")
            totals[probed_ids == candidates] += weight
        return candidates[totals >= needed], totals[totals >= needed]


def merge_skip(
    posting_lists: list[list[int]], weights: list[int], needed: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(id, total)`` for each record whose posting list weights sum to at least ``needed``.

    Each posting list must be sorted and non-empty.
    """
    heap = [
        (postings[0], list_index) for list_index, postings in enumerate(posting_lists)
    ]
    heapify(heap)
    while heap:
        min_id, popped, total = heap[0][0], [], 0
        while heap and heap[0][0] == min_id:
            popped.append(list_index := heappop(heap)[1])
            total += weights[list_index]
        if total >= needed:
            yield min_id, total
            target_id = min_id + 1
        else:
            # Skip records that appear only in lists whose combined weight is below the threshold.
            while heap and total + weights[heap[0][1]] < needed:
                popped.append(list_index := heappop(heap)[1])
                total += weights[list_index]
            if not heap:
                return
            target_id = heap[0][0]
        for list_index in popped:
            postings = posting_lists[list_index]
            if postings[-1] >= target_id:
                heappush(heap, (postings[bisect_left(postings, target_id)], list_index))
