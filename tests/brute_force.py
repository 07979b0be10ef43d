"""Brute-force reference implementations for verifying the optimized jobs."""

import numpy as np


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance in code points."""
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def network_scores(orders: list[tuple[int, int]]) -> dict[int, float]:
    """Solve directly for each craftsman's PageRank, given a (craftsman, customer) pair per order."""
    craftsmen, customers = (
        sorted({order[side] for order in orders}) for side in (0, 1)
    )
    adjacency = np.zeros((len(craftsmen), len(customers)))
    for craftsman, customer in orders:
        adjacency[craftsmen.index(craftsman), customers.index(customer)] += 1
    transition = (adjacency / adjacency.sum(axis=0)) @ (
        adjacency.T / adjacency.sum(axis=1)
    )
    size = len(craftsmen)
    scores = np.linalg.solve(
        np.eye(size) - 0.85 * transition, np.full(size, 0.15) / size
    )
    return dict(zip(craftsmen, scores))
