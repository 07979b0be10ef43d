"""Byte-pair encoding (BPE) merges for pre-tokenized pieces, with a bounded result cache.

Each piece is stored as a linked list of symbols indexed by byte position, with candidate pairs in a
heap, so merging n bytes takes O(n log n). Pieces of similar length are merged in vectorized batches.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd

from guildhall.llm import arrays

MAX_CACHED_PIECES = 200_000
MAX_CACHED_PIECE_LENGTH = 64
TOMBSTONE = -1
NO_RANK = (1 << 31) - 1
# One vectorized step costs as much as this many scalar merges. The other two size the batch arrays.
MIN_VECTORIZED_PIECES = 32
MIN_HEAP_DEPTH = 4
MAX_BATCH_POSITIONS = 1 << 17


class PairMerger:
    """Applies ``(rank, left, right, merged)`` BPE rules to pieces, using zero-based symbol IDs."""

    def __init__(self, byte_symbols: list[int], rules: list[tuple[int, int, int, int]]):
        self._byte_symbols = np.array(byte_symbols)
        self._rank_of = {left << 32 | right: rank for rank, left, right, _ in rules}
        # Vectorized rank lookup. Unknown pairs get index -1, which selects the trailing NO_RANK.
        self._pairs = pd.Index(np.fromiter(self._rank_of, np.int64))
        self._ranks = np.array([*self._rank_of.values(), NO_RANK])
        ranks, _, _, merged = np.array(rules, np.int64).reshape(-1, 4).T
        self._joined = np.full(ranks.max(initial=0) + 1, TOMBSTONE)
        self._joined[ranks] = merged

    def merge(
        self,
        pieces: Sequence[bytes],
        min_vectorized_pieces: int = MIN_VECTORIZED_PIECES,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no rule applies.

        Returns the merge count per piece and, for each byte of each piece, the symbol starting at
        that position or ``TOMBSTONE``.
        """
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = arrays.lengths_to_offsets(lengths)
        merge_counts = np.zeros_like(lengths)
        symbols = self._byte_symbols.take(np.frombuffer(b"".join(pieces), np.uint8))
        for depth, batch in _batch_by_length(lengths):
            if len(batch) >= min_vectorized_pieces:
                positions = arrays.concat_ranges(starts[batch], lengths[batch])
                merge_counts[batch], symbols[positions] = self._in_step(
                    symbols[positions], lengths[batch], depth
                )
            else:
                for i in batch:
                    positions = slice(starts[i], starts[i + 1])
                    merge_counts[i], symbols[positions] = self._alone(
                        symbols[positions].tolist()
                    )
        return merge_counts, symbols

    def _alone(self, initial_symbols: list[int]) -> tuple[int, list[int]]:
        get_rank = self._rank_of.get
        size = len(initial_symbols)
        merge_count = 0
        symbols = [*initial_symbols, TOMBSTONE]
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            (rank, pos)
            for pos in range(size - 1)
            if (rank := get_rank(symbols[pos] << 32 | symbols[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            right = next_pos[pos]
            if get_rank(symbols[pos] << 32 | symbols[right]) != rank:
                continue
            merged = self._joined.item(rank)
            predecessor = prev_pos[pos]
            successor = next_pos[right]
            symbols[pos], symbols[right] = merged, TOMBSTONE
            next_pos[pos], prev_pos[successor] = successor, pos
            merge_count += 1
            if (rank := get_rank(symbols[predecessor] << 32 | merged)) is not None:
                heappush(heap, (rank, predecessor))
            if (rank := get_rank(merged << 32 | symbols[successor])) is not None:
                heappush(heap, (rank, pos))
        return merge_count, symbols[:-1]

    def _in_step(
        self, initial_symbols: np.ndarray, lengths: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge a batch of pieces, each padded to ``2 ** depth`` with at least one ``TOMBSTONE``."""
        active, merge_counts = np.arange(len(lengths)), np.zeros_like(lengths)
        positions = np.arange(len(lengths) << depth)
        next_pos = np.roll(positions, -1)
        prev_pos = np.roll(positions, 1)
        occupied = arrays.concat_ranges(active << depth, lengths)
        symbols = np.full(len(positions), TOMBSTONE)
        symbols[occupied] = initial_symbols

        def get_ranks(pos: np.ndarray) -> np.ndarray:
            return self._ranks[
                self._pairs.get_indexer(symbols[pos] << 32 | symbols[next_pos[pos]])
            ]

        ranks = np.full(len(positions), NO_RANK)
        ranks[occupied] = get_ranks(occupied)
        heaps = _TournamentHeaps(ranks, depth)
        while len(active):
            rank, pos = heaps.tops(active)
            active, rank, pos = (
                values[rank != NO_RANK] for values in (active, rank, pos)
            )
            right = next_pos[pos]
            symbols[pos], symbols[right] = self._joined[rank], TOMBSTONE
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            merge_counts[active] += 1
            changed = np.append(prev_pos[pos], pos)
            ranks = np.append(get_ranks(changed), np.full(len(right), NO_RANK))
            heaps.rerank(np.append(changed, right), ranks)
        return merge_counts, symbols[occupied]


class _TournamentHeaps:
    """One tournament heap per ``2 ** depth`` ranks; each node holds the minimum of its children.

    The shape is fixed, so entries are updated in place and all heaps sift in the same passes.
    """

    def __init__(self, ranks: np.ndarray, depth: int):
        self._levels = [ranks << 32 | np.arange(len(ranks))]
        for _ in range(depth):
            self._levels.append(
                np.minimum(self._levels[-1][::2], self._levels[-1][1::2])
            )

    def tops(self, heap_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank and its leftmost position for each of the given heaps."""
        entries = self._levels[-1][heap_indices]
        return entries >> 32, entries & 0xFFFFFFFF

    def rerank(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self._levels[0][positions] = entries = ranks << 32 | positions
        for children, parents in pairwise(self._levels):
            entries = np.minimum(entries, children[positions ^ 1])
            positions = positions >> 1
            parents[positions] = entries


def _batch_by_length(lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield bounded batches of piece indices, each with a heap depth that leaves a spare slot."""
    depths = np.maximum(np.frexp(lengths)[1], MIN_HEAP_DEPTH)
    for depth in np.flatnonzero(np.bincount(depths)).tolist():
        indices = np.flatnonzero(depths == depth)
        max_batch_size = max(MAX_BATCH_POSITIONS >> depth, 1)
        for batch in np.array_split(indices, -(-len(indices) // max_batch_size)):
            yield depth, batch


class PieceCache[T](dict[bytes, T]):
    """A cache that computes values on a miss. It stores only short pieces and clears when full."""

    def __init__(
        self,
        compute: Callable[[list[bytes]], Iterable[T]],
        capacity: int = MAX_CACHED_PIECES,
    ):
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def look_up(self, pieces: Sequence[bytes]) -> list[T]:
        """Return the value for each piece, computing all cache misses in one batch."""
        values = list(map(self.get, pieces))
        missing_indices = [i for i, value in enumerate(values) if value is None]
        missing_pieces = [pieces[i] for i in missing_indices]
        for i, piece, value in zip(
            missing_indices, missing_pieces, self._compute(missing_pieces), strict=True
        ):
            values[i] = value
            if len(piece) <= MAX_CACHED_PIECE_LENGTH:
                if len(self) >= self._capacity:
                    self.clear()
                self[piece] = value
        return values
