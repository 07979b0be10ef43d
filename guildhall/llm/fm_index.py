"""An FM-index over a sequence of integers (Ferragina and Manzini, FOCS 2000).

The index stores a sampled suffix array and the Burrows-Wheeler transform. The transform is held in
a wavelet tree, laid out level by level as a wavelet matrix (Claude and Navarro, SPIRE 2012). All
operations are vectorized, so each step processes thousands of patterns at once.
"""

import numpy as np

from guildhall.llm import arrays

SAMPLE_RATE = 16
NO_SYMBOL = -1


class BitVector:
    """Bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = arrays.lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def probe(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank (the number of set bits before it)."""
        words = self._words[positions >> 6]
        mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        return words & mask != 0, self._before[positions >> 6] + np.bitwise_count(
            words & mask - 1
        )


class WaveletTree:
    """Sequence with per-symbol rank queries. Each level stably partitions the last by one bit."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        symbols = symbols.astype(np.min_scalar_type(alphabet_size))
        self._levels = []
        for bit in range((alphabet_size - 1).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the number of smaller symbols plus each symbol's count before ``positions``."""
        for bit, level in enumerate(self._levels):
            _, ranks = level.probe(positions)
            positions = np.where(
                symbols >> bit & 1, level.zeros + ranks, positions - ranks
            )
        return positions

    def own_sorted_place(self, positions: np.ndarray) -> np.ndarray:
        """Return ``sorted_place`` for the symbols stored at ``positions`` (the LF mapping)."""
        for level in self._levels:
            is_set, ranks = level.probe(positions)
            positions = np.where(is_set, level.zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """Full-text index over symbols in ``[1, alphabet_size)``. The original text isn't stored."""

    def __init__(self, text: np.ndarray, alphabet_size: int):
        terminated_text = np.append(text, 0)
        suffix_array = build_suffix_array(terminated_text)
        self._size = len(terminated_text)
        self._transform = WaveletTree(terminated_text[suffix_array - 1], alphabet_size)
        is_sampled = suffix_array % SAMPLE_RATE == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and start position of every match.

        Each pattern is a row of at least one symbol, right-padded with ``NO_SYMBOL``.
        """
        candidates = np.arange(len(patterns))
        bounds = np.repeat([[0], [self._size]], len(patterns), axis=1)
        for column in reversed(range(patterns.shape[1])):
            symbols = patterns[candidates, column]
            next_bounds = self._transform.sorted_place(symbols, bounds)
            bounds = np.where(symbols == NO_SYMBOL, bounds, next_bounds)
            has_match = bounds[0] < bounds[1]
            candidates = candidates[has_match]
            bounds = bounds[:, has_match]
        counts = bounds[1] - bounds[0]
        return np.repeat(candidates, counts), self._locate(
            arrays.concat_ranges(bounds[0], counts)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by following the LF mapping to a sample."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled, sample_indices = self._sampled.probe(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_indices[is_sampled]] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.own_sorted_place(rows[~is_sampled])
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text terminated by a unique zero sentinel.

    Uses prefix doubling (Larsson and Sadakane, 2007): each pass sorts only the suffixes still tied.
    """
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_length = 63 // symbol_bits
    padded = np.pad(text, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << symbol_bits | padded[offset : offset + size]

    suffix_array = np.arange(size)
    tied = np.arange(size)
    ranks = np.zeros(size, np.int64)
    while len(tied):
        order = np.argsort(keys)
        suffix_array[tied] = sorted_suffixes = suffix_array[tied[order]]
        runs = arrays.run_offsets(keys[order])
        lengths = np.diff(runs)
        ranks[sorted_suffixes] = np.repeat(tied[runs[:-1]], lengths)
        tied_runs = np.flatnonzero(lengths > 1)
        tied = tied[arrays.concat_ranges(runs[tied_runs], lengths[tied_runs])]
        keys = (
            ranks[suffix_array[tied]] * size + ranks[suffix_array[tied] + prefix_length]
        )
        prefix_length *= 2
    return suffix_array
