"""An FM-index over integer symbols with vectorized batch queries.

Based on Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The wavelet
tree is stored level by level, as in Claude, Navarro and Ordóñez, "The Wavelet Matrix" (2015).
"""

import numpy as np

from deedmill.llm.arrays import lengths_to_offsets
from deedmill.llm.suffix_array import build_suffix_array


class BitVector:
    """A packed bit vector that stores the cumulative popcount before each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - int(self._ones_before[-1])

    def probe(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank (the number of set bits before it)."""
        word_indices = positions >> 6
        words = self._words[word_indices]
        mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        return (words & mask) != 0, self._ones_before[word_indices] + np.bitwise_count(
            words & (mask - 1)
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per bit position, least significant bit first.

    Each level moves the symbols with a zero bit to the front, so the leaves are in sorted order.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """For each position, count all smaller symbols plus earlier occurrences of its symbol.

        If ``symbols`` is omitted, use the symbol stored at each position.
        """
        for level, bit_vector in enumerate(self._levels):
            bits, ones_before = bit_vector.probe(positions)
            if symbols is not None:
                bits = symbols & (1 << level)
            positions = np.where(
                bits, bit_vector.n_zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of positive integer symbols, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 8):
        suffix_array = np.concatenate([[len(symbols)], build_suffix_array(symbols)])
        is_sampled = suffix_array % sample_every == 0
        self._n_rows = len(suffix_array)
        self._largest = symbols.max(initial=0)
        self._transform = WaveletTree(
            np.append(symbols, 0).astype(np.uint32)[suffix_array - 1]
        )
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each pattern ``symbols[end - length : end]``.

        Returns the first row whose suffix starts with the pattern, and the number of such rows.
        """
        row_bounds = np.zeros((2, len(ends)), np.int64)
        row_bounds[1] = self._n_rows
        active = np.arange(len(ends))
        for step in range(1, lengths.max(initial=0) + 1):
            active = active[
                (lengths[active] >= step)
                & (row_bounds[0, active] < row_bounds[1, active])
            ]
            query_symbols = symbols[ends[active] - step]
            in_alphabet = (query_symbols > 0) & (query_symbols <= self._largest)
            row_bounds[:, active[~in_alphabet]] = 0
            active = active[in_alphabet]
            row_bounds[:, active] = self._transform.rank(
                row_bounds[:, active], query_symbols[in_alphabet]
            )
        return row_bounds[0], row_bounds[1] - row_bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the position of each row's suffix by following the LF mapping to a sampled row."""
        positions = np.empty_like(rows)
        active, steps = np.arange(len(rows)), 0
        while len(active):
            is_sampled, sample_indices = self._sampled.probe(rows)
            positions[active[is_sampled]] = (
                self._samples[sample_indices[is_sampled]] + steps
            )
            active = active[~is_sampled]
            rows = self._transform.rank(rows[~is_sampled])
            steps = steps + 1
        return positions
