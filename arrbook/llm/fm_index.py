"""An FM-index over a sequence of integer symbols, with vectorized search for batches of patterns.

Based on Ferragina and Manzini, "Opportunistic data structures with applications" (2000).
"""

import numpy as np

from arrbook.llm.tasks import sizes_to_offsets


class BitVector:
    """A packed bit vector with a cumulative popcount per machine word for constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )


class WaveletTree:
    """Rank and access queries over symbols, using the wavelet matrix layout (one bit vector per level)."""

    def __init__(self, symbols: np.ndarray) -> None:
        alphabet_size = int(symbols.max()) + 1
        symbols = symbols.astype(np.min_scalar_type(alphabet_size))
        self._levels = []
        for bit in range((alphabet_size - 1).bit_length()):
            is_set = (symbols & (1 << bit)) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        leaf_starts = np.flatnonzero(
            np.concatenate([[True], symbols[1:] != symbols[:-1]])
        )
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position. Every symbol must occur in the sequence."""
        for bit, level in enumerate(self._levels):
            positions = self._descend(level, positions, (symbols >> bit) & 1 == 1)
        return positions - self._leaf_starts[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros(len(positions), np.int64)
        for bit, level in enumerate(self._levels):
            is_set = level.get(positions)
            symbols |= is_set.astype(np.int64) << bit
            positions = self._descend(level, positions, is_set)
        return symbols, positions - self._leaf_starts[symbols]

    @staticmethod
    def _descend(
        level: BitVector, positions: np.ndarray, go_right: np.ndarray
    ) -> np.ndarray:
        ones_before = level.rank(positions)
        return np.where(go_right, level.zeros + ones_before, positions - ones_before)


class FMIndex:
    """The Burrows-Wheeler transform of positive ``symbols``, sampling every ``sample_rate``-th suffix position."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._counts = np.bincount(text)
        self._first_row = sizes_to_offsets(self._counts)
        is_sampled = suffix_array % sample_rate == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the suffix array range ``[low, high)`` of each pattern, using backward search.

        Each pattern is a slice of the symbol array ``patterns``. Its range is empty if it does not occur.
        """
        safe_symbols = np.where(
            (patterns > 0) & (patterns < len(self._counts)), patterns, 0
        )
        unknown_before = sizes_to_offsets(
            (safe_symbols == 0) | (self._counts[safe_symbols] == 0)
        )
        active = np.flatnonzero(
            unknown_before[starts + lengths] == unknown_before[starts]
        )
        bounds = np.zeros((2, len(starts)), np.int64)
        bounds[1, active] = self._first_row[-1]
        n_matched = 0
        while len(active):
            n_matched += 1
            symbols = patterns[starts[active] + lengths[active] - n_matched]
            bounds[:, active] = self._first_row[symbols] + self._transform.rank(
                symbols, bounds[:, active]
            )
            active = active[
                (bounds[0, active] < bounds[1, active]) & (lengths[active] > n_matched)
            ]
        return bounds

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by following the LF mapping to the nearest sample."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._transform.access(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must end in a unique zero sentinel.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied.
    """
    n_bits = max(len(text), int(text.max())).bit_length()
    rank = text.astype(np.int32)
    suffix_array = np.arange(len(text))
    rows = suffix_array.copy()
    positions = suffix_array.copy()
    prefix_len = 1
    while len(rows):
        keys = rank[positions].astype(np.int64) << n_bits | rank.take(
            positions + prefix_len, mode="clip"
        )
        keys, positions = _sort_by_key(keys, positions, n_bits)
        suffix_array[rows] = positions
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[positions] = np.maximum.accumulate(rows * is_group_start[:-1])
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        rows = rows[tied]
        positions = positions[tied]
        prefix_len = 2 * prefix_len
    return suffix_array


def _sort_by_key(
    keys: np.ndarray, positions: np.ndarray, n_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. Pack them into one int64 when they fit, which is several times faster than argsort."""
    if 3 * n_bits <= 63:
        packed = np.sort(keys << n_bits | positions)
        return packed >> n_bits, packed & ((1 << n_bits) - 1)
    order = np.argsort(keys)
    return keys[order], positions[order]
