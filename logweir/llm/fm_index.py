"""An FM-index over a sequence of integer symbols, with vectorized multi-pattern search."""

import numpy as np

from logweir.llm import arrays

# Terminates each text in the sequence. Patterns never contain it, so matches cannot span texts.
SENTINEL = 0
SAMPLE_INTERVAL = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. An earlier ``SENTINEL`` sorts before a later one.

    The sequence must end with ``SENTINEL``. Each pass doubles the compared prefix length and
    re-sorts only the suffixes that are still tied.
    """
    n_symbols = len(symbols)
    order = np.empty(n_symbols, np.int64)
    ranks = np.empty(n_symbols, np.int64)
    slots = suffixes = np.arange(n_symbols)
    keys = np.where(symbols == SENTINEL, suffixes, symbols.astype(np.int64) + n_symbols)
    prefix_length = 1
    while len(slots):
        keys, sort_indices = arrays.sort_with_indices(keys)
        suffixes = suffixes.take(sort_indices)
        is_group_start = arrays.is_run_start(keys)
        group_starts = np.maximum.accumulate(slots * is_group_start)
        order[slots], ranks[suffixes] = suffixes, group_starts

        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots = slots.take(tied)
        suffixes = suffixes.take(tied)
        keys = group_starts.take(tied) * n_symbols + ranks.take(
            suffixes + prefix_length
        )
        prefix_length *= 2
    return order


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._ones_before = arrays.lengths_to_offsets(
            np.bitwise_count(self._words).astype(np.int64)
        )
        self.zeros = len(bits) - self._ones_before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (self._words[positions >> 6] & self._bit(positions)) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        lower_bits = self._words[word_idx] & (self._bit(positions) - 1)
        return self._ones_before[word_idx] + np.bitwise_count(lower_bits)

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next level, where zeros are stably partitioned before ones."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)

    @staticmethod
    def _bit(positions: np.ndarray) -> np.ndarray:
        return np.uint64(1) << (positions & 63).astype(np.uint64)


class WaveletTree:
    """A wavelet tree in matrix layout: one bit vector per level instead of one per node.

    Levels run from the least to the most significant bit, so the leaves are in symbol order and a
    top-down traversal yields the number of smaller symbols plus the symbol's rank.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max(initial=0)).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, count all smaller symbols plus equal ones before the given position."""
        for level, bits in enumerate(self._levels):
            positions = bits.descend(positions, symbols & (1 << level))
        return positions

    def own_sorted_rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the ``sorted_rank`` of the symbol stored at each position."""
        for bits in self._levels:
            positions = bits.descend(positions, bits.get(positions))
        return positions


class FMIndex:
    """A Burrows-Wheeler transform stored as a wavelet tree, plus a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_every: int = SAMPLE_INTERVAL):
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        # Sample the start of every text so that locating a match never crosses a SENTINEL.
        is_sampled = (suffixes % sample_every == 0) | (bwt == SENTINEL)
        self._length = len(symbols)
        self._highest = symbols.max(initial=SENTINEL)
        self._preceding = WaveletTree(bwt)
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def occurrences(
        self, patterns: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and start position of every match.

        Pattern ``i`` is the first ``lengths[i]`` symbols of row ``i`` and must not be empty.
        """
        low, high = self._backward_search(patterns, lengths)
        return arrays.run_indices(high - low), self._locate(
            arrays.concat_ranges(low, high - low)
        )

    def _backward_search(self, patterns: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the suffix array interval of the suffixes that start with each pattern."""
        bounds = np.repeat([[0], [self._length]], len(lengths), axis=1)
        active, n_matched = np.arange(len(lengths)), 0
        while len(active):
            n_matched += 1
            symbols = patterns[active, lengths[active] - n_matched]
            in_alphabet = (symbols > SENTINEL) & (symbols <= self._highest)
            low, high = (
                self._preceding.sorted_rank(symbols, bounds[:, active]) * in_alphabet
            )
            bounds[:, active] = low, high
            active = active[(low < high) & (lengths[active] > n_matched)]
        return bounds

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by LF-mapping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._is_sampled.get(rows)
            samples = self._samples[self._is_sampled.rank(rows[is_sampled])]
            positions[pending[is_sampled]] = samples + steps
            pending = pending[~is_sampled]
            rows = self._preceding.own_sorted_rank(rows[~is_sampled])
            steps += 1
        return positions
