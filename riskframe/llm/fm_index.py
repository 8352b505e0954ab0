"""An FM-index over the word ids of one shard (Ferragina and Manzini, 2000). All queries are vectorised."""

from __future__ import annotations

import numpy as np

from riskframe.llm.arrays import is_run_start, in_duplicate_run, lengths_to_offsets
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``symbols`` must end with a unique 0 sentinel."""
    size = len(symbols)
    bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // bits
    padded = np.append(symbols, np.zeros(prefix_length, symbols.dtype))
    key = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        key = key << bits | padded[offset : offset + size]
    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        sort_indices = np.argsort(key)
        order[slots] = suffixes = suffixes[sort_indices]
        run_starts = is_run_start(key[sort_indices])
        rank[suffixes] = np.maximum.accumulate(slots * run_starts)
        is_tied = in_duplicate_run(run_starts)
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        key = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


class BitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )

    def follow(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions through a stable partition of zeros before ones, into the side selected by ``bits``."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletTree:
    """A wavelet tree for symbol rank queries, stored as a wavelet matrix with one bit vector per level."""

    def __init__(self, symbols: np.ndarray):
        self._levels = {}
        for bit in reversed(range(int(symbols.max()).bit_length())):
            is_set = symbols & (1 << bit) != 0
            self._levels[bit] = BitVector(is_set)
            symbols = np.concatenate(
                (symbols.compress(~is_set), symbols.compress(is_set))
            )
        run_starts = np.flatnonzero(is_run_start(symbols))
        self._leaves = np.zeros(symbols.max() + 1, np.int64)
        self._leaves[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, level in self._levels.items():
            positions = level.follow(positions, symbols >> bit & 1)
        return positions - self._leaves[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        symbols = np.zeros(len(positions), np.int64)
        for level in self._levels.values():
            bits = level[positions]
            symbols = symbols << 1 | bits
            positions = level.follow(positions, bits)
        return symbols, positions - self._leaves[symbols]


class FMIndex:
    """The Burrows-Wheeler transform of positive symbols, with a suffix array sampled every ``sample_every`` positions."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 8):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_every == 0
        self._smaller = lengths_to_offsets(np.bincount(symbols))
        self._transform = WaveletTree(symbols[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open suffix array range matching each phrase, using backward search.

        A phrase is a non-empty slice of ``symbols``, where 0 represents an out-of-vocabulary symbol.
        """
        last = symbols[starts + lengths - 1]
        ranges = np.stack((self._smaller[last], self._smaller[last + 1])) * (last > 0)
        active = np.arange(len(starts))
        for n_matched in range(1, lengths.max(initial=0)):
            active = active[
                (ranges[0, active] < ranges[1, active]) & (lengths[active] > n_matched)
            ]
            prev = symbols[starts[active] + lengths[active] - n_matched - 1]
            ranges[:, active] = (
                self._smaller[prev] + self._transform.rank(prev, ranges[:, active])
            ) * (prev > 0)
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix, applying LF-mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._transform.symbol_and_rank(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
