"""An FM-index over a sequence of word ids (Ferragina and Manzini, FOCS 2000).

The Burrows-Wheeler transform is stored in a pointerless wavelet tree with one bit vector per level.
Every operation is vectorized, so all phrases or occurrences are processed together.
"""

import numpy as np

from tallyloom.llm.arrays import expand_ranges, lengths_to_offsets

# Phrase sentinels for left padding and for a word that is not in the indexed sequence.
NO_WORD, UNKNOWN_WORD = -1, -2

_SAMPLE_INTERVAL = 8


class _RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        masks = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & masks
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next level, where this level's zeros precede its ones."""
        rank = self.rank(positions)
        return np.where(bits, self.zeros + rank, positions - rank)


class FMIndex:
    """A phrase search index over ``symbols``, which must be non-negative and end with a unique terminator."""

    def __init__(self, symbols: np.ndarray):
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % _SAMPLE_INTERVAL == 0
        self._length = len(symbols)
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

        # Partitioning on the least significant bit first puts the leaves in sorted order. A descent then ends
        # at a symbol's rank plus the count of smaller symbols: the LF mapping used by both search and locate.
        bwt, self._levels = symbols[suffixes - 1], []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = bwt & (1 << bit) > 0
            self._levels.append(_RankBitVector(is_set))
            bwt = np.concatenate([bwt.compress(~is_set), bwt.compress(is_set)])

    def occurrences(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index in ``phrases`` and the start position of every occurrence."""
        phrase_ids, low, high = self._search_backwards(phrases)
        range_indices, rows = expand_ranges(low, high - low)
        return phrase_ids[range_indices], self._locate(rows)

    def _search_backwards(
        self, phrases: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the matching phrases and the suffix array range of each."""
        candidates = np.flatnonzero((phrases != UNKNOWN_WORD).all(axis=1))
        bounds = np.tile([[0], [self._length]], len(candidates))
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[candidates, column]
            next_bounds = bounds
            for bit, level in enumerate(self._levels):
                next_bounds = level.descend(next_bounds, symbols >> bit & 1)
            bounds = np.where(symbols == NO_WORD, bounds, next_bounds)
            has_match = bounds[0] < bounds[1]
            candidates = candidates[has_match]
            bounds = bounds[:, has_match]
        return candidates, *bounds

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to start positions by stepping back to the nearest sampled position."""
        starts = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(_SAMPLE_INTERVAL):
            is_sampled = self._sampled.at(rows)
            starts[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            for level in self._levels:
                rows = level.descend(rows, level.at(rows))
        return starts


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    length = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // symbol_bits
    keys = np.zeros(length, np.int64)
    for offset in range(prefix_length):
        keys = keys << symbol_bits | np.roll(symbols, -offset)

    order = np.empty(length, np.int64)
    ranks = np.empty(length, np.int64)
    slots = tied = np.arange(length)
    while len(tied):
        sort_order = np.argsort(keys)
        keys, tied = keys[sort_order], tied[sort_order]
        is_new_key = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[slots], ranks[tied] = tied, np.maximum.accumulate(slots * is_new_key[:-1])
        unresolved = np.flatnonzero(~(is_new_key[:-1] & is_new_key[1:]))
        slots, tied = slots[unresolved], tied[unresolved]
        keys = ranks[tied] * length + ranks[tied + prefix_length]
        prefix_length *= 2
    return order
