"""An FM-index (Ferragina and Manzini, 2000) over one shard's word ids, with vectorized phrase search."""

import numpy as np

from tallyloom.llm.batches import lengths_to_offsets


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The last symbol must be the only 0.

    Uses prefix doubling: each pass sorts only the suffixes that are still tied, by the rank of the suffix that follows
    their shared prefix.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    keys = symbols * (symbols.max() + 1) + np.append(symbols[1:], 0)
    prefix_len = 2
    while len(tied):
        sort_order = np.argsort(keys)
        starts = suffix_array[tied][sort_order]
        keys = keys[sort_order]
        suffix_array[tied] = starts
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[starts] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))]
        keys = rank[suffix_array[tied]] * size + rank[suffix_array[tied] + prefix_len]
        prefix_len *= 2
    return suffix_array


class _RankBitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions with the given bits to the next level, where zeros are stably partitioned before ones."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class FMIndex:
    """A phrase index over a sequence of positive symbols that stores neither the sequence nor its full suffix array.

    The Burrows-Wheeler transform is stored as a wavelet matrix: a wavelet tree with one bit vector per level. Levels
    run from the least to the most significant bit, so the leaves are sorted by symbol. Descending with a symbol thus
    gives the number of smaller symbols plus its rank. This is the LF mapping, one step backwards in the sequence.
    """

    def __init__(self, symbols: np.ndarray, sample_interval: int = 16):
        symbols = np.append(symbols, 0).astype(np.int64)
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % sample_interval == 0
        self._size = len(symbols)
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]
        self._levels = []
        bwt = symbols.astype(np.int32)[suffix_array - 1]
        for level in range(int(symbols.max()).bit_length()):
            bits = bwt & (1 << level) != 0
            self._levels.append(_RankBitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the match count for each phrase, given as a slice of ``symbols``.

        Out-of-vocabulary symbols may be passed as 0. Uses backward search, dropping each phrase as soon as its row
        range is empty.
        """
        rows = np.repeat([[0], [self._size]], len(starts), axis=1)
        oov_cumsum = lengths_to_offsets(
            (symbols <= 0) | (symbols >> len(self._levels) > 0)
        )
        rows[1, oov_cumsum[starts + lengths] > oov_cumsum[starts]] = 0
        active, matched_len = np.flatnonzero(rows[1]), 0
        while len(active):
            matched_len += 1
            symbol = symbols[starts[active] + lengths[active] - matched_len]
            bounds = rows[:, active]
            for level, bit_vector in enumerate(self._levels):
                bounds = bit_vector.descend(bounds, symbol >> level & 1)
            rows[:, active] = bounds
            active = active[(bounds[0] < bounds[1]) & (lengths[active] > matched_len)]
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's position in the sequence by stepping backwards to the nearest sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            done = self._sampled.at(rows)
            positions[pending[done]] = (
                self._samples[self._sampled.rank(rows[done])] + steps
            )
            rows = rows[~done]
            pending = pending[~done]
            steps = steps + 1
            for bit_vector in self._levels:
                rows = bit_vector.descend(rows, bit_vector.at(rows))
        return positions
