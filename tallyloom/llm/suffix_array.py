"""Suffix array construction by bucket-pointer refinement (Schürmann and Stoye, 2007), run per shard in one task.

Suffixes are first bucketed by their leading q bytes, and each stores a pointer to its bucket. A bucket whose suffixes
share a k-byte prefix is then sorted by the pointers at offset k, and its sub-buckets are refined recursively. Pointers
are updated in place, so later buckets reuse the ordering already established by earlier ones.
"""

import numpy as np

from tallyloom.llm.batches import chunk_slices

Q_GRAM = 8

# Buckets are refined in vectorized batches of about this many suffixes.
_REFINED_AT_ONCE = 1 << 14


def encode_q_grams(data: np.ndarray) -> np.ndarray:
    """Encode the q-gram at each offset as an order-preserving integer, zero-padding past the end of the data."""
    padded = np.append(data, np.zeros(Q_GRAM, np.uint8))
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)


class _SuffixBuckets:
    """Sorts suffixes into ``order``. Each suffix points to its bucket's first row; offsets past the end point to -1."""

    def __init__(self, q_grams: np.ndarray, depth: int):
        self.order = np.argsort(q_grams)
        self._depth = depth
        self._pointers = np.full(len(q_grams) + depth, -1)
        # For each row, the known common prefix length of the suffixes in its bucket, in bytes.
        self._shared = np.append(np.full(len(q_grams), Q_GRAM), depth)
        tied_rows = self._split(np.arange(len(q_grams)), q_grams[self.order])
        bucket_offsets = np.append(
            np.flatnonzero(self._pointers[self.order[tied_rows]] == tied_rows),
            len(tied_rows),
        )
        for chunk in chunk_slices(bucket_offsets, _REFINED_AT_ONCE):
            self._refine(
                tied_rows[bucket_offsets[chunk.start] : bucket_offsets[chunk.stop]]
            )

    def _split(self, rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Create one bucket per run of equal keys, and return the rows of the buckets that still need refining."""
        is_bucket_start = np.ones(len(rows) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_bucket_start[1:-1])
        self._pointers[self.order[rows]] = np.maximum.accumulate(
            rows * is_bucket_start[:-1]
        )
        return rows[
            ~(is_bucket_start[:-1] & is_bucket_start[1:])
            & (self._shared[rows] < self._depth)
        ]

    def _refine(self, rows: np.ndarray) -> None:
        suffixes = self.order[rows]
        prefix_lengths = self._shared[rows]
        next_pointers = self._pointers[suffixes + prefix_lengths]
        keys = self._pointers[suffixes] * len(self._shared) + next_pointers
        sort_order = np.argsort(keys)
        self.order[rows] = suffixes[sort_order]
        self._shared[rows] = np.minimum(
            prefix_lengths + self._shared[next_pointers[sort_order]], self._depth
        )
        if len(tied_rows := self._split(rows, keys[sort_order])):
            self._refine(tied_rows)


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return all suffix offsets, sorted by at least their first ``depth`` bytes. The data is treated as zero-padded."""
    return _SuffixBuckets(encode_q_grams(data), depth).order


def group_equal_windows(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of ``length``-byte windows, sorted by content, and where each run of equal ones begins.

    Windows that cross a boundary in ``offsets`` are excluded. Refinement may go deeper than requested, so this compares
    adjacent suffix array entries rather than buckets.
    """
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    order = sort_suffixes(data, length)
    q_grams = encode_q_grams(data)
    starts = order[(remaining_bytes >= length)[order]]
    is_group_start = np.arange(len(starts)) == 0
    for shift in {*range(0, length - Q_GRAM, Q_GRAM), length - Q_GRAM}:
        window_grams = q_grams[starts + shift]
        is_group_start[1:] |= window_grams[1:] != window_grams[:-1]
    return starts, np.flatnonzero(is_group_start)
