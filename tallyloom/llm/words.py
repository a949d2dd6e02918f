"""Vectorized word tokenization of text batches into integer arrays."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tallyloom.llm.batches import to_binary_array, get_text_buffer

NOT_SPACE = r"[^\x20\x09-\x0D]"
# ASCII letters and digits, plus all non-ASCII characters.
LETTER_OR_DIGIT = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# The odd integer nearest to 2 ** 64 divided by the golden ratio, as a signed int64.
_GOLDEN_RATIO = np.int64(0x9E3779B97F4A7C15 - 2**64)


def build_byte_classes(*char_classes: str) -> bytes:
    """Build a table mapping each byte to the 1-based index of its first matching character class, or 0 for delimiters.

    A word is a run of bytes of the same class. Each class must match either all non-ASCII characters or none.
    """
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(char_classes, 1)
                if re.match(pattern, chr(byte))
            ),
            0,
        )
        for byte in range(256)
    )


WHITESPACE_DELIMITED = build_byte_classes(NOT_SPACE)
ALPHANUMERIC = build_byte_classes(LETTER_OR_DIGIT)
WITH_PUNCTUATION = build_byte_classes(LETTER_OR_DIGIT, NOT_SPACE)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with the words stored in order as ``ids`` into ``vocabulary``.

    The words of text ``i`` are ``ids[offsets[i]:offsets[i + 1]]``.
    """

    ids: np.ndarray
    vocabulary: pa.LargeBinaryArray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_classes: bytes, lower: bool = True) -> "Words":
        """Tokenize texts with a :func:`build_byte_classes` table, lowercasing A-Z by default. Nulls yield no words."""
        data, text_offsets = get_text_buffer(texts)
        data = data.to_pybytes()
        class_ids = np.frombuffer(data.translate(byte_classes), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        np.not_equal(class_ids[1:], class_ids[:-1], out=is_boundary[1:-1])
        is_boundary[text_offsets] = True
        run_offsets = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(class_ids[run_offsets[:-1]] != 0)
        encoded = (
            to_binary_array(data.lower() if lower else data, run_offsets)
            .take(word_runs)
            .dictionary_encode()
        )
        return cls(
            encoded.indices.to_numpy().astype(np.int64),
            encoded.dictionary,
            np.searchsorted(run_offsets[word_runs], text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat each per-text value once for every word in that text."""
        return np.repeat(values, self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.spread(self.offsets[1:]) - np.arange(len(self.ids))

    def shifted(self, values: np.ndarray) -> np.ndarray:
        """Lag per-word values by one position, filling the first word of each text with 0."""
        lagged = np.roll(values, 1)
        lagged[self.offsets[:-1][self.counts > 0]] = 0
        return lagged


def word_char_spans(text: bytes) -> np.ndarray:
    """Return the start and end offsets, in code points, of each alphanumeric word in a UTF-8 text."""
    is_lead_byte = np.frombuffer(text, np.uint8) & 0xC0 != 0x80
    in_word = np.frombuffer(text.translate(ALPHANUMERIC), bool)
    word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return np.searchsorted(np.flatnonzero(is_lead_byte), word_boundaries).reshape(-1, 2)


def hash_bytes(values: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each byte string, deterministic across tasks."""
    digests = map(xxh3_64_intdigest, values.to_numpy(zero_copy_only=False))
    return np.fromiter(digests, np.uint64, len(values)).view(np.int64)


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise into order-sensitive hashes."""
    return (first * _GOLDEN_RATIO + second) * _GOLDEN_RATIO


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up each query key in the sorted ``keys`` and return its value, or zero if the key is missing."""
    result = np.zeros((len(query_keys), *values.shape[1:]), values.dtype)
    if len(keys):
        sort_order = np.argsort(query_keys)
        positions = np.searchsorted(keys[:-1], query_keys[sort_order])
        matches = np.flatnonzero(keys[positions] == query_keys[sort_order])
        result[sort_order[matches]] = values[positions[matches]]
    return result
