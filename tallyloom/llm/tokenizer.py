"""Batched byte-level BPE tokenization, using a pretrained vocabulary in tiktoken's rank format."""

import base64
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken

from tallyloom.llm.batches import (
    to_binary_array,
    get_text_buffer,
    lengths_to_offsets,
    chunk_slices,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex for this family of vocabularies. BPE merges apply only within each match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODE_BATCH_BYTES = 4 << 20
# Equivalent to SPLIT_PATTERN, but the regex engine keeps one backtracking state per block of whitespace instead of
# one per character. A million whitespace characters would otherwise overflow its stack.
_STACK_SAFE_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)", r"(?:\s{4096})*\s+(?!\S)")
# True for UTF-8 lead bytes that cannot start a whitespace character.
_IS_VISIBLE_LEAD_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read the token-to-id mapping from a local file, by default ``DEFAULT_VOCABULARY`` in ``TOKENIZER_DIR``."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a vocabulary, or set TOKENIZER_DIR.")
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY), "rb"
    ) as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }


class Tokenizer:
    """Lossless BPE tokenizer. The end-of-text ``end_id`` is the largest vocabulary id plus one; no text encodes to it."""

    def __init__(self, ranks: dict[bytes, int]):
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_STACK_SAFE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self.end_id = max(ranks.values()) + 1
        self.id_type = np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")
        self._token_bytes = np.zeros(self.end_id, np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode one or more valid UTF-8 texts, appending ``end_id`` to each. Return the ids and per-text offsets.

        A space followed by a visible character always starts a new token. Texts are split into words at these points,
        and each distinct word is encoded only once per batch of a few MB, which is faster and gives the same ids.
        """
        encoded_chunks = [
            self._encode_slice(texts[chunk])
            for chunk in chunk_slices(get_text_buffer(texts)[1], _ENCODE_BATCH_BYTES)
        ]
        ids, lengths = map(np.concatenate, zip(*encoded_chunks))
        return ids, lengths_to_offsets(lengths)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, skipping ``end_id``."""
        return self._encoding.decode(ids[ids != self.end_id].tolist())

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_text_buffer(texts)
        is_boundary = word_start_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        token_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return (
            np.insert(encoded.values.to_numpy(), token_offsets[1:], self.end_id),
            np.diff(token_offsets) + 1,
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode the words as concatenated text, starting a new chunk at any word that could merge with the previous."""
        data, word_offsets = get_text_buffer(words)
        is_chunk_boundary = ~word_start_mask(data)[word_offsets]
        is_chunk_boundary[[0, -1]] = True
        encoded_chunks = [np.empty(0, self.id_type)]
        for start, end in pairwise(np.flatnonzero(is_chunk_boundary)):
            text = data[word_offsets[start] : word_offsets[end]].to_pybytes().decode()
            encoded_chunks.append(
                self._encoding.encode_to_numpy(text, disallowed_special=()).astype(
                    self.id_type
                )
            )
        ids = np.concatenate(encoded_chunks)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
            ids,
        )


def word_start_mask(data: pa.Buffer) -> np.ndarray:
    """Return a mask over all byte offsets, end included, that is true at each space followed by a visible character."""
    byte_values = np.frombuffer(data, np.uint8)
    space_offsets = np.flatnonzero(byte_values[:-1] == 0x20)
    is_word_start = np.zeros(len(byte_values) + 1, bool)
    is_word_start[space_offsets] = _IS_VISIBLE_LEAD_BYTE[byte_values[space_offsets + 1]]
    return is_word_start
