"""Tokenization of the same texts with two pretrained vocabularies: byte-level BPE (A) and SentencePiece (B)."""

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallyloom.llm.batches import (
    to_binary_array,
    get_text_buffer,
    lengths_to_offsets,
    segment_sums,
)
from tallyloom.llm.tokenizer import Tokenizer, word_start_mask

DEFAULT_BYTE_LEVEL = "byte_bpe_50k.json"
DEFAULT_SENTENCE_PIECE = "piece_bpe_32k.model"
ID_BITS = 20

# Byte-level vocabularies map these bytes to their Latin-1 characters, and the rest to code points from U+0100 in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_PIECE_SPACE = "▁"
_WORD_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class Vocabularies:
    """The token-to-id mapping of A (``ranks``) and the serialized SentencePiece ``model`` of B."""

    ranks: dict[bytes, int]
    model: bytes

    @classmethod
    def read(
        cls, byte_level_path: str | None = None, sentence_piece_path: str | None = None
    ) -> "Vocabularies":
        """Read a local tokenizer.json and a .model file, falling back to the default files in ``TOKENIZER_DIR``."""
        if (
            not (byte_level_path and sentence_piece_path)
            and "TOKENIZER_DIR" not in os.environ
        ):
            raise ValueError(
                "Give the paths of both vocabularies, or set TOKENIZER_DIR."
            )
        tokenizer_dir = Path(os.environ.get("TOKENIZER_DIR", ""))
        ranks = _parse_bpe_ranks(
            json.loads(
                Path(byte_level_path or tokenizer_dir / DEFAULT_BYTE_LEVEL).read_bytes()
            )
        )
        model = Path(
            sentence_piece_path or tokenizer_dir / DEFAULT_SENTENCE_PIECE
        ).read_bytes()
        pieces = _piece_bytes(SentencePieceProcessor(model_proto=model))
        if any(re.search(rb"[^ ] ", piece) for piece in pieces):
            raise ValueError(
                "No piece of the SentencePiece model may run on into the next word."
            )
        if max(*ranks.values(), len(pieces)) >= 1 << ID_BITS:
            raise ValueError(f"A vocabulary must have fewer than {1 << ID_BITS} ids.")
        return cls(ranks, model)

    def token_lengths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte length of each token in A and in B, indexed by token id."""
        a_lengths = np.zeros(max(self.ranks.values()) + 1, np.int32)
        a_lengths[list(self.ranks.values())] = list(map(len, self.ranks))
        return a_lengths, np.fromiter(
            map(len, _piece_bytes(SentencePieceProcessor(model_proto=self.model))),
            np.int32,
        )


def _parse_bpe_ranks(config: dict) -> dict[bytes, int]:
    """Map each non-special token's bytes to its id. Requires plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")]
        for pair in model.get("merges", ())
    ]
    is_plain = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not config["normalizer"]
    )
    if not is_plain or merge_ids != sorted(merge_ids):
        raise ValueError(
            "The first vocabulary must be plain byte-level BPE, numbered in the order of its merges."
        )
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }
    special_ids = {token["id"] for token in config["added_tokens"]}
    return {
        bytes(map(char_to_byte.get, token)): rank
        for token, rank in model["vocab"].items()
        if rank not in special_ids
    }


def _piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    pieces = enumerate(model.id_to_piece(list(range(len(model)))))
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(piece_id)
            else piece.replace(_PIECE_SPACE, " ").encode()
        )
        for piece_id, piece in pieces
    ]


class Tokens(NamedTuple):
    """Token ``ids``, their end byte offsets (``ends``), and each word's first token index followed by the token count."""

    ids: np.ndarray
    ends: np.ndarray
    word_offsets: np.ndarray


class TokenizerPair:
    """Encodes texts with both :class:`Vocabularies`, adding a prefix space but no special tokens."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self._a = Tokenizer(ranks)
        self._b = SentencePieceProcessor(model_proto=model)
        id_to_token = {rank: token for token, rank in ranks.items()}
        a_bytes = [id_to_token.get(rank, b"") for rank in range(self._a.end_id)]
        self._bytes = pa.array(a_bytes), pa.array(_piece_bytes(self._b))
        self._id_type = (
            pa.uint16() if max(map(len, self._bytes)) <= 1 << 16 else pa.uint32()
        )

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens, np.ndarray]:
        """Return the A and B tokens of valid UTF-8 texts, and each text's first word index followed by the word count.

        In both vocabularies, a single space before a visible character always starts a new token. Texts are split
        into words at these points, and each distinct word is encoded once. A text yields no words if it is null or
        empty, or if its bytes do not round-trip through both tokenizers.
        """
        data, text_offsets = get_text_buffer(texts)
        is_nonempty = np.diff(text_offsets) > 0
        data = np.insert(
            np.frombuffer(data, np.uint8), text_offsets[:-1][is_nonempty], 0x20
        )
        text_offsets = text_offsets + lengths_to_offsets(is_nonempty)
        is_boundary = word_start_mask(data)
        is_boundary[1:] &= data != 0x20
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data.data, boundaries).dictionary_encode()
        offsets = np.searchsorted(boundaries, text_offsets)
        distinct_words, word_indices = words.dictionary, words.indices.to_numpy()

        encodings = list(
            zip(
                (self._encode_a(distinct_words), self._encode_b(distinct_words)),
                self._bytes,
            )
        )
        is_mismatch = np.logical_or(
            *(
                _round_trip_mismatches(distinct_words, ids, token_bytes)
                for ids, token_bytes in encodings
            )
        )
        is_lossless = segment_sums(is_mismatch[word_indices], offsets) == 0
        word_indices = word_indices[np.repeat(is_lossless, np.diff(offsets))]
        a_tokens, b_tokens = (
            _build_tokens(ids.take(word_indices), token_bytes)
            for ids, token_bytes in encodings
        )
        return a_tokens, b_tokens, lengths_to_offsets(np.diff(offsets) * is_lossless)

    def _encode_a(self, words: pa.Array) -> pa.ListArray:
        if not len(words):
            return pa.array([], pa.list_(self._id_type))
        ids, offsets = self._a.encode(words)
        content_ids = pa.array(ids[ids != self._a.end_id], self._id_type)
        return pa.ListArray.from_arrays(offsets - np.arange(len(offsets)), content_ids)

    def _encode_b(self, words: pa.Array) -> pa.ListArray:
        # Strip the leading space, because SentencePiece adds its own.
        stripped = pc.utf8_slice_codeunits(words.cast(pa.large_string()), 1)
        batches = (
            stripped[start : start + _WORD_BATCH_SIZE].to_pylist()
            for start in range(0, len(stripped) or 1, _WORD_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [
                pa.array(self._b.encode(batch, num_threads=1), pa.list_(self._id_type))
                for batch in batches
            ]
        )


def _round_trip_mismatches(
    words: pa.Array, ids: pa.ListArray, token_bytes: pa.Array
) -> np.ndarray:
    decoded = pc.binary_join(
        pa.ListArray.from_arrays(ids.offsets, token_bytes.take(ids.values)), b""
    )
    return pc.not_equal(decoded, words).to_numpy(zero_copy_only=False)


def _build_tokens(encoded_words: pa.ListArray, token_bytes: pa.Array) -> Tokens:
    ids = encoded_words.values.to_numpy()
    lengths = pc.binary_length(token_bytes).take(encoded_words.values).to_numpy()
    return Tokens(
        ids,
        np.cumsum(lengths, dtype=np.int32),
        encoded_words.offsets.to_numpy().astype(np.int64),
    )
