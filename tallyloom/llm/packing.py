"""Pack tokenized documents into fixed-length sequences using best-fit decreasing bin packing.

As in Ding et al., "Fewer Truncations Improve Language Modeling" (2024), a document is split only if it exceeds the
sequence length. Each task packs its own partition, one size-bounded matrix at a time, so no shuffle is needed.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.batches import (
    to_binary_array,
    doc_id_as_long,
    get_text_buffer,
    lengths_to_offsets,
    concat_ranges,
    split_text_batches,
)
from tallyloom.llm.tokenizer import Tokenizer

SEQUENCE_LENGTH = 2048
PACKED_SCHEMA = (
    "matrix bigint, row int, n_tokens int, token_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<bigint>, doc_numbers array<int>, doc_offsets array<bigint>"
)
POSITION_DTYPE = np.dtype("<u2")

_OUTPUT_BATCH_TOKENS = 1 << 20
_MAX_SEPARATED_COPIES = 8


def pack_documents(
    documents: DataFrame,
    ranks: dict[bytes, int],
    length: int = SEQUENCE_LENGTH,
    matrix_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize each ``text`` with ``ranks``, append the end token, and pack into sequences of ``length`` tokens.

    Returns one row per sequence, identified by its ``row`` within a ``matrix`` that holds up to about ``matrix_bytes``
    of text. ``token_ids`` contains ``length`` little-endian ids of 2 bytes each (4 for larger vocabularies):
    ``n_tokens`` real tokens, padded with the end token. ``cu_seqlens`` holds the cumulative segment lengths, starting
    at 0, and the 2-byte ``position_ids`` reset at each segment. For each segment, ``doc_ids`` holds the ``doc_id``,
    ``doc_numbers`` the document's index within the matrix, and ``doc_offsets`` the token offset within the document.

    Documents longer than ``length`` are split into full sequences plus a remainder, without truncation. Null or empty
    text yields only the end token, and invalid UTF-8 is replaced with U+FFFD. Equal-length segments are packed in input
    order. Document ids must be integers, and null ids are preserved. Duplicate rows are all packed, and up to eight
    rows with the same id are guaranteed separate sequences, since upsampling would otherwise place a document right
    after its own copy. Other columns are ignored, and empty input yields empty output. An unbroken run of letters is
    encoded as a single unit, which takes about 60 times its size in memory.
    """
    if not 0 < length <= 1 << 16:
        raise ValueError("A sequence must have from 1 to 65,536 tokens.")
    texts_df = documents.select(
        doc_id_as_long(documents), F.make_valid_utf8("text").alias("text")
    )
    broadcast_ranks = documents.sparkSession.sparkContext.broadcast(ranks)
    return texts_df.mapInArrow(
        partial(_pack_batches, broadcast_ranks, length, matrix_bytes), PACKED_SCHEMA
    )


def as_matrices(sequences: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids and position ids of a non-empty batch of packed sequences as 2-D views for training."""
    token_ids, positions = (
        get_text_buffer(sequences[name])[0] for name in ("token_ids", "position_ids")
    )
    positions = np.frombuffer(positions, POSITION_DTYPE).reshape(len(sequences), -1)
    return (
        np.frombuffer(token_ids, f"<u{len(token_ids) // positions.size}").reshape(
            positions.shape
        ),
        positions,
    )


class _CapacityTree:
    """Segment tree that indexes open sequences by remaining capacity.

    There is one leaf per capacity value. Each node stores the maximum remaining capacity in its subtree, so the best
    fit is found by descending left whenever the left child has enough capacity.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._sequences = defaultdict(list)

    def add(self, sequence_id: int, remaining: int) -> None:
        self._sequences[remaining].append(sequence_id)
        self._refresh(remaining)

    def pop_tightest(self, required: int) -> tuple[int, int] | None:
        """Remove the best-fitting sequence and return its id and remaining capacity, or None if nothing fits."""
        if self._most[1] < required:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < required)
        remaining = node - self._leaves
        sequence_id = self._sequences[remaining].pop()
        self._refresh(remaining)
        return sequence_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._most[node] = remaining if self._sequences[remaining] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int, doc_ids: Sequence[int | None] = ()
) -> np.ndarray:
    """Assign segments, longest first, to the best-fitting sequence or a new one, and return each one's sequence id.

    If ``doc_ids`` is given, a segment skips the sequences that received the last few segments with the same id.
    """
    assignments = np.empty(len(lengths), np.int64)
    tree = _CapacityTree(capacity)
    num_sequences = 0
    order = np.argsort(-lengths, kind="stable")
    sequences_by_doc = defaultdict(list)
    for segment, required in zip(order.tolist(), lengths[order].tolist()):
        doc_sequences = (
            sequences_by_doc[doc_ids[segment]]
            if doc_ids and doc_ids[segment] is not None
            else []
        )
        skipped = []
        while (best_fit := tree.pop_tightest(required)) and best_fit[
            0
        ] in doc_sequences[1 - _MAX_SEPARATED_COPIES :]:
            skipped.append(best_fit)
        for candidate in reversed(skipped):
            tree.add(*candidate)
        sequence_id, remaining = best_fit or (num_sequences, capacity)
        doc_sequences.append(sequence_id)
        assignments[segment], num_sequences = sequence_id, max(
            num_sequences, sequence_id + 1
        )
        if remaining > required:
            tree.add(sequence_id, remaining - required)
    return assignments


def _pack_batches(
    ranks: Broadcast, length: int, matrix_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = None
    for batch_index, batch in enumerate(split_text_batches(batches, matrix_bytes)):
        tokenizer = tokenizer or Tokenizer(ranks.value)
        matrix_id = (TaskContext.get().partitionId() << 32) + batch_index
        yield from _build_packed_matrix(matrix_id, batch, tokenizer, length).to_batches(
            _OUTPUT_BATCH_TOKENS // length
        )


def _build_packed_matrix(
    matrix_id: int, documents: pa.RecordBatch, tokenizer: Tokenizer, length: int
) -> pa.Table:
    token_ids, offsets = tokenizer.encode(documents["text"])
    segment_counts = -(-np.diff(offsets) // length)
    doc_indices = np.repeat(np.arange(len(documents), dtype=np.int32), segment_counts)
    doc_offsets = concat_ranges(np.zeros_like(segment_counts), segment_counts) * length
    lengths = np.minimum(np.diff(offsets)[doc_indices] - doc_offsets, length)
    rows = best_fit_decreasing(
        lengths, length, documents["doc_id"].take(doc_indices).to_pylist()
    )

    order = np.lexsort([-lengths, rows])
    doc_indices, doc_offsets, lengths, rows = (
        values[order] for values in (doc_indices, doc_offsets, lengths, rows)
    )
    row_offsets = lengths_to_offsets(np.bincount(rows))
    segment_offsets = lengths_to_offsets(lengths)
    ends = (segment_offsets[1:] - segment_offsets[row_offsets[rows]]).astype(np.int32)
    num_rows = len(row_offsets) - 1
    tokens = np.full((num_rows, length), tokenizer.end_id, tokenizer.id_type)
    positions = np.zeros((num_rows, length), POSITION_DTYPE)
    position_range = np.arange(length, dtype=POSITION_DTYPE)
    for row, end, size, start in zip(
        *(
            values.tolist()
            for values in (rows, ends, lengths, offsets[doc_indices] + doc_offsets)
        )
    ):
        tokens[row, end - size : end] = token_ids[start : start + size]
        positions[row, end - size : end] = position_range[:size]

    def to_binary_rows(values: np.ndarray) -> pa.Array:
        return to_binary_array(
            values.data, np.arange(num_rows + 1) * values[0].nbytes
        ).cast(pa.binary())

    return pa.table(
        {
            "matrix": np.full(num_rows, matrix_id),
            "row": np.arange(num_rows, dtype=np.int32),
            "n_tokens": ends[row_offsets[1:] - 1],
            "token_ids": to_binary_rows(tokens),
            "position_ids": to_binary_rows(positions),
            "cu_seqlens": pa.ListArray.from_arrays(
                row_offsets + np.arange(num_rows + 1),
                np.insert(ends, row_offsets[:-1], 0),
            ),
            "doc_ids": pa.ListArray.from_arrays(
                row_offsets, documents["doc_id"].take(doc_indices)
            ),
            "doc_numbers": pa.ListArray.from_arrays(row_offsets, doc_indices),
            "doc_offsets": pa.ListArray.from_arrays(row_offsets, doc_offsets),
        }
    )
