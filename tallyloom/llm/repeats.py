"""Corpus-wide exact substring deduplication using suffix arrays.

The full suffix array is too large for one task, so the work is partitioned by content. Each sliding window's *anchor*
is its minimizer: the minimum hash of the shorter substrings it contains. Identical windows have the same anchor and
adjacent windows usually do too, so a text splits into overlapping *pieces* with one anchor each, and only pieces with
the same anchor need to be co-located.

1. Hash-partition documents into blocks (the only shuffle of full texts). Each block emits its anchors.
2. Count the anchors. A piece whose anchor occurs in no other document cannot contain a duplicate and is not shuffled.
3. Shard the other pieces by anchor. Each shard's suffix array finds identical windows and their smallest ``doc_id``.
4. Send the duplicate windows back to their blocks as runs of start offsets, and remove the bytes they cover.

To handle skew, pieces whose anchor is too frequent for one shard are partitioned window by window. Identical pieces or
windows are also deduplicated within each block, so only the first occurrence's bytes are shuffled: copies with a larger
``doc_id`` are always removed, and the rest reference the first through ``echo_of`` and inherit its result. Between
steps, rows are packed into *parcels*: one row of array columns per destination partition.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyloom.llm.batches import (
    to_binary_array,
    doc_id_as_long,
    get_text_buffer,
    lengths_to_offsets,
    concat_ranges,
    chunk_slices,
)
from tallyloom.llm.suffix_array import Q_GRAM, group_equal_windows, encode_q_grams
from tallyloom.llm.words import hash_bytes, lookup_sorted, hash_pairs
from tallyloom.workspace import get_default_partition_count

MIN_REPEAT_BYTES = 50

_ANCHORS_SCHEMA = "to int, block array<int>, tag array<int>, count array<int>, in_several array<boolean>"
_REPEATED_ANCHORS_SCHEMA = "to int, anchor array<bigint>, count array<bigint>"
_RUNS_SCHEMA = "to int, start array<bigint>, windows array<int>, echo_of array<bigint>"
_PIECES_SCHEMA = f"{_RUNS_SCHEMA}, block array<int>, owner array<bigint>, shard array<tinyint>, piece binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary, copies int"

_MIN_BLOCK_BYTES = 8 << 20
_BLOCK_BYTES_SQRT_FACTOR = 16
_HASH_BATCH_BYTES = 1 << 16
_MAX_PIECE_WINDOWS = 120
_SHARD_BYTES = 1 << 19
_SHARDS_PER_TASK = 127
_TAG_BITS = 32
_MAX_CONTINUATION_BYTES = 3


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    block_bytes: int | None = None,
    crowd: int = 1 << 14,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove from each ``text`` every substring of ``min_bytes`` UTF-8 bytes that occurs under a smaller ``doc_id``.

    Returns one row per input row with its integer ``doc_id``, its original size ``n_bytes``, the maximal removed
    ``spans`` (zero-based, end-exclusive byte offsets) and the remaining bytes in ``kept``. Matches are computed on the
    original input, may overlap, and never cross document boundaries. Repeats within a single document are retained.
    A span may start or end inside a multi-byte character; set ``whole_characters`` to keep such characters intact, so
    that valid UTF-8 stays valid.

    Each task processes about ``block_bytes`` of text, or a single text if that is larger. Every block writes to every
    task, so the default block size grows with the square root of the corpus size: 8 MB up to 270 GB, and 160 MB at
    100 TB. ``crowd`` is the skew threshold: an anchor with more pieces than this is spread across all tasks. Neither
    setting affects the result.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and null ids sort
    last. Rows with identical id and text are all retained. If the rows for one id would exceed the block size,
    identical rows are collapsed first, at the cost of a second shuffle of the texts. Other columns are ignored, and
    empty input yields empty output.
    """
    if min_bytes < 2 * Q_GRAM:
        raise ValueError(f"A repeat must be at least {2 * Q_GRAM} bytes long.")
    texts_df = documents.select(
        doc_id_as_long(documents),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    )
    id_stats_df = (
        texts_df.groupBy("doc_id")
        .agg(F.sum(F.octet_length("text") + Q_GRAM), F.count("*"))
        .toDF("id", "size", "rows")
    )
    total_bytes, max_duplicate_id_bytes = (
        id_stats_df.agg(F.sum("size"), F.max(F.when(F.col("rows") > 1, F.col("size"))))
        .fillna(0)
        .first()
    )
    block_bytes = block_bytes or max(
        _MIN_BLOCK_BYTES, _BLOCK_BYTES_SQRT_FACTOR * math.isqrt(total_bytes)
    )
    search = _RepeatSearch(
        min_bytes,
        max(
            get_default_partition_count(texts_df.sparkSession),
            -(-total_bytes // block_bytes),
        ),
        crowd,
    )
    should_collapse = max_duplicate_id_bytes > block_bytes
    texts_df = (
        _group_duplicate_rows(texts_df)
        if should_collapse
        else texts_df.withColumns({"lot": F.lit(0), "copies": F.lit(1)})
    )
    block_id = F.pmod(F.xxhash64("doc_id", "text", "lot"), search.parts).cast("int")

    def group_by_destination(df: DataFrame) -> GroupedData:
        return df.repartitionById(search.parts, "to").groupBy("to")

    # All three consumers reuse this shuffle. Block assignment depends only on row content, so retries are deterministic.
    blocks = group_by_destination(texts_df.withColumn("to", block_id).drop("lot"))
    anchors_df = blocks.applyInArrow(
        lambda texts: search.anchors(texts), _ANCHORS_SCHEMA
    )
    repeated_df = group_by_destination(anchors_df).applyInArrow(
        _find_repeated_anchors, _REPEATED_ANCHORS_SCHEMA
    )
    pieces_df = blocks.cogroup(group_by_destination(repeated_df)).applyInArrow(
        lambda texts, anchors: search.pieces(texts, anchors), _PIECES_SCHEMA
    )

    def find_duplicate_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return search.later_copies(batches, 4 * block_bytes)

    runs_df = group_by_destination(pieces_df).applyInArrow(
        find_duplicate_windows, _RUNS_SCHEMA
    )
    blocks_with_runs = blocks.cogroup(group_by_destination(runs_df))
    result_df = blocks_with_runs.applyInArrow(
        lambda texts, runs: search.cut_out(texts, runs, whole_characters),
        _RESULT_SCHEMA,
    )
    if should_collapse:
        result_df = result_df.withColumn(
            "copies", F.explode(F.sequence(F.lit(1), "copies"))
        )
    return result_df.drop("copies")


def _group_duplicate_rows(df: DataFrame) -> DataFrame:
    """Collapse identical rows into one row per salt value (``lot``), with the number of ``copies`` it represents.

    A row that occurs n times is split into about sqrt(n) groups of sqrt(n), so no single task re-expands all copies.
    """
    count = F.col("count")
    salt = F.col("lot")
    group_size = F.ceil(F.sqrt("count"))
    salted_df = (
        df.groupBy(df.columns)
        .count()
        .withColumn("lot", F.explode(F.sequence(F.lit(0), count - 1, group_size)))
    )
    return salted_df.withColumn(
        "copies", F.least(group_size, count - salt).cast("int")
    ).drop("count")


class _DocumentBlock:
    """A block's documents in deterministic order, with their texts concatenated into one byte array."""

    def __init__(self, texts: pa.Table):
        texts = texts.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = np.int32(texts["to"][0].as_py())
        self.doc_ids = texts["doc_id"]
        self.copies = texts["copies"]
        data, self.offsets = get_text_buffer(texts["text"].combine_chunks())
        self.data = np.frombuffer(data, np.uint8)

    def documents_at(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, starts, "right") - 1

    def between_characters(
        self, positions: np.ndarray, documents: np.ndarray, step: int
    ) -> np.ndarray:
        """Align byte positions to UTF-8 character boundaries, forward if ``step`` is 1 and backward if it is -1."""
        for _ in range(_MAX_CONTINUATION_BYTES):
            is_continuation = self.data.take(positions, mode="clip") & 0xC0 == 0x80
            positions = positions + step * (
                is_continuation & (positions < self.offsets[documents + 1])
            )
        return positions

    def pieces(
        self, starts: np.ndarray, window_counts: np.ndarray, window_bytes: int
    ) -> pa.Table:
        """Build one row per run of windows, deduplicating their content within the block.

        The first occurrence holds the bytes in ``piece`` and its document id in ``owner``. Copies with the same id hold
        its start offset in ``echo_of``. All other copies have nulls in these columns, which marks them for removal.
        """
        lengths = window_counts + window_bytes - 1
        offsets = lengths_to_offsets(window_counts + window_bytes - 1)
        piece_bytes = b"".join(
            self.data[concat_ranges(starts[chunk], lengths[chunk])].data
            for chunk in chunk_slices(offsets, _SHARD_BYTES)
        )
        contents = to_binary_array(piece_bytes, offsets).dictionary_encode()
        content_ids = contents.indices.to_numpy()
        # Starts are ascending and documents are sorted by id, so the first occurrence has the smallest id.
        first_indices = np.unique(content_ids, return_index=True)[1][content_ids]
        doc_ids = self.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()[
            self.documents_at(starts)
        ]
        is_copy = first_indices < np.arange(len(starts))
        return pa.table(
            {
                "start": starts,
                "windows": window_counts.astype(np.int32),
                "echo_of": pa.array(
                    starts[first_indices],
                    mask=~is_copy | (doc_ids > doc_ids[first_indices]),
                ),
                "block": np.full(len(starts), self.number),
                "owner": pa.array(doc_ids, mask=is_copy),
                "piece": contents.dictionary.take(pa.array(content_ids, mask=is_copy)),
            }
        )


@dataclass(frozen=True)
class _RepeatSearch:
    """Deduplication steps configured by window ``length``, partition count ``parts`` and skew threshold ``crowd``."""

    length: int
    parts: int
    crowd: int

    def anchors(self, texts: pa.Table) -> pa.Table:
        """Count a block's anchors and route each partial count to the partition that aggregates it."""
        block = _DocumentBlock(texts)
        starts, _, anchors = self._divide(block)
        by_anchor = pa.table(
            {"anchor": anchors, "holder": block.documents_at(starts)}
        ).group_by("anchor", use_threads=False)
        anchors, counts, first_doc, last_doc = by_anchor.aggregate(
            [("holder", agg) for agg in ("count", "min", "max")]
        ).columns
        columns = {
            "block": np.full(len(anchors), block.number),
            "tag": anchors.to_numpy().astype(np.int32),
            "count": counts.cast(pa.int32()),
            "in_several": pc.less(first_doc, last_doc),
        }
        return _pack_by_destination(pa.table(columns), anchors.to_numpy() >> _TAG_BITS)

    def pieces(self, texts: pa.Table, repeated_anchors: pa.Table) -> pa.Table:
        """Route a block's pieces with repeated anchors to their shards. In-block copies are sent without their bytes.

        Pieces overlap and account for most of the shuffle volume, so the bytes in each parcel are compressed.
        """
        block = _DocumentBlock(texts)
        repeated_anchors = _unpack_rows(repeated_anchors).sort_by("anchor")
        starts, window_counts, anchors = self._divide(block)
        counts = lookup_sorted(
            repeated_anchors["anchor"].to_numpy(),
            repeated_anchors["count"].to_numpy(),
            anchors,
        )
        # Only periodic text has long runs with one anchor. Splitting them yields mostly identical, deduplicable pieces.
        chunk_counts = -(-window_counts // _MAX_PIECE_WINDOWS) * (counts > 0)
        chunk_offsets = (
            concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            * _MAX_PIECE_WINDOWS
        )
        starts, window_counts, anchors, counts = (
            np.repeat(values, chunk_counts)
            for values in (starts, window_counts, anchors, counts)
        )
        starts, window_counts = starts + chunk_offsets, np.minimum(
            window_counts - chunk_offsets, _MAX_PIECE_WINDOWS
        )
        pieces = block.pieces(starts, window_counts, self.length).append_column(
            "address", pa.array(anchors)
        )

        is_skewed = (counts > self.crowd) & pieces["owner"].is_valid().to_numpy()
        starts = concat_ranges(starts[is_skewed], window_counts[is_skewed])
        single_windows = block.pieces(starts, np.ones_like(starts), self.length)
        single_windows = single_windows.append_column(
            "address",
            pa.array(self._address(hash_bytes(single_windows["piece"].fill_null(b"")))),
        )

        outgoing = pa.concat_tables([pieces.filter(~is_skewed), single_windows])
        is_duplicate = pc.and_(
            outgoing["owner"].is_null(), outgoing["echo_of"].is_null()
        )
        outgoing = pa.concat_tables(
            [
                outgoing.filter(pc.invert(is_duplicate)),
                _merge_adjacent_runs(outgoing.filter(is_duplicate)),
            ],
            promote_options="default",
        )
        routing_keys = pc.if_else(
            outgoing["owner"].is_valid(),
            outgoing["address"],
            int(block.number) << _TAG_BITS,
        ).to_numpy()
        shards = pa.array(routing_keys % _SHARDS_PER_TASK, pa.int8())
        parcels = _pack_by_destination(
            outgoing.drop_columns("address").append_column("shard", shards),
            routing_keys >> _TAG_BITS,
        )
        compressed = [
            pa.compress(get_text_buffer(piece_list.values)[0], "zstd", asbytes=True)
            for piece_list in parcels["piece"]
        ]
        return parcels.drop_columns("piece").append_column(
            "piece", pa.array(compressed, pa.binary())
        )

    def later_copies(
        self, batches: Iterator[pa.RecordBatch], buffer_bytes: int
    ) -> Iterator[pa.RecordBatch]:
        """Find the windows in a partition that also occur in an earlier document, and route them to their blocks.

        Every block may send the same piece, so known duplicates are flushed whenever the buffer exceeds its limit.
        """
        buffered, flush_threshold = [], buffer_bytes
        for parcels in batches:
            incoming = _unpack_rows(parcels.drop_columns("piece"))
            yield from _route_runs_to_blocks(
                incoming.filter(incoming["owner"].is_null())
            )
            incoming = incoming.filter(incoming["owner"].is_valid())
            compressed = get_text_buffer(parcels["piece"])[0]
            data = pa.input_stream(compressed, compression="zstd").read_buffer()
            offsets = lengths_to_offsets(
                incoming["windows"].to_numpy() + self.length - 1
            )
            buffered.append(
                incoming.append_column("piece", to_binary_array(data, offsets))
            )
            if sum(table.nbytes for table in buffered) > flush_threshold:
                pieces = pa.concat_tables(buffered)
                _, content_ids, min_doc_ids = _deduplicate_pieces(pieces)
                is_duplicate = pieces["owner"].to_numpy() > min_doc_ids[content_ids]
                yield from _route_runs_to_blocks(pieces.filter(is_duplicate))
                buffered = [pieces.filter(~is_duplicate)]
                flush_threshold = 2 * buffered[0].nbytes + buffer_bytes

        pieces = pa.concat_tables(buffered).sort_by("shard")
        shard_offsets = lengths_to_offsets(
            np.bincount(pieces["shard"].to_numpy(), minlength=_SHARDS_PER_TASK)
        )
        chunks = chunk_slices(
            lengths_to_offsets(pieces["windows"].to_numpy() + self.length - 1)[
                shard_offsets
            ],
            _SHARD_BYTES,
        )
        duplicate_runs = [
            self._later_windows(
                pieces[shard_offsets[chunk.start] : shard_offsets[chunk.stop]]
            )
            for chunk in chunks
        ]
        yield from _route_runs_to_blocks(pa.concat_tables(duplicate_runs))

    def cut_out(
        self, texts: pa.Table, parcels: pa.Table, whole_characters: bool
    ) -> pa.Table:
        """Remove the bytes covered by duplicate windows from a block's documents."""
        block = _DocumentBlock(texts)
        runs = _unpack_rows(parcels)
        is_duplicate = np.zeros(len(block.data), bool)
        references = runs.drop_null()
        is_duplicate[
            _window_starts(runs.filter(runs["echo_of"].is_null()), "start")
        ] = True
        # Two passes are needed because a piece may reference another whose windows are themselves references.
        for _ in range(2):
            is_duplicate[_window_starts(references, "start")] = is_duplicate[
                _window_starts(references, "echo_of")
            ]

        starts, ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        doc_indices, starts, ends = _merge_intervals(
            block.documents_at(starts), starts, ends + self.length - 1
        )
        if whole_characters:
            starts, ends = block.between_characters(
                starts, doc_indices, 1
            ), block.between_characters(ends, doc_indices, -1)
        span_offsets = np.searchsorted(starts, block.offsets)
        boundaries = np.concatenate(
            [[0], np.stack([starts, ends], axis=1).ravel(), [len(block.data)]]
        )
        retained_bytes = block.data[
            np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
        ]
        spans = [positions - block.offsets[doc_indices] for positions in (starts, ends)]
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_bytes": np.diff(block.offsets),
                "spans": pa.ListArray.from_arrays(
                    span_offsets, pa.StructArray.from_arrays(spans, ["start", "end"])
                ),
                "kept": to_binary_array(
                    retained_bytes.data,
                    block.offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ).cast(pa.binary()),
                "copies": block.copies,
            }
        )

    def _later_windows(self, pieces: pa.Table) -> pa.Table:
        """Use a suffix array to find the windows in a shard that also occur under a smaller document id."""
        contents, content_ids, doc_ids = _deduplicate_pieces(pieces)
        data, offsets = get_text_buffer(contents)
        positions, group_starts = group_equal_windows(
            np.frombuffer(data, np.uint8), offsets, self.length
        )
        min_doc_ids = np.repeat(doc_ids, np.diff(offsets))
        min_doc_ids[positions] = np.repeat(
            np.minimum.reduceat(min_doc_ids[positions], group_starts),
            np.diff(group_starts, append=len(positions)),
        )

        window_counts = pieces["windows"].to_numpy()
        is_duplicate = (
            np.repeat(pieces["owner"].to_numpy(), window_counts)
            > min_doc_ids[concat_ranges(offsets[content_ids], window_counts)]
        )
        starts = _window_starts(pieces, "start")[is_duplicate]
        block_ids = np.repeat(pieces["block"].to_numpy(), window_counts)
        return _merge_adjacent_runs(
            pa.table(
                {
                    "start": starts,
                    "windows": np.ones_like(starts),
                    "block": block_ids[is_duplicate],
                }
            )
        )

    def _divide(
        self, block: _DocumentBlock
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, window count and anchor of each piece in a block. Every window is in exactly one piece."""
        is_boundary = np.zeros(len(block.data) + 1, bool)
        is_boundary[block.offsets] = is_boundary[
            np.maximum(block.offsets - self.length + 1, 0)
        ] = True
        is_boundary[::_HASH_BATCH_BYTES] = True
        is_boundary = is_boundary[: max(len(block.data) - self.length + 1, 0)]
        anchors = [np.empty(0, np.int64)]
        for batch_start in range(0, len(is_boundary), _HASH_BATCH_BYTES):
            min_hashes = self._least_hashes(
                block.data[
                    batch_start : batch_start + _HASH_BATCH_BYTES + self.length - 1
                ]
            )
            boundary_mask = is_boundary[batch_start : batch_start + len(min_hashes)]
            boundary_mask[1:] |= min_hashes[1:] != min_hashes[:-1]
            anchors.append(min_hashes[boundary_mask])
        starts = np.flatnonzero(is_boundary)
        window_counts = np.diff(starts, append=len(is_boundary))
        in_bounds = (
            starts + self.length <= block.offsets[block.documents_at(starts) + 1]
        )
        return (
            starts[in_bounds],
            window_counts[in_bounds],
            self._address(np.concatenate(anchors)[in_bounds]),
        )

    def _least_hashes(self, data: np.ndarray) -> np.ndarray:
        """Return each window's minimizer: the minimum hash of its substrings of about half the window length."""
        q_grams = encode_q_grams(data).view(np.int64)
        width = self.length // 2 // Q_GRAM * Q_GRAM
        hashes = np.zeros(len(data) - width + 1, np.int64)
        for shift in range(0, width, Q_GRAM):
            hashes = hash_pairs(hashes, q_grams[shift : shift + len(hashes)])
            hashes ^= hashes >> _TAG_BITS
        covered = 1
        while step := min(covered, self.length - width + 1 - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes

    def _address(self, hashes: np.ndarray) -> np.ndarray:
        """Convert hashes to routing keys: a partition id followed by a tag that rarely collides within a partition."""
        return (hashes >> _TAG_BITS) % self.parts << _TAG_BITS | hashes.astype(
            np.uint32
        )


def _find_repeated_anchors(parcels: pa.Table) -> pa.Table:
    """Find anchors that occur in multiple documents, and route their global counts to every block containing them."""
    partial_counts = _unpack_rows(parcels)
    tags = partial_counts["tag"].combine_chunks()
    tag_ids = tags.dictionary_encode().indices.to_numpy()
    totals = np.bincount(tag_ids, partial_counts["count"].to_numpy()).astype(np.int64)[
        tag_ids
    ]
    repeated = np.flatnonzero(
        (totals > partial_counts["count"].to_numpy())
        | partial_counts["in_several"].to_numpy()
    )
    anchors = np.int64(parcels["to"][0].as_py()) << _TAG_BITS | tags.to_numpy()[
        repeated
    ].view(np.uint32)
    return _pack_by_destination(
        pa.table({"anchor": anchors, "count": totals[repeated]}),
        partial_counts["block"].to_numpy()[repeated],
    )


def _deduplicate_pieces(pieces: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct piece contents, each piece's index into them, and each content's smallest document id."""
    contents = pieces["piece"].combine_chunks().dictionary_encode()
    content_ids = contents.indices.to_numpy()
    min_doc_ids = np.full(len(contents.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, content_ids, pieces["owner"].to_numpy())
    return contents.dictionary, content_ids, min_doc_ids


def _window_starts(runs: pa.Table, start_col: str) -> np.ndarray:
    return concat_ranges(runs[start_col].to_numpy(), runs["windows"].to_numpy())


def _merge_intervals(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals within each group, and return the sorted groups, starts and ends."""
    stride = ends.max(initial=0) + 1
    starts = np.sort(groups * stride + starts)
    ends = np.sort(groups * stride + ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts = np.append(starts[:1], starts[gaps + 1])
    ends = np.append(ends[gaps], ends[-1:])
    return starts // stride, starts % stride, ends % stride


def _merge_adjacent_runs(runs: pa.Table) -> pa.Table:
    """Merge adjacent runs of duplicate windows within each block."""
    starts = runs["start"].to_numpy()
    block_ids, starts, ends = _merge_intervals(
        runs["block"].to_numpy(), starts, starts + runs["windows"].to_numpy()
    )
    window_counts = (ends - starts).astype(np.int32)
    null_references = pa.nulls(len(starts), pa.int64())
    return pa.table(
        {
            "start": starts,
            "windows": window_counts,
            "echo_of": null_references,
            "block": block_ids.astype(np.int32),
        }
    )


def _route_runs_to_blocks(runs: pa.Table) -> list[pa.RecordBatch]:
    return _pack_by_destination(
        runs.select(["start", "windows", "echo_of"]), runs["block"].to_numpy()
    ).to_batches()


def _pack_by_destination(rows: pa.Table, destinations: np.ndarray) -> pa.Table:
    """Group rows into one row per destination partition (``to``), collecting each column's values into an array."""
    rows = rows.take(np.argsort(destinations, kind="stable"))
    partition_ids, counts = np.unique(destinations, return_counts=True)
    list_columns = [
        pa.ListArray.from_arrays(lengths_to_offsets(counts), column.combine_chunks())
        for column in rows.columns
    ]
    return pa.table(
        [partition_ids.astype(np.int32), *list_columns], ["to", *rows.column_names]
    )


def _unpack_rows(parcels: pa.Table | pa.RecordBatch) -> pa.Table:
    return pa.table(
        {
            name: pc.list_flatten(parcels[name])
            for name in parcels.column_names
            if name != "to"
        }
    )
