"""Align two tokenizations of the same texts, for transferring embeddings or logits between vocabularies.

Tokens from A and B are *linked* if their byte spans overlap, and a *group* ends at each token boundary they share.
A two-pointer merge visits every link in order, so an alignment is stored as the merge path: one *step* per link,
recording which side's token ends there. Only the counts of linked id pairs are shuffled, never the texts.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.batches import (
    to_binary_array,
    doc_id_as_long,
    get_text_buffer,
    lengths_to_offsets,
    segment_sums,
    chunk_slices,
    make_text_udf,
    split_text_batches,
    with_struct_fields,
)
from tallyloom.llm.tokenizer_pair import ID_BITS, TokenizerPair, Tokens, Vocabularies
from tallyloom.llm.words import lookup_sorted
from tallyloom.operators.joins import Lookup, join_lookup
from tallyloom.workspace import materialize, materialize_and_measure

A_ENDS, B_ENDS, CUT = 1, 2, 3

_ALIGNMENT_SCHEMA = "doc_id bigint, steps binary, a_ids binary, b_ids binary"
_LINKS_SCHEMA = "doc_id bigint, group bigint, a_place bigint, b_place bigint, a_id int, b_id int, start bigint, end bigint"
_SUMMARY_SCHEMA = (
    "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string, "
    "rare array<struct<pair: bigint, links: bigint>>"
)
_ENCODE_BATCH_BYTES = 12 << 20
_LINK_BATCH_SIZE = 1 << 19
# Split longer documents across several lanes so that they do not become stragglers in the vectorized merge.
_WORDS_PER_LANE = 512


def align_tokens(documents_df: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Tokenize each full ``text``, prefixed with a space, with both ``vocabularies`` and align the token sequences.

    Returns one row per input row, with an integer ``doc_id``, ``steps``, ``a_ids`` and ``b_ids``. Token ids are
    little-endian and take 2 bytes each, or 4 for a larger vocabulary. Each step is one byte: ``A_ENDS``, ``B_ENDS``,
    or ``CUT`` when both tokens end. Use :func:`explode_token_links` to decode these columns into a DataFrame of links,
    or :class:`Alignments` to decode them into arrays.

    A text yields no tokens if it is null, empty or invalid UTF-8, or if either tokenizer alters it. Special token
    strings are treated as plain text. A very long text needs about 20 times its size in memory. Duplicate rows and
    null ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    texts_df = documents_df.select(
        doc_id_as_long(documents_df), F.try_validate_utf8("text").alias("text")
    )
    # Broadcast only plain values, because executors may not have this package installed.
    vocab_broadcast = documents_df.sparkSession.sparkContext.broadcast(
        (vocabularies.ranks, vocabularies.model)
    )
    return texts_df.mapInArrow(
        partial(_align_batches, vocab_broadcast), _ALIGNMENT_SCHEMA
    )


def explode_token_links(
    alignments_df: DataFrame, vocabularies: Vocabularies
) -> DataFrame:
    """Return one row per link, with its ``doc_id``, ``group``, and the position and id of its A and B tokens.

    The two tokens overlap on the UTF-8 byte range ``[start, end)``, so a document's links cover its text without gaps
    or overlaps. The added leading space is excluded, so a link that covers only that space has an empty range. Groups,
    positions and byte offsets are zero-based within each document. Documents without tokens produce no rows. No
    shuffle is required.
    """
    encoded_df = alignments_df.select("doc_id", "steps", "a_ids", "b_ids")
    return encoded_df.mapInArrow(
        partial(_explode_link_batches, vocabularies.token_lengths()), _LINKS_SCHEMA
    )


def count_linked_pairs(alignments_df: DataFrame) -> DataFrame:
    """Count the ``documents`` in which each ``(a_id, b_id)`` pair is linked.

    ``is_best`` flags the most frequent pair for each ``a_id``, including ties. Duplicate rows are counted separately.
    """
    partial_counts_df = alignments_df.select("steps", "a_ids", "b_ids").mapInArrow(
        _count_pairs, "pair bigint, documents bigint"
    )
    pairs_df = partial_counts_df.groupBy("pair").agg(
        F.sum("documents").alias("documents")
    )
    id_cols = {
        "a_id": F.shiftright("pair", ID_BITS).cast("int"),
        "b_id": F.pmod("pair", 1 << ID_BITS).cast("int"),
    }
    max_count = F.max("documents").over(Window.partitionBy("a_id"))
    return (
        pairs_df.withColumns(id_cols)
        .select(*id_cols, "documents")
        .withColumn("is_best", F.col("documents") == max_count)
    )


def summarize_alignments(
    alignments_df: DataFrame, pairs_df: DataFrame, max_broadcast_pairs: int = 1 << 21
) -> DataFrame:
    """Compute statistics for each alignment, scoring its links against ``pairs_df`` from :func:`count_linked_pairs`.

    Each row has ``doc_id``; the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``n_best``, the number of links
    whose pair is flagged ``is_best``; ``count_sum``, the sum of its links' document counts; and ``groups_sha256``, the
    hash of its ids serialized as ``1,2|7;3|8,9``. A document without tokens gets zeros and an empty hash string. Links
    missing from ``pairs_df`` do not contribute to ``n_best`` or ``count_sum``.

    Up to ``max_broadcast_pairs`` of the most frequent pairs are broadcast; the rest are looked up with a shuffle join.
    """
    pair_key = F.shiftleft(F.col("a_id").cast("long"), ID_BITS) + F.col("b_id")
    pairs_df = pairs_df.select(
        pair_key.alias("pair"), "documents", F.col("is_best").cast("long")
    )
    pairs_df, (num_pairs, total_count) = materialize_and_measure(
        pairs_df, F.struct(F.count("*"), F.sum("documents"))
    )
    can_broadcast_all = num_pairs <= max_broadcast_pairs
    frequent_pairs = (
        pairs_df
        if can_broadcast_all
        else pairs_df.filter(F.col("documents") >= total_count / max_broadcast_pairs)
    ).toArrow()
    pairs_broadcast = alignments_df.sparkSession.sparkContext.broadcast(
        frequent_pairs.sort_by("pair").combine_chunks()
    )
    summary_col = make_text_udf(
        partial(_summarize_batch, pairs_broadcast), _SUMMARY_SCHEMA, _LINK_BATCH_SIZE
    )("steps", "a_ids", "b_ids")
    summary_df = with_struct_fields(
        alignments_df.select("doc_id", "steps", "a_ids", "b_ids"), summary_col
    ).drop("steps", "a_ids", "b_ids")
    if can_broadcast_all:
        return summary_df.drop("rare")

    summary_df = materialize(
        summary_df.withColumn("row", F.monotonically_increasing_id())
    )
    rare_df = join_lookup(
        summary_df.select("row", F.inline("rare")),
        Lookup(pairs_df, small=False),
        ["pair"],
    )
    weight_cols = {"n_best": "is_best", "count_sum": "documents"}
    rare_totals_df = rare_df.groupBy("row").agg(
        *(
            F.sum(F.col("links") * F.col(name)).alias(name)
            for name in weight_cols.values()
        )
    )
    joined_df = (
        summary_df.drop("rare")
        .join(rare_totals_df.hint("merge"), "row", "left")
        .fillna(0, list(weight_cols.values()))
    )
    result_df = joined_df.withColumns(
        {
            name: F.col(name) + F.col(delta_col)
            for name, delta_col in weight_cols.items()
        }
    )
    return result_df.drop("row", *weight_cols.values())


def merge_token_boundaries(
    a: Tokens, b: Tokens, lane_offsets: np.ndarray
) -> np.ndarray:
    """Run a two-pointer merge, vectorized across lanes, and return the steps with zeros in unused slots.

    A lane is the range of words between consecutive ``lane_offsets``. The state holds each active lane's pointers into
    A and B, and its end index. Each iteration emits the link between the two current tokens and advances past the one
    that ends first, or both on a tie. A link's output index is the sum of its pointers, which is strictly increasing.
    """
    steps = np.zeros(len(a.ids) + len(b.ids), np.uint8)
    state = np.stack(
        [
            a.word_offsets[lane_offsets[:-1]],
            b.word_offsets[lane_offsets[:-1]],
            a.word_offsets[lane_offsets[1:]],
        ]
    )
    while state.size:
        a_idx, b_idx, lane_end = state
        if not (is_active := a_idx < lane_end).all():
            state = state.compress(is_active, axis=1)
            continue
        end_diff = a.ends.take(a_idx) - b.ends.take(b_idx)
        advance_a = (end_diff <= 0).view(np.uint8)
        advance_b = (end_diff >= 0).view(np.uint8)
        steps[a_idx + b_idx] = advance_a * A_ENDS + advance_b * B_ENDS
        a_idx += advance_a
        b_idx += advance_b
    return steps


class Alignments:
    """A batch of :func:`align_tokens` rows, decoded into flat arrays that span all of its documents.

    Link ``i`` connects ``a_ids[a_places[i]]`` and ``b_ids[b_places[i]]``. The links of document ``d`` are in the range
    ``offsets[d]:offsets[d + 1]``, and ``cuts`` holds the indexes of the links that end a group.
    """

    def __init__(self, steps: pa.Array, a_ids: pa.Array, b_ids: pa.Array):
        data, self.offsets = get_text_buffer(steps)
        steps = np.frombuffer(data, np.uint8)
        self.cuts = np.flatnonzero(steps == CUT)
        self._a_before = lengths_to_offsets(steps != B_ENDS)
        self._b_before = lengths_to_offsets(steps != A_ENDS)
        self.a_places, self.b_places = self._a_before[:-1], self._b_before[:-1]
        self.a_ids, self.b_ids = _decode_ids(a_ids, self._a_before[-1]), _decode_ids(
            b_ids, self._b_before[-1]
        )

    def sizes(self) -> dict[str, np.ndarray]:
        """Return the token, group and link counts for each document."""
        return {
            "n_a": np.diff(self._a_before[self.offsets]),
            "n_b": np.diff(self._b_before[self.offsets]),
            "n_groups": np.diff(np.searchsorted(self.cuts, self.offsets)),
            "n_links": np.diff(self.offsets),
        }

    def links(self) -> dict[str, np.ndarray]:
        """Return each link's group and the positions and ids of its tokens. Indexes restart at 0 in each document."""
        doc_starts = np.repeat(self.offsets[:-1], np.diff(self.offsets))
        groups = np.searchsorted(self.cuts, np.arange(len(doc_starts)))
        batch_indexes = {
            "group": groups,
            "a_place": self.a_places,
            "b_place": self.b_places,
        }
        return {
            name: indexes - indexes[doc_starts]
            for name, indexes in batch_indexes.items()
        } | {
            "a_id": self.a_ids.take(self.a_places).astype(np.int32),
            "b_id": self.b_ids.take(self.b_places).astype(np.int32),
        }

    def spans(
        self, a_lengths: np.ndarray, b_lengths: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return each link's byte span in its text, given token lengths by id. A link ends when either token ends."""
        a_ends = lengths_to_offsets(a_lengths.take(self.a_ids))[1:]
        b_ends = lengths_to_offsets(b_lengths.take(self.b_ids))[1:]
        boundaries = np.append(
            0, np.minimum(a_ends.take(self.a_places), b_ends.take(self.b_places))
        )
        text_starts = np.repeat(
            boundaries[self.offsets[:-1]] + 1, np.diff(self.offsets)
        )
        return {
            "start": np.maximum(boundaries[:-1] - text_starts, 0),
            "end": boundaries[1:] - text_starts,
        }

    def linked_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each document's distinct id pairs as packed integers, their link counts, and per-document offsets."""
        doc_prefixes = np.arange(len(self.offsets)) << 2 * ID_BITS
        keys = np.repeat(doc_prefixes[:-1], np.diff(self.offsets))
        keys |= self.a_ids.take(self.a_places).astype(np.int64) << ID_BITS
        keys |= self.b_ids.take(self.b_places)
        keys, link_counts = np.unique(keys, return_counts=True)
        return (
            keys & (1 << 2 * ID_BITS) - 1,
            link_counts,
            np.searchsorted(keys, doc_prefixes),
        )

    def group_texts(self) -> list[pa.Buffer]:
        """Serialize each document's groups in the format ``1,2|7;3|8,9``."""
        a_ends = self._a_before[self.cuts + 1]
        b_ends = self._b_before[self.cuts + 1]
        side_ends = np.stack(
            [a_ends + np.append(0, b_ends)[:-1], a_ends + b_ends], axis=1
        ).ravel()
        is_b = np.zeros(len(self.a_ids) + len(self.b_ids) + 1, bool)
        is_b[side_ends] = True
        is_b = np.logical_xor.accumulate(is_b[:-1])
        codes = np.empty(len(is_b), np.int32)
        codes[np.flatnonzero(~is_b)], codes[np.flatnonzero(is_b)] = (
            self.a_ids,
            self.b_ids,
        )

        id_strings = pa.array(np.arange(codes.max(initial=0) + 1)).cast(
            pa.large_string()
        )
        codes[side_ends[0::2] - 1] += len(id_strings)
        codes[side_ends[1::2] - 1] += 2 * len(id_strings)
        string_table = pa.concat_arrays(
            [
                pc.binary_replace_slice(id_strings, ID_BITS, ID_BITS, sep)
                for sep in ",|;"
            ]
        )
        data, byte_offsets = get_text_buffer(string_table.take(codes))
        doc_offsets = byte_offsets[
            self._a_before[self.offsets] + self._b_before[self.offsets]
        ].tolist()
        return [
            data[start : max(start, end - 1)]
            for start, end in zip(doc_offsets, doc_offsets[1:])
        ]


def _decode_ids(column: pa.Array, num_tokens: int) -> np.ndarray:
    data = get_text_buffer(column)[0]
    return np.frombuffer(data, f"<u{len(data) // num_tokens if num_tokens else 2}")


def _align_batches(
    vocabularies: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizers = None
    for batch in split_text_batches(batches, _ENCODE_BATCH_BYTES):
        tokenizers = tokenizers or TokenizerPair(*vocabularies.value)
        a, b, doc_word_offsets = tokenizers.encode(batch["text"])
        steps = merge_token_boundaries(
            a,
            b,
            np.union1d(
                doc_word_offsets, np.arange(0, doc_word_offsets[-1], _WORDS_PER_LANE)
            ),
        )
        a_offsets = a.word_offsets[doc_word_offsets]
        b_offsets = b.word_offsets[doc_word_offsets]
        is_link = steps != 0
        columns = {
            "steps": to_binary_array(
                steps.compress(is_link).data,
                lengths_to_offsets(segment_sums(is_link, a_offsets + b_offsets)),
            ),
            "a_ids": to_binary_array(a.ids.data, a_offsets * a.ids.itemsize),
            "b_ids": to_binary_array(b.ids.data, b_offsets * b.ids.itemsize),
        }
        binary_columns = [column.cast(pa.binary()) for column in columns.values()]
        yield pa.record_batch([batch["doc_id"], *binary_columns], ["doc_id", *columns])


def _explode_link_batches(
    lengths: tuple[np.ndarray, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        for chunk in chunk_slices(get_text_buffer(batch["steps"])[1], _LINK_BATCH_SIZE):
            doc_ids, *columns = batch[chunk].columns
            alignments = Alignments(*columns)
            doc_indexes = np.repeat(
                np.arange(len(doc_ids)), np.diff(alignments.offsets)
            )
            yield pa.record_batch(
                {"doc_id": doc_ids.take(doc_indexes)}
                | alignments.links()
                | alignments.spans(*lengths)
            )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        chunk_alignments = (
            Alignments(*batch[chunk].columns)
            for chunk in chunk_slices(
                get_text_buffer(batch["steps"])[1], _LINK_BATCH_SIZE
            )
        )
        chunk_counts = (
            np.unique(alignments.linked_pairs()[0], return_counts=True)
            for alignments in chunk_alignments
        )
        counts = pa.concat_tables(
            pa.table(list(columns), ["pair", "documents"]) for columns in chunk_counts
        )
        totals = counts.group_by("pair", use_threads=False).aggregate(
            [("documents", "sum")]
        )
        yield from totals.rename_columns(["pair", "documents"]).to_batches()


def _summarize_batch(
    known: Broadcast, steps: pa.Array, a_ids: pa.Array, b_ids: pa.Array
) -> dict:
    """Summarize a batch using only the broadcast pairs in ``known``, and return unmatched pairs under ``rare``."""
    alignments = Alignments(steps, a_ids, b_ids)
    pairs, link_counts, offsets = alignments.linked_pairs()
    encoded = pa.array(pairs).dictionary_encode()
    keys, *value_columns = (column.to_numpy() for column in known.value.columns)
    doc_counts, is_best = (
        lookup_sorted(keys, values, encoded.dictionary.to_numpy()).take(encoded.indices)
        for values in value_columns
    )
    rare_indexes = np.flatnonzero(doc_counts == 0)
    rare_links = pa.StructArray.from_arrays(
        [pairs[rare_indexes], link_counts[rare_indexes]], ["pair", "links"]
    )
    return alignments.sizes() | {
        "n_best": segment_sums(link_counts * is_best, offsets),
        "count_sum": segment_sums(link_counts * doc_counts, offsets),
        "groups_sha256": [
            sha256(text).hexdigest() if len(text) else ""
            for text in alignments.group_texts()
        ],
        "rare": pa.ListArray.from_arrays(
            np.searchsorted(rare_indexes, offsets), rare_links
        ),
    }
