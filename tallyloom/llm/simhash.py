"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

When two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least one segment
differs by at most one bit. Replacing that bit with a wildcard makes the segments equal, so an equi-join finds them.

Exact duplicates add no cost, because only distinct fingerprints are searched. Variants are generated from distinct
segments, so at most two share a signature, however large a near-duplicate group is. The fingerprints of two matching
segments are verified in blocks, and each task emits only a spanning forest of the matches. Hot segments, shared by
thousands of fingerprints, are re-indexed with longer segments to keep the comparisons per fingerprint bounded.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyloom.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    chunk_slices,
    temp_column_name,
    make_text_udf,
)
from tallyloom.operators.graph import contract_edges, label_components
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.running import with_running_measures, total
from tallyloom.workspace import (
    repartition_for_fan_out,
    materialize,
    materialize_and_measure,
)

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
HASH_SEED = 42

_COMPARISON_BATCH_SIZE = 1 << 19
# A segment is hot (the "crowded" column) if its fingerprints span more than this many blocks.
_HOT_SEGMENT_BLOCKS = 8
_SEGMENT_KEY = ["mask", "bits"]
# The value of each bit in a two's complement signed long.
_BIT_VALUES = [1 << bit for bit in range(FINGERPRINT_BITS - 1)] + [
    -1 << (FINGERPRINT_BITS - 1)
]


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed long, setting the bits found in over half of its shingles' XXH64 hashes.

    Shingles are word n-grams, split on ASCII whitespace with A-Z lowercased. Repeated shingles count each time. A text
    with fewer than ``shingle_words`` words is a single shingle. A null text or one with no words has fingerprint 0.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words), "fingerprint bigint"
    )(text)["fingerprint"]


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Label each row (``doc_id``, ``text``) with its ``fingerprint`` and its connected component of near duplicates.

    ``component_id`` is the smallest ``doc_id`` in the group. ``is_kept`` marks the group's representative text: the
    one with the smallest id (nulls last), with ties broken by the smallest ``text_hash``.

    Null texts and texts with no words share fingerprint 0 and are matched like any other. There is one output row per
    input row, including duplicates, so empty input gives empty output. Rows with a null id are grouped too, but null
    ids are ignored when choosing ``component_id``. Other columns are ignored.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprinted = materialize(
        documents.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), fingerprint_col
        )
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"
    )
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    # Materialize the edges, or verification and merging would run in one stage with two Python workers per task.
    edges = materialize(
        build_fingerprint_edges(distinct.select("fingerprint"), max_distance)
    )
    labelled = materialize(label_components(distinct, "fingerprint", edges, "group"))
    representatives = labelled.groupBy("group").agg(F.min("first").alias("first"))
    groups = join_lookup(labelled.drop("first"), representatives, ["group"]).drop(
        "group"
    )
    return join_lookup(fingerprinted, groups, ["fingerprint"]).select(
        "doc_id",
        "text_hash",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("is_kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep one full row per group from :func:`find_near_duplicate_groups`, even if that row has exact duplicates."""
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    representatives = find_near_duplicate_groups(
        documents, shingle_words, max_distance
    ).filter("is_kept")
    representatives = representatives.select(
        F.struct("doc_id", "text_hash").alias(key_col)
    )
    keyed = documents.withColumn(
        key_col, F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    )
    tiebreaker = F.to_json(F.struct("*").dropFields("text"))
    ranked = keyed.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
    )
    # Spark also applies this filter before the shuffle, so a heavily duplicated row does not become a hot key.
    deduplicated = ranked.filter(F.col(row_number_col) == 1)
    return deduplicated.join(representatives.hint("merge"), key_col, "left_semi").drop(
        key_col, row_number_col
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    block_size: int = 512,
) -> DataFrame:
    """Build edges connecting exactly the distinct ``fingerprint`` values transitively within ``max_distance`` bits."""
    candidates = generate_candidate_blocks(fingerprints, max_distance, block_size)
    return candidates.mapInArrow(
        partial(_verify_candidates, max_distance), "node long, component long"
    )


def generate_candidate_blocks(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    block_size: int = 512,
) -> DataFrame:
    """Generate block pairs (``members``, ``others``) that cover every pair of fingerprints within ``max_distance``.

    A segment is the ``bits`` of a fingerprint selected by a ``mask``. Two hot segments are never paired. Instead, their
    members are re-indexed under ``max_distance`` wider masks that partition the remaining bits. Near-duplicate
    fingerprints that differ by at most one bit under a mask also do so under one of the wider masks.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits.")
    # With fewer unmasked bits, the fan-out from the wider masks would outweigh the reduction in segment size.
    worth_widening = (
        F.bit_count(F.bitwise_not("mask")) >= max_distance * max_distance.bit_length()
    )
    is_hot = (F.col("last") >= _HOT_SEGMENT_BLOCKS) & worth_widening
    hot_masks = F.collect_set(F.when(F.col("crowded"), F.col("mask")))

    pending = fingerprints.select("fingerprint", F.lit(0).alias("mask"))
    masks, num_parts, candidate_dfs = [0], max_distance // 2 + 1, []
    while masks:
        extended_masks = F.create_map(
            *chain.from_iterable(
                (F.lit(mask), F.lit(_extend_mask(mask, num_parts))) for mask in masks
            )
        )
        masked = pending.withColumn(
            "mask",
            F.explode(extended_masks.cast("map<bigint, array<bigint>>")[F.col("mask")]),
        )
        blocks = materialize(_group_into_blocks(masked, block_size))
        segments = blocks.groupBy(*_SEGMENT_KEY).agg(
            F.max("block").alias("last"), F.sum(F.size("members")).alias("size")
        )
        segments = repartition_for_fan_out(
            segments.withColumn("crowded", is_hot), *_SEGMENT_KEY
        )
        segments, masks = materialize_and_measure(segments, hot_masks)
        candidate_dfs.append(_pair_blocks(blocks, segments))
        if masks:
            hot_blocks = join_lookup(
                blocks, segments.filter("crowded").select(_SEGMENT_KEY), _SEGMENT_KEY
            )
            pending, num_parts = (
                hot_blocks.select(F.explode("members").alias("fingerprint"), "mask"),
                max_distance,
            )
    return reduce(DataFrame.union, candidate_dfs)


def _extend_mask(mask: int, num_parts: int) -> list[int]:
    """Split the unset bits of a signed long mask into ``num_parts`` even groups, and extend the mask with each."""
    unset_bits = [value for value in _BIT_VALUES if not mask & value]
    boundaries = (len(unset_bits) * part // num_parts for part in range(num_parts + 1))
    return [mask + sum(unset_bits[start:end]) for start, end in pairwise(boundaries)]


def _group_into_blocks(masked: DataFrame, block_size: int) -> DataFrame:
    """Group the fingerprints of each segment into numbered blocks of ``members``."""
    members = masked.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
    indexed = with_running_measures(
        members, _SEGMENT_KEY, ["fingerprint"], before={"place": total(F.lit(1))}
    )
    blocks = indexed.groupBy(
        *_SEGMENT_KEY, F.expr(f"place div {block_size}").alias("block")
    )
    return blocks.agg(F.collect_list("fingerprint").alias("members"))


def _pair_blocks(blocks: DataFrame, segments: DataFrame) -> DataFrame:
    """Pair the blocks of segments that are equal or differ by one bit, unless both segments are hot."""
    self_pairs = segments.filter("size > 1 and not crowded")
    self_pairs = self_pairs.selectExpr(
        *_SEGMENT_KEY, "last", "bits as other_bits", "last as other_last"
    )
    min_other_block = F.when(
        F.col("bits") == F.col("other_bits"), F.col("block")
    ).otherwise(0)
    return (
        self_pairs.unionByName(_join_adjacent_segments(segments))
        .withColumn("block", F.explode(F.sequence(F.lit(0), "last")))
        .join(blocks, [*_SEGMENT_KEY, "block"])
        .withColumn("other_block", F.explode(F.sequence(min_other_block, "other_last")))
        .join(
            blocks.toDF("mask", "other_bits", "other_block", "others"),
            ["mask", "other_bits", "other_block"],
        )
        .select("members", "others")
    )


def _join_adjacent_segments(segments: DataFrame) -> DataFrame:
    """Join segments that differ only at the wildcard bit, with the 0 on the left side and the 1 on the right."""
    variants = segments.withColumn(
        "wildcard", F.explode(F.sequence(F.lit(0), F.lit(FINGERPRINT_BITS - 1)))
    )
    variants = variants.filter(F.getbit("mask", "wildcard") == 1)
    is_bit_set = F.getbit("bits", "wildcard") == 1
    zeros = variants.filter(~is_bit_set).select(
        "wildcard", *_SEGMENT_KEY, "last", "crowded"
    )
    ones = variants.filter(is_bit_set).selectExpr(
        "wildcard",
        "mask",
        "bits ^ shiftleft(1L, wildcard) as bits",
        "last as other_last",
        "crowded as other_crowded",
    )
    pairs = zeros.join(ones.hint("merge"), ["bits", "wildcard", "mask"]).filter(
        "not (crowded and other_crowded)"
    )
    return pairs.selectExpr(
        *_SEGMENT_KEY,
        "last",
        "bits | shiftleft(1L, wildcard) as other_bits",
        "other_last",
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, other_sizes = (
            column.value_lengths().to_numpy().astype(np.int64)
            for column in batch.columns
        )
        for chunk in chunk_slices(
            lengths_to_offsets(sizes * other_sizes), _COMPARISON_BATCH_SIZE
        ):
            members, others = (
                column.flatten().to_numpy() for column in batch[chunk].columns
            )
            candidate_counts = np.repeat(other_sizes[chunk], sizes[chunk])
            candidate_starts = np.repeat(
                lengths_to_offsets(other_sizes[chunk])[:-1], sizes[chunk]
            )
            left = np.repeat(members, candidate_counts)
            right = others[concat_ranges(candidate_starts, candidate_counts)]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield contract_edges(
                pa.table({"one": left[is_match], "other": right[is_match]})
            )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> dict[str, np.ndarray]:
    def hash_shingles(text: bytes) -> np.ndarray:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
        )
        return np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        ).view(np.int64)

    hashes = [
        hash_shingles(text or b"") for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    counts = np.array([len(shingles) for shingles in hashes])
    hashes, offsets = np.concatenate(hashes), lengths_to_offsets(counts)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(FINGERPRINT_BITS):
        fingerprints |= (2 * segment_sums(hashes >> bit & 1, offsets) > counts).astype(
            np.int64
        ) << bit
    return {"fingerprint": fingerprints}
