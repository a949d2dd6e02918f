import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyloom.llm.simhash import (
    generate_candidate_blocks,
    drop_near_duplicates,
    fingerprint,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.helpers import assert_same_rows, compute_connected_components
from tests.llm.corpus import (
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
    make_random_text,
    spaced_words,
    with_conflicting_columns,
)


def signed(value):
    return value - (value >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def plain_fingerprint(text):
    words = spaced_words(lower_ascii(text))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    hashes = (
        make_documents_df(spark, ["Two\tWÖRDS "])
        .select(fingerprint("text"), F.xxhash64(F.lit("two wÖrds")))
        .first()
    )
    assert hashes[0] == hashes[1]


@pytest.mark.parametrize(
    ("max_distance", "block_size"), [(3, 512), (3, 4), (1, 4), (4, 16)]
)
def test_connected_components_match_all_pairs_comparison(
    spark, max_distance, block_size
):
    rng, fingerprints = random.Random(10), {0, 2**63, 2**64 - 1}
    for bits in (
        range(64),
        range(24),
        range(44, 64),
        (0, 1, 2, 30, 31, 32, 33, 61, 62, 63),
    ):
        current = rng.getrandbits(64)
        for _ in range(200):
            current ^= sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 5)))
            fingerprints.add(current)
    fingerprints = sorted(map(signed, fingerprints))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    close_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert compute_connected_components(
        build_fingerprint_edges(fingerprints_df, max_distance, block_size).collect()
    ) == compute_connected_components(close_pairs)


def test_dense_cluster_emits_one_spanning_tree_per_segment_instead_of_all_pairs(spark):
    edges = build_fingerprint_edges(spark.range(512).toDF("fingerprint")).collect()
    assert len(edges) == 2 * 511 and set(
        compute_connected_components(edges).values()
    ) == {0}


def test_skewed_segments_keep_all_close_pairs_with_few_comparisons(spark):
    rng = np.random.default_rng(15)
    # The upper 32 bits take two hot values that differ by one bit, plus a rare neighbouring value.
    upper_bits = np.repeat([-1 << 32, -2 << 32, -3 << 32], [6000, 6000, 100])
    lower_bits = rng.choice(rng.integers(0, 1 << 32, 3000), len(upper_bits))
    flip_masks = np.bitwise_or.reduce(
        1 << rng.integers(0, 48, (2, len(upper_bits)))
    ) % (1 << 32)
    fingerprints = np.unique(upper_bits | lower_bits ^ flip_masks)

    def find_close_pairs(left, right):
        left_indices, right_indices = np.nonzero(
            np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= 3
        )
        return {
            frozenset(pair)
            for pair in zip(left[left_indices], right[right_indices])
            if pair[0] != pair[1]
        }

    expected = set().union(
        *(
            find_close_pairs(chunk, fingerprints)
            for chunk in np.array_split(fingerprints, 50)
        )
    )
    blocks = generate_candidate_blocks(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    ).collect()
    assert len(expected) > 1000
    assert (
        set().union(*(find_close_pairs(*map(np.array, pair)) for pair in blocks))
        == expected
    )
    rare_vs_hot_comparisons = 100 * 6000
    assert (
        sum(len(left) * len(right) for left, right in blocks)
        < len(fingerprints) ** 2 / 100 + rare_vs_hot_comparisons
    )


def test_groups_exact_and_near_duplicates(spark):
    rng, texts = random.Random(11), []
    for _ in range(20):
        words = make_random_text(rng, 600).split()
        for _ in range(rng.randint(1, 6)):
            texts += [" ".join(words)] * rng.randint(1, 2)
            words[rng.randrange(600)] = "edit"
    rng.shuffle(texts)
    fingerprints = list(map(plain_fingerprint, texts))
    doc_ids = range(len(texts))
    components = compute_connected_components(
        [
            (a, b)
            for a in doc_ids
            for b in doc_ids
            if distance(fingerprints[a], fingerprints[b]) <= 3
        ]
    )
    assert len(set(components.values())) < len(set(fingerprints))
    groups_df = find_near_duplicate_groups(make_documents_df(spark, texts)).drop(
        "text_hash"
    )
    assert_same_rows(
        groups_df,
        [
            (
                doc_id,
                fingerprints[doc_id],
                components[doc_id],
                components[doc_id] == doc_id,
            )
            for doc_id in doc_ids
        ],
    )


def test_handles_edge_case_rows_and_conflicting_columns(odd, nothing_broadcast):
    documents_df = with_conflicting_columns(
        odd, "fingerprint", "component_id", "text_hash", "is_kept", "group"
    )
    component_ids = [1, 1, 1, 4, 5, 6, 7, 8, 8, 8, 8, None, 1]
    expected = [
        (row[0], plain_fingerprint(row[1]), component_id)
        for row, component_id in zip(make_edge_case_rows(), component_ids)
    ]
    assert_same_rows(
        find_near_duplicate_groups(documents_df).select(
            "doc_id", "fingerprint", "component_id"
        ),
        expected,
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df.select(odd.columns),
        [make_edge_case_rows()[i] for i in (0, 3, 4, 5, 6, 7, 9, 11)],
    )


def test_empty_input_returns_no_rows(empty):
    assert drop_near_duplicates(empty).collect() == []
