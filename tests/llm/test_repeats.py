"""Test repeated-passage removal against a brute-force dictionary lookup. All texts are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.llm import jobs, repeats, suffix_array
from tallyloom.llm.repeats import remove_repeats
from tests.helpers import collect_rows, read_table_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)


def brute_force_remove_repeats(rows, min_bytes=50):
    ranked_rows = [
        (2**63 if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text, *_ in rows
    ]
    first_seen_rank, results = {}, []
    for rank, doc_id, data in sorted(ranked_rows, key=lambda row: row[0]):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if first_seen_rank.setdefault(data[start : start + min_bytes], rank) < rank:
                removal_mask[start : start + min_bytes] = b"x" * min_bytes
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return sorted(results, key=repr)


def brute_force_remove_repeated_chars(rows):
    """Like :func:`brute_force_remove_repeats`, but remove a character only if all its bytes match. IDs must be unique."""
    texts_by_id, results = dict(rows), []
    for doc_id, n_bytes, spans, _ in brute_force_remove_repeats(rows):
        removed_offsets = {
            offset for span in spans for offset in range(span["start"], span["end"])
        }
        removal_mask, kept_bytes = bytearray(), bytearray()
        for char_bytes in map(str.encode, texts_by_id[doc_id] or ""):
            is_removed = removed_offsets.issuperset(
                range(len(removal_mask), len(removal_mask) + len(char_bytes))
            )
            removal_mask += (b"x" if is_removed else b"-") * len(char_bytes)
            kept_bytes += b"" if is_removed else char_bytes
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        results.append((doc_id, n_bytes, spans, bytes(kept_bytes)))
    return sorted(results, key=repr)


def removed(documents, **options):
    return sorted(collect_rows(remove_repeats(documents, **options)), key=repr)


def make_overlapping_texts(seed, count=120):
    """Return (doc_id, text) rows built from fragments of a few shared passages, with IDs in random order."""
    rng = random.Random(seed)
    passages = [make_random_text(rng, 60) for _ in range(6)] + [
        "ab" * 90,
        "\0" * 120,
        "ไทย" * 40,
    ]

    def sample_fragment():
        start = rng.randrange(60)
        return rng.choice([*passages, make_random_text(rng, 30)])[
            start : start + rng.choice([5, 30, 49, 50, 51, 200])
        ]

    doc_ids = rng.sample(range(-500, 500), count)
    return [
        (doc_id, "".join(sample_fragment() for _ in range(rng.randrange(6))))
        for doc_id in doc_ids
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 11]), max_size=60
    ),
    st.integers(1, 70),
)
def test_sorts_suffixes_to_requested_depth(chunks, depth):
    data = b"".join(chunks)
    with pytest.MonkeyPatch.context() as patch:
        # Use a small batch size so that later buckets encounter pointers that have already been refined.
        patch.setattr(suffix_array, "_REFINED_AT_ONCE", 4)
        order = suffix_array.sort_suffixes(
            np.frombuffer(data, np.uint8), depth
        ).tolist()
    prefixes = [data[start : start + depth].ljust(depth, b"\0") for start in order]
    assert sorted(order) == list(range(len(data))) and prefixes == sorted(prefixes)


def test_removes_only_matches_of_at_least_fifty_bytes_with_an_earlier_document(spark):
    passage = "The quick brown fox jumps over the lazy dog again."
    rows = [
        (5, f"<{passage}>"),
        (2, f"{passage} {passage}"),
        (7, f"[{passage[:49]}]"),
        (8, passage[:25]),
        (9, passage[25:]),
        (10, f"{passage}{passage}#{passage}"),
    ]
    results = remove_repeats(make_documents_df(spark, rows)).collect()
    actual = {row.doc_id: (row.kept, list(map(tuple, row.spans))) for row in results}
    assert actual.pop(5) == (b"<>", [(1, 51)]) and actual.pop(10) == (
        b"#",
        [(0, 100), (101, 151)],
    )
    assert actual == {
        doc_id: (text.encode(), []) for doc_id, text in rows if doc_id in (2, 7, 8, 9)
    }


@pytest.mark.parametrize(
    "chosen",
    [
        {},
        {"crowd": 3},
        {"crowd": 1, "block_bytes": 1500},
        {"min_bytes": 16},
        {"min_bytes": 77},
    ],
    ids=str,
)
def test_matches_brute_force_regardless_of_partitioning(spark, chosen):
    rows = make_overlapping_texts(len(str(chosen)))
    assert removed(
        make_documents_df(spark, rows), **chosen
    ) == brute_force_remove_repeats(rows, chosen.get("min_bytes", 50))


def test_whole_characters_mode_does_not_merge_partial_utf8_sequences(spark):
    passage = "The quick brown fox jumps over the lazy dog again."
    documents_df = make_documents_df(spark, [(1, f"é{passage}à"), (2, f"ĩ{passage}ü")])
    assert removed(documents_df)[1][3].decode() == "ļ"
    assert removed(documents_df, whole_characters=True)[1][2:] == (
        [{"start": 2, "end": 52}],
        "ĩü".encode(),
    )


def test_whole_characters_mode_matches_brute_force(spark):
    rng = random.Random(7)
    boundary_chars = ["", *"éĩàกข丁😀😁🨀\U0002f600"]
    passages = [make_random_text(rng, 14) for _ in range(30)] + ["😀" * 13, "ก" * 17]
    texts = [
        "".join(
            rng.choice(choices)
            for choices in (boundary_chars, passages, boundary_chars) * 2
        )
        for _ in range(200)
    ]
    rows = list(enumerate([*texts, None, ""]))
    assert (
        removed(make_documents_df(spark, rows), whole_characters=True)
        == brute_force_remove_repeated_chars(rows)
        != brute_force_remove_repeats(rows)
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = make_edge_case_rows() + [
        (20, "x" * 70_000),
        (21, make_edge_case_rows()[5][1][1000:150_000]),
        (2**63 - 2, make_edge_case_rows()[7][1]),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), "to", "spans", "kept", "n_bytes"
    )
    assert removed(documents_df) == brute_force_remove_repeats(rows)


@pytest.mark.parametrize("doc_id", [-1_000, 1_000, None])
def test_duplicate_rows_are_preserved_without_partition_skew(spark, doc_id):
    base_rows = make_overlapping_texts(4)
    rows = (
        base_rows
        + [
            (
                doc_id,
                max((text for _, text in base_rows), key=len)
                + " and an ending of its own",
            )
        ]
        * 5_000
    )
    result_table = (
        remove_repeats(make_documents_df(spark, rows), block_bytes=1 << 20)
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert sorted(
        collect_rows(result_table.drop_columns("task")), key=repr
    ) == brute_force_remove_repeats(rows)
    assert np.bincount(result_table["task"]).max() < len(rows) / 4


def test_empty_input_returns_no_rows(empty):
    assert remove_repeats(empty).collect() == []


def test_rejects_invalid_min_bytes_and_non_integer_ids(odd):
    with pytest.raises(ValueError, match="at least 16"):
        remove_repeats(odd, min_bytes=15)
    with pytest.raises(ValueError, match="integer doc_id"):
        remove_repeats(odd.selectExpr("'a-1' AS doc_id", "text"))


def get_shuffle_payloads(texts, skew_threshold):
    """Return the shuffle payloads that a single block containing all texts sends to 64 tasks."""
    block = pa.table(
        {
            "doc_id": range(len(texts)),
            "text": [text.encode() for text in texts],
            "to": [0] * len(texts),
        }
    )
    block = block.append_column("copies", pa.repeat(1, len(texts)))
    search = repeats._RepeatSearch(50, 64, skew_threshold)
    anchors = search.anchors(block)
    repeated_anchors = [
        repeats._find_repeated_anchors(anchors[i : i + 1]) for i in range(len(anchors))
    ]
    return search.pieces(block, pa.concat_tables(repeated_anchors))


def test_boilerplate_in_varying_contexts_is_balanced_across_tasks():
    rng = random.Random(3)
    texts = [
        f"{make_random_text(rng, 9)} Please accept our cookies to go on reading {make_random_text(rng, 9)}"
        for _ in range(2000)
    ]

    def max_load_fraction(skew_threshold):
        loads = [
            len(payload.values.drop_null())
            for payload in get_shuffle_payloads(texts, skew_threshold)["owner"]
        ]
        return max(loads) / sum(loads)

    assert (
        max_load_fraction(skew_threshold=10**6) > 0.15
        and max_load_fraction(skew_threshold=100) < 0.03
    )


@pytest.mark.parametrize("crowd", [1, 10**6])
def test_long_periodic_runs_are_removed_exactly_with_small_shuffle(spark, crowd):
    rows = [
        (doc_id, "=-" * (3_000 + 7 * doc_id) + str(doc_id) + " " * 9_000)
        for doc_id in range(40)
    ]
    assert removed(
        make_documents_df(spark, rows), crowd=crowd
    ) == brute_force_remove_repeats(rows)
    payloads = get_shuffle_payloads([text for _, text in rows], crowd)
    assert (
        len(pc.list_flatten(payloads["owner"]).drop_null()) < 2_500
        and payloads.nbytes < 150_000
    )


def test_full_texts_are_shuffled_once(spark, sample_dir):
    report_df = jobs.repeat_report(spark, sample_dir)
    report_df.collect()
    plan = (
        report_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1


def test_jobs_match_brute_force_on_sample_documents(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = brute_force_remove_repeats(rows)
    expected_report = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in expected
    ]
    assert sorted(collect_rows(jobs.repeat_report(spark, sample_dir))) == sorted(
        expected_report
    )
    texts_by_id = dict(
        jobs.unrepeated_texts(spark, sample_dir).select("doc_id", "text").collect()
    )
    assert texts_by_id == {
        doc_id: kept_bytes.decode()
        for doc_id, _, _, kept_bytes in brute_force_remove_repeated_chars(rows)
    }
