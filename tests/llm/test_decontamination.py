import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.llm.batches import lengths_to_offsets
from tallyloom.llm.decontamination import find_contamination, redact_spans
from tallyloom.llm.fm_index import FMIndex, build_suffix_array
from tallyloom.llm.jobs import read_corpus_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    alphanumeric_words,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def brute_force_contamination(text, items, window_words):
    words = alphanumeric_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = alphanumeric_words(item)
        size = min(len(item), window_words)
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3) | st.integers(1, 70), max_size=200),
    st.lists(
        st.lists(st.integers(0, 4) | st.just(300), min_size=1, max_size=4), min_size=1
    ),
    st.integers(1, 9),
)
def test_fm_index_locates_exact_occurrences(symbols, phrases, sample_interval):
    terminated = [*symbols, 0]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    index = FMIndex(np.array(symbols), sample_interval)
    lengths = np.array(list(map(len, phrases)))
    range_starts, counts = index.search(
        np.concatenate(phrases), lengths_to_offsets(lengths)[:-1], lengths
    )
    for phrase, range_start, count in zip(phrases, range_starts, counts):
        expected = [
            start
            for start in range(len(symbols))
            if symbols[start : start + len(phrase)] == phrase
        ]
        assert (
            sorted(index.locate(np.arange(range_start, range_start + count)))
            == expected
        )


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 300, "block_bytes": 120}], ids=["whole", "in pieces"]
)
def test_hits_match_brute_force(spark, sizes):
    rng = random.Random(14)

    def make_text(num_words):
        return "".join(
            rng.choice("abcdeABé") + rng.choice([" ", ", ", "\n"])
            for _ in range(num_words)
        )

    items = [(i % 11, make_text(rng.randint(2, 9))) for i in range(16)]
    texts = [make_text(rng.randint(0, 70)) for _ in range(200)] + [items[3][1] * 3]
    result_df = find_contamination(
        make_documents_df(spark, texts),
        benchmark(spark, items),
        window_words=4,
        **sizes,
    )
    assert_same_rows(
        result_df.select(RESULT_COLUMNS),
        [
            (doc_id, *brute_force_contamination(t, items, 4))
            for doc_id, t in enumerate(texts)
        ],
    )


def test_multi_block_benchmark_scans_documents_once_without_shuffle(
    spark, sample_dir, capsys
):
    benchmark_df = benchmark(
        spark, [(item_id, f"item {item_id}") for item_id in range(8)]
    )
    find_contamination(
        read_corpus_table(spark, sample_dir), benchmark_df, block_bytes=20
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("ArrowEvalPython") == plan.count("FileScan") == 1
        and "Exchange" not in plan
    )


def test_spans_are_merged_and_can_be_redacted(spark):
    benchmark_df = benchmark(
        spark, [(10, "one two three"), (9, "Three, four"), (2, "five")]
    )
    texts = ["😀 ONE two-three four five. Zéro five", "one two", "three", None]
    result_df = find_contamination(
        make_documents_df(spark, texts, partitions=1), benchmark_df
    ).orderBy("doc_id")
    rows = result_df.select(
        "spans", "item_ids", redact_spans(F.col("text"), F.col("spans"))
    ).collect()
    assert list(map(tuple, rows[0].spans)) == [(1, 6, 2, 25), (7, 8, 32, 36)]
    assert [row[1:] for row in rows] == [
        (["10", "2", "9"], "😀 . Zéro "),
        ([], "one two"),
        ([], "three"),
        ([], None),
    ]


def test_contamination_threshold_is_five_percent_of_words(spark):
    result_df = find_contamination(
        make_documents_df(spark, ["hit" + " x" * 19, "hit" + " x" * 20]),
        benchmark(spark, [(1, "hit")]),
    )
    assert_same_rows(
        result_df.select("doc_id", "contaminated"), [(0, True), (1, False)]
    )


def test_handles_ngram_shared_by_many_items_and_positions(spark):
    benchmark_df = benchmark(spark, [(item_id, "la " * 30) for item_id in range(500)])
    row = find_contamination(
        make_documents_df(spark, ["la " * 100_000]), benchmark_df
    ).first()
    assert (row.n_hit, len(row.spans), len(row.item_ids)) == (100_000, 1, 500)


def test_handles_edge_case_rows_and_conflicting_columns(spark, odd):
    suffix = " ".join(make_edge_case_rows()[5][1].split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "one"),
        (4, suffix),
        (4, suffix),
        (4, make_edge_case_rows()[7][1]),
    ]
    documents_df = with_conflicting_columns(
        odd, "n_hit", "spans", "item_id", "contaminated"
    )
    result_df = find_contamination(
        documents_df,
        with_conflicting_columns(benchmark(spark, items), "doc_id", "start", "all"),
    )
    assert_same_rows(
        result_df.select(RESULT_COLUMNS),
        [
            (doc_id, *brute_force_contamination(text, items, 13))
            for doc_id, text, _ in make_edge_case_rows()
        ],
    )


def test_handles_empty_tables(spark, empty):
    assert find_contamination(empty, benchmark(spark, [(1, "one")])).collect() == []
    result_df = find_contamination(
        make_documents_df(spark, ["one"]), benchmark(spark, [])
    )
    assert_same_rows(result_df.select(RESULT_COLUMNS), [(0, 1, 0, [], False)])
