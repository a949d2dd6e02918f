import math
import random
from collections import Counter, defaultdict

import pytest

from tallyloom.llm.mixing import apply_mix, plan_mix
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    spaced_words,
    with_conflicting_columns,
)


def compute_redistributed_targets(sizes, weights, budget):
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            s: (budget - sum(capped.values())) * weight / sum(uncapped_weights.values())
            for s, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    sources = rng.choices(
        ["B", "a", "c", "é", "😀", "", "-", None],
        [1, 300, 150, 12, 100, 25, 60, 80],
        k=2000,
    )
    return [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), source)
        for doc_id, source in enumerate(sources)
    ]


def test_sources_are_within_one_document_of_redistributed_targets(
    spark, rows, any_windows
):
    sizes = Counter()
    plan_by_source = defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len(spaced_words(text))
    source_names = [*sorted(filter(lambda name: name is not None, sizes)), None]
    targets = compute_redistributed_targets(
        sizes, dict(zip(source_names, (5, 2, 1) * 3)), sizes.total()
    )
    assert sum(targets[name] == 3 * sizes[name] for name in source_names) >= 2

    for row in plan_mix(make_documents_df(spark, rows), (5, 2, 1)).collect():
        plan_by_source[row.source].append(row)
    assert sum(map(len, plan_by_source.values())) == len(rows)
    for source, plan_rows in plan_by_source.items():
        rate = targets[source] / sizes[source]
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in plan_rows
        )
        assert {row.copies for row in plan_rows} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row.copies for row in plan_rows) - rate * len(plan_rows)) < 1
        assert abs(
            sum(row.copies * row.size for row in plan_rows) - targets[source]
        ) < max(row.size for row in plan_rows)


def test_copies_match_prefix_sum_systematic_sampling(spark, rows, any_windows):
    plan_df = plan_mix(make_documents_df(spark, rows), (5, 2, 1), seed=5).selectExpr(
        "*",
        "xxhash64(5, doc_id, text_hash) AS lot",
        "pmod(xxhash64(5, coalesce('+' || source, '-')), 1000000000) / 1000000000 AS offset",
    )
    prefix_sums = {}
    for row in sorted(plan_df.collect(), key=lambda row: (row.size, row.lot)):
        previous_sum = prefix_sums.get(row.source, row.offset)
        prefix_sums[row.source] = previous_sum + row.target / row.source_size
        assert row.copies == math.floor(prefix_sums[row.source]) - math.floor(
            previous_sum
        )
    assert len(prefix_sums) == 8


def test_plan_depends_on_seed_but_not_row_order_or_partitioning(
    spark, rows, nothing_broadcast
):
    plans = [
        dict(
            plan_mix(
                make_documents_df(spark, rows[::step], num_partitions),
                (5, 2, 1),
                seed=seed,
            )
            .select("doc_id", "copies")
            .collect()
        )
        for step, num_partitions, seed in ((1, 1, 0), (-1, 9, 0), (1, 1, 1))
    ]
    assert plans[0] == plans[1] != plans[2]


def test_handles_named_weights_with_infeasible_budget(spark):
    documents_df = make_documents_df(
        spark,
        [(1, "a b", "web"), (2, "a b c", None), (3, "a", "spam"), (4, "", "blank")],
    )
    plan_df = plan_mix(documents_df, {"web": 0.7, None: 0.2, "blank": 0.1}, share=10)
    expected = [(1, 6.0, 3), (2, 9.0, 3), (3, 0.0, 0), (4, 0.0, 0)]
    assert_same_rows(plan_df.select("doc_id", "target", "copies"), expected)


def test_handles_edge_case_rows_and_conflicting_columns(odd):
    documents_df = with_conflicting_columns(odd, "size", "copies", "key", "target")
    plan_df = plan_mix(documents_df, (5, 2, 1), share=2.5)
    text_by_hash = dict(odd.selectExpr("xxhash64(text)", "text").collect())
    plan_by_document = {
        (row.doc_id, text_by_hash[row.text_hash], row.source): row
        for row in plan_df.collect()
    }
    assert [plan_by_document[row].size for row in make_edge_case_rows()[7:]] == [
        160,
        160,
        80,
        80,
        80,
        0,
    ]
    mixed_df = apply_mix(documents_df, plan_df)
    assert mixed_df.columns == documents_df.columns
    expected = [
        row
        for row in make_edge_case_rows()
        for _ in range(plan_by_document[row].copies)
    ]
    assert len(expected) >= 2 * len(make_edge_case_rows())
    assert_same_rows(mixed_df.select(odd.columns), expected)


def test_empty_input_returns_no_rows(empty):
    assert apply_mix(empty, plan_mix(empty, (1,))).collect() == []
