import random
from collections import defaultdict

import pytest

from tallyloom.operators.matching import Ledger
from tallyloom.plans import cancellations
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_data_dir,
    get_reference_sql,
    read_table_rows,
)

SMALL_LEDGER = [
    (entry_id, order, "M1", quantity)
    for entry_id, (order, quantity) in enumerate(
        zip("aaaaaabbccc", [10, 10, 5, -10, -5, -10, 7, 0, -4, 4, -4]), 1
    )
]


def make_edge_case_ledger():
    """Return unordered entries with a hot order key, many orphans, nulls, zeros and keys that differ by a space."""
    rng = random.Random(3)
    return [
        (
            entry_id,
            rng.choice(
                ["hot"] * 5 + ["hot ", "HOT", "", None, f"order {rng.randrange(15)}"]
            ),
            rng.choice(["M1", "M2", None]),
            rng.choice([None, 0, 1, 1, 1, -1, -1, 2, 2, -2, 7, -9]),
            rng.choice(
                [None, f"2024-0{rng.randrange(1, 4)}-01 0{rng.randrange(9)}:00:00.5"]
            ),
        )
        for entry_id in rng.sample(range(-500, 2**40), 500)
    ]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return make_data_dir(
        tmp_path_factory.mktemp("ledger"), production_ledger=make_edge_case_ledger()
    )


def reference_match(entries, pop_index):
    """Match reversals to open entries per order and absolute quantity; `pop_index` is 0 for FIFO, -1 for LIFO."""
    open_entries, pairs = defaultdict(list), {}
    for entry_id, order, _, quantity, *_ in sorted(entries):
        if order is not None and quantity:
            queue = open_entries[order, abs(quantity)]
            if quantity > 0:
                queue.append(entry_id)
            else:
                pairs[entry_id] = queue.pop(pop_index) if queue else None
    return pairs


def reference_match_by_unit(entries):
    open_units = defaultdict(list)
    allocations = defaultdict(int)
    for entry_id, order, _, quantity, *_ in sorted(entries):
        if order is not None and quantity:
            open_units[order] += [entry_id] * quantity
            for _ in range(-quantity):
                allocations[
                    entry_id, open_units[order].pop(0) if open_units[order] else None
                ] += 1
    return [(*pair, count) for pair, count in allocations.items()]


def test_orphan_reversal_stays_unmatched_and_does_not_affect_other_pairs(
    spark, tmp_path
):
    data_dir = make_data_dir(tmp_path / "in", production_ledger=SMALL_LEDGER)
    for _ in range(2):
        cancellations.match_cancellations(spark, data_dir, str(tmp_path / "out"))
    mapping_df = spark.read.parquet(str(tmp_path / "out" / "cancellation_mapping"))
    assert_same_rows(mapping_df, [(1, 4), (3, 5), (2, 6), (None, 9), (10, 11)])


def test_strict_mode_raises_on_orphan_and_writes_nothing(spark, tmp_path):
    data_dir = make_data_dir(tmp_path / "in", production_ledger=SMALL_LEDGER)
    with pytest.raises(ValueError, match="Entry 9 cancels nothing"):
        cancellations.match_cancellations(
            spark, data_dir, str(tmp_path / "out"), strict=True
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("bad_id", [None, 1])
def test_rejects_null_or_duplicate_ids(spark, tmp_path, bad_id):
    data_dir = make_data_dir(
        tmp_path, production_ledger=[*SMALL_LEDGER, (bad_id, "a", "M1", 1)]
    )
    with pytest.raises(ValueError, match="filled and unique"):
        cancellations.match_cancellations(spark, data_dir)


def test_ledger_supports_custom_columns_and_rejects_reserved_names(spark):
    payments_df = spark.sql(
        "SELECT * FROM VALUES (1, 'a', 1.5), (2, 'b', 1.5), (3, 'b', -1.5) AS t(no, account, amount)"
    )
    assert_same_rows(
        Ledger(payments_df, ["account"], id="no", quantity="amount").earliest_first(),
        [("b", 2, 3)],
    )
    with pytest.raises(ValueError, match="rename"):
        Ledger(
            payments_df.withColumnRenamed("account", "size"),
            ["size"],
            id="no",
            quantity="amount",
        )


def test_fifo_and_lifo_pairs_match_reference(spark, odd_dir, any_windows):
    fifo = reference_match(make_edge_case_ledger(), 0)
    lifo = reference_match(make_edge_case_ledger(), -1)
    expected = [
        (minus_id, plus_id, fifo[minus_id], plus_id != fifo[minus_id])
        for minus_id, plus_id in lifo.items()
    ]
    assert_same_rows(cancellations.match_cancellations_latest(spark, odd_dir), expected)


def test_allocation_matches_reference_on_edge_case_ledger(spark, odd_dir, any_windows):
    assert_same_rows(
        cancellations.partial_reversal_allocation(spark, odd_dir),
        reference_match_by_unit(make_edge_case_ledger()),
    )


def test_allocation_matches_reference_on_sample_ledger(spark, sample_dir):
    entries = [
        tuple(row.values()) for row in read_table_rows(sample_dir, "production_ledger")
    ]
    assert_same_rows(
        cancellations.partial_reversal_allocation(spark, sample_dir),
        reference_match_by_unit(entries),
    )


@pytest.mark.parametrize(
    "job",
    [
        cancellations.unmatched_entries,
        cancellations.reversal_candidates,
        cancellations.correction_chains,
        cancellations.orphan_reversals,
        cancellations.reversal_lag_by_material,
    ],
    ids=lambda job: job.__name__,
)
def test_job_matches_sql_on_edge_case_ledger(spark, odd_dir, any_windows, job):
    assert_matches_sql(job(spark, odd_dir), odd_dir, get_reference_sql(job))


def test_duplicate_sale_is_matched_to_only_one_return(spark, tmp_path):
    def make_line(line_id, quantity, created_at):
        return {
            "line_id": line_id,
            "order_no": "o",
            "mat_no": "M1",
            "quantity": quantity,
            "order_cdate": created_at,
        }

    sale = make_line(1, 1.5, "2024-01-01 23:59:00")
    lines = [
        sale,
        sale,
        make_line(2, -1.5, "2024-01-02 00:01:00"),
        make_line(3, -1.5, None),
        make_line(4, -1, "2024-01-03"),
    ]
    result_df = cancellations.match_sales_returns(
        spark, make_data_dir(tmp_path, order_data=lines)
    )
    assert_same_rows(
        result_df,
        [(2, 1, "o", "M1", 1), (3, None, "o", "M1", None), (4, None, "o", "M1", None)],
    )
