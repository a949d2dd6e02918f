import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyloom.llm import sharding
from tallyloom.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tallyloom.workspace import materialize
from tests.helpers import assert_same_rows, session_setting
from tests.llm.corpus import make_edge_case_rows, with_conflicting_columns


def expected_shard_positions(num_rows, num_shards):
    return [(i % num_shards, i // num_shards) for i in range(num_rows)]


def test_communication_matrix_follows_hypergeometric_distribution():
    sample_counts = Counter(
        tuple(list(sample_communication_matrix([2, 4, 3], 3, seed))[1])
        for seed in range(4000)
    )
    assert len(sample_counts) == 12
    for matrix_row, count in sample_counts.items():
        expected = (
            4000
            * math.prod(math.comb(3, cell) for cell in matrix_row)
            / math.comb(9, 4)
        )
        assert abs(count - expected) < 4 * math.sqrt(expected)


def test_communication_matrix_is_exact_for_a_trillion_rows():
    partition_sizes = [0, 10**12, 5, 3 * 10**11]
    matrix = np.array(list(sample_communication_matrix(partition_sizes, 7, seed=1)))
    assert (
        matrix.min() >= 0
        and matrix.sum(axis=1).tolist() == partition_sizes
        and np.ptp(matrix.sum(axis=0)) <= 1
    )


@pytest.mark.parametrize("shards", [1, 7])
def test_shards_are_balanced_and_randomly_ordered(spark, shards):
    df = spark.range(0, 100, 1, 5).union(spark.range(100, 10_003, 1, 1))
    assignments = np.array(shuffle_into_shards(df, shards).orderBy("id").collect())
    assert assignments[:, 0].tolist() == list(range(10_003))
    assert sorted(map(tuple, assignments[:, 1:].tolist())) == sorted(
        expected_shard_positions(10_003, shards)
    )
    assert abs(np.corrcoef(assignments[:, 0], assignments[:, 2])[0, 1]) < 0.04
    assert abs(np.corrcoef(assignments[1:, 2], assignments[:-1, 2])[0, 1]) < 0.04
    assert np.mean(assignments[1:, 1] == assignments[:-1, 1]) == pytest.approx(
        1 / shards, abs=0.02
    )


def test_shuffle_is_deterministic_per_seed(spark):
    baseline, same_seed, other_seed = (
        sorted(shuffle_into_shards(spark.range(200), 4, seed).collect())
        for seed in (0, 0, 1)
    )
    assert baseline == same_seed != other_seed


@pytest.mark.parametrize(
    ("cells", "broadcast_bytes"),
    [(1 << 22, "10m"), (24, "-1")],
    ids=["whole", "in blocks"],
)
def test_shard_assignments_match_communication_matrix(
    spark, monkeypatch, cells, broadcast_bytes
):
    df = spark.range(0, 2000, 1, 10)
    baseline = sorted(shuffle_into_shards(df, 8, seed=3).collect())
    monkeypatch.setattr(sharding, "CELLS_DRAWN_AT_ONCE", cells)
    with session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_bytes
    ):
        assignments = sorted(shuffle_into_shards(df, 8, seed=3).collect())
    transfer_counts = Counter((row.id // 200, row.shard) for row in assignments)
    assert assignments == baseline and transfer_counts == dict(
        np.ndenumerate(list(sample_communication_matrix([200] * 10, 8, seed=3)))
    )


@pytest.mark.parametrize("shards", [7, 64, 5000])
def test_large_shard_counts_preserve_parallelism(spark, monkeypatch, shards):
    input_df = spark.range(0, 4003, 1, 20)
    materialized_dfs = []
    monkeypatch.setattr(
        sharding,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    assignments = np.array(
        shuffle_into_shards(input_df, shards).orderBy("id").collect()
    )
    assert [df.rdd.getNumPartitions() for df in materialized_dfs] == [20]
    assert sorted(map(tuple, assignments[:, 1:].tolist())) == sorted(
        expected_shard_positions(4003, shards)
    )
    assert abs(np.corrcoef(assignments[:, 0], assignments[:, 1])[0, 1]) < 0.06
    assert abs(np.corrcoef(assignments[1:, 1], assignments[:-1, 1])[0, 1]) < 0.06


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(shuffle_into_shards(spark.range(100), 3), str(tmp_path / "shards"))
    slots_per_file = [
        pq.read_table(path)["slot"].to_pylist()
        for path in (tmp_path / "shards" / "shard=0").glob("*.parquet")
    ]
    assert all(slots == sorted(slots) for slots in slots_per_file) and sorted(
        sum(slots_per_file, [])
    ) == list(range(34))


def test_handles_edge_case_rows_conflicting_columns_and_more_shards_than_rows(odd):
    sharded_df = shuffle_into_shards(
        with_conflicting_columns(odd, "shard", "slot", "position"), 20
    )
    assert_same_rows(
        sharded_df.select(*odd.columns, "position"),
        [(*row, "extra") for row in make_edge_case_rows()],
    )
    assert_same_rows(
        sharded_df.select("shard", "slot"),
        expected_shard_positions(len(make_edge_case_rows()), 20),
    )


def test_empty_input_returns_no_rows(empty):
    assert shuffle_into_shards(empty, 8).collect() == []
