import random

import pytest
from tallyloom.sinks.files import write_table
from tallyloom.sinks.keyed_table import MAX_UNSORTED_ROWS, KeyedTable, Keying
from tallyloom.workspace import MAX_TASK_ROWS
from tests.helpers import assert_same_rows, rows_scanned, session_setting


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, "id long, amount long")


@pytest.fixture
def table(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), Keying(["id"]))
    table.overwrite(rows((1, 1), (2, 2), (11, 11), (None, 0)))
    return table


def test_upsert_preserves_existing_files_until_compaction(spark, table, rows):
    other_rows = [(i, i) for i in range(100, 120)]
    table.load(rows(*other_rows))
    snapshot_df = table.read()
    reopened = KeyedTable(spark, table.path)
    reopened.upsert(rows((2, None), (-21, 21)))
    expected = [(1, 1), (2, None), (11, 11), (-21, 21), (None, 0), *other_rows]
    assert_same_rows(reopened.read(), expected)
    assert set(snapshot_df.inputFiles()) < set(reopened.read().inputFiles())
    reopened.overwrite(reopened.read())
    assert_same_rows(
        spark.read.parquet(*reopened.read().inputFiles()).select("id", "amount"),
        expected,
    )
    assert snapshot_df.count() == 24


def test_small_loads_are_compacted_into_few_layers(table, rows):
    for i in range(12):
        table.load(rows((i, -i), (100 + i, 0)))
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 3
    assert_same_rows(table.read().filter("id < 100"), [(i, -i) for i in range(12)])


def test_layers_are_compacted_only_at_fan_in_threshold(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), Keying(["id"], summed=True, fan_in=4))
    layer_counts = []
    for i in range(1, 9):
        table.load(
            rows((None, 1), (0, None), *((10 * i + offset, 1) for offset in range(10)))
        )
        layer_counts.append(
            len(list(tmp_path.glob("data/*"))) - len(table.superseded_folders())
        )
    assert layer_counts == [1, 2, 3, 1, 2, 3, 1, 2]
    assert_same_rows(
        table.read(), [(None, 8), (0, None), *((i, 1) for i in range(10, 90))]
    )


def test_merge_on_read_partitions_scale_with_uncompacted_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), Keying(["id"], read_whole=True, fan_in=4))
    with session_setting(spark, MAX_UNSORTED_ROWS, "100"), session_setting(
        spark, MAX_TASK_ROWS, "100"
    ):
        for amount in range(3):
            table.load(spark.range(1_000).selectExpr("id", f"{amount} AS amount"))
        assert table.read().rdd.getNumPartitions() >= 30
        assert_same_rows(table.read(), [(i, 2) for i in range(1_000)])


def test_lookup_with_narrower_key_type_returns_latest_rows(table, rows):
    table.load(rows((2, 20)))
    matched_df = table.matching(
        rows((2, 0), (2, 1), (11, 0), (7, 0)).selectExpr("int(id) AS id")
    )
    assert_same_rows(matched_df, [(2, 20), (11, 11)])


def test_lookup_of_new_and_late_orders_skips_most_of_large_table(
    spark, tmp_path, monkeypatch
):
    def make_orders(*bounds):
        return spark.range(*bounds).selectExpr(
            "format_string('SO%08d', id) AS order_no", "1L AS lines"
        )

    table = KeyedTable(spark, str(tmp_path), Keying(["order_no"], summed=True))
    table.load(make_orders(0, 1_000_000).repartition(8))
    with rows_scanned(monkeypatch, "matching") as scans:
        table.matching(make_orders(1_000_000, 1_010_000))
        table.matching(
            make_orders(999_000, 1_020_000).union(make_orders(7, 900_000, 300_000))
        )
    assert scans[0] == (0, 0) and scans[1][1] == 1_003 and scans[1][0] <= 80_000


def test_known_keys_deduplicates_and_prunes_files(
    spark, tmp_path, monkeypatch, nothing_broadcast
):
    table = KeyedTable(
        spark, str(tmp_path), Keying(["order_no", "id"], looked_up_by=["order_no"])
    )
    with session_setting(spark, MAX_UNSORTED_ROWS, "100"), rows_scanned(
        monkeypatch, "known_keys"
    ) as scans:
        table.load(
            spark.range(40_000).selectExpr("nullif(id DIV 4, 0) AS order_no", "id")
        )
        known_keys_df = table.known_keys(
            spark.createDataFrame([(None,), (7,), (7,), (10_000,)], "order_no long")
        )
    assert_same_rows(known_keys_df, [(7,)])
    assert scans[0][0] < 4_000


def test_sorted_layer_lookups_match_reference_dict(spark, tmp_path, any_windows):
    rng, expected = random.Random(6), {}
    names = [None, "", "a", "a ", "B", "ไทย", "😀", *map(str, range(20))] + ["hot"] * 13

    def make_df(values):
        return spark.createDataFrame(
            list(values), "name string, number long, amount long"
        )

    table = KeyedTable(spark, str(tmp_path / "a table"), Keying(["name", "number"]))
    with session_setting(spark, MAX_UNSORTED_ROWS, "50"):
        for load_id, count in enumerate([3_000, 2_500, 600, 0, 30]):
            keys = {(rng.choice(names), rng.randrange(-300, 300)) for _ in range(count)}
            table.load(make_df((*key, load_id) for key in keys))
            expected |= dict.fromkeys(keys, load_id)
    expected_rows = [(*key, load_id) for key, load_id in expected.items()]
    assert_same_rows(table.read(), expected_rows)

    lookup_keys = {
        ("hot", -300),
        ("hot", 299),
        ("😀", 299),
        ("absent", 0),
        *rng.sample(sorted(keys, key=str), 3),
    }
    matched_df = table.matching(make_df((*key, 0) for key in lookup_keys))
    assert_same_rows(
        matched_df,
        [row for row in expected_rows if row[:2] in lookup_keys and row[0] is not None],
    )
    lower_bounds = {"hot": -250, "": 0, "7": 400}
    matched_df = table.onward_from(
        make_df((*bound, 0) for bound in lower_bounds.items()), 280
    )
    assert_same_rows(
        matched_df,
        [
            row
            for row in expected_rows
            if lower_bounds.get(row[0], 999) <= row[1] <= 280
        ],
    )


def test_upsert_rejects_duplicate_keys(table, rows):
    with pytest.raises(ValueError, match="unique"):
        table.upsert(rows((2, 5), (2, 6)))


def test_load_is_idempotent_per_batch_id(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), Keying(["id"], summed=True))
    table.load(rows((1, 1), (2, 2), (11, 11), (None, 0)))
    for batch_id in (0, 0, 1):
        table.load(rows((1, 10), (None, 10)), batch_id)
    assert_same_rows(table.read(), [(1, 21), (2, 2), (11, 11), (None, 20)])
    superseded = table.superseded_folders()
    assert superseded and not any(
        folder in path for folder in superseded for path in table.read().inputFiles()
    )


def test_concurrent_writer_fails_instead_of_losing_data(spark, table, rows):
    stale_writer = KeyedTable(spark, table.path)
    table.load(rows((1, 5)))
    with pytest.raises(FileExistsError):
        stale_writer.load(rows((11, 5)))


@pytest.mark.parametrize("name", ["", "..", "a/../.."])
def test_write_table_rejects_names_resolving_to_output_dir_or_above(
    rows, tmp_path, name
):
    with pytest.raises(ValueError, match="does not name an output"):
        write_table(rows((1, 1)), str(tmp_path / "inner" / "out"), name)
