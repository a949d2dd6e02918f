"""Streaming workbook ingestion: announced deliveries, late-arriving unit columns, and restated entries."""

import random
from collections import defaultdict, deque
from datetime import date

import pytest

from tallyloom.operators.branch_sales import DELIVERY_ORDER, SALES_KEY
from tallyloom.operators.crosstab import SHEET_KEY
from tallyloom.plans import backfills, cancellations, store_reports
from tallyloom.sinks.keyed_table import MAX_UNSORTED_ROWS, KeyedTable
from tallyloom.sinks.unit_table import UnitTable
from tallyloom.streaming import ledger
from tests.documents import report
from tests.helpers import (
    assert_same_rows,
    fail_once,
    run_duckdb_query,
    rows_scanned,
    session_setting,
)

DAY = date(2024, 1, 31)


def figures(spark, file_name, barcode, values):
    rows = [
        (file_name, "sheet", barcode, "001", DAY, unit, float(figure))
        for unit, figure in values.items()
    ]
    string_fields = ", ".join(
        f"{name} string" for name in (*SHEET_KEY, "shop_barcode", "branch_id")
    )
    return spark.createDataFrame(
        rows, f"{string_fields}, sale_date date, unit string, figure double"
    )


def test_unit_column_names_are_stable_after_case_insensitive_collision(spark, tmp_path):
    table = UnitTable(spark, str(tmp_path), SHEET_KEY)
    table.load(figures(spark, "a", "1", {"cost": 1, "qty": 2}))
    table.load(figures(spark, "a", "2", {"Cost": 3, "Qty": 4, "a.b": 5}))
    wide_df = UnitTable(spark, str(tmp_path), SHEET_KEY).read()
    assert wide_df.columns == [
        "file_name",
        *SALES_KEY,
        "cost",
        "qty_",
        "Cost_",
        "qty",
        "a.b",
    ]
    expected = [
        ("a", "1", "001", DAY, 1, 2, None, None, None),
        ("a", "2", "001", DAY, None, None, 3, 4, 5),
    ]
    assert_same_rows(wide_df, expected)
    assert table.read(["Cost", "never seen"]).columns[4:] == ["Cost_", "never seen"]


def test_correction_replaces_all_units_of_row_regardless_of_load_order(spark, tmp_path):
    table = UnitTable(spark, str(tmp_path), SHEET_KEY)
    many_units = {f"u{i:04}": i for i in range(1_500)}
    table.load(figures(spark, "b", "1", {"Qty": 7}))
    table.load(
        figures(spark, "a", "1", many_units).union(figures(spark, "a", "2", many_units))
    )
    expected = [
        ("b", "1", "001", DAY, 7, *[None] * 1_500),
        ("a", "2", "001", DAY, None, *many_units.values()),
    ]
    assert_same_rows(table.read().collect(), expected)


def test_streamed_units_match_latest_sample_workbooks(spark, sample_dir):
    latest_sql = """
    SELECT reports.* FROM reports JOIN workbooks USING (file_name)
    QUALIFY rank() OVER (PARTITION BY shop_barcode, branch_id, sale_date ORDER BY received_at DESC, file_name DESC) = 1
    """
    expected = run_duckdb_query(
        sample_dir,
        latest_sql,
        reports=store_reports.crosstab_unit_columns(spark, sample_dir),
    )
    assert_same_rows(backfills.stream_unit_columns(spark, sample_dir), expected)


def make_sheet_df(spark, file_name, entries):
    rows = [(file_name, row_idx, *entry) for row_idx, entry in enumerate(entries)]
    return spark.createDataFrame(
        rows,
        "file_name string, row_idx int, id bigint, prodorder string, quantity double",
    )


def read_active_pairs(spark, output_dir):
    return (
        KeyedTable(spark, f"{output_dir}/cancellation_mapping")
        .read()
        .filter("NOT withdrawn")
        .drop("withdrawn")
    )


def reference_cancellation_pairs(files):
    latest_entries = {
        entry_id: entry
        for _, entries in sorted(files.items())
        for entry_id, *entry in entries
    }
    open_entries = defaultdict(deque)
    for entry_id, (order, quantity) in sorted(latest_entries.items()):
        queue = open_entries[order, abs(quantity)]
        if quantity > 0:
            queue.append(entry_id)
        else:
            yield queue.popleft() if queue else None, entry_id


def test_mapping_matches_full_recompute_after_every_restatement(spark, tmp_path):
    rng, files = random.Random(5), {}
    for batch_id, name in enumerate("bdaec"):
        ids = rng.sample(range(90), 50)
        files[name] = [
            (entry_id, rng.choice("pq"), rng.choice([1.0, 1.0, -1.0, 2.5, -2.5]))
            for entry_id in ids
        ]
        ledger.upsert_and_match_batch(
            make_sheet_df(spark, name, files[name]), batch_id, str(tmp_path)
        )
        assert_same_rows(
            read_active_pairs(spark, tmp_path), reference_cancellation_pairs(files)
        )


@pytest.mark.parametrize("table", ["entries", "pooled_ledger"])
def test_restatement_is_logged_once_when_batch_is_retried(
    spark, tmp_path, monkeypatch, table
):
    first_df = make_sheet_df(
        spark, "a", [(1, "p", 5.0), (2, "p", 5.0), (3, "p", -5.0), (4, "p", -5.0)]
    )
    second_df = make_sheet_df(spark, "b", [(1, "p", 6.0), (2, "p", 5.0), (4, "p", 5.0)])
    ledger.upsert_and_match_batch(first_df, 0, str(tmp_path))
    fail_once(
        monkeypatch,
        KeyedTable,
        "load",
        lambda self, *_: self.path.endswith(f"/{table}"),
    )
    with pytest.raises(InterruptedError):
        ledger.upsert_and_match_batch(second_df, 1, str(tmp_path))
    ledger.upsert_and_match_batch(second_df, 1, str(tmp_path))
    assert_same_rows(read_active_pairs(spark, tmp_path), [(2, 3)])
    restated_df = spark.read.parquet(f"{tmp_path}/restated_entries").select(
        "id", "former.quantity", "file_name"
    )
    assert_same_rows(restated_df, [(1, 5, "b"), (4, -5, "b")])
    revisions_df = spark.read.parquet(f"{tmp_path}/mapping_revisions").drop("batch")
    assert_same_rows(revisions_df, [(3, 1, 2, False), (4, 2, None, True)])


def test_unchanged_overlapping_rows_do_not_trigger_rematching(
    spark, tmp_path, monkeypatch
):
    def generate_sheet(name, num_rows):
        exprs = f"'{name}' AS file_name", "int(id) AS row_idx", "'p' AS prodorder"
        return spark.range(num_rows).selectExpr(
            "id", *exprs, "if(id % 5 = 4, -1D, 1D) AS quantity"
        )

    with session_setting(spark, MAX_UNSORTED_ROWS, "4500"):
        ledger.upsert_and_match_batch(generate_sheet("a", 5_000), 0, str(tmp_path))
        with rows_scanned(monkeypatch, "onward_from") as calls:
            ledger.upsert_and_match_batch(generate_sheet("b", 5_100), 1, str(tmp_path))
    assert [rows_returned for _, rows_returned in calls] == [1]
    assert read_active_pairs(spark, tmp_path).dropna().count() == 1_020


def test_streaming_matches_batch_on_sample_workbooks(spark, sample_dir):
    streamed_df = backfills.stream_workbook_cancellations(spark, sample_dir)
    assert_same_rows(
        streamed_df, cancellations.match_cancellations_from_workbooks(spark, sample_dir)
    )
