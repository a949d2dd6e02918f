"""Each stream is fed shuffled input, stopped in the middle of a batch and resumed."""

import functools
import random
import shutil
from collections import defaultdict
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyloom import storage
from tallyloom.operators.baskets import ITEM_KEY
from tallyloom.operators.production import cancellation_mapping
from tallyloom.plans import backfills
from tallyloom.sinks.keyed_table import MAX_UNSORTED_ROWS, KeyedTable, Keying
from tallyloom.sources.tables import SCHEMAS, read_table, table_path
from tallyloom.streaming import documents, ledger, orders
from tallyloom.streaming.runner import (
    read_backfill_stream,
    start_batches,
    read_table_stream,
)
from tallyloom.workspace import MAX_TASK_ROWS, materialize
from tests.documents import (
    make_calendar_page,
    make_place_page_row,
    report,
    make_sunrise_row,
    make_workbook,
)
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    fail_once,
    make_data_dir,
    run_duckdb_query,
    rows_scanned,
    run_ahead,
    session_setting,
    get_reference_sql,
    read_table_rows,
    write_rows,
)


@pytest.fixture(scope="module")
def shuffled_dir(tmp_path_factory):
    chance = random.Random(8)
    pick = chance.choice
    lines = [
        {
            "line_id": line_id,
            "order_no": pick([None, *"abcdefghijklmnopqrstuvwxyz"]),
            "web_name": pick([None, "web", "Offline"]),
            "mat_no": pick([None, "A", "B", "C"]),
            "price": pick([None, 5, 10, 10.5]),
            "order_cdate": pick(
                [None, "2023-12-25 00:00:00", "2023-12-24 23:59:59", "2024-01-01"]
            ),
            "quantity": pick([None, -1, 1, 1, 1]),
            "amount": pick([0, 10, 10, 10]),
            "online": pick([0, 1, 1, 2]),
            "loaded_at": "2024-01-01",
        }
        for line_id in range(90)
    ]
    tables = {
        "order_data": lines + lines[:30],
        "production_ledger": [
            (n, pick(["a", "a", "b", None]), "M", pick([1, 1, -1, 2, -2, 0]))
            for n in range(90)
        ],
        "calendar_pages": [
            (
                n,
                pick("AB"),
                "",
                pick([None, make_calendar_page(make_sunrise_row(1, f"06:{n}"))]),
                f"2024-01-0{pick('123')}",
            )
            for n in range(10, 30)
        ],
        "place_pages": [
            make_place_page_row(
                n,
                pick([None, "x", "y"]),
                pick([None, "Rd", "Rd 10330"]),
                fetched_at=f"2024-0{pick('17')}-01",
            )
            for n in range(30)
        ],
        "workbooks": [
            (
                "reports/z",
                "2024-02-01",
                make_workbook({"s": report([1, "old", 1, 10], [2, "kept", 2, 20])}),
            ),
            ("reports/b", "2024-02-02", make_workbook({"s": report([1, "wins", 5])})),
            (
                "reports/a",
                "2024-02-02",
                make_workbook({"s": report([1, "loses the tie", 4, 40])}),
            ),
            ("reports/c", "2024-02-03", b""),
            (
                "orders/d",
                "2024-02-04",
                make_workbook({"s": report([1, "no report", 9])}),
            ),
        ],
    }
    for rows in tables.values():
        chance.shuffle(rows)
    products = [{"sku_id": sku, "description": sku.lower()} for sku in "AC"] + [
        {"sku_id": "B", "material_ref": "A"}
    ]
    days = [("A", "2024-01-01", "05:00", "17:00"), ("C", "2022-01-01", None, None)]
    return make_data_dir(
        tmp_path_factory.mktemp("shuffled"),
        product_master=products,
        sun_days=days,
        **tables,
    )


@pytest.fixture
def stop_and_resume(spark, shuffled_dir, tmp_path, monkeypatch):
    """Run a job that stops after it has written its second batch but before Spark records that, then rerun it."""
    pending = [True]

    def start_stopping(stream, apply, *arguments):
        def apply_then_stop(batch, batch_id):
            apply(batch, batch_id)
            if batch_id == 1 and pending:
                raise InterruptedError(pending.pop())

        return start_batches(stream, apply_then_stop, *arguments)

    for module in (documents, ledger, orders):
        monkeypatch.setattr(module, "start_batches", start_stopping)

    def run(job):
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            job(spark, shuffled_dir, str(tmp_path))
        return job(spark, shuffled_dir, str(tmp_path))

    return run


@pytest.mark.parametrize(
    "job",
    [
        backfills.stream_price_structure,
        backfills.stream_basket_counts,
        backfills.stream_order_totals,
        backfills.stream_match_cancellations,
        backfills.stream_sun_times_upsert,
    ],
    ids=lambda job: job.__name__,
)
def test_a_resumed_stream_equals_one_pass(stop_and_resume, shuffled_dir, job):
    assert_matches_sql(stop_and_resume(job), shuffled_dir, get_reference_sql(job))


def test_late_lines_are_set_apart_once(spark, stop_and_resume, shuffled_dir, tmp_path):
    daily = stop_and_resume(backfills.stream_daily_channel_sales)
    assert_matches_sql(
        daily, shuffled_dir, get_reference_sql(backfills.stream_daily_channel_sales)
    )
    set_apart = spark.read.parquet(str(tmp_path / "late_lines"))
    assert set_apart.count() == sum(day.late_lines for day in daily.collect()) > 0


def test_only_late_lines_take_their_details_through_deduplication(
    spark, tmp_path, monkeypatch
):
    common = {
        "order_no": "SO1",
        "mat_no": "A",
        "order_cdate": "2024-01-01",
        "quantity": 2,
        "amount": 5,
        "online": 0,
    }
    loads = {1: "2024-01-08", 2: None, 3: "2024-01-09", None: "2024-01-02"}
    lines = [
        common | {"line_id": line_id, "loaded_at": loaded_at}
        for line_id, loaded_at in loads.items()
    ]
    lines.append(
        common
        | {"line_id": 4, "loaded_at": "2024-01-09", "order_no": None, "quantity": None}
    )
    details = []

    def start_recording(stream, apply, *arguments):
        def record_then_apply(batch, batch_id):
            batch = materialize(batch)
            details.extend(
                batch.filter("late IS NOT TRUE")
                .select("order_no", "mat_no", "loaded_at")
                .collect()
            )
            apply(batch, batch_id)

        return start_batches(stream, record_then_apply, *arguments)

    monkeypatch.setattr(orders, "start_batches", start_recording)
    daily = backfills.stream_daily_channel_sales(
        spark, make_data_dir(tmp_path / "in", order_data=lines * 2), str(tmp_path)
    )
    day = date(2024, 1, 1)
    loaded = datetime(2024, 1, 9)
    assert_same_rows(daily, [(day, "Offline", 2, 4, 10, 2)])
    late_lines = [
        (3, "SO1", "Offline", "A", day, 2, 5, loaded),
        (4, None, "Offline", "A", day, None, 5, loaded),
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "late_lines")).drop("batch"), late_lines
    )
    assert details == [(None, None, None)] * 3


def test_each_map_page_is_appended_once(spark, stop_and_resume, shuffled_dir, tmp_path):
    daily = stop_and_resume(backfills.stream_place_lookups)
    assert_matches_sql(
        daily, shuffled_dir, get_reference_sql(backfills.stream_place_lookups)
    )
    good, failed = (
        spark.read.parquet(str(tmp_path / name)).select("page_id")
        for name in ("places", "failed_lookups")
    )
    assert_same_rows(
        good.union(failed),
        run_duckdb_query(shuffled_dir, "SELECT page_id FROM place_pages"),
    )


def test_the_report_received_last_wins(spark, stop_and_resume, tmp_path):
    day = date(2024, 1, 31)
    table = stop_and_resume(backfills.stream_crosstab_ingest)
    assert_same_rows(
        table,
        [
            ("1", "001", day, 5, None, "reports/b"),
            ("2", "001", day, 2, 20, "reports/z"),
        ],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine" / "reports")).select(
            "file_name"
        ),
        [("reports/c",)],
    )


def test_an_alert_is_not_repeated_after_a_restart(spark, tmp_path, nothing_broadcast):
    usual = spark.sql(
        "SELECT 'Offline' AS channel, 'A' AS mat_no, CAST(100 AS DECIMAL(18, 4)) AS reference_price"
    )
    common = {"mat_no": "A", "order_cdate": "2024-01-01", "amount": 1, "online": 0}
    for delivery, prices in enumerate([{1: 74.9999, 2: 75}, {1: 74.9999, 3: -1}]):
        lines = [
            {"line_id": line_id, "price": price, **common}
            for line_id, price in prices.items()
        ]
        write_rows(tmp_path / "landing" / f"{delivery}.parquet", "order_data", lines)
        stream = read_table_stream(spark, str(tmp_path / "landing"), "order_data")
        orders.start_price_alerts(
            stream, usual, str(tmp_path), below=0.75
        ).awaitTermination()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "price_alerts")).select("line_id"),
        [(1,), (3,)],
    )


def test_a_late_entry_revises_earlier_pairs(spark, tmp_path):
    deliveries = [
        ([(5, "a", "M", 1), (6, "a", "M", -1), (7, "a", "M", -1)], [(5, 6), (None, 7)]),
        ([(1, "a", "M", 1)], [(1, 6), (5, 7)]),
    ]
    for delivery, (entries, pairs) in enumerate(deliveries):
        write_rows(
            tmp_path / "landing" / f"{delivery}.parquet", "production_ledger", entries
        )
        stream = read_table_stream(
            spark, str(tmp_path / "landing"), "production_ledger"
        )
        ledger.start_matching(stream, str(tmp_path)).awaitTermination()
        assert_same_rows(
            KeyedTable(spark, str(tmp_path / "cancellation_mapping")).read(), pairs
        )


def test_an_orderly_batch_of_a_standing_order_reads_one_state_and_the_entries_it_takes(
    spark, tmp_path, monkeypatch
):
    def entries(*bounds):
        return spark.range(*bounds).selectExpr(
            "10 * id AS id", "'PO' AS prodorder", "if(id % 5 = 4, -1L, 1L) quantity"
        )

    with session_setting(spark, MAX_UNSORTED_ROWS, "1000"):
        ledger.match_batch(entries(0, 100_000), 0, str(tmp_path))
        with rows_scanned(monkeypatch, "onward_from", "matching") as scanned:
            ledger.match_batch(entries(100_000, 100_500), 1, str(tmp_path))
            late = spark.sql(
                "SELECT 1004895L AS id, 'PO' AS prodorder, -1L AS quantity"
            )
            ledger.match_batch(late, 2, str(tmp_path))
    # The late entry has ten behind it, among them two cancellations whose former pairs are looked up as well.
    assert [returned for _, returned in scanned] == [1, 100, 11, 3, 2] and all(
        opened < 6_000 for opened, _ in scanned
    )
    mapping = KeyedTable(spark, str(tmp_path / "cancellation_mapping")).read()
    assert_same_rows(mapping, cancellation_mapping(entries(0, 100_500).union(late)))


def test_the_mapping_is_that_of_a_plain_queue_after_every_batch(
    spark, tmp_path, any_windows
):
    chance, seen = random.Random(9), set()
    ids = [-(2**63), *range(150), 2**63 - 1]
    rows = [
        (number, chance.choice("aab"), chance.choice([1, 1, -1, -1, 2, -2]))
        for number in ids
    ]
    batches = [
        rows[20:60],
        rows[60:90:2],
        rows[:20] + rows[30:35] + rows[61:90:2] * 2,
        [],
        rows[100:],
        rows[90:100],
    ]
    for batch_id, batch in enumerate(batches):
        entries = spark.createDataFrame(
            batch, "id long, prodorder string, quantity long"
        )
        ledger.match_batch(entries, batch_id, str(tmp_path))
        seen.update(batch)
        waiting, pairs = defaultdict(list), []
        for number, order, quantity in sorted(seen):
            queue = waiting[order, abs(quantity)]
            if quantity > 0:
                queue.append(number)
            else:
                pairs.append((queue.pop(0) if queue else None, number))
        assert_same_rows(
            KeyedTable(spark, str(tmp_path / "cancellation_mapping")).read(), pairs
        )


@pytest.mark.parametrize("table", ["ranks", "cancellation_mapping", "entries"])
def test_a_matching_batch_that_stops_between_its_tables_can_be_repeated(
    spark, tmp_path, monkeypatch, table
):
    def entries(*rows):
        return spark.createDataFrame(rows, "id long, quantity long").selectExpr(
            "*", "'a' AS prodorder"
        )

    ledger.match_batch(entries((5, 1), (6, -1), (7, -1)), 0, str(tmp_path))
    fail_once(
        monkeypatch,
        storage,
        "publish_text",
        when=lambda spark, path, text: f"/{table}/" in path,
    )
    with pytest.raises(InterruptedError):
        ledger.match_batch(entries((1, 1), (8, 1), (9, -1)), 1, str(tmp_path))
    ledger.match_batch(entries((1, 1), (8, 1), (9, -1)), 1, str(tmp_path))
    assert_same_rows(
        KeyedTable(spark, str(tmp_path / "cancellation_mapping")).read(),
        [(1, 6), (5, 7), (8, 9)],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "mapping_revisions")),
        [(6, 5, 1, 1), (7, None, 5, 1)],
    )


def test_a_table_of_many_files_is_streamed_without_a_copy(spark, tmp_path):
    for number in range(4):
        write_rows(
            tmp_path / "in" / "divisions.parquet" / f"{number}.parquet",
            "divisions",
            [(str(number),)],
        )
    stream = read_backfill_stream(
        spark, str(tmp_path / "in"), "divisions", str(tmp_path), batches=2
    )
    sizes = []
    start_batches(
        stream, lambda batch, _: sizes.append(batch.count()), str(tmp_path), None
    ).awaitTermination()
    assert (
        sizes == [2, 2] and not (tmp_path / "landing" / "divisions" / "rows").exists()
    )


def make_data_dir_with_table_dir(folder, data_dir, table):
    """A data folder with the tables of another, but for one, whose files go into the folder that is returned."""
    (folder / f"{table}.parquet").mkdir(parents=True)
    for name in SCHEMAS.keys() - {table}:
        shutil.copy(table_path(data_dir, name), folder)
    return folder / f"{table}.parquet"


@pytest.fixture(scope="module")
def reruns(request, spark, shuffled_dir, tmp_path_factory):
    def check(job, table, files_at_first):
        folder = tmp_path_factory.mktemp(f"{job.__name__}_{files_at_first}")
        files = make_data_dir_with_table_dir(folder / "in", shuffled_dir, table)
        # The lines of the alerts' base year must all be there at the first run.
        rows = sorted(
            read_table_rows(shuffled_dir, table),
            key=lambda row: str(row.get("order_cdate")).startswith("2024"),
        )
        split = len(rows) * 4 // 5
        for number in range(files_at_first):
            write_rows(
                files / f"{number}.parquet", table, rows[number:split:files_at_first]
            )
        job(spark, str(files.parent), str(folder), batches=1)
        write_rows(files / "added.parquet", table, rows[split:])
        one_pass = (
            run_duckdb_query(shuffled_dir, get_reference_sql(job))
            if get_reference_sql(job)
            else job(spark, shuffled_dir, batches=1)
        )
        for _ in range(2):
            assert_same_rows(
                job(spark, str(files.parent), str(folder), batches=1), one_pass
            )

    with run_ahead(
        request, test_a_rerun_takes_in_a_file_that_was_added, check
    ) as futures:
        yield futures


@pytest.mark.parametrize(
    ("job", "table", "files_at_first"),
    [
        (backfills.stream_price_structure, "order_data", 1),
        (backfills.stream_price_structure, "order_data", 3),
        (backfills.stream_daily_channel_sales, "order_data", 1),
        (backfills.stream_order_totals, "order_data", 3),
        (backfills.stream_price_alerts, "order_data", 3),
        (backfills.stream_basket_counts, "order_data", 1),
        (backfills.stream_match_cancellations, "production_ledger", 3),
        (backfills.stream_crosstab_ingest, "workbooks", 1),
        (backfills.stream_sun_times_upsert, "calendar_pages", 3),
        (backfills.stream_place_lookups, "place_pages", 1),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_a_rerun_takes_in_a_file_that_was_added(
    request, reruns, job, table, files_at_first
):
    reruns[request.node].result()


def test_a_landed_file_that_changes_is_an_error(spark, tmp_path):
    data = make_data_dir(tmp_path / "in", divisions=[("Bath",)])
    read_backfill_stream(spark, data, "divisions", str(tmp_path), batches=3)
    write_rows(table_path(data, "divisions"), "divisions", [("Bath",), ("Rugs",)])
    with pytest.raises(ValueError, match="has changed or gone"):
        read_backfill_stream(spark, data, "divisions", str(tmp_path), batches=3)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (backfills.stream_price_structure, "order_data"),
        (functools.partial(backfills.stream_basket_counts, top=10), "order_data"),
        (backfills.stream_match_cancellations, "production_ledger"),
    ],
    ids=["prices", "baskets", "cancellations"],
)
def test_a_small_batch_writes_a_small_part_of_the_stored_tables(
    spark, sample_dir, tmp_path, job, table
):
    files = make_data_dir_with_table_dir(tmp_path / "in", sample_dir, table)
    rows = read_table_rows(sample_dir, table)
    written = []
    for name, delivered in (("many", rows[:-100]), ("few", rows[-100:])):
        write_rows(files / f"{name}.parquet", table, delivered)
        job(spark, str(files.parent), str(tmp_path / "out"), batches=1)
        written.append(
            sum(
                pq.read_metadata(path).num_rows
                for path in tmp_path.glob("out/*/data/*/*.parquet")
            )
        )
    assert 0 < written[1] - written[0] < min(300, written[0] / 50)


@pytest.mark.parametrize(
    "job", [backfills.stream_order_totals, backfills.stream_basket_counts]
)
def test_a_batch_of_thousands_of_new_orders_opens_little_of_the_stored_ones(
    spark, tmp_path, monkeypatch, job
):
    data = make_data_dir(
        tmp_path / "tables", product_master=[{"sku_id": "A", "description": "a"}]
    )
    files = make_data_dir_with_table_dir(tmp_path / "in", data, "order_data")
    with session_setting(spark, MAX_UNSORTED_ROWS, "10000"), rows_scanned(
        monkeypatch, "matching"
    ) as scanned:
        for name, numbers in (
            ("old", range(60_000)),
            ("new", [30_000, *range(60_000, 63_000)]),
        ):
            lines = [
                {"line_id": n, "order_no": f"SO{n:06}", "mat_no": "A", "quantity": 1}
                for n in numbers
            ]
            write_rows(files / f"{name}.parquet", "order_data", lines)
            job(spark, str(files.parent), str(tmp_path / "out"), batches=1)
    assert scanned[0][1] == 1 and sum(opened for opened, _ in scanned) < 4_000


def test_the_ranking_stays_exact_while_its_leaders_rise_and_fall(spark, tmp_path):
    data = make_data_dir(
        tmp_path / "in",
        product_master=[{"sku_id": sku, "description": "x"} for sku in "ABCD"],
    )
    deliveries = [
        ({"A": "123", "B": "45", "C": "67"}, ("x (A)_ [1]", 3)),
        ({"D": "12"}, ("x (A)_ [1],x (D)_ [1]", 2)),
        ({"C": "14"}, ("x (C)_ [1]", 2)),
    ]
    for delivery, (ordered, leader) in enumerate(deliveries):
        lines = [
            {"order_no": order, "mat_no": sku, "quantity": 1}
            for sku in ordered
            for order in ordered[sku]
        ]
        write_rows(tmp_path / "landing" / f"{delivery}.parquet", "order_data", lines)
        stream = read_table_stream(spark, str(tmp_path / "landing"), "order_data")
        products = read_table(spark, data, "product_master")
        orders.start_basket_ranking(
            stream, products, str(tmp_path), top=1
        ).awaitTermination()
        assert_same_rows(
            KeyedTable(spark, str(tmp_path / "basket_ranking")).read(), [leader]
        )


def test_each_batch_writes_its_large_basket_layers_only_once(spark, tmp_path):
    data = make_data_dir(
        tmp_path / "tables",
        product_master=[{"sku_id": sku, "description": "x"} for sku in "AB"],
    )
    files = make_data_dir_with_table_dir(tmp_path / "in", data, "order_data")
    with session_setting(spark, MAX_UNSORTED_ROWS, "100"):
        for batches, (skus, numbers) in enumerate(
            [("A", range(600)), ("AB", range(300, 900))], 1
        ):
            lines = [
                {"order_no": f"SO{n:03}", "mat_no": sku, "quantity": n % 200}
                for n in numbers
                for sku in skus
            ]
            write_rows(files / f"{skus}.parquet", "order_data", lines)
            ranking = backfills.stream_basket_counts(
                spark, str(files.parent), str(tmp_path / "out"), batches=1
            )
            assert_matches_sql(
                ranking,
                str(files.parent),
                get_reference_sql(backfills.stream_basket_counts),
            )
            for table in ("order_items", "basket_counts"):
                assert KeyedTable(spark, str(tmp_path / "out" / table)).can_skip_files
                assert len(list(tmp_path.glob(f"out/{table}/data/*"))) == batches


def test_a_few_batches_of_sun_times_rewrite_no_stored_day(spark, tmp_path):
    def page(page_id, station, fetched_at, *days):
        body = "".join(make_sunrise_row(day, f"06:0{page_id}") for day in days)
        return page_id, station, "", make_calendar_page(body), fetched_at

    data = make_data_dir(
        tmp_path / "tables",
        sun_days=[("A", "2024-01-01", "05:00", "17:00"), ("C", "2022-01-01")],
    )
    files = make_data_dir_with_table_dir(tmp_path / "in", data, "calendar_pages")
    deliveries = [
        [
            page(1, "A", "2024-03-01", 1, 2),
            page(2, None, "2024-03-01", 1),
            (3, "A", "", None, "2024-04-01"),
        ],
        [page(4, "A", "2024-02-01", 2, 3), page(5, None, "2024-03-01", 1)],
        [page(6, "A", "2024-05-01", 1)] * 2 + [page(7, "A", None, 1)],
    ]
    for number, pages in enumerate(deliveries):
        write_rows(files / f"{number}.parquet", "calendar_pages", pages)
    with session_setting(spark, MAX_UNSORTED_ROWS, "1"):
        days = backfills.stream_sun_times_upsert(
            spark, str(files.parent), str(tmp_path / "out")
        )
    winners = [("A", 1, 1), ("A", 2, 1), ("A", 3, 4), (None, 1, 5)]
    expected = [
        (station, date(2024, 1, day), f"06:0{page_id}", None, page_id)
        for station, day, page_id in winners
    ]
    assert_same_rows(days, [*expected, ("C", date(2022, 1, 1), None, None, None)])
    rejected = spark.read.parquet(
        str(tmp_path / "out" / "quarantine" / "calendar_pages")
    )
    assert_same_rows(rejected.select("page_id"), [(3,), (6,)])
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("out/sun_days/data/*/*.parquet")
        )
        == 2 + 3 + 3
    )


@pytest.fixture
def stream_orders(spark, tmp_path):
    """Stream one batch per list of order numbers, each with odd lines too, and compare the ranking with its SQL."""
    data = make_data_dir(
        tmp_path / "tables",
        product_master=[{"sku_id": sku, "description": "x"} for sku in "ABB"],
    )
    files = make_data_dir_with_table_dir(tmp_path / "in", data, "order_data")
    odd = [
        (None, "A", 1),
        ("odd", None, 1),
        ("odd", "unknown", 1),
        ("odd", "A", None),
        *[("odd", "B", -0.3)] * 2,
    ]

    def run(*deliveries):
        for name, numbers in enumerate(deliveries):
            lines = [(f"SO{number:03}", "A", number % 7) for number in numbers] + odd
            named = [
                dict(zip(("order_no", "mat_no", "quantity"), line)) for line in lines
            ]
            write_rows(
                files / f"{name}.parquet", "order_data", named if numbers else []
            )
            stream = read_table_stream(spark, str(files), "order_data")
            products = read_table(spark, data, "product_master")
            orders.start_basket_ranking(
                stream, products, str(tmp_path / "out"), top=1000
            ).awaitTermination()
        ranking = KeyedTable(spark, str(tmp_path / "out" / "basket_ranking")).read()
        assert_matches_sql(
            ranking,
            str(files.parent),
            get_reference_sql(backfills.stream_basket_counts),
        )

    return run


def test_a_few_batches_of_orders_rewrite_no_stored_item(spark, stream_orders, tmp_path):
    with session_setting(spark, MAX_UNSORTED_ROWS, "100"):
        stream_orders([], range(200), [], range(150, 350))
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("out/order_items/data/*/*.parquet")
        )
        == 2 * 202
    )


def test_only_earlier_items_are_shuffled_into_their_baskets(
    stream_orders, monkeypatch, capsys
):
    shuffles, rank_baskets = [], orders.rank_baskets

    def count_shuffles(changes, *arguments):
        changes.explain()
        shuffles.append(
            capsys.readouterr().out.partition("InMemoryRelation")[0].count("Exchange")
        )
        rank_baskets(changes, *arguments)

    monkeypatch.setattr(orders, "rank_baskets", count_shuffles)
    stream_orders(range(200), range(150, 350))
    assert shuffles == [0, 1]


def test_a_small_batch_that_reopens_a_long_order_history_gets_more_tasks(
    spark, tmp_path
):
    def items(count):
        return spark.range(count).selectExpr(
            "id % 50 order_no", "string(id) sku", "'x' description", "1 quantity"
        )

    stored = KeyedTable(
        spark, str(tmp_path), Keying(ITEM_KEY, summed=True, looked_up_by=["order_no"])
    )
    stored.load(items(5_000))
    with session_setting(spark, MAX_TASK_ROWS, "100"):
        changes = orders._compute_basket_deltas(
            stored, items(50).repartition(2, "order_no"), 50
        )
    assert changes.filter("count_order = 1").rdd.getNumPartitions() > 50
    assert_same_rows(changes.groupBy("count_order").count(), [(1, 50), (-1, 50)])


def test_stored_items_that_lie_between_new_orders_are_not_shuffled(
    spark, stream_orders, monkeypatch, capsys
):
    plans, matching = [], KeyedTable.matching

    def explained(table, rows):
        (found := matching(table, rows)).explain()
        plans.append(capsys.readouterr().out)
        return found

    monkeypatch.setattr(KeyedTable, "matching", explained)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1k"):
        stream_orders(range(0, 400, 2), [8, *range(1, 400, 2)])
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
