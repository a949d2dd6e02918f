"""Backfills that run each streaming job over a stored table until all available data is processed.

Each job replays its source table in ``batches`` micro-batches and returns the stream's output table. A rerun with the
same ``output_dir`` resumes from the checkpoint and processes any files added since. To stream from a live directory,
start the job in :mod:`tallyloom.streaming` instead.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import Period
from tallyloom.functions.numbers import as_double
from tallyloom.operators.branch_sales import DELIVERY_ORDER, SALES_COLUMNS
from tallyloom.operators.digests import DIGEST_STATE_COLUMNS
from tallyloom.operators.prices import CHANNEL_SKU_KEYS, compute_mode_price
from tallyloom.operators.queues import summarize_open_production
from tallyloom.operators.sheets import PRODUCTION, REPORTS
from tallyloom.sinks.keyed_table import KeyedTable, Keying
from tallyloom.sinks.unit_table import UnitTable
from tallyloom.sources.feeds import ORDER_FEEDS, read_sales
from tallyloom.sources.tables import read_table
from tallyloom.streaming import documents, ledger, orders
from tallyloom.streaming.runner import read_backfill_stream
from tallyloom.workspace import resolve_output_dir


def stream_price_structure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Incrementally update price statistics as order lines arrive."""
    folder = resolve_output_dir(spark, output_dir)
    stream = read_backfill_stream(spark, data_dir, "order_data", folder, batches)
    orders.start_price_structure(stream, folder).awaitTermination()
    return (
        KeyedTable(spark, f"{folder}/price_structure")
        .read()
        .drop(*DIGEST_STATE_COLUMNS)
    )


def stream_daily_channel_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    late_after_days: int = 7,
) -> DataFrame:
    """Aggregate daily sales per channel, deduplicating redelivered lines and counting late arrivals separately."""
    folder = resolve_output_dir(spark, output_dir)
    stream = read_backfill_stream(spark, data_dir, "order_data", folder, batches)
    orders.start_daily_sales(
        stream, folder, timedelta(days=late_after_days)
    ).awaitTermination()
    daily_sales = KeyedTable(spark, f"{folder}/daily_sales").read()
    return daily_sales.withColumns(
        {name: as_double(name) for name in ("qty", "amount")}
    )


def stream_order_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Aggregate line count, returns, quantity and amount per order, deduplicating redelivered lines."""
    folder = resolve_output_dir(spark, output_dir)
    stream = read_backfill_stream(spark, data_dir, "order_data", folder, batches)
    orders.start_order_totals(stream, folder).awaitTermination()
    totals = KeyedTable(spark, f"{folder}/order_totals").read()
    return totals.withColumns(
        {name: as_double(name) for name in ("quantity", "amount")}
    )


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    base_year: int = 2023,
    below: float = 0.75,
) -> DataFrame:
    """Alert on order lines after ``base_year`` that are priced under ``below`` times that year's mode price.

    The reference prices are persisted to ``usual_prices`` before the first run, so restarts use the same baseline.
    """
    folder = resolve_output_dir(spark, output_dir)
    base_period = Period(date(base_year, 1, 1), date(base_year, 12, 31))
    reference_prices = KeyedTable(
        spark, f"{folder}/usual_prices", Keying(CHANNEL_SKU_KEYS)
    )
    if not reference_prices.exists:
        base_sales = read_sales(spark, data_dir, tuple(ORDER_FEEDS), base_period)
        reference_prices.overwrite(
            compute_mode_price(base_sales, CHANNEL_SKU_KEYS, "reference_price")
        )
    stream = read_backfill_stream(spark, data_dir, "order_data", folder, batches)
    lines_after_base_year = stream.filter(
        F.col("order_cdate").cast("date") > base_period.end
    )
    orders.start_price_alerts(
        lines_after_base_year, reference_prices.read(), folder, below
    ).awaitTermination()
    return spark.read.parquet(f"{folder}/price_alerts")


def stream_basket_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    top: int = 1000,
) -> DataFrame:
    """Incrementally update the basket ranking, applying late-arriving lines and returns to earlier orders."""
    folder = resolve_output_dir(spark, output_dir)
    stream = read_backfill_stream(spark, data_dir, "order_data", folder, batches)
    orders.start_basket_ranking(
        stream, read_table(spark, data_dir, "product_master"), folder, top
    ).awaitTermination()
    return KeyedTable(spark, f"{folder}/basket_ranking").read()


def stream_match_cancellations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Incrementally match cancellations as production entries arrive, including out-of-order entries."""
    folder = resolve_output_dir(spark, output_dir)
    stream = read_backfill_stream(spark, data_dir, "production_ledger", folder, batches)
    ledger.start_matching(stream, folder).awaitTermination()
    return KeyedTable(spark, f"{folder}/cancellation_mapping").read()


def stream_open_production(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Summarize open and cancelled quantities per production order from the stream of production entries.

    This reads the state table of ``stream_match_cancellations``, so the two jobs can share an output directory.
    """
    folder = resolve_output_dir(spark, output_dir)
    stream_match_cancellations(spark, data_dir, folder, batches)
    return summarize_open_production(KeyedTable(spark, f"{folder}/entries").read())


def stream_workbook_cancellations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Match cancellations from a stream of production workbooks, which may overlap and restate entries."""
    folder = resolve_output_dir(spark, output_dir)
    stream = read_backfill_stream(spark, data_dir, "workbooks", folder, batches)
    ledger.start_workbook_matching(
        stream.filter(F.col("file_name").startswith(PRODUCTION)), folder
    ).awaitTermination()
    return (
        KeyedTable(spark, f"{folder}/cancellation_mapping")
        .read()
        .filter("NOT withdrawn")
        .drop("withdrawn")
    )


def stream_crosstab_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge each incoming report workbook into the branch sales table."""
    folder = resolve_output_dir(spark, output_dir)
    stream = read_backfill_stream(spark, data_dir, "workbooks", folder, batches)
    documents.start_report_ingest(
        stream.filter(F.col("file_name").startswith(REPORTS)), folder
    ).awaitTermination()
    return KeyedTable(spark, f"{folder}/branch_sales").read().select(SALES_COLUMNS)


def stream_unit_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge all units from each incoming report workbook, evolving the schema with a column for each new unit.

    After the backfill, ``branch_unit_columns`` is written with those columns. The result holds them as arrays.
    """
    folder = resolve_output_dir(spark, output_dir)
    stream = read_backfill_stream(spark, data_dir, "workbooks", folder, batches)
    documents.start_unit_ingest(
        stream.filter(F.col("file_name").startswith(REPORTS)), folder
    ).awaitTermination()
    return UnitTable(spark, f"{folder}/branch_units", DELIVERY_ORDER).export(
        folder, "branch_unit_columns"
    )


def stream_sun_times_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert sun times from incoming calendar pages. A late-arriving older page never overwrites a newer one."""
    folder = resolve_output_dir(spark, output_dir)
    stream = read_backfill_stream(spark, data_dir, "calendar_pages", folder, batches)
    documents.start_sun_times_upsert(
        stream, read_table(spark, data_dir, "sun_days"), folder
    ).awaitTermination()
    return KeyedTable(spark, f"{folder}/sun_days").read().drop("fetched_at")


def stream_place_lookups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Extract place records from a stream of crawled pages and track the daily failure rate."""
    folder = resolve_output_dir(spark, output_dir)
    stream = read_backfill_stream(spark, data_dir, "place_pages", folder, batches)
    documents.start_place_lookups(stream, folder).awaitTermination()
    return KeyedTable(spark, f"{folder}/daily_lookups").read()
