"""Streaming jobs for workbooks and saved web pages. Invalid documents are quarantined and never fail a job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.numbers import ratio
from tallyloom.operators import branch_sales, calendars, places, sheets
from tallyloom.operators.joins import join_lookup
from tallyloom.sinks.keyed_table import WIDE_FAN_IN, KeyedTable, Keying
from tallyloom.sinks.page_table import page_rows
from tallyloom.sinks.unit_table import UnitTable
from tallyloom.sources.folders import all_arrivals
from tallyloom.streaming.runner import append_batch, get_checkpoint_dir, start_batches
from tallyloom.workspace import materialize


def start_report_ingest(
    files_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each report workbook into the keyed table ``branch_sales``. The latest received file takes precedence.

    Invalid files, including empty files in a watched directory, are recorded once in ``quarantine/reports``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = all_arrivals(batch_df, get_checkpoint_dir(output_dir), batch_id)
        sales_df, rejected_df = sheets.report_rows(batch_df.drop("received_at"))
        append_batch(rejected_df, output_dir, "quarantine/reports", batch_id)
        merge_spec = Keying(
            branch_sales.SALES_KEY, latest_by=branch_sales.DELIVERY_ORDER
        )
        table = KeyedTable(
            batch_df.sparkSession, f"{output_dir}/branch_sales", merge_spec
        )
        table.load(
            join_lookup(sales_df, batch_df.drop("file_bytes"), ["file_name"]), batch_id
        )

    return start_batches(files_df, process_batch, output_dir, trigger_interval)


def start_unit_ingest(
    files_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Like :func:`start_report_ingest`, but write to ``branch_units``, adding a column for each new unit."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = all_arrivals(batch_df, get_checkpoint_dir(output_dir), batch_id)
        figures_df, rejected_df = sheets.parse_report_figures(
            batch_df.drop("received_at")
        )
        append_batch(rejected_df, output_dir, "quarantine/reports", batch_id)
        table = UnitTable(
            batch_df.sparkSession,
            f"{output_dir}/branch_units",
            branch_sales.DELIVERY_ORDER,
        )
        table.load(
            join_lookup(figures_df, batch_df.drop("file_bytes"), ["file_name"]),
            batch_id,
        )

    return start_batches(files_df, process_batch, output_dir, trigger_interval)


def start_page_ingest(
    files_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append crawled page files in any encoding to ``saved_pages``, which other jobs accept as ``page_table``.

    Files that cannot be decoded are recorded once in ``quarantine/page_files``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pages_df, undecodable_df = page_rows(
            all_arrivals(batch_df, get_checkpoint_dir(output_dir), batch_id)
        )
        append_batch(undecodable_df, output_dir, "quarantine/page_files", batch_id)
        append_batch(pages_df, output_dir, "saved_pages", batch_id)

    return start_batches(files_df, process_batch, output_dir, trigger_interval)


def start_sun_times_upsert(
    pages: DataFrame,
    initial_days_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each calendar page into the keyed table ``sun_days``, which is seeded from ``initial_days_df``.

    Each row records its source page, so a late-arriving older page cannot overwrite newer data.
    """
    path = f"{output_dir}/sun_days"
    merge_spec = Keying(
        calendars.DAY_KEY,
        latest_by=calendars.FETCH_ORDER,
        read_whole=True,
        fan_in=WIDE_FAN_IN,
    )
    table = KeyedTable(pages.sparkSession, path, merge_spec)
    if not table.exists:
        null_page_cols = {
            name: F.lit(None).cast(pages.schema[name].dataType)
            for name in calendars.FETCH_ORDER
        }
        table.overwrite(initial_days_df.withColumns(null_page_cols))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sun_times_df, rejected_df = calendars.screen_calendars(batch_df)
        append_batch(rejected_df, output_dir, "quarantine/calendar_pages", batch_id)
        KeyedTable(batch_df.sparkSession, path).load(sun_times_df, batch_id)

    return start_batches(pages, process_batch, output_dir, trigger_interval)


def _aggregate_daily_lookups(keyword_counts_df: DataFrame) -> DataFrame:
    return keyword_counts_df.groupBy("fetch_date").agg(
        F.sum("pages").alias("page_count"),
        F.sum("failed").alias("failed_pages"),
        ratio(F.sum("failed"), F.sum("pages")).alias("failure_rate"),
        F.sum("without_postcode").alias("without_postcode"),
        F.count("key_word").alias("key_words"),
    )


def start_place_lookups(
    pages: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each map page to ``places`` or ``failed_lookups``, and update the keyed table ``daily_lookups``.

    Distinct keyword counts are not additive, so daily totals are recomputed from stored counts per day and keyword.
    """
    is_failed = F.isnotnull("error")
    merge_spec = Keying(
        ["fetch_date", "key_word"], summed=True, looked_up_by=["fetch_date"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        lookups_df = materialize(places.parse_lookups(batch_df))
        append_batch(
            lookups_df.filter(~is_failed).drop("error"), output_dir, "places", batch_id
        )
        append_batch(
            places.filter_failed_lookups(lookups_df),
            output_dir,
            "failed_lookups",
            batch_id,
        )

        counts_df = lookups_df.groupBy(
            F.col("fetched_at").cast("date").alias("fetch_date"), "key_word"
        ).agg(
            F.count("*").alias("pages"),
            F.count_if(is_failed).alias("failed"),
            F.count_if(F.col("postcode") == "").alias("without_postcode"),
        )
        keyword_table = KeyedTable(spark, f"{output_dir}/key_word_lookups", merge_spec)
        keyword_table.load(counts_df, batch_id)
        daily_table = KeyedTable(
            spark, f"{output_dir}/daily_lookups", Keying(["fetch_date"])
        )
        daily_table.load(
            _aggregate_daily_lookups(keyword_table.matching(counts_df)), batch_id
        )

    return start_batches(pages, process_batch, output_dir, trigger_interval)
