"""Jobs that match production ledger cancellations to the entries they reverse and report net production."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.models.reversals import score_reversal_risk
from tallyloom.operators import production, sheets
from tallyloom.operators.keyed import count_distinct_per_key, require_unique_keys
from tallyloom.operators.matching import Ledger
from tallyloom.sinks.files import quarantine, write_table
from tallyloom.sources.feeds import read_sales
from tallyloom.sources.tables import read_table
from tallyloom.sources.workbooks import read_workbooks
from tallyloom.workspace import materialize, resolve_output_dir

_PRODUCE_IDS = {"plus_id": "plus_produce_id", "minus_id": "minus_produce_id"}


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "production_ledger")


def _load_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    return production.production_ledger(_read_entries(spark, data_dir))


def _write_mapping(entries: DataFrame, folder: str, strict: bool) -> DataFrame:
    mapping = production.cancellation_mapping(entries)
    if strict:
        mapping = materialize(mapping)
        unmatched_id = (
            mapping.filter(F.isnull("plus_produce_id"))
            .agg(F.min("minus_produce_id"))
            .first()[0]
        )
        if unmatched_id is not None:
            raise ValueError(
                f"Entry {unmatched_id} cancels nothing: its order has no earlier open entry of that size."
            )
    return write_table(mapping, folder, "cancellation_mapping")


def match_cancellations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Match each negative production entry to the oldest open entry with the same order and absolute quantity (FIFO).

    The pairs are written to ``cancellation_mapping``. An unmatched cancellation gets a null ``plus_produce_id``
    or, if ``strict`` is set, fails the job before anything is written.
    """
    entries = _read_entries(spark, data_dir)
    require_unique_keys(entries, ["id"])
    return _write_mapping(entries, resolve_output_dir(spark, output_dir), strict)


def match_cancellations_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
    sheet: str = sheets.PRODUCTION_SHEET_NAME,
    strict: bool = False,
) -> DataFrame:
    """Match cancellations to their entries across overlapping production workbooks.

    Invalid files and rows are recorded in ``quarantine/production_sheets``.
    """
    folder = resolve_output_dir(spark, output_dir)
    files = read_workbooks(spark, data_dir, sheets.PRODUCTION, workbook_dir)
    entries = quarantine(
        sheets.production_rows(files, sheet, pooled=True), folder, "production_sheets"
    )
    return _write_mapping(entries, folder, strict)


def orphan_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify unmatched cancellations by cause to guide manual correction."""
    return production.classify_unmatched_cancellations(_read_entries(spark, data_dir))


def match_cancellations_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation to the newest open entry (LIFO) and flag pairs that differ from FIFO matching."""
    pairs = _load_ledger(spark, data_dir).latest_first()
    differs_from_fifo = ~F.col("plus_id").eqNullSafe(F.col("earliest_plus_id"))
    return pairs.withColumn("differs", differs_from_fifo).withColumnsRenamed(
        _PRODUCE_IDS
    )


def partial_reversal_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate cancelled quantities to each order's oldest entries first, so partial reversals are also matched."""
    return (
        _load_ledger(spark, data_dir)
        .allocations()
        .withColumnsRenamed({**_PRODUCE_IDS, "allocated": "allocated_qty"})
    )


def match_sales_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return line to the original sale with the same order, SKU and absolute quantity."""
    keys = ["order_no", "mat_no"]
    lines = read_table(spark, data_dir, "order_data").select(
        "line_id", *keys, "quantity", F.col("order_cdate").cast("date").alias("day")
    )
    lines_with_returns = materialize(
        Ledger(lines, keys, id="line_id").with_reversals().distinct()
    )
    return (
        Ledger(lines_with_returns, keys, id="line_id")
        .earliest_first(carry=["day"])
        .select(
            F.col("minus_id").alias("return_line_id"),
            F.col("plus_id").alias("sale_line_id"),
            *keys,
            F.datediff("minus_day", "plus_day").alias("days_to_return"),
        )
    )


def orders_per_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct production orders per material, to profile the ledger before matching."""
    return count_distinct_per_key(
        _read_entries(spark, data_dir), "material", "prodorder", "count_prodorder"
    )


def materials_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct materials per production order, to profile the ledger before matching."""
    return count_distinct_per_key(
        _read_entries(spark, data_dir), "prodorder", "material", "count_material"
    )


def ledger_profile_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
    sheet: str = sheets.PRODUCTION_SHEET_NAME,
) -> DataFrame:
    """Profile production workbooks before matching by counting orders per material and materials per order.

    Invalid files and cells are recorded in ``quarantine/production_codes``.
    """
    codes = sheets.production_codes(
        read_workbooks(spark, data_dir, sheets.PRODUCTION, workbook_dir), sheet
    )
    return production.profile_codes(
        quarantine(codes, resolve_output_dir(spark, output_dir), "production_codes")
    )


def orders_with_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries of every production order that has a cancellation, for auditing."""
    return (
        _load_ledger(spark, data_dir)
        .with_reversals()
        .drop("posted_at")
        .withColumn("abs_quantity", F.abs("quantity"))
    )


def reversal_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and ID range of earlier entries each cancellation could reverse, as a measure of ambiguity."""
    return _load_ledger(spark, data_dir).candidates().withColumnsRenamed(_PRODUCE_IDS)


def unmatched_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive production entries that remain open after all cancellations are matched."""
    return (
        _load_ledger(spark, data_dir)
        .positives()
        .filter("NOT taken")
        .select("id", "prodorder", "material", "quantity")
    )


def correction_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each cancelled entry through its re-entries and further cancellations to the last entry in the chain."""
    return _load_ledger(spark, data_dir).correction_chains()


def net_daily_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net daily output, attributing each cancellation to the date of the entry it reverses."""
    return production.compute_net_daily_output(_read_entries(spark, data_dir))


def reversal_lag_by_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reversal rate and the lag from entry to reversal for each material."""
    return production.compute_reversal_lags(_read_entries(spark, data_dir))


def production_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare net production with units sold across all channels, per SKU and month."""
    return production.compare_output_to_sales(
        _read_entries(spark, data_dir), read_sales(spark, data_dir)
    )


def material_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group materials into connected components linked by shared production orders."""
    return production.find_material_groups(_read_entries(spark, data_dir))


def reversal_risk(
    spark: SparkSession, data_dir: str, score_from: date = date(2024, 7, 1)
) -> DataFrame:
    """Score new production entries by their likelihood of cancellation, so they can be reviewed early."""
    return score_reversal_risk(_read_entries(spark, data_dir), score_from)
