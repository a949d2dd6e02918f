"""Jobs that normalize, validate, upsert and reconcile weekly crosstab reports from store chains."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import branch_sales, crosstab, sheets
from tallyloom.operators.keyed import split_at_cutoffs
from tallyloom.operators.reshape import pack_measures
from tallyloom.sinks.files import quarantine, write_table
from tallyloom.sinks.keyed_table import KeyedTable, Keying
from tallyloom.sinks.unit_table import UnitTable
from tallyloom.sources.feeds import read_sales
from tallyloom.sources.tables import read_table
from tallyloom.sources.workbooks import read_received_files, read_workbooks
from tallyloom.workspace import resolve_output_dir


def _read_report_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_cells")


def crosstab_report_to_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse formatted report workbooks (banners, merged headers, totals) into the tidy table ``report_rows``.

    Invalid files are skipped and recorded in ``quarantine/reports``. With ``strict``, they fail the job instead.
    """
    output_root = resolve_output_dir(spark, output_dir)
    screened = sheets.report_rows(
        read_workbooks(spark, data_dir, sheets.REPORTS, workbook_dir)
    )
    return write_table(
        screened.or_fail() if strict else quarantine(screened, output_root, "reports"),
        output_root,
        "report_rows",
    )


def crosstab_unit_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
    units: Sequence[str] = (),
) -> DataFrame:
    """Pivot report workbooks into the table ``report_units``, with one column per unit in ``units`` (default: all).

    The returned DataFrame packs those columns into the arrays ``units`` and ``figures`` so that its schema does not
    depend on the data. Invalid files are recorded in ``quarantine/reports``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    files_df = read_workbooks(spark, data_dir, sheets.REPORTS, workbook_dir)
    figures_df = quarantine(
        sheets.parse_report_figures(files_df), output_root, "reports"
    )
    units = sorted(set(units)) or crosstab.collect_units(figures_df)
    pivoted_df = crosstab.pivot_units(
        figures_df.filter(F.col("unit").isin(units)), units
    ).drop("sheet_name")
    return pack_measures(write_table(pivoted_df, output_root, "report_units"), units)


def branch_margin_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Report each branch's monthly sales and gross margin by division, with corrected workbooks applied.

    Invalid files are recorded in ``quarantine/reports``.
    """
    files_df = read_received_files(spark, data_dir, sheets.REPORTS, workbook_dir)
    figures_df = quarantine(
        sheets.parse_report_figures(files_df.drop("received_at")),
        resolve_output_dir(spark, output_dir),
        "reports",
    )
    return branch_sales.compute_margins(
        figures_df,
        files_df.drop("file_bytes"),
        read_table(spark, data_dir, "product_master"),
    )


def crosstab_cells_to_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert archived report cells to tidy sales rows, recording invalid sheets in ``quarantine/report_sheets``."""
    return quarantine(
        crosstab.extract_tidy_rows(_read_report_cells(spark, data_dir)),
        resolve_output_dir(spark, output_dir),
        "report_sheets",
    )


def crosstab_figures_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the archived reports to one row per branch figure, including units such as cost that tidy rows omit."""
    return crosstab.extract_long_figures(_read_report_cells(spark, data_dir))


def crosstab_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the banner, header and measures in each archived sheet to detect invalid layouts before loading."""
    return crosstab.build_layout_report(_read_report_cells(spark, data_dir))


def crosstab_totals_check(
    spark: SparkSession, data_dir: str, tolerance: float = 0.005
) -> DataFrame:
    """Reconcile the reported totals, which tidy rows omit, against the sum of the branch figures."""
    return crosstab.find_mismatched_totals(
        _read_report_cells(spark, data_dir), tolerance
    )


def branch_sales_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[str] = ("archive/2024",),
) -> DataFrame:
    """Upsert the archived reports into the keyed table ``branch_sales``, so corrections overwrite earlier figures.

    The archive is loaded in batches, split by file name at the cutoffs in ``cuts``. For each key, the row whose file
    and sheet name sort last takes precedence.
    """
    output_root = resolve_output_dir(spark, output_dir)
    table = KeyedTable(
        spark,
        f"{output_root}/branch_sales",
        Keying(branch_sales.SALES_KEY, latest_by=crosstab.SHEET_KEY),
    )
    for batch_df in split_at_cutoffs(
        crosstab_cells_to_rows(spark, data_dir, output_root), F.col("file_name"), cuts
    ):
        table.load(batch_df)
    return table.read().select(branch_sales.SALES_COLUMNS)


def branch_units_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[str] = ("archive/2024",),
) -> DataFrame:
    """Upsert the archived figures for all units, so corrections overwrite earlier values and new units add columns.

    The archive is loaded into ``branch_units`` in batches, split by file name at the cutoffs in ``cuts``. For each
    key, the row whose file and sheet name sort last takes precedence. The exported table ``branch_unit_columns`` has
    one column per unit; the returned DataFrame packs those columns into arrays.
    """
    output_root = resolve_output_dir(spark, output_dir)
    figures_df = quarantine(
        crosstab.extract_all_unit_figures(_read_report_cells(spark, data_dir)),
        output_root,
        "report_sheets",
    )
    table = UnitTable(spark, f"{output_root}/branch_units", crosstab.SHEET_KEY)
    for batch_df in split_at_cutoffs(figures_df, F.col("file_name"), cuts):
        table.load(batch_df)
    return table.export(output_root, "branch_unit_columns")


def branch_sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each corrected report against its previous version."""
    return branch_sales.find_restatements(
        crosstab.extract_tidy_rows(_read_report_cells(spark, data_dir)).rows
    )


def missing_branch_reports(
    spark: SparkSession, data_dir: str, every_days: int = 7
) -> DataFrame:
    """Find gaps of one or more weeks in which a branch has no valid report."""
    return branch_sales.find_reporting_gaps(
        crosstab.extract_tidy_rows(_read_report_cells(spark, data_dir)).rows, every_days
    )


def branch_price_vs_sell_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unit prices derived from store reports with those in the sell-out feed, per SKU and month."""
    return branch_sales.compare_sell_out_prices(
        crosstab.extract_tidy_rows(_read_report_cells(spark, data_dir)).rows,
        read_table(spark, data_dir, "product_master"),
        read_sales(spark, data_dir, ["Sell-Out"]),
    )
