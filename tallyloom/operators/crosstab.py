"""Parse formatted cross-tab reports into tidy sales rows.

A report has a banner with its period, a row of merged branch labels, a header row with one measure per
branch and unit, and a row per article, surrounded by titles, totals and footers. The layout can vary by
sheet. The input is a cell grid (see :func:`tallyloom.sources.workbooks.parse_cell_grid`). Each sheet's
layout becomes a small lookup table that is joined to its cells, so no step collects a whole sheet in one task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import report_date
from tallyloom.functions.numbers import sum_or_zero
from tallyloom.functions.text import clean_branch, header_unit
from tallyloom.operators.joins import Lookup, join_lookup
from tallyloom.operators.reshape import (
    collect_measures,
    pivot_measures,
    expand_array_to_columns,
)
from tallyloom.screening import Screened, first_failure_reason
from tallyloom.sources.workbooks import NUMERIC_CELL_TYPES
from tallyloom.workspace import materialize

SHEET_KEY = ["file_name", "sheet_name"]

# Marker text that identifies each report section, and the mapping from unit to measure column.
BANNER_MARKER = "Period"
HEADER_MARKER = "Article"
MEASURE_MARKER = "Sales"
TOTAL_MARKER = "Total"
MEASURES = {"Qty": "qty", "THB": "amount"}

_TIDY_KEY = [*SHEET_KEY, "shop_barcode", "branch_id", "sale_date"]


def locate_markers(cells: DataFrame) -> DataFrame:
    """Find the first banner's ``period_row`` and ``sale_date``, and the last ``header_row``, for each sheet."""
    label = F.when(F.col("col_idx") == 0, F.col("cell_value"))
    row_idx = F.col("row_idx")
    is_banner = label.contains(BANNER_MARKER)
    is_header = label.startswith(HEADER_MARKER)
    # A sheet's non-banner cells aggregate into one row, so sheets without markers stay in the result.
    markers = cells.groupBy(*SHEET_KEY, F.when(is_banner, label).alias("banner")).agg(
        F.min(F.when(is_banner, row_idx)).alias("period_row"),
        F.max(F.when(is_header, row_idx)).alias("header_row"),
    )
    return markers.groupBy(*SHEET_KEY).agg(
        F.min("period_row").alias("period_row"),
        report_date(F.min_by("banner", "period_row")).alias("sale_date"),
        F.max("header_row").alias("header_row"),
    )


def _is_article_cell() -> Column:
    """Check whether a cell holds a body row's barcode. The cell must be joined to its sheet's markers."""
    return (
        (F.col("col_idx") == 0)
        & (F.col("cell_type") == "int")
        & (F.col("row_idx") > F.col("header_row"))
    )


def _is_measure_start() -> Column:
    return (F.col("row_idx") == F.col("header_row")) & F.col("cell_value").startswith(
        MEASURE_MARKER
    )


def build_layout_report(cells: DataFrame) -> DataFrame:
    """Report marker positions, ``body_rows`` and ``repeated_articles`` for every sheet, including invalid ones."""
    markers = Lookup.of(locate_markers(cells))
    counts = (
        cells.filter(
            (F.col("col_idx") == 0) | F.col("cell_value").startswith(MEASURE_MARKER)
        )
        .transform(join_lookup, markers, SHEET_KEY)
        .filter(_is_article_cell() | _is_measure_start())
        .groupBy(
            *SHEET_KEY, F.when(_is_article_cell(), F.col("cell_value")).alias("article")
        )
        .agg(
            F.min(F.when(_is_measure_start(), F.col("col_idx"))).alias(
                "first_sales_col"
            ),
            F.count_if(_is_article_cell()).alias("rows"),
        )
        .groupBy(*SHEET_KEY)
        .agg(
            F.min("first_sales_col").alias("first_sales_col"),
            F.sum("rows").alias("body_rows"),
            F.count_if(F.col("rows") > 1).alias("repeated_articles"),
        )
    )
    return markers.rows.join(counts, SHEET_KEY, "left").fillna(
        0, ["body_rows", "repeated_articles"]
    )


def flatten_headers(cells: DataFrame) -> DataFrame:
    """Return one row per sheet and data column, with the sheet's markers and any layout rejection ``reason``.

    The data columns are the article column and each measure, with its ``branch_id`` and ``unit``. The window that
    forward-fills the merged labels covers only two rows per sheet.
    """
    row_idx = F.col("row_idx")
    value = F.col("cell_value")
    markers = Lookup.of(locate_markers(cells))
    header_row_indices = F.explode(F.array(F.col("header_row") - 1, "header_row"))
    header_rows = markers.reshaped(
        lambda df: df.withColumn("row_idx", header_row_indices)
    )
    header_cells = join_lookup(cells, header_rows, [*SHEET_KEY, "row_idx"])
    article_columns = markers.rows.withColumn("col_idx", F.lit(0))
    fill_window = Window.partitionBy(*SHEET_KEY).orderBy("col_idx", "row_idx")
    label = F.last(F.when(row_idx < F.col("header_row"), value), ignorenulls=True).over(
        fill_window
    )
    headers = article_columns.unionByName(
        header_cells, allowMissingColumns=True
    ).select(
        *markers.rows.columns,
        "col_idx",
        "row_idx",
        (
            (row_idx == F.col("header_row"))
            & F.some(_is_measure_start()).over(fill_window)
        ).alias("is_measure"),
        clean_branch(label).alias("branch_id"),
        header_unit(value).alias("unit"),
    )

    def count_measures(condition: Column) -> Column:
        return F.count_if(F.col("is_measure") & condition).over(
            Window.partitionBy(*SHEET_KEY)
        )

    failure_conditions = {
        "no Period banner": F.isnull("period_row"),
        "no valid date in the banner": F.isnull("sale_date"),
        "no Article header": F.isnull("header_row"),
        "no Sales column": count_measures(F.lit(True)) == 0,
        "a measure without a unit": count_measures(F.isnull("unit")) > 0,
        "a measure without a branch": count_measures(F.isnull("branch_id")) > 0,
    }
    return (
        headers.withColumn("reason", first_failure_reason(failure_conditions))
        .filter(F.col("is_measure") | row_idx.isNull())
        .drop("is_measure", "period_row", "row_idx")
    )


def _extract_numeric_cells(cells: DataFrame, headers: Lookup) -> DataFrame:
    """Return the numeric body cells of sheets with a valid layout, each with its article, branch, unit and date."""
    barcode = F.max(F.when(_is_article_cell(), F.col("cell_value"))).over(
        Window.partitionBy("row_idx", *SHEET_KEY)
    )
    return (
        cells.filter(F.col("cell_type").isin(*NUMERIC_CELL_TYPES))
        .transform(
            join_lookup,
            headers.reshaped(lambda df: df.filter(F.isnull("reason"))),
            [*SHEET_KEY, "col_idx"],
        )
        .withColumns(
            {"shop_barcode": barcode, "figure": F.col("cell_value").try_cast("double")}
        )
        .filter(F.isnotnull("shop_barcode") & (F.col("col_idx") != 0))
        .select(
            *SHEET_KEY,
            "row_idx",
            "col_idx",
            "shop_barcode",
            "branch_id",
            "unit",
            "sale_date",
            "figure",
        )
    )


def _is_branch() -> Column:
    return ~F.col("branch_id").contains(TOTAL_MARKER)


def _is_known_unit() -> Column:
    return F.col("unit").isin(*MEASURES)


def _pivot_by_article_and_branch(figures: DataFrame) -> DataFrame:
    return pivot_measures(
        figures.filter(_is_branch() & _is_known_unit()),
        _TIDY_KEY,
        "unit",
        "figure",
        MEASURES,
    )


def _find_ambiguous_sheets(pivoted: DataFrame) -> DataFrame:
    return pivoted.filter("repeated").select(*SHEET_KEY).distinct()


def _find_rejected_sheets(headers: Lookup, ambiguous_sheets: Lookup) -> DataFrame:
    malformed_sheets = (
        headers.rows.filter(F.isnotnull("reason"))
        .select(*SHEET_KEY, "reason")
        .distinct()
    )
    return malformed_sheets.union(
        ambiguous_sheets.rows.select(
            *SHEET_KEY, F.lit("two figures for one article, branch and unit")
        )
    )


def extract_tidy_rows(cells: DataFrame) -> Screened:
    """Return one row per sheet, ``shop_barcode`` and ``branch_id``, with ``qty``, ``amount`` and ``sale_date``.

    Total columns, footers and barcodes stored as text are excluded. An entire sheet is rejected if its layout
    is invalid or if it has duplicate figures for an article, branch and unit.
    """
    headers = Lookup.of(flatten_headers(cells))
    pivoted = materialize(
        _pivot_by_article_and_branch(_extract_numeric_cells(cells, headers))
    )
    ambiguous_sheets = Lookup.of(_find_ambiguous_sheets(pivoted))
    accepted = join_lookup(pivoted, ambiguous_sheets, SHEET_KEY, "left_anti")
    accepted = accepted.select(
        *SHEET_KEY, "shop_barcode", "branch_id", *MEASURES.values(), "sale_date"
    )
    return Screened(accepted, _find_rejected_sheets(headers, ambiguous_sheets))


def extract_all_unit_figures(cells: DataFrame) -> Screened:
    """Return one ``figure`` per sheet, article, branch and ``unit``, rejecting sheets with duplicates in any unit."""
    headers = Lookup.of(flatten_headers(cells))
    grouped_by_unit = (
        _extract_numeric_cells(cells, headers)
        .filter(_is_branch())
        .groupBy(*_TIDY_KEY, "unit")
    )
    figures = materialize(
        grouped_by_unit.agg(
            F.max("figure").alias("figure"), (F.count("*") > 1).alias("repeated")
        )
    )
    ambiguous_sheets = Lookup.of(_find_ambiguous_sheets(figures))
    accepted = join_lookup(
        figures.drop("repeated"), ambiguous_sheets, SHEET_KEY, "left_anti"
    )
    return Screened(accepted, _find_rejected_sheets(headers, ambiguous_sheets))


def collect_units(figures: DataFrame) -> list[str]:
    """Collect the distinct units, sorted by code point, for use as pivot columns."""
    return sorted(row.unit for row in figures.select("unit").distinct().collect())


def assign_unit_column_names(
    units: Sequence[str], existing_names: Mapping[str, str]
) -> dict[str, str]:
    """Map units to column names, keeping ``existing_names`` and appending entries for any new ``units``.

    The name comes from ``MEASURES`` and defaults to the unit itself. Column names must be unique ignoring case, so
    collisions are resolved by appending underscores.
    """
    column_names = dict(existing_names)
    used_names = {
        "",
        *_TIDY_KEY,
        *MEASURES.values(),
        *map(str.lower, existing_names.values()),
    }
    for unit in units:
        if unit not in column_names:
            column_names[unit] = MEASURES.get(unit, unit)
            while unit not in MEASURES and column_names[unit].lower() in used_names:
                column_names[unit] += "_"
            used_names.add(column_names[unit].lower())
    return column_names


def pivot_units(figures: DataFrame, units: Sequence[str]) -> DataFrame:
    """Pivot :func:`extract_all_unit_figures` output to one row per sheet, article and branch, with a column per unit."""
    measure_arrays = collect_measures(figures, _TIDY_KEY, "unit", "figure", units)
    column_names = assign_unit_column_names(units, {})
    return expand_array_to_columns(measure_arrays, "figure", "unit", len(units)).toDF(
        *_TIDY_KEY, *map(column_names.get, units)
    )


def _extract_accepted_figures(cells: DataFrame, headers: Lookup) -> DataFrame:
    """Return the figures, including totals, from the sheets that :func:`extract_tidy_rows` accepts."""
    figures = materialize(_extract_numeric_cells(cells, headers))
    return join_lookup(
        figures,
        _find_ambiguous_sheets(_pivot_by_article_and_branch(figures)),
        SHEET_KEY,
        "left_anti",
    )


def extract_long_figures(cells: DataFrame) -> DataFrame:
    """Return one row per branch ``figure`` of any ``unit`` in the accepted sheets, with its source cell position."""
    return _extract_accepted_figures(cells, Lookup.of(flatten_headers(cells))).filter(
        _is_branch()
    )


def find_mismatched_totals(cells: DataFrame, tolerance: float) -> DataFrame:
    """Find the body rows and units in accepted sheets whose ``stated_total`` does not match the ``branch_sum``.

    The stated total is read from the sheet's leftmost total column for that unit. Rows without a numeric value in
    that column are skipped, even if a later total column has one.
    """
    headers = Lookup.of(flatten_headers(cells))
    total_columns = headers.rows.filter(F.col("branch_id") == TOTAL_MARKER).groupBy(
        *SHEET_KEY, "unit"
    )
    return (
        _extract_accepted_figures(cells, headers)
        .filter(_is_known_unit())
        .transform(
            join_lookup,
            total_columns.agg(F.min("col_idx").alias("total_column")),
            [*SHEET_KEY, "unit"],
        )
        .groupBy(*SHEET_KEY, "row_idx", "unit", "shop_barcode")
        .agg(
            F.max(
                F.when(F.col("col_idx") == F.col("total_column"), F.col("figure"))
            ).alias("stated_total"),
            sum_or_zero(F.when(_is_branch(), F.col("figure"))).alias("branch_sum"),
        )
        .filter(
            F.round(F.abs(F.col("stated_total") - F.col("branch_sum")), 8) > tolerance
        )
    )
