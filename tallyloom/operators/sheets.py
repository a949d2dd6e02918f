"""Schemas and parsers for each type of business workbook."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.crosstab import extract_all_unit_figures, extract_tidy_rows
from tallyloom.operators.keyed import latest_per_key
from tallyloom.screening import Screened, first_failure_reason
from tallyloom.sources.tables import QUANTITY_TYPE
from tallyloom.sources.workbooks import ANY_CELL_TYPE, parse_cell_grid, parse_sheet_rows
from tallyloom.workspace import materialize

# Path prefix of each workbook type within the drop folder.
ORDERS = "orders/"
PRODUCTION = "production/"
REPORTS = "reports/"

# Sheet schemas, mapping each header name to the data type its column is read as.
ORDER_SHEET_SCHEMA = {
    "ORDER_NO": "string",
    "ORDER_CDATE": "timestamp_ntz",
    "MATERIAL": "string",
    "QUANTITY": QUANTITY_TYPE,
}
MASTER_SHEET_SCHEMA = {
    "MATERIAL": "string",
    "MATERIAL REF": "string",
    "DESCRIPTION": "string",
}
PRODUCTION_SHEET_SCHEMA = {
    "ID": "bigint",
    "PRODORDER": ANY_CELL_TYPE,
    "QUANTITY": "double",
}
PRODUCTION_CODES_SCHEMA = {"MATERIAL": "string", "PRODORDER": "string"}
PRODUCTION_SHEET_NAME = "data"


def order_lines(files: DataFrame) -> Screened:
    """Parse order lines from the first sheet of each order workbook."""
    return parse_sheet_rows(files, ORDER_SHEET_SCHEMA)


def parse_product_master(files: DataFrame) -> Screened:
    """Parse the product master columns needed for basket analysis from the first sheet of each workbook."""
    rows, rejected = parse_sheet_rows(files, MASTER_SHEET_SCHEMA)
    return Screened(
        rows.drop("file_name", "row_idx").toDF("sku_id", "material_ref", "description"),
        rejected,
    )


def report_rows(files: DataFrame) -> Screened:
    """Parse tidy sales rows from the first sheet of each report workbook."""
    cells, parse_errors = parse_cell_grid(files, sheet=0)
    rows, rejected = extract_tidy_rows(cells)
    return Screened(
        rows.drop("sheet_name"), rejected.drop("sheet_name")
    ).also_rejecting(parse_errors)


def parse_report_figures(files: DataFrame) -> Screened:
    """Parse the figures for all units from the first sheet of each report workbook."""
    cells, parse_errors = parse_cell_grid(files, sheet=0)
    figures, rejected = extract_all_unit_figures(cells)
    return Screened(figures, rejected.drop("sheet_name")).also_rejecting(parse_errors)


def production_codes(files: DataFrame, sheet: str = PRODUCTION_SHEET_NAME) -> Screened:
    """Parse ``material`` and ``prodorder`` from every production workbook row, regardless of its ID and quantity."""
    return parse_sheet_rows(files, PRODUCTION_CODES_SCHEMA, sheet)


def production_rows(
    files: DataFrame, sheet: str = PRODUCTION_SHEET_NAME, pooled: bool = False
) -> Screened:
    """Parse production workbooks, rejecting rows that lack an integer ID, an order or a non-zero quantity.

    If ``pooled``, deduplicate valid rows by ID across all files, keeping the last by file name and row index.
    """
    rows, parse_errors = parse_sheet_rows(files, PRODUCTION_SHEET_SCHEMA, sheet)
    failure_conditions = {
        "no whole-number ID": F.isnull("id"),
        "no PRODORDER": F.isnull("prodorder"),
        "no QUANTITY other than 0": F.coalesce("quantity", F.lit(0)) == 0,
    }
    validated = rows.withColumn("reason", first_failure_reason(failure_conditions))
    source_cols = ["file_name", "row_idx"]
    if pooled:
        # Give each invalid row a unique key, so one checkpoint holds both the deduplicated and the rejected rows.
        keyed = validated.withColumn(
            "apart", F.when(F.isnotnull("reason"), F.struct(*source_cols))
        )
        validated = latest_per_key(keyed, ["id", "apart"], source_cols).drop("apart")
    validated = materialize(validated)
    rejected = validated.filter(F.isnotnull("reason")).select(*source_cols, "reason")
    return Screened(
        validated.filter(F.isnull("reason")).drop("reason"), rejected
    ).also_rejecting(parse_errors)


def audit_workbook_intake(workbooks: DataFrame) -> DataFrame:
    """Report each file's ``kind``, counts of valid ``rows`` and ``faulty_rows``, and a ``reason`` if none are valid."""
    parsers = {ORDERS: order_lines, PRODUCTION: production_rows, REPORTS: report_rows}
    file_name = F.col("file_name")
    results = []
    for folder, parse in parsers.items():
        rows, rejected = parse(
            workbooks.filter(file_name.startswith(folder)).select(
                file_name, "file_bytes"
            )
        )
        results += [rows.select(file_name), rejected]
    file_stats = (
        functools.reduce(
            functools.partial(DataFrame.unionByName, allowMissingColumns=True), results
        )
        .groupBy(file_name)
        .agg(
            F.count_if(F.isnull("reason")).alias("rows"),
            F.count_distinct("row_idx").alias("faulty_rows"),
            F.min(F.when(F.isnull("row_idx"), F.col("reason"))).alias("reason"),
        )
    )
    kind = F.coalesce(
        *(
            F.when(file_name.startswith(folder), folder.rstrip("/"))
            for folder in parsers
        )
    )
    fallback_reason = first_failure_reason(
        {"in no known folder": kind.isNull(), "no usable row": F.col("rows") == 0}
    )
    return (
        workbooks.join(file_stats, "file_name", "left")
        .fillna(0, ["rows", "faulty_rows"])
        .withColumn("reason", F.coalesce("reason", fallback_reason))
        .select(
            file_name,
            kind.alias("kind"),
            "received_at",
            "rows",
            "faulty_rows",
            "reason",
        )
    )
