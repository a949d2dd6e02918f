"""Jobs that load Excel workbooks as tables.

Like all workbook jobs, these read the ``workbooks`` table, or the .xlsx files in ``workbook_dir`` if given.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import sheets
from tallyloom.sinks.files import quarantine
from tallyloom.sources.tables import read_table
from tallyloom.sources.workbooks import parse_cell_grid, read_workbooks
from tallyloom.workspace import resolve_output_dir


def read_order_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Load the first sheet of every order workbook into one typed table with row-level lineage.

    Invalid files and cells that fail type conversion are recorded in ``quarantine/order_sheets``.
    """
    screened_lines = sheets.order_lines(
        read_workbooks(spark, data_dir, sheets.ORDERS, workbook_dir)
    )
    return quarantine(
        screened_lines, resolve_output_dir(spark, output_dir), "order_sheets"
    )


def read_cell_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Parse every sheet of every workbook into one row per non-empty cell, with its position and type.

    Unreadable files are recorded in ``quarantine/workbooks``.
    """
    screened_cells = parse_cell_grid(
        read_workbooks(spark, data_dir, folder=workbook_dir)
    )
    return quarantine(
        screened_cells, resolve_output_dir(spark, output_dir), "workbooks"
    )


def workbook_intake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count of each stored workbook, or the reason it produced no rows and must be resent."""
    return sheets.audit_workbook_intake(read_table(spark, data_dir, "workbooks"))
