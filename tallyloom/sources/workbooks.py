"""Read workbook files into DataFrames, first as cells and then as typed rows.

Python only decodes each file into cells. Header matching, casting and row assembly run in Spark, so they do not
depend on how the rows are distributed across files.
"""

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom.functions.numbers import is_plain_decimal
from tallyloom.operators.joins import Lookup, join_lookup
from tallyloom.screening import Screened
from tallyloom.sources import xlsx
from tallyloom.sources.folders import WORKBOOK_FILES, read_folder
from tallyloom.sources.tables import read_table
from tallyloom.workspace import materialize, ensure_min_parallelism

NUMERIC_CELL_TYPES = ("int", "float")
ANY_CELL_TYPE = "any"


def read_received_files(
    spark: SparkSession, data_dir: str, prefix: str = "", folder: str | None = None
) -> DataFrame:
    """Read workbooks with their ``received_at``, from ``folder`` if given, else from the stored table by ``prefix``."""
    if folder:
        return read_folder(spark, folder, WORKBOOK_FILES)
    return read_table(spark, data_dir, "workbooks").where(
        F.col("file_name").startswith(prefix)
    )


def read_workbooks(
    spark: SparkSession, data_dir: str, prefix: str = "", folder: str | None = None
) -> DataFrame:
    """Return the name and content of each file found by :func:`read_received_files`."""
    return read_received_files(spark, data_dir, prefix, folder).select(
        "file_name", "file_bytes"
    )


def parse_cell_grid(files_df: DataFrame, sheet: int | str | None = None) -> Screened:
    """Parse workbooks into one row per non-empty cell, from the sheet with the given index or name, or all sheets.

    Each row keeps its file's other columns and adds ``sheet_name``, zero-based ``row_idx`` and ``col_idx``,
    ``cell_value`` as a string and ``cell_type`` (int, float, text, bool or date). Each file is decoded once.
    """
    schema = StructType(
        [*files_df.drop("file_bytes").schema, *from_arrow_schema(xlsx.CELL_SCHEMA)]
    )
    decode = functools.partial(xlsx.decode_batches, sheet=sheet)
    decoded_df = materialize(
        ensure_min_parallelism(files_df).mapInArrow(decode, schema)
    )
    is_valid = F.col("reason").isNull()
    return Screened(
        decoded_df.where(is_valid).drop("reason"),
        decoded_df.where(~is_valid).select("file_name", "reason"),
    )


def cast_cell(data_type: str) -> Column:
    """Cast a cell's value to the given SQL type, returning null if the cell is incompatible.

    Strings accept only text and integer cells, so that codes never gain a ``.0``; ``ANY_CELL_TYPE`` reads any cell as
    a string. Dates and timestamps require a date cell. Numeric types accept a numeric cell or plain decimal text.
    """
    value = F.col("cell_value")
    cell_type = F.col("cell_type")
    if data_type == ANY_CELL_TYPE:
        return value
    target_type = DataType.fromDDL(data_type)
    if isinstance(target_type, StringType):
        is_compatible = cell_type.isin("text", "int")
    elif isinstance(target_type, BooleanType):
        is_compatible = cell_type == "bool"
    elif isinstance(target_type, (DateType, TimestampType, TimestampNTZType)):
        is_compatible = cell_type == "date"
    else:
        is_compatible = cell_type.isin(*NUMERIC_CELL_TYPES) | (
            (cell_type == "text") & is_plain_decimal(value)
        )
    if isinstance(target_type, IntegralType):
        value = F.regexp_replace(value, r"\.0*\z", "")
    return F.when(is_compatible, value.try_cast(target_type))


def parse_sheet_rows(
    files_df: DataFrame, column_types: dict[str, str], sheet: int | str = 0
) -> Screened:
    """Parse one sheet of each workbook into typed rows. The first row is the header, with columns in any order.

    ``column_types`` maps exact header names to types (see :func:`cast_cell`). The result has ``file_name``, ``row_idx``
    and these columns with lowercased names. Unreadable files and files with missing columns are rejected, as are
    individual cells that fail to cast, which leave a null in their row.
    """
    cells_df, unreadable_df = parse_cell_grid(files_df, sheet)
    names = list(column_types)
    is_header = F.col("row_idx") == 0
    first_positions = [
        F.min(F.when(is_header & (F.col("cell_value") == name), F.col("col_idx")))
        for name in names
    ]
    headers = Lookup.of(
        cells_df.groupBy("file_name").agg(F.array(*first_positions).alias("positions"))
    )
    missing_cols = F.concat_ws(
        ", ",
        *(F.when(F.col("positions")[i].isNull(), name) for i, name in enumerate(names))
    )

    casts = {
        name.lower(): F.when(
            F.col("col_idx") == F.col("positions")[i], cast_cell(column_types[name])
        )
        for i, name in enumerate(names)
    }
    fields_df = (
        cells_df.where(~is_header)
        .transform(
            join_lookup,
            headers.reshaped(lambda df: df.where(missing_cols == "")),
            ["file_name"],
        )
        .where(F.array_contains("positions", F.col("col_idx")))
    )
    rows_df = fields_df.groupBy("file_name", "row_idx").agg(
        *(F.max(value).alias(name) for name, value in casts.items())
    )

    header_name = F.element_at(
        F.lit(names), F.array_position("positions", F.col("col_idx")).cast("int")
    )
    cast_errors_df = fields_df.where(
        F.coalesce(*(value.cast("string") for value in casts.values())).isNull()
    ).select(
        "file_name",
        "row_idx",
        F.format_string(
            "%s cannot be read from %s cell '%s'",
            header_name,
            "cell_type",
            "cell_value",
        ).alias("reason"),
    )
    header_errors_df = headers.rows.where(missing_cols != "").select(
        "file_name", F.concat(F.lit("missing columns: "), missing_cols).alias("reason")
    )
    return (
        Screened(rows_df, cast_errors_df)
        .also_rejecting(header_errors_df)
        .also_rejecting(unreadable_df)
    )
