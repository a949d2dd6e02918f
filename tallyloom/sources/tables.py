"""Input tables and their declared schemas. Each table is stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MONEY_TYPE = "decimal(18,4)"
QUANTITY_TYPE = "decimal(12,3)"

SCHEMAS = {
    "order_data": (
        f"line_id bigint, order_no string, web_name string, mat_no string, price {MONEY_TYPE}, "
        f"order_cdate timestamp_ntz, quantity {QUANTITY_TYPE}, amount {MONEY_TYPE}, online int, loaded_at timestamp_ntz"
    ),
    "md_sell_out": f"mat_no string, unit_price {MONEY_TYPE}, sale_date date, qty {QUANTITY_TYPE}",
    "mtts_order": f"mat_no string, unit_price {MONEY_TYPE}, order_cdate timestamp_ntz, qty {QUANTITY_TYPE}",
    "stf_order": f"bill_mat_no string, bill_unit_price {MONEY_TYPE}, bill_date date, bill_qty {QUANTITY_TYPE}",
    "product_master": (
        "sku_id string, division_name string, shortname string, material_ref string, "
        "description string, barcode string"
    ),
    "divisions": "division_name string",
    "production_ledger": "id bigint, prodorder string, material string, quantity bigint, posted_at timestamp_ntz",
    "workbooks": "file_name string, received_at timestamp_ntz, file_bytes binary",
    "report_cells": (
        "file_name string, sheet_name string, row_idx int, col_idx int, cell_value string, cell_type string"
    ),
    "calendar_pages": "page_id bigint, station string, url string, html string, fetched_at timestamp_ntz",
    "sun_days": "station string, sun_date date, sunrise_time string, sunset_time string",
    "place_pages": (
        "page_id bigint, key_word string, url string, html string, share_url string, fetched_at timestamp_ntz"
    ),
    "pages": "page_id bigint, url string, html string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a Spark job for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def check_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise ``ValueError`` if a declared column is missing from the stored table or has a different type.

    Without this check, a renamed column would be read as all nulls and the table's rows silently dropped.
    """
    stored_df = spark.read.parquet(table_path(data_dir, name))
    actual_types = {column.lower(): data_type for column, data_type in stored_df.dtypes}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(SCHEMAS[name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            f"Table {name} does not match its schema: {'; '.join(mismatches)}."
        )
