"""Jobs that ingest saved web pages and extract raw data from their HTML."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.calendars import BODY_CLASS, HEADER_CLASS
from tallyloom.operators.web_pages import (
    Selector,
    select_attributes,
    extract_table_cells,
)
from tallyloom.sinks.page_table import load_pages
from tallyloom.sources.folders import PAGE_FILES, read_folder
from tallyloom.sources.tables import read_table
from tallyloom.workspace import resolve_output_dir

PAGE_SELECTORS = {
    "first_link": Selector("a", "href"),
    "t_link": Selector("a", "href", having=("href", "/t"), prefix=True),
    "ad_label": Selector("div", "aria-label", having=("class", "ad")),
    "page_lang": Selector("html", "lang"),
}


def load_saved_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the page files in ``data_dir``, which may use different encodings, into the table ``saved_pages``.

    Calendar pages are read from ``calendar/<station>/`` and map pages from ``place/<keyword>/``; downstream jobs take
    the table as ``page_table``. Files that cannot be decoded are skipped and recorded in ``quarantine/page_files``.
    """
    return load_pages(
        read_folder(spark, data_dir, PAGE_FILES), resolve_output_dir(spark, output_dir)
    )


def html_table_cells(
    spark: SparkSession,
    data_dir: str,
    header_class: str = HEADER_CLASS,
    body_class: str = BODY_CLASS,
) -> DataFrame:
    """Extract the header and body cells of one table from every calendar page, aligned on a grid."""
    pages_df = read_table(spark, data_dir, "calendar_pages").select("page_id", "html")
    return extract_table_cells(pages_df, header_class, body_class)


def html_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract two links, an ad label and the page language from arbitrary, possibly malformed HTML."""
    return select_attributes(
        read_table(spark, data_dir, "pages").select("page_id", "html"), PAGE_SELECTORS
    )
