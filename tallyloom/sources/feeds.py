"""Read the five sales feeds into a common sales line schema.

A sales line has ``feed``, ``channel``, ``mat_no``, ``unit_price``, ``sale_date`` and ``qty``. Two feeds come from
``order_data``: 'Online', whose channels are the web shops, and 'Offline'. Each trade feed has its own table and
uses its feed name as the channel.
"""

import functools
import json
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom import storage
from tallyloom.functions.dates import Period
from tallyloom.screening import Screened, first_failure_reason
from tallyloom.sources.database import Database
from tallyloom.sources.mirror import Mirror
from tallyloom.sources.tables import read_table


class SalesTable(NamedTuple):
    """A sales table and the names of its SKU, price, date and quantity columns."""

    table: str
    sku: str
    price: str
    date: str
    quantity: str


ORDER_TABLE = SalesTable("order_data", "mat_no", "price", "order_cdate", "quantity")
# The order_data.online value that identifies each order feed.
ORDER_FEEDS = {"Online": 1, "Offline": 0}
TRADE_FEEDS = {
    "Sell-Out": SalesTable("md_sell_out", "mat_no", "unit_price", "sale_date", "qty"),
    "Mattress": SalesTable("mtts_order", "mat_no", "unit_price", "order_cdate", "qty"),
    "Storefront": SalesTable(
        "stf_order", "bill_mat_no", "bill_unit_price", "bill_date", "bill_qty"
    ),
}
ALL_FEEDS = (*ORDER_FEEDS, *TRADE_FEEDS)
SALES_TABLES = (ORDER_TABLE, *TRADE_FEEDS.values())
# The price report's input tables, by source system.
SOURCE_TABLES = {
    "orders": [ORDER_TABLE.table],
    "trade": [source.table for source in TRADE_FEEDS.values()],
    "master": ["product_master", "divisions"],
}

LINE_COLUMNS = ["feed", "channel", "mat_no", "unit_price", "sale_date", "qty"]
REQUIRED_COLUMNS = ["channel", "mat_no", "unit_price", "sale_date"]


def get_line_columns(source: SalesTable) -> dict[str, Column]:
    """Map a sales table's SKU, price, date and quantity columns to the sales line schema."""
    return {
        "mat_no": F.col(source.sku),
        "unit_price": F.col(source.price),
        "sale_date": F.col(source.date).cast("date"),
        "qty": F.col(source.quantity),
    }


def order_lines(
    order_data: DataFrame, feeds: Sequence[str] = tuple(ORDER_FEEDS)
) -> DataFrame:
    """Return the paid rows of ``order_data`` in the given feeds, with the sales line columns added.

    A row counts as paid if its amount is positive, regardless of its price.
    """
    is_online = F.col("online") == ORDER_FEEDS["Online"]
    paid_df = order_data.filter(
        (F.col("amount") > 0)
        & F.col("online").isin([ORDER_FEEDS[feed] for feed in feeds])
    )
    return paid_df.withColumns(
        {
            "feed": F.when(is_online, "Online").otherwise("Offline"),
            "channel": F.when(is_online, F.col("web_name")).otherwise("Offline"),
            **get_line_columns(ORDER_TABLE),
        }
    )


def to_trade_lines(df: DataFrame, feed: str) -> DataFrame:
    """Convert a trade feed's rows to sales lines, keeping only those with a positive price."""
    lines_df = df.withColumns(
        {
            "feed": F.lit(feed),
            "channel": F.lit(feed),
            **get_line_columns(TRADE_FEEDS[feed]),
        }
    )
    return lines_df.filter(F.col("unit_price") > 0).select(LINE_COLUMNS)


def filter_complete_lines(lines_df: DataFrame) -> DataFrame:
    """Keep the lines with a non-null channel, SKU, price and date."""
    return lines_df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS)
    )


def validate_lines(lines_df: DataFrame) -> Screened:
    """Split lines into valid and rejected rows. The rejection reason names the first required column that is null."""
    reason = first_failure_reason(
        {f"no {name}": F.isnull(name) for name in REQUIRED_COLUMNS}
    )
    return Screened(
        filter_complete_lines(lines_df),
        lines_df.withColumn("reason", reason).filter(F.col("reason").isNotNull()),
    )


def union_feeds(
    reader: Callable[[str], DataFrame], feeds: Sequence[str] = ALL_FEEDS
) -> DataFrame:
    """Union the lines of the given feeds, including incomplete ones. Each table is read once, and only if needed."""
    if not feeds or not set(feeds) <= set(ALL_FEEDS):
        raise ValueError(f"Choose one or more feeds from {ALL_FEEDS}, not {feeds}.")
    feed_dfs = [
        to_trade_lines(reader(source.table), feed)
        for feed, source in TRADE_FEEDS.items()
        if feed in feeds
    ]
    if order_feeds := [feed for feed in ORDER_FEEDS if feed in feeds]:
        feed_dfs.append(
            order_lines(reader(ORDER_TABLE.table), order_feeds).select(LINE_COLUMNS)
        )
    return functools.reduce(DataFrame.unionByName, feed_dfs)


def load_sales_lines(
    reader: Callable[[str], DataFrame],
    feeds: Sequence[str],
    period: Period | None = None,
) -> DataFrame:
    """Load the complete lines of the given feeds, optionally filtered to ``period``."""
    lines_df = filter_complete_lines(union_feeds(reader, feeds))
    return lines_df.filter(period.covers(F.col("sale_date"))) if period else lines_df


def read_sales(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[str] = ALL_FEEDS,
    period: Period | None = None,
) -> DataFrame:
    """Read sales lines from the Parquet tables in ``data_dir``. See :func:`load_sales_lines`."""
    return load_sales_lines(
        functools.partial(read_table, spark, data_dir), feeds, period
    )


def resolve_source_databases(
    spark: SparkSession, jdbc_url: str | None, settings: str | Mapping | None
) -> dict[str, Database]:
    """Resolve each source's database from ``settings`` (a mapping or JSON file path), falling back to ``jdbc_url``."""
    configs = dict.fromkeys(SOURCE_TABLES, {"url": jdbc_url}) if jdbc_url else {}
    configs |= (
        json.loads(storage.read_text(spark, settings))
        if isinstance(settings, str)
        else settings or {}
    )
    return {
        source: Database.from_settings(spark, config)
        for source, config in configs.items()
    }


def make_database_reader(
    databases: Mapping[str, Database],
    num_connections: int = 8,
    feeds: Sequence[str] = ALL_FEEDS,
    period: Period | None = None,
    mirror_dir: str | None = None,
) -> Callable[[str], DataFrame]:
    """Return a function that reads a table from its source database.

    Dimension tables are read in full. Sales tables are read over parallel connections, partitioned by date and then by
    price so that the lines of ``feeds`` in ``period`` are evenly distributed. If ``mirror_dir`` is set, sales are read
    from a mirror in that folder, and only the days that have changed are fetched.
    """
    if mirror_dir and not period:
        raise ValueError("A mirror is read by period.")
    sales_tables = {spec.table: spec for spec in SALES_TABLES}
    source_by_table = {
        table: source for source, tables in SOURCE_TABLES.items() for table in tables
    }
    online_flags = [flag for feed, flag in ORDER_FEEDS.items() if feed in feeds]

    def read_source_table(table: str) -> DataFrame:
        if source_by_table[table] not in databases:
            raise ValueError(
                f"Table {table} needs a database for the source '{source_by_table[table]}'."
            )
        database = databases[source_by_table[table]]
        spec = sales_tables.get(table)
        if not spec:
            return database.read_dimension(table)
        if mirror_dir:
            mirror = Mirror(
                database, table, spec.date, f"{mirror_dir.rstrip('/')}/{table}"
            )
            return mirror.read(period, [spec.price], num_connections)
        column_bounds = {spec.date: (period.start, period.end)} if period else {}
        if spec == ORDER_TABLE and online_flags:
            column_bounds["online"] = min(online_flags), max(online_flags)
        return database.read(
            table, [spec.date, spec.price], num_connections, column_bounds
        )

    return read_source_table
