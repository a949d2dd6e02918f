"""Price analysis jobs: price ladders, price history, discounts, outliers and elasticity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.dates import Period
from tallyloom.models.demand import estimate_elasticities
from tallyloom.models.segments import assign_price_segments
from tallyloom.operators import prices
from tallyloom.sources.feeds import (
    ORDER_FEEDS,
    filter_complete_lines,
    order_lines,
    read_sales,
)
from tallyloom.sources.tables import read_table


def price_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct selling price per channel and SKU, with its volume and first and last sale dates."""
    return prices.build_price_ladder(read_sales(spark, data_dir))


def rolling_month_prices(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2023, 1, 1),
    end: date = date(2024, 12, 29),
) -> DataFrame:
    """Backfill rolling one-month price statistics for order lines as of each Sunday in the date range."""
    order_lines_df = read_sales(
        spark,
        data_dir,
        tuple(ORDER_FEEDS),
        Period(Period.month_up_to(start).start, end),
    )
    return prices.compute_rolling_month_statistics(order_lines_df, Period(start, end))


def mode_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track changes in the weekly mode price (the best-selling price) per channel and SKU."""
    return prices.build_mode_price_history(read_sales(spark, data_dir))


def channel_price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each SKU's mode price into one column for each of the five feeds."""
    return prices.pivot_prices_by_feed(read_sales(spark, data_dir))


def discount_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate discounts against each SKU's regular price by channel and month."""
    return prices.summarize_discounts(read_sales(spark, data_dir))


def price_volume_bridge(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Decompose each channel's year-over-year change in monthly sales into price, volume, new and lost SKU effects."""
    comparison_period = Period(date(year - 1, 1, 1), date(year, 12, 31))
    return prices.build_price_volume_bridge(
        read_sales(spark, data_dir, period=comparison_period), year
    )


def price_outlier_lines(
    spark: SparkSession, data_dir: str, factor: int = 3, min_lines: int = 5
) -> DataFrame:
    """Find order lines whose price is far enough from the median to suggest a data entry error."""
    return prices.find_price_outliers(
        filter_complete_lines(order_lines(read_table(spark, data_dir, "order_data"))),
        factor,
        min_lines,
    )


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.002
) -> DataFrame:
    """Estimate lower, median and upper price quantiles per channel and SKU over all history, using sketches."""
    return prices.estimate_price_quantiles(read_sales(spark, data_dir), rank_error)


def price_elasticity(
    spark: SparkSession, data_dir: str, min_weeks: int = 8
) -> DataFrame:
    """Estimate each SKU's price elasticity: the percent change in weekly volume per one percent change in price."""
    return estimate_elasticities(read_sales(spark, data_dir), min_weeks)


def sku_price_segments(
    spark: SparkSession, data_dir: str, min_lines: int = 12, steady_below: float = 0.05
) -> DataFrame:
    """Classify SKUs as steady, promotion-driven, repriced or channel-dependent to guide pricing policy."""
    return assign_price_segments(read_sales(spark, data_dir), min_lines, steady_below)
