"""SKU selling price analytics. Every function expects complete sales lines (see :mod:`tallyloom.sources.feeds`)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import Period
from tallyloom.functions.numbers import ratio, round_price, sum_or_zero
from tallyloom.operators.joins import Lookup, join_lookup
from tallyloom.operators.running import min_non_null, with_running_measures
from tallyloom.operators.statistics import (
    STATISTICS,
    with_cumulative_counts,
    build_histogram,
    mode_sort_key,
    summarize_histogram,
    weighted_mode,
)
from tallyloom.sources.feeds import ALL_FEEDS
from tallyloom.sources.tables import MONEY_TYPE
from tallyloom.workspace import materialize

CHANNEL_SKU_KEYS = ["channel", "mat_no"]
_MAX_SUNDAYS_PER_MONTH = 5


def with_month(sales_df: DataFrame) -> DataFrame:
    """Add ``sale_month``, the first day of the month of ``sale_date``."""
    return sales_df.withColumn("sale_month", F.trunc("sale_date", "month"))


def with_week(sales_df: DataFrame) -> DataFrame:
    """Add ``week``, the Monday on or before ``sale_date``."""
    return sales_df.withColumn("week", F.trunc("sale_date", "week"))


def filter_positive_sales(sales_df: DataFrame) -> DataFrame:
    """Return the sales lines with a positive price and quantity."""
    return sales_df.filter((F.col("unit_price") > 0) & (F.col("qty") > 0))


def build_price_histogram(sales_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the line count and total quantity per key and price."""
    return build_histogram(sales_df, keys, "unit_price", "qty")


def compute_price_statistics(sales_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``line_count`` and the unrounded min, max, mean, median and quantity-weighted mode price per key."""
    return summarize_histogram(build_price_histogram(sales_df, keys), keys, "price")


def compute_mode_price(
    sales_df: DataFrame, keys: Sequence[str], output_col: str = "mode_price"
) -> DataFrame:
    """Return the price with the most units sold per key, breaking ties by lowest price."""
    return weighted_mode(build_price_histogram(sales_df, keys), keys, output_col)


def build_price_report(
    sales_df: DataFrame, products: DataFrame, selective: bool = True
) -> DataFrame:
    """Return rounded price statistics per channel and SKU, repeated for each matching row in ``products``.

    Feeds are aggregated separately, even if a web shop has the same name as another feed's channel. Set
    ``selective`` when ``products`` is a small subset of the catalogue: if it can be broadcast, other SKUs are
    filtered out at the scan. Otherwise, aggregating all lines is cheaper than joining each one to ``products``.
    """
    products = Lookup.of(
        products.selectExpr(
            "sku_id AS mat_no", "division_name AS division", "shortname AS mat_desc"
        )
    )
    if selective and products.small:
        sales_df = join_lookup(sales_df, products, ["mat_no"], "left_semi")
    return join_lookup(
        compute_price_statistics(sales_df, ["feed", *CHANNEL_SKU_KEYS]),
        products,
        ["mat_no"],
    ).select(
        "channel",
        "division",
        "mat_no",
        "mat_desc",
        *(round_price(f"{stat}_price").alias(f"{stat}_price") for stat in STATISTICS),
    )


def build_price_ladder(sales_df: DataFrame) -> DataFrame:
    """Return the volume, date range and cumulative share of lines for each price of a channel and SKU."""
    price_points_df = sales_df.groupBy(
        *CHANNEL_SKU_KEYS, F.col("unit_price").alias("value")
    ).agg(
        F.count("*").alias("line_count"),
        sum_or_zero("qty").cast("double").alias("qty"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    )
    return (
        with_cumulative_counts(price_points_df, CHANNEL_SKU_KEYS)
        .withColumn("cumulative_share", ratio("lines_up_to", "lines_in_all"))
        .withColumnRenamed("value", "unit_price")
        .drop("lines_up_to", "lines_in_all")
    )


def compute_rolling_month_statistics(
    sales_df: DataFrame, as_of_period: Period
) -> DataFrame:
    """Compute price statistics over the trailing month for each Sunday (``as_of``) in ``as_of_period``.

    Each line is exploded to the Sundays whose window can contain it (at most five), which avoids a range join.
    """
    weeks_ahead = F.explode(F.lit(list(range(_MAX_SUNDAYS_PER_MONTH))))
    exploded_df = (
        sales_df.withColumn("weeks_ahead", weeks_ahead)
        .withColumn(
            "as_of",
            F.date_add(
                "sale_date", 6 - F.weekday("sale_date") + 7 * F.col("weeks_ahead")
            ),
        )
        .filter(
            as_of_period.covers(F.col("as_of"))
            & (F.add_months("as_of", -1) <= F.col("sale_date"))
        )
    )
    return compute_price_statistics(exploded_df, ["as_of", *CHANNEL_SKU_KEYS])


def build_mode_price_history(sales_df: DataFrame) -> DataFrame:
    """Collapse consecutive weeks with the same mode price into one row per run, for each channel and SKU.

    Weeks without sales do not end a run. Window partitions hold at most one row per week, so their size is bounded.
    """
    weekly_df = compute_mode_price(with_week(sales_df), [*CHANNEL_SKU_KEYS, "week"])
    week_window = Window.partitionBy(*CHANNEL_SKU_KEYS).orderBy("week")
    price_changed = ~F.col("mode_price").eqNullSafe(F.col("price_before"))
    return (
        weekly_df.withColumn("price_before", F.lag("mode_price").over(week_window))
        .withColumn("run", F.count_if(price_changed).over(week_window))
        .groupBy(*CHANNEL_SKU_KEYS, "run")
        .agg(
            F.min("week").alias("from_week"),
            F.max("week").alias("to_week"),
            F.count("*").alias("week_count"),
            F.max("mode_price").alias("mode_price"),
            F.max(F.when(price_changed, F.col("price_before"))).alias("previous_price"),
        )
        .drop("run")
    )


def pivot_prices_by_feed(sales_df: DataFrame) -> DataFrame:
    """Return one row per SKU with its mode price in each feed and the ``spread`` between the highest and lowest."""
    columns = {feed: f"{feed.lower().replace('-', '_')}_price" for feed in ALL_FEEDS}
    prices = [
        F.max(F.when(F.col("feed") == feed, F.col("mode_price"))).alias(name)
        for feed, name in columns.items()
    ]
    pivot_df = (
        compute_mode_price(sales_df, ["feed", "mat_no"]).groupBy("mat_no").agg(*prices)
    )
    return pivot_df.withColumn(
        "spread",
        (F.greatest(*columns.values()) - F.least(*columns.values())).cast(MONEY_TYPE),
    )


def build_discount_histogram(sales_df: DataFrame) -> DataFrame:
    """Build the monthly price histogram of positive sales, with the ``regular`` price and ``discount`` on each row.

    The regular price is the quantity-weighted mode for the channel, SKU and month.
    """
    keys = [*CHANNEL_SKU_KEYS, "sale_month"]
    histogram_df = materialize(
        build_price_histogram(with_month(filter_positive_sales(sales_df)), keys)
    )
    return (
        with_running_measures(
            histogram_df,
            keys,
            ["value"],
            overall={"regular": min_non_null(mode_sort_key())},
        )
        .withColumn("regular", F.col("regular.value"))
        .withColumn("discount", F.greatest(F.col("regular") - F.col("value"), F.lit(0)))
    )


def summarize_discounts(sales_df: DataFrame) -> DataFrame:
    """Return the count of lines sold below the regular price and the discount value and rate per channel and month."""
    discount_value = F.sum(F.col("discount").cast("double") * F.col("weight"))
    return (
        build_discount_histogram(sales_df)
        .groupBy("channel", "sale_month")
        .agg(
            F.sum("line_count").alias("line_count"),
            sum_or_zero(F.when(F.col("discount") > 0, F.col("line_count"))).alias(
                "discounted_lines"
            ),
            discount_value.alias("discount_value"),
            ratio(
                discount_value, F.sum(F.col("regular").cast("double") * F.col("weight"))
            ).alias("discount_rate"),
        )
    )


def find_price_outliers(sales_df: DataFrame, factor: int, min_lines: int) -> DataFrame:
    """Return the lines priced more than ``factor`` times above or below the median of their channel and SKU.

    A group's min and max show whether it contains an outlier, so only those few groups are joined back to the lines.
    """
    median = F.col("median")

    def classify_outlier(low_col: str, high_col: str) -> Column:
        return F.when(F.col(high_col) > factor * median, "high").when(
            factor * F.col(low_col) < median, "low"
        )

    outlier_groups_df = (
        compute_price_statistics(sales_df, CHANNEL_SKU_KEYS)
        # The median can average two prices, adding a decimal place. Compare as decimals to keep equality exact.
        .withColumn("median", F.col("median_price").cast("decimal(20,5)"))
        .filter(
            (F.col("line_count") >= min_lines)
            & (median > 0)
            & classify_outlier("min_price", "max_price").isNotNull()
        )
        .select(*CHANNEL_SKU_KEYS, "median", "median_price")
    )
    return (
        join_lookup(
            sales_df.select("line_id", *CHANNEL_SKU_KEYS, "unit_price"),
            outlier_groups_df,
            CHANNEL_SKU_KEYS,
        )
        .withColumn("side", classify_outlier("unit_price", "unit_price"))
        .filter(F.col("side").isNotNull())
        .select(
            "line_id",
            *CHANNEL_SKU_KEYS,
            F.col("unit_price").alias("price"),
            "median_price",
            "side",
        )
        .distinct()
    )


def find_underpriced_lines(
    sales_df: DataFrame, reference_df: DataFrame, min_ratio: float
) -> DataFrame:
    """Return the lines priced below ``min_ratio`` times the positive ``reference_price`` of their channel and SKU."""
    threshold = F.col("reference_price") * F.lit(min_ratio).cast("decimal(9,6)")
    return (
        sales_df.select("line_id", *CHANNEL_SKU_KEYS, "unit_price")
        .transform(
            join_lookup,
            reference_df.filter(F.col("reference_price") > 0),
            CHANNEL_SKU_KEYS,
        )
        .filter(F.col("unit_price") < threshold)
        .select(
            "line_id",
            *CHANNEL_SKU_KEYS,
            F.col("unit_price").alias("price"),
            "reference_price",
        )
    )


def estimate_price_quantiles(sales_df: DataFrame, rank_error: float) -> DataFrame:
    """Return approximate ``p10``, ``p50`` and ``p90`` prices per channel and SKU, within a relative ``rank_error``."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = F.percentile_approx(
        F.col("unit_price").cast("double"),
        list(quantiles.values()),
        round(1 / rank_error),
    )
    approx_df = sales_df.groupBy(*CHANNEL_SKU_KEYS).agg(
        F.count("*").alias("line_count"), estimates.alias("bands")
    )
    return approx_df.withColumns(
        {name: F.col("bands")[index] for index, name in enumerate(quantiles)}
    ).drop("bands")


def build_price_volume_bridge(sales_df: DataFrame, year: int) -> DataFrame:
    """Decompose the year-over-year change in sales per feed, channel and month of ``year``.

    ``lost_value`` and ``new_value`` cover SKUs sold only in the prior or only in the current period. The change for
    the remaining SKUs is split into a Paasche ``price_index`` and a Laspeyres ``volume_index``, so that
    ``(prior_value - lost_value) * price_index * volume_index + new_value == current_value``.
    """
    keys = ["feed", "channel", "sale_month"]
    revenue = F.col("unit_price") * F.col("qty")
    agg_exprs = (
        F.sum(F.when(F.year("sale_date") == period_year, measure)).alias(
            f"{period}_{name}"
        )
        for period, period_year in (("prior", year - 1), ("current", year))
        for name, measure in (("value", revenue), ("qty", F.col("qty")))
    )
    sku_totals_df = (
        filter_positive_sales(sales_df)
        .filter(F.year("sale_date").between(year - 1, year))
        .withColumn(
            "sale_month", F.make_date(F.lit(year), F.month("sale_date"), F.lit(1))
        )
        .groupBy(*keys, "mat_no")
        .agg(*agg_exprs)
    )
    prior = F.col("prior_value")
    current = F.col("current_value")
    value_exprs = {
        "prior_value": prior,
        "current_value": current,
        "lost_value": F.when(current.isNull(), prior),
        "new_value": F.when(prior.isNull(), current),
    }
    value_at_prior_prices = F.sum(F.col("current_qty") * ratio(prior, "prior_qty"))
    return sku_totals_df.groupBy(*keys).agg(
        *(
            sum_or_zero(amount).cast("double").alias(name)
            for name, amount in value_exprs.items()
        ),
        ratio(F.sum(F.when(prior.isNotNull(), current)), value_at_prior_prices).alias(
            "price_index"
        ),
        ratio(value_at_prior_prices, F.sum(F.when(current.isNotNull(), prior))).alias(
            "volume_index"
        ),
    )
