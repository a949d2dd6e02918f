"""Segmentation of SKUs by pricing behaviour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import ratio
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.prices import (
    build_price_histogram,
    filter_positive_sales,
    with_month,
)
from tallyloom.operators.statistics import (
    with_cumulative_counts,
    median_from_cumulative_counts,
)
from tallyloom.workspace import materialize

# Prices that differ from the SKU's median by more than this factor are excluded as data entry errors.
_PRICE_OUTLIER_FACTOR = 3


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _sums_of_squares(lines: DataFrame) -> DataFrame:
    """Compute each SKU's sums of squared log prices, from individual lines (``by_line``) and from group means.

    The groups are the ``months`` of each channel (``by_month``), the ``channels`` (``by_channel``) and the whole SKU
    (``by_sku``).
    """
    histogram = materialize(
        build_price_histogram(
            with_month(filter_positive_sales(lines)),
            ["mat_no", "channel", "sale_month"],
        )
    )
    sku_histogram = histogram.groupBy("mat_no", "value").agg(
        *_sum_columns("line_count")
    )
    medians = (
        with_cumulative_counts(sku_histogram, ["mat_no"])
        .groupBy("mat_no")
        .agg(median_from_cumulative_counts().alias("median_price"))
    )
    log_deviation = F.log(F.col("value") / F.col("median_price"))
    line_count = F.col("line_count")
    group_sum_of_squares = ratio(F.pow("total", 2), line_count)

    month_stats = (
        join_lookup(histogram, medians, ["mat_no"])
        .withColumn(
            "line_count",
            F.when(
                F.exp(F.abs(log_deviation)) <= _PRICE_OUTLIER_FACTOR, line_count
            ).otherwise(0),
        )
        .groupBy("mat_no", "median_price", "channel", "sale_month")
        .agg(
            *_sum_columns("line_count"),
            F.sum(line_count * log_deviation).alias("total"),
            F.sum(line_count * log_deviation * log_deviation).alias("by_line"),
        )
    )
    channel_stats = month_stats.groupBy("mat_no", "median_price", "channel").agg(
        *_sum_columns("line_count", "total", "by_line"),
        F.sum(group_sum_of_squares).alias("by_month"),
        F.count_if(line_count > 0).alias("months"),
    )
    sku_stats = channel_stats.groupBy("mat_no", "median_price").agg(
        *_sum_columns("line_count", "total", "by_line", "by_month", "months"),
        F.sum(group_sum_of_squares).alias("by_channel"),
        F.count_if(line_count > 0).alias("channels"),
    )
    return sku_stats.withColumn("by_sku", group_sum_of_squares)


def assign_price_segments(
    lines: DataFrame, min_lines: int, steady_threshold: float
) -> DataFrame:
    """Return each SKU's ``price_variation``, the share of each variance component, and the resulting ``segment``.

    The variation is the standard deviation of log price, so 0.05 is about 5%. A nested ANOVA decomposes the
    variance into three components: between channels (``channel_share``), between the months of a channel
    (``drift_share``) and within a channel and month (``promotion_share``). Unless a SKU is 'sparse' or
    'steady', the largest share determines its segment: 'channel_dependent', 'repriced' or 'promotion_driven'.
    """

    def variance_within(sum_of_squares_col: str, num_groups: Column | int) -> Column:
        return ratio(
            F.abs(F.col("by_line") - F.col(sum_of_squares_col)),
            F.col("line_count") - num_groups,
        )

    total_variance = variance_within("by_sku", 1)
    within_channel = F.least(
        variance_within("by_channel", F.col("channels")), total_variance
    )
    within_month = F.least(variance_within("by_month", F.col("months")), within_channel)
    components = {
        "channel_share": total_variance - within_channel,
        "drift_share": within_channel - within_month,
        "promotion_share": within_month,
    }
    variation = F.round(F.sqrt(total_variance), 6)
    sku_metrics = _sums_of_squares(lines).select(
        "mat_no",
        "line_count",
        "channels",
        "median_price",
        variation.alias("price_variation"),
        *(
            F.when(variation > 0, F.round(ratio(variance, total_variance), 6)).alias(
                name
            )
            for name, variance in components.items()
        ),
    )
    largest_share = F.greatest(*components)
    segment = (
        F.when(F.col("line_count") < min_lines, "sparse")
        .when(F.col("price_variation") < steady_threshold, "steady")
        .when(F.col("channel_share") == largest_share, "channel_dependent")
        .when(F.col("drift_share") == largest_share, "repriced")
        .otherwise("promotion_driven")
    )
    return sku_metrics.withColumn("segment", segment)
