"""Exact statistics computed from a histogram instead of from the raw lines.

A histogram has one row per key and distinct ``value``, with its ``line_count`` and summed ``weight``. It is
built with map-side aggregation, spreads a hot key over many tasks and can be merged with another histogram. A key
that is still hot after that, because its values have high cardinality, is ranked in slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import ratio, sum_or_zero
from tallyloom.operators.running import (
    WindowMeasure,
    min_non_null,
    with_running_measures,
    total,
)
from tallyloom.workspace import materialize_and_measure

STATISTICS = ("min", "max", "avg", "median", "mode")


def build_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column | str
) -> DataFrame:
    """Count the lines and sum the weight per key and value, treating null weights as 0."""
    return df.groupBy(*keys, F.col(value_col).alias("value")).agg(
        F.count("*").alias("line_count"), sum_or_zero(weight).alias("weight")
    )


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], **overall: WindowMeasure
) -> DataFrame:
    """Add each key's inclusive cumulative count (``lines_up_to``), total (``lines_in_all``) and ``overall`` measures."""
    line_total = total("line_count")
    histogram, row_count = materialize_and_measure(histogram, F.count("*"))
    overall = {"lines_in_all": line_total, **overall}
    cumulative_df = with_running_measures(
        histogram,
        keys,
        ["value"],
        before={"lines_up_to": line_total},
        overall=overall,
        row_count=row_count,
    )
    return cumulative_df.withColumn(
        "lines_up_to", F.col("lines_up_to") + F.col("line_count")
    )


def mode_sort_key() -> Column:
    """Return a struct that sorts histogram rows by descending ``weight``, then ascending ``value``."""
    return F.struct((-F.col("weight")).alias("lightness"), "value")


def median_from_cumulative_counts() -> Column:
    """Aggregate a cumulative histogram into its median, averaging the two middle values for an even count."""
    midpoint_offset = 2 * F.col("lines_up_to") - F.col("lines_in_all")
    lower, upper = (
        F.min(F.when(condition, F.col("value")))
        for condition in (midpoint_offset >= 0, midpoint_offset > 0)
    )
    return (lower + upper).cast("double") / 2


def summarize_histogram(
    histogram: DataFrame, keys: Sequence[str], suffix: str, **extra_aggs: Column
) -> DataFrame:
    """Compute ``line_count`` and the ``STATISTICS`` per key, the latter as doubles named ``<statistic>_<suffix>``.

    Mean and median are weighted by line count. The mode is the value with the largest weight, the lowest on a tie.
    Any ``extra_aggs`` are evaluated over the cumulative histogram, which includes each key's ``mode``.
    """
    statistics = {
        "min": F.min("value"),
        "max": F.max("value"),
        "avg": ratio(F.sum(F.col("value") * F.col("line_count")), F.sum("line_count")),
        "median": median_from_cumulative_counts(),
        "mode": F.min("mode.value"),
    }
    grouped = with_cumulative_counts(
        histogram, keys, mode=min_non_null(mode_sort_key())
    ).groupBy(*keys)
    return grouped.agg(
        F.sum("line_count").alias("line_count"),
        *(
            statistics[stat].cast("double").alias(f"{stat}_{suffix}")
            for stat in STATISTICS
        ),
        *(aggregate.alias(col_name) for col_name, aggregate in extra_aggs.items()),
    )


def weighted_mode(
    histogram: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Return the value with the largest weight per key, the lowest on a tie, preserving its data type."""
    return histogram.groupBy(*keys).agg(F.min(mode_sort_key()).value.alias(output_col))


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median of the non-null values per key. Keys with only null values are omitted."""
    histogram = build_histogram(
        df.dropna(subset=value_col), keys, value_col, F.lit(0)
    ).drop("weight")
    return (
        with_cumulative_counts(histogram, keys)
        .groupBy(*keys)
        .agg(median_from_cumulative_counts().alias(output_col))
    )
