"""Exact statistics that are updated incrementally, without rescanning the histogram where possible.

A *digest* is one fixed-size row per key. It holds the statistics and the ``DIGEST_STATE_COLUMNS``, which track how close
the median and mode are to changing. Count, minimum, maximum and mean can always be updated from the new lines alone. The
median stays valid while the middle rank falls among the lines with its value, and the mode while no other value can have
reached its weight. Prices rarely change, so recomputation becomes less frequent as the history grows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import ratio, sum_or_zero
from tallyloom.operators.joins import Lookup, join_lookup
from tallyloom.operators.statistics import summarize_histogram

DIGEST_STATE_COLUMNS = (
    "value_sum",
    "middle_value",
    "lines_below",
    "lines_through",
    "mode_value",
    "mode_lead",
)


def digest(histogram: DataFrame, keys: Sequence[str], metric_name: str) -> DataFrame:
    """Compute the :func:`summarize_histogram` statistics plus the ``DIGEST_STATE_COLUMNS`` for :func:`update_digests`.

    ``middle_value`` is the lower median; ``lines_below`` and ``lines_through`` count the lines below it and at or below
    it. The weight of ``mode_value`` exceeds that of every other value, including unseen ones, by at least ``mode_lead``.
    """
    value = F.col("value")
    line_count = F.col("line_count")
    cumulative_count = F.col("lines_up_to")
    reaches_midpoint = 2 * cumulative_count >= F.col("lines_in_all")
    return summarize_histogram(
        histogram,
        keys,
        metric_name,
        value_sum=F.sum(value * line_count),
        middle_value=F.min(F.when(reaches_midpoint, value)),
        lines_below=F.min(F.when(reaches_midpoint, cumulative_count - line_count)),
        lines_through=F.min(F.when(reaches_midpoint, cumulative_count)),
        mode_value=F.min("mode.value"),
        mode_lead=_mode_lead(value == F.col("mode.value")),
    )


def update_digests(
    digests: Lookup, delta_histogram: DataFrame, keys: Sequence[str], metric_name: str
) -> DataFrame:
    """Merge a histogram of new lines into ``digests`` and return the updated rows for the affected keys.

    Rows marked ``settled`` are exact. All others must be recomputed with :func:`digest` from the key's full histogram.
    """
    value = F.col("value")
    added_lines = F.col("added_lines")
    lower_median = F.col("middle_value")
    increments = {
        "line_count": F.sum(added_lines),
        "value_sum": F.sum(value * added_lines),
        "lines_below": sum_or_zero(F.when(value < lower_median, added_lines)),
        "lines_through": sum_or_zero(F.when(value <= lower_median, added_lines)),
        "mode_lead": _mode_lead(value == F.col("mode_value")),
    }
    updated = {
        column: F.min(column) + increment for column, increment in increments.items()
    }
    updated |= {
        f"min_{metric_name}": F.least(
            F.min(f"min_{metric_name}"), F.min(value).cast("double")
        ),
        f"max_{metric_name}": F.greatest(
            F.max(f"max_{metric_name}"), F.max(value).cast("double")
        ),
        f"avg_{metric_name}": ratio(updated["value_sum"], updated["line_count"]),
        f"median_{metric_name}": F.min(lower_median),
    }
    is_median_valid = (2 * updated["lines_below"] < updated["line_count"]) & (
        2 * updated["lines_through"] > updated["line_count"]
    )
    fields = digests.rows.drop(*keys).schema
    grouped_by_key = join_lookup(
        delta_histogram.withColumnRenamed("line_count", "added_lines"), digests, keys
    ).groupBy(*keys)
    return grouped_by_key.agg(
        *(
            updated.get(field.name, F.min(field.name))
            .cast(field.dataType)
            .alias(field.name)
            for field in fields
        ),
        (is_median_valid & (updated["mode_lead"] > 0)).alias("settled"),
    )


def _mode_lead(is_mode: Column) -> Column:
    """Aggregate a histogram into the mode's weight minus the highest other weight. Missing values have weight 0."""
    weight = F.col("weight")
    return sum_or_zero(F.when(is_mode, weight)) - F.greatest(
        F.max(F.when(~is_mode, weight)), F.lit(0)
    )
