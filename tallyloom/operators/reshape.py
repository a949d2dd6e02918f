"""Reshape DataFrames between long, wide and array formats."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_measures(
    long_df: DataFrame,
    keys: Sequence[str],
    unit_col: str,
    value_col: str,
    aliases: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per key and one column per unit in ``aliases``, with null for missing units.

    Duplicates are not summed: the maximum is kept, and ``repeated`` flags keys with multiple values for a unit.
    """
    pivot_exprs = {
        name: F.when(F.col(unit_col) == unit, F.col(value_col))
        for unit, name in aliases.items()
    }
    return long_df.groupBy(*keys).agg(
        *(F.max(expr).alias(name) for name, expr in pivot_exprs.items()),
        (F.array_max(F.array(F.lit(0), *map(F.count, pivot_exprs.values()))) > 1).alias(
            "repeated"
        ),
    )


def collect_measures(
    long_df: DataFrame,
    keys: Sequence[str],
    unit_col: str,
    value_col: str,
    units: Sequence[str],
) -> DataFrame:
    """Collect ``value_col`` into one array per key, in the order of ``units``, with null for missing units.

    Values are aggregated into a single map per key, so missing units add nothing to the query plan or shuffle size.
    Units must be unique within each key.
    """
    grouped_df = long_df.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(unit_col, value_col))).alias(
            value_col
        )
    )
    return grouped_df.withColumn(
        value_col, map_to_ordered_array(units, F.col(value_col))
    )


def map_to_ordered_array(units: Sequence[str], map_col: Column) -> Column:
    """Return the map's values as an array in the order of ``units``, with null for missing keys."""
    units_array = F.from_json(F.lit(json.dumps(list(units))), "array<string>")
    return F.transform(units_array, lambda unit: F.try_element_at(map_col, unit))


def pack_measures(wide_df: DataFrame, units: Sequence[str]) -> DataFrame:
    """Replace the trailing columns, one per unit, with the array columns ``units`` and ``figures``."""
    keys = wide_df.columns[: len(wide_df.columns) - len(units)]
    unit_cols = [f"unit_{index}" for index in range(len(units))]
    arrays = {
        "units": F.lit(list(units)).cast("array<string>"),
        "figures": F.array(*unit_cols).cast("array<double>"),
    }
    return wide_df.toDF(*keys, *unit_cols).withColumns(arrays).drop(*unit_cols)


def expand_array_to_columns(
    df: DataFrame, array_col: str, prefix: str, width: int | None = None
) -> DataFrame:
    """Replace ``array_col`` with the columns ``<prefix>_1`` to ``<prefix>_<width>``, padding with nulls.

    ``width`` defaults to the length of the longest array.
    """
    if width is None:
        width = df.agg(F.max(F.size(array_col))).first()[0] or 0
    element_exprs = (
        f"get(`{array_col}`, {index}) AS `{prefix}_{index + 1}`"
        for index in range(width)
    )
    return df.selectExpr("*", *element_exprs).drop(array_col)
