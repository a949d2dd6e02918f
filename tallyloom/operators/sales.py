"""Sales feed aggregates, and audits of rows that the price report drops or double-counts."""

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import as_double, ratio, sum_or_zero
from tallyloom.operators.catalogue import filter_listed_divisions
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.prices import with_month
from tallyloom.sources.feeds import SalesTable, get_line_columns


def _aggregate_volume(lines: DataFrame, *keys: str) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.count("*").alias("line_count"),
        sum_or_zero("qty").alias("qty"),
        sum_or_zero(F.col("unit_price") * F.col("qty")).alias("sales_value"),
    )


def build_division_rollup(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up volume and value from division, channel and month (``depth`` 3) to the grand total (``depth`` 0).

    Each SKU is assigned its minimum division name to avoid join fan-out. Subtotals are computed from the
    finest-grained aggregates rather than from the sales lines.
    """
    dimensions = ["division", "channel", "sale_month"]
    sku_divisions = products.groupBy(F.col("sku_id").alias("mat_no")).agg(
        F.min("division_name").alias("division")
    )
    totals = (
        _aggregate_volume(
            join_lookup(with_month(lines), sku_divisions, ["mat_no"], "left"),
            *dimensions,
        )
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
            *(F.sum(name).alias(name) for name in ("line_count", "qty", "sales_value")),
        )
    )
    unit_value = ratio("sales_value", "qty").alias("unit_value")
    return totals.select(
        "depth",
        *dimensions,
        "line_count",
        as_double("qty"),
        as_double("sales_value"),
        unit_value,
    )


def count_feed_quality_issues(
    tables: Mapping[SalesTable, DataFrame], products: DataFrame
) -> DataFrame:
    """Count the rows that fail each data quality check, per unfiltered sales table and month."""
    distinct_rows = functools.reduce(
        DataFrame.union,
        (
            df.groupBy(df.columns)
            .agg(F.count("*").alias("copies"))
            .withColumns(
                {"source_table": F.lit(source.table), **get_line_columns(source)}
            )
            .select(
                "source_table", "mat_no", "unit_price", "sale_date", "qty", "copies"
            )
            for source, df in tables.items()
        ),
    )
    issue_conditions = {
        "null_sku": F.isnull("mat_no"),
        "null_price": F.isnull("unit_price"),
        "null_qty": F.isnull("qty"),
        "nonpositive_price": F.col("unit_price") <= 0,
        "unknown_sku": F.isnotnull("mat_no") & F.isnull("sku_id"),
    }
    return (
        with_month(distinct_rows)
        .transform(
            join_lookup,
            products.selectExpr("sku_id", "sku_id AS mat_no").distinct(),
            ["mat_no"],
            "left",
        )
        .groupBy("source_table", "sale_month")
        .agg(
            F.sum("copies").alias("row_count"),
            *(
                sum_or_zero(F.when(condition, F.col("copies"))).alias(name)
                for name, condition in issue_conditions.items()
            ),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
        )
    )


def find_unreportable_skus(
    lines: DataFrame, products: DataFrame, divisions: DataFrame
) -> DataFrame:
    """Return sold SKUs with no master row in a listed division, with the reason, volume and a suggested SKU."""

    def normalize_sku(col_name: str) -> Column:
        return F.upper(F.trim(col_name))

    sku_matches = F.col("mat_no") == F.col("sku_id")
    is_unknown = F.isnull("sku_id")
    suggestions = products.groupBy(normalize_sku("sku_id").alias("spelling")).agg(
        F.min("sku_id").alias("suggested_sku")
    )
    return (
        _aggregate_volume(lines, "mat_no")
        .join(filter_listed_divisions(products, divisions), sku_matches, "left_anti")
        .join(products.select("sku_id").distinct(), sku_matches, "left")
        .join(
            suggestions,
            is_unknown & (normalize_sku("mat_no") == F.col("spelling")),
            "left",
        )
        .select(
            "mat_no",
            F.when(is_unknown, "not_in_master")
            .otherwise("division_not_listed")
            .alias("reason"),
            "line_count",
            as_double("sales_value"),
            "suggested_sku",
        )
    )


def estimate_distinct_orders(order_data: DataFrame, precision_bits: int) -> DataFrame:
    """Estimate distinct orders per SKU and month, and per SKU over all time (null month).

    The all-time estimate merges the monthly HyperLogLog sketches, so the lines are scanned once.
    """
    lines = order_data.filter(
        "mat_no IS NOT NULL AND order_no IS NOT NULL AND order_cdate IS NOT NULL"
    )
    monthly_sketches = lines.groupBy(
        "mat_no", F.trunc("order_cdate", "month").alias("sale_month")
    ).agg(
        F.count("*").alias("line_count"),
        # Hash the order number first, because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("order_no"), precision_bits).alias("sketch"),
    )
    return monthly_sketches.groupingSets(
        [["mat_no", "sale_month"], ["mat_no"]], "mat_no", "sale_month"
    ).agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_orders"),
    )
