"""Basket analysis, with each order's products and quantities encoded as a single signature.

Lines are summed per order and product before being collected, so basket size is bounded by the catalogue
rather than by the number of lines in the order. More input increases the number of tasks, not their size.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import ratio, sum_or_zero
from tallyloom.functions.text import ITEM_LABEL_END_PATTERN, format_item_label
from tallyloom.operators.catalogue import build_canonical_sku_map
from tallyloom.operators.joins import Lookup, has_hot_key, join_lookup
from tallyloom.operators.keyed import top_n_per_key
from tallyloom.operators.reshape import expand_array_to_columns
from tallyloom.operators.statistics import build_histogram, summarize_histogram
from tallyloom.workspace import (
    materialize,
    materialize_and_measure,
    get_partition_count_for_rows,
)

ITEM_KEY = ["order_no", "sku", "description"]
# The error of a frequent-items sketch with m counters is at most this factor * row count / m.
_SKETCH_ERROR_FACTOR = 3.5


def basket_ranking_order() -> list[Column]:
    """Return the sort order for basket rankings. The signature breaks ties so that top-N results are deterministic."""
    return [F.desc("count_order"), F.asc("signature")]


def order_items(
    lines: DataFrame, products: DataFrame, code: str = "mat_no"
) -> DataFrame:
    """Sum ``quantity`` per order, canonical SKU and description, dropping SKUs with no product master description.

    If the master can be broadcast, lines are repartitioned by order before the join, so descriptions are not shuffled
    when baskets are built. ``lines`` is counted eagerly, so materialize it first if it is expensive to compute.
    """
    catalogue = Lookup.of(build_canonical_sku_map(products))
    num_partitions = _num_partitions(lines)
    order_lines = lines.filter(F.col("order_no").isNotNull()).select(
        "order_no", F.col(code).alias("code"), "quantity"
    )
    if catalogue.small:
        matched_lines = join_lookup(order_lines, catalogue, ["code"], "left_semi")
        enriched_lines = join_lookup(
            _repartition_by_order(matched_lines, num_partitions), catalogue, ["code"]
        )
    else:
        joined = join_lookup(
            order_lines, catalogue, ["code"], tasks=num_partitions
        ).drop("code")
        # Pre-aggregation costs an extra shuffle that includes the descriptions, so it only pays off for a skewed order.
        is_skewed = has_hot_key(order_lines, ["order_no"], num_partitions)
        enriched_lines = (
            _repartition_by_order(joined, num_partitions)
            if is_skewed
            else joined.repartition(num_partitions, "order_no")
        )
    return enriched_lines.groupBy(*ITEM_KEY).agg(
        sum_or_zero(F.col("quantity") * F.col("copies")).alias("quantity")
    )


def _num_partitions(lines: DataFrame) -> int:
    return get_partition_count_for_rows(lines.sparkSession, lines.count())


def _repartition_by_order(lines: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by order, first pre-aggregating lines salted by input partition to mitigate skew from huge orders."""
    salted_keys = [*lines.drop("quantity").columns, "part"]
    salted = lines.withColumn("part", F.spark_partition_id()).repartition(
        num_partitions, *salted_keys
    )
    return (
        salted.groupBy(*salted_keys)
        .agg(F.sum("quantity").alias("quantity"))
        .drop("part")
        .repartition(num_partitions, "order_no")
    )


def _aggregate_per_order(lines: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate per order, co-partitioned with the baskets of these lines so that a join need not shuffle them."""
    return (
        lines.groupBy("order_no")
        .agg(agg_expr)
        .repartition(_num_partitions(lines), "order_no")
    )


def build_baskets(items: DataFrame) -> DataFrame:
    """Collect each order's item labels into ``products``, sorted by SKU and description, and join them as ``signature``."""
    label = format_item_label(
        F.col("description"), F.col("sku"), F.col("quantity")
    ).alias("label")
    sorted_items = F.sort_array(F.collect_list(F.struct("sku", "description", label)))
    baskets = items.groupBy("order_no").agg(sorted_items["label"].alias("products"))
    return baskets.withColumn("signature", F.array_join("products", ","))


def basket_counts(baskets: DataFrame) -> DataFrame:
    """Return ``count_order`` and the minimum ``item_count`` per signature.

    Keeping the aggregates numeric lets Spark use hash aggregation.
    """
    return baskets.groupBy("signature").agg(
        F.count("*").alias("count_order"), F.min(F.size("products")).alias("item_count")
    )


def get_top_baskets(baskets: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` signatures by order count, materialized as ``signature``, ``count_order`` and ``products``.

    Labels are recovered by splitting the top signatures. The baskets are rescanned only if a description itself
    matches the end-of-label pattern, which makes the split yield too many labels.
    """
    top_baskets = basket_counts(baskets).orderBy(*basket_ranking_order()).limit(top)
    top_baskets = top_baskets.withColumn(
        "products", F.split("signature", f"(?<={ITEM_LABEL_END_PATTERN}),")
    )
    # Each task keeps only its local top N. With count_if as the metric, Spark would shuffle and sort every signature.
    top_baskets, has_split_mismatch = materialize_and_measure(
        top_baskets, F.some(F.size("products") != F.col("item_count"))
    )
    if has_split_mismatch:
        grouped_baskets = join_lookup(
            baskets, top_baskets.drop("products"), ["signature"]
        ).groupBy("signature", "count_order")
        top_baskets = materialize(
            grouped_baskets.agg(F.min("products").alias("products"))
        )
    return top_baskets.drop("item_count")


def flatten_basket_ranking(ranking: DataFrame) -> DataFrame:
    """Flatten a ranking into ``count_order`` and ``product_1`` to ``product_N``, where N is the largest basket size."""
    return (
        expand_array_to_columns(ranking, "products", "product")
        .orderBy(*basket_ranking_order())
        .drop("signature")
    )


def get_monthly_top_baskets(
    baskets: DataFrame, order_data: DataFrame, top: int
) -> DataFrame:
    """Return each month's ``top`` signatures and their share of its orders, dating each order by its earliest line."""
    order_months = _aggregate_per_order(
        order_data, F.trunc(F.min("order_cdate"), "month").alias("sale_month")
    )
    counts = (
        baskets.join(order_months.filter(F.col("sale_month").isNotNull()), "order_no")
        .groupBy("sale_month", "signature")
        .agg(F.count("*").alias("count_order"))
    )
    totals = counts.groupBy("sale_month").agg(
        F.sum("count_order").alias("month_orders")
    )
    share = ratio("count_order", "month_orders").alias("order_share")
    return (
        top_n_per_key(
            counts, ["sale_month"], basket_ranking_order(), top, "basket_rank"
        )
        .join(totals, "sale_month")
        .select("sale_month", "basket_rank", "signature", "count_order", share)
    )


def summarize_basket_totals(
    baskets: DataFrame, order_data: DataFrame, min_orders: int
) -> DataFrame:
    """Return summary statistics of order totals for each signature with at least ``min_orders`` paid orders."""
    order_totals = _aggregate_per_order(
        order_data, F.sum("amount").alias("paid")
    ).filter(F.col("paid") > 0)
    histogram = build_histogram(
        baskets.join(order_totals, "order_no"), ["signature"], "paid", F.lit(1)
    )
    statistics = summarize_histogram(
        histogram, ["signature"], "total"
    ).withColumnRenamed("line_count", "count_order")
    return statistics.filter(F.col("count_order") >= min_orders)


def find_heavy_hitter_baskets(baskets: DataFrame, min_share: float) -> DataFrame:
    """Return every signature above ``min_share`` of the orders and none below half of that, with ``approx_orders``.

    Each task builds a fixed-size sketch. These are merged incrementally into one per core, which emits only its top
    items, so memory use does not grow with the number of tasks. Merging preserves the error bound: the total error is
    under a quarter of ``min_share``, and the threshold lies midway between the two bounds.
    """
    top_k = math.ceil(8 / min_share)
    num_counters = math.ceil(16 * _SKETCH_ERROR_FACTOR / min_share)
    top_items = F.call_function(
        "approx_top_k", F.col("signature"), F.lit(top_k), F.lit(num_counters)
    ).alias("leaders")
    core_id = (
        F.spark_partition_id() % baskets.sparkSession.sparkContext.defaultParallelism
    ).alias("core")
    per_core = baskets.groupBy(core_id).agg(F.count("*").alias("orders"), top_items)
    per_core, order_count = materialize_and_measure(per_core, sum_or_zero("orders"))
    return (
        per_core.select(F.inline("leaders").alias("signature", "orders"))
        .groupBy("signature")
        .agg(F.sum("orders").alias("approx_orders"))
        .filter(F.col("approx_orders") >= 0.75 * min_share * order_count)
    )
