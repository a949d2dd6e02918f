"""Market basket analysis that treats each order as an itemset of SKUs.

Bundles repeat, so identical itemsets are deduplicated and weighted by their order count. An itemset's size is
bounded by the catalogue size, regardless of how many lines its order has.
"""

import functools
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.numbers import ratio, sum_or_zero
from tallyloom.operators.joins import Lookup, join_lookup, salt
from tallyloom.operators.keyed import earliest_per_key, sum_per_key, top_n_per_key
from tallyloom.workspace import (
    repartition_for_fan_out,
    materialize,
    materialize_and_measure,
)

_PAIR_COLUMNS = ["sku_a", "sku_b"]
_PAIRS_PER_SALT = 1_000_000


def build_order_itemsets(order_data: DataFrame) -> DataFrame:
    """Return each order's sorted distinct ``skus`` and earliest timestamp, using lines with a positive quantity."""
    valid_lines = order_data.filter(
        "quantity > 0 AND order_no IS NOT NULL AND mat_no IS NOT NULL"
    )
    return valid_lines.groupBy("order_no").agg(
        F.sort_array(F.collect_set("mat_no")).alias("skus"),
        F.min("order_cdate").alias("ordered_at"),
    )


def count_distinct_itemsets(orders: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct ``skus`` itemsets, each with a ``set_id`` and ``orders`` count, and the total order count."""
    itemsets = orders.groupBy("skus").agg(F.count("*").alias("orders"))
    return materialize_and_measure(
        itemsets.withColumn("set_id", F.monotonically_increasing_id()),
        sum_or_zero("orders"),
    )


def count_orders_per_sku(itemsets: DataFrame) -> DataFrame:
    """Count the orders that contain each ``sku``, as ``sku_orders``."""
    items = itemsets.select(F.explode("skus").alias("sku"), "orders")
    return items.groupBy("sku").agg(F.sum("orders").alias("sku_orders"))


def _slice_after_position(array_col: str) -> Column:
    return F.slice(array_col, F.col("position") + 2, F.size(array_col))


def count_frequent_pairs(
    itemsets: DataFrame, min_orders: int, large_set_threshold: int = 500
) -> DataFrame:
    """Return all pairs ``sku_a`` < ``sku_b`` found in at least ``min_orders`` orders, with exact ``pair_orders``.

    Pairs are enumerated directly only for itemsets of up to ``large_set_threshold`` SKUs. Larger ones use the prefix
    filter from set-similarity joins: each SKU is pruned from its ``min_orders - 1`` largest orders, since a pair that
    reaches ``min_orders`` still occurs in an order where neither SKU was pruned. The candidate pairs are then looked
    up in the pruned orders to complete their counts.
    """
    is_large = F.size("skus") > large_set_threshold
    small_set_pairs = (
        itemsets.filter(~is_large)
        .select("skus", "orders", F.posexplode("skus").alias("position", "sku_a"))
        .select(
            "sku_a", F.explode(_slice_after_position("skus")).alias("sku_b"), "orders"
        )
    )
    items = (
        itemsets.filter(is_large)
        .withColumns({"size": F.size("skus"), "sku": F.explode("skus")})
        .drop("skus")
    )
    if items.isEmpty():
        cooccurrences = small_set_pairs
    else:
        largest_sets = top_n_per_key(
            items, ["sku"], [F.desc("size"), "set_id"], min_orders - 1
        )
        cumulative_orders = F.sum("orders").over(
            Window.partitionBy("sku").orderBy("rank")
        )
        pruned_items = materialize(
            largest_sets.withColumn("so_far", cumulative_orders).filter(
                F.col("so_far") < min_orders
            )
        )
        large_set_pairs = _generate_salted_pairs(
            items.join(pruned_items, ["set_id", "sku"], "left_anti")
        )
        candidates = materialize(
            sum_per_key(small_set_pairs.union(large_set_pairs), _PAIR_COLUMNS)
        )
        cooccurrences = candidates.union(
            _recover_pruned_pairs(candidates, pruned_items, items)
        )
    return (
        sum_per_key(cooccurrences, _PAIR_COLUMNS)
        .filter(F.col("orders") >= min_orders)
        .withColumnRenamed("orders", "pair_orders")
    )


def _generate_salted_pairs(items: DataFrame) -> DataFrame:
    """Generate each itemset's pairs with a salted self-join. Larger itemsets get more salts to avoid task skew."""
    num_salts = F.ceil(F.pow("size", 2) / _PAIRS_PER_SALT).cast("int")
    left = items.selectExpr("set_id", "size", "sku AS sku_a")
    left, right = salt(left, items.withColumnRenamed("sku", "sku_b"), num_salts)
    return (
        repartition_for_fan_out(left, "set_id", "salt")
        .join(right.hint("merge"), ["set_id", "salt"])
        .filter(F.col("sku_a") < F.col("sku_b"))
        .select(*_PAIR_COLUMNS, "orders")
    )


def _recover_pruned_pairs(
    pairs: DataFrame, pruned_items: DataFrame, items: DataFrame
) -> DataFrame:
    """Return each pair's occurrences in itemsets that contain both SKUs but had at least one of them pruned."""
    pruned_set_ids = (
        items.select("sku")
        .distinct()
        .join(pruned_items, "sku", "left")
        .groupBy("sku")
        .agg(F.collect_list("set_id"))
    )
    return (
        join_lookup(pairs, pruned_set_ids.toDF("sku_a", "skipped_by_a"), ["sku_a"])
        .transform(join_lookup, pruned_set_ids.toDF("sku_b", "skipped_by_b"), ["sku_b"])
        .select(
            *_PAIR_COLUMNS,
            F.explode(F.array_union("skipped_by_a", "skipped_by_b")).alias("set_id"),
        )
        .transform(
            join_lookup, items.selectExpr("set_id", "sku AS sku_a"), ["set_id", "sku_a"]
        )
        .transform(
            join_lookup,
            items.selectExpr("set_id", "sku AS sku_b", "orders"),
            ["set_id", "sku_b"],
        )
        .select(*_PAIR_COLUMNS, "orders")
    )


def compute_pair_affinity(orders: DataFrame, min_orders: int) -> DataFrame:
    """Return the frequent pairs with each SKU's order count and the pair's ``lift``."""
    itemsets, order_count = count_distinct_itemsets(orders)
    sku_counts = count_orders_per_sku(itemsets)
    lift = (
        F.col("pair_orders")
        * float(order_count)
        / (F.col("orders_a").cast("double") * F.col("orders_b"))
    )
    return (
        count_frequent_pairs(itemsets, min_orders)
        .join(sku_counts.toDF("sku_a", "orders_a"), "sku_a")
        .join(sku_counts.toDF("sku_b", "orders_b"), "sku_b")
        .select(
            "sku_a", "sku_b", "pair_orders", "orders_a", "orders_b", lift.alias("lift")
        )
    )


def find_frequent_itemsets(
    orders: DataFrame, min_orders: int, min_support: float
) -> DataFrame:
    """Find all itemsets that occur in at least ``min_orders`` orders and have a support of at least ``min_support``.

    Itemsets grow by one SKU per iteration. Each order is projected onto a frequent ``prefix`` and the ``later`` SKUs
    that could extend it, and identical projections are merged. Only SKUs that are frequent given that prefix are kept,
    which bounds them at (mean order size / ``min_support``) regardless of any single order's size. MLlib's
    FP-Growth is not used because a very large order overflows the stack in its recursive trees.
    """
    grouped_orders = orders.groupBy(
        F.array().cast("array<string>").alias("prefix"), F.col("skus").alias("later")
    )
    projections, order_count = materialize_and_measure(
        grouped_orders.agg(F.count("*").alias("orders")), sum_or_zero("orders")
    )
    threshold = max(min_orders, math.ceil(Fraction(str(min_support)) * order_count))
    extended_prefix = F.array_append("prefix", F.col("sku"))
    is_extendable = F.size("found") > 1
    levels = []
    while True:
        frequent_extensions = (
            projections.select("prefix", F.explode("later").alias("sku"), "orders")
            .groupBy("prefix", "sku")
            .agg(F.sum("orders").alias("count_order"))
            .filter(F.col("count_order") >= threshold)
            .groupBy("prefix")
            .agg(
                F.sort_array(F.collect_list(F.struct("sku", "count_order"))).alias(
                    "found"
                )
            )
        )
        level, extendable_count = Lookup.measured(
            frequent_extensions, F.count_if(is_extendable)
        )
        levels.append(level.rows)
        if not extendable_count:
            break
        extendable_prefixes = level.reshaped(
            lambda df: df.filter(is_extendable).select("prefix", "found.sku")
        )
        pruned = materialize(
            join_lookup(
                projections.filter(F.size("later") > 1), extendable_prefixes, ["prefix"]
            )
            .groupBy("prefix", F.array_intersect("sku", "later").alias("later"))
            .agg(F.sum("orders").alias("orders"))
        )
        projections = pruned.select(
            "*", F.posexplode("later").alias("position", "sku")
        ).select(
            extended_prefix.alias("prefix"),
            _slice_after_position("later").alias("later"),
            "orders",
        )
    return (
        functools.reduce(DataFrame.union, levels)
        .select("prefix", F.inline("found"))
        .select(
            extended_prefix.alias("skus"),
            F.size(extended_prefix).alias("item_count"),
            "count_order",
            ratio("count_order", F.lit(order_count)).alias("support"),
        )
    )


def derive_association_rules(
    frequent_itemsets: DataFrame, min_confidence: float
) -> DataFrame:
    """Derive single-``consequent`` rules from :func:`find_frequent_itemsets` output, which has all required subsets."""
    frequent_itemsets = materialize(frequent_itemsets)
    antecedents = frequent_itemsets.select("skus", "count_order").toDF(
        "antecedent", "antecedent_orders"
    )
    consequents = frequent_itemsets.filter(F.col("item_count") == 1).select(
        F.col("skus")[0].alias("consequent"), "support"
    )
    confidence = F.col("count_order") / F.col("antecedent_orders")
    return (
        frequent_itemsets.filter(F.col("item_count") > 1)
        .select("skus", "count_order", F.explode("skus").alias("consequent"))
        .withColumn("antecedent", F.array_remove("skus", F.col("consequent")))
        .join(antecedents, "antecedent")
        .filter(confidence >= min_confidence)
        .join(consequents, "consequent")
        .select(
            "antecedent",
            "consequent",
            "count_order",
            confidence.alias("confidence"),
            (confidence / F.col("support")).alias("lift"),
        )
    )


def compute_containment(orders: DataFrame, top: int) -> DataFrame:
    """Count the orders containing each of the ``top`` most ordered multi-SKU itemsets and find its most common add-on.

    Each itemset is only checked against the orders that contain its least frequent SKU.
    """
    itemsets, _ = count_distinct_itemsets(orders.filter(F.size("skus") > 1))
    top_itemsets = (
        itemsets.orderBy(F.desc("orders"), "skus")
        .limit(top)
        .select(
            F.col("set_id").alias("chosen_id"),
            F.col("skus").alias("wanted"),
            F.col("orders").alias("exact_orders"),
        )
    )
    items = top_itemsets.withColumn("sku", F.explode("wanted")).join(
        count_orders_per_sku(itemsets), "sku"
    )
    rarest_sku_lookup = Lookup.of(
        earliest_per_key(items, ["chosen_id"], ["sku_orders", "sku"])
    )
    candidates = (
        join_lookup(
            itemsets.select("set_id", F.explode("skus").alias("sku")),
            rarest_sku_lookup,
            ["sku"],
        )
        .groupBy("set_id")
        .agg(F.collect_list(F.struct("chosen_id", "wanted")).alias("tests"))
    )
    supersets = (
        itemsets.join(candidates.hint("merge"), "set_id")
        .select(*itemsets.columns, F.inline("tests"))
        .filter(F.size(F.array_intersect("skus", "wanted")) == F.size("wanted"))
    )

    # Prepend a null sentinel so that the null group counts each containing order once.
    add_ons = F.array_prepend(
        F.array_except("skus", "wanted"), F.lit(None).cast("string")
    )
    add_on_counts = (
        repartition_for_fan_out(supersets, "chosen_id", "set_id")
        .select("chosen_id", F.explode(add_ons).alias("add_on"), "orders")
        .groupBy("chosen_id", "add_on")
        .agg(F.sum("orders").alias("orders"))
    )
    is_add_on = F.col("add_on").isNotNull()
    containment_stats = add_on_counts.groupBy("chosen_id").agg(
        F.max(F.when(~is_add_on, F.col("orders"))).alias("containing_orders"),
        F.min_by(
            "add_on", F.when(is_add_on, F.struct(-F.col("orders"), "add_on"))
        ).alias("top_add_on"),
        F.max(F.when(is_add_on, F.col("orders")).otherwise(0)).alias("add_on_orders"),
    )
    return rarest_sku_lookup.rows.join(containment_stats, "chosen_id").select(
        F.col("wanted").alias("skus"),
        "exact_orders",
        "containing_orders",
        "top_add_on",
        "add_on_orders",
    )
