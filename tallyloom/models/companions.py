"""Co-purchase recommendations for each SKU."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators import itemsets
from tallyloom.operators.joins import Lookup, join_lookup
from tallyloom.operators.keyed import top_n_per_key
from tallyloom.workspace import materialize

# Minimum support: co-occurring in a single order is not evidence of an association.
_MIN_PAIR_ORDERS = 2


def recommend_co_purchases(
    order_data: DataFrame, train_before: date, top_n: int, large_set: int = 500
) -> DataFrame:
    """Return ``top_n`` ranked recommendations for each SKU in the orders that began before ``train_before``.

    Candidates are ranked by exact co-occurrence count, with ties broken by higher popularity, then by lower SKU code.
    Short lists are padded with best sellers. Orders with more than ``large_set`` SKUs are counted by SKU equivalence
    class, which is cheaper and gives the same result.
    """
    orders = itemsets.build_order_itemsets(order_data).filter(
        F.col("ordered_at").cast("date") < train_before
    )
    distinct_itemsets, _ = itemsets.count_distinct_itemsets(orders)
    popularity = Lookup.of(itemsets.count_orders_per_sku(distinct_itemsets))
    best_sellers = [
        row.sku
        for row in popularity.rows.orderBy(F.desc("sku_orders"), "sku").take(top_n + 1)
    ]

    candidates = join_lookup(
        _candidate_pairs(distinct_itemsets, popularity, top_n, large_set),
        popularity.reshaped(lambda df: df.toDF("companion", "companion_orders")),
        ["companion"],
    )
    top_co_purchases = (
        top_n_per_key(
            candidates,
            ["sku"],
            [F.desc("pair_orders"), F.desc("companion_orders"), "companion"],
            top_n,
        )
        .groupBy("sku")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "companion")))[
                "companion"
            ].alias("learned")
        )
    )
    fallback = F.array_remove(F.lit(best_sellers).cast("array<string>"), F.col("sku"))
    recommendations = F.slice(
        F.array_union(F.coalesce("learned", F.array()), fallback), 1, top_n
    )
    return (
        popularity.rows.join(top_co_purchases, "sku", "left")
        .select(
            F.col("sku").alias("mat_no"),
            F.posexplode(recommendations).alias("position", "companion"),
        )
        .select("mat_no", (F.col("position") + 1).alias("companion_rank"), "companion")
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.stack(F.lit(2), "sku_a", "sku_b", "sku_b", "sku_a").alias("sku", "companion"),
        "pair_orders",
    )


def _candidate_pairs(
    distinct_itemsets: DataFrame, popularity: Lookup, top_n: int, large_set: int
) -> DataFrame:
    """Return ``sku`` and ``companion`` pairs with exact ``pair_orders``, including each SKU's best ``top_n`` pairs.

    Pairs that occur in any small order are counted across all orders. Any other pair occurs only in large orders, so
    it can make a SKU's top N only if it does so on large orders alone: small orders only raise competing pairs' counts.
    """
    is_large = F.size("skus") > large_set
    large_set_items = distinct_itemsets.filter(is_large).select(
        "set_id", "orders", F.explode("skus").alias("sku")
    )
    if large_set_items.isEmpty():
        return _symmetrize_pairs(
            itemsets.count_frequent_pairs(
                distinct_itemsets, _MIN_PAIR_ORDERS, large_set
            )
        )
    sku_classes = _classes(large_set_items, popularity)
    class_cooccurrences = _count_class_cooccurrences(
        large_set_items, sku_classes, large_set
    )
    class_of_a = sku_classes.reshaped(lambda df: df.selectExpr("sku AS sku_a", "head"))
    class_of_b = sku_classes.reshaped(
        lambda df: df.selectExpr("sku AS sku_b", "head AS companion_head")
    )
    small_order_pairs = (
        materialize(
            itemsets.count_frequent_pairs(
                distinct_itemsets.filter(~is_large), 1, large_set
            )
        )
        .transform(join_lookup, class_of_a, ["sku_a"], "left")
        .transform(join_lookup, class_of_b, ["sku_b"], "left")
        .transform(join_lookup, class_cooccurrences, ["head", "companion_head"], "left")
        .withColumn(
            "pair_orders", F.col("pair_orders") + F.coalesce("large_orders", F.lit(0))
        )
    )
    return (
        _symmetrize_pairs(small_order_pairs)
        .unionByName(_top_large_order_pairs(sku_classes, class_cooccurrences, top_n))
        .filter(F.col("pair_orders") >= _MIN_PAIR_ORDERS)
        .groupBy("sku", "companion")
        .agg(F.max("pair_orders").alias("pair_orders"))
    )


def _classes(large_set_items: DataFrame, popularity: Lookup) -> Lookup:
    """Group SKUs that occur in exactly the same itemsets into equivalence classes.

    ``place`` is a SKU's popularity rank within its class, and ``head`` is the top-ranked SKU, which represents it.
    A SKU's itemsets are identified by a 128-bit hash that is partially aggregated before the shuffle, because one SKU
    may occur in nearly all of them.
    """
    hash_halves = (F.bit_xor(F.xxhash64(F.lit(salt), "set_id")) for salt in range(2))
    fingerprints = large_set_items.groupBy("sku").agg(
        F.array(*hash_halves).alias("sets_hash"), F.sum("orders").alias("large_orders")
    )
    class_window = Window.partitionBy("sets_hash").orderBy(F.desc("sku_orders"), "sku")
    class_columns = {
        "head": F.first("sku").over(class_window),
        "place": F.row_number().over(class_window),
    }
    return Lookup.of(
        join_lookup(fingerprints, popularity, ["sku"])
        .withColumns(class_columns)
        .drop("sets_hash")
    )


def _count_class_cooccurrences(
    large_set_items: DataFrame, sku_classes: Lookup, large_set: int
) -> Lookup:
    """Count the ``large_orders`` containing each pair of classes (``head``, ``companion_head``), including self-pairs."""
    representatives = sku_classes.reshaped(
        lambda df: df.filter(F.col("place") == 1).select("sku", "large_orders")
    )
    class_itemsets = (
        join_lookup(large_set_items, representatives, ["sku"], "left_semi")
        .groupBy("set_id", "orders")
        .agg(F.sort_array(F.collect_list("sku")).alias("skus"))
    )
    cross_class_pairs = _symmetrize_pairs(
        itemsets.count_frequent_pairs(materialize(class_itemsets), 1, large_set)
    )
    self_pairs = representatives.rows.selectExpr(
        "sku", "sku AS companion", "large_orders AS pair_orders"
    )
    return Lookup.of(
        cross_class_pairs.unionByName(self_pairs).toDF(
            "head", "companion_head", "large_orders"
        )
    )


def _top_large_order_pairs(
    sku_classes: Lookup, class_cooccurrences: Lookup, top_n: int
) -> DataFrame:
    """Return each SKU's top pairs by large orders alone. Each class keeps one extra because self-pairs are dropped."""
    top_class_members = sku_classes.reshaped(
        lambda df: df.filter(F.col("place") <= top_n + 1).selectExpr(
            "head AS companion_head", "sku AS companion", "sku_orders"
        )
    )
    sort_order = [F.desc("large_orders"), F.desc("sku_orders"), "companion"]
    top_per_class = top_n_per_key(
        join_lookup(class_cooccurrences.rows, top_class_members, ["companion_head"]),
        ["head"],
        sort_order,
        top_n + 1,
    )
    return (
        join_lookup(sku_classes.rows.select("sku", "head"), top_per_class, ["head"])
        .filter(F.col("sku") != F.col("companion"))
        .selectExpr("sku", "companion", "large_orders AS pair_orders")
    )
