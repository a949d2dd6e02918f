"""Market basket analysis jobs for exact baskets (products and quantities) and SKU itemsets within orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.models.companions import recommend_co_purchases
from tallyloom.operators import baskets, itemsets, sheets
from tallyloom.plans.workbooks import read_order_sheets
from tallyloom.sinks.files import write_json_records
from tallyloom.sources.tables import read_table
from tallyloom.sources.workbooks import read_workbooks
from tallyloom.workspace import resolve_output_dir


def _load_order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    order_data, products = (
        read_table(spark, data_dir, name) for name in ("order_data", "product_master")
    )
    return baskets.build_baskets(baskets.order_items(order_data, products))


def _load_order_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return itemsets.build_order_itemsets(read_table(spark, data_dir, "order_data"))


def _rank_and_export(baskets_df: DataFrame, top: int, folder: str) -> DataFrame:
    ranking = baskets.get_top_baskets(baskets_df, top)
    write_json_records(
        baskets.flatten_basket_ranking(ranking), folder, "basket_combinations"
    )
    return ranking


def basket_combinations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, top: int = 1000
) -> DataFrame:
    """Rank exact baskets (same products and quantities) by order count.

    Writes one JSON record per basket to ``basket_combinations`` in rank order: ``count_order``, ``product_1``, etc.
    """
    return _rank_and_export(
        _load_order_baskets(spark, data_dir), top, resolve_output_dir(spark, output_dir)
    )


def basket_combinations_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top: int = 1000,
    workbook_dir: str | None = None,
    master_dir: str | None = None,
) -> DataFrame:
    """Rank and export the most frequent baskets directly from order workbooks. An order may span multiple files.

    If ``master_dir`` is set, the product master is read from the workbooks there and must pass validation.
    """
    folder = resolve_output_dir(spark, output_dir)
    if master_dir:
        products = sheets.parse_product_master(
            read_workbooks(spark, data_dir, folder=master_dir)
        ).or_fail()
    else:
        products = read_table(spark, data_dir, "product_master")
    items = baskets.order_items(
        read_order_sheets(spark, data_dir, folder, workbook_dir),
        products,
        code="material",
    )
    return _rank_and_export(baskets.build_baskets(items), top, folder)


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket signature of each order, with superseded SKUs mapped to their successors."""
    return _load_order_baskets(spark, data_dir).select(
        "order_no", "signature", F.size("products").alias("item_count")
    )


def top_baskets_by_month(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Rank the most frequent baskets within each month."""
    return baskets.get_monthly_top_baskets(
        _load_order_baskets(spark, data_dir),
        read_table(spark, data_dir, "order_data"),
        top,
    )


def basket_price_structure(
    spark: SparkSession, data_dir: str, min_orders: int = 2
) -> DataFrame:
    """Summarize order totals for each recurring basket, as a basis for bundle pricing."""
    return baskets.summarize_basket_totals(
        _load_order_baskets(spark, data_dir),
        read_table(spark, data_dir, "order_data"),
        min_orders,
    )


def approx_top_baskets(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter baskets that exceed the given ``share`` of all orders, without counting every basket."""
    return baskets.find_heavy_hitter_baskets(
        _load_order_baskets(spark, data_dir), share
    )


def basket_containment(
    spark: SparkSession, data_dir: str, top: int = 1000
) -> DataFrame:
    """Count the orders that contain each of the most common itemsets and find its most frequent add-on SKU."""
    return itemsets.compute_containment(_load_order_itemsets(spark, data_dir), top)


def product_pair_affinity(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of SKUs ordered together."""
    return itemsets.compute_pair_affinity(
        _load_order_itemsets(spark, data_dir), min_orders
    )


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_orders: int = 3, min_support: float = 0.001
) -> DataFrame:
    """Find frequent SKU itemsets of any size, including subsets of larger baskets."""
    return itemsets.find_frequent_itemsets(
        _load_order_itemsets(spark, data_dir), min_orders, min_support
    )


def association_rules(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = 3,
    min_support: float = 0.001,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Derive association rules for cross-selling, each linking antecedent SKUs to a single consequent SKU."""
    return itemsets.derive_association_rules(
        frequent_itemsets(spark, data_dir, min_orders, min_support), min_confidence
    )


def basket_recommendations(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2024, 10, 1),
    count: int = 5,
) -> DataFrame:
    """Recommend co-purchases for each SKU, trained on orders placed before ``train_before``."""
    return recommend_co_purchases(
        read_table(spark, data_dir, "order_data"), train_before, count
    )
