"""Product master operators: division filters, SKU replacements, and checks for issues that drop or duplicate rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import sum_or_zero
from tallyloom.functions.text import prevent_pushdown
from tallyloom.operators.graph import resolve_successors


def filter_listed_divisions(products: DataFrame, divisions: DataFrame) -> DataFrame:
    """Return the product master rows whose division exists in the division table."""
    return products.join(divisions, "division_name", "left_semi")


def filter_selected_divisions(
    products: DataFrame, division_names: Sequence[str]
) -> DataFrame:
    """Return the product master rows whose division exactly matches a given name, regardless of the data source."""
    return products.filter(
        prevent_pushdown(F.col("division_name")).isin(list(division_names))
    )


def load_report_products(
    read_table: Callable[[str], DataFrame], division_names: Sequence[str]
) -> DataFrame:
    """Load the products in ``division_names``, or in all listed divisions if empty. ``read_table`` takes a table name."""
    products = read_table("product_master")
    return (
        filter_selected_divisions(products, division_names)
        if division_names
        else filter_listed_divisions(products, read_table("divisions"))
    )


def count_lines_per_sku(order_data: DataFrame) -> DataFrame:
    """Count the ``order_lines`` for each ordered ``sku_id``."""
    return order_data.groupBy(F.col("mat_no").alias("sku_id")).agg(
        F.count("*").alias("order_lines")
    )


def build_canonical_sku_map(products: DataFrame) -> DataFrame:
    """Map each ordered ``code`` to its canonical basket ``sku``, ``description`` and number of ``copies``.

    A replaced code is resolved one hop to its ``material_ref``. Duplicate master rows fan out an order line in both
    the code lookup and the description lookup; ``copies`` holds that factor, so the lines need not be duplicated.
    """
    sku = F.coalesce("material_ref", "sku_id").alias("sku")
    code_mappings = products.groupBy(F.col("sku_id").alias("code"), sku).agg(
        F.count("*").alias("hops")
    )
    descriptions = products.groupBy(F.col("sku_id").alias("sku"), "description").agg(
        F.count("*").alias("names")
    )
    return code_mappings.join(
        descriptions.filter(F.col("description").isNotNull()), "sku"
    ).select(
        "code", "sku", "description", (F.col("hops") * F.col("names")).alias("copies")
    )


def build_successor_edges(products: DataFrame) -> DataFrame:
    """Return each SKU as ``node``, with its minimum ``material_ref`` as ``successor``, ignoring self-references."""
    replacement = F.nullif("material_ref", "sku_id")
    products_with_sku = products.filter(F.col("sku_id").isNotNull())
    return products_with_sku.groupBy(F.col("sku_id").alias("node")).agg(
        F.min(replacement).alias("successor")
    )


def resolve_final_skus(products: DataFrame, order_data: DataFrame) -> DataFrame:
    """Resolve each SKU's replacement chain to its ``final_sku`` and total the order lines per final SKU."""
    resolved_skus = resolve_successors(build_successor_edges(products)).toDF(
        "sku_id", "final_sku", "hops"
    )
    family_totals = (
        resolved_skus.join(count_lines_per_sku(order_data), "sku_id", "left")
        .groupBy("final_sku")
        .agg(sum_or_zero("order_lines").alias("family_lines"))
    )
    return resolved_skus.join(family_totals, "final_sku", "left").select(
        "sku_id",
        "final_sku",
        F.col("hops").cast("int"),
        F.isnull("final_sku").alias("in_loop"),
        "family_lines",
    )


def find_master_data_issues(products: DataFrame, order_data: DataFrame) -> DataFrame:
    """Return one row per SKU and data quality ``issue``, with the number of affected ``order_lines``."""
    distinct_products = (
        products.filter(F.col("sku_id").isNotNull())
        .groupBy(products.columns)
        .agg(F.count("*").alias("copies"))
    )
    is_replaced = F.col("material_ref") != F.col("sku_id")
    issue_checks = {
        "repeated": (F.count("*") == 1) & (F.sum("copies") > 1),
        "conflicting": F.count("*") > 1,
        "no_description": F.some(F.isnull("description")),
        "no_division": F.some(F.isnull("division_name")),
        "unknown_ref": F.some(is_replaced & F.isnull("node")),
        "chained_ref": F.some(is_replaced & F.isnotnull("successor")),
    }
    return (
        distinct_products.join(
            build_successor_edges(products),
            F.col("material_ref") == F.col("node"),
            "left",
        )
        .groupBy("sku_id")
        .agg(
            F.array(
                *(F.when(condition, issue) for issue, condition in issue_checks.items())
            ).alias("issues")
        )
        .select("sku_id", F.explode(F.array_compact("issues")).alias("issue"))
        .join(count_lines_per_sku(order_data), "sku_id", "left")
        .fillna({"order_lines": 0})
    )
