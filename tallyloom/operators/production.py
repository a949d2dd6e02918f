"""Net production metrics, computed by matching cancellations to the production entries they reverse."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import seconds_between
from tallyloom.functions.numbers import as_double, ratio, sum_or_zero
from tallyloom.operators.graph import label_components
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.matching import Ledger
from tallyloom.operators.running import min_non_null, with_running_measures
from tallyloom.operators.statistics import exact_median
from tallyloom.screening import first_failure_reason
from tallyloom.workspace import materialize


def production_ledger(entries_df: DataFrame) -> Ledger:
    """Return a ledger that matches cancellations to entries within the same production order."""
    return Ledger(entries_df, keys=["prodorder"])


def cancellation_mapping(entries_df: DataFrame) -> DataFrame:
    """Map each cancellation (``minus_produce_id``) to the oldest open entry it can reverse (``plus_produce_id``)."""
    pairs_df = production_ledger(entries_df).earliest_first()
    return pairs_df.select(
        F.col("plus_id").alias("plus_produce_id"),
        F.col("minus_id").alias("minus_produce_id"),
    )


def profile_codes(entries_df: DataFrame) -> DataFrame:
    """Count the distinct production orders per material and the distinct materials per production order.

    Returns ``code_type`` ('material' or 'prodorder'), ``code`` and ``distinct_count``.
    """
    unpivot = F.expr(
        "stack(2, 'material', material, prodorder, 'prodorder', prodorder, material)"
    )
    pairs_df = (
        entries_df.select("material", "prodorder")
        .distinct()
        .select(unpivot.alias("code_type", "code", "other"))
    )
    return (
        pairs_df.dropna(subset="code")
        .groupBy("code_type", "code")
        .agg(F.count("other").alias("distinct_count"))
    )


def classify_unmatched_cancellations(entries_df: DataFrame) -> DataFrame:
    """Label each unmatched cancellation with the first ``cause`` that applies.

    - 'no_order': the production order is null.
    - 'doubled': all earlier entries of the same size were already cancelled.
    - 'misspelt_order': an earlier entry of the same size has an order differing only in case or surrounding spaces.
    - 'partial': the order has an earlier, larger entry.
    - 'entry_follows': an entry of the same size appears only later.
    - 'no_entry': none of the above.
    """
    size = F.abs("quantity").alias("size")
    first_id = F.min("id")
    normalized_order = F.upper(F.trim("prodorder")).alias("spelling")
    keyed_df = entries_df.filter(F.isnotnull("prodorder")).select(
        "id", "prodorder", "quantity", size, normalized_order
    )
    positive_df = keyed_df.filter(F.col("quantity") > 0)
    unmatched_df = (
        cancellation_mapping(entries_df)
        .filter(F.isnull("plus_produce_id"))
        .select("minus_produce_id")
        .toDF("id")
    )
    causes = {
        "doubled": F.col("first_same") < F.col("id"),
        "misspelt_order": F.col("first_alike") < F.col("id"),
        "partial": F.col("deepest_possible") < F.col("quantity"),
        "entry_follows": F.isnotnull("first_same"),
        "no_entry": F.lit(True),
    }
    classified_df = (
        with_running_measures(
            keyed_df,
            ["prodorder"],
            ["id"],
            before={"deepest_possible": min_non_null(-F.col("quantity"))},
        )
        .join(unmatched_df, "id")
        .join(
            positive_df.groupBy("prodorder", "size").agg(first_id.alias("first_same")),
            ["prodorder", "size"],
            "left",
        )
        .join(
            positive_df.groupBy("spelling", "size").agg(first_id.alias("first_alike")),
            ["spelling", "size"],
            "left",
        )
        .select(
            F.col("id").alias("minus_produce_id"),
            "prodorder",
            "quantity",
            first_failure_reason(causes).alias("cause"),
        )
    )
    null_order_df = entries_df.filter("prodorder IS NULL AND quantity < 0")
    return classified_df.union(
        null_order_df.select("id", "prodorder", "quantity", F.lit("no_order"))
    )


def _get_dated_positive_entries(entries_df: DataFrame) -> DataFrame:
    return (
        production_ledger(entries_df)
        .positives()
        .filter("material IS NOT NULL AND posted_at IS NOT NULL")
    )


def compute_net_daily_output(entries_df: DataFrame) -> DataFrame:
    """Return the gross, cancelled and net quantity per material and day.

    A cancellation is attributed to the date of the entry it reverses.
    """
    return (
        _get_dated_positive_entries(entries_df)
        .groupBy("material", F.col("posted_at").cast("date").alias("production_date"))
        .agg(
            F.sum("quantity").alias("gross_qty"),
            sum_or_zero(F.when(F.col("taken"), F.col("quantity"))).alias(
                "cancelled_qty"
            ),
        )
        .withColumn("net_qty", F.col("gross_qty") - F.col("cancelled_qty"))
    )


def compute_reversal_lags(entries_df: DataFrame) -> DataFrame:
    """Return the share of cancelled entries and the median and maximum cancellation lag in seconds per material."""
    pairs_df = production_ledger(entries_df).earliest_first(
        carry=["material", "posted_at"]
    )
    lag = seconds_between(F.col("plus_posted_at"), F.col("minus_posted_at")).alias(
        "lag"
    )
    lags_df = materialize(
        pairs_df.select(F.col("plus_material").alias("material"), lag).dropna(
            subset="material"
        )
    )
    reversal_stats_df = lags_df.groupBy("material").agg(
        F.count("*").alias("reversed_entries"),
        F.max("lag").cast("double").alias("max_lag_seconds"),
    )
    return (
        entries_df.filter("quantity > 0 AND material IS NOT NULL")
        .groupBy("material")
        .agg(F.count("*").alias("entries"))
        .join(reversal_stats_df, "material", "left")
        .join(
            exact_median(lags_df, ["material"], "lag", "median_lag_seconds"),
            "material",
            "left",
        )
        .fillna({"reversed_entries": 0})
        .withColumn("reversed_share", ratio("reversed_entries", "entries"))
        .select(
            "material",
            "entries",
            "reversed_entries",
            "reversed_share",
            "median_lag_seconds",
            "max_lag_seconds",
        )
    )


def compare_output_to_sales(entries_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Return net production, units sold and their cumulative difference (``running_balance``) per SKU and month."""
    produced_df = (
        _get_dated_positive_entries(entries_df)
        .filter(~F.col("taken"))
        .select(
            F.col("material").alias("mat_no"),
            F.col("posted_at").cast("date").alias("day"),
            "quantity",
        )
    )
    sold_df = sales_df.select("mat_no", F.col("sale_date").alias("day"), "qty")
    monthly_df = (
        produced_df.unionByName(sold_df, allowMissingColumns=True)
        .groupBy("mat_no", F.trunc("day", "month").alias("month_start"))
        .agg(
            sum_or_zero("quantity").alias("produced_qty"),
            sum_or_zero("qty").alias("sold_qty"),
        )
    )
    balance = F.sum(F.col("produced_qty") - F.col("sold_qty")).over(
        Window.partitionBy("mat_no").orderBy("month_start")
    )
    return monthly_df.select(
        "mat_no",
        "month_start",
        "produced_qty",
        as_double("sold_qty"),
        balance.cast("double").alias("running_balance"),
    )


def find_material_groups(entries_df: DataFrame) -> DataFrame:
    """Group materials connected by shared production orders, returning each with its group's size and order count.

    Linking each material to its order's minimum material gives the same connected components as linking all pairs.
    """
    order_materials_df = materialize(
        entries_df.select("prodorder", "material").dropna().distinct()
    )
    min_materials_df = order_materials_df.groupBy("prodorder").agg(
        F.min("material").alias("lead")
    )
    joined_df = join_lookup(order_materials_df, min_materials_df, ["prodorder"])
    edges_df = materialize(
        joined_df.groupBy("material", "lead").agg(F.count("*").alias("orders"))
    )
    lead_order_count = sum_or_zero(
        F.when(F.col("material") == F.col("lead"), F.col("orders"))
    )
    materials_df = edges_df.groupBy("material").agg(
        lead_order_count.alias("orders_led")
    )
    members_df = label_components(
        materials_df, "material", edges_df.drop("orders"), "group_material"
    )
    groups_df = members_df.groupBy("group_material").agg(
        F.count("*").alias("group_size"), F.sum("orders_led").alias("group_orders")
    )
    return join_lookup(members_df, groups_df, ["group_material"]).select(
        "material", *groups_df.columns
    )
