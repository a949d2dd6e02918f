"""Analysis of normalized store report rows (see :mod:`tallyloom.operators.crosstab`) over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.numbers import ratio, sum_or_zero
from tallyloom.operators.crosstab import MEASURES, SHEET_KEY, pivot_units
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.keyed import latest_per_key
from tallyloom.operators.prices import filter_positive_sales, with_month
from tallyloom.operators.running import nearest_non_null, with_running_measures
from tallyloom.workspace import materialize

SALES_KEY = ["shop_barcode", "branch_id", "sale_date"]
SALES_COLUMNS = [*SALES_KEY, "qty", "amount", "file_name"]
DELIVERY_ORDER = ["received_at", "file_name"]
# The unit label that some chains use to report cost of goods.
COST_UNIT = "Cost"


def find_restatements(report_rows: DataFrame) -> DataFrame:
    """Return the articles that each version of a branch's weekly report added, removed or changed.

    Each row is tagged as 'new' for its own version and as 'old' for the next, and the two sides are compared.
    Reports with only one version are filtered out before the comparison.
    """
    report_key = ["branch_id", "sale_date"]
    current_version = F.struct(*SHEET_KEY)
    versions = with_running_measures(
        materialize(report_rows.select(*report_key, *SHEET_KEY).distinct()),
        report_key,
        SHEET_KEY,
        before={"previous": nearest_non_null(current_version)},
        after={"next": nearest_non_null(current_version)},
    )
    diff_sides = F.array(
        F.struct(
            F.lit("new").alias("side"),
            F.when(F.isnotnull("previous"), current_version).alias("version"),
        ),
        F.struct(F.lit("old").alias("side"), F.col("next").alias("version")),
    )
    version_sides = versions.select(
        *report_key, *SHEET_KEY, F.inline(diff_sides)
    ).filter(F.isnotnull("version"))
    side_measures = {
        f"{side}_{measure}": F.max(F.when(F.col("side") == side, F.col(measure)))
        for measure in ("qty", "amount")
        for side in ("old", "new")
    }
    change_kind = (
        F.when(F.every(F.col("side") == "new"), "added")
        .when(F.every(F.col("side") == "old"), "removed")
        .when(~side_measures["old_qty"].eqNullSafe(side_measures["new_qty"]), "changed")
        .when(
            ~side_measures["old_amount"].eqNullSafe(side_measures["new_amount"]),
            "changed",
        )
    )
    return (
        join_lookup(report_rows, version_sides, [*report_key, *SHEET_KEY])
        .groupBy(
            "version.file_name",
            "version.sheet_name",
            "branch_id",
            "shop_barcode",
            "sale_date",
        )
        .agg(
            change_kind.alias("change_kind"),
            *(agg_expr.alias(name) for name, agg_expr in side_measures.items()),
        )
        .filter(F.isnotnull("change_kind"))
    )


def find_reporting_gaps(report_rows: DataFrame, interval_days: int) -> DataFrame:
    """Find gaps of over ``interval_days`` between a branch's consecutive reports and count the missing reports."""
    report_dates = report_rows.select(
        "branch_id", F.col("sale_date").alias("last_report")
    ).distinct()
    next_report = F.lead("last_report").over(
        Window.partitionBy("branch_id").orderBy("last_report")
    )
    missing_count = F.floor(
        (F.datediff("next_report", "last_report") - 1) / interval_days
    ).cast("int")
    return (
        report_dates.withColumn("next_report", next_report)
        .withColumn("missing_weeks", missing_count)
        .filter("missing_weeks > 0")
    )


def compare_sell_out_prices(
    report_rows: DataFrame, products: DataFrame, sell_out_lines: DataFrame
) -> DataFrame:
    """Compare the unit price implied by the latest store reports with that of the sell-out feed, per SKU and month."""
    keys = ["mat_no", "sale_month"]
    sku_lookup = (
        products.groupBy(F.col("barcode").alias("shop_barcode"))
        .agg(F.min("sku_id").alias("mat_no"))
        .dropna()
    )
    report_prices = (
        with_month(
            latest_per_key(report_rows, SALES_KEY, SHEET_KEY).filter(
                "qty > 0 AND amount > 0"
            )
        )
        .transform(join_lookup, sku_lookup, ["shop_barcode"])
        .groupBy(*keys)
        .agg(
            F.count_distinct("branch_id").alias("branches"),
            ratio(F.sum("amount"), F.sum("qty")).alias("report_price"),
        )
    )
    sell_out_prices = (
        with_month(filter_positive_sales(sell_out_lines))
        .groupBy(*keys)
        .agg(
            ratio(F.sum(F.col("unit_price") * F.col("qty")), F.sum("qty")).alias(
                "sell_out_price"
            )
        )
    )
    return report_prices.join(sell_out_prices, keys, "left").withColumn(
        "price_ratio", ratio("report_price", "sell_out_price")
    )


def compute_margins(
    report_values: DataFrame, deliveries: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute sales and gross margin per branch, month and division, using the most recently received values.

    A missing cost is not treated as 0, so ``margin`` and ``costed_amount`` cover only rows with both amount and cost.
    Each barcode is mapped to its minimum division name so that the join does not duplicate rows.
    """
    report_rows = join_lookup(
        pivot_units(report_values, [*MEASURES, COST_UNIT]), deliveries, ["file_name"]
    )
    divisions = products.groupBy(F.col("barcode").alias("shop_barcode")).agg(
        F.min("division_name").alias("division")
    )
    return (
        join_lookup(
            with_month(latest_per_key(report_rows, SALES_KEY, DELIVERY_ORDER)),
            divisions,
            ["shop_barcode"],
            "left",
        )
        .groupBy("branch_id", "sale_month", "division")
        .agg(
            *(sum_or_zero(measure).alias(measure) for measure in MEASURES.values()),
            F.sum(F.when(F.isnotnull(COST_UNIT), F.col("amount"))).alias(
                "costed_amount"
            ),
            F.sum(F.col("amount") - F.col(COST_UNIT)).alias("margin"),
        )
    )
