"""Price elasticity and weekly demand forecasts, both fitted using only aggregations."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import sum_or_zero
from tallyloom.operators.prices import (
    build_price_histogram,
    filter_positive_sales,
    with_week,
)
from tallyloom.operators.statistics import (
    with_cumulative_counts,
    median_from_cumulative_counts,
)
from tallyloom.workspace import materialize

HALF_LIVES_IN_WEEKS = (13, 26, 52, 6, 3)


def estimate_elasticities(lines: DataFrame, min_weeks: int) -> DataFrame:
    """Fit a least-squares regression of log weekly quantity on log weekly median price for each SKU."""
    keys = ["mat_no", "week"]
    weekly = (
        with_cumulative_counts(
            build_price_histogram(with_week(filter_positive_sales(lines)), keys), keys
        )
        .groupBy(*keys)
        .agg(
            F.log(median_from_cumulative_counts()).alias("x"),
            F.log(F.sum("weight")).alias("y"),
        )
    )
    fitted = weekly.groupBy("mat_no").agg(
        F.count("*").alias("week_count"),
        F.regr_slope("y", "x").alias("elasticity"),
        F.regr_intercept("y", "x").alias("intercept"),
        (F.min("x") < F.max("x")).alias("price_moved"),
    )
    return fitted.filter(
        (F.col("week_count") >= min_weeks) & F.col("price_moved")
    ).drop("price_moved")


def _smoothed_level(origin: int, half_life: int) -> Column:
    """Aggregate a SKU's weeks before ``origin`` into their exponentially weighted mean of log(1 + demand).

    Weeks without demand have no row. Normalizing by the closed-form sum of the weights counts them as 0
    from the SKU's first week onward.
    """
    decay = 0.5 ** (1 / half_life)
    age = F.when(F.col("week_no") < origin, origin - 1 - F.col("week_no"))
    weighted_sum = F.sum(F.pow(decay, age) * F.log1p("demand"))
    return weighted_sum * (1 - decay) / (1 - F.pow(decay, F.max(age) + 1))


def forecast_weekly_demand(
    lines: DataFrame, first_week: date, horizon_weeks: int, min_weeks: int
) -> DataFrame:
    """Return ``forecast_qty`` and ``actual_qty`` per SKU for ``horizon_weeks`` weeks from the Monday ``first_week``.

    The model is exponential smoothing in log space. Its half-life, shared by all SKUs, is selected by backtesting
    on the immediately preceding weeks. No data from ``first_week`` onward leaks into a forecast.
    """
    if first_week.weekday() != 0:
        raise ValueError(f"Weeks start on a Monday, which {first_week} is not.")
    week_no = F.floor(F.datediff("sale_date", F.lit(first_week)) / 7).alias("week_no")
    weekly_demand = (
        lines.filter(F.col("qty") > 0)
        .groupBy("mat_no", week_no)
        .agg(F.sum("qty").cast("double").alias("demand"))
    )

    def actual_demands(origin: int) -> Column:
        return F.array(
            *(
                sum_or_zero(F.when(F.col("week_no") == origin + n, F.col("demand")))
                for n in range(horizon_weeks)
            )
        )

    def smoothed_levels(origin: int) -> Column:
        return F.array(
            *(_smoothed_level(origin, half_life) for half_life in HALF_LIVES_IN_WEEKS)
        )

    sku_stats = weekly_demand.groupBy("mat_no").agg(
        F.count_if(F.col("week_no") < 0).alias("weeks_sold"),
        smoothed_levels(-horizon_weeks).alias("trial_levels"),
        actual_demands(-horizon_weeks).alias("trial_demands"),
        smoothed_levels(0).alias("levels"),
        actual_demands(0).alias("demands"),
    )
    sku_stats = materialize(sku_stats.filter(F.col("weeks_sold") >= min_weeks))
    best_fit = (
        sku_stats.select(
            "trial_demands", F.posexplode("trial_levels").alias("choice", "level")
        )
        .withColumn("demand", F.explode("trial_demands"))
        .groupBy("choice")
        .agg(F.avg(F.pow(F.col("level") - F.log1p("demand"), 2)).alias("error"))
        .orderBy(F.round("error", 9), "choice")
        .first()
    )
    week_starts = F.lit([first_week + timedelta(weeks=n) for n in range(horizon_weeks)])
    return sku_stats.select(
        "mat_no", "levels", F.posexplode("demands").alias("week_no", "actual_qty")
    ).select(
        "mat_no",
        F.get(week_starts, "week_no").alias("week_start"),
        F.expm1(F.col("levels")[best_fit.choice if best_fit else 0]).alias(
            "forecast_qty"
        ),
        "actual_qty",
    )
