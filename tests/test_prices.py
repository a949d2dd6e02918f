import csv
import json
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tallyloom.plans import price_analysis
from tallyloom.plans.price_reports_sql import SALES_LINES
from tallyloom.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    make_data_dir,
    run_duckdb_query,
    collect_rows,
    session_setting,
)

JANUARY = {"start": date(2024, 1, 1), "end": date(2024, 1, 31)}
DIMENSIONS = {
    "product_master": [("A", "Home", "Pillow")],
    "divisions": [("Home",), ("Home",), (None,)],
}


def make_order_line(price, quantity=1, at="2024-01-05 09:00:00", **overrides):
    defaults = {
        "line_id": 1,
        "web_name": "web",
        "mat_no": "A",
        "amount": 1,
        "online": 1,
        "loaded_at": "2024-03-01",
    }
    return {
        **defaults,
        "price": price,
        "quantity": quantity,
        "order_cdate": at,
        **overrides,
    }


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_price_exactly_at_threshold_is_not_outlier(spark, tmp_path, adaptive):
    prices = [0.0999, 0.1, 0.3, 0.3, 0.3, 0.9, 0.9001]
    data_dir = make_data_dir(
        tmp_path,
        order_data=[make_order_line(price, line_id=i) for i, price in enumerate(prices)]
        * 2,
    )
    with session_setting(spark, "spark.sql.adaptive.enabled", adaptive):
        outliers_df = price_analysis.price_outlier_lines(spark, data_dir)
    assert_same_rows(outliers_df.select("line_id", "side"), [(0, "low"), (6, "high")])


def test_approx_quantiles_are_within_rank_error_bounds(spark, sample_dir):
    within_bounds = " AND ".join(
        f"count_if(unit_price::DOUBLE < {column}) <= {quantile + 0.01} * count(*) + 1 "
        f"AND count_if(unit_price::DOUBLE <= {column}) >= {quantile - 0.01} * count(*) - 1 "
        f"AND bool_or(unit_price::DOUBLE = {column})"
        for column, quantile in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9))
    )
    sql = f"""
    SELECT DISTINCT {within_bounds} AND count(*) = any_value(line_count)
    FROM ({SALES_LINES}) LEFT JOIN bands USING (channel, mat_no) GROUP BY channel, mat_no
    """
    assert collect_rows(
        run_duckdb_query(
            sample_dir,
            sql,
            bands=price_analysis.approx_price_quantiles(spark, sample_dir),
        )
    ) == [(True,)]
