"""DuckDB SQL equivalents of the price reports, plus SQL fragments shared with other queries."""

ORDER_LINES = """
SELECT * FROM (
    SELECT line_id, CASE online WHEN 1 THEN 'Online' ELSE 'Offline' END AS feed,
           CASE online WHEN 1 THEN web_name WHEN 0 THEN 'Offline' END AS channel,
           mat_no, price AS unit_price, order_cdate::DATE AS sale_date, quantity AS qty
    FROM order_data WHERE amount > 0
) WHERE channel IS NOT NULL AND mat_no IS NOT NULL AND unit_price IS NOT NULL AND sale_date IS NOT NULL
"""

SALES_LINES = f"""
SELECT * EXCLUDE (line_id) FROM ({ORDER_LINES})
UNION ALL
SELECT feed, * FROM (
    SELECT 'Sell-Out' AS feed, mat_no, unit_price, sale_date, qty FROM md_sell_out
    UNION ALL SELECT 'Mattress', mat_no, unit_price, order_cdate::DATE, qty FROM mtts_order
    UNION ALL SELECT 'Storefront', bill_mat_no, bill_unit_price, bill_date, bill_qty FROM stf_order
) WHERE unit_price > 0 AND mat_no IS NOT NULL AND sale_date IS NOT NULL
"""


def build_mode_price_sql(lines_sql: str, group_keys: str) -> str:
    """Build a query for the ``mode_price`` of ``lines_sql``, grouped by ``group_keys``."""
    return f"""
    SELECT {group_keys}, first(unit_price ORDER BY units DESC, unit_price) AS mode_price
    FROM (SELECT {group_keys}, unit_price, sum(coalesce(qty, 0)) AS units FROM ({lines_sql}) GROUP BY ALL) GROUP BY ALL
    """


def build_price_statistics_sql(lines_sql: str, group_keys: str) -> str:
    """Build a query for the line count and the min, max, mean, median and mode price, grouped by ``group_keys``."""
    return f"""
    SELECT {group_keys}, count(*) AS line_count, min(unit_price)::DOUBLE AS min_price, max(unit_price)::DOUBLE AS max_price,
           sum(unit_price)::DOUBLE / count(*) AS avg_price,
           (quantile_disc(unit_price, 0.5) - quantile_disc(-unit_price, 0.5))::DOUBLE / 2 AS median_price,
           any_value(mode_price)::DOUBLE AS mode_price
    FROM ({lines_sql}) JOIN ({build_mode_price_sql(lines_sql, group_keys)}) USING ({group_keys}) GROUP BY ALL
    """


def _build_report_sql(
    lines_sql: str,
    condition: str,
    divisions_sql: str = "SELECT division_name FROM divisions",
) -> str:
    rounded_prices_sql = ", ".join(
        f"round_even({stat}_price * 100, 0) / 100 AS {stat}_price"
        for stat in ("min", "max", "avg", "median", "mode")
    )
    return f"""
    SELECT channel, division_name AS division, mat_no, shortname AS mat_desc, {rounded_prices_sql}
    FROM ({build_price_statistics_sql(f"SELECT * FROM ({lines_sql}) WHERE {condition}", "feed, channel, mat_no")})
    JOIN product_master ON sku_id = mat_no WHERE division_name IN ({divisions_sql})
    """


PRICE_STRUCTURE_REPORT = _build_report_sql(
    SALES_LINES, "sale_date BETWEEN '2023-02-01' AND '2024-11-30'"
)

ONLINE_PRICE_REPORT_LAST_MONTH = _build_report_sql(
    ORDER_LINES, "feed = 'Online' AND sale_date BETWEEN '2024-02-29' AND '2024-03-31'"
)

MODERN_TRADE_PRICE_REPORT = _build_report_sql(
    SALES_LINES,
    "feed NOT IN ('Online', 'Offline') AND year(sale_date) = 2024",
    "'Bedding', 'Pillows', 'Mattresses'",
)

OFFLINE_PRICE_REPORT_FROM_DATABASE = _build_report_sql(
    ORDER_LINES, "feed = 'Offline' AND year(sale_date) IN (2023, 2024)"
)

PRICE_REPORT_FROM_DATABASES = _build_report_sql(
    SALES_LINES, "year(sale_date) IN (2023, 2024)"
)
