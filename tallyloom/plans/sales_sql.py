"""DuckDB SQL equivalents of the sales load, aggregation and audit jobs."""

from tallyloom.plans.price_analysis_sql import DATED_LINES
from tallyloom.plans.price_reports_sql import (
    ORDER_LINES,
    SALES_LINES,
    build_price_statistics_sql,
)

SALES_FACT_LOAD = SALES_LINES

MONTHLY_PRICE_REFRESH = build_price_statistics_sql(
    f"SELECT *, date_trunc('month', sale_date)::DATE AS sale_month FROM ({ORDER_LINES})",
    "sale_month, channel, mat_no",
)

DIVISION_SALES_ROLLUP = f"""
SELECT (3 - grouping(division) - grouping(channel) - grouping(sale_month))::INT AS depth, division, channel, sale_month,
       count(*) AS line_count, sum(units)::DOUBLE AS qty, sum(unit_price::DOUBLE * units) AS sales_value,
       sales_value / nullif(sum(units), 0) AS unit_value
FROM (
    SELECT channel, sale_month, unit_price, coalesce(qty, 0) AS units,
           (SELECT min(division_name) FROM product_master WHERE sku_id = mat_no) AS division
    FROM ({DATED_LINES})
) GROUP BY ROLLUP (division, channel, sale_month) HAVING count(*) > 0
"""

DIVISION_RANGE_REVIEW = f"""
SELECT division, mat_no, worth::DOUBLE AS sales_value, (row_number() OVER best_first)::INT AS sales_rank,
       CASE WHEN worth <= 0 THEN NULL
            WHEN 5 * (sum(gain) OVER best_first - gain) < 4 * sum(gain) OVER whole THEN 'A'
            WHEN 20 * (sum(gain) OVER best_first - gain) < 19 * sum(gain) OVER whole THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT division, mat_no, coalesce(sum(unit_price::DECIMAL(24, 4) * qty), 0) AS worth, greatest(worth, 0) AS gain
    FROM (SELECT DISTINCT division_name AS division, sku_id AS mat_no FROM product_master WHERE sku_id IS NOT NULL)
    LEFT JOIN ({SALES_LINES}) USING (mat_no)
    WHERE division IN ('Bedding', 'Pillows', 'Decor, Gifts', 'ของใช้ในบ้าน') GROUP BY division, mat_no
)
WINDOW whole AS (PARTITION BY division), best_first AS (PARTITION BY division ORDER BY worth DESC, mat_no)
"""

DIVISION_FILTER_AUDIT = f"""
WITH members AS (
    SELECT division_name AS division, sku_id AS mat_no FROM product_master WHERE sku_id IS NOT NULL
    UNION SELECT division_name, NULL FROM divisions WHERE division_name IS NOT NULL
), named AS MATERIALIZED (
    SELECT *, EXISTS (FROM divisions WHERE division_name = division) AS listed,
           (SELECT min(division_name) FROM divisions
            WHERE lower(trim(division_name, ' ')) = lower(trim(division, ' '))) AS look_alike
    FROM members
), sold AS (
    SELECT mat_no, count(*) AS sold_lines, sum(unit_price::DECIMAL(24, 4) * qty) AS worth
    FROM ({SALES_LINES}) GROUP BY mat_no
)
SELECT division, listed, if(listed, NULL, look_alike) AS likely_division, count(mat_no) AS skus,
       count(sold_lines) AS sold_skus, coalesce(sum(sold_lines), 0)::BIGINT AS line_count,
       coalesce(sum(worth), 0)::DOUBLE AS sales_value,
       if(likely_division IS NULL, NULL, coalesce(sum(worth) FILTER (NOT reached), 0))::DOUBLE AS missed_value
FROM (SELECT *, EXISTS (FROM product_master WHERE sku_id = mat_no AND division_name = look_alike) AS reached FROM named)
LEFT JOIN sold USING (mat_no) GROUP BY division, listed, look_alike
"""


def _build_quality_audit_sql(
    table: str, sku_col: str, price_col: str, date_col: str, qty_col: str
) -> str:
    return f"""
    SELECT '{table}' AS source_table, date_trunc('month', {date_col})::DATE AS sale_month, count(*) AS row_count,
           count(*) - count({sku_col}) AS null_sku, count(*) - count({price_col}) AS null_price,
           count(*) - count({qty_col}) AS null_qty, count(*) FILTER ({price_col} <= 0) AS nonpositive_price,
           count({sku_col}) FILTER (NOT EXISTS (FROM product_master WHERE sku_id = {sku_col})) AS unknown_sku,
           count(*) - count(DISTINCT whole_row) AS repeated_rows
    FROM {table} whole_row GROUP BY 2
    """


FEED_QUALITY_AUDIT = " UNION ALL ".join(
    [
        _build_quality_audit_sql(
            "order_data", "mat_no", "price", "order_cdate", "quantity"
        ),
        _build_quality_audit_sql(
            "md_sell_out", "mat_no", "unit_price", "sale_date", "qty"
        ),
        _build_quality_audit_sql(
            "mtts_order", "mat_no", "unit_price", "order_cdate", "qty"
        ),
        _build_quality_audit_sql(
            "stf_order", "bill_mat_no", "bill_unit_price", "bill_date", "bill_qty"
        ),
    ]
)

UNREPORTED_SKUS = f"""
SELECT mat_no, if(known, 'division_not_listed', 'not_in_master') AS reason, line_count, sales_value,
       (SELECT min(sku_id) FROM product_master WHERE upper(trim(sku_id, ' ')) = spelling) AS suggested_sku
FROM (
    SELECT mat_no, count(*) AS line_count, sum(unit_price::DOUBLE * coalesce(qty, 0)) AS sales_value,
           EXISTS (FROM product_master WHERE sku_id = mat_no) AS known
    FROM ({SALES_LINES})
    WHERE NOT EXISTS (FROM product_master JOIN divisions USING (division_name) WHERE sku_id = mat_no)
    GROUP BY mat_no
), LATERAL (SELECT if(known, NULL, upper(trim(mat_no, ' '))) AS spelling)
"""

PRODUCT_MASTER_AUDIT = """
WITH issues AS (
    SELECT sku_id, if(count(DISTINCT p) = 1, 'repeated', 'conflicting') AS issue
    FROM product_master p GROUP BY sku_id HAVING count(*) > 1
    UNION SELECT sku_id, 'no_description' FROM product_master WHERE description IS NULL
    UNION SELECT sku_id, 'no_division' FROM product_master WHERE division_name IS NULL
    UNION SELECT sku_id, 'unknown_ref' FROM product_master p
          WHERE material_ref IS NOT NULL AND NOT EXISTS (FROM product_master q WHERE q.sku_id = p.material_ref)
    UNION SELECT p.sku_id, 'chained_ref' FROM product_master p JOIN product_master q ON q.sku_id = p.material_ref
          WHERE q.sku_id <> p.sku_id AND q.material_ref <> q.sku_id
)
SELECT *, (SELECT count(*) FROM order_data WHERE mat_no = sku_id) AS order_lines FROM issues WHERE sku_id IS NOT NULL
"""

SKU_SUCCESSOR_CLOSURE = """
WITH RECURSIVE successors AS (
    SELECT sku_id AS code, min(material_ref) FILTER (material_ref <> sku_id) AS successor
    FROM product_master WHERE sku_id IS NOT NULL GROUP BY ALL
), walks AS (
    SELECT code AS sku_id, code, [code] AS path FROM successors
    UNION ALL
    SELECT sku_id, successor, list_append(path, successor) FROM walks JOIN successors USING (code)
    WHERE NOT list_contains(path, successor)
), ends AS (
    SELECT sku_id, code AS final_sku, (len(path) - 1)::INT AS hops,
           sum((SELECT count(*) FROM order_data WHERE mat_no = sku_id)) OVER (PARTITION BY code)::BIGINT AS lines
    FROM walks LEFT JOIN successors USING (code) WHERE successor IS NULL
)
SELECT code AS sku_id, final_sku, hops, final_sku IS NULL AS in_loop, lines AS family_lines
FROM successors LEFT JOIN ends ON ends.sku_id = code
"""
