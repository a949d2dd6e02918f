"""DuckDB SQL equivalents of the jobs that read archived report cells."""

_LAYOUTS_CTE = """
markers AS (
    SELECT file_name, sheet_name,
           min(row_idx) FILTER (col_idx = 0 AND contains(cell_value, 'Period')) AS period_row,
           arg_min(cell_value, row_idx) FILTER (col_idx = 0 AND contains(cell_value, 'Period')) AS banner,
           max(row_idx) FILTER (col_idx = 0 AND starts_with(cell_value, 'Article')) AS header_row
    FROM report_cells GROUP BY ALL
), cells AS (
    SELECT *, try_strptime(replace(array_to_string(split(banner, '-')[-3:], '-'), ' ', ''), '%b-%d-%Y')::DATE
               AS sale_date,
           min(col_idx) FILTER (row_idx = header_row AND starts_with(cell_value, 'Sales'))
               OVER (PARTITION BY file_name, sheet_name) AS first_sales_col,
           max(cell_value) FILTER (col_idx = 0 AND cell_type = 'int' AND row_idx > header_row)
               OVER (PARTITION BY file_name, sheet_name, row_idx) AS shop_barcode
    FROM report_cells JOIN markers USING (file_name, sheet_name)
)
"""
_FIGURES_SQL = rf"""
WITH {_LAYOUTS_CTE}, measures AS (
    SELECT head.file_name, head.sheet_name, head.col_idx,
           regexp_extract_all(replace(head.cell_value, '.', ''), '\((.*?)\)', 1)[1] AS unit,
           replace(replace(above.cell_value, 'Branch_Code:', ''), ' ', '') AS branch_id
    FROM (FROM cells WHERE row_idx = header_row AND col_idx >= first_sales_col) head
    ASOF LEFT JOIN (FROM cells WHERE row_idx = header_row - 1) above USING (file_name, sheet_name, col_idx)
), ranked AS (
    SELECT *, col_idx = min(col_idx) OVER (PARTITION BY file_name, sheet_name, branch_id, unit) AS leftmost
    FROM measures
), figures AS (
    SELECT file_name, sheet_name, row_idx, col_idx, shop_barcode, branch_id, unit, sale_date,
           try_cast(cell_value AS DOUBLE) AS figure, NOT contains(branch_id, 'Total') AS of_branch, leftmost
    FROM cells JOIN ranked USING (file_name, sheet_name, col_idx)
    WHERE cell_type IN ('int', 'float') AND shop_barcode IS NOT NULL AND sale_date IS NOT NULL
), rejected AS (
    SELECT file_name, sheet_name FROM measures WHERE unit IS NULL OR branch_id IS NULL
    UNION SELECT file_name, sheet_name FROM figures WHERE of_branch AND unit IN ('Qty', 'THB')
          GROUP BY file_name, sheet_name, shop_barcode, branch_id, unit HAVING count(*) > 1
)
FROM figures ANTI JOIN rejected USING (file_name, sheet_name)
"""

CROSSTAB_LAYOUT_CHECK = f"""
WITH {_LAYOUTS_CTE}
SELECT file_name, sheet_name, period_row, sale_date, header_row, first_sales_col,
       count(shop_barcode) FILTER (col_idx = 0) AS body_rows,
       count(DISTINCT shop_barcode) FILTER (copies > 1) AS repeated_articles
FROM (SELECT *, count(DISTINCT row_idx) OVER (PARTITION BY file_name, sheet_name, shop_barcode) AS copies FROM cells)
GROUP BY ALL
"""

CROSSTAB_CELLS_TO_ROWS = f"""
SELECT file_name, sheet_name, shop_barcode, branch_id,
       max(figure) FILTER (unit = 'Qty') AS qty, max(figure) FILTER (unit = 'THB') AS amount, sale_date
FROM ({_FIGURES_SQL}) WHERE of_branch AND unit IN ('Qty', 'THB') GROUP BY ALL
"""

CROSSTAB_FIGURES_LONG = (
    f"SELECT * EXCLUDE (of_branch, leftmost) FROM ({_FIGURES_SQL}) WHERE of_branch"
)

CROSSTAB_TOTALS_CHECK = f"""
SELECT file_name, sheet_name, row_idx, unit, shop_barcode,
       max(figure) FILTER (branch_id = 'Total' AND leftmost) AS stated_total,
       sum(if(of_branch, figure, 0)) AS branch_sum
FROM ({_FIGURES_SQL}) WHERE unit IN ('Qty', 'THB') GROUP BY ALL HAVING round(abs(stated_total - branch_sum), 8) > 0.005
"""

BRANCH_SALES_UPSERT = f"""
SELECT shop_barcode, branch_id, sale_date, qty, amount, file_name FROM ({CROSSTAB_CELLS_TO_ROWS})
QUALIFY row_number() OVER (PARTITION BY shop_barcode, branch_id, sale_date ORDER BY file_name DESC, sheet_name DESC) = 1
"""

BRANCH_UNITS_UPSERT = f"""
WITH all_units AS MATERIALIZED ({CROSSTAB_FIGURES_LONG}), ambiguous AS (
    SELECT file_name, sheet_name FROM all_units
    GROUP BY file_name, sheet_name, shop_barcode, branch_id, unit HAVING count(*) > 1
), accepted AS (
    SELECT *, rank() OVER newest_first AS age FROM all_units ANTI JOIN ambiguous USING (file_name, sheet_name)
    WINDOW newest_first AS (PARTITION BY shop_barcode, branch_id, sale_date ORDER BY file_name DESC, sheet_name DESC)
), latest AS (
    SELECT file_name, shop_barcode, branch_id, sale_date,
           list(unit ORDER BY unit) AS own_units, list(figure ORDER BY unit) AS own_figures
    FROM accepted WHERE age = 1 GROUP BY ALL
)
SELECT file_name, shop_barcode, branch_id, sale_date, units,
       [own_figures[list_position(own_units, wanted)] FOR wanted IN units] AS figures
FROM (SELECT *, (SELECT list(DISTINCT unit ORDER BY unit) FROM accepted) AS units FROM latest)
"""

BRANCH_SALES_RESTATEMENTS = f"""
WITH versioned AS MATERIALIZED (
    SELECT *, dense_rank() OVER (PARTITION BY branch_id, sale_date ORDER BY file_name, sheet_name) AS version
    FROM ({CROSSTAB_CELLS_TO_ROWS})
)
SELECT sheets.file_name, sheets.sheet_name, branch_id, shop_barcode, sale_date,
       CASE WHEN was.file_name IS NULL THEN 'added' WHEN now.file_name IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       was.qty AS old_qty, now.qty AS new_qty, was.amount AS old_amount, now.amount AS new_amount
FROM versioned now
FULL JOIN (SELECT * REPLACE (version + 1 AS version) FROM versioned) was
USING (branch_id, sale_date, version, shop_barcode)
JOIN (SELECT DISTINCT branch_id, sale_date, version, file_name, sheet_name FROM versioned) sheets
USING (branch_id, sale_date, version)
WHERE version > 1 AND (was.qty IS DISTINCT FROM now.qty OR was.amount IS DISTINCT FROM now.amount)
"""

MISSING_BRANCH_REPORTS = f"""
SELECT branch_id, sale_date AS last_report,
       lead(sale_date) OVER (PARTITION BY branch_id ORDER BY sale_date) AS next_report,
       len(range(7, next_report - last_report, 7))::INT AS missing_weeks
FROM (SELECT DISTINCT branch_id, sale_date FROM ({CROSSTAB_CELLS_TO_ROWS})) QUALIFY next_report - last_report > 7
"""

BRANCH_PRICE_VS_SELL_OUT = f"""
WITH reported AS (
    SELECT mat_no, date_trunc('month', sale_date)::DATE AS sale_month, count(DISTINCT branch_id) AS branches,
           sum(amount) / sum(qty) AS report_price
    FROM ({BRANCH_SALES_UPSERT})
    JOIN (SELECT barcode, min(sku_id) AS mat_no FROM product_master GROUP BY ALL) ON barcode = shop_barcode
    WHERE qty > 0 AND amount > 0 AND mat_no IS NOT NULL GROUP BY ALL
), fed AS (
    SELECT mat_no, date_trunc('month', sale_date)::DATE AS sale_month,
           sum(unit_price::DOUBLE * qty) / sum(qty) AS sell_out_price
    FROM md_sell_out WHERE unit_price > 0 AND qty > 0 GROUP BY ALL
)
SELECT *, report_price / sell_out_price AS price_ratio FROM reported LEFT JOIN fed USING (mat_no, sale_month)
"""
