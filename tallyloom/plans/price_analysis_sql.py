"""DuckDB SQL equivalents of the price analysis jobs."""

from tallyloom.plans.price_reports_sql import (
    ORDER_LINES,
    SALES_LINES,
    build_mode_price_sql,
    build_price_statistics_sql,
)

DATED_LINES = f"""
SELECT *, date_trunc('week', sale_date)::DATE AS week, date_trunc('month', sale_date)::DATE AS sale_month
FROM ({SALES_LINES})
"""
_POSITIVE_SALES_SQL = f"SELECT * FROM ({DATED_LINES}) WHERE unit_price > 0 AND qty > 0"
_LINES_PER_SUNDAY_SQL = f"""
SELECT sunday::DATE AS as_of, lines.*
FROM generate_series(DATE '2023-01-01', DATE '2024-12-29', INTERVAL 7 DAY) sundays(sunday)
JOIN ({ORDER_LINES}) lines ON sale_date BETWEEN sunday - INTERVAL 1 MONTH AND sunday
"""

PRICE_LADDER = f"""
SELECT channel, mat_no, unit_price, count(*) AS line_count, sum(coalesce(qty, 0))::DOUBLE AS qty,
       min(sale_date) AS first_date, max(sale_date) AS last_date, max(share) AS cumulative_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY channel, mat_no ORDER BY unit_price) AS share FROM ({SALES_LINES}))
GROUP BY ALL
"""

ROLLING_MONTH_PRICES = build_price_statistics_sql(
    _LINES_PER_SUNDAY_SQL, "as_of, channel, mat_no"
)

MODE_PRICE_HISTORY = f"""
WITH weeks AS (
    SELECT *, row_number() OVER (PARTITION BY channel, mat_no ORDER BY week)
            - row_number() OVER (PARTITION BY channel, mat_no, mode_price ORDER BY week) AS island
    FROM ({build_mode_price_sql(DATED_LINES, "channel, mat_no, week")})
)
SELECT channel, mat_no, min(week) AS from_week, max(week) AS to_week, count(*) AS week_count, mode_price,
       lag(mode_price) OVER (PARTITION BY channel, mat_no ORDER BY min(week)) AS previous_price
FROM weeks GROUP BY channel, mat_no, mode_price, island
"""

CHANNEL_PRICE_MATRIX = f"""
SELECT mat_no,
       max(mode_price) FILTER (feed = 'Online') AS online_price,
       max(mode_price) FILTER (feed = 'Offline') AS offline_price,
       max(mode_price) FILTER (feed = 'Sell-Out') AS sell_out_price,
       max(mode_price) FILTER (feed = 'Mattress') AS mattress_price,
       max(mode_price) FILTER (feed = 'Storefront') AS storefront_price,
       (max(mode_price) - min(mode_price))::DECIMAL(18, 4) AS spread
FROM ({build_mode_price_sql(SALES_LINES, "feed, mat_no")}) GROUP BY ALL
"""

DISCOUNT_DEPTH = f"""
SELECT channel, sale_month, count(*) AS line_count, count(*) FILTER (unit_price < mode_price) AS discounted_lines,
       sum(greatest(mode_price - unit_price, 0)::DOUBLE * qty) AS discount_value,
       discount_value / sum(mode_price::DOUBLE * qty) AS discount_rate
FROM ({_POSITIVE_SALES_SQL}) JOIN ({build_mode_price_sql(_POSITIVE_SALES_SQL, "channel, mat_no, sale_month")}) USING (channel, mat_no, sale_month)
GROUP BY channel, sale_month
"""

PRICE_OUTLIER_LINES = f"""
SELECT DISTINCT line_id, channel, mat_no, unit_price AS price, middle::DOUBLE AS median_price,
       CASE WHEN unit_price > 3 * middle THEN 'high' ELSE 'low' END AS side
FROM (
    SELECT *, median(unit_price::DECIMAL(20, 6)) OVER sku AS middle, count(*) OVER sku AS lines
    FROM ({ORDER_LINES}) WINDOW sku AS (PARTITION BY channel, mat_no)
) WHERE lines >= 5 AND middle > 0 AND (unit_price > 3 * middle OR 3 * unit_price < middle)
"""

PRICE_ELASTICITY = f"""
SELECT mat_no, count(*) AS week_count, regr_slope(y, x) AS elasticity, regr_intercept(y, x) AS intercept
FROM (
    SELECT mat_no, ln(median(unit_price::DECIMAL(20, 6))) AS x, ln(sum(qty)) AS y
    FROM ({_POSITIVE_SALES_SQL}) GROUP BY mat_no, week
) GROUP BY ALL HAVING count(*) >= 8 AND count(DISTINCT x) > 1
"""

PRICE_VOLUME_BRIDGE = f"""
WITH sold AS (
    SELECT feed, channel, mat_no, year(sale_date) AS sale_year, make_date(2024, month(sale_date), 1) AS sale_month,
           sum(unit_price::DOUBLE * qty) AS worth, sum(qty) AS units
    FROM ({SALES_LINES}) WHERE unit_price > 0 AND qty > 0 GROUP BY ALL
)
SELECT feed, channel, sale_month,
       sum(coalesce(was.worth, 0)) AS prior_value, sum(coalesce(now.worth, 0)) AS current_value,
       sum(if(now.worth IS NULL, was.worth, 0)) AS lost_value, sum(if(was.worth IS NULL, now.worth, 0)) AS new_value,
       sum(now.worth) FILTER (was.worth IS NOT NULL) / sum(now.units * was.worth / was.units) AS price_index,
       sum(now.units * was.worth / was.units) / sum(was.worth) FILTER (now.worth IS NOT NULL) AS volume_index
FROM (FROM sold WHERE sale_year = 2023) was
FULL JOIN (FROM sold WHERE sale_year = 2024) now USING (feed, channel, mat_no, sale_month)
GROUP BY ALL
"""
