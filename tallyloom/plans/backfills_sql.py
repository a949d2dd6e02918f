"""DuckDB SQL equivalents of the streaming jobs' output after a complete backfill."""

from tallyloom.plans import baskets_sql, cancellations_sql, places_sql, sun_sql
from tallyloom.plans.price_reports_sql import (
    ORDER_LINES,
    build_mode_price_sql,
    build_price_statistics_sql,
)

STREAM_PRICE_STRUCTURE = build_price_statistics_sql(ORDER_LINES, "channel, mat_no")

STREAM_DAILY_CHANNEL_SALES = """
SELECT order_cdate::DATE AS sale_date, channel, count(*) FILTER (NOT late) AS line_count,
       coalesce(sum(quantity) FILTER (NOT late), 0)::DOUBLE AS qty,
       coalesce(sum(amount) FILTER (NOT late), 0)::DOUBLE AS amount, count(*) FILTER (late) AS late_lines
FROM (
    SELECT DISTINCT *, CASE online WHEN 1 THEN web_name WHEN 0 THEN 'Offline' END AS channel,
           loaded_at > order_cdate + INTERVAL 168 HOUR AS late
    FROM order_data WHERE amount > 0
) WHERE channel IS NOT NULL AND order_cdate IS NOT NULL GROUP BY 1, 2
"""

STREAM_ORDER_TOTALS = """
SELECT order_no, count(*) AS line_count, count(*) FILTER (quantity < 0) AS returned_lines,
       coalesce(sum(quantity), 0)::DOUBLE AS quantity, coalesce(sum(amount), 0)::DOUBLE AS amount
FROM (SELECT DISTINCT * FROM order_data) WHERE order_no IS NOT NULL GROUP BY order_no
"""

STREAM_PRICE_ALERTS = f"""
SELECT DISTINCT line_id, channel, mat_no, unit_price AS price, mode_price AS reference_price FROM ({ORDER_LINES})
JOIN ({build_mode_price_sql(f"FROM ({ORDER_LINES}) WHERE year(sale_date) = 2023", "channel, mat_no")}) USING (channel, mat_no)
WHERE year(sale_date) > 2023 AND mode_price > 0 AND 4 * unit_price < 3 * mode_price
"""

STREAM_BASKET_COUNTS = (
    f"SELECT signature, count_order FROM ({baskets_sql.BASKET_COMBINATIONS})"
)

STREAM_MATCH_CANCELLATIONS = cancellations_sql.MATCH_CANCELLATIONS

STREAM_OPEN_PRODUCTION = f"""
SELECT prodorder, count(standing) AS open_entries, coalesce(sum(standing), 0)::BIGINT AS open_quantity,
       count(cancelled) AS cancelled_entries, coalesce(sum(cancelled), 0)::BIGINT AS cancelled_quantity
FROM (
    SELECT prodorder, if(quantity > 0 AND minus_produce_id IS NULL, quantity, NULL) AS standing,
           if(minus_produce_id IS NOT NULL, quantity, NULL) AS cancelled
    FROM production_ledger LEFT JOIN ({STREAM_MATCH_CANCELLATIONS}) ON plus_produce_id = id WHERE quantity != 0
) WHERE prodorder IS NOT NULL GROUP BY prodorder
"""

STREAM_SUN_TIMES_UPSERT = sun_sql.LATEST_DAYS_WITH_PAGE_ID

STREAM_PLACE_LOOKUPS = places_sql.DAILY_LOOKUPS
