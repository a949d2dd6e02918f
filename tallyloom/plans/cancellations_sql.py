"""DuckDB SQL equivalents of the ledger jobs. Matching uses a recursive CTE, one reversal per queue per iteration."""

from tallyloom.plans.price_analysis_sql import DATED_LINES

_PRODUCTION_LEDGER_SQL = "SELECT id, prodorder AS queue, quantity FROM production_ledger WHERE prodorder IS NOT NULL"
_ORDER_LEDGER_SQL = """
SELECT DISTINCT line_id AS id, [order_no, mat_no] AS queue, quantity FROM order_data
WHERE order_no IS NOT NULL AND mat_no IS NOT NULL
"""


def _build_matching_sql(entries_sql: str, agg_func: str = "min") -> str:
    return f"""
    WITH RECURSIVE queues AS (
        SELECT list(id) FILTER (quantity > 0) AS untaken, list(id ORDER BY id) FILTER (quantity < 0) AS pending
        FROM ({entries_sql}) GROUP BY queue, abs(quantity)
    ), replay AS (
        SELECT untaken, pending, NULL::BIGINT AS plus_id, NULL::BIGINT AS minus_id FROM queues
        UNION ALL
        SELECT [id FOR id IN untaken IF id IS DISTINCT FROM taken], pending[2:], taken, pending[1]
        FROM (SELECT *, list_{agg_func}([id FOR id IN untaken IF id < pending[1]]) AS taken FROM replay)
        WHERE len(pending) > 0
    )
    SELECT plus_id AS plus_produce_id, minus_id AS minus_produce_id FROM replay WHERE minus_id IS NOT NULL
    """


MATCH_CANCELLATIONS = _build_matching_sql(_PRODUCTION_LEDGER_SQL)

_POSITIVE_ENTRIES_SQL = f"""
SELECT entry.*, minus_produce_id AS taken_by
FROM production_ledger entry LEFT JOIN ({MATCH_CANCELLATIONS}) ON plus_produce_id = id WHERE quantity > 0
"""

ORPHAN_REVERSALS = f"""
SELECT minus.id AS minus_produce_id, minus.prodorder, minus.quantity,
       CASE WHEN minus.prodorder IS NULL THEN 'no_order'
            WHEN bool_or(same_order AND same_size AND earlier) THEN 'doubled'
            WHEN bool_or(same_size AND earlier) THEN 'misspelt_order'
            WHEN bool_or(same_order AND earlier AND plus.quantity > -minus.quantity) THEN 'partial'
            WHEN bool_or(same_order AND same_size) THEN 'entry_follows'
            ELSE 'no_entry' END AS cause
FROM (FROM production_ledger ANTI JOIN ({_POSITIVE_ENTRIES_SQL}) ON taken_by = production_ledger.id WHERE quantity < 0) minus
LEFT JOIN production_ledger plus ON upper(trim(plus.prodorder, ' ')) = upper(trim(minus.prodorder, ' ')),
LATERAL (SELECT plus.prodorder = minus.prodorder, plus.quantity = -minus.quantity, plus.id < minus.id)
    AS compared(same_order, same_size, earlier)
GROUP BY 1, 2, 3
"""

MATCH_CANCELLATIONS_LATEST = f"""
SELECT minus_produce_id, latest.plus_produce_id, earliest.plus_produce_id AS earliest_plus_id,
       latest.plus_produce_id IS DISTINCT FROM earliest.plus_produce_id AS differs
FROM ({_build_matching_sql(_PRODUCTION_LEDGER_SQL, "max")}) latest JOIN ({MATCH_CANCELLATIONS}) earliest USING (minus_produce_id)
"""

MATCH_SALES_RETURNS = f"""
SELECT DISTINCT minus_produce_id AS return_line_id, plus_produce_id AS sale_line_id, back.order_no, back.mat_no,
       (back.order_cdate::DATE - sale.order_cdate::DATE)::INT AS days_to_return
FROM ({_build_matching_sql(_ORDER_LEDGER_SQL)}) JOIN order_data back ON back.line_id = minus_produce_id
LEFT JOIN order_data sale ON sale.line_id = plus_produce_id
"""

ORDERS_PER_MATERIAL = """
SELECT material, count(DISTINCT prodorder) AS count_prodorder FROM production_ledger
WHERE material IS NOT NULL GROUP BY ALL
"""

MATERIALS_PER_ORDER = """
SELECT prodorder, count(DISTINCT material) AS count_material FROM production_ledger
WHERE prodorder IS NOT NULL GROUP BY ALL
"""

ORDERS_WITH_REVERSALS = """
SELECT id, prodorder, material, quantity, abs(quantity) AS abs_quantity FROM production_ledger
WHERE prodorder IN (SELECT prodorder FROM production_ledger WHERE quantity < 0)
"""

REVERSAL_CANDIDATES = """
SELECT minus.id AS minus_produce_id, count(plus.id) AS candidates,
       min(plus.id) AS earliest_id, max(plus.id) AS latest_id
FROM production_ledger minus LEFT JOIN production_ledger plus
ON plus.prodorder = minus.prodorder AND plus.quantity = -minus.quantity AND plus.id < minus.id
WHERE minus.quantity < 0 AND minus.prodorder IS NOT NULL GROUP BY ALL
"""

UNMATCHED_ENTRIES = f"SELECT id, prodorder, material, quantity FROM ({_POSITIVE_ENTRIES_SQL}) WHERE taken_by IS NULL"

CORRECTION_CHAINS = f"""
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT plus_produce_id AS plus_id, id AS minus_id, reentry FROM ({MATCH_CANCELLATIONS}) JOIN (
        SELECT id, lead(if(quantity > 0, id, NULL)) OVER (PARTITION BY prodorder, abs(quantity) ORDER BY id) AS reentry
        FROM production_ledger
    ) ON id = minus_produce_id WHERE plus_produce_id IS NOT NULL
), chains AS (
    SELECT plus_id AS first_id, minus_id, reentry, 1::BIGINT AS reversals FROM steps opening
    WHERE NOT EXISTS (FROM steps WHERE steps.reentry = opening.plus_id)
    UNION ALL
    SELECT first_id, steps.minus_id, steps.reentry, reversals + 1 FROM chains JOIN steps ON plus_id = chains.reentry
)
SELECT first_id, coalesce(reentry, minus_id) AS last_id, reversals, reentry IS NOT NULL AS stands
FROM chains QUALIFY reversals = max(reversals) OVER (PARTITION BY first_id)
"""

NET_DAILY_PRODUCTION = f"""
SELECT material, posted_at::DATE AS production_date, sum(quantity)::BIGINT AS gross_qty,
       sum(if(taken_by IS NULL, 0, quantity))::BIGINT AS cancelled_qty, gross_qty - cancelled_qty AS net_qty
FROM ({_POSITIVE_ENTRIES_SQL}) WHERE material IS NOT NULL AND posted_at IS NOT NULL GROUP BY 1, 2
"""

REVERSAL_LAG_BY_MATERIAL = f"""
SELECT material, count(*) AS entries, count(taken_by) AS reversed_entries, reversed_entries / entries AS reversed_share,
       median(seconds) AS median_lag_seconds, max(seconds) AS max_lag_seconds
FROM (
    SELECT plus.material, taken_by, epoch(minus.posted_at - plus.posted_at) AS seconds
    FROM ({_POSITIVE_ENTRIES_SQL}) plus LEFT JOIN production_ledger minus ON minus.id = taken_by
) WHERE material IS NOT NULL GROUP BY material
"""

PRODUCTION_VS_SALES = f"""
WITH produced AS (
    SELECT material AS mat_no, date_trunc('month', posted_at)::DATE AS month_start, sum(quantity) AS made
    FROM ({_POSITIVE_ENTRIES_SQL}) WHERE taken_by IS NULL AND material IS NOT NULL AND posted_at IS NOT NULL GROUP BY ALL
), sold AS (SELECT mat_no, sale_month AS month_start, sum(qty) AS units FROM ({DATED_LINES}) GROUP BY ALL)
SELECT mat_no, month_start, coalesce(made, 0)::BIGINT AS produced_qty, coalesce(units, 0)::DOUBLE AS sold_qty,
       sum(produced_qty - sold_qty) OVER (PARTITION BY mat_no ORDER BY month_start) AS running_balance
FROM produced FULL JOIN sold USING (mat_no, month_start)
"""


def build_connected_components_sql(edges_sql: str) -> str:
    """Build a query labeling each ``node`` with its component's minimum. Edges must be symmetric, with self-loops."""
    return f"""
    WITH RECURSIVE links(node, other) AS MATERIALIZED ({edges_sql}), reached AS (
        SELECT node, node AS label FROM links GROUP BY node HAVING min(other) = node
        UNION
        SELECT other, label FROM reached JOIN links USING (node) WHERE label < other
    )
    SELECT node, min(label) AS label FROM reached GROUP BY node
    """


_ORDER_MATERIALS_SQL = """
SELECT DISTINCT prodorder, material FROM production_ledger WHERE prodorder IS NOT NULL AND material IS NOT NULL
"""
_MATERIAL_EDGES_SQL = f"SELECT DISTINCT a.material, b.material FROM ({_ORDER_MATERIALS_SQL}) a JOIN ({_ORDER_MATERIALS_SQL}) b USING (prodorder)"

MATERIAL_GROUPS = f"""
SELECT DISTINCT material, label AS group_material, count(DISTINCT material) OVER (PARTITION BY label) AS group_size,
       count(DISTINCT prodorder) OVER (PARTITION BY label) AS group_orders
FROM ({_ORDER_MATERIALS_SQL}) JOIN ({build_connected_components_sql(_MATERIAL_EDGES_SQL)}) ON node = material
"""
