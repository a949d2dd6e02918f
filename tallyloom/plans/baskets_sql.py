"""DuckDB SQL equivalents of the basket jobs."""

_BASKETS_SQL = """
SELECT order_no, list(label ORDER BY sku, description) AS products, array_to_string(products, ',') AS signature
FROM (
    SELECT order_no, named.sku_id AS sku, named.description,
           named.description || ' (' || sku || ')_ [' || trunc(sum(coalesce(quantity, 0)))::BIGINT || ']' AS label
    FROM order_data LEFT JOIN product_master own ON own.sku_id = mat_no
    JOIN product_master named ON named.sku_id = coalesce(own.material_ref, mat_no)
    WHERE order_no IS NOT NULL AND named.description IS NOT NULL GROUP BY 1, 2, 3
) GROUP BY order_no
"""
_ORDER_SKUS_CTE = """
held AS (
    SELECT DISTINCT order_no, mat_no AS sku FROM order_data
    WHERE quantity > 0 AND order_no IS NOT NULL AND mat_no IS NOT NULL
), all_orders AS (SELECT count(DISTINCT order_no) AS n FROM held)
"""

BASKET_COMBINATIONS = f"""
SELECT signature, count(*) AS count_order, min(products) AS products FROM ({_BASKETS_SQL})
GROUP BY signature ORDER BY count_order DESC, signature LIMIT 1000
"""

ORDER_BASKETS = f"SELECT order_no, signature, len(products)::INT AS item_count FROM ({_BASKETS_SQL})"

TOP_BASKETS_BY_MONTH = f"""
SELECT sale_month, row_number() OVER (PARTITION BY sale_month ORDER BY count(*) DESC, signature)::INT AS basket_rank,
       signature, count(*) AS count_order, count(*) / sum(count(*)) OVER (PARTITION BY sale_month) AS order_share
FROM ({_BASKETS_SQL})
JOIN (SELECT order_no, date_trunc('month', min(order_cdate))::DATE AS sale_month FROM order_data GROUP BY 1)
USING (order_no) WHERE sale_month IS NOT NULL GROUP BY sale_month, signature QUALIFY basket_rank <= 10
"""

BASKET_PRICE_STRUCTURE = f"""
SELECT signature, count(*) AS count_order, min(paid) AS min_total, max(paid) AS max_total, avg(paid) AS avg_total,
       median(paid) AS median_total, first(paid ORDER BY alike DESC, paid) AS mode_total
FROM (
    SELECT signature, paid, count(*) OVER (PARTITION BY signature, paid) AS alike
    FROM ({_BASKETS_SQL}) JOIN (SELECT order_no, sum(amount)::DOUBLE AS paid FROM order_data GROUP BY 1) USING (order_no)
    WHERE paid > 0
) GROUP BY signature HAVING count(*) >= 2
"""

BASKET_CONTAINMENT = f"""
WITH {_ORDER_SKUS_CTE}, chosen AS (
    SELECT skus, count(*) AS exact_orders FROM (SELECT list(sku ORDER BY sku) AS skus FROM held GROUP BY order_no)
    WHERE len(skus) > 1 GROUP BY skus ORDER BY exact_orders DESC, skus LIMIT 1000
), containing AS (
    SELECT skus, order_no FROM (SELECT skus, unnest(skus) AS sku FROM chosen) JOIN held USING (sku)
    GROUP BY skus, order_no HAVING count(*) = len(skus)
), add_ons AS (
    SELECT skus, sku, count(*) AS orders FROM containing JOIN held USING (order_no) WHERE NOT list_contains(skus, sku)
    GROUP BY skus, sku QUALIFY row_number() OVER (PARTITION BY skus ORDER BY count(*) DESC, sku) = 1
)
SELECT skus, exact_orders, containing_orders, sku AS top_add_on, coalesce(orders, 0) AS add_on_orders
FROM chosen JOIN (SELECT skus, count(*) AS containing_orders FROM containing GROUP BY skus) USING (skus)
LEFT JOIN add_ons USING (skus)
"""

PRODUCT_PAIR_AFFINITY = f"""
WITH {_ORDER_SKUS_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY sku) AS orders FROM held)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS pair_orders, a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT n FROM all_orders) / (a.orders * b.orders) AS lift
FROM counted a JOIN counted b ON a.order_no = b.order_no AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.orders, b.orders HAVING count(*) >= 3
"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {_ORDER_SKUS_CTE}, occurrences AS (
    SELECT DISTINCT order_no, []::VARCHAR[] AS skus FROM held
    UNION ALL
    SELECT order_no, list_append(found.skus, sku) FROM occurrences found JOIN held USING (order_no)
    WHERE len(found.skus) = 0 OR sku > found.skus[-1]
    QUALIFY count(*) OVER (PARTITION BY found.skus, sku) >= (SELECT greatest(3, n / 1000) FROM all_orders)
)
SELECT skus, len(skus)::INT AS item_count, count(*) AS count_order, count(*) / (SELECT n FROM all_orders) AS support
FROM occurrences WHERE len(skus) > 0 GROUP BY skus
"""

ASSOCIATION_RULES = f"""
WITH sets AS MATERIALIZED ({FREQUENT_ITEMSETS})
SELECT rest.skus AS antecedent, consequent, whole.count_order, whole.count_order / rest.count_order AS confidence,
       confidence / alone.support AS lift
FROM (SELECT *, unnest(skus) AS consequent FROM sets) whole
JOIN sets rest ON rest.skus = [sku FOR sku IN whole.skus IF sku <> consequent]
JOIN sets alone ON alone.skus = [consequent]
WHERE 2 * whole.count_order >= rest.count_order
"""
