"""Brute-force DuckDB SQL reference implementations of this package's queries, used by the tests."""

from tradeloom.functions.sql import cleaned

_ITEMS = """
SELECT DISTINCT order_id, product_id
FROM line_item JOIN product_variant ON product_variant.id = variant_id
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS alone FROM ({_ITEMS})), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets, a.alone AS baskets_a,
        b.alone AS baskets_b
    FROM items AS a JOIN items AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT *, baskets / baskets_a AS confidence,
    baskets * (SELECT count(DISTINCT order_id) FROM items) / baskets_a / baskets_b AS lift
FROM pairs
WHERE baskets >= 3
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE items AS ({_ITEMS}), needed AS (
    SELECT greatest(10, count(DISTINCT order_id) / 50000) AS support FROM items
), held AS (
    SELECT DISTINCT order_id, []::VARCHAR[] AS members FROM items
    UNION ALL
    SELECT order_id, list_append(members, product_id)
    FROM held JOIN items USING (order_id)
    WHERE len(members) = 0 OR product_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, product_id) >= (SELECT support FROM needed)
)
SELECT array_to_string(members, ',') AS products, len(members)::INT AS set_size, count(*) AS baskets
FROM held
WHERE len(members) > 0
GROUP BY members
"""

PRODUCT_COPURCHASE_RANK = f"""
WITH RECURSIVE items AS ({_ITEMS}), edges AS MATERIALIZED (
    SELECT a.product_id, b.product_id AS neighbour, count(*) AS weight
    FROM items AS a JOIN items AS b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
), nodes AS MATERIALIZED (
    SELECT product_id, count(*) AS neighbours, sum(weight) AS total_weight, 1 / count(*) OVER () AS uniform
    FROM edges GROUP BY product_id
), scores AS (
    SELECT 0 AS iteration, product_id, uniform AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15 * uniform + 0.85 * sum(score * weight / total_weight)
    FROM scores JOIN nodes USING (product_id) JOIN edges USING (product_id)
    WHERE iteration < 20
    GROUP BY iteration, neighbour, uniform
)
SELECT product_id, neighbours, score FROM scores JOIN nodes USING (product_id) WHERE iteration = 20
"""

DUPLICATE_RETAILER_GROUPS = f"""
WITH RECURSIVE accounts AS (
    SELECT id, ts_pincode, right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS digits,
        lower({cleaned("first_name")}) AS shop_name
    FROM shop_customer
), links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM accounts AS a JOIN accounts AS b USING (digits)
    WHERE length(digits) = 10 AND digits <> repeat(left(digits, 1), 10)
    UNION
    SELECT a.id, b.id FROM accounts AS a JOIN accounts AS b USING (shop_name, ts_pincode)
    WHERE regexp_full_match(ts_pincode, '[0-9]{{6}}') AND ts_pincode <> '888888'
), reached AS (
    SELECT id AS customer_id, id FROM accounts UNION SELECT customer_id, other FROM reached JOIN links USING (id)
)
SELECT customer_id, min(id) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id
"""
