"""DuckDB reference queries used to test the sink queries."""

from tradeloom.plans.sql import (
    LATER_ORDERS,
    PRODUCT_CATALOG_EXTRACT,
    deduplicate_sql,
    order_extract_sql,
    latest_prices_sql,
)

_ORDER_VERSION = "id, display_id, updated_at, customer_id, cart_id, ts_order_status"

ENSURE_TABLE = (
    f"SELECT variant_id, amount FROM ({latest_prices_sql('variant_id IS NOT NULL')})"
)

STAGED_WRITE = deduplicate_sql(order_extract_sql())

UPSERT_BY_KEY = f"SELECT {_ORDER_VERSION} FROM ({LATER_ORDERS})"

FULL_REPLACE = "SELECT id AS variant_id, title AS size FROM product_variant WHERE deleted_at IS NULL"

APPEND_BY_NAME = f"""
SELECT change_id, {_ORDER_VERSION}, arrived_at FROM (FROM order_change UNION ALL BY NAME FROM shop_order)
"""

SORT_BY_CHANGE_TIME = f"""
SELECT row_number() OVER (ORDER BY version, order_id, variant_id NULLS FIRST) AS position,
    version AS updated_at, order_id, variant_id
FROM ({order_extract_sql()})
"""

SORT_CATALOG = f"""
SELECT row_number() OVER (ORDER BY product_id, variant_id) AS position, product_id, variant_id, size, price
FROM ({PRODUCT_CATALOG_EXTRACT})
"""
