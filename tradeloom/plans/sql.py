"""Reference DuckDB SQL for this package's queries and their underlying plans, used by the tests."""

from tradeloom.functions.sql import (
    cleaned,
    levels,
    platform,
    extract_json_field,
    to_major_units,
)

START = "TIMESTAMP '2000-01-01'"
SNAPSHOT = "TIMESTAMP '2024-07-01'"

# Exclude orders that were never placed.
_IS_PLACED = "ts_order_status NOT IN ('not placed', 'payment pending')"

PLACED_ORDERS = f"SELECT * FROM shop_order WHERE {_IS_PLACED}"
PROVIDER_SESSIONS = "SELECT * FROM payment_session WHERE provider_id = 'payu'"
BASE_PRICE_ROWS = """
SELECT * FROM money_amount WHERE region_id IS NULL AND price_list_id IS NULL AND coalesce(min_quantity, 1) = 1
"""

JOIN_CUSTOMER = """
SELECT orders.id, customer_id, first_name AS retailer_name, phone AS contact, ts_pincode
FROM shop_order AS orders JOIN shop_customer ON shop_customer.id = customer_id AND ts_pincode <> '888888'
"""

JOIN_LOOKUPS = f"""
SELECT orders.id, billing_address.city, billing_address.province, business_name AS distributor,
    {platform("context")} AS platform
FROM shop_order AS orders LEFT JOIN distributor ON distributor.id = distributor_id LEFT JOIN cart ON cart.id = cart_id
"""

JOIN_PAYMENTS = f"""
SELECT orders.id, sessions.id AS session_id, amount AS paid, {extract_json_field("data", "mode")} AS mode
FROM shop_order AS orders JOIN ({PROVIDER_SESSIONS}) AS sessions USING (cart_id)
"""

JOIN_LINES = """
SELECT orders.id, display_id, line_item.id AS line_id, variant_id, quantity, unit_price
FROM shop_order AS orders LEFT JOIN line_item ON order_id = orders.id
"""

JOIN_VARIANT_PRODUCT = """
SELECT line_item.id, product_variant.id AS variant_id, product.id AS product_id, ts_style AS style
FROM line_item LEFT JOIN product_variant ON product_variant.id = variant_id LEFT JOIN product ON product.id = product_id
"""

SUM_DISCOUNTS = "SELECT reference_id, sum(discount_value)::BIGINT AS discount FROM loyalty_ledger GROUP BY ALL"

JOIN_DISCOUNTS = f"SELECT id, discount FROM shop_order LEFT JOIN ({SUM_DISCOUNTS}) ON reference_id = id"


def orders_after_changes(arrived_by: str = "'infinity'") -> str:
    return f"""
    SELECT * FROM (FROM shop_order UNION ALL BY NAME FROM order_change WHERE arrived_at <= {arrived_by})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC NULLS LAST) = 1
    """


def order_extract_sql(
    orders_sql: str = "FROM shop_order", since: str = START, version: str = "updated_at"
) -> str:
    """Build SQL for the raw extract, with ``version``, ``line_id`` and ``session_id`` as trailing columns."""
    return f"""
    WITH headers AS (
        SELECT orders.*, first_name, phone, ts_pincode,
            (SELECT business_name FROM distributor WHERE distributor.id = distributor_id) AS distributor,
            (SELECT context FROM cart WHERE cart.id = cart_id) AS context,
            (SELECT coalesce(sum(discount_value), 0) FROM loyalty_ledger WHERE reference_id = orders.id) AS discount
        FROM ({orders_sql}) AS orders JOIN shop_customer ON shop_customer.id = customer_id AND ts_pincode <> '888888'
        WHERE updated_at > {since} AND {_IS_PLACED}
    ), payments AS (
        SELECT cart_id, id AS session_id, coalesce(amount, 0) AS paid, {extract_json_field("data", "mode")} AS mode
        FROM ({PROVIDER_SESSIONS})
    ), lines AS (
        SELECT order_id AS id, line_item.id AS line_id, found.variant_id, product_id, style, description, quantity,
            {to_major_units("unit_price * quantity", 11)} AS line_item_amount
        FROM line_item JOIN ({JOIN_VARIANT_PRODUCT}) AS found USING (id)
    )
    SELECT display_id AS order_id, created_at AS order_date, shipped_at::DATE + 1 AS dispatch_date,
        delivered_at::DATE + 1 AS delivered_date, customer_id, first_name AS retailer_name, phone AS contact, style,
        variant_id, product_id, description AS size, quantity::BIGINT AS quantity, distributor, line_item_amount,
        {to_major_units("paid + discount", 11)} AS total_amount, mode, billing_address.city, billing_address.province,
        ts_pincode, {platform("context")} AS platform, {version} AS version, line_id, session_id
    FROM headers JOIN payments USING (cart_id) LEFT JOIN lines USING (id)
    """


def deduplicate_sql(extract_sql: str) -> str:
    """Build SQL that cleans an extract and keeps the latest row per key, including null keys."""
    string_columns = (
        "retailer_name",
        "style",
        "size",
        "distributor",
        "mode",
        "city",
        "province",
    )
    return f"""
    SELECT * EXCLUDE (version, line_id, session_id) REPLACE (
        dispatch_date::TIMESTAMP AS dispatch_date, delivered_date::TIMESTAMP AS delivered_date,
        {", ".join(f"{cleaned(name)} AS {name}" for name in string_columns)}
    )
    FROM ({extract_sql})
    QUALIFY row_number() OVER (
        PARTITION BY order_id, variant_id ORDER BY version DESC, line_id DESC, session_id DESC
    ) = 1
    """


def loadable(extract_sql: str) -> str:
    return (
        f"SELECT * FROM ({deduplicate_sql(extract_sql)}) WHERE variant_id IS NOT NULL"
    )


def latest_prices_sql(condition: str = "true") -> str:
    return f"""
    SELECT * FROM ({BASE_PRICE_ROWS}) WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY variant_id ORDER BY created_at DESC NULLS FIRST, id DESC) = 1
    """


ORDER_FACT = loadable(order_extract_sql())
LATER_ORDERS = orders_after_changes()

ORDER_LINES_EXTRACT = (
    f"SELECT * EXCLUDE (version, line_id, session_id) FROM ({order_extract_sql()})"
)
ORDER_LINES = f"SELECT * EXCLUDE (version, line_id, session_id) FROM ({order_extract_sql(LATER_ORDERS, SNAPSHOT)})"
PROJECT_ORDER_LINES = f"SELECT * EXCLUDE (version) FROM ({order_extract_sql()})"

JOIN_VARIANTS = """
SELECT product_id, id AS variant_id, title AS size FROM product_variant WHERE product_id IN (SELECT id FROM product)
"""

JOIN_CURRENT_PRICE = f"""
SELECT product_variant.id AS variant_id, {to_major_units("amount")} AS price
FROM product_variant LEFT JOIN ({latest_prices_sql()}) ON variant_id = product_variant.id
"""

CATEGORY_LINKS = f"""
SELECT product_id, category_id, handle, {levels("handle")}
FROM (SELECT id AS product_id, unnest(category_ids) AS category_id FROM product)
JOIN product_category ON id = category_id AND handle IS NOT NULL
"""

JOIN_CATEGORY_BRIDGE = f"SELECT * EXCLUDE (handle) FROM ({CATEGORY_LINKS})"

COLLAPSE_CATEGORIES = f"SELECT product_id, max(COLUMNS('category_level_.')) FROM ({CATEGORY_LINKS}) GROUP BY product_id"

JOIN_CATEGORIES = f"""
SELECT id, COLUMNS('category_level_.') FROM product LEFT JOIN ({COLLAPSE_CATEGORIES}) ON product_id = id
"""

PROJECT_CATALOG = f"""
SELECT product_id, ts_style AS style, title AS product_title, created_at AS launch_date, variant_id, size, price,
    COLUMNS('category_level_.')
FROM product JOIN ({JOIN_CATEGORIES}) USING (id) JOIN ({JOIN_VARIANTS}) ON product_id = id
JOIN ({JOIN_CURRENT_PRICE}) USING (variant_id)
"""

PRODUCT_CATALOG_EXTRACT = f"""
SELECT * FROM ({PROJECT_CATALOG})
WHERE product_id IN (SELECT id FROM product WHERE deleted_at IS NULL)
    AND variant_id IN (SELECT id FROM product_variant WHERE deleted_at IS NULL)
"""

_CATALOG_TEXTS = (
    "style",
    "product_title",
    "size",
    "category_level_1",
    "category_level_2",
    "category_level_3",
)

PRODUCT_CATALOG = f"""
SELECT * REPLACE ({", ".join(f"{cleaned(name)} AS {name}" for name in _CATALOG_TEXTS)}) FROM ({PRODUCT_CATALOG_EXTRACT})
"""
