"""Reference DuckDB SQL that defines the expected results of this package's queries in tests."""

from tradeloom.functions.sql import cleaned, is_number, extract_json_field
from tradeloom.plans.sql import BASE_PRICE_ROWS, PLACED_ORDERS, PROVIDER_SESSIONS, START
from tradeloom.plans.sql import deduplicate_sql, order_extract_sql, latest_prices_sql

EXCLUDE_STATUSES = f"SELECT id, ts_order_status FROM ({PLACED_ORDERS})"

KEEP_PROVIDER = f"SELECT id, cart_id, amount FROM ({PROVIDER_SESSIONS})"

EXCLUDE_SENTINEL = "SELECT * FROM shop_customer WHERE ts_pincode <> '888888'"

CHANGED_SINCE = f"SELECT id, updated_at FROM shop_order WHERE updated_at > {START}"

BASE_PRICES = (
    f"SELECT id, variant_id, amount, currency_code, created_at FROM ({BASE_PRICE_ROWS})"
)

LIVE_ROWS = "SELECT id, product_id, title FROM product_variant WHERE deleted_at IS NULL"

LATEST_PER_KEY = (
    f"SELECT variant_id, id, amount, created_at FROM ({latest_prices_sql()})"
)

DEDUP_KEEP_LAST = "SELECT * FROM line_item WHERE id IN (SELECT max(id) FROM line_item GROUP BY order_id, variant_id)"

MATCH_KEYS = "SELECT id, id IN (SELECT id FROM order_change) AS stale FROM shop_order"

KEY_VIOLATIONS = """
SELECT order_id, variant_id, if(order_id IS NULL OR variant_id IS NULL, 'null_key', 'duplicate') AS reason,
    count(*) AS row_count
FROM line_item
GROUP BY order_id, variant_id
HAVING reason = 'null_key' OR row_count > 1
"""

NORMALIZE_COLUMN_NAMES = """
SELECT distributor_id,
    count(*) FILTER (ts_order_status = 'not placed') AS not_placed,
    count(*) FILTER (ts_order_status = 'payment pending') AS payment_pending,
    count(*) FILTER (ts_order_status = 'placed') AS placed,
    count(*) FILTER (ts_order_status = 'shipped') AS shipped,
    count(*) FILTER (ts_order_status = 'delivered') AS delivered,
    count(*) FILTER (ts_order_status = 'cancelled') AS cancelled,
    count(*) FILTER (ts_order_status = 'returned') AS returned
FROM shop_order
GROUP BY distributor_id
"""

CLEAN_STRINGS = f"SELECT id, {cleaned('description')} AS size FROM line_item"

COERCE_NUMERIC = f"""
SELECT id, {extract_json_field("data", "amount")} AS raw_amount,
    CASE WHEN {is_number("raw_amount")} THEN TRY_CAST(raw_amount AS DECIMAL(38, 10)) END AS amount
FROM payment_session
"""

_ISO_TIME = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?"

COERCE_UTC = rf"""
WITH written AS (
    SELECT id, {extract_json_field("data", "added_on")} AS raw_time,
        CASE WHEN regexp_full_match(trim(raw_time, ' '), '{_ISO_TIME}') THEN trim(raw_time, ' Z') END AS text,
        regexp_extract(text, '[+-]\d\d:\d\d$') AS zone
    FROM payment_session
)
SELECT id, raw_time, TRY_CAST(left(text, length(text) - length(zone)) AS TIMESTAMP)
    - if(zone = '', '00:00', ltrim(zone, '+'))::INTERVAL AS added_on
FROM written
"""

NAN_TO_NULL = f"""
SELECT id, {extract_json_field("data", "amount")} AS raw_amount, nullif(TRY_CAST(raw_amount AS DOUBLE), 'NaN') AS amount
FROM payment_session
"""

CLEAN_TABLE = deduplicate_sql(order_extract_sql())

CONFORM_TYPES = """
SELECT COLUMNS('key$|linenumber')::BIGINT,
    TRY_CAST(COLUMNS('quantity|price|discount|tax')::VARCHAR AS DECIMAL(38, 10)),
    l_returnflag, l_linestatus, l_shipdate::TIMESTAMP AS l_shipdate
FROM lineitem
"""
