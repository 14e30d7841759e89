"""DuckDB reference queries that compute each streaming job's expected result from the full tables, for the tests."""

from tradeloom.functions.sql import cleaned, extract_json_field, to_major_units
from tradeloom.plans.sql import (
    LATER_ORDERS,
    PROVIDER_SESSIONS,
    order_extract_sql,
    loadable,
    latest_prices_sql,
)
from tradeloom.sync.sql import build_upsert_sql

STREAM_SYNC_ORDERS = build_upsert_sql(
    loadable(order_extract_sql("FROM order_change", version="change_id"))
)

STREAM_CHANGE_LANDING = """
SELECT DISTINCT change_id, id, display_id, updated_at, ts_order_status, arrived_at, arrived_at::DATE AS arrival_date
FROM order_change
WHERE updated_at IS NOT NULL
"""

STREAM_ORDER_STATUS_COUNTS = f"""
SELECT distributor_id, ts_order_status AS status, count(*) AS order_count, count(shipped_at) AS shipped_orders
FROM ({LATER_ORDERS})
GROUP BY ALL
"""

STREAM_OVERDUE_DISPATCHES = """
SELECT id, min(updated_at) FILTER (ts_order_status = 'placed') AS placed_at, placed_at + INTERVAL 72 HOUR AS deadline,
    min(updated_at) FILTER (shipped_at IS NOT NULL OR ts_order_status = 'cancelled') AS closed_at
FROM order_change
GROUP BY id
HAVING deadline < (SELECT max(updated_at) FROM order_change) AND (closed_at IS NULL OR closed_at > deadline)
"""

STREAM_CURRENT_PRICES = f"""
SELECT variant_id, id AS price_id, {to_major_units("amount")} AS price, currency_code, created_at
FROM ({latest_prices_sql("variant_id IS NOT NULL")})
"""

STREAM_DISCOUNT_TOTALS = f"""
SELECT reference_id, count(*) AS bookings, {to_major_units("sum(discount_value)")} AS discount, max(created_at) AS last_booked_at
FROM loyalty_ledger
WHERE reference_id IS NOT NULL
GROUP BY ALL
"""

STREAM_HOURLY_PAYMENTS = f"""
SELECT date_trunc('hour', created_at) AS hour_start, {cleaned(extract_json_field("data", "mode"))} AS mode, count(*) AS sessions,
    count(*) FILTER ({extract_json_field("data", "status")} = 'failure') AS failures,
    {to_major_units("coalesce(sum(amount), 0)")} AS amount
FROM ({PROVIDER_SESSIONS})
WHERE created_at IS NOT NULL
GROUP BY ALL
"""

STREAM_PAYMENT_RETRY_BURSTS = """
WITH marked AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY cart_id ORDER BY created_at) + INTERVAL 10 MINUTE AS opens
    FROM payment_session WHERE cart_id IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY cart_id ORDER BY created_at) AS burst FROM marked
)
SELECT cart_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS attempts,
    count(DISTINCT provider_id) AS providers
FROM numbered
GROUP BY cart_id, burst
HAVING attempts >= 2
"""

STREAM_CART_PAYMENT_MATCH = f"""
SELECT cart.id AS cart_id, cart.created_at AS cart_created_at, sessions.id AS session_id,
    sessions.created_at AS attempted_at
FROM cart LEFT JOIN ({PROVIDER_SESSIONS}) AS sessions
    ON sessions.cart_id = cart.id AND sessions.created_at BETWEEN cart.created_at AND cart.created_at + INTERVAL 2 HOUR
WHERE cart.created_at IS NOT NULL
"""
