"""DuckDB SQL reference implementations of this package's queries, used by the tests."""

from tradeloom.audits.source import FOREIGN_KEYS
from tradeloom.functions.sql import (
    cleaned,
    truncate_to_month,
    platform,
    extract_json_field,
    to_major_units,
)
from tradeloom.plans.order_lines import ORDER_CLEANING, ORDER_COLUMNS, ORDER_KEY
from tradeloom.plans.sql import (
    BASE_PRICE_ROWS,
    CATEGORY_LINKS,
    COLLAPSE_CATEGORIES,
    LATER_ORDERS,
    ORDER_FACT,
)
from tradeloom.plans.sql import (
    PLACED_ORDERS,
    PROVIDER_SESSIONS,
    START,
    order_extract_sql,
    loadable,
    latest_prices_sql,
)
from tradeloom.sync.sql import CHANGED_BATCH, SYNC_ORDERS_INCREMENTAL

ORDER_EXCLUSION_REASONS = f"""
WITH verdicts AS (
    SELECT display_id, [
        CASE WHEN ts_order_status IS NULL THEN 'null status'
            WHEN ts_order_status IN ('not placed', 'payment pending') THEN 'excluded status' END,
        CASE WHEN shop_customer.id IS NULL THEN 'no customer' WHEN ts_pincode IS NULL THEN 'null postal code'
            WHEN ts_pincode = '888888' THEN 'excluded postal code' END,
        CASE WHEN NOT EXISTS (FROM ({PROVIDER_SESSIONS}) WHERE cart_id = shop_order.cart_id) THEN 'no payment' END,
        CASE WHEN updated_at IS NULL OR updated_at <= {START} THEN 'not updated' END
    ] AS failures
    FROM shop_order LEFT JOIN shop_customer ON shop_customer.id = customer_id
)
SELECT display_id AS order_id, list_any_value(failures) AS reason, list_count(failures)::INT AS failed_filters
FROM verdicts
WHERE failed_filters > 0
"""


def _foreign_key_values_sql(foreign_key: str) -> str:
    table, column = foreign_key.split(".")
    return f"SELECT {'unnest' if column.endswith('_ids') else ''}({column}) AS value FROM {table}"


SOURCE_REFERENCE_AUDIT = " UNION ALL ".join(f"""
    SELECT '{foreign_key}' AS reference, count(*) AS total_values, count(*) - count(value) AS null_values,
        count(value) FILTER (id IS NULL) AS dangling_values,
        count(DISTINCT value) FILTER (id IS NULL) AS dangling_distinct
    FROM ({_foreign_key_values_sql(foreign_key)}) LEFT JOIN {parent_table} ON id = value
    """ for foreign_key, parent_table in FOREIGN_KEYS.items())

DUPLICATE_LINE_LOSS = f"""
WITH dropped AS (
    SELECT * FROM line_item WHERE order_id IS NOT NULL AND variant_id IS NOT NULL
    QUALIFY id < max(id) OVER (PARTITION BY order_id, variant_id)
)
SELECT variant_id, count(DISTINCT order_id) AS orders_affected, count(*) AS lines_dropped,
    coalesce(sum(quantity), 0)::BIGINT AS quantity_lost,
    {to_major_units("coalesce(sum(unit_price * quantity), 0)")} AS amount_lost
FROM dropped
GROUP BY variant_id
"""

JSON_KEY_INVENTORY = f"""
WITH documents AS (
    SELECT 'cart.context' AS source, {truncate_to_month("created_at")} AS created_month, context AS body FROM cart
    UNION ALL SELECT 'payment_session.data', {truncate_to_month("created_at")}, data FROM payment_session
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY source, created_month) AS all_rows FROM documents
), carried AS (
    SELECT *, unnest(list_distinct(CASE WHEN json_valid(body) THEN json_keys(body) END)) AS json_key FROM sized
)
SELECT source, created_month, json_key, count(*) AS documents, count(*) / max(all_rows) AS share
FROM carried
GROUP BY ALL
"""

PAYMENT_RECONCILIATION = f"""
WITH last_sessions AS (
    SELECT cart_id, amount FROM ({PROVIDER_SESSIONS}) QUALIFY id = max(id) OVER (PARTITION BY cart_id)
), sums AS (
    SELECT display_id, coalesce(amount, 0) AS received,
        (SELECT coalesce(sum(discount_value), 0) FROM loyalty_ledger WHERE reference_id = orders.id) AS waived,
        (SELECT coalesce(sum(unit_price * quantity), 0) FROM line_item WHERE order_id = orders.id) AS owed
    FROM ({PLACED_ORDERS}) AS orders JOIN last_sessions USING (cart_id)
)
SELECT display_id AS order_id, {to_major_units("received")} AS paid, {to_major_units("waived")} AS discount,
    {to_major_units("owed")} AS line_amount, {to_major_units("received + waived - owed")} AS difference
FROM sums
WHERE difference <> 0
"""

PHANTOM_CATEGORY_PATHS = f"""
WITH links AS ({CATEGORY_LINKS})
SELECT *, (SELECT count(DISTINCT handle) FROM links WHERE product_id = chosen.product_id) AS handle_count
FROM ({COLLAPSE_CATEGORIES}) AS chosen
ANTI JOIN links USING (product_id, category_level_1, category_level_2, category_level_3)
WHERE product_id IN (SELECT id FROM product WHERE deleted_at IS NULL)
"""

AMBIGUOUS_BASE_PRICES = f"""
SELECT variant_id, winner.id AS price_id, {to_major_units("winner.amount")} AS price,
    bool_or(winner.created_at IS NULL AND other.created_at IS NOT NULL) AS undated_wins,
    bool_or(other.created_at IS NOT DISTINCT FROM winner.created_at AND other.amount IS DISTINCT FROM winner.amount)
        AS tied,
    count(DISTINCT other.currency_code) > 1 AS mixed_currency
FROM ({latest_prices_sql()}) AS winner JOIN ({BASE_PRICE_ROWS}) AS other USING (variant_id)
GROUP BY ALL
HAVING undated_wins OR tied OR mixed_currency
"""

_COMPARISONS = ", ".join(
    f"CASE WHEN stored.{name} IS DISTINCT FROM fresh.{name} THEN '{name}' END"
    for name in sorted(ORDER_COLUMNS)
    if name not in ORDER_KEY
)

UPSERT_CHANGE_FEED = f"""
WITH compared AS (
    SELECT order_id, variant_id,
        CASE WHEN stored.order_id IS NOT NULL THEN concat_ws(',', {_COMPARISONS}) END AS changed
    FROM ({CHANGED_BATCH}) AS fresh LEFT JOIN ({ORDER_FACT}) AS stored USING (order_id, variant_id)
)
SELECT order_id, variant_id, if(changed IS NULL, 'insert', if(changed = '', 'unchanged', 'update')) AS action,
    changed AS changed_columns
FROM compared
"""

INCREMENTAL_DRIFT = f"""
SELECT order_id, variant_id,
    CASE WHEN stored.order_id IS NULL THEN 'missing' WHEN fresh.order_id IS NULL THEN 'extra'
        WHEN coalesce({_COMPARISONS}) IS NOT NULL THEN 'stale' END AS drift,
    if(fresh.order_id IS NULL, stored.line_item_amount, fresh.line_item_amount) AS line_item_amount
FROM ({SYNC_ORDERS_INCREMENTAL}) AS stored
FULL JOIN ({loadable(order_extract_sql(LATER_ORDERS))}) AS fresh USING (order_id, variant_id)
WHERE drift IS NOT NULL
"""

LATE_CHANGE_REPORT = """
WITH once AS (SELECT DISTINCT change_id, id, updated_at, arrived_at FROM order_change), judged AS (
    SELECT *, arrived_at::DATE AS arrival_date, arrived_at > arrival_date AND updated_at <= arrival_date AS is_missed,
        EXISTS (
            FROM once AS later
            WHERE later.id = own.id AND later.change_id > own.change_id AND later.arrived_at < own.arrived_at
        ) AS is_overtaken
    FROM once AS own
)
SELECT arrival_date, count(*) AS changes, count(*) - count(updated_at) AS undated,
    count(*) FILTER (is_missed) AS missed,
    count(*) FILTER (is_missed AND updated_at <= arrival_date - INTERVAL 72 HOUR) AS beyond_lookback,
    count(*) FILTER (is_overtaken) AS overtaken,
    floor(max(epoch_us(arrived_at) - epoch_us(updated_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM judged
GROUP BY arrival_date
"""

CLEANING_IMPACT = f"WITH raw_rows AS MATERIALIZED ({order_extract_sql()})" + " UNION ALL ".join(
    rf"""
    SELECT '{name}' AS column_name, count(raw) AS filled, count(*) FILTER (tidy <> raw) AS trimmed,
        count(raw) - count(tidy) AS nulled,
        count(*) FILTER (lower(tidy) IN ('nan', 'none', 'null') OR regexp_matches(tidy, '^\p{{Cf}}|\p{{Cf}}$'))
            AS suspect
    FROM (SELECT {name} AS raw, {cleaned(name)} AS tidy FROM raw_rows)
    HAVING filled > 0
    """ for name in ORDER_CLEANING.texts
)

PHONES_COUNTED_AS_WEB = f"""
WITH agents AS (
    SELECT created_at, {platform("context")} = 'web' AS is_web, lower({extract_json_field("context", "user_agent")}) AS agent,
        regexp_matches(agent, 'okhttp|android') AS is_android
    FROM cart
)
SELECT {truncate_to_month("created_at")} AS created_month, count(*) FILTER (is_web) AS web_carts,
    count(*) FILTER (is_web AND is_android) AS on_android,
    count(*) FILTER (is_web AND NOT is_android AND contains(agent, 'iphone')) AS on_iphone
FROM agents
GROUP BY ALL
"""

FAILED_LAST_PAYMENTS = f"""
WITH attempts AS (SELECT *, {extract_json_field("data", "status")} AS status FROM ({PROVIDER_SESSIONS})), latest AS (
    SELECT * FROM attempts QUALIFY id = max(id) OVER (PARTITION BY cart_id)
), successful AS (
    SELECT * FROM attempts WHERE status = 'success' QUALIFY id = max(id) OVER (PARTITION BY cart_id)
)
SELECT display_id AS order_id, latest.id AS failed_session_id, {to_major_units("latest.amount")} AS failed_amount,
    successful.id AS successful_session_id, {to_major_units("successful.amount")} AS successful_amount
FROM ({PLACED_ORDERS}) JOIN latest USING (cart_id) LEFT JOIN successful USING (cart_id)
WHERE latest.status = 'failure'
"""

LATE_DISCOUNTS = f"""
SELECT display_id AS order_id, updated_at, count(*) AS bookings,
    {to_major_units("coalesce(sum(discount_value), 0)")} AS discount, max(loyalty_ledger.created_at) AS last_booked_at
FROM ({PLACED_ORDERS}) JOIN loyalty_ledger ON reference_id = id AND loyalty_ledger.created_at > updated_at
GROUP BY ALL
"""

ORDER_FACT_PROFILE = f"WITH fact AS MATERIALIZED ({ORDER_FACT})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(DISTINCT {name}) AS distinct_count,
        {f"max(length({name}))" if data_type == "string" else "NULL"}::INT AS max_length
    FROM fact
    """ for name, data_type in ORDER_COLUMNS.items()
)

ORDER_AUDIT_SAMPLE = f"""
WITH drawn AS (
    SELECT id, distributor_id, count(*) OVER (PARTITION BY distributor_id) AS group_size
    FROM shop_order
    QUALIFY row_number() OVER (PARTITION BY distributor_id ORDER BY sha256(id)) <= ceil(group_size / 50)
)
SELECT drawn.*, count(line_item.id) AS line_count, {to_major_units("coalesce(sum(unit_price * quantity), 0)")} AS line_amount
FROM drawn LEFT JOIN line_item ON order_id = drawn.id
GROUP BY ALL
"""
