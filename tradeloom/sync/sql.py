"""Reference DuckDB SQL that tests use to compute the expected results of this package's queries."""

from itertools import pairwise

from tradeloom.functions.sql import cleaned, truncate_to_month
from tradeloom.plans.sql import (
    LATER_ORDERS,
    ORDER_FACT,
    PRODUCT_CATALOG,
    SNAPSHOT,
    START,
)
from tradeloom.plans.sql import (
    deduplicate_sql,
    order_extract_sql,
    loadable,
    orders_after_changes,
)


def build_upsert_sql(batch_sql: str, initial_load_sql: str = ORDER_FACT) -> str:
    """Build a query for the result of upserting a batch into the initial load."""
    return f"""
    WITH batch AS MATERIALIZED ({batch_sql})
    SELECT * FROM batch UNION ALL SELECT * FROM ({initial_load_sql}) ANTI JOIN batch USING (order_id, variant_id)
    """


CHANGED_BATCH = loadable(order_extract_sql(LATER_ORDERS, SNAPSHOT))

_DATA_WATERMARK = (
    f"(SELECT coalesce(max(version), {START}) FROM ({order_extract_sql()}))"
)
_ORDER_ROWS = f"(SELECT count(*) FROM ({ORDER_FACT}))"
_PRODUCT_ROWS = f"(SELECT count(*) FROM ({PRODUCT_CATALOG}))"
_HAS_NULL_KEY = f"EXISTS (FROM ({order_extract_sql()}) WHERE variant_id IS NULL)"
_LINE_AMOUNT = "coalesce(sum(line_item_amount), 0)::DECIMAL(20, 2) AS line_amount"

SYNC_ORDERS_INITIAL = ORDER_FACT

SYNC_ORDERS_INCREMENTAL = build_upsert_sql(CHANGED_BATCH)

SYNC_ORDERS_TO_DATABASE = SYNC_ORDERS_INCREMENTAL

SYNC_ORDERS = build_upsert_sql(
    loadable(order_extract_sql(LATER_ORDERS, _DATA_WATERMARK))
)

SYNC_ORDERS_LOOKBACK = build_upsert_sql(
    loadable(order_extract_sql(LATER_ORDERS, f"{_DATA_WATERMARK} - INTERVAL 72 HOUR"))
)

SYNC_ORDERS_RELOAD_AFTER_FAILURE = build_upsert_sql(
    loadable(order_extract_sql(LATER_ORDERS))
)

SYNC_ORDERS_WITH_DELETES = f"""
SELECT * FROM ({ORDER_FACT})
WHERE order_id NOT IN (SELECT display_id FROM ({LATER_ORDERS}) WHERE updated_at > {SNAPSHOT})
UNION ALL {CHANGED_BATCH}
"""

_AFFECTED_ORDERS = f"""
SELECT * FROM ({LATER_ORDERS})
WHERE updated_at > {SNAPSHOT}
    OR id IN (SELECT reference_id FROM loyalty_ledger WHERE created_at > {SNAPSHOT})
    OR cart_id IN (SELECT cart_id FROM payment_session WHERE created_at > {SNAPSHOT})
"""

_FACT_AT_SNAPSHOT = f"""
WITH loyalty_ledger AS (FROM main.loyalty_ledger WHERE (created_at > {SNAPSHOT}) IS NOT TRUE),
    payment_session AS (FROM main.payment_session WHERE (created_at > {SNAPSHOT}) IS NOT TRUE)
{ORDER_FACT}
"""

SYNC_ORDERS_WITH_LATE_PAYMENTS = build_upsert_sql(
    loadable(order_extract_sql(_AFFECTED_ORDERS)), _FACT_AT_SNAPSHOT
)

SYNC_ORDERS_REPAIR = loadable(order_extract_sql(LATER_ORDERS))

SYNC_ORDERS_BY_MONTH = f"""
SELECT {truncate_to_month("order_date")} AS order_month, count(*) AS target_rows, count(in_batch) AS batch_rows,
    count(DISTINCT order_id) AS order_count, {_LINE_AMOUNT}
FROM ({SYNC_ORDERS_INCREMENTAL})
LEFT JOIN (SELECT order_id, variant_id, true AS in_batch FROM ({CHANGED_BATCH})) USING (order_id, variant_id)
GROUP BY ALL
"""

_TOTALS = f"count(*) AS target_rows, coalesce(sum(quantity), 0)::BIGINT AS quantity, {_LINE_AMOUNT}"

SYNC_ORDERS_RESTART = f"""
SELECT unnest(['initial', 'stopped_after_staging', 'stopped_in_load']) AS stage, {_TOTALS}, {SNAPSHOT} AS mark
FROM ({ORDER_FACT})
UNION ALL SELECT 'finished', {_TOTALS}, TIMESTAMP '2024-10-01' FROM ({SYNC_ORDERS_INCREMENTAL})
"""


def _build_run_counts_sql(*run_dates: str) -> str:
    runs = list(
        enumerate(
            pairwise([START, *(f"TIMESTAMP '{run_date}'" for run_date in run_dates)]),
            start=1,
        )
    )
    extracts_sql = " UNION ALL ".join(
        f"SELECT {run_no} AS run_no, order_id, variant_id FROM ({order_extract_sql(orders_after_changes(run_time), watermark)})"
        for run_no, (watermark, run_time) in runs
    )
    return f"""
    WITH runs (run_no, mark) AS (VALUES {", ".join(f"({run_no}, {watermark})" for run_no, (watermark, _) in runs)}), kept AS (
        SELECT run_no, variant_id, count(*) AS copies,
            run_no > min(run_no) OVER (PARTITION BY order_id, variant_id) AS held
        FROM ({extracts_sql})
        GROUP BY run_no, order_id, variant_id
    ), counts AS (
        SELECT run_no, mark, coalesce(sum(copies), 0)::BIGINT AS rows_extracted,
            rows_extracted - count(copies) AS duplicates_dropped, count(copies) - count(variant_id) AS rows_quarantined,
            count(variant_id) AS rows_synced, count(variant_id) FILTER (held) AS rows_replaced
        FROM runs LEFT JOIN kept USING (run_no)
        GROUP BY run_no, mark
    )
    SELECT *, (sum(rows_synced - rows_replaced) OVER (ORDER BY run_no))::BIGINT AS target_rows, 'success' AS status
    FROM counts
    """


SYNC_ORDERS_SCHEDULED = _build_run_counts_sql(
    "2024-07-01", "2024-08-01", "2024-09-01", "2024-10-01", "2024-10-02"
)

SYNC_COUNTS = f"""
SELECT 1 AS run_no, {START} AS mark, (SELECT count(*) FROM ({order_extract_sql()})) AS rows_extracted,
    (SELECT count(*) FROM ({order_extract_sql()})) - count(*) AS duplicates_dropped,
    count(*) - count(variant_id) AS rows_quarantined, count(variant_id) AS rows_synced, 0::BIGINT AS rows_replaced,
    count(variant_id) AS target_rows, 'success' AS status
FROM ({deduplicate_sql(order_extract_sql())})
"""

SYNC_PRODUCTS = PRODUCT_CATALOG

SYNC_PRODUCTS_TO_DATABASE = PRODUCT_CATALOG

SYNC_ALL = f"""
SELECT table_name, {SNAPSHOT} AS last_sync_at, rows_synced, 'success' AS status, NULL::VARCHAR AS error
FROM (SELECT 'orders' AS table_name, {_ORDER_ROWS} AS rows_synced UNION ALL SELECT 'products', {_PRODUCT_ROWS})
"""

QUARANTINED_ORDER_LINES = f"SELECT *, 1::BIGINT AS run_id FROM ({deduplicate_sql(order_extract_sql())}) WHERE variant_id IS NULL"

RECORD_SYNC = f"""
WITH strict AS (SELECT {_HAS_NULL_KEY} AS refused, {_ORDER_ROWS} AS all_rows)
SELECT 'orders' AS table_name, 1::BIGINT AS run_id, if(refused, 0, all_rows) AS rows_synced,
    if(refused, 'failed', 'success') AS status, refused AS has_error
FROM strict
UNION ALL
SELECT 'orders', 2, if(refused, all_rows, (SELECT count(*) FROM ({loadable(order_extract_sql(since=SNAPSHOT))}))),
    'success', false
FROM strict
UNION ALL
SELECT 'products', 1, {_PRODUCT_ROWS}, 'success', false
"""

SYNC_STATE = f"""
SELECT table_name, {SNAPSHOT} AS last_sync_at, rows_synced, status, NULL::VARCHAR AS error
FROM ({RECORD_SYNC})
QUALIFY run_id = max(run_id) OVER (PARTITION BY table_name)
"""

RESOLVE_WATERMARK = f"""
SELECT mark, (SELECT count(*) FROM ({LATER_ORDERS}) WHERE updated_at > mark) AS pending_orders
FROM (SELECT {_DATA_WATERMARK} AS mark)
"""

SKIP_EMPTY_BATCH = f"""
SELECT run_id, if(run_id = 1, {_ORDER_ROWS}, 0) AS rows_synced, {_ORDER_ROWS} AS target_rows, 'success' AS status
FROM generate_series(1, 2) AS runs (run_id)
"""

APPLY_ORDER_CHANGES = f"""
SELECT id, display_id, created_at, updated_at, shipped_at, delivered_at, customer_id, billing_address.city,
    billing_address.province, distributor_id, cart_id, ts_order_status, change_id
FROM ({LATER_ORDERS})
"""


_DIMENSION_COLUMNS = {
    "shop_customer": ("id", "first_name", "phone", "ts_pincode"),
    "distributor": ("id", "business_name"),
    "product": ("id", "ts_style"),
}


def _build_latest_version_sql(table: str, change_feed: str) -> str:
    """Build a query for the latest version of each id across a table and its change feed."""
    return f"""
    FROM (FROM main.{table} UNION ALL BY NAME FROM {change_feed})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC NULLS LAST) = 1
    """


def _build_updated_dimension_cte(table: str) -> str:
    change_feed = f"(FROM dimension_change WHERE source_table = '{table}')"
    select_sql = f"SELECT {', '.join(_DIMENSION_COLUMNS[table])} FROM ({_build_latest_version_sql(table, change_feed)})"
    return f"{table} AS ({select_sql})"


def _build_refreshed_column_sql(column: str, change_alias: str, value_expr: str) -> str:
    return f"if({change_alias}.id IS NULL, fact.{column}, {value_expr}) AS {column}"


_UPDATED_LINES_CTE = f"line_item AS (FROM ({_build_latest_version_sql('line_item', 'line_item_change')}) WHERE removed IS NOT TRUE)"
_UPDATED_PAYMENTS_CTE = f"payment_session AS ({_build_latest_version_sql('payment_session', 'payment_change')})"
_UPDATED_VARIANTS_CTE = f"product_variant AS ({_build_latest_version_sql('product_variant', 'variant_change')})"

SYNC_LINE_CHANGES = f"WITH {_UPDATED_LINES_CTE} {ORDER_FACT}"

SYNC_PAYMENT_CHANGES = f"WITH {_UPDATED_PAYMENTS_CTE} {ORDER_FACT}"

SYNC_VARIANT_CHANGES = f"WITH {_UPDATED_VARIANTS_CTE} {ORDER_FACT}"

SYNC_CHANGE_FEEDS = f"""
WITH {_UPDATED_LINES_CTE}, {_UPDATED_PAYMENTS_CTE}, {_UPDATED_VARIANTS_CTE}, {", ".join(map(_build_updated_dimension_cte, _DIMENSION_COLUMNS))}
{SYNC_ORDERS_REPAIR}
"""

RELEASE_QUARANTINE = f"""
WITH first_rows AS MATERIALIZED ({deduplicate_sql(order_extract_sql())}),
retried AS (SELECT order_id FROM first_rows WHERE variant_id IS NULL),
later_rows AS (
    WITH {_UPDATED_LINES_CTE}, {_UPDATED_VARIANTS_CTE}
    {deduplicate_sql(order_extract_sql())}
)
SELECT *, if(variant_id IS NULL, 'quarantine', 'target') AS stored_in
FROM (FROM first_rows ANTI JOIN retried USING (order_id) UNION ALL FROM later_rows SEMI JOIN retried USING (order_id))
"""

REFRESH_ORDER_DIMENSIONS = f"""
WITH last_changes AS (
    FROM dimension_change QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY change_id DESC) = 1
)
SELECT fact.* REPLACE (
    {_build_refreshed_column_sql("retailer_name", "retailer", cleaned("retailer.first_name"))},
    {_build_refreshed_column_sql("contact", "retailer", "retailer.phone")},
    {_build_refreshed_column_sql("ts_pincode", "retailer", "retailer.ts_pincode")},
    {_build_refreshed_column_sql("style", "item", cleaned("item.ts_style"))},
    {_build_refreshed_column_sql("distributor", "depot", cleaned("depot.business_name"))}
)
FROM ({ORDER_FACT}) AS fact
JOIN shop_order ON display_id = order_id
LEFT JOIN last_changes AS retailer ON retailer.source_table = 'shop_customer' AND retailer.id = fact.customer_id
LEFT JOIN last_changes AS item ON item.source_table = 'product' AND item.id = product_id
LEFT JOIN last_changes AS depot ON depot.source_table = 'distributor' AND depot.id = distributor_id
"""

REPLACE_LEFTOVER_STAGING = f"""
WITH later AS (SELECT count(*) AS later_rows, {_LINE_AMOUNT} FROM ({SYNC_ORDERS_REPAIR}))
SELECT attempt_no, [{_ORDER_ROWS}, later_rows, 0][attempt_no] AS staged_rows,
    if(attempt_no = 3, later_rows, 0) AS target_rows, if(attempt_no = 3, line_amount, 0) AS line_amount
FROM later, (VALUES (1), (2), (3)) AS attempts(attempt_no)
"""
