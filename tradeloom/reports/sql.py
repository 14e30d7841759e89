"""DuckDB reference queries used to test the exact (non-approximate) reports."""

from tradeloom.functions.sql import (
    cleaned,
    truncate_to_month,
    platform,
    extract_json_field,
    to_major_units,
)
from tradeloom.plans.sql import (
    BASE_PRICE_ROWS,
    ORDER_FACT,
    PLACED_ORDERS,
    PRODUCT_CATALOG,
    PROVIDER_SESSIONS,
)
from tradeloom.plans.sql import SNAPSHOT, SUM_DISCOUNTS, latest_prices_sql

_SALES = """
coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(line_item_amount), 0)::DECIMAL(20, 2) AS line_amount
"""

PLACED_LINES = f"""
SELECT line_item.*, customer_id, orders.created_at AS ordered_at, product_id
FROM line_item JOIN ({PLACED_ORDERS}) AS orders ON orders.id = order_id
LEFT JOIN product_variant ON product_variant.id = variant_id
"""

ORDER_SUMMARY = f"""
SELECT order_id, order_date, customer_id, distributor, mode, platform, total_amount, count(*) AS variants,
    count(DISTINCT product_id) AS products, {_SALES}
FROM ({ORDER_FACT})
GROUP BY ALL
"""

DAILY_PLATFORM_SALES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id) AS line_no FROM ({ORDER_FACT}) WHERE order_date IS NOT NULL
), daily AS (
    SELECT order_date::DATE AS order_day, platform, count(DISTINCT order_id) AS order_count,
        count(DISTINCT customer_id) AS retailers, {_SALES},
        (sum(total_amount) FILTER (line_no = 1))::DECIMAL(20, 2) AS order_total
    FROM numbered
    GROUP BY ALL
)
SELECT *, (
    SELECT sum(line_amount) FROM daily WHERE platform = today.platform AND today.order_day - order_day BETWEEN 0 AND 6
)::DECIMAL(20, 2) AS line_amount_7d
FROM daily AS today
"""

GEOGRAPHY_SALES_ROLLUP = f"""
SELECT (2 - grouping(province) - grouping(city))::INT AS depth, province, city, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS retailers, {_SALES}
FROM ({ORDER_FACT})
GROUP BY ROLLUP (province, city)
HAVING count(*) > 0
"""

_LEVELS = "category_level_1, category_level_2, category_level_3"

CATEGORY_SALES_ROLLUP = f"""
SELECT (3 - bit_count(grouping({_LEVELS})))::INT AS depth, {_LEVELS}, count(DISTINCT order_id) AS order_count,
    count(DISTINCT variant_id) AS variants, {_SALES}
FROM ({ORDER_FACT}) LEFT JOIN ({PRODUCT_CATALOG}) USING (variant_id)
GROUP BY ROLLUP ({_LEVELS})
HAVING count(*) > 0
"""

TOP_STYLES_BY_PROVINCE = f"""
WITH styles AS (
    SELECT province, {truncate_to_month("order_date")} AS order_month, style, {_SALES} FROM ({ORDER_FACT}) GROUP BY ALL
)
SELECT province, order_month,
    (row_number() OVER (PARTITION BY province, order_month ORDER BY line_amount DESC, style))::INT AS position,
    style, quantity, line_amount
FROM styles
WHERE province IS NOT NULL AND order_month IS NOT NULL AND style IS NOT NULL
QUALIFY position <= 5
"""

SIZE_MIX_BY_STYLE = f"""
WITH mix AS (
    SELECT {cleaned("ts_style")} AS style, {cleaned("description")} AS size, count(*) AS line_count,
        sum(quantity)::BIGINT AS quantity
    FROM line_item JOIN product_variant ON product_variant.id = variant_id JOIN product ON product.id = product_id
    WHERE quantity > 0 AND style IS NOT NULL
    GROUP BY ALL
)
SELECT *, quantity / sum(quantity) OVER (PARTITION BY style) AS share FROM mix
"""

PRODUCT_ABC_CLASSES = f"""
WITH selling AS (
    SELECT product_id, sum(unit_price * quantity) AS value
    FROM ({PLACED_LINES}) WHERE product_id IS NOT NULL GROUP BY ALL HAVING value > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS position, sum(value) OVER best_first AS so_far,
        sum(value) OVER () AS total
    FROM selling WINDOW best_first AS (ORDER BY value DESC, product_id)
)
SELECT product_id, {to_major_units("value")} AS line_amount, position, so_far / total AS cumulative_share,
    if((so_far - value) * 100 < total * 80, 'A', if((so_far - value) * 100 < total * 95, 'B', 'C')) AS abc_class
FROM ranked
"""

LAUNCH_SALES = f"""
SELECT product.id AS product_id, created_at AS launch_date,
    coalesce(sum(quantity) FILTER (ordered_at < created_at + INTERVAL 30 DAY), 0)::BIGINT AS quantity_30d,
    coalesce(sum(quantity) FILTER (ordered_at < created_at + INTERVAL 90 DAY), 0)::BIGINT AS quantity_90d,
    coalesce(sum(quantity), 0)::BIGINT AS quantity_total,
    count(DISTINCT customer_id) FILTER (ordered_at < created_at + INTERVAL 90 DAY) AS retailers_90d,
    min(ordered_at) AS first_sale_at
FROM product
LEFT JOIN ({PLACED_LINES}) AS sold ON sold.product_id = product.id AND quantity > 0 AND ordered_at >= created_at
WHERE created_at IS NOT NULL
GROUP BY product.id, created_at
"""

IDLE_VARIANTS = f"""
SELECT live.variant_id, live.product_id, max(ordered_at) AS last_ordered_at,
    ({SNAPSHOT}::DATE - last_ordered_at::DATE)::INT AS idle_days
FROM ({PRODUCT_CATALOG}) AS live
LEFT JOIN ({PLACED_LINES}) AS sold ON sold.variant_id = live.variant_id AND quantity > 0 AND ordered_at < {SNAPSHOT}
GROUP BY live.variant_id, live.product_id
HAVING last_ordered_at IS NULL OR last_ordered_at < '2024-04-02'
"""

_PRICE_POINTS = f"""
SELECT * FROM ({BASE_PRICE_ROWS}) WHERE variant_id IS NOT NULL AND created_at IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY variant_id, created_at)
"""

BASE_PRICE_HISTORY = f"""
WITH steps AS (
    SELECT variant_id, created_at AS valid_from, {to_major_units("amount")} AS price
    FROM ({_PRICE_POINTS}) WINDOW in_time AS (PARTITION BY variant_id ORDER BY created_at)
    QUALIFY row_number() OVER in_time = 1 OR amount IS DISTINCT FROM lag(amount) OVER in_time
)
SELECT variant_id, valid_from, lead(valid_from) OVER in_time AS valid_to, price,
    lag(price) OVER in_time AS previous_price
FROM steps WINDOW in_time AS (PARTITION BY variant_id ORDER BY valid_from)
"""

LINE_PRICE_AT_ORDER_TIME = f"""
SELECT line_item.id AS line_id, points.id AS price_id, {to_major_units("amount")} AS list_price,
    {to_major_units("unit_price")} AS charged_price, {to_major_units("(amount - unit_price) * quantity")} AS markdown
FROM line_item JOIN shop_order ON shop_order.id = order_id
ASOF LEFT JOIN ({_PRICE_POINTS}) AS points
    ON points.variant_id = line_item.variant_id AND shop_order.created_at >= points.created_at
"""


def _catalog_as_of_sql(as_of_date: str) -> str:
    return f"""
    SELECT product_variant.id AS variant_id, {to_major_units("amount")} AS price
    FROM product_variant JOIN product ON product.id = product_id
    LEFT JOIN ({latest_prices_sql(f"(created_at > '{as_of_date}') IS NOT TRUE")}) ON variant_id = product_variant.id
    WHERE (product.created_at > '{as_of_date}' OR product.deleted_at <= '{as_of_date}' OR product_variant.deleted_at <= '{as_of_date}')
        IS NOT TRUE
    """


CATALOG_CHANGES = f"""
SELECT variant_id,
    CASE WHEN earlier.variant_id IS NULL THEN 'added' WHEN later.variant_id IS NULL THEN 'removed'
        WHEN earlier.price IS DISTINCT FROM later.price THEN 'repriced' END AS change_type,
    earlier.price AS old_price, later.price AS new_price
FROM ({_catalog_as_of_sql("2024-01-01")}) AS earlier FULL JOIN ({_catalog_as_of_sql("2024-07-01")}) AS later USING (variant_id)
WHERE change_type IS NOT NULL
"""

DISCOUNT_ALLOCATION = f"""
WITH valued AS (
    SELECT id, order_id, discount AS whole, unit_price::HUGEINT * quantity AS value,
        sum(unit_price * quantity) OVER (PARTITION BY order_id) AS total
    FROM line_item JOIN ({SUM_DISCOUNTS}) ON reference_id = order_id
    WHERE unit_price * quantity > 0 AND discount > 0
), shared AS (
    SELECT *, whole * value // total AS share,
        whole - sum(whole * value // total) OVER (PARTITION BY order_id) AS spare,
        row_number() OVER (PARTITION BY order_id ORDER BY whole * value % total DESC, id) AS place
    FROM valued
)
SELECT id AS line_id, order_id, {to_major_units("value")} AS line_amount, {to_major_units("share + (place <= spare)::INT")} AS discount
FROM shared
"""

CART_CONVERSION_FUNNEL = f"""
WITH stages AS (
    SELECT {truncate_to_month("created_at")} AS created_month, {platform("context")} AS platform,
        EXISTS (FROM payment_session WHERE cart_id = cart.id) AS has_attempt,
        EXISTS (FROM ({PLACED_ORDERS}) WHERE cart_id = cart.id) AS has_order,
        EXISTS (FROM ({PLACED_ORDERS}) WHERE cart_id = cart.id AND delivered_at IS NOT NULL) AS has_delivery
    FROM cart
)
SELECT created_month, platform, count(*) AS carts, count(*) FILTER (has_attempt) AS attempted,
    count(*) FILTER (has_attempt AND has_order) AS ordered, count(*) FILTER (has_attempt AND has_delivery) AS delivered
FROM stages
GROUP BY ALL
"""

PAYMENT_MODE_BY_PLATFORM = f"""
WITH attempts AS (
    SELECT {truncate_to_month("sessions.created_at")} AS created_month, {cleaned(extract_json_field("data", "mode"))} AS mode,
        {platform("context")} AS platform, amount
    FROM ({PROVIDER_SESSIONS}) AS sessions LEFT JOIN cart ON cart.id = cart_id
)
SELECT created_month, mode, count(*) FILTER (platform = 'android') AS android,
    count(*) FILTER (platform = 'iphone') AS iphone, count(*) FILTER (platform = 'web') AS web,
    {to_major_units("coalesce(sum(amount), 0)")} AS amount
FROM attempts
GROUP BY ALL
"""

ORDER_STATUS_HISTORY = """
WITH marked AS (
    SELECT id, change_id, ts_order_status AS status, updated_at,
        row_number() OVER in_sequence = 1 OR status IS DISTINCT FROM lag(status) OVER in_sequence AS opens
    FROM (FROM shop_order UNION BY NAME FROM order_change)
    WINDOW in_sequence AS (PARTITION BY id ORDER BY change_id NULLS FIRST)
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY id ORDER BY change_id NULLS FIRST))::INT AS spell_no FROM marked
), spells AS (
    SELECT id, spell_no, status, count(*) AS versions, max(updated_at) FILTER (opens) AS valid_from
    FROM numbered GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY spell_no) AS valid_to,
    spell_no = max(spell_no) OVER (PARTITION BY id) AS is_current
FROM spells
"""

OPEN_ORDER_BACKLOG = f"""
WITH days AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-06-30', INTERVAL 1 DAY))::DATE AS report_day)
SELECT distributor.id AS distributor_id, report_day, count(*) AS open_orders,
    count(*) FILTER (report_day - created_at::DATE > 7) AS overdue_orders
FROM ({PLACED_ORDERS}) AS orders
JOIN days ON created_at::DATE <= report_day AND coalesce(shipped_at::DATE, 'infinity') > report_day
LEFT JOIN distributor ON distributor.id = orders.distributor_id
WHERE ts_order_status <> 'cancelled'
GROUP BY distributor.id, report_day
"""

DISTRIBUTOR_LEAD_TIMES = f"""
SELECT distributor_id, {cleaned("business_name")} AS distributor, count(*) AS order_count,
    avg(shipped_at::DATE + 1 - created_at::DATE) AS mean_dispatch_days,
    quantile_cont(delivered_at::DATE + 1 - created_at::DATE, 0.5) AS median_delivery_days,
    quantile_cont(delivered_at::DATE + 1 - created_at::DATE, 0.9) AS p90_delivery_days
FROM shop_order JOIN distributor ON distributor.id = distributor_id
WHERE shipped_at BETWEEN created_at AND delivered_at
GROUP BY ALL
"""

RETAILER_ACTIVITY = f"""
SELECT customer_id, ({SNAPSHOT}::DATE - max(created_at)::DATE)::INT AS recency_days,
    count(DISTINCT orders.id) AS order_count, {to_major_units("coalesce(sum(unit_price * quantity), 0)")} AS line_amount
FROM ({PLACED_ORDERS}) AS orders LEFT JOIN line_item ON order_id = orders.id
WHERE created_at < {SNAPSHOT} AND customer_id IN (SELECT id FROM shop_customer)
GROUP BY customer_id
"""

RETAILER_RFM = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY line_amount) - 1) // count(*) OVER ())::INT AS monetary_score
FROM ({RETAILER_ACTIVITY})
"""

RETAILER_COHORT_RETENTION = f"""
WITH orders AS (
    SELECT customer_id, {truncate_to_month("created_at")} AS order_month,
        min(order_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM ({PLACED_ORDERS}) WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM orders GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
    count(DISTINCT customer_id) AS active_retailers, count(*) AS order_count, cohort_size,
    active_retailers / cohort_size AS retention
FROM orders JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
"""
