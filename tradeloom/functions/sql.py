"""Reference DuckDB SQL for this package's queries, used by the tests, and helpers that build its expressions."""

_WHITESPACE_PATTERN = r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def to_major_units(minor_units: str, precision: int = 20) -> str:
    return f"(({minor_units})::DECIMAL(20, 0) * 0.01)::DECIMAL({precision}, 2)"


def cleaned(text: str) -> str:
    return f"nullif(nullif(nullif(regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g'), ''), 'nan'), 'None')"


def extract_json_field(document: str, key: str) -> str:
    return f"(CASE WHEN json_valid({document}) THEN json_extract_string({document}, '$.{key}') END)"


def platform(context: str) -> str:
    user_agent = f"lower({extract_json_field(context, 'user_agent')})"
    return f"if(starts_with({user_agent}, 'okhttp'), 'android', if({user_agent} = 'iphone', 'iphone', 'web'))"


def is_number(text: str) -> str:
    return rf"regexp_full_match(trim({text}, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"


def truncate_to_month(timestamp: str) -> str:
    return f"date_trunc('month', {timestamp})::DATE"


def levels(handle: str) -> str:
    segments = f"string_split({handle} || '//', '/')"
    return ", ".join(
        f"{segments}[{depth}] AS category_level_{depth}" for depth in (1, 2, 3)
    )


DAY_AFTER = """
SELECT display_id AS order_id, shipped_at::DATE + 1 AS dispatch_date, delivered_at::DATE + 1 AS delivered_date
FROM shop_order
"""

DAY_AFTER_IN_ZONE = """
SELECT display_id AS order_id,
    ((shipped_at + INTERVAL 330 MINUTE)::DATE + 1)::TIMESTAMP AS dispatch_date,
    ((delivered_at + INTERVAL 330 MINUTE)::DATE + 1)::TIMESTAMP AS delivered_date,
    coalesce(shipped_at::TIME >= '18:30:00' OR delivered_at::TIME >= '18:30:00', false) AS differs_from_utc
FROM shop_order
"""

LINE_AMOUNT = f"SELECT id, {to_major_units('unit_price * quantity', 11)} AS line_item_amount FROM line_item"

GROSS_TOTAL = f"""
WITH orders AS (
    SELECT *, (SELECT coalesce(sum(discount_value), 0) FROM loyalty_ledger WHERE reference_id = id) AS discount
    FROM shop_order
)
SELECT orders.id, sessions.id AS session_id, {to_major_units("coalesce(amount, 0) + discount", 11)} AS total_amount
FROM orders JOIN payment_session AS sessions USING (cart_id)
WHERE provider_id = 'payu'
"""

MINOR_TO_MAJOR = f"SELECT id, {to_major_units('amount')} AS price FROM money_amount"

ROUND_MONEY = f"""
WITH replies AS (SELECT id, amount, {extract_json_field("data", "amount")} AS reported FROM payment_session)
SELECT id, TRY_CAST(reported AS DECIMAL(11, 2)) AS gateway_amount, {to_major_units("amount")} AS stored_amount,
    (gateway_amount - stored_amount)::DECIMAL(20, 2) AS difference
FROM replies
WHERE {is_number("reported")}
"""

JSON_TEXT = (
    f"SELECT id, {extract_json_field('data', 'mode')} AS mode FROM payment_session"
)

CLASSIFY_PLATFORM = f"SELECT id AS cart_id, {platform('context')} AS platform FROM cart"

SPLIT_LEVELS = f"""
WITH links AS (SELECT unnest(category_ids) AS category_id FROM product)
SELECT id, handle, {levels("handle")}, (SELECT count(*) FROM links WHERE category_id = id) AS links
FROM product_category
"""
