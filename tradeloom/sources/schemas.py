"""Declared schemas of the source tables. Amounts are in hundredths of a currency unit and timestamps are in UTC."""

_ORDER_COLUMNS = (
    "id string, display_id bigint, created_at timestamp_ntz, updated_at timestamp_ntz, shipped_at timestamp_ntz, "
    "delivered_at timestamp_ntz, customer_id string, billing_address struct<city: string, province: string>, "
    "distributor_id string, cart_id string, ts_order_status string"
)
_LINE_COLUMNS = "id string, order_id string, variant_id string, description string, quantity int, unit_price bigint"
_PAYMENT_COLUMNS = "id string, cart_id string, provider_id string, amount bigint, data string, created_at timestamp_ntz"
_VARIANT_COLUMNS = (
    "id string, product_id string, title string, deleted_at timestamp_ntz"
)

SOURCE_SCHEMAS = {
    "shop_order": _ORDER_COLUMNS,
    "order_change": f"change_id bigint, {_ORDER_COLUMNS}, arrived_at timestamp_ntz",
    "shop_customer": "id string, first_name string, phone string, ts_pincode string",
    "distributor": "id string, business_name string",
    "payment_session": _PAYMENT_COLUMNS,
    "line_item": _LINE_COLUMNS,
    "product_variant": _VARIANT_COLUMNS,
    "product": (
        "id string, ts_style string, title string, created_at timestamp_ntz, deleted_at timestamp_ntz, "
        "category_ids array<string>"
    ),
    "cart": "id string, context string, created_at timestamp_ntz",
    "loyalty_ledger": "reference_id string, discount_value bigint, created_at timestamp_ntz",
    "money_amount": (
        "id string, variant_id string, amount bigint, currency_code string, created_at timestamp_ntz, "
        "region_id string, price_list_id string, min_quantity int"
    ),
    "product_category": "id string, handle string",
    "line_item_change": f"change_id bigint, {_LINE_COLUMNS}, removed boolean, arrived_at timestamp_ntz",
    "payment_change": f"change_id bigint, {_PAYMENT_COLUMNS}, arrived_at timestamp_ntz",
    "variant_change": f"change_id bigint, {_VARIANT_COLUMNS}, arrived_at timestamp_ntz",
    "dimension_change": (
        "change_id bigint, source_table string, id string, first_name string, phone string, ts_pincode string, "
        "business_name string, ts_style string, title string, created_at timestamp_ntz, deleted_at timestamp_ntz, "
        "category_ids array<string>, arrived_at timestamp_ntz"
    ),
}

# The two batch syncs read every table except the change feeds. The order sync needs neither prices nor categories.
SYNCED_TABLES = tuple(name for name in SOURCE_SCHEMAS if not name.endswith("_change"))
ORDER_TABLES = tuple(
    name for name in SYNCED_TABLES if name not in ("money_amount", "product_category")
)
CATALOG_TABLES = ("product", "product_variant", "money_amount", "product_category")

# Maps each table to its change feed. A shared feed identifies the table in its source_table column.
CHANGE_FEED_TABLES = {
    "shop_order": "order_change",
    "line_item": "line_item_change",
    "payment_session": "payment_change",
    "product_variant": "variant_change",
    "shop_customer": "dimension_change",
    "distributor": "dimension_change",
    "product": "dimension_change",
}

# Join keys for each order-related table: (column in that table, column in the order table).
ORDER_JOIN_KEYS = {
    "line_item": ("order_id", "id"),
    "loyalty_ledger": ("reference_id", "id"),
    "payment_session": ("cart_id", "cart_id"),
    "cart": ("id", "cart_id"),
    "shop_customer": ("id", "customer_id"),
}

# Tables whose inserts affect an order's total.
PAYMENT_TABLES = ("payment_session", "loyalty_ledger")
