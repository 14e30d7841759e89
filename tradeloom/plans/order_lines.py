"""Build the order-line fact from orders and their retailer, payment, discount, product, location and platform.

Order-level (header) columns are joined, derived and cleaned before the line join fans out the rows. Line-level columns
are joined before the header join widens them. The required JSON fields are extracted before any shuffle.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tradeloom.folders import ScratchFolder
from tradeloom.functions.documents import json_text
from tradeloom.functions.money import gross_total, line_amount
from tradeloom.functions.text import classify_platform
from tradeloom.functions.times import day_after
from tradeloom.operators.cleaning import CleaningProfile, clean_strings, clean_values
from tradeloom.operators.dedup import latest_per_key
from tradeloom.operators.filters import (
    filter_changed_since,
    exclude_values,
    filter_by_value,
)
from tradeloom.operators.joins import expand_children, join_lookup, skew_join
from tradeloom.plans.rules import DEFAULT_RULES, START_OF_HISTORY, ShopRules
from tradeloom.sources.shop import Shop

ORDER_KEY = ("order_id", "variant_id")

# Schema of the stored fact table, in column order.
ORDER_COLUMNS = {
    "order_id": "bigint",
    "order_date": "timestamp_ntz",
    "dispatch_date": "timestamp_ntz",
    "delivered_date": "timestamp_ntz",
    "customer_id": "string",
    "retailer_name": "string",
    "contact": "string",
    "style": "string",
    "variant_id": "string",
    "product_id": "string",
    "size": "string",
    "quantity": "bigint",
    "distributor": "string",
    "line_item_amount": "decimal(11,2)",
    "total_amount": "decimal(11,2)",
    "mode": "string",
    "city": "string",
    "province": "string",
    "ts_pincode": "string",
    "platform": "string",
}

# IDs, the phone number and the postal code are deliberately excluded from string cleaning.
ORDER_CLEANING = CleaningProfile(
    numbers=("quantity", "line_item_amount", "total_amount"),
    times=("order_date", "dispatch_date", "delivered_date"),
    texts=(
        "city",
        "province",
        "retailer_name",
        "distributor",
        "platform",
        "style",
        "size",
        "mode",
    ),
    key=ORDER_KEY,
    last_by=("updated_at", "line_id", "session_id"),
)


def order_lines(
    shop: Shop,
    since: datetime = START_OF_HISTORY,
    rules: ShopRules = DEFAULT_RULES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the raw extract, with one uncleaned row per qualifying order, cart payment and line.

    An order qualifies if it was updated after ``since``, is placed, has a retailer with a non-null, non-excluded postal
    code and has a payment with the configured provider. Orders without lines are retained. ``total_amount`` is an
    order-level value repeated on each row. ``carry`` lists passthrough columns, such as ``updated_at`` or ``line_id``.
    """
    headers = build_order_headers(
        shop, provider_payments(shop["payment_session"], rules), since, rules
    )
    return with_lines(headers, enrich_lines(shop), shop).select(*ORDER_COLUMNS, *carry)


def cleaned_order_lines(
    shop: Shop, since: datetime = START_OF_HISTORY, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Return the cleaned extract with the latest row per order and variant. Duplicates are dropped, not summed."""
    # Only a cart's latest payment survives deduplication, so drop the others early to avoid join fan-out.
    headers = build_order_headers(
        shop, latest_payments(shop["payment_session"], rules), since, rules
    )
    cleaned_lines = with_cleaned_lines(headers, enrich_lines(shop), shop)
    return latest_per_key(cleaned_lines, ORDER_KEY, ORDER_CLEANING.last_by).select(
        *ORDER_COLUMNS
    )


def build_order_fact(
    shop: Shop,
    since: datetime = START_OF_HISTORY,
    rules: ShopRules = DEFAULT_RULES,
    extract: Callable[[Shop, datetime, ShopRules], DataFrame] = cleaned_order_lines,
) -> DataFrame:
    """Return the rows that a sync from ``since`` would load. By default, nothing is written.

    When reading all columns, an equivalent staged ``extract``, such as ``order_batch``, shuffles far less data.
    """
    return (
        extract(shop, since, rules)
        .where("variant_id IS NOT NULL")
        .select(*ORDER_COLUMNS)
    )


def build_order_headers(
    shop: Shop, payments: DataFrame, since: datetime, rules: ShopRules
) -> DataFrame:
    """Return the order-level fact columns, with one row per qualifying order and cart payment."""
    orders = join_discounts(
        placed_orders(filter_changed_since(shop["shop_order"], since), rules),
        shop["loyalty_ledger"],
    )
    total = gross_total(col("paid"), col("discount"))
    return enrich_orders(orders, shop, payments, rules).withColumn(
        "total_amount", total
    )


def enrich_orders(
    orders: DataFrame, shop: Shop, payments: DataFrame, rules: ShopRules
) -> DataFrame:
    """Add the header columns to placed orders, including ``paid`` but not the discount or total."""
    joined = (
        join_payments(orders, join_platform(payments, shop["cart"], rules))
        .transform(join_customer, shop["shop_customer"], rules)
        .transform(join_place, shop["distributor"])
    )
    derived_columns = {
        "order_id": col("display_id"),
        "order_date": col("created_at"),
        "dispatch_date": day_after(col("shipped_at"), rules.zone),
        "delivered_date": day_after(col("delivered_at"), rules.zone),
    }
    return joined.withColumns(derived_columns)


def enrich_lines(
    shop: Shop, staging: ScratchFolder | None = None, partition_by: str | None = None
) -> DataFrame:
    return join_variant_product(
        shop["line_item"],
        shop["product_variant"],
        shop["product"],
        staging,
        partition_by,
    )


def with_lines(
    headers: DataFrame, lines: DataFrame, shop: Shop, handle_skew: bool = True
) -> DataFrame:
    """Join ``build_order_headers`` rows to their ``enrich_lines`` rows and derive the remaining fact columns."""
    derived_columns = {
        "size": col("description"),
        "quantity": col("quantity").cast("bigint"),
        "line_item_amount": line_amount(col("unit_price"), col("quantity")),
    }
    return join_lines(headers, lines, shop, handle_skew).withColumns(derived_columns)


def with_cleaned_lines(
    headers: DataFrame, lines: DataFrame, shop: Shop, handle_skew: bool = True
) -> DataFrame:
    """Apply ``with_lines`` and clean the values. Headers are cleaned before the join to avoid per-line work."""
    joined = with_lines(clean_values(headers, ORDER_CLEANING), lines, shop, handle_skew)
    return clean_strings(joined, set(ORDER_CLEANING.texts) - set(headers.columns))


def placed_orders(orders: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Return orders whose status is neither null nor in ``rules.unplaced_statuses``."""
    return exclude_values(orders, "ts_order_status", rules.unplaced_statuses)


def trading_customers(
    customers: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Return customers whose postal code is neither null nor the excluded code."""
    return exclude_values(customers, "ts_pincode", [rules.excluded_postal_code])


def provider_sessions(
    sessions: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    return filter_by_value(sessions, "provider_id", rules.payment_provider)


def provider_payments(
    sessions: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Select the columns the fact needs from the configured provider's payment attempts."""
    return provider_sessions(sessions, rules).select(
        "cart_id",
        col("id").alias("session_id"),
        col("amount").alias("paid"),
        json_text(col("data"), "mode").alias("mode"),
    )


def latest_payments(sessions: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Return the ``provider_payments`` row with the highest session ID for each cart."""
    return latest_per_key(
        provider_payments(sessions, rules), ["cart_id"], ["session_id"]
    )


def cart_platforms(carts: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Return each cart's ``cart_id``, ``created_at`` and the ``platform`` derived from its user agent."""
    user_agents = carts.withColumn(
        "user_agent", json_text(col("context"), "user_agent")
    )
    platform = classify_platform(col("user_agent"), rules.platform_patterns)
    return user_agents.select(
        col("id").alias("cart_id"), "created_at", platform.alias("platform")
    )


def sum_discounts(ledger: DataFrame) -> DataFrame:
    """Sum the loyalty ``discount`` per ``reference_id`` in minor units; null if all its ledger values are null."""
    return ledger.groupBy("reference_id").agg(F.sum("discount_value").alias("discount"))


def join_discounts(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    return skew_join(
        orders,
        sum_discounts(ledger).withColumnRenamed("reference_id", "id"),
        "id",
        "left",
    )


def join_customer(
    orders: DataFrame, customers: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Join retailer details, dropping orders with no match in ``trading_customers``."""
    retailers = trading_customers(customers, rules).selectExpr(
        "id AS customer_id",
        "first_name AS retailer_name",
        "phone AS contact",
        "ts_pincode",
    )
    return orders.join(retailers, "customer_id")


def join_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per order and cart payment, dropping orders without a payment."""
    return skew_join(orders, payments, "cart_id")


def join_platform(
    df: DataFrame, carts: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Add the ``platform`` of each row's cart, treating a missing cart as a null user agent."""
    default_platform = classify_platform(
        lit(None).cast("string"), rules.platform_patterns
    )
    joined = df.join(cart_platforms(carts, rules).drop("created_at"), "cart_id", "left")
    return joined.withColumn("platform", coalesce("platform", default_platform))


def join_place(orders: DataFrame, distributors: DataFrame) -> DataFrame:
    """Add ``city``, ``province`` and ``distributor``, with nulls where the address or distributor is missing."""
    distributor_names = distributors.selectExpr(
        "id AS distributor_id", "business_name AS distributor"
    )
    return orders.join(distributor_names, "distributor_id", "left").select(
        "*", "billing_address.*"
    )


def join_variant_product(
    lines: DataFrame,
    variants: DataFrame,
    products: DataFrame,
    staging: ScratchFolder | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Add product and style to lines without filtering soft deletes. Unmatched variant and product IDs become null.

    With a ``staging`` folder, lines of the most frequent variants (hot keys) are shuffled only by ``partition_by``.
    """
    styles = products.selectExpr(
        "id AS product_link", "id AS product_id", "ts_style AS style"
    )
    variant_keys = variants.selectExpr(
        "id AS variant_link", "id AS variant_id", "product_id AS product_link"
    )
    variant_lookup = variant_keys.join(styles, "product_link", "left").drop(
        "product_link"
    )
    keyed_lines = lines.withColumnRenamed("variant_id", "variant_link")
    return join_lookup(
        keyed_lines, variant_lookup, "variant_link", staging, partition_by
    ).drop("variant_link")


def join_lines(
    orders: DataFrame, lines: DataFrame, shop: Shop, handle_skew: bool = True
) -> DataFrame:
    """Join orders to their lines. An order with no lines in the source gets one row with null line columns.

    With ``handle_skew``, one order can span several tasks. Otherwise, lines partitioned by order need no extra shuffle.
    """
    keyed_lines = lines.withColumnRenamed("id", "line_id").withColumnRenamed(
        "order_id", "id"
    )
    if not handle_skew:
        return orders.dropna(subset="id").join(keyed_lines, "id", "left")
    return expand_children(
        orders,
        keyed_lines,
        "id",
        shop["shop_order"],
        shop["line_item"].selectExpr("order_id AS id"),
    )
