"""Audits of order fact values that satisfy the business rules but may be misleading."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct, when

from tradeloom.functions.documents import json_text
from tradeloom.functions.money import minor_to_major
from tradeloom.functions.numbers import sum_or_zero
from tradeloom.functions.text import DEFAULT_PLATFORM, classify_platform, clean_text
from tradeloom.functions.times import month_start
from tradeloom.plans.order_lines import join_payments, placed_orders, provider_sessions
from tradeloom.plans.rules import DEFAULT_RULES, ShopRules
from tradeloom.sources.shop import Shop

# Patterns that identify a mobile device anywhere in a user agent string.
DEVICE_PATTERNS = (
    ("%okhttp%", "android"),
    ("%android%", "android"),
    ("%iphone%", "iphone"),
)

# Matches null placeholders (case-insensitive) and leading or trailing invisible characters.
_SUSPECT_TEXT = r"\A(?i:nan|none|null)\z|\A\p{Cf}|\p{Cf}\z"


def cleaning_impact(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count values that are trimmed, nulled or still suspect after cleaning, per text column with non-null values."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "raw").where(
        "raw IS NOT NULL"
    )
    grouped_by_column = unpivoted_df.withColumn(
        "cleaned", clean_text(col("raw"))
    ).groupBy("column_name")
    return grouped_by_column.agg(
        count("*").alias("filled"),
        count_if(col("cleaned") != col("raw")).alias("trimmed"),
        count_if(isnull("cleaned")).alias("nulled"),
        count_if(col("cleaned").rlike(_SUSPECT_TEXT)).alias("suspect"),
    )


def phones_counted_as_web(
    carts_df: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Count carts classified as ``web`` per month, and how many of them have a mobile user agent."""
    user_agent = col("user_agent")
    user_agents_df = carts_df.withColumn(
        "user_agent", json_text(col("context"), "user_agent")
    )
    is_web = classify_platform(user_agent, rules.platform_patterns) == DEFAULT_PLATFORM
    devices_df = user_agents_df.withColumn(
        "device", when(is_web, classify_platform(user_agent, DEVICE_PATTERNS))
    )
    return devices_df.groupBy(
        month_start(col("created_at")).alias("created_month")
    ).agg(
        count("device").alias("web_carts"),
        count_if(col("device") == "android").alias("on_android"),
        count_if(col("device") == "iphone").alias("on_iphone"),
    )


def failed_last_payments(shop: Shop, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Return placed orders whose total and payment mode come from a failed attempt, with the last success, if any."""
    sessions_df = provider_sessions(shop["payment_session"], rules)
    attempt = struct("id", "amount", "status")
    grouped_by_cart = sessions_df.withColumn(
        "status", json_text(col("data"), "status")
    ).groupBy("cart_id")
    attempts_df = grouped_by_cart.agg(
        F.max(attempt).alias("last"),
        F.max(when(col("status") == "success", attempt)).alias("successful"),
    )
    return join_payments(
        placed_orders(shop["shop_order"], rules),
        attempts_df.where("last.status = 'failure'"),
    ).select(
        col("display_id").alias("order_id"),
        col("last.id").alias("failed_session_id"),
        minor_to_major(col("last.amount")).alias("failed_amount"),
        col("successful.id").alias("successful_session_id"),
        minor_to_major(col("successful.amount")).alias("successful_amount"),
    )


def late_discounts(shop: Shop, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Return placed orders with loyalty entries after their last update, which an order-only watermark can miss."""
    orders_df = placed_orders(shop["shop_order"], rules).selectExpr(
        "id AS reference_id", "display_id", "updated_at"
    )
    late_entries_df = (
        shop["loyalty_ledger"]
        .join(orders_df, "reference_id")
        .where("created_at > updated_at")
    )
    return late_entries_df.groupBy(
        col("display_id").alias("order_id"), "updated_at"
    ).agg(
        count("*").alias("bookings"),
        minor_to_major(sum_or_zero("discount_value")).alias("discount"),
        F.max("created_at").alias("last_booked_at"),
    )
