"""Queries that apply each operator to its intended source table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tradeloom.functions.documents import json_number_text, json_text
from tradeloom.operators import cleaning, dedup, filters, keyed
from tradeloom.plans import catalog, order_lines
from tradeloom.plans.rules import START_OF_HISTORY
from tradeloom.sources.shop import open_shop, read_table, get_table_path

ORDER_STATUSES = [
    "not placed",
    "payment pending",
    "placed",
    "shipped",
    "delivered",
    "cancelled",
    "returned",
]


def exclude_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders whose status counts as placed."""
    return order_lines.placed_orders(
        read_table(spark, source_dir, "shop_order")
    ).select("id", "ts_order_status")


def keep_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return payment sessions for the shop's payment provider."""
    sessions = read_table(spark, source_dir, "payment_session")
    return order_lines.provider_sessions(sessions).select("id", "cart_id", "amount")


def exclude_sentinel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customers whose postal code qualifies their orders for the fact table."""
    return order_lines.trading_customers(read_table(spark, source_dir, "shop_customer"))


def changed_since(
    spark: SparkSession, source_dir: str, since: datetime = START_OF_HISTORY
) -> DataFrame:
    """Return orders updated strictly after the ``since`` watermark."""
    return filters.filter_changed_since(
        read_table(spark, source_dir, "shop_order"), since
    ).select("id", "updated_at")


def base_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return prices that are not restricted by region, price list or minimum quantity."""
    prices = catalog.base_prices(read_table(spark, source_dir, "money_amount"))
    return prices.select("id", "variant_id", "amount", "currency_code", "created_at")


def live_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return variants that are not soft-deleted."""
    return filters.exclude_soft_deleted(
        read_table(spark, source_dir, "product_variant")
    ).drop("deleted_at")


def latest_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest base price for each variant."""
    prices = catalog.current_prices(read_table(spark, source_dir, "money_amount"))
    return prices.select("variant_id", "id", "amount", "created_at")


def dedup_keep_last(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate line items by order and variant, keeping the highest id."""
    return dedup.latest_per_key(
        read_table(spark, source_dir, "line_item"), order_lines.ORDER_KEY, ["id"]
    )


def match_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order id in the snapshot, flagged as ``stale`` if it appears in the change feed."""
    shop = open_shop(spark, source_dir)
    stale, unchanged = keyed.match_keys(
        shop["shop_order"], shop["order_change"].select("id").distinct(), ["id"]
    )
    return stale.select("id", lit(True).alias("stale")).union(
        unchanged.select("id", lit(False))
    )


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the (order, variant) pairs in the line items that would violate the fact table's primary key."""
    return keyed.key_violations(
        read_table(spark, source_dir, "line_item"), order_lines.ORDER_KEY
    )


def normalize_column_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders per distributor, pivoted by status, with column names normalized to need no quoting."""
    orders = read_table(spark, source_dir, "shop_order")
    status_counts = (
        orders.groupBy("distributor_id")
        .pivot("ts_order_status", ORDER_STATUSES)
        .count()
    )
    return cleaning.normalize_column_names(status_counts).fillna(0)


def clean_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the free-text size of each line item."""
    lines = read_table(spark, source_dir, "line_item").selectExpr(
        "id", "description AS size"
    )
    return cleaning.clean_strings(lines, ["size"])


def coerce_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the amount in each gateway response, both raw and as an exact decimal."""
    return cleaning.coerce_numeric(
        _extract_gateway_field(spark, source_dir, "amount", "raw_amount"), ["amount"]
    )


def coerce_utc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the timestamp in each gateway response, both raw and converted to UTC."""
    return cleaning.coerce_utc(
        _extract_gateway_field(spark, source_dir, "added_on", "raw_time"), ["added_on"]
    )


def nan_to_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the amount in each gateway response as a double, replacing NaN with null."""
    amounts = _extract_gateway_field(spark, source_dir, "amount", "raw_amount")
    return cleaning.nan_to_null(
        amounts.withColumn("amount", col("amount").try_cast("double"))
    )


def clean_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the full cleaning profile to the raw order-line extract, keeping rows with a null key."""
    profile = order_lines.ORDER_CLEANING
    extract = order_lines.order_lines(
        open_shop(spark, source_dir), carry=profile.last_by
    )
    return cleaning.clean_table(extract, profile).drop(*profile.last_by)


def conform_types(
    spark: SparkSession, source_dir: str, table: str = "lineitem"
) -> DataFrame:
    """Read a table with no declared schema and cast its columns to the warehouse's five types."""
    return cleaning.conform_types(spark.read.parquet(get_table_path(source_dir, table)))


def _extract_gateway_field(
    spark: SparkSession, source_dir: str, key: str, raw_column: str
) -> DataFrame:
    sessions = read_table(spark, source_dir, "payment_session")
    extractor = json_number_text if key == "amount" else json_text
    return sessions.select(
        "id", extractor(col("data"), key).alias(raw_column)
    ).withColumn(key, col(raw_column))
