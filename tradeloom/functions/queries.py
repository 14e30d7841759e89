"""Queries that apply each column expression to its source table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr

from tradeloom.functions import documents, money, text, times
from tradeloom.functions.numbers import is_number
from tradeloom.plans.catalog import CATEGORY_LEVELS
from tradeloom.plans.order_lines import (
    cart_platforms,
    join_discounts,
    join_payments,
    provider_payments,
)
from tradeloom.sources.shop import open_shop, read_table


def day_after(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order's dispatch and delivery dates: the day after it was shipped and delivered, in UTC."""
    return read_table(spark, source_dir, "shop_order").select(
        col("display_id").alias("order_id"),
        times.day_after(col("shipped_at")).alias("dispatch_date"),
        times.day_after(col("delivered_at")).alias("delivered_date"),
    )


def day_after_in_zone(
    spark: SparkSession, source_dir: str, zone: str = "+05:30"
) -> DataFrame:
    """Return dispatch and delivery dates in the given time zone, flagging orders where either differs from UTC."""
    timestamps = [col("shipped_at"), col("delivered_at")]
    local_dates = [times.day_after(timestamp, zone) for timestamp in timestamps]
    utc_dates = [times.day_after(timestamp) for timestamp in timestamps]
    return read_table(spark, source_dir, "shop_order").select(
        col("display_id").alias("order_id"),
        local_dates[0].cast("timestamp_ntz").alias("dispatch_date"),
        local_dates[1].cast("timestamp_ntz").alias("delivered_date"),
        (
            ~local_dates[0].eqNullSafe(utc_dates[0])
            | ~local_dates[1].eqNullSafe(utc_dates[1])
        ).alias("differs_from_utc"),
    )


def line_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order line's amount in major units."""
    amount = money.line_amount(col("unit_price"), col("quantity"))
    return read_table(spark, source_dir, "line_item").select(
        "id", amount.alias("line_item_amount")
    )


def gross_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return payment plus loyalty discount for each order and each payment session of its cart."""
    shop = open_shop(spark, source_dir)
    orders_df = join_discounts(shop["shop_order"], shop["loyalty_ledger"])
    total = money.gross_total(col("paid"), col("discount")).alias("total_amount")
    return join_payments(orders_df, provider_payments(shop["payment_session"])).select(
        "id", "session_id", total
    )


def minor_to_major(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert each stored price to major units."""
    price = money.minor_to_major(col("amount")).alias("price")
    return read_table(spark, source_dir, "money_amount").select("id", price)


def round_money(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare gateway-reported amounts, rounded to two decimal places, with the stored payment amounts."""
    sessions_df = read_table(spark, source_dir, "payment_session")
    reported_df = sessions_df.withColumn(
        "reported", documents.json_number_text(col("data"), "amount")
    )
    amounts_df = reported_df.where(is_number(col("reported"))).select(
        "id",
        money.parse_money(col("reported")).alias("gateway_amount"),
        money.minor_to_major(col("amount")).alias("stored_amount"),
    )
    return amounts_df.withColumn(
        "difference", expr("gateway_amount - stored_amount").cast(money.MONEY)
    )


def json_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the raw payment mode from each gateway response."""
    mode = documents.json_text(col("data"), "mode").alias("mode")
    return read_table(spark, source_dir, "payment_session").select("id", mode)


def classify_platform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each cart by client platform."""
    return cart_platforms(read_table(spark, source_dir, "cart")).select(
        "cart_id", "platform"
    )


def split_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each category's first three path segments and its product link count."""
    shop = open_shop(spark, source_dir)
    link_counts_df = (
        shop["product"]
        .select(explode("category_ids").alias("id"))
        .groupBy("id")
        .agg(count("*").alias("links"))
    )
    level_columns = dict(zip(CATEGORY_LEVELS, text.split_levels(col("handle"))))
    return (
        shop["product_category"]
        .withColumns(level_columns)
        .join(link_counts_df, "id", "left")
        .fillna(0, "links")
    )
