"""Reports on price history and the prices actually charged on order lines."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, least, max_by, struct, when

from tradeloom.functions.money import minor_to_major
from tradeloom.functions.numbers import floor_divide
from tradeloom.functions.times import utc_literal
from tradeloom.operators.dedup import latest_per_key
from tradeloom.operators.joins import skew_join
from tradeloom.operators.ordered import as_of_join, ordered_groups
from tradeloom.plans.catalog import base_prices, join_variants, price_recency_ordering
from tradeloom.plans.order_lines import sum_discounts
from tradeloom.plans.sales import line_value
from tradeloom.sources.shop import Shop
from tradeloom.workspace import materialize


def price_points(prices: DataFrame) -> DataFrame:
    """Deduplicate base prices by variant and timestamp, keeping the highest price ID and dropping null keys."""
    valid_prices = base_prices(prices).where(
        "variant_id IS NOT NULL AND created_at IS NOT NULL"
    )
    points = valid_prices.selectExpr(
        "variant_id", "created_at", "id AS price_id", "amount"
    )
    return latest_per_key(points, ["variant_id", "created_at"], ["price_id"])


def base_price_history(prices: DataFrame) -> DataFrame:
    """Return each variant's base prices as contiguous validity intervals, merging consecutive equal amounts."""
    intervals = (
        ordered_groups(price_points(prices), ["variant_id"], ["created_at"])
        .where_changed("amount")
        .with_previous("previous", "amount")
        .with_next("next", "created_at")
        .result()
    )
    return intervals.select(
        "variant_id",
        col("created_at").alias("valid_from"),
        col("next.created_at").alias("valid_to"),
        minor_to_major(col("amount")).alias("price"),
        minor_to_major(col("previous.amount")).alias("previous_price"),
    )


def line_price_at_order_time(shop: Shop) -> DataFrame:
    """Compare each line's charged price with the base price as of order creation."""
    lines = shop["line_item"].join(
        shop["shop_order"].selectExpr("id AS order_id", "created_at"), "order_id"
    )
    sales = lines.selectExpr(
        "id AS line_id", "variant_id", "created_at", "unit_price", "quantity"
    )
    return as_of_join(
        sales, price_points(shop["money_amount"]), "variant_id", "created_at", "line_id"
    ).select(
        "line_id",
        "price_id",
        minor_to_major(col("amount")).alias("list_price"),
        minor_to_major(col("unit_price")).alias("charged_price"),
        minor_to_major(expr("(amount - unit_price) * quantity")).alias("markdown"),
    )


def catalog_changes(shop: Shop, start: datetime, end: datetime) -> DataFrame:
    """Return the catalogue variants that were ``added``, ``removed`` or ``repriced`` between two timestamps."""

    def existed_at(as_of: datetime) -> Column:
        return isnull("created_at") | (col("created_at") <= utc_literal(as_of))

    def is_listed_at(as_of: datetime) -> Column:
        deleted_at = least("deleted_at", "variant_deleted_at")
        return existed_at(as_of) & (
            deleted_at.isNull() | (deleted_at > utc_literal(as_of))
        )

    def amount_at(as_of: datetime) -> Column:
        return max_by(
            "amount", when(existed_at(as_of), struct(*price_recency_ordering()))
        )

    per_variant = base_prices(shop["money_amount"]).groupBy("variant_id")
    amounts = per_variant.agg(
        amount_at(start).alias("old_amount"), amount_at(end).alias("new_amount")
    )
    variants = join_variants(shop["product"], shop["product_variant"]).join(
        amounts, "variant_id", "left"
    )
    was_listed = is_listed_at(start)
    is_listed = is_listed_at(end)
    change_type = (
        when(is_listed & ~was_listed, "added")
        .when(was_listed & ~is_listed, "removed")
        .when(is_listed & ~col("old_amount").eqNullSafe(col("new_amount")), "repriced")
    )
    return variants.select(
        "variant_id",
        change_type.alias("change_type"),
        when(was_listed, minor_to_major(col("old_amount"))).alias("old_price"),
        when(is_listed, minor_to_major(col("new_amount"))).alias("new_price"),
    ).dropna(subset="change_type")


def allocate_discounts(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Allocate each order's loyalty discount pro rata by line value, so that the shares sum exactly to the discount.

    Uses the largest remainder method: round each share down, then assign leftover minor units by descending remainder.
    """
    line_values = lines.select(
        col("id").alias("line_id"), "order_id", line_value().alias("value")
    ).where("value > 0")
    discounts = (
        sum_discounts(ledger)
        .where("discount > 0")
        .withColumnRenamed("reference_id", "order_id")
    )
    orders = (
        line_values.groupBy("order_id")
        .agg(F.sum("value").alias("order_value"))
        .join(discounts, "order_id")
    )

    numerator = col("discount").cast("decimal(19,0)") * col("value").cast(
        "decimal(19,0)"
    )
    remainder = numerator % col("order_value")
    shares = skew_join(line_values, orders, "order_id").withColumns(
        {
            "share": floor_divide(numerator, col("order_value")),
            "largest_first": -remainder,
        }
    )
    ranked = (
        ordered_groups(materialize(shares), ["order_id"], ["largest_first", "line_id"])
        .with_row_number("place")
        .with_total("handed_out", "share")
        .result()
    )
    should_round_up = col("place") <= col("discount") - col("handed_out")
    return ranked.select(
        "line_id",
        "order_id",
        minor_to_major(col("value")).alias("line_amount"),
        minor_to_major(col("share") + should_round_up.cast("int")).alias("discount"),
    )
