"""Transformations of source order lines shared by reports, audits and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from tradeloom.functions.numbers import sum_or_zero
from tradeloom.operators.joins import skew_join
from tradeloom.plans.order_lines import placed_orders
from tradeloom.sources.shop import Shop


def line_value() -> Column:
    """Return a source line's value in minor units, or null if its price or quantity is null."""
    return col("unit_price") * col("quantity")


def with_line_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each order's ``line_count``, ``quantity`` and ``line_value`` (minor units); all 0 if it has no lines."""
    totals = lines.groupBy(col("order_id").alias("id")).agg(
        count("*").alias("line_count"),
        sum_or_zero("quantity").alias("quantity"),
        sum_or_zero(line_value()).alias("line_value"),
    )
    return orders.join(totals, "id", "left").fillna(
        0, ["line_count", "quantity", "line_value"]
    )


def with_product_id(df: DataFrame, variants: DataFrame) -> DataFrame:
    """Add ``product_id`` by variant, dropping rows whose variant is unmatched or has a null ``product_id``."""
    variant_lookup = variants.where("product_id IS NOT NULL").selectExpr(
        "id AS variant_id", "product_id"
    )
    return df.join(variant_lookup, "variant_id")


def variant_sales(shop: Shop) -> DataFrame:
    """Return the positive-quantity lines of placed orders, with ``customer_id`` and ``ordered_at``."""
    orders = placed_orders(shop["shop_order"]).where("created_at IS NOT NULL")
    lines = (
        shop["line_item"]
        .where("quantity > 0")
        .select("order_id", "variant_id", "quantity")
    )
    return lines.join(
        orders.selectExpr("id AS order_id", "customer_id", "created_at AS ordered_at"),
        "order_id",
    )


def product_sales(shop: Shop) -> DataFrame:
    """Join ``variant_sales`` to products, including soft-deleted ones, adding ``product_id`` and ``launch_date``."""
    products = shop["product"].selectExpr(
        "id AS product_id", "created_at AS launch_date"
    )
    variants = (
        shop["product_variant"]
        .selectExpr("id AS variant_id", "product_id")
        .join(products, "product_id")
    )
    return skew_join(variant_sales(shop), variants, "variant_id")
