"""Sales reports by product and size, computed from all source order lines."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, expr, when

from tradeloom.functions.money import minor_to_major
from tradeloom.functions.times import utc_literal
from tradeloom.operators.cleaning import clean_strings
from tradeloom.operators.filters import exclude_soft_deleted
from tradeloom.operators.joins import skew_join
from tradeloom.operators.ordered import ordered_table
from tradeloom.plans.catalog import join_variants
from tradeloom.plans.order_lines import join_variant_product, placed_orders
from tradeloom.plans.sales import (
    line_value,
    product_sales,
    variant_sales,
    with_product_id,
)
from tradeloom.sources.shop import Shop
from tradeloom.workspace import materialize

# Cumulative sales percentage thresholds for classes A and B.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def size_mix_by_style(shop: Shop) -> DataFrame:
    """Return each style's size curve: the share of ordered quantity for each cleaned size."""
    # Pre-aggregate so that the joins and cleaning process one row per variant and raw size instead of one per line.
    per_raw_size = (
        shop["line_item"]
        .where("quantity > 0")
        .groupBy("variant_id", col("description").alias("size"))
    )
    sales = per_raw_size.agg(
        count("*").alias("line_count"), F.sum("quantity").alias("quantity")
    )
    enriched = clean_strings(
        join_variant_product(sales, shop["product_variant"], shop["product"]),
        ["style", "size"],
    )
    per_size = enriched.where("style IS NOT NULL").groupBy("style", "size")
    size_mix = materialize(
        per_size.agg(
            F.sum("line_count").alias("line_count"), F.sum("quantity").alias("quantity")
        )
    )
    style_totals = size_mix.groupBy("style").agg(
        F.sum("quantity").alias("style_quantity")
    )
    return skew_join(size_mix, style_totals, "style").selectExpr(
        *size_mix.columns, "quantity / style_quantity AS share"
    )


def abc_classes(shop: Shop) -> DataFrame:
    """Rank products with sales by descending value and assign ABC classes by the preceding cumulative share."""
    orders = placed_orders(shop["shop_order"]).selectExpr("id AS order_id")
    variants = (
        shop["line_item"]
        .join(orders, "order_id")
        .groupBy("variant_id")
        .agg(F.sum(line_value()).alias("value"))
    )
    per_product = with_product_id(variants, shop["product_variant"]).groupBy(
        "product_id"
    )
    products = per_product.agg(F.sum("value").alias("value"))
    products_with_sales = products.where("value > 0").withColumn(
        "best_first", -col("value")
    )
    ranked = (
        ordered_table(products_with_sales, ["best_first", "product_id"])
        .with_row_number("position")
        .with_running_sum("so_far", "value")
        .with_total("total", "value")
        .result()
    )
    scaled_prior_sales = (col("so_far") - col("value")).cast("decimal(20,0)") * 100
    total = col("total").cast("decimal(20,0)")
    abc_class = (
        when(scaled_prior_sales < total * CLASS_A_PERCENT, "A")
        .when(scaled_prior_sales < total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        minor_to_major(col("value")).alias("line_amount"),
        "position",
        expr("so_far / total AS cumulative_share"),
        abc_class.alias("abc_class"),
    )


def launch_sales(shop: Shop) -> DataFrame:
    """Return each launched product's units sold in its first 30 and 90 days and overall, and 90-day retailer count."""
    in_30_days, in_90_days = (
        col("ordered_at") < col("launch_date") + timedelta(days) for days in (30, 90)
    )
    sales = product_sales(shop).where("ordered_at >= launch_date").groupBy("product_id")
    totals = sales.agg(
        F.sum(when(in_30_days, col("quantity"))).alias("quantity_30d"),
        F.sum(when(in_90_days, col("quantity"))).alias("quantity_90d"),
        F.sum("quantity").alias("quantity_total"),
        count_distinct(when(in_90_days, col("customer_id"))).alias("retailers_90d"),
        F.min("ordered_at").alias("first_sale_at"),
    )
    launched = (
        shop["product"]
        .selectExpr("id AS product_id", "created_at AS launch_date")
        .dropna(subset="launch_date")
    )
    return launched.join(totals, "product_id", "left").fillna(0)


def idle_variants(
    shop: Shop, as_of: datetime, lookback: timedelta = timedelta(days=90)
) -> DataFrame:
    """Return non-deleted variants with no orders in the ``lookback`` period before ``as_of``."""
    sales = variant_sales(shop).where(col("ordered_at") < utc_literal(as_of))
    last_orders = sales.groupBy("variant_id").agg(
        F.max("ordered_at").alias("last_ordered_at")
    )
    active = join_variants(
        exclude_soft_deleted(shop["product"]),
        exclude_soft_deleted(shop["product_variant"]),
    )
    last_ordered_at = col("last_ordered_at")
    idle = active.join(last_orders, "variant_id", "left").where(
        last_ordered_at.isNull() | (last_ordered_at < utc_literal(as_of - lookback))
    )
    idle_days = datediff(utc_literal(as_of).cast("date"), last_ordered_at.cast("date"))
    return idle.select(
        "variant_id", "product_id", last_ordered_at, idle_days.alias("idle_days")
    )
