"""The order-line and catalogue extracts, plus each step in isolation for debugging duplicated or dropped rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tradeloom.plans import catalog
from tradeloom.plans import order_lines as fact
from tradeloom.plans.catalog import CATEGORY_LEVELS
from tradeloom.plans.order_changes import with_changes_applied
from tradeloom.plans.rules import SNAPSHOT_AT, START_OF_HISTORY
from tradeloom.sources.shop import open_shop


def order_lines_extract(
    spark: SparkSession, source_dir: str, since: datetime = START_OF_HISTORY
) -> DataFrame:
    """Return the raw order-line extract for orders updated after ``since``."""
    return fact.order_lines(open_shop(spark, source_dir), since)


def order_lines(
    spark: SparkSession, source_dir: str, since: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Return the raw incremental extract after applying the change feed to the orders."""
    return fact.order_lines(
        with_changes_applied(open_shop(spark, source_dir), in_place=False), since
    )


def project_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the raw extract with each row's source line ID and payment session ID."""
    return fact.order_lines(
        open_shop(spark, source_dir), carry=["line_id", "session_id"]
    )


def join_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the orders of ``trading_customers`` with their retailer details."""
    shop = open_shop(spark, source_dir)
    joined = fact.join_customer(shop["shop_order"], shop["shop_customer"])
    return joined.select("id", "customer_id", "retailer_name", "contact", "ts_pincode")


def join_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order with its billing location, distributor and platform."""
    shop = open_shop(spark, source_dir)
    joined = fact.join_place(
        fact.join_platform(shop["shop_order"], shop["cart"]), shop["distributor"]
    )
    return joined.select("id", "city", "province", "distributor", "platform")


def join_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per order and cart payment."""
    shop = open_shop(spark, source_dir)
    joined = fact.join_payments(
        shop["shop_order"], fact.provider_payments(shop["payment_session"])
    )
    return joined.select("id", "session_id", "paid", "mode")


def join_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join orders to their lines. An order without lines gets one row with null line columns."""
    shop = open_shop(spark, source_dir)
    joined = fact.join_lines(shop["shop_order"], shop["line_item"], shop)
    return joined.select(
        "id", "display_id", "line_id", "variant_id", "quantity", "unit_price"
    )


def join_variant_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each line with its variant, product and style, or nulls where unmatched."""
    shop = open_shop(spark, source_dir)
    joined = fact.join_variant_product(
        shop["line_item"], shop["product_variant"], shop["product"]
    )
    return joined.select("id", "variant_id", "product_id", "style")


def sum_discounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the total loyalty discount per order or campaign, in minor units."""
    return fact.sum_discounts(open_shop(spark, source_dir)["loyalty_ledger"])


def join_discounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order with its loyalty discount in minor units."""
    shop = open_shop(spark, source_dir)
    return fact.join_discounts(shop["shop_order"], shop["loyalty_ledger"]).select(
        "id", "discount"
    )


def product_catalog_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the raw product catalogue."""
    return catalog.extract_product_catalog(open_shop(spark, source_dir))


def product_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cleaned catalogue as a preview of what a product sync would load."""
    return catalog.build_cleaned_catalog(open_shop(spark, source_dir))


def project_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return catalogue columns for all variants, including soft-deleted ones, which old order lines still reference."""
    shop = open_shop(spark, source_dir)
    products = catalog.join_categories(shop["product"], shop["product_category"])
    variants = catalog.join_variants(products, shop["product_variant"])
    return catalog.project_catalog(
        catalog.join_current_price(variants, shop["money_amount"])
    )


def join_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per product and variant."""
    shop = open_shop(spark, source_dir)
    return catalog.join_variants(shop["product"], shop["product_variant"]).select(
        "product_id", "variant_id", "size"
    )


def join_current_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each variant with its current base price, or null if it has none."""
    shop = open_shop(spark, source_dir)
    return catalog.join_current_price(
        shop["product_variant"].selectExpr("id AS variant_id"), shop["money_amount"]
    )


def join_category_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the product-category bridge with each category's path."""
    shop = open_shop(spark, source_dir)
    paths = catalog.category_paths(shop["product"], shop["product_category"])
    return paths.select("product_id", "category_id", *CATEGORY_LEVELS)


def collapse_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the three category levels of each categorised product."""
    return catalog.collapse_categories(join_category_bridge(spark, source_dir))


def join_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product with its three category levels, or nulls if it is uncategorised."""
    shop = open_shop(spark, source_dir)
    return catalog.join_categories(shop["product"], shop["product_category"]).select(
        "id", *CATEGORY_LEVELS
    )
