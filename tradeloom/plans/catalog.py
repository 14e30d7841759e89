"""Build the product catalogue: every non-deleted variant with its current base price and three category levels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, explode

from tradeloom.functions.money import minor_to_major
from tradeloom.functions.text import split_levels
from tradeloom.operators.cleaning import CleaningProfile, clean_table
from tradeloom.operators.dedup import latest_per_key, nulls_last_ordering
from tradeloom.operators.filters import exclude_soft_deleted
from tradeloom.operators.joins import skew_join
from tradeloom.plans.rules import DEFAULT_RULES, ShopRules
from tradeloom.sources.shop import Shop

CATEGORY_LEVELS = ("category_level_1", "category_level_2", "category_level_3")

# Schema of the stored catalogue, in column order.
PRODUCT_COLUMNS = {
    "product_id": "string",
    "style": "string",
    "product_title": "string",
    "launch_date": "timestamp_ntz",
    "variant_id": "string",
    "size": "string",
    "price": "decimal(20,2)",
    **dict.fromkeys(CATEGORY_LEVELS, "string"),
}

PRODUCT_CLEANING = CleaningProfile(
    numbers=("price",),
    times=("launch_date",),
    texts=("style", "product_title", "size", *CATEGORY_LEVELS),
)


def extract_product_catalog(shop: Shop, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Extract the raw catalogue with one row per variant, excluding soft-deleted products and variants.

    Variants without a price or category are included.
    """
    # Resolve categories per product before the variant join fans out the rows.
    products = join_categories(
        exclude_soft_deleted(shop["product"]), shop["product_category"], rules
    )
    variants = join_variants(products, exclude_soft_deleted(shop["product_variant"]))
    return project_catalog(join_current_price(variants, shop["money_amount"]))


def build_cleaned_catalog(shop: Shop, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Return the cleaned rows that a product sync would load, without writing anything."""
    return clean_table(extract_product_catalog(shop, rules), PRODUCT_CLEANING)


def base_prices(prices: DataFrame) -> DataFrame:
    """Return single-unit prices with no region or price list restriction, in any currency."""
    return prices.where(
        "region_id IS NULL AND price_list_id IS NULL AND coalesce(min_quantity, 1) = 1"
    )


def price_recency_ordering() -> list[Column]:
    """Return sort keys that order a variant's prices from oldest to latest. A null ``created_at`` ranks as latest."""
    return [*nulls_last_ordering("created_at"), col("id")]


def current_prices(prices: DataFrame) -> DataFrame:
    """Return the latest base price for each variant."""
    return latest_per_key(base_prices(prices), ["variant_id"], price_recency_ordering())


def join_current_price(variants: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``price`` in major currency units, or null for variants without a base price."""
    variant_prices = current_prices(prices).select(
        "variant_id", minor_to_major(col("amount")).alias("price")
    )
    return variants.join(variant_prices, "variant_id", "left")


def join_variants(products: DataFrame, variants: DataFrame) -> DataFrame:
    """Return one row per product and variant, with ``variant_id``, ``size`` and ``variant_deleted_at``."""
    sizes = variants.selectExpr(
        "product_id",
        "id AS variant_id",
        "title AS size",
        "deleted_at AS variant_deleted_at",
    )
    return skew_join(
        products.withColumnRenamed("id", "product_id"), sizes, "product_id"
    )


def category_paths(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return one row per product-category link with the handle's first three segments, skipping null handles."""
    links = products.select(
        col("id").alias("product_id"), explode("category_ids").alias("category_id")
    )
    levels = dict(
        zip(CATEGORY_LEVELS, split_levels(col("handle"), depth=len(CATEGORY_LEVELS)))
    )
    paths = (
        categories.where("handle IS NOT NULL")
        .withColumns(levels)
        .withColumnRenamed("id", "category_id")
    )
    return links.join(paths, "category_id")


def collapse_categories(
    paths: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Return each product's maximum segment per level. Levels are aggregated independently, so they may mix paths."""
    max_levels = [
        F.max(collate(level, rules.category_collation)).cast("string").alias(level)
        for level in CATEGORY_LEVELS
    ]
    return paths.groupBy("product_id").agg(*max_levels)


def join_categories(
    products: DataFrame, categories: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Add the three category levels, which are null for uncategorised products."""
    levels = collapse_categories(category_paths(products, categories), rules)
    return products.join(levels.withColumnRenamed("product_id", "id"), "id", "left")


def project_catalog(joined: DataFrame) -> DataFrame:
    column_mapping = {
        "ts_style": "style",
        "title": "product_title",
        "created_at": "launch_date",
    }
    return joined.withColumnsRenamed(column_mapping).select(*PRODUCT_COLUMNS)
