"""Entry points that run each report against a source directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tradeloom.plans.catalog import build_cleaned_catalog
from tradeloom.plans.order_lines import build_order_fact
from tradeloom.plans.rules import SNAPSHOT_AT
from tradeloom.reports import estimates, fulfilment, prices, products, retailers, sales
from tradeloom.sources.shop import open_shop, read_table


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the order fact table to one row per order."""
    return sales.order_summary(build_order_fact(open_shop(spark, source_dir)))


def daily_platform_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales by day and ordering platform, with a trailing seven-day total."""
    return sales.daily_platform_sales(build_order_fact(open_shop(spark, source_dir)))


def geography_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up sales by city, with subtotals per province and a grand total."""
    return sales.geography_rollup(build_order_fact(open_shop(spark, source_dir)))


def category_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up sales by category, with subtotals at each level."""
    shop = open_shop(spark, source_dir)
    return sales.category_rollup(build_order_fact(shop), build_cleaned_catalog(shop))


def top_styles_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the five best-selling styles per province and month."""
    return sales.top_styles_by_province(build_order_fact(open_shop(spark, source_dir)))


def size_mix_by_style(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each size's share of the quantity ordered for a style."""
    return products.size_mix_by_style(open_shop(spark, source_dir))


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank products by sales and assign ABC classes by cumulative share."""
    return products.abc_classes(open_shop(spark, source_dir))


def launch_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each product's sales in the first 30 and 90 days after launch."""
    return products.launch_sales(open_shop(spark, source_dir))


def idle_variants(
    spark: SparkSession, source_dir: str, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Return active variants with no orders in the 90 days before ``as_of``."""
    return products.idle_variants(open_shop(spark, source_dir), as_of)


def base_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each variant's base prices with their validity intervals."""
    return prices.base_price_history(read_table(spark, source_dir, "money_amount"))


def line_price_at_order_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each line's charged price with the list price in effect at order time."""
    return prices.line_price_at_order_time(open_shop(spark, source_dir))


def catalog_changes(
    spark: SparkSession,
    source_dir: str,
    old: datetime = datetime(2024, 1, 1),
    new: datetime = SNAPSHOT_AT,
) -> DataFrame:
    """Return variants added, removed or repriced between two timestamps. A full refresh does not track these."""
    return prices.catalog_changes(open_shop(spark, source_dir), old, new)


def discount_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate each order's loyalty discount across its lines."""
    shop = open_shop(spark, source_dir)
    return prices.allocate_discounts(shop["line_item"], shop["loyalty_ledger"])


def cart_conversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the carts that reach payment attempt, order and delivery, by month and platform."""
    return fulfilment.conversion_funnel(open_shop(spark, source_dir))


def payment_mode_by_platform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count payment attempts by month, mode and platform."""
    shop = open_shop(spark, source_dir)
    return fulfilment.payment_mode_by_platform(shop["payment_session"], shop["cart"])


def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconstruct each order's status history, which upserts do not preserve."""
    shop = open_shop(spark, source_dir)
    return fulfilment.status_history(shop["shop_order"], shop["order_change"])


def open_order_backlog(
    spark: SparkSession,
    source_dir: str,
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2024, 6, 30),
) -> DataFrame:
    """Count unshipped and overdue orders by distributor and day."""
    shop = open_shop(spark, source_dir)
    return fulfilment.open_order_backlog(
        shop["shop_order"], shop["distributor"], first_day, last_day
    )


def distributor_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each distributor's dispatch and delivery lead times in days."""
    shop = open_shop(spark, source_dir)
    return fulfilment.distributor_lead_times(shop["shop_order"], shop["distributor"])


def retailer_rfm(
    spark: SparkSession, source_dir: str, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Score each retailer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return retailers.rfm_scores(
        retailers.retailer_activity(open_shop(spark, source_dir), as_of)
    )


def retailer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retailer retention for each first-order-month cohort."""
    return retailers.cohort_retention(read_table(spark, source_dir, "shop_order"))


def approx_active_retailers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct retailer counts per day and over a trailing 30-day window."""
    return estimates.active_retailers(read_table(spark, source_dir, "shop_order"))


def approx_line_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate line amount quantiles for each product."""
    shop = open_shop(spark, source_dir)
    return estimates.line_amount_quantiles(shop["line_item"], shop["product_variant"])


def approx_frequent_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return variants that appear in more than 0.1% of order lines, with estimated counts."""
    return estimates.frequent_variants(read_table(spark, source_dir, "line_item"))
