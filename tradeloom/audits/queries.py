"""Entry points for running data quality audits on a source directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradeloom.audits import catalog, changes, fact, profile, source
from tradeloom.functions.money import minor_to_major
from tradeloom.operators.filters import filter_changed_since
from tradeloom.operators.keyed import upsert_rows
from tradeloom.plans.batches import order_batch
from tradeloom.plans.order_changes import filter_to_feed_orders
from tradeloom.plans.order_lines import (
    ORDER_CLEANING,
    ORDER_COLUMNS,
    ORDER_KEY,
    build_order_fact,
    order_lines,
)
from tradeloom.plans.rules import DEFAULT_RULES, SNAPSHOT_AT, START_OF_HISTORY
from tradeloom.plans.sales import with_line_totals
from tradeloom.sources.shop import open_shop, read_table
from tradeloom.workspace import materialize, new_scratch_folder


def order_exclusion_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the exclusion reason for each order missing from the extract."""
    return source.order_exclusion_reasons(open_shop(spark, source_dir))


def source_reference_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null and dangling values for each foreign key."""
    return source.dangling_references(open_shop(spark, source_dir))


def duplicate_line_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the quantity and amount lost per variant when lines are deduplicated by order and variant."""
    return source.duplicate_line_loss(read_table(spark, source_dir, "line_item"))


def json_key_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the JSON keys in cart and payment documents by month, to detect when a required key disappears."""
    return source.json_key_inventory(open_shop(spark, source_dir))


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orders whose payment plus discount does not match their line total."""
    return source.payment_reconciliation(open_shop(spark, source_dir))


def phantom_category_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find products that the catalogue assigns to a nonexistent category path."""
    shop = open_shop(spark, source_dir)
    return catalog.phantom_category_paths(shop["product"], shop["product_category"])


def ambiguous_base_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find variants whose catalogue price was selected from ambiguous base price records."""
    return catalog.ambiguous_base_prices(read_table(spark, source_dir, "money_amount"))


def upsert_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the change feed from upserting orders changed since the snapshot into the initial load."""
    with new_scratch_folder(spark) as scratch:
        before, after = filter_to_feed_orders(
            open_shop(spark, source_dir), SNAPSHOT_AT, scratch
        )
        return materialize(
            changes.upsert_change_feed(
                build_order_fact(before),
                build_order_fact(after, SNAPSHOT_AT),
                ORDER_KEY,
            )
        )


def incremental_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare an initial load plus an incremental run against a full rebuild of the changed orders."""
    with new_scratch_folder(spark) as scratch:
        before, after = filter_to_feed_orders(
            open_shop(spark, source_dir), SNAPSHOT_AT, scratch
        )
        rebuilt_df = order_batch(after, START_OF_HISTORY, DEFAULT_RULES, scratch).where(
            "variant_id IS NOT NULL"
        )
        batch_df, expected_df = (
            df.select(*ORDER_COLUMNS)
            for df in (filter_changed_since(rebuilt_df, SNAPSHOT_AT), rebuilt_df)
        )
        upserted_df = upsert_rows(build_order_fact(before), batch_df, ORDER_KEY)
        return materialize(
            changes.table_drift(
                upserted_df, expected_df, ORDER_KEY, show=["line_item_amount"]
            )
        )


def late_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the late-arriving changes a nightly sync would miss each day, and those outside the lookback window."""
    return changes.late_changes(read_table(spark, source_dir, "order_change"))


def cleaning_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count values trimmed, nulled or still suspect after cleaning, per free-text column of the order extract."""
    return fact.cleaning_impact(
        order_lines(open_shop(spark, source_dir)), ORDER_CLEANING.texts
    )


def phones_counted_as_web(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the carts classified as ``web`` that have a mobile user agent, by month."""
    return fact.phones_counted_as_web(read_table(spark, source_dir, "cart"))


def failed_last_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orders whose total in the fact table comes from a failed payment attempt."""
    return fact.failed_last_payments(open_shop(spark, source_dir))


def late_discounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orders whose total may be stale because a discount was recorded after their last update."""
    return fact.late_discounts(open_shop(spark, source_dir))


def order_fact_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each column of the order fact table: null count, distinct count and maximum string length."""
    return profile.profile_columns(build_order_fact(open_shop(spark, source_dir)))


def order_audit_sample(
    spark: SparkSession, source_dir: str, one_in: int = 50
) -> DataFrame:
    """Return a deterministic sample of each distributor's orders with line totals, for spot-checking the sync."""
    shop = open_shop(spark, source_dir)
    orders_df = shop["shop_order"].select("id", "distributor_id")
    sample_df = profile.stratified_sample(orders_df, "distributor_id", "id", one_in)
    line_amount = minor_to_major(col("line_value")).alias("line_amount")
    return with_line_totals(sample_df, shop["line_item"]).select(
        *sample_df.columns, "line_count", line_amount
    )
