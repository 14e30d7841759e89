"""Queries that write shop tables to the workspace using each write mode and read back the result."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators.filters import exclude_soft_deleted
from tradeloom.plans.batches import order_batch
from tradeloom.plans.catalog import current_prices, extract_product_catalog
from tradeloom.plans.order_changes import latest_changes
from tradeloom.plans.order_lines import ORDER_COLUMNS, order_lines
from tradeloom.plans.rules import DEFAULT_RULES
from tradeloom.sinks.export import read_sorted, write_sorted
from tradeloom.sinks.table import Table
from tradeloom.sources.shop import open_shop, read_table
from tradeloom.sync.orders import OrderSync
from tradeloom.sync.warehouse import FileWarehouse
from tradeloom.workspace import materialize, new_workspace_path

_ORDER_VERSION = [
    "id",
    "display_id",
    "updated_at",
    "customer_id",
    "cart_id",
    "ts_order_status",
]


def ensure_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create and load a keyed table of current prices, then call ``ensure`` again to show it is idempotent."""
    prices = current_prices(
        read_table(spark, source_dir, "money_amount").where("variant_id IS NOT NULL")
    )
    prices = prices.select("variant_id", "amount")
    table = Table(spark, new_workspace_path(spark, "prices"))
    table.ensure(prices.schema, key=["variant_id"])
    table.upsert(prices)
    table.ensure(prices.schema, key=["variant_id"])
    return table.read()


def staged_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the cleaned order batch and return a copy. Staging overwrites stale data and is dropped afterwards."""
    warehouse = FileWarehouse(spark, new_workspace_path(spark, "warehouse"))
    run = OrderSync(warehouse).begin()
    with warehouse.staging_for(run) as staging:
        staged = order_batch(
            open_shop(spark, source_dir), run.since, DEFAULT_RULES, staging
        )
        return materialize(staged.select(*ORDER_COLUMNS))


def upsert_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the latest changes into the order snapshot and return each order's latest version."""
    shop = open_shop(spark, source_dir)
    table = Table(spark, new_workspace_path(spark, "orders"))
    table.upsert(shop["shop_order"].select(_ORDER_VERSION), ["id"])
    table.upsert(latest_changes(shop["order_change"]).select(_ORDER_VERSION), ["id"])
    return table.read()


def full_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all variants into a table, then overwrite its schema and data with the non-deleted variants."""
    variants = read_table(spark, source_dir, "product_variant")
    table = Table(spark, new_workspace_path(spark, "variants"))
    table.replace(variants)
    table.replace(
        exclude_soft_deleted(variants).selectExpr("id AS variant_id", "title AS size")
    )
    return table.read()


def append_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive the full order change feed, then append the narrower snapshot rows, matching columns by name."""
    shop = open_shop(spark, source_dir)
    archive = Table(spark, new_workspace_path(spark, "order-versions"))
    archive.replace(
        shop["order_change"].select("change_id", *_ORDER_VERSION, "arrived_at")
    )
    archive.append(shop["shop_order"].select(*reversed(_ORDER_VERSION)))
    return archive.read()


def sort_by_change_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the extracted order lines sorted by order update time and return each row's position."""
    sort_cols = ["updated_at", "order_id", "variant_id"]
    path = new_workspace_path(spark, "order-export")
    # Rows with equal sort keys land in the same partition, so break ties by ID to avoid skew.
    id_cols = ["line_id", "session_id"]
    write_sorted(
        order_lines(open_shop(spark, source_dir), carry=["updated_at", *id_cols]),
        [*sort_cols, *id_cols],
        path,
    )
    return read_sorted(spark, path).select("position", *sort_cols)


def sort_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the raw catalogue sorted by product and variant and return each variant's position."""
    sort_cols = ["product_id", "variant_id"]
    path = new_workspace_path(spark, "catalog-export")
    write_sorted(extract_product_catalog(open_shop(spark, source_dir)), sort_cols, path)
    return read_sorted(spark, path).select("position", *sort_cols, "size", "price")
