"""Entry points that run the data mining jobs on a source directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tradeloom.mining import accounts, centrality, itemsets
from tradeloom.mining.baskets import build_basket_items
from tradeloom.sources.shop import open_shop, read_table
from tradeloom.workspace import new_scratch_folder


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with confidence and lift."""
    return _run_miner(itemsets.bought_together, spark, source_dir)


def frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all frequent product itemsets as candidates for bundles."""
    return _run_miner(itemsets.frequent_sets, spark, source_dir)


def product_copurchase_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return _run_miner(centrality.copurchase_rank, spark, source_dir)


def duplicate_retailer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each customer account to a group of accounts that belong to the same retailer."""
    return accounts.find_duplicate_groups(
        read_table(spark, source_dir, "shop_customer")
    )


def _run_miner(
    miner: Callable[[DataFrame], DataFrame], spark: SparkSession, source_dir: str
) -> DataFrame:
    """Run ``miner`` on temporary basket items. Miners materialize what they need, so cleanup on return is safe."""
    shop = open_shop(spark, source_dir)
    with new_scratch_folder(spark) as scratch:
        return miner(
            build_basket_items(shop["line_item"], shop["product_variant"], scratch)
        )
