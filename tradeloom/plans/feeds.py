"""Apply change feeds to the shop's source tables and find the orders they may affect."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tradeloom.operators.joins import skew_join
from tradeloom.operators.sieve import sift
from tradeloom.plans.order_changes import apply_changes_in_place
from tradeloom.sources.schemas import CHANGE_FEED_TABLES
from tradeloom.sources.shop import Shop

# Maps each source table name to its change records.
Feeds = Mapping[str, DataFrame]

# Each table's dependencies in the fact table, as (join key, dependency table, join key in the dependency).
_TABLE_DEPENDENCIES = {
    "shop_order": (
        ("id", "line_item", "order_id"),
        ("cart_id", "payment_session", "cart_id"),
        ("customer_id", "shop_customer", "id"),
        ("distributor_id", "distributor", "id"),
    ),
    "line_item": (("variant_id", "product_variant", "id"),),
    "product_variant": (("product_id", "product", "id"),),
}


def get_change_feeds(shop: Shop, tables: Iterable[str] = CHANGE_FEED_TABLES) -> Feeds:
    """Return the change feeds for ``tables``, defaulting to every table that has one."""

    def get_changes(table: str) -> DataFrame:
        feed = shop[CHANGE_FEED_TABLES[table]]
        return (
            feed.where(col("source_table") == table)
            if "source_table" in feed.columns
            else feed
        )

    return {table: get_changes(table) for table in tables}


def with_feeds_applied(shop: Shop, feeds: Feeds) -> Shop:
    """Return the shop with each row's latest change applied as an upsert or delete. Few unchanged rows are shuffled."""
    return shop.replacing(
        **{
            table: apply_changes_in_place(shop[table], changes)
            for table, changes in feeds.items()
        }
    )


def find_affected_orders(shop: Shop, feeds: Feeds) -> DataFrame:
    """Return the order number, as ``order_id``, of each order that depends or previously depended on a changed row."""
    if not feeds or not feeds.keys() <= CHANGE_FEED_TABLES.keys():
        raise ValueError(f"give the changes of some of {', '.join(CHANGE_FEED_TABLES)}")
    return _find_affected_values(shop, feeds, "shop_order", "display_id").toDF(
        "order_id"
    )


def _find_affected_values(
    shop: Shop, feeds: Feeds, table: str, column: str
) -> DataFrame | None:
    """Return distinct ``column`` values from all versions of changed rows and from rows with a changed dependency.

    Only these values are propagated between tables. If no feed affects the table, return None without reading it.
    """

    def lookup_values(join_key: str, keys: DataFrame) -> DataFrame:
        df = shop[table].select(col(join_key).alias("link"), column)
        if table == "line_item":
            # Line items far outnumber the lookup keys, so prefilter them with a Bloom filter.
            df, _ = sift(df, keys.toDF("link"))
        return skew_join(df, keys.toDF("link"), "link", "left_semi").select(column)

    affected = []
    if table in feeds:
        affected += [
            feeds[table].select(column),
            lookup_values("id", feeds[table].select("id").distinct()),
        ]
    for join_key, dependency, dependency_key in _TABLE_DEPENDENCIES.get(table, ()):
        if (
            keys := _find_affected_values(shop, feeds, dependency, dependency_key)
        ) is not None:
            affected.append(lookup_values(join_key, keys))
    return reduce(DataFrame.union, affected).distinct() if affected else None
