"""Build point-in-time snapshots of the shop and find the orders that changed between them."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnull

from tradeloom.folders import ScratchFolder
from tradeloom.functions.times import utc_literal
from tradeloom.operators.dedup import latest_per_key
from tradeloom.operators.filters import filter_changed_since
from tradeloom.operators.joins import fits_broadcast
from tradeloom.operators.keyed import match_keys
from tradeloom.operators.sieve import sift, split_by_keys
from tradeloom.sources.schemas import ORDER_JOIN_KEYS, PAYMENT_TABLES
from tradeloom.sources.shop import Shop
from tradeloom.workspace import materialize


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each id, regardless of out-of-order or duplicate delivery."""
    return latest_per_key(changes, ["id"], ["change_id"])


def apply_changes(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest change for each id into ``rows``, or delete the row if that change is marked ``removed``."""
    _, unchanged = match_keys(rows, changes.select("id").distinct(), ["id"])
    latest = latest_changes(changes)
    upserts = latest.where("NOT removed") if "removed" in changes.columns else latest
    return unchanged.unionByName(upserts.select(rows.columns))


def apply_changes_in_place(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Run ``apply_changes`` on a large table, using a Bloom filter so that few unchanged rows are shuffled."""
    candidates, unchanged = sift(rows, changes.select("id"))
    return unchanged.unionByName(apply_changes(candidates, changes))


def with_changes_applied(
    shop: Shop, arrived_by: datetime | None = None, in_place: bool = True
) -> Shop:
    """Return the shop with each order's latest change upserted, ignoring arrivals after ``arrived_by`` if given.

    ``in_place`` avoids shuffling unchanged orders but builds a Bloom filter, which callers reading few orders can skip.
    """
    changes = shop["order_change"]
    if arrived_by:
        changes = changes.where(col("arrived_at") <= utc_literal(arrived_by))
    apply_fn = apply_changes_in_place if in_place else apply_changes
    return shop.replacing(shop_order=apply_fn(shop["shop_order"], changes))


def filter_to_feed_orders(
    shop: Shop, since: datetime, staging: ScratchFolder
) -> tuple[Shop, Shop]:
    """Return snapshots of the shop before and after applying its order changes.

    Both are limited to order numbers affected by those changes or by an incremental run from the ``since`` watermark.
    """
    changes = shop["order_change"]
    previous_versions, _ = match_keys(
        shop["shop_order"], changes.select("id").distinct(), ["id"]
    )
    affected = previous_versions.union(filter_changed_since(shop["shop_order"], since))
    order_numbers = (
        affected.select("display_id").union(changes.select("display_id")).distinct()
    )
    before = materialize(
        shop["shop_order"].join(order_numbers, "display_id", "left_semi"), staging
    )
    after = materialize(apply_changes(before, changes), staging)
    filtered_shop = filter_to_orders(shop, before.unionByName(after), staging)
    return filtered_shop.replacing(shop_order=before), filtered_shop.replacing(
        shop_order=after
    )


def with_payments_until(shop: Shop, cutoff: datetime) -> Shop:
    """Return the shop without payment sessions and loyalty ledger entries created after ``cutoff``."""
    within_cutoff = isnull("created_at") | (col("created_at") <= utc_literal(cutoff))
    return shop.replacing(
        **{table: shop[table].where(within_cutoff) for table in PAYMENT_TABLES}
    )


def changed_orders(
    shop: Shop,
    since: datetime,
    related_tables: Iterable[str] = (),
    staging: ScratchFolder | None = None,
) -> DataFrame:
    """Return orders updated after ``since``, plus those with a row created since then in any of ``related_tables``."""
    is_updated = col("updated_at") > utc_literal(since)
    changed = shop["shop_order"].where(is_updated)
    remaining = shop["shop_order"].where(~is_updated.eqNullSafe(True))
    for table in related_tables:
        join_key, order_key = ORDER_JOIN_KEYS[table]
        recent_keys = filter_changed_since(shop[table], since, "created_at").select(
            col(join_key).alias(order_key)
        )
        affected, remaining = split_by_keys(remaining, recent_keys.dropna(), staging)
        changed = changed.union(affected)
    return changed


def filter_to_orders(shop: Shop, orders: DataFrame, staging: ScratchFolder) -> Shop:
    """Filter the shop to ``orders`` and their related rows, so a batch does not join or parse any others.

    Large tables are filtered during the scan. Order keys are broadcast if they are small enough. Otherwise a staged
    Bloom filter and its list of false positives are used, which requires shuffling only the keys.
    """
    can_broadcast = fits_broadcast(orders.select("id", "cart_id", "customer_id"))

    def prune(table: str, join_key: str, order_key: str) -> DataFrame:
        keys = orders.select(col(order_key).alias(join_key))
        if can_broadcast:
            return shop[table].join(broadcast(keys), join_key, "left_semi")
        return split_by_keys(shop[table], keys.dropna(), staging)[0]

    return shop.replacing(
        shop_order=orders,
        **{table: prune(table, *cols) for table, cols in ORDER_JOIN_KEYS.items()}
    )
