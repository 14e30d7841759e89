"""Sync job entry points for a scheduler. Each job records its success or failure in the target's run log."""

import logging
from collections.abc import Callable
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tradeloom.plans.catalog import build_cleaned_catalog
from tradeloom.plans.dimensions import compute_dimension_updates
from tradeloom.plans.feeds import Feeds, find_affected_orders, with_feeds_applied
from tradeloom.plans.rules import DEFAULT_RULES, ShopRules
from tradeloom.sources.shop import Shop, open_validated_shop
from tradeloom.sync.log import FAILED, Clock, SyncRun, get_sync_state, utc_now
from tradeloom.sync.orders import OrderSync
from tradeloom.sync.policy import DEFAULT_POLICY, SyncPolicy
from tradeloom.sync.warehouse import (
    ORDERS,
    PRODUCTS,
    FileWarehouse,
    PendingLoad,
    Warehouse,
)
from tradeloom.workspace import materialize

logger = logging.getLogger(__name__)

_SUMMARY_LOG_FORMAT = (
    "%(table_name)s: run %(run_id)d extracted %(rows_extracted)d rows, dropped %(duplicates_dropped)d as duplicates, "
    "quarantined %(rows_quarantined)d, and loaded %(rows_synced)d in place of %(rows_removed)d"
)

# Called with the run record and its rows after they are written but before they are published. Raise to fail the run.
BatchValidator = Callable[[SyncRun, DataFrame], None]


def sync_locations(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    policy: SyncPolicy = DEFAULT_POLICY,
    rules: ShopRules = DEFAULT_RULES,
    clock: Clock = utc_now,
) -> DataFrame:
    """Run ``sync_all`` from ``source_dir`` to ``target_dir``. Raises before any write if either is inaccessible."""
    return sync_all(
        open_validated_shop(spark, source_dir),
        FileWarehouse(spark, target_dir),
        policy,
        rules,
        clock,
    )


def sync_all(
    shop: Shop,
    target: Warehouse,
    policy: SyncPolicy = DEFAULT_POLICY,
    rules: ShopRules = DEFAULT_RULES,
    clock: Clock = utc_now,
    catalog_shop: Shop | None = None,
) -> DataFrame:
    """Sync orders, then products, and return the sync state. A failure in one sync does not stop the other.

    Products are read from ``catalog_shop`` if it is provided.
    """
    target.prepare()
    try:
        sync_orders(shop, target, policy, rules, clock)
    finally:
        # The order sync raises only if its own run log is unusable, which should not block the product load.
        sync_products(catalog_shop or shop, target, rules, clock)
    return get_sync_state(target.history())


def sync_orders(
    shop: Shop,
    target: Warehouse,
    policy: SyncPolicy = DEFAULT_POLICY,
    rules: ShopRules = DEFAULT_RULES,
    clock: Clock = utc_now,
    gate: BatchValidator | None = None,
) -> SyncRun:
    """Atomically upsert the lines of orders that changed since the stored watermark."""
    target.prepare()
    sync = OrderSync(target, policy, rules, clock)

    def load_batch(initial_run: SyncRun) -> SyncRun:
        with target.staging_for(initial_run) as staging:
            batch = sync.stage(shop, initial_run, staging)
            run, pending_load = sync.write(batch)
            if gate:
                gate(run, batch.loadable)
            return sync.publish(batch, run, pending_load)

    return _run_and_log(target, sync.begin(), load_batch)


def reload_orders(
    shop: Shop,
    target: Warehouse,
    order_ids: DataFrame,
    policy: SyncPolicy = DEFAULT_POLICY,
    rules: ShopRules = DEFAULT_RULES,
    clock: Clock = utc_now,
) -> SyncRun:
    """Atomically rebuild the orders listed in the ``order_id`` column, without advancing the watermark.

    This repairs what an incremental sync cannot detect: rows reported by ``table_drift``, quarantined orders whose
    lines have since arrived, or the orders of a renamed retailer.
    """
    target.prepare()
    sync = OrderSync(target, policy, rules, clock)

    def load_batch(initial_run: SyncRun) -> SyncRun:
        with target.staging_for(initial_run) as staging:
            run, pending_load = sync.write(
                sync.stage_again(shop, order_ids, initial_run, staging)
            )
            pending_load.publish(run)
            return run

    return _run_and_log(target, target.next_run(ORDERS, clock()), load_batch)


def reprocess_quarantine(
    shop: Shop, target: Warehouse, rules: ShopRules = DEFAULT_RULES
) -> SyncRun:
    """Reload the quarantined orders, releasing those whose lines and variants have since arrived."""
    return reload_orders(shop, target, target.quarantine(), rules=rules)


def sync_feeds(
    shop: Shop, feeds: Feeds, target: Warehouse, rules: ShopRules = DEFAULT_RULES
) -> SyncRun:
    """Reload only the orders affected by the feeds, so the target matches a full rebuild from the changed tables.

    The orders are rebuilt from ``shop`` and ``feeds`` alone, so pass every feed whose changes should be preserved.
    """
    return reload_orders(
        with_feeds_applied(shop, feeds),
        target,
        find_affected_orders(shop, feeds),
        rules=rules,
    )


def sync_line_changes(
    shop: Shop, changes: DataFrame, target: Warehouse, rules: ShopRules = DEFAULT_RULES
) -> SyncRun:
    """Reload only the orders whose lines are inserted, updated or deleted by the change feed."""
    return sync_feeds(shop, {"line_item": changes}, target, rules)


def refresh_dimensions(
    shop: Shop, changes: DataFrame, target: Warehouse, clock: Clock = utc_now
) -> SyncRun:
    """Atomically propagate retailer, distributor and style changes to the stored order rows.

    Orders are not re-extracted, only rows whose values change are written, and the watermark does not advance.
    """
    target.prepare()

    def load_batch(initial_run: SyncRun) -> SyncRun:
        with target.staging_for(initial_run) as staging:
            updates = materialize(
                compute_dimension_updates(
                    target.read(ORDERS), changes, shop["shop_order"], staging
                ),
                staging,
            )
            lineage = {
                "run_id": lit(initial_run.run_id).cast("bigint"),
                "change_id": lit(None).cast("bigint"),
            }
            count = updates.count()
            run = replace(initial_run, rows_synced=count, rows_removed=count)
            pending_load = (
                target.merge_orders(updates.withColumns(lineage))
                if count
                else PendingLoad(target.record)
            )
            pending_load.publish(run)
            return run

    return _run_and_log(target, target.next_run(ORDERS, clock()), load_batch)


def sync_products(
    shop: Shop,
    target: Warehouse,
    rules: ShopRules = DEFAULT_RULES,
    clock: Clock = utc_now,
) -> SyncRun:
    """Atomically overwrite the products table with the cleaned catalog, even if the catalog is empty."""
    target.prepare()

    def load_catalog(initial_run: SyncRun) -> SyncRun:
        count, pending_load = target.replace_products(
            build_cleaned_catalog(shop, rules)
        )
        run = replace(
            initial_run,
            rows_extracted=count,
            rows_synced=count,
            rows_removed=initial_run.target_rows,
            target_rows=count,
        )
        pending_load.publish(run)
        return run

    return _run_and_log(target, target.next_run(PRODUCTS, clock()), load_catalog)


def _run_and_log(
    target: Warehouse, initial_run: SyncRun, load_fn: Callable[[SyncRun], SyncRun]
) -> SyncRun:
    try:
        run = load_fn(initial_run)
    except Exception as error:
        logger.exception(
            "%s: run %d failed", initial_run.table_name, initial_run.run_id
        )
        run = replace(
            initial_run, status=FAILED, error=f"{type(error).__name__}: {error}"
        )
        target.record(run)
    else:
        logger.info(_SUMMARY_LOG_FORMAT, asdict(run))
    return run
