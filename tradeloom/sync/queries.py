"""Sync scenarios that run against a source directory, write to a new workspace warehouse and return the result.

The source ``shop_order`` table is a snapshot as of ``SNAPSHOT_AT``, and ``order_change`` holds the changes received up
to ``FEED_ENDS_AT``. A scenario loads the snapshot first, then syncs the orders with the change feed applied.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, isnotnull, lit

from tradeloom.audits.changes import table_drift
from tradeloom.functions.money import sum_money
from tradeloom.functions.numbers import sum_or_zero
from tradeloom.functions.times import utc_literal
from tradeloom.operators.filters import filter_changed_since
from tradeloom.plans.batches import order_batch
from tradeloom.plans.feeds import get_change_feeds, with_feeds_applied
from tradeloom.plans.order_changes import (
    latest_changes,
    with_changes_applied,
    with_payments_until,
)
from tradeloom.plans.order_lines import ORDER_KEY, build_order_fact
from tradeloom.plans.rules import SNAPSHOT_AT
from tradeloom.sinks.table import DatePartitioning, Table
from tradeloom.sources.schemas import CHANGE_FEED_TABLES
from tradeloom.sources.shop import Shop, open_shop
from tradeloom.sync import jobs, log
from tradeloom.sync.log import SyncRun, fixed_clock, require_success
from tradeloom.sync.orders import OrderSync, StagedBatch
from tradeloom.sync.policy import (
    DEFAULT_POLICY,
    RecoveryMode,
    WatermarkSource,
    NullKeyAction,
    ReplaceScope,
    SyncPolicy,
    ChangeDetection,
)
from tradeloom.sync.warehouse import (
    ORDER_MONTH_PARTITIONING,
    ORDERS,
    PRODUCTS,
    FileWarehouse,
    Warehouse,
)
from tradeloom.workspace import materialize, new_workspace_path

FEED_ENDS_AT = datetime(2024, 10, 1)
SCHEDULE = (
    SNAPSHOT_AT,
    datetime(2024, 8, 1),
    datetime(2024, 9, 1),
    FEED_ENDS_AT,
    datetime(2024, 10, 2),
)


def sync_orders_initial(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the initial load and return the orders table."""
    target = _new_warehouse(spark)
    _load_snapshot(open_shop(spark, source_dir), target)
    return target.read(ORDERS)


def sync_orders_incremental(
    spark: SparkSession, source_dir: str, policy: SyncPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Run the initial load, upsert the orders changed since, and return the orders table."""
    target = _new_warehouse(spark)
    _load_snapshot_then_changes(open_shop(spark, source_dir), target, policy)
    return target.read(ORDERS)


def sync_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sync incrementally, using the latest update time seen as the watermark to avoid relying on the clock."""
    return sync_orders_incremental(
        spark, source_dir, SyncPolicy(mark_from=WatermarkSource.DATA)
    )


def sync_orders_lookback(
    spark: SparkSession, source_dir: str, lookback: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Sync incrementally, starting ``lookback`` before the data-derived watermark to catch late commits."""
    return sync_orders_incremental(
        spark, source_dir, SyncPolicy(mark_from=WatermarkSource.DATA, lookback=lookback)
    )


def sync_orders_with_deletes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sync incrementally, replacing whole orders so that those that no longer qualify are deleted."""
    return sync_orders_incremental(
        spark, source_dir, SyncPolicy(replace=ReplaceScope.ORDERS)
    )


def sync_orders_with_late_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sync incrementally, also reloading orders that received a payment or discount after the initial load."""
    shop = open_shop(spark, source_dir)
    target = _new_warehouse(spark)
    _load_snapshot(with_payments_until(shop, SNAPSHOT_AT), target)
    _load_changes(shop, target, SyncPolicy(watch=ChangeDetection.PAYMENTS))
    return target.read(ORDERS)


def sync_orders_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sync incrementally, then reload only the orders that have drifted. The result matches a full rebuild."""
    shop = open_shop(spark, source_dir)
    target = _new_warehouse(spark)
    _load_snapshot_then_changes(shop, target)
    updated_shop = with_changes_applied(shop)
    with target.new_staging() as staging:
        rebuilt_df = build_order_fact(
            updated_shop, extract=partial(order_batch, staging=staging)
        )
        require_success(
            jobs.reload_orders(
                updated_shop,
                target,
                table_drift(target.read(ORDERS), rebuilt_df, ORDER_KEY),
            )
        )
    return target.read(ORDERS)


def sync_orders_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return totals per monthly partition after an incremental sync, including how many rows the last run wrote."""
    target = FileWarehouse(
        spark, new_workspace_path(spark, "warehouse"), ORDER_MONTH_PARTITIONING
    )
    last_run = _load_snapshot_then_changes(open_shop(spark, source_dir), target)
    orders_by_month = target.orders_with_origin().groupBy(
        ORDER_MONTH_PARTITIONING.value.alias("order_month")
    )
    return orders_by_month.agg(
        count("*").alias("target_rows"),
        count_if(col("run_id") == last_run.run_id).alias("batch_rows"),
        count_distinct("order_id").alias("order_count"),
        sum_money("line_item_amount").alias("line_amount"),
    )


def sync_orders_scheduled(
    spark: SparkSession, source_dir: str, schedule: Sequence[datetime] = SCHEDULE
) -> DataFrame:
    """Sync the changes received by each time in ``schedule`` and return each run's watermark and row counts."""
    shop = open_shop(spark, source_dir)
    target = _new_warehouse(spark)
    for run_time in schedule:
        updated_shop = with_changes_applied(shop, arrived_by=run_time)
        require_success(
            jobs.sync_orders(updated_shop, target, clock=fixed_clock(run_time))
        )
    return _get_run_counts(target)


def sync_orders_reload_after_failure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate failure recovery: the second run fails just before publishing, so the third does a full reload."""

    def inject_failure(run: SyncRun, _: DataFrame) -> None:
        raise RuntimeError(f"recovery drill: run {run.run_id} is refused on purpose")

    shop = open_shop(spark, source_dir)
    target = _new_warehouse(spark)
    _load_snapshot(shop, target)
    jobs.sync_orders(
        with_changes_applied(shop),
        target,
        clock=fixed_clock(FEED_ENDS_AT),
        gate=inject_failure,
    )
    _load_changes(shop, target, SyncPolicy(after_failure=RecoveryMode.RELOAD))
    return target.read(ORDERS)


def sync_orders_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate a second run that crashes twice and then succeeds, and return the committed state at each stage."""
    shop = open_shop(spark, source_dir)
    location = new_workspace_path(spark, "warehouse")
    updated_shop = with_changes_applied(shop)

    def create_sync() -> OrderSync:
        return OrderSync(
            FileWarehouse(spark, location), clock=fixed_clock(FEED_ENDS_AT)
        )

    def summarize_target(stage: str) -> DataFrame:
        sync = create_sync()
        return sync.target.read(ORDERS).agg(
            lit(stage).alias("stage"),
            count("*").alias("target_rows"),
            sum_or_zero("quantity").alias("quantity"),
            sum_money("line_item_amount").alias("line_amount"),
            utc_literal(sync.next_since()).alias("mark"),
        )

    _load_snapshot(shop, create_sync().target)
    summaries = [summarize_target("initial")]

    _stage_and_simulate_crash(create_sync(), updated_shop)
    summaries.append(summarize_target("stopped_after_staging"))

    attempt = create_sync()
    attempt.write(_stage_and_simulate_crash(attempt, updated_shop))
    summaries.append(summarize_target("stopped_in_load"))

    _load_changes(shop, create_sync().target)
    return reduce(DataFrame.union, [*summaries, summarize_target("finished")])


def replace_leftover_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate an initial load that crashes twice and then succeeds. Return staging and target totals per attempt."""
    shop = open_shop(spark, source_dir)
    location = new_workspace_path(spark, "warehouse")
    updated_shop = with_changes_applied(shop)

    def summarize_attempt(attempt_no: int) -> DataFrame:
        reader = spark.read.schema("variant_id string").option(
            "recursiveFileLookup", True
        )
        staged_df = (
            reader.parquet(f"{location}/staging")
            .dropna()
            .select(lit(True).alias("is_staged"))
        )
        combined_df = (
            FileWarehouse(spark, location)
            .read(ORDERS)
            .unionByName(staged_df, allowMissingColumns=True)
        )
        counts_df = combined_df.agg(
            lit(attempt_no).alias("attempt_no"),
            count("is_staged").alias("staged_rows"),
            count("order_id").alias("target_rows"),
            sum_money("line_item_amount").alias("line_amount"),
        )
        return materialize(counts_df)

    summaries = []
    for attempt_no, source in enumerate([shop, updated_shop], start=1):
        _stage_and_simulate_crash(OrderSync(FileWarehouse(spark, location)), source)
        summaries.append(summarize_attempt(attempt_no))
    _load_changes(shop, FileWarehouse(spark, location))
    return reduce(DataFrame.union, [*summaries, summarize_attempt(3)])


def sync_change_feeds(
    spark: SparkSession, source_dir: str, tables: Iterable[str] = CHANGE_FEED_TABLES
) -> DataFrame:
    """Run the initial load, then reload the orders affected by the change feeds of ``tables`` in a single run."""
    shop = open_shop(spark, source_dir)
    target = _new_warehouse(spark)
    _load_snapshot(shop, target)
    require_success(jobs.sync_feeds(shop, get_change_feeds(shop, tables), target))
    return target.read(ORDERS)


def sync_line_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the initial load, then reload the orders with inserted, updated or deleted line items."""
    return sync_change_feeds(spark, source_dir, ["line_item"])


def sync_payment_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the initial load, then reload the orders with new or corrected payment attempts."""
    return sync_change_feeds(spark, source_dir, ["payment_session"])


def sync_variant_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the initial load, then reload the orders whose variants arrived late or moved to another product."""
    return sync_change_feeds(spark, source_dir, ["product_variant"])


def release_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reprocess quarantined orders with updated line items and variants, and return the target and quarantine rows."""
    shop = open_shop(spark, source_dir)
    target = _new_warehouse(spark)
    _load_snapshot(shop, target)
    updated_shop = with_feeds_applied(
        shop, get_change_feeds(shop, ["line_item", "product_variant"])
    )
    require_success(jobs.reprocess_quarantine(updated_shop, target))
    loaded_df = target.read(ORDERS).withColumn("stored_in", lit("target"))
    return loaded_df.unionByName(
        target.quarantine().drop("run_id").withColumn("stored_in", lit("quarantine"))
    )


def refresh_order_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the initial load, then refresh the retailer details, distributor names and styles in the orders table."""
    shop = open_shop(spark, source_dir)
    target = _new_warehouse(spark)
    _load_snapshot(shop, target)
    require_success(jobs.refresh_dimensions(shop, shop["dimension_change"], target))
    return target.read(ORDERS)


def sync_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sync and return the products table."""
    return _load_products(open_shop(spark, source_dir), _new_warehouse(spark))


def sync_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the initial sync of orders and products and return the sync state."""
    return jobs.sync_locations(
        spark,
        source_dir,
        new_workspace_path(spark, "warehouse"),
        clock=fixed_clock(SNAPSHOT_AT),
    )


def sync_all_strict_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Like ``sync_all``, but fail the whole order batch on any null key and include each table's row count."""
    target = _new_warehouse(spark)
    strict_policy = SyncPolicy(on_null_key=NullKeyAction.ERROR)
    state_df = jobs.sync_locations(
        spark,
        source_dir,
        target.location,
        strict_policy,
        clock=fixed_clock(SNAPSHOT_AT),
    )
    order_count_df, product_count_df = (
        target.read(name).agg(
            lit(name).alias("table_name"), count("*").alias("target_rows")
        )
        for name in (ORDERS, PRODUCTS)
    )
    return state_df.join(order_count_df.union(product_count_df), "table_name")


def sync_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the extracted, dropped, quarantined and loaded row counts of the initial load."""
    target = _new_warehouse(spark)
    _load_snapshot(open_shop(spark, source_dir), target)
    return _get_run_counts(target)


def quarantined_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rows that the initial load quarantines for a null ``variant_id``."""
    target = _new_warehouse(spark)
    _load_snapshot(open_shop(spark, source_dir), target)
    return target.quarantine()


def record_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the run log after a strict order sync (which fails on a null key), a lenient one and a product sync."""
    history_df = _sync_strict_then_lenient(spark, source_dir).history()
    return history_df.select(
        "table_name",
        "run_id",
        "rows_synced",
        "status",
        isnotnull("error").alias("has_error"),
    )


def sync_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sync state for the ``record_sync`` scenario, where the successful run clears the earlier error."""
    return log.get_sync_state(_sync_strict_then_lenient(spark, source_dir).history())


def resolve_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the initial load's data-derived watermark and the number of orders the change feed updates after it."""
    shop = open_shop(spark, source_dir)
    target = _new_warehouse(spark)
    policy = SyncPolicy(mark_from=WatermarkSource.DATA)
    _load_snapshot(shop, target, policy)
    watermark = OrderSync(target, policy).next_since()
    pending_df = filter_changed_since(
        with_changes_applied(shop)["shop_order"], watermark
    )
    return pending_df.agg(
        utc_literal(watermark).alias("mark"), count("*").alias("pending_orders")
    )


def skip_empty_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sync an unchanged source twice and return the run log. The second run loads no rows but still succeeds."""
    shop = open_shop(spark, source_dir)
    target = _new_warehouse(spark)
    for _ in range(2):
        _load_snapshot(shop, target, SyncPolicy(mark_from=WatermarkSource.DATA))
    return target.history().select("run_id", "rows_synced", "target_rows", "status")


def apply_order_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replicate the source orders: load the snapshot, then upsert each order's latest change with its ``change_id``."""

    def flatten_orders(orders_df: DataFrame) -> DataFrame:
        return orders_df.select(
            *(
                "id",
                "display_id",
                "created_at",
                "updated_at",
                "shipped_at",
                "delivered_at",
                "customer_id",
            ),
            *(
                "billing_address.*",
                "distributor_id",
                "cart_id",
                "ts_order_status",
                "change_id",
            ),
        )

    shop = open_shop(spark, source_dir)
    mirror = Table(
        spark,
        new_workspace_path(spark, "order-mirror"),
        DatePartitioning("order_month", "created_at", "month"),
    )
    mirror.upsert(
        flatten_orders(
            shop["shop_order"].withColumn("change_id", lit(None).cast("bigint"))
        ),
        ["id"],
    )
    mirror.upsert(flatten_orders(latest_changes(shop["order_change"])), ["id"])
    return mirror.read()


def _new_warehouse(spark: SparkSession) -> FileWarehouse:
    return FileWarehouse(spark, new_workspace_path(spark, "warehouse"))


def _stage_and_simulate_crash(sync: OrderSync, shop: Shop) -> StagedBatch:
    """Simulate a crash by staging a batch without logging the run or cleaning up."""
    run = sync.begin()
    return sync.stage(shop, run, sync.target.staging_for(run))


def _load_snapshot(
    shop: Shop, target: Warehouse, policy: SyncPolicy = DEFAULT_POLICY
) -> SyncRun:
    return require_success(
        jobs.sync_orders(shop, target, policy, clock=fixed_clock(SNAPSHOT_AT))
    )


def _load_changes(
    shop: Shop, target: Warehouse, policy: SyncPolicy = DEFAULT_POLICY
) -> SyncRun:
    updated_shop = with_changes_applied(shop)
    return require_success(
        jobs.sync_orders(updated_shop, target, policy, clock=fixed_clock(FEED_ENDS_AT))
    )


def _load_snapshot_then_changes(
    shop: Shop, target: Warehouse, policy: SyncPolicy = DEFAULT_POLICY
) -> SyncRun:
    _load_snapshot(shop, target, policy)
    return _load_changes(shop, target, policy)


def _load_products(shop: Shop, target: Warehouse) -> DataFrame:
    require_success(jobs.sync_products(shop, target, clock=fixed_clock(SNAPSHOT_AT)))
    return target.read(PRODUCTS)


def _sync_strict_then_lenient(spark: SparkSession, source_dir: str) -> Warehouse:
    shop = open_shop(spark, source_dir)
    target = _new_warehouse(spark)
    jobs.sync_orders(
        shop,
        target,
        SyncPolicy(on_null_key=NullKeyAction.ERROR),
        clock=fixed_clock(SNAPSHOT_AT),
    )
    _load_snapshot(shop, target)
    _load_products(shop, target)
    return target


def _get_run_counts(target: Warehouse) -> DataFrame:
    return target.history().select(
        col("run_id").cast("int").alias("run_no"),
        col("since").alias("mark"),
        *("rows_extracted", "duplicates_dropped", "rows_quarantined", "rows_synced"),
        col("rows_removed").alias("rows_replaced"),
        *("target_rows", "status"),
    )
