"""The incremental order sync, in three steps: stage the changed orders, write them to the target, publish."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tradeloom.errors import PrimaryKeyViolationError
from tradeloom.folders import ScratchFolder
from tradeloom.functions.numbers import sum_or_zero
from tradeloom.operators.filters import filter_changed_since
from tradeloom.operators.keyed import has_null_key
from tradeloom.operators.sieve import split_by_keys
from tradeloom.plans.batches import order_batch
from tradeloom.plans.order_changes import changed_orders, filter_to_orders
from tradeloom.plans.order_lines import ORDER_KEY
from tradeloom.plans.rules import DEFAULT_RULES, ShopRules
from tradeloom.sources.shop import Shop
from tradeloom.sync.log import Clock, SyncRun, utc_now
from tradeloom.sync.policy import (
    DEFAULT_POLICY,
    NullKeyAction,
    ReplaceScope,
    SyncPolicy,
)
from tradeloom.sync.warehouse import (
    ORDERS,
    ORDER_COLUMNS_WITH_LINEAGE,
    PendingLoad,
    Warehouse,
)
from tradeloom.workspace import HIGH_COMPRESSION_CODEC, materialize


@dataclass(frozen=True)
class StagedBatch:
    """A cleaned, staged batch and its in-progress run record."""

    run: SyncRun
    loadable: DataFrame
    null_keyed: DataFrame
    newest_version: datetime | int | None
    # IDs of the orders whose stored rows are all replaced. If None, only rows matching the batch's keys are replaced.
    whole_orders: DataFrame | None = None


@dataclass(frozen=True)
class OrderSync:
    """The steps of an order sync. Only ``publish`` makes changes visible to readers and later runs."""

    target: Warehouse
    policy: SyncPolicy = DEFAULT_POLICY
    rules: ShopRules = DEFAULT_RULES
    clock: Clock = utc_now

    def next_since(self) -> datetime:
        """Return the watermark the next run would extract from, based on the run log."""
        return self.policy.extract_since(self.target.last_run(ORDERS))

    def begin(self) -> SyncRun:
        """Create the initial record for a new run."""
        return replace(
            self.target.next_run(ORDERS, self.clock()), since=self.next_since()
        )

    def stage(self, shop: Shop, run: SyncRun, staging: ScratchFolder) -> StagedBatch:
        """Extract, clean and deduplicate the orders changed after ``run.since``, and validate the batch's keys."""
        lower_bound = min(run.since, self.policy.start)
        changed = filter_changed_since(
            changed_orders(shop, run.since, self.policy.watched_tables, staging),
            lower_bound,
        )
        if run.since > lower_bound:
            changed = materialize(changed, staging)
            shop = filter_to_orders(shop, changed, staging)
        batch = self.check(
            order_batch(shop, lower_bound, self.rules, staging), run, "updated_at"
        )
        if self.policy.replace == ReplaceScope.ORDERS:
            return replace(
                batch, whole_orders=changed.select(col("display_id").alias("order_id"))
            )
        return batch

    def stage_again(
        self, shop: Shop, order_ids: DataFrame, run: SyncRun, staging: ScratchFolder
    ) -> StagedBatch:
        """Stage the orders with the given ``order_id`` values, changed or not, to replace all their stored rows."""
        requested_ids = materialize(order_ids.select("order_id").distinct(), staging)
        orders, _ = split_by_keys(
            shop["shop_order"], requested_ids.dropna().toDF("display_id"), staging
        )
        shop = filter_to_orders(shop, materialize(orders, staging), staging)
        # A batch reads its lines several times, so materialize them to avoid reapplying the change feed on each read.
        lines = materialize(shop["line_item"], staging, codec=HIGH_COMPRESSION_CODEC)
        staged = order_batch(
            shop.replacing(line_item=lines), self.policy.start, self.rules, staging
        )
        return replace(
            self.check(staged, run, "updated_at"), whole_orders=requested_ids
        )

    def check(
        self, staged: DataFrame, run: SyncRun, version_column: str
    ) -> StagedBatch:
        """Compute row counts for an already deduplicated batch and split it into loadable and null-key rows."""
        is_null_key = has_null_key(ORDER_KEY)
        metrics = staged.agg(
            sum_or_zero("copies"),
            count("*"),
            count_if(is_null_key),
            F.max(version_column),
        )
        extracted_count, unique_count, null_key_count, max_version = metrics.first()
        if null_key_count and self.policy.on_null_key == NullKeyAction.ERROR:
            raise PrimaryKeyViolationError(
                f"{null_key_count} of the batch's {unique_count} rows have a null in ({', '.join(ORDER_KEY)})"
            )

        run_with_counts = replace(
            run,
            rows_extracted=extracted_count,
            duplicates_dropped=extracted_count - unique_count,
            rows_quarantined=null_key_count,
            rows_synced=unique_count - null_key_count,
        )
        change_id = col("change_id") if version_column == "change_id" else lit(None)
        lineage = {
            "run_id": lit(run.run_id).cast("bigint"),
            "change_id": change_id.cast("bigint"),
        }
        with_lineage = staged.withColumns(lineage).select(*ORDER_COLUMNS_WITH_LINEAGE)
        return StagedBatch(
            run_with_counts,
            with_lineage.where(~is_null_key),
            with_lineage.where(is_null_key),
            max_version,
        )

    def write(self, batch: StagedBatch) -> tuple[SyncRun, PendingLoad]:
        """Write the quarantined rows and the target's next state. Skip the table write if the batch has no changes."""
        rebuilt_orders = (
            batch.loadable if batch.whole_orders is None else batch.whole_orders
        )
        run = replace(
            batch.run,
            quarantine=self.target.set_aside(
                batch.run, batch.null_keyed, rebuilt_orders
            ),
        )
        may_delete = batch.whole_orders is not None and run.target_rows > 0
        if not run.rows_synced and not may_delete:
            return run, PendingLoad(self.target.record)
        pending_load = self.target.merge_orders(batch.loadable, batch.whole_orders)
        target_rows = run.target_rows - pending_load.rows_removed + run.rows_synced
        return (
            replace(
                run, rows_removed=pending_load.rows_removed, target_rows=target_rows
            ),
            pending_load,
        )

    def publish(
        self, batch: StagedBatch, run: SyncRun, pending_load: PendingLoad
    ) -> SyncRun:
        """Atomically commit the written rows, the run log entry and the new watermark."""
        run = replace(
            run, mark=self.policy.next_mark(run, batch.newest_version, self.clock())
        )
        pending_load.publish(run)
        return run
