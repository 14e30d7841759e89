"""Streaming jobs that consume the order change feed."""

from dataclasses import replace
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tradeloom.folders import ScratchFolder
from tradeloom.functions.times import utc_literal
from tradeloom.operators.dedup import latest_per_key
from tradeloom.operators.sieve import split_by_keys
from tradeloom.plans.batches import build_change_batch
from tradeloom.plans.order_changes import filter_to_orders
from tradeloom.plans.order_lines import ORDER_KEY
from tradeloom.sinks.layered import LayeredTable
from tradeloom.sources.schemas import SOURCE_SCHEMAS
from tradeloom.sources.shop import open_validated_shop, read_checked_table
from tradeloom.streaming.job import StreamJob, UpsertingJob
from tradeloom.sync.jobs import sync_orders
from tradeloom.sync.log import require_success
from tradeloom.sync.orders import OrderSync
from tradeloom.sync.warehouse import ORDERS, FileWarehouse
from tradeloom.workspace import materialize

# Batch ID for a table's initial load, which precedes the stream's first micro-batch.
_SEED_BATCH_ID = -1
_CHANGES_PER_FILE = 2_000_000


class OrderLineSync(UpsertingJob):
    """Upserts changes into the warehouse ``orders`` table at ``location``, loading the snapshot first if needed.

    Each change is enriched and cleaned as in the batch sync. Every row stores its ``change_id``, so a late or
    duplicate change never overwrites a newer one. A change that is filtered out does not delete existing rows.
    """

    @cached_property
    def warehouse(self) -> FileWarehouse:
        return FileWarehouse(self.spark, self.location)

    def prepare(self) -> None:
        last_run = self.warehouse.last_run(ORDERS)
        if last_run is None or last_run.mark is None:
            require_success(
                sync_orders(
                    open_validated_shop(self.spark, self.source_dir),
                    self.warehouse,
                    rules=self.rules,
                )
            )

    def stream(self) -> DataFrame:
        return self.follow("order_change")

    def store(self, batch: DataFrame, batch_id: int, staging: ScratchFolder) -> None:
        if self.warehouse.last_run(ORDERS).stream_batches > batch_id:
            return
        sync = OrderSync(self.warehouse, rules=self.rules)
        started_run = replace(
            sync.begin(), since=sync.policy.start, stream_batches=batch_id + 1
        )
        # Reopen the other tables for every micro-batch to pick up the line items and payments of new orders.
        shop = filter_to_orders(
            open_validated_shop(self.spark, self.source_dir), batch, staging
        )
        changes = build_change_batch(shop, started_run.since, self.rules, staging)
        run, load = sync.write(
            sync.check(
                self._newer_than_stored(changes, staging), started_run, "change_id"
            )
        )
        load.publish(run)

    def result(self) -> DataFrame:
        return self.warehouse.read(ORDERS)

    def _newer_than_stored(
        self, changes: DataFrame, staging: ScratchFolder
    ) -> DataFrame:
        """Drop staged changes that are not newer than the stored row, comparing only keys and change IDs."""
        stored = self.warehouse.orders_with_origin(matching=changes.select(*ORDER_KEY))
        stored_versions = stored.where("change_id IS NOT NULL").selectExpr(
            *ORDER_KEY, "change_id AS stored_id"
        )
        joined = changes.select(*ORDER_KEY, "change_id").join(
            stored_versions, list(ORDER_KEY)
        )
        stale_keys = materialize(
            joined.where("(stored_id < change_id) IS NOT TRUE").select(*ORDER_KEY),
            staging,
        )
        return split_by_keys(changes, stale_keys, staging)[1]


class ChangeLanding(StreamJob):
    """Writes deduplicated changes to the landing area, partitioned by arrival date.

    Changes with a null ``updated_at`` are quarantined, because a high-water mark filter would never select them.
    """

    def stream(self) -> DataFrame:
        changes = self.follow("order_change").dropDuplicates(["change_id"])
        area = when(isnull("updated_at"), "quarantine").otherwise("landed")
        routed = changes.withColumns(
            {"area": area, "arrival_date": col("arrived_at").cast("date")}
        )
        # Write a low-volume day as one file and split a high-volume day across tasks.
        return routed.repartition(
            "area", "arrival_date", expr(f"change_id div {_CHANGES_PER_FILE}")
        )

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return (
            writer.format("parquet")
            .partitionBy("area", "arrival_date")
            .option("path", f"{self.location}/changes")
        )

    def result(self) -> DataFrame:
        return self._read("landed")

    def quarantine(self) -> DataFrame:
        return self._read("quarantine")

    def _read(self, area: str) -> DataFrame:
        reader = self.spark.read.schema(
            f"{SOURCE_SCHEMAS['order_change']}, area string, arrival_date date"
        )
        return (
            reader.parquet(f"{self.location}/changes")
            .where(col("area") == area)
            .drop("area")
        )


class StatusCounts(UpsertingJob):
    """Counts orders by distributor and status, seeded from the snapshot. Orders count only in their latest group."""

    _GROUP = ("distributor_id", "status")

    @cached_property
    def orders(self) -> LayeredTable:
        schema = "id string, change_id bigint, distributor_id string, status string, shipped boolean"
        return LayeredTable(self.spark, f"{self.location}/orders", schema, ["id"])

    @cached_property
    def counts(self) -> LayeredTable:
        schema = "distributor_id string, status string, order_count bigint, shipped_orders bigint"
        return LayeredTable(self.spark, f"{self.location}/counts", schema, self._GROUP)

    def prepare(self) -> None:
        if self.orders.has_applied(_SEED_BATCH_ID):
            return
        snapshot = read_checked_table(self.spark, self.source_dir, "shop_order")
        orders = self._versions(
            snapshot.withColumn("change_id", lit(None).cast("bigint"))
        )
        self.counts.apply(_SEED_BATCH_ID, self._add_up(self._tally(orders, 1)))
        self.orders.apply(_SEED_BATCH_ID, orders)

    def stream(self) -> DataFrame:
        return self._versions(self.follow("order_change"))

    def store(self, batch: DataFrame, batch_id: int, staging: ScratchFolder) -> None:
        previous = materialize(
            self.orders.read(matching=batch.select("id").distinct()), staging
        )
        latest = materialize(
            latest_per_key(previous.unionByName(batch), ["id"], ["change_id"]), staging
        )
        deltas = materialize(
            self._add_up(self._tally(previous, -1).union(self._tally(latest, 1))),
            staging,
        )
        counts = self._add_up(
            self.counts.read(matching=deltas.select(*self._GROUP)).union(deltas)
        )
        # Commit the counts first: the deltas can only be computed before the stored orders are updated.
        self.counts.apply(
            batch_id, counts.where("order_count > 0"), counts.where("order_count = 0")
        )
        self.orders.apply(batch_id, latest)

    def result(self) -> DataFrame:
        return self.counts.read()

    @staticmethod
    def _versions(orders: DataFrame) -> DataFrame:
        return orders.selectExpr(
            "id",
            "change_id",
            "distributor_id",
            "ts_order_status AS status",
            "shipped_at IS NOT NULL AS shipped",
        )

    def _tally(self, orders: DataFrame, sign: int) -> DataFrame:
        shipped = when(col("shipped"), sign).otherwise(0)
        return orders.select(
            *self._GROUP,
            lit(sign).alias("order_count"),
            shipped.alias("shipped_orders"),
        )

    def _add_up(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self._GROUP).agg(
            *(F.sum(c).alias(c) for c in ("order_count", "shipped_orders"))
        )


class OverdueDispatches(UpsertingJob):
    """Flags placed orders that were neither shipped nor cancelled by their deadline.

    Deadlines are compared with event time: the maximum ``updated_at`` seen so far. An order is flagged once event time
    passes its deadline, even if the order is not in that micro-batch, and a late change showing it closed on time
    clears the flag. Per-order timestamps are kept in Spark's state store. Each micro-batch writes the updated orders
    together with the current event time, so it never needs to read the stored rows.
    """

    output_mode = "update"
    time_allowed = timedelta(hours=72)

    @cached_property
    def watched(self) -> LayeredTable:
        """The table of placed orders that are not known to have closed by their deadline."""
        schema = "id string, placed_at timestamp_ntz, deadline timestamp_ntz, closed_at timestamp_ntz"
        return LayeredTable(self.spark, f"{self.location}/watched", schema, ["id"])

    def stream(self) -> DataFrame:
        status = col("ts_order_status")
        updated_at = col("updated_at")
        is_closed = isnotnull("shipped_at") | (status == "cancelled")
        per_order = (
            self.follow("order_change").where(updated_at.isNotNull()).groupBy("id")
        )
        return per_order.agg(
            F.min(when(status == "placed", updated_at)).alias("placed_at"),
            F.min(when(is_closed, updated_at)).alias("closed_at"),
            F.max(updated_at).alias("last_written"),
        )

    def store(self, batch: DataFrame, batch_id: int, staging: ScratchFolder) -> None:
        (max_updated_at,) = batch.agg(F.max("last_written")).first()
        event_time = max(self._feed_time(), max_updated_at or datetime.min)
        deadline = (col("placed_at") + self.time_allowed).alias("deadline")
        placed = batch.where("placed_at IS NOT NULL").select(
            "id", "placed_at", deadline, "closed_at"
        )
        on_time = expr("(closed_at <= deadline) IS TRUE")
        self.watched.apply(
            batch_id,
            placed.where(~on_time),
            placed.where(on_time),
            feed_time=event_time.isoformat(),
        )

    def result(self) -> DataFrame:
        is_overdue = col("deadline") < utc_literal(self._feed_time())
        return self.watched.read().where(is_overdue)

    def _feed_time(self) -> datetime:
        stored_time = self.watched.note("feed_time")
        return datetime.fromisoformat(stored_time) if stored_time else datetime.min
