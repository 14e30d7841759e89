"""Streaming jobs that sessionize payment attempts and join them to their carts.

Spark's session windows and outer stream joins emit a row only after the watermark has passed, and then drop late
data. These jobs emit immediately instead, and update the stored rows when late data changes the result.
"""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    lit,
    size,
    when,
)

from tradeloom.folders import ScratchFolder
from tradeloom.functions.numbers import floor_divide
from tradeloom.functions.times import EPOCH, micros_between, utc_literal
from tradeloom.operators.ordered import ordered_groups
from tradeloom.plans.order_lines import provider_sessions
from tradeloom.sinks.layered import LayeredTable
from tradeloom.streaming.job import UpsertingJob
from tradeloom.workspace import materialize


class RetryBursts(UpsertingJob):
    """Detects retry bursts: two or more attempts on one cart, each at most ``gap`` after the previous one.

    Attempts are pre-aggregated into time buckets of length ``gap``. A bucket cannot span two bursts, so bursts are
    built from buckets, and even a hot cart has only one row per bucket. Stored bursts, including single attempts,
    are sorted by their last bucket (``last_slot``), and a batch skips those that ended before its earliest attempt.
    """

    gap = timedelta(minutes=10)

    _KEY = ["cart_id", "last_slot"]

    @cached_property
    def bursts(self) -> LayeredTable:
        schema = (
            "cart_id string, last_slot bigint, first_at timestamp_ntz, last_at timestamp_ntz, "
            "attempts bigint, provider_ids array<string>"
        )
        return LayeredTable(
            self.spark,
            f"{self.location}/bursts",
            schema,
            self._KEY,
            sort_by=["last_slot"],
        )

    def stream(self) -> DataFrame:
        attempts = self.follow("payment_session").where(
            "cart_id IS NOT NULL AND created_at IS NOT NULL"
        )
        return attempts.select("cart_id", "provider_id", "created_at")

    def store(self, batch: DataFrame, batch_id: int, staging: ScratchFolder) -> None:
        buckets = materialize(self._summed_into_slots(batch), staging)
        (min_bucket,) = buckets.agg(F.min("last_slot")).first()
        if min_bucket is None:
            return
        cart_ids = buckets.select("cart_id").distinct()
        is_merge_candidate = col("last_slot") >= min_bucket - 1
        existing = materialize(self.bursts.read(cart_ids, is_merge_candidate), staging)
        intervals = existing.withColumn("is_new", lit(False)).unionByName(
            buckets.withColumn("is_new", lit(True))
        )
        bursts = materialize(self._assemble(intervals, staging), staging)
        self.bursts.apply(
            batch_id, bursts, existing.join(bursts, self._KEY, "left_anti")
        )

    def result(self) -> DataFrame:
        providers = size("provider_ids").cast("bigint").alias("providers")
        return (
            self.bursts.read()
            .where("attempts >= 2")
            .select("cart_id", "first_at", "last_at", "attempts", providers)
        )

    def _summed_into_slots(self, attempts: DataFrame) -> DataFrame:
        return attempts.groupBy(
            "cart_id", _time_bucket(col("created_at"), self.gap).alias("last_slot")
        ).agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            count("*").alias("attempts"),
            collect_set("provider_id").alias("provider_ids"),
        )

    def _assemble(self, intervals: DataFrame, staging: ScratchFolder) -> DataFrame:
        """Merge each cart's stored bursts and new buckets where they overlap or are at most ``gap`` apart."""
        burst_start = when(
            col("first_at") <= col("latest_before") + self.gap, None
        ).otherwise(col("first_at"))
        labelled = (
            ordered_groups(intervals, ["cart_id"], ["first_at", "is_new"], staging)
            .with_max_before("latest_before", "last_at")
            .with_max_before("opened_before", burst_start)
            .result()
        )
        return labelled.groupBy(
            "cart_id", coalesce(burst_start, "opened_before").alias("first_at")
        ).agg(
            F.max("last_slot").alias("last_slot"),
            F.max("last_at").alias("last_at"),
            F.sum("attempts").alias("attempts"),
            array_distinct(flatten(collect_set("provider_ids"))).alias("provider_ids"),
        )


class CartPaymentMatch(UpsertingJob):
    """Joins each cart to the provider's attempts within ``window`` of its creation, with a null session if unmatched.

    Either side may arrive first, since both are buffered in stream-stream join state; no batch reads the stored rows.
    The join key includes a time bucket of length ``window``, which reduces skew from carts that are retried for weeks.
    """

    window = timedelta(hours=2)

    @cached_property
    def matches(self) -> LayeredTable:
        schema = "cart_id string, cart_created_at timestamp_ntz, session_id string, attempted_at timestamp_ntz"
        return LayeredTable(
            self.spark, f"{self.location}/matches", schema, ["cart_id", "session_id"]
        )

    def stream(self) -> DataFrame:
        carts = (
            self.follow("cart")
            .selectExpr("id AS cart_id", "created_at AS cart_created_at")
            .dropna()
        )
        sessions = provider_sessions(self.follow("payment_session"), self.rules)
        attempts = sessions.selectExpr(
            "cart_id", "id AS session_id", "created_at AS attempted_at"
        )
        cart_created_at = col("cart_created_at")
        attempted_at = col("attempted_at")
        cart_bucket = _time_bucket(cart_created_at, self.window)
        bucketed_carts = _enforce_non_nullable(
            carts.withColumn("slot", explode(array(cart_bucket, cart_bucket + 1)))
        )
        bucketed_attempts = _enforce_non_nullable(
            attempts.withColumn("slot", _time_bucket(attempted_at, self.window))
        )
        joined = bucketed_carts.join(bucketed_attempts, ["cart_id", "slot"])
        matches = joined.where(
            attempted_at.between(cart_created_at, cart_created_at + self.window)
        ).drop("slot")
        return matches.unionByName(carts, allowMissingColumns=True)

    def store(self, batch: DataFrame, batch_id: int, staging: ScratchFolder) -> None:
        # A cart arrives no later than its first match, so its null-session row is never inserted after the delete.
        matches = batch.where("session_id IS NOT NULL")
        new_carts = batch.where("session_id IS NULL")
        delete_keys = matches.select(
            "cart_id", lit(None).cast("string").alias("session_id")
        ).distinct()
        self.matches.apply(
            batch_id,
            matches.unionByName(new_carts.join(delete_keys, "cart_id", "left_anti")),
            delete_keys,
        )

    def result(self) -> DataFrame:
        return self.matches.read()


def _enforce_non_nullable(df: DataFrame) -> DataFrame:
    """Drop rows containing nulls and mark every column as non-nullable.

    Otherwise Spark infers non-nullability only for non-empty batches, and rejects its own state schema on restart.
    """
    defaults = {
        "string": lit(""),
        "bigint": lit(0),
        "timestamp_ntz": expr("TIMESTAMP_NTZ '1970-01-01'"),
    }
    return df.dropna().select(
        [coalesce(name, defaults[dtype]).alias(name) for name, dtype in df.dtypes]
    )


def _time_bucket(timestamp: Column, bucket_size: timedelta) -> Column:
    return floor_divide(
        micros_between(utc_literal(EPOCH), timestamp),
        bucket_size // timedelta.resolution,
    )
