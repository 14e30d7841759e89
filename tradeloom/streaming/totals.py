"""Running aggregates held in Spark's state store. Each micro-batch upserts only the rows it changed."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct

from tradeloom.folders import ScratchFolder
from tradeloom.functions.documents import extract_json_fields
from tradeloom.functions.money import minor_to_major
from tradeloom.functions.numbers import sum_or_zero
from tradeloom.functions.text import clean_text
from tradeloom.functions.times import hour_start
from tradeloom.plans.catalog import base_prices, price_recency_ordering
from tradeloom.plans.order_lines import provider_sessions
from tradeloom.sinks.layered import LayeredTable
from tradeloom.streaming.job import UpsertingJob


class RunningAggregate(UpsertingJob):
    """A streaming aggregation by ``keys`` whose result is upserted into a table."""

    output_mode = "update"
    keys: tuple[str, ...]

    @cached_property
    def table(self) -> LayeredTable:
        schema = ", ".join(f"{name} {dtype}" for name, dtype in self.stream().dtypes)
        return LayeredTable(self.spark, f"{self.location}/result", schema, self.keys)

    def store(self, batch: DataFrame, batch_id: int, staging: ScratchFolder) -> None:
        self.table.apply(batch_id, batch)

    def result(self) -> DataFrame:
        return self.table.read()


class CurrentPrices(RunningAggregate):
    """Tracks the latest base price for each variant. A late-arriving older price does not overwrite it."""

    keys = ("variant_id",)

    def stream(self) -> DataFrame:
        prices = base_prices(self.follow("money_amount")).where(
            "variant_id IS NOT NULL"
        )
        record = struct("id", "amount", "currency_code", "created_at")
        latest = prices.groupBy("variant_id").agg(
            max_by(record, struct(*price_recency_ordering())).alias("newest")
        )
        return latest.select(
            "variant_id",
            col("newest.id").alias("price_id"),
            minor_to_major(col("newest.amount")).alias("price"),
            "newest.currency_code",
            "newest.created_at",
        )


class DiscountTotals(RunningAggregate):
    """Aggregates loyalty ledger entries per order or campaign, so consumers do not have to rescan the full ledger."""

    keys = ("reference_id",)

    def stream(self) -> DataFrame:
        ledger_entries = self.follow("loyalty_ledger").where("reference_id IS NOT NULL")
        return ledger_entries.groupBy("reference_id").agg(
            count("*").alias("bookings"),
            minor_to_major(F.sum("discount_value")).alias("discount"),
            F.max("created_at").alias("last_booked_at"),
        )


class HourlyPayments(RunningAggregate):
    """Aggregates the provider's payment attempts, failures and amounts by hour and cleaned payment mode."""

    keys = ("hour_start", "mode")

    def stream(self) -> DataFrame:
        sessions = provider_sessions(self.follow("payment_session"), self.rules).where(
            "created_at IS NOT NULL"
        )
        parsed_sessions = sessions.withColumn(
            "reply", extract_json_fields(col("data"), "mode", "status")
        )
        hour = hour_start(col("created_at")).alias("hour_start")
        mode = clean_text(col("reply.mode")).alias("mode")
        return parsed_sessions.groupBy(hour, mode).agg(
            count("*").alias("sessions"),
            count_if(col("reply.status") == "failure").alias("failures"),
            minor_to_major(sum_or_zero("amount")).alias("amount"),
        )
