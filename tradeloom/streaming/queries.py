"""Entry points that run a streaming job in the workspace over all available source data and return its result."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.streaming.job import StreamJob
from tradeloom.streaming.orders import (
    ChangeLanding,
    OrderLineSync,
    OverdueDispatches,
    StatusCounts,
)
from tradeloom.streaming.payments import CartPaymentMatch, RetryBursts
from tradeloom.streaming.totals import CurrentPrices, DiscountTotals, HourlyPayments
from tradeloom.workspace import new_workspace_path


def stream_sync_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order-line table, loaded from the snapshot and then updated from the change feed."""
    return _run_until_caught_up(OrderLineSync, spark, source_dir)


def stream_change_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the deduplicated changes landed in daily partitions, excluding those with a null ``updated_at``."""
    landed = _run_until_caught_up(ChangeLanding, spark, source_dir)
    return landed.select(
        "change_id",
        "id",
        "display_id",
        "updated_at",
        "ts_order_status",
        "arrived_at",
        "arrival_date",
    )


def stream_order_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current order counts per distributor and status."""
    return _run_until_caught_up(StatusCounts, spark, source_dir)


def stream_overdue_dispatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the orders that were neither shipped nor cancelled within 72 hours of being placed."""
    return _run_until_caught_up(OverdueDispatches, spark, source_dir)


def stream_current_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current base price for each variant."""
    return _run_until_caught_up(CurrentPrices, spark, source_dir)


def stream_discount_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the loyalty ledger entry count and total discount per order or campaign."""
    return _run_until_caught_up(DiscountTotals, spark, source_dir)


def stream_hourly_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return payment attempts, failures and amounts aggregated by hour and payment mode."""
    return _run_until_caught_up(HourlyPayments, spark, source_dir)


def stream_payment_retry_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the bursts of repeated payment attempts for each cart."""
    return _run_until_caught_up(RetryBursts, spark, source_dir)


def stream_cart_payment_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each cart left-joined to the payment attempts made within two hours of its creation."""
    return _run_until_caught_up(CartPaymentMatch, spark, source_dir)


def _run_until_caught_up(
    job_class: type[StreamJob], spark: SparkSession, source_dir: str
) -> DataFrame:
    return job_class(spark, source_dir, new_workspace_path(spark, "stream")).catch_up()
