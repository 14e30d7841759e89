"""Reports on the order lifecycle, from cart to delivery."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    percentile,
    sequence,
    struct,
)

from tradeloom.functions.documents import json_text
from tradeloom.functions.money import minor_to_major
from tradeloom.functions.numbers import sum_or_zero
from tradeloom.functions.text import PLATFORMS, clean_text
from tradeloom.functions.times import day_after, month_start
from tradeloom.operators.ordered import ordered_groups
from tradeloom.plans.order_lines import (
    cart_platforms,
    join_platform,
    placed_orders,
    provider_sessions,
)
from tradeloom.sources.shop import Shop


def conversion_funnel(shop: Shop) -> DataFrame:
    """Count carts per month and platform, and how many reached a payment attempt, an order and a delivery."""
    attempts = (
        shop["payment_session"].selectExpr("cart_id", "true AS attempted").distinct()
    )
    orders = (
        placed_orders(shop["shop_order"])
        .groupBy("cart_id")
        .agg(count("delivered_at").alias("deliveries"))
    )
    funnel_stages = attempts.join(orders, "cart_id", "left")
    carts = cart_platforms(shop["cart"]).join(funnel_stages, "cart_id", "left")
    return carts.groupBy(
        month_start(col("created_at")).alias("created_month"), "platform"
    ).agg(
        count("*").alias("carts"),
        count("attempted").alias("attempted"),
        count("deliveries").alias("ordered"),
        count_if(col("deliveries") > 0).alias("delivered"),
    )


def payment_mode_by_platform(sessions: DataFrame, carts: DataFrame) -> DataFrame:
    """Aggregate the provider's payment attempts by month and cleaned mode, with counts pivoted by platform."""
    attempts = provider_sessions(sessions).withColumn(
        "mode", json_text(col("data"), "mode")
    )
    month = month_start(col("created_at")).alias("created_month")
    mode = clean_text(col("mode")).alias("mode")
    per_month_and_mode = join_platform(attempts, carts).groupBy(month, mode)
    return per_month_and_mode.agg(
        *(count_if(col("platform") == name).alias(name) for name in PLATFORMS),
        minor_to_major(sum_or_zero("amount")).alias("amount"),
    )


def status_history(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 order history, starting from the snapshot and merging consecutive same-status versions."""
    columns = ["id", "ts_order_status AS status", "updated_at AS valid_from"]
    distinct_changes = changes.selectExpr(*columns, "change_id").distinct()
    versions = distinct_changes.unionByName(
        orders.selectExpr(*columns), allowMissingColumns=True
    )
    intervals = (
        ordered_groups(versions, ["id"], ["change_id"])
        .with_row_number("version_no")
        .with_total("all_versions", lit(1))
        .where_changed("status")
        .with_row_number("spell_no")
        .with_next("next", "valid_from", "version_no")
        .result()
    )
    return intervals.selectExpr(
        "id",
        "CAST(spell_no AS int) AS spell_no",
        "status",
        "coalesce(next.version_no, all_versions + 1) - version_no AS versions",
        "valid_from",
        "next.valid_from AS valid_to",
        "next IS NULL AS is_current",
    )


def open_order_backlog(
    orders: DataFrame,
    distributors: DataFrame,
    start_date: date,
    end_date: date,
    overdue_after_days: int = 7,
) -> DataFrame:
    """Count open (created but not yet shipped) orders per distributor and day, and how many are overdue.

    Counts are running sums of a few deltas per order, which avoids a row for every day an order is open. Unmatched
    distributors are grouped under null.
    """

    def make_delta(day: Column, open_delta: int, overdue_delta: int) -> Column:
        clamped = least(greatest(day, lit(start_date)), closed)
        return struct(
            clamped.alias("day"),
            lit(open_delta).alias("opened"),
            lit(overdue_delta).alias("overdue"),
        )

    created = col("created_at").cast("date")
    closed = least(col("shipped_at").cast("date"), lit(end_date + timedelta(days=1)))
    deltas = array(
        make_delta(created, 1, 0),
        make_delta(created + overdue_after_days + 1, 0, 1),
        make_delta(closed, -1, -1),
    )
    eligible = placed_orders(orders).where(
        "created_at IS NOT NULL AND ts_order_status != 'cancelled'"
    )
    joined = eligible.join(
        distributors.selectExpr("id AS distributor_id", "id AS known_id"),
        "distributor_id",
        "left",
    )
    daily_deltas = joined.select(
        col("known_id").alias("distributor_id"), inline(deltas)
    ).groupBy("distributor_id", "day")

    window = Window.partitionBy("distributor_id").orderBy("day")
    backlog = daily_deltas.agg(
        F.sum(F.sum("opened")).over(window).alias("open_orders"),
        F.sum(F.sum("overdue")).over(window).alias("overdue_orders"),
        lead("day").over(window).alias("next_day"),
    )
    report_day = explode(sequence("day", col("next_day") - 1)).alias("report_day")
    return backlog.where("open_orders > 0").select(
        "distributor_id", report_day, "open_orders", "overdue_orders"
    )


def distributor_lead_times(orders: DataFrame, distributors: DataFrame) -> DataFrame:
    """Return each distributor's mean days to dispatch, and its exact median and 90th percentile days to delivery."""
    created = col("created_at").cast("date")
    dispatch_days, delivery_days = (
        datediff(day_after(col(c)), created) for c in ("shipped_at", "delivered_at")
    )
    delivered_orders = orders.where(
        "created_at <= shipped_at AND shipped_at <= delivered_at"
    )
    # Exact percentiles are cheap here: they keep one counter per distinct value, and day counts have low cardinality.
    lead_times = delivered_orders.groupBy("distributor_id").agg(
        count("*").alias("order_count"),
        avg(dispatch_days).alias("mean_dispatch_days"),
        percentile(delivery_days, [0.5, 0.9]).alias("delivery_days"),
    )
    return lead_times.join(
        distributors.withColumnRenamed("id", "distributor_id"), "distributor_id"
    ).select(
        "distributor_id",
        clean_text(col("business_name")).alias("distributor"),
        "order_count",
        "mean_dispatch_days",
        col("delivery_days")[0].alias("median_delivery_days"),
        col("delivery_days")[1].alias("p90_delivery_days"),
    )
