"""Retailer activity, RFM and cohort retention reports."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    datediff,
    expr,
    lit,
    month,
    when,
    year,
)

from tradeloom.functions.money import minor_to_major
from tradeloom.functions.times import month_start, utc_literal
from tradeloom.operators.ordered import ordered_groups
from tradeloom.plans.order_lines import placed_orders
from tradeloom.plans.sales import with_line_totals
from tradeloom.sources.shop import Shop
from tradeloom.workspace import materialize


def retailer_activity(shop: Shop, as_of: datetime) -> DataFrame:
    """Compute each retailer's days since last order, order count and total value from orders before ``as_of``."""
    orders = placed_orders(shop["shop_order"]).where(
        col("created_at") < utc_literal(as_of)
    )
    orders_by_customer = with_line_totals(orders, shop["line_item"]).groupBy(
        "customer_id"
    )
    totals = orders_by_customer.agg(
        datediff(
            utc_literal(as_of).cast("date"), F.max("created_at").cast("date")
        ).alias("recency_days"),
        count("*").alias("order_count"),
        minor_to_major(F.sum("line_value")).alias("line_amount"),
    )
    return totals.join(
        shop["shop_customer"].selectExpr("id AS customer_id"), "customer_id"
    )


def rfm_scores(activity: DataFrame, num_bins: int = 5) -> DataFrame:
    """Score each RFM metric from 1 to ``num_bins`` by the fraction of retailers that rank strictly lower.

    Only distinct metric values are ranked, to find the threshold for each score. Retailers are then compared against
    those few thresholds, which avoids sorting the retailers themselves.
    """
    activity = materialize(activity)
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "monetary_score": col("line_amount"),
    }
    counts = (
        activity.withColumns(metrics)
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    ranked = (
        ordered_groups(counts, ["score"], ["merit"])
        .with_running_sum("so_far", "count")
        .with_total("all", "count")
    )
    num_lower = col("so_far") - col("count")
    bounds = [
        F.min(when(num_lower * num_bins >= col("all") * i, col("merit")))
        for i in range(1, num_bins)
    ]
    thresholds = dict(
        ranked.result().groupBy("score").agg(array_compact(array(*bounds))).collect()
    )
    return activity.withColumns(
        {
            score_col: sum(
                (
                    (metric >= threshold).cast("int")
                    for threshold in thresholds.get(score_col, [])
                ),
                lit(1),
            )
            for score_col, metric in metrics.items()
        }
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Group retailers into cohorts by first order month and compute each cohort's monthly retention."""
    valid_orders = placed_orders(orders).where(
        "customer_id IS NOT NULL AND created_at IS NOT NULL"
    )
    # The window partitions below stay small: at most one row per calendar month for each retailer or cohort.
    monthly_orders = valid_orders.groupBy(
        "customer_id", month_start(col("created_at")).alias("month")
    ).count()
    cohorts = monthly_orders.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    months_since = (
        (year("month") - year("cohort_month")) * 12
        + month("month")
        - month("cohort_month")
    )
    activity = cohorts.groupBy("cohort_month", months_since.alias("months_since")).agg(
        count("*").alias("active_retailers"), F.sum("count").alias("order_count")
    )
    with_size = activity.withColumn(
        "cohort_size",
        F.max("active_retailers").over(Window.partitionBy("cohort_month")),
    )
    return with_size.withColumn("retention", expr("active_retailers / cohort_size"))
