"""Anomaly detection that ranks orders for review by their deviation from the retailer's baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    asinh,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
)

from tradeloom.functions.money import minor_to_major
from tradeloom.operators.dedup import latest_with_totals
from tradeloom.operators.joins import skew_join
from tradeloom.operators.ordered import ordered_table
from tradeloom.plans.order_lines import join_discounts, placed_orders
from tradeloom.plans.sales import with_line_totals
from tradeloom.sources.shop import Shop
from tradeloom.workspace import materialize

# Each retailer's baseline is smoothed with this many average orders, so new retailers use the global baseline.
_PRIOR_ORDERS = 5
# Features are log-scaled, so this floor treats a deviation of about 5% as normal even for low-variance retailers.
_MIN_STDDEV = 0.05


def compute_order_metrics(shop: Shop) -> DataFrame:
    """Return each retailer's placed orders with quantity, amount, discount, latest payment and payment attempts."""
    sessions = shop["payment_session"].selectExpr(
        "cart_id", "id AS session_id", "amount AS paid"
    )
    payments = latest_with_totals(
        sessions, ["cart_id"], ["session_id"], {"attempts": count("*")}
    )
    orders = (
        placed_orders(shop["shop_order"])
        .where("customer_id IS NOT NULL")
        .transform(skew_join, payments, "cart_id", "left")
        .transform(join_discounts, shop["loyalty_ledger"])
        .transform(with_line_totals, shop["line_item"])
        .fillna(0, ["paid", "discount", "attempts"])
        .withColumnRenamed("line_value", "line_amount")
    )
    amounts = [
        minor_to_major(col(name)).alias(name)
        for name in ("line_amount", "discount", "paid")
    ]
    return orders.select("id", "customer_id", "quantity", *amounts, "attempts")


def rank_unusual_orders(orders: DataFrame) -> DataFrame:
    """Rank rows from ``compute_order_metrics`` by their deviation from the same retailer's other orders.

    ``score`` is the L2 norm of the per-feature z-scores. ``reason`` is the feature with the largest absolute
    z-score, and ``deviation`` is its signed z-score.
    """
    features = _log_scaled_features()
    features_df = materialize(
        orders.withColumn(
            "traits", struct(*(expr.alias(n) for n, expr in features.items()))
        )
    )
    stats = features_df.groupBy("customer_id").agg(
        count("*").alias("orders"),
        struct(*(F.sum(_get_feature(name)).alias(name) for name in features)).alias(
            "sums"
        ),
        struct(
            *(F.sum(_get_feature(name) ** 2).alias(name) for name in features)
        ).alias("squares"),
    )
    z_scores = skew_join(features_df, stats, "customer_id").withColumn(
        "departures", _compute_z_scores(features_df, list(features))
    )
    score = sqrt(
        aggregate(
            "departures", lit(0.0), lambda acc, z_score: acc + z_score["size"] ** 2
        )
    )
    top_z = array_max("departures")
    scored = z_scores.select(
        *orders.columns,
        score.alias("score"),
        top_z["reason"].alias("reason"),
        top_z["deviation"].alias("deviation")
    )
    ranked = ordered_table(
        scored.withColumn("calm", -col("score")), ["calm", "id"]
    ).with_row_number("position")
    return ranked.result().select("position", *scored.columns)


def _log_scaled_features() -> dict[str, Column]:
    """Return the order feature expressions on a log-like scale that supports zero and negative values."""
    log_quantity = asinh("quantity")
    log_amount = asinh("line_amount")
    return {
        "quantity": log_quantity,
        "price": log_amount - log_quantity,
        "discount": log_amount - asinh(col("line_amount") - col("discount")),
        "payment": asinh(col("paid") + col("discount")) - log_amount,
        "attempts": log1p("attempts"),
    }


def _get_feature(name: str) -> Column:
    return col("traits")[name]


def _compute_z_scores(features_df: DataFrame, feature_names: Sequence[str]) -> Column:
    moments = [
        struct(avg(_get_feature(name)), avg(_get_feature(name) ** 2))
        for name in feature_names
    ]
    z_scores = []
    for name, (global_mean, global_mean_sq) in zip(
        feature_names, features_df.agg(*moments).first()
    ):
        # Use leave-one-out statistics so that an outlier cannot mask itself by shifting its own baseline.
        sample_size = col("orders") - 1 + _PRIOR_ORDERS
        mean = (
            col("sums")[name] - _get_feature(name) + _PRIOR_ORDERS * lit(global_mean)
        ) / sample_size
        mean_sq = (
            col("squares")[name]
            - _get_feature(name) ** 2
            + _PRIOR_ORDERS * lit(global_mean_sq)
        ) / sample_size
        z_score = (_get_feature(name) - mean) / sqrt(
            greatest(mean_sq - mean**2, lit(_MIN_STDDEV**2))
        )
        magnitude = F.abs(z_score).alias("size")
        reason = lit(name).alias("reason")
        z_scores.append(struct(magnitude, reason, z_score.alias("deviation")))
    return array(*z_scores)
