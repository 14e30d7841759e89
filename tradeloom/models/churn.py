"""Retailer churn prediction."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    log1p,
    when,
)

from tradeloom.functions.times import days_between, utc_literal
from tradeloom.plans.order_lines import placed_orders
from tradeloom.sources.shop import Shop


def build_retailer_snapshots(
    shop: Shop, cutoffs: Sequence[datetime], horizon: timedelta = timedelta(days=90)
) -> DataFrame:
    """Build point-in-time features and a ``churned`` label per ``cutoff`` for each retailer with prior orders.

    A retailer has churned if they place no order within ``horizon`` after the cutoff.
    """
    ordered_at = col("created_at")
    cutoff = col("cutoff")
    before_cutoff = ordered_at < cutoff
    orders = placed_orders(shop["shop_order"]).withColumn(
        "cutoff", explode(array(*map(utc_literal, cutoffs)))
    )
    snapshots = orders.groupBy("customer_id", "cutoff").agg(
        count_if(before_cutoff).alias("prior_orders"),
        count_if(before_cutoff & (ordered_at >= cutoff - horizon)).alias(
            "recent_orders"
        ),
        days_between(F.max(when(before_cutoff, ordered_at)), cutoff).alias(
            "silent_days"
        ),
        days_between(F.min(ordered_at), cutoff).alias("known_days"),
        (count_if(~before_cutoff & (ordered_at < cutoff + horizon)) == 0).alias(
            "churned"
        ),
    )
    customers = shop["shop_customer"].selectExpr("id AS customer_id")
    return snapshots.where("prior_orders > 0").join(customers, "customer_id")


@dataclass(frozen=True)
class ChurnModel:
    """Logistic regression on a retailer's order recency relative to their own order frequency."""

    regression: LogisticRegressionModel | None
    base_rate: float

    @classmethod
    def fit(cls, snapshots: DataFrame) -> "ChurnModel":
        """Train on rows from ``build_retailer_snapshots``. Fall back to the base rate if either class is missing."""
        row_count, churned_count = snapshots.agg(
            count("*"), count_if("churned")
        ).first()
        base_rate = (churned_count + 1) / (row_count + 2)
        if churned_count in (0, row_count):
            return cls(None, base_rate)
        training_df = _with_features(snapshots).withColumn(
            "label", col("churned").cast("double")
        )
        return cls(
            LogisticRegression(regParam=0.01, tol=1e-4).fit(training_df), base_rate
        )

    def predict(self, snapshots: DataFrame) -> DataFrame:
        """Add ``churn_probability`` to rows from ``build_retailer_snapshots``, using only pre-cutoff data."""
        if self.regression is None:
            return snapshots.withColumn("churn_probability", lit(self.base_rate))
        scored = self.regression.transform(_with_features(snapshots))
        return scored.select(
            *snapshots.columns,
            vector_to_array("probability")[1].alias("churn_probability")
        )


def _with_features(snapshots: DataFrame) -> DataFrame:
    # Pad the active period by 30 days so that a single order does not imply an infinite order rate.
    missed_orders = expr("silent_days * prior_orders / (known_days - silent_days + 30)")
    feature_columns = [
        "prior_orders",
        "recent_orders",
        "silent_days",
        "known_days",
        missed_orders,
    ]
    return snapshots.withColumn(
        "features", array_to_vector(array(*map(log1p, feature_columns)))
    )
