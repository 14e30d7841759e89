"""Entry points that train models on a source directory's history up to a cutoff and apply them to later data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradeloom.functions.times import utc_literal
from tradeloom.models.anomalies import compute_order_metrics, rank_unusual_orders
from tradeloom.models.churn import ChurnModel, build_retailer_snapshots
from tradeloom.models.delivery import DeliveryTimeModel, completed_deliveries
from tradeloom.models.demand import forecast_demand
from tradeloom.models.recommendations import count_purchases_before, recommend
from tradeloom.models.segments import segment_retailers
from tradeloom.plans.rules import SNAPSHOT_AT
from tradeloom.plans.sales import product_sales
from tradeloom.reports.retailers import retailer_activity
from tradeloom.sources.shop import open_shop, read_table
from tradeloom.workspace import materialize

# Start dates of the holdout periods: the last quarter and the last four weeks before the order snapshot.
LAST_QUARTER = datetime(2024, 4, 1)
LAST_FOUR_WEEKS = datetime(2024, 6, 3)
# Cutoffs whose 90-day label windows had all closed by the start of the last quarter.
CHURN_TRAINING_CUTOFFS = (
    datetime(2023, 7, 1),
    datetime(2023, 9, 1),
    datetime(2023, 11, 1),
    datetime(2024, 1, 1),
)


def delivery_time_model(
    spark: SparkSession, source_dir: str, cutoff: datetime = LAST_QUARTER
) -> DataFrame:
    """Train on deliveries before ``cutoff`` and return actual and predicted delivery days for orders created since."""
    deliveries = completed_deliveries(read_table(spark, source_dir, "shop_order"))
    model = DeliveryTimeModel.fit(
        deliveries.where(col("delivered_at") < utc_literal(cutoff))
    )
    holdout_orders = deliveries.where(col("created_at") >= utc_literal(cutoff))
    return model.predict(holdout_orders).select("id", "actual_days", "predicted_days")


def retailer_churn_model(
    spark: SparkSession,
    source_dir: str,
    cutoff: datetime = LAST_QUARTER,
    training_cutoffs: Sequence[datetime] = CHURN_TRAINING_CUTOFFS,
) -> DataFrame:
    """Return each retailer's probability of not ordering in the 90 days from ``cutoff``, with the actual outcome."""
    snapshots = materialize(
        build_retailer_snapshots(
            open_shop(spark, source_dir), [*training_cutoffs, cutoff]
        )
    )
    is_holdout = col("cutoff") == utc_literal(cutoff)
    scored = ChurnModel.fit(snapshots.where(~is_holdout)).predict(
        snapshots.where(is_holdout)
    )
    return scored.select("customer_id", "prior_orders", "churned", "churn_probability")


def product_recommendations(
    spark: SparkSession, source_dir: str, cutoff: datetime = LAST_QUARTER
) -> DataFrame:
    """Recommend ten active products to each retailer, excluding those they purchased before ``cutoff``."""
    shop = open_shop(spark, source_dir)
    return recommend(count_purchases_before(shop, cutoff), shop["product"])


def retailer_segments(
    spark: SparkSession, source_dir: str, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Assign each retailer to one of five segments by recency, frequency and monetary value (RFM)."""
    return segment_retailers(retailer_activity(open_shop(spark, source_dir), as_of))


def product_demand_forecast(
    spark: SparkSession, source_dir: str, origin: datetime = LAST_FOUR_WEEKS
) -> DataFrame:
    """Return each product's forecast and actual quantities for the four weeks starting at ``origin``."""
    return forecast_demand(product_sales(open_shop(spark, source_dir)), origin)


def unusual_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all placed orders by descending deviation from their retailer's baseline, with the reason for each."""
    return rank_unusual_orders(compute_order_metrics(open_shop(spark, source_dir)))
