"""Retailer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, greatest, lit, log1p

from tradeloom.models.clustering import assign_clusters
from tradeloom.workspace import materialize

_RFM_COLUMNS = ("recency_days", "order_count", "line_amount")


def segment_retailers(
    activity: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster rows from ``retailer_activity`` with k-means and add a zero-based ``segment``.

    The RFM features are heavy-tailed and have different units, so they are log-transformed and standardized first.
    """
    activity = materialize(activity)
    if activity.isEmpty():
        return activity.withColumn("segment", lit(0))
    log_features = [log1p(greatest(column, lit(0))) for column in _RFM_COLUMNS]
    vectors = activity.withColumn("point", array_to_vector(array(*log_features)))
    scaled = (
        StandardScaler(withMean=True, inputCol="point", outputCol="features")
        .fit(vectors)
        .transform(vectors)
    )
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=200, tol=1e-3, predictionCol="segment"
    )
    return assign_clusters(scaled, k_means).select(*activity.columns, "segment")
