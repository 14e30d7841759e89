"""K-means clustering that handles empty or constant input."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64


def assign_clusters(df: DataFrame, k_means: KMeans) -> DataFrame:
    """Fit ``k_means`` and add each row's cluster. With fewer than two distinct points MLlib fails, so assign 0."""
    feature_hash = xxhash64(k_means.getFeaturesCol())
    (has_variance,) = df.agg(F.min(feature_hash) != F.max(feature_hash)).first()
    return (
        k_means.fit(df).transform(df)
        if has_variance
        else df.withColumn(k_means.getPredictionCol(), lit(0))
    )
