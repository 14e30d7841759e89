"""Collaborative filtering that recommends unpurchased products based on what similar retailers buy.

Retailers are clustered by purchase history, and the full catalogue is ranked once per cluster. A retailer's
recommendations are their cluster's top-ranked products that they have not purchased. This gives the exact top N by
score without a cross join of retailers and products.
"""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    log1p,
    posexplode,
    sequence,
)

from tradeloom.folders import ScratchFolder
from tradeloom.functions.times import utc_literal
from tradeloom.models.clustering import assign_clusters
from tradeloom.operators.filters import exclude_soft_deleted
from tradeloom.operators.joins import skew_join
from tradeloom.operators.ordered import ordered_groups, ordered_table
from tradeloom.plans.sales import product_sales
from tradeloom.sources.shop import Shop
from tradeloom.workspace import materialize, new_scratch_folder

_PURCHASES_PER_BLOCK = 2_000_000
# Each cluster's purchase rates are smoothed with a prior of this many average retailers.
_PRIOR_RETAILERS = 5


def count_purchases_before(shop: Shop, cutoff: datetime) -> DataFrame:
    """Count order ``lines`` before ``cutoff`` per existing retailer and existing product."""
    sales = product_sales(shop).where(col("ordered_at") < utc_literal(cutoff))
    purchases = sales.groupBy("customer_id", "product_id").agg(
        count("*").alias("lines")
    )
    return purchases.join(
        shop["shop_customer"].selectExpr("id AS customer_id"), "customer_id"
    )


def recommend(
    purchases: DataFrame,
    products: DataFrame,
    top: int = 10,
    tastes: int = 8,
    seed: int = 1,
) -> DataFrame:
    """Return each retailer's ``top`` active products among those purchased only by other retailers.

    ``score`` is the smoothed share of retailers in the same cluster who purchased the product.
    """
    purchases = materialize(purchases)
    retailers = cluster_retailer_preferences(purchases, tastes, seed)
    cluster_sizes = dict(retailers.groupBy("taste").count().collect())
    active_ids = exclude_soft_deleted(products).selectExpr("id AS product_id")
    purchased = materialize(
        purchases.join(retailers, "customer_id")
        .join(active_ids, "product_id")
        .drop("lines")
    )

    ranking = materialize(
        _rank_products(
            purchased, [cluster_sizes.get(cluster, 0) for cluster in range(tastes)]
        )
    )
    purchased_ranks = purchased.join(ranking, ["taste", "product_id"]).select(
        "customer_id", "place"
    )
    recommended = skew_join(
        _select_top_unpurchased_ranks(retailers, purchased_ranks, top),
        ranking,
        ["taste", "place"],
    )
    return recommended.select("customer_id", "position", "product_id", "score")


def cluster_retailer_preferences(
    purchases: DataFrame, tastes: int, seed: int
) -> DataFrame:
    """Cluster retailers' implicit ALS factors and materialize each ``customer_id`` with its cluster ID, ``taste``.

    Every product gets its own latent factor vector, regardless of catalogue size. Retailer vectors are L2-normalized
    so that large and small retailers with the same product mix fall into the same cluster.
    """
    if purchases.isEmpty():
        return purchases.select("customer_id", lit(0).alias("taste"))
    with new_scratch_folder(purchases.sparkSession) as scratch:
        retailers = _index_keys(purchases, "customer_id", "user", scratch)
        ratings = skew_join(
            purchases,
            _index_keys(purchases, "product_id", "item", scratch),
            "product_id",
        )
        ratings = skew_join(ratings, retailers, "customer_id").select(
            "user", "item", log1p("lines").alias("rating")
        )
        num_blocks = purchases.count() // _PURCHASES_PER_BLOCK + 2
        als = ALS(
            rank=tastes + 1, implicitPrefs=True, maxIter=8, seed=seed
        ).setNumBlocks(num_blocks)
        factors = als.fit(materialize(ratings, scratch)).userFactors.toDF(
            "user", "factor"
        )
        vectors = factors.join(retailers, "user").select(
            "customer_id", array_to_vector("factor").alias("factor")
        )
        normalized = materialize(
            Normalizer(inputCol="factor", outputCol="features").transform(vectors),
            scratch,
        )
        k_means = KMeans(k=tastes, seed=seed, tol=1e-3, predictionCol="taste")
        return materialize(
            assign_clusters(normalized, k_means).select("customer_id", "taste")
        )


def _index_keys(
    df: DataFrame, key: str, index_column: str, scratch: ScratchFolder
) -> DataFrame:
    """Map distinct keys to consecutive integers, since ALS requires integer IDs."""
    keys = (
        ordered_table(df.select(key).distinct(), [key], scratch)
        .with_row_number(index_column)
        .result()
    )
    return keys.withColumn(index_column, col(index_column).cast("int"))


def _rank_products(purchases: DataFrame, cluster_sizes: list[int]) -> DataFrame:
    """Compute each product's ``score`` and rank (``place``) per cluster, given each cluster's retailer count."""
    prior_buyers = _PRIOR_RETAILERS * count("*") / sum(cluster_sizes)
    purchase_rates = [
        (count_if(col("taste") == cluster) + prior_buyers) / (size + _PRIOR_RETAILERS)
        for cluster, size in enumerate(cluster_sizes)
    ]
    per_product = purchases.groupBy("product_id").agg(
        array(*purchase_rates).alias("shares")
    )
    scored = per_product.select(
        "product_id", posexplode("shares").alias("taste", "score")
    )
    by_score_desc = ordered_groups(
        scored.withColumn("deficit", -col("score")),
        ["taste"],
        ["deficit", "product_id"],
    )
    return by_score_desc.with_row_number("place").result().drop("deficit")


def _select_top_unpurchased_ranks(
    retailers: DataFrame, purchased_ranks: DataFrame, top: int
) -> DataFrame:
    """Return each retailer's first ``top`` ranks that are not in ``purchased_ranks``, numbered by ``position``."""
    numbered = (
        ordered_groups(purchased_ranks, ["customer_id"], ["place"])
        .with_row_number("nth")
        .result()
    )
    # The n-th unpurchased rank is offset by one for each purchased rank with fewer than n unpurchased ranks before it.
    offsets = [
        count_if(col("place") - col("nth") < position) for position in range(1, top + 1)
    ]
    offsets_df = numbered.groupBy("customer_id").agg(array(*offsets).alias("pushes"))
    positions = explode(sequence(lit(1), lit(top)))
    positions_df = retailers.join(offsets_df, "customer_id", "left").withColumn(
        "position", positions
    )
    return positions_df.withColumn(
        "place", expr("position + coalesce(pushes[position - 1], 0)")
    ).drop("pushes")
