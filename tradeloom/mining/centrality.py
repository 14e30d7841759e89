"""Weighted PageRank on the co-purchase graph, where an edge's weight is the number of baskets with both products.

Huge baskets are not expanded into edges. Each iteration sums the contributions of a huge basket's products into one
pool, and each product receives that total minus its own contribution. This is exactly equivalent to having edges
between all of the basket's products.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, getbit, lit, stack

from tradeloom.mining.baskets import (
    Baskets,
    BasketPartitionConfig,
    prepare_baskets,
    pair_members,
)
from tradeloom.operators.joins import skew_join
from tradeloom.workspace import materialize, new_scratch_folder

# Products are counted per huge-basket bitmask, and there are at most 2 ** _MAX_HUGE_BASKETS bitmasks.
_MAX_HUGE_BASKETS = 8
# Number of iterations that run in one query plan and therefore reuse one shuffle of the edges.
_ITERATIONS_PER_PLAN = 5


def copurchase_rank(
    items: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    sizes: BasketPartitionConfig = BasketPartitionConfig(),
) -> DataFrame:
    """Return the ``neighbours`` count and PageRank ``score`` of each product that shares a basket with another."""
    baskets = prepare_baskets(items, 1, _MAX_HUGE_BASKETS, sizes)
    with new_scratch_folder(items.sparkSession) as scratch:
        edges = materialize(_build_edges(baskets), scratch)
        nodes = materialize(_build_nodes(baskets, edges), scratch)
        enriched_edges = materialize(
            edges.select("source", "weight", "product_id").join(nodes, "product_id"),
            scratch,
        )

        uniform_score = 1 / max(nodes.count(), 1)
        scores = nodes.withColumn("score", lit(uniform_score))
        for iteration in range(iterations):
            if iteration and (
                baskets.huge_sizes or iteration % _ITERATIONS_PER_PLAN == 0
            ):
                scores = materialize(scores, scratch)
            contribs = scores.selectExpr(
                "product_id AS source", "huge", "score / total_weight AS share"
            )
            inflow = F.sum(col("weight") * col("share")) + _sum_pool_contributions(
                contribs, len(baskets.huge_sizes)
            )
            by_target = skew_join(
                enriched_edges, contribs.drop("huge"), "source"
            ).groupBy(nodes.columns)
            scores = by_target.agg(
                ((1 - damping) * uniform_score + damping * inflow).alias("score")
            )
        return materialize(scores.select("product_id", "neighbours", "score"))


def _build_edges(baskets: Baskets) -> DataFrame:
    """Build weighted edges from ``source`` to ``product_id``.

    Self-loops with negative weights cancel each product's own contribution to its pools.
    """
    pairs = (
        pair_members(baskets.members)
        .groupBy("partner_id", "product_id", "huge")
        .agg(count("*").alias("weight"))
    )
    bidirectional = stack(
        lit(2), "partner_id", "product_id", "product_id", "partner_id"
    ).alias("source", "product_id")
    self_loops = baskets.products.where("huge != 0").selectExpr(
        "product_id", "product_id", "-bit_count(huge)", "false"
    )
    return pairs.select(
        bidirectional, "weight", expr("huge = 0 AS outside_pools")
    ).union(self_loops)


def _build_nodes(baskets: Baskets, edges: DataFrame) -> DataFrame:
    edge_stats = edges.groupBy("product_id").agg(
        F.sum("weight").alias("weight"),
        count_if("outside_pools").alias("linked_neighbours"),
    )
    pooled_weight = sum(
        _is_in_pool(index) * size for index, size in enumerate(baskets.huge_sizes)
    )
    return baskets.products.join(edge_stats, "product_id").select(
        "product_id",
        "huge",
        (col("weight") + pooled_weight).alias("total_weight"),
        (col("linked_neighbours") + _count_pooled_neighbours(baskets)).alias(
            "neighbours"
        ),
    )


def _count_pooled_neighbours(baskets: Baskets) -> Column:
    """Count the other products that share a huge basket with each product."""
    counts = dict(baskets.products.where("huge != 0").groupBy("huge").count().collect())
    overlaps = [
        sum(n for other, n in counts.items() if other & mask)
        for mask in range(2 ** len(baskets.huge_sizes))
    ]
    return lit([max(n_products - 1, 0) for n_products in overlaps])[col("huge")]


def _sum_pool_contributions(contribs: DataFrame, n_pools: int) -> Column:
    sum_exprs = [F.sum(_is_in_pool(index) * col("share")) for index in range(n_pools)]
    pool_totals = contribs.agg(*sum_exprs).first() if n_pools else []
    return sum(
        (_is_in_pool(index) * total for index, total in enumerate(pool_totals)),
        lit(0.0),
    )


def _is_in_pool(index: int) -> Column:
    return getbit("huge", lit(index)).cast("bigint")
