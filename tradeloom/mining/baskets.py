"""Prepare baskets (the distinct products of each order) for exact co-occurrence counting without pair explosion.

The largest baskets are never expanded into pairs. Each is assigned one bit, and every product has a bitmask of those
that contain it, so a bitwise AND gives the ones that contain a whole itemset. Other baskets are split into blocks and
paired block by block, so each row yields a bounded number of pairs and large baskets are spread across tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
)

from tradeloom.folders import ScratchFolder
from tradeloom.operators.joins import skew_join
from tradeloom.plans.sales import with_product_id
from tradeloom.workspace import materialize


@dataclass(frozen=True)
class BasketPartitionConfig:
    """Partitioning settings for pair generation. Neither value affects the results."""

    # Target number of products per block, and the product count above which a basket is considered huge.
    block: int = 64
    huge: int = 512


@dataclass(frozen=True)
class Baskets:
    """Output of ``prepare_baskets``. Bit ``i`` of a ``huge`` bitmask marks the basket of size ``huge_sizes[i]``."""

    # One row per product_id, with its total basket count and its huge-basket bitmask.
    products: DataFrame
    # One row per order_id and product_id of the other baskets, with the basket's block count and the product's bitmask.
    members: DataFrame
    huge_sizes: Sequence[int]


def build_basket_items(
    order_lines: DataFrame, variants: DataFrame, scratch: ScratchFolder | None = None
) -> DataFrame:
    """Materialize the distinct (``order_id``, ``product_id``) pairs, ignoring quantities and size variants."""
    order_products = with_product_id(
        order_lines.where("order_id IS NOT NULL"), variants
    )
    return materialize(
        order_products.select("order_id", "product_id").distinct(), scratch
    )


def count_baskets(items: DataFrame) -> int:
    return items.select("order_id").distinct().count()


def prepare_baskets(
    items: DataFrame, min_baskets: int, max_huge: int, sizes: BasketPartitionConfig
) -> Baskets:
    """Keep products in at least ``min_baskets`` baskets, and bitmask-encode up to ``max_huge`` largest baskets."""
    large_baskets = materialize(
        items.groupBy("order_id")
        .count()
        .where(col("count") > min(sizes.block, sizes.huge))
    )
    huge_baskets = (
        large_baskets.where(col("count") > sizes.huge)
        .orderBy(desc("count"), "order_id")
        .take(max_huge)
    )
    bit_exprs = [
        when(col("order_id") == order_id, 1 << index)
        for index, (order_id, _) in enumerate(huge_baskets)
    ]
    basket_bit = coalesce(*bit_exprs, lit(0))

    product_stats = items.groupBy("product_id").agg(
        count("*").alias("baskets"), bit_or(basket_bit).alias("huge")
    )
    products = materialize(product_stats.where(col("baskets") >= min_baskets))
    members = skew_join(items.where(basket_bit == 0), products, "product_id").join(
        large_baskets, "order_id", "left"
    )
    n_blocks = (
        coalesce(ceil(col("count") / sizes.block), lit(1)).cast("int").alias("blocks")
    )
    return Baskets(
        products,
        members.select("order_id", n_blocks, "product_id", "huge"),
        [size for _, size in huge_baskets],
    )


def pair_members(members: DataFrame) -> DataFrame:
    """Generate product pairs from rows that match on all columns except ``product_id`` and ``huge``.

    Each pair appears once per group, with the smaller product id as ``partner_id`` and, in ``huge``, the bitmask of
    the huge baskets that contain both products.
    """
    key_cols = [name for name in members.columns if name not in ("product_id", "huge")]
    with_block = members.withColumn("block", pmod(F.hash("product_id"), col("blocks")))
    replicated = with_block.withColumn(
        "facing", explode(sequence(lit(0), col("blocks") - 1))
    )
    tile_cols = {"low": least("block", "facing"), "high": greatest("block", "facing")}
    # Repartition explicitly: input partitioned by basket satisfies the groupBy and would keep its tiles in one task.
    tiles = (
        replicated.withColumns(tile_cols)
        .repartition(*key_cols, *tile_cols)
        .groupBy(*key_cols, *tile_cols)
    )
    member = struct("product_id", "huge")
    is_low = col("block") == col("low")
    tile_members = tiles.agg(
        collect_list(when(is_low, member)).alias("lows"),
        collect_list(when(~is_low, member)).alias("highs"),
    )
    exploded_lows = tile_members.select("*", posexplode("lows").alias("place", "a"))
    pairs = exploded_lows.withColumn(
        "b", expr("explode(if(low = high, slice(lows, 1, place), highs))")
    )
    return pairs.selectExpr(
        *key_cols,
        "least(a.product_id, b.product_id) AS partner_id",
        "greatest(a.product_id, b.product_id) AS product_id",
        "a.huge & b.huge AS huge",
    )
