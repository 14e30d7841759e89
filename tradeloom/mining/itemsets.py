"""Frequent itemset mining on order baskets, with exact support counts.

Each pass extends only the frequent itemsets, by one product. Every pass is a plain aggregation that can spill to
disk, whereas MLlib's FP-growth keeps a tree per task on the heap, as deep as the largest basket.
"""

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    concat,
    expr,
    size,
)

from tradeloom.mining.baskets import (
    BasketPartitionConfig,
    prepare_baskets,
    count_baskets,
    pair_members,
)
from tradeloom.workspace import materialize, new_scratch_folder

# Bits available for the huge-basket bitmask in a non-negative 32-bit int.
_MAX_HUGE_BASKETS = 31


def bought_together(
    items: DataFrame,
    min_baskets: int = 3,
    sizes: BasketPartitionConfig = BasketPartitionConfig(),
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with confidence (a -> b) and lift."""
    singletons, pairs = _mine_itemsets_by_size(items, min_baskets, sizes, max_size=2)
    rules = pairs.selectExpr(
        "prefix[0] AS product_a", "product_id AS product_b", "baskets"
    )
    for side in "ab":
        item_support = singletons.selectExpr(
            f"product_id AS product_{side}", f"baskets AS baskets_{side}"
        )
        rules = rules.join(item_support, f"product_{side}")
    confidence = col("baskets") / col("baskets_a")
    return rules.select(
        *("product_a", "product_b", "baskets", "baskets_a", "baskets_b"),
        confidence.alias("confidence"),
        (confidence * count_baskets(items) / col("baskets_b")).alias("lift"),
    )


def frequent_sets(
    items: DataFrame,
    min_baskets: int = 10,
    support_divisor: int = 50_000,
    sizes: BasketPartitionConfig = BasketPartitionConfig(),
) -> DataFrame:
    """Return itemsets of any size in at least ``min_baskets`` baskets and with support >= 1 / ``support_divisor``."""
    min_support_count = max(min_baskets, ceil(count_baskets(items) / support_divisor))
    itemsets = _mine_itemsets_by_size(items, min_support_count, sizes, max_size=None)
    products = array_append("prefix", col("product_id"))
    return reduce(DataFrame.unionByName, itemsets).select(
        array_join(products, ",").alias("products"),
        size(products).alias("set_size"),
        "baskets",
    )


def _mine_itemsets_by_size(
    items: DataFrame,
    min_baskets: int,
    sizes: BasketPartitionConfig,
    max_size: int | None,
) -> list[DataFrame]:
    """Return one DataFrame of frequent itemsets per size, starting at 1.

    Each itemset is stored as its largest ``product_id`` and a ``prefix`` array of the other products.
    """
    # Encode fewer than min_baskets baskets as bits, so every frequent itemset occurs in at least one remaining basket.
    baskets = prepare_baskets(
        items, min_baskets, min(min_baskets - 1, _MAX_HUGE_BASKETS), sizes
    )
    empty_prefix = array().cast("array<string>")
    itemsets = [
        baskets.products.select(empty_prefix.alias("prefix"), "product_id", "baskets")
    ]
    occurrences = baskets.members
    with new_scratch_folder(items.sparkSession) as scratch:
        while True:
            # Size-2 candidates are by far the most numerous; they have no prefix yet and are grouped by scalar columns.
            pairs, prefix_cols = pair_members(occurrences), (
                ["prefix"] if len(itemsets) > 1 else []
            )
            prefix = concat(*prefix_cols, array("partner_id")).alias("prefix")
            grouped = pairs.groupBy(*prefix_cols, "partner_id", "product_id", "huge")
            frequent = grouped.agg(expr("count(*) + bit_count(huge) AS baskets")).where(
                f"baskets >= {min_baskets}"
            )
            itemsets.append(
                materialize(frequent.select(prefix, "product_id", "baskets"))
            )
            if len(itemsets) == max_size or itemsets[-1].isEmpty():
                return itemsets
            candidates = pairs.withColumn("prefix", prefix).drop("partner_id")
            occurrences = materialize(
                candidates.join(itemsets[-1], ["prefix", "product_id"], "left_semi"),
                scratch,
            )
