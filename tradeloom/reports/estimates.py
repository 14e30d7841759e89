"""Approximate reports that accept a bounded error in order to shuffle small sketches instead of rows."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tradeloom.functions.money import minor_to_major
from tradeloom.plans.order_lines import placed_orders
from tradeloom.plans.sales import line_value, with_product_id

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The KLL sketch is exact up to this many values. Beyond that, its rank error is below 0.1%.
_KLL_SIZE = 4096
# Frequent-item sketches are merged in this many groups, so that no task has to merge all of them.
_MERGE_GROUPS = 256


def active_retailers(orders: DataFrame) -> DataFrame:
    """Return the order count and approximate daily and rolling 30-day active retailers for each day with orders."""
    valid_orders = placed_orders(orders).where(
        "customer_id IS NOT NULL AND created_at IS NOT NULL"
    )
    # Hash the IDs because the HLL sketch ignores empty strings.
    daily_sketches = valid_orders.groupBy(
        col("created_at").cast("date").alias("day")
    ).agg(
        count("*").alias("orders"),
        hll_sketch_agg(xxhash64("customer_id"), _HLL_LG_CONFIG_K).alias("sketch"),
    )
    exploded = daily_sketches.withColumn(
        "order_day", explode(sequence("day", col("day") + 29))
    )
    is_same_day = col("day") == col("order_day")
    estimates = exploded.groupBy("order_day").agg(
        F.max(when(is_same_day, col("orders"))).alias("order_count"),
        F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias("retailers_day"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("retailers_30d"),
    )
    return estimates.where("order_count IS NOT NULL")


def line_amount_quantiles(lines: DataFrame, variants: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each product's line amounts, without interpolation."""
    line_values = lines.select("variant_id", line_value().alias("value")).where(
        "value IS NOT NULL"
    )
    # Pre-aggregate to one sketch per variant so that best sellers do not skew the join.
    per_variant = line_values.groupBy("variant_id").agg(
        count("*").alias("lines"),
        kll_sketch_agg_bigint("value", _KLL_SIZE).alias("sketch"),
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    values = kll_sketch_get_quantile_bigint(
        kll_merge_agg_bigint("sketch"), lit(list(quantiles.values()))
    )
    per_product = with_product_id(per_variant, variants).groupBy("product_id")
    product_quantiles = per_product.agg(
        F.sum("lines").alias("line_count"), values.alias("values")
    )
    amounts = [
        minor_to_major(col("values")[index]).alias(name)
        for index, name in enumerate(quantiles)
    ]
    return product_quantiles.select("product_id", "line_count", *amounts)


def frequent_variants(lines: DataFrame, support: float = 0.001) -> DataFrame:
    """Estimate line counts for all variants with a relative frequency above ``support`` and none below half of it.

    A sketch with ``m`` counters has an error of at most ``7 / m`` of its input lines, even for unreported variants.
    Sketches are sized to keep the error within ``support / 4``, and the reporting threshold is ``0.75 * support``.
    """
    valid_lines = lines.where("variant_id IS NOT NULL")
    total_lines = valid_lines.count()
    num_counters = lit(ceil(28 / support))
    top_k = lit(ceil(8 / support))
    groups = valid_lines.withColumn(
        "merge_group", spark_partition_id() % _MERGE_GROUPS
    ).groupBy("merge_group")
    top_items = groups.agg(
        call_function("approx_top_k", col("variant_id"), top_k, num_counters).alias(
            "top"
        )
    )
    estimates = (
        top_items.select(inline("top"))
        .groupBy("item")
        .sum("count")
        .toDF("variant_id", "estimated_lines")
    )
    frequent = estimates.where(col("estimated_lines") >= 0.75 * support * total_lines)
    return frequent.withColumn("total_lines", lit(total_lines).cast("bigint"))
