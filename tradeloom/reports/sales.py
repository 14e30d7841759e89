"""Sales reports over the synced tables. ``fact`` is the warehouse ``orders`` table or ``build_order_fact`` output."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    grouping_id,
    isnotnull,
    lag,
    row_number,
    struct,
    unix_date,
)

from tradeloom.functions.money import MONEY, sum_money
from tradeloom.functions.numbers import sum_or_zero
from tradeloom.functions.times import month_start
from tradeloom.plans.catalog import CATEGORY_LEVELS


def order_summary(fact: DataFrame) -> DataFrame:
    """Aggregate to one row per order, so ``total_amount`` is counted once rather than once per line."""
    header = struct(
        "order_date", "customer_id", "distributor", "mode", "platform", "total_amount"
    )
    orders = fact.groupBy("order_id").agg(
        F.max(header).alias("header"),
        count("*").alias("variants"),
        count_distinct("product_id").alias("products"),
        *_sales_aggregates(),
    )
    return orders.select(
        "order_id", "header.*", "variants", "products", "quantity", "line_amount"
    )


def daily_platform_sales(fact: DataFrame) -> DataFrame:
    """Aggregate orders, retailers and sales by day and platform, with sales over the trailing seven calendar days."""
    lines = fact.where("order_date IS NOT NULL").withColumn(
        "order_day", col("order_date").cast("date")
    )
    orders = lines.groupBy(
        "order_day", "platform", "order_id", "customer_id", "total_amount"
    ).agg(*_sales_aggregates())
    daily_sales = orders.groupBy("order_day", "platform").agg(
        *_order_and_retailer_counts(),
        *_sales_aggregates("line_amount"),
        sum_money("total_amount").alias("order_total"),
    )
    # Each platform's window partition has at most one row per calendar day, regardless of sales volume.
    window_7d = (
        Window.partitionBy("platform")
        .orderBy(unix_date("order_day"))
        .rangeBetween(-6, 0)
    )
    return daily_sales.withColumn(
        "line_amount_7d", F.sum("line_amount").over(window_7d).cast(MONEY)
    )


def geography_rollup(fact: DataFrame) -> DataFrame:
    """Roll up sales by city (``depth`` 2), province (1) and grand total (0)."""
    levels = ["province", "city"]
    orders = fact.groupBy(*levels, "order_id", "customer_id").agg(*_sales_aggregates())
    return _rollup(orders, levels, "customer_id", "retailers", "line_amount")


def category_rollup(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up sales by category path (``depth`` 3), with subtotals up to the grand total (0).

    Variants that are no longer in the catalogue are grouped under null category levels.
    """
    lines = fact.join(
        products.select("variant_id", *CATEGORY_LEVELS), "variant_id", "left"
    )
    return _rollup(lines, CATEGORY_LEVELS, "variant_id", "variants", "line_item_amount")


def top_styles_by_province(fact: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` best-selling styles per province and month, breaking ties by style name."""
    valid_lines = fact.dropna(subset=["province", "style", "order_date"])
    style_sales = valid_lines.groupBy(
        "province", month_start(col("order_date")).alias("order_month"), "style"
    ).agg(*_sales_aggregates())
    rank_window = Window.partitionBy("province", "order_month").orderBy(
        desc("line_amount"), "style"
    )
    ranked = style_sales.withColumn("position", row_number().over(rank_window)).where(
        col("position") <= top_n
    )
    return ranked.select(
        "province", "order_month", "position", "style", "quantity", "line_amount"
    )


def _sales_aggregates(amount_col: str = "line_item_amount") -> list[Column]:
    return [
        sum_or_zero("quantity").alias("quantity"),
        sum_money(amount_col).alias("line_amount"),
    ]


def _order_and_retailer_counts() -> list[Column]:
    return [
        count_distinct("order_id").alias("order_count"),
        count_distinct("customer_id").alias("retailers"),
    ]


def _rollup(
    df: DataFrame,
    levels: Sequence[str],
    distinct_col: str,
    count_alias: str,
    amount_col: str,
) -> DataFrame:
    """Roll up order counts, distinct counts of ``distinct_col`` and sales over ``levels``.

    The ``depth`` column distinguishes a subtotal from a group with a null key.

    Each order is counted on its first row in each group. This makes the counts additive, so rows can be pre-aggregated
    by ``levels`` and ``distinct_col`` before the rollup expands them for each depth, and no task has to hold a set of
    order IDs.
    """
    order_window = Window.partitionBy("order_id").orderBy(*levels)
    group_keys = {
        f"orders_{depth}": struct("order_id", *levels[:depth])
        for depth in range(len(levels) + 1)
    }
    first_row_flags = {
        name: ~lag(key).over(order_window).eqNullSafe(key)
        for name, key in group_keys.items()
    }
    order_counts = (
        count_if(col(name) & isnotnull("order_id")).alias(name) for name in group_keys
    )
    pre_aggregated = (
        df.withColumns(first_row_flags)
        .groupBy(*levels, distinct_col)
        .agg(*order_counts, *_sales_aggregates(amount_col))
    )

    depth = len(levels) - bit_count(grouping_id())
    totals = pre_aggregated.rollup(*levels).agg(
        depth.alias("depth"),
        get(array(*map(F.sum, group_keys)), depth).alias("order_count"),
        count_distinct(distinct_col).alias(count_alias),
        *_sales_aggregates("line_amount"),
    )
    return totals.select("depth", *(name for name in totals.columns if name != "depth"))
