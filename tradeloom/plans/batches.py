"""Build the cleaned order-line fact table with the metadata columns needed to load it.

Payments, changes and lines are each deduplicated while they are narrow, so full-width rows are never shuffled.
Headers are staged first, so that lines of non-qualifying orders are filtered out during the scan.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from tradeloom.folders import ScratchFolder
from tradeloom.functions.money import gross_total, is_corrupt_line
from tradeloom.operators.dedup import latest_with_totals
from tradeloom.operators.filters import filter_changed_since
from tradeloom.operators.joins import broadcast_if_small
from tradeloom.operators.keyed import match_keys
from tradeloom.operators.sieve import sift, split_by_keys
from tradeloom.plans.order_lines import (
    ORDER_COLUMNS,
    ORDER_KEY,
    enrich_lines,
    enrich_orders,
    placed_orders,
    provider_payments,
    sum_discounts,
    with_cleaned_lines,
)
from tradeloom.plans.rules import ShopRules
from tradeloom.sources.shop import Shop
from tradeloom.workspace import HIGH_COMPRESSION_CODEC, materialize

# Skew threshold: an order with more lines is split across tasks, at the cost of an extra shuffle of those lines.
MAX_LINES_TOGETHER = 100_000

# Header columns that are no longer needed once the fact columns have been derived.
_SPENT_COLUMNS = (
    *(
        "display_id",
        "created_at",
        "shipped_at",
        "delivered_at",
        "billing_address",
        "distributor_id",
        "cart_id",
    ),
    "ts_order_status",
)


def order_batch(
    shop: Shop, since: datetime, rules: ShopRules, staging: ScratchFolder | None = None
) -> DataFrame:
    """Stage the rows of ``cleaned_order_lines`` with ``updated_at`` and their source row counts (``copies``)."""
    shop = shop.replacing(shop_customer=broadcast_if_small(shop["shop_customer"]))
    return _stage_deduplicated(
        build_headers_with_payment_counts(shop, since, rules),
        shop,
        "updated_at",
        staging,
    )


def build_change_batch(
    shop: Shop, since: datetime, rules: ShopRules, staging: ScratchFolder | None = None
) -> DataFrame:
    """Build an ``order_batch`` from change feed records, keeping the highest ``change_id`` for each key."""
    # Only an order's latest qualifying change is kept, so drop the others before they fan out the join with lines.
    headers = build_headers_with_payment_counts(shop, since, rules)
    aggregations = {
        "copies": F.sum("copies"),
        "least_paid": F.min("least_paid"),
        "most_paid": F.max("most_paid"),
    }
    latest_headers = latest_with_totals(
        headers, ["id", "order_id"], ["change_id"], aggregations
    )
    return _stage_deduplicated(latest_headers, shop, "change_id", staging)


def build_headers_with_payment_counts(
    shop: Shop, since: datetime, rules: ShopRules
) -> DataFrame:
    """Return each qualifying order with its cart's latest payment and payment count (``copies``)."""
    paid = coalesce("paid", lit(0))
    aggregations = {
        "copies": count("*"),
        "least_paid": F.min(paid),
        "most_paid": F.max(paid),
    }
    payments = provider_payments(shop["payment_session"], rules)
    latest_payments = latest_with_totals(
        payments, ["cart_id"], ["session_id"], aggregations
    )
    orders = placed_orders(filter_changed_since(shop["shop_order"], since), rules)
    return enrich_orders(orders, shop, latest_payments, rules).drop(*_SPENT_COLUMNS)


def _with_totals(headers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``total_amount`` to the order headers. They stay partitioned by order, like their lines."""
    discounted = headers.join(
        sum_discounts(ledger).withColumnRenamed("reference_id", "id"), "id", "left"
    )
    # A corrupt amount must fail the run even if deduplication drops its payment, so range-check the min and max too.
    amount_columns = ("paid", "least_paid", "most_paid")
    total, min_total, max_total = (
        gross_total(col(name), col("discount")) for name in amount_columns
    )
    validated = discounted.withColumns(
        {"total_amount": total, "copies": when(min_total <= max_total, col("copies"))}
    )
    return validated.drop("discount", *amount_columns)


def join_latest_lines(
    headers: DataFrame,
    shop: Shop,
    spread: bool = False,
    staging: ScratchFolder | None = None,
) -> DataFrame:
    """Join rows from ``build_headers_with_payment_counts`` to the latest cleaned line of each variant.

    Deduplication and the join share one shuffle by order, unless ``spread`` is set to split orders across tasks.
    """
    lines = enrich_lines(shop, staging, partition_by=None if spread else "order_id")
    # Corrupt lines take priority in deduplication, so that they fail the run if their order qualifies.
    lines = lines.withColumn(
        "is_corrupt", is_corrupt_line(col("unit_price"), col("quantity"))
    )
    latest_lines = latest_with_totals(
        lines, ["order_id", "variant_id"], ["is_corrupt", "id"], {"lines": count("*")}
    )
    headers = _with_totals(headers, shop["loyalty_ledger"])
    return with_cleaned_lines(headers, latest_lines, shop, spread).withColumn(
        "copies", expr("copies * coalesce(lines, 1)")
    )


def _expand_staged_headers(
    headers: DataFrame, shop: Shop, staging: ScratchFolder | None
) -> DataFrame:
    """Apply ``join_latest_lines`` to staged headers, pruning most unrelated lines pre-shuffle and splitting skewed orders."""
    lines, _ = sift(
        shop["line_item"].dropna(subset="order_id"),
        headers.selectExpr("id AS order_id"),
        staging,
    )
    skewed_keys = (
        lines.groupBy("order_id")
        .count()
        .where(col("count") > MAX_LINES_TOGETHER)
        .select("order_id")
    )
    if skewed_keys.isEmpty():
        return join_latest_lines(
            headers, shop.replacing(line_item=lines), staging=staging
        )
    skewed_keys = materialize(skewed_keys, staging)
    skewed_headers, other_headers = split_by_keys(
        headers, skewed_keys.toDF("id"), staging
    )
    skewed_lines, other_lines = split_by_keys(lines, skewed_keys, staging)
    skewed_rows = join_latest_lines(
        skewed_headers,
        shop.replacing(shop_order=skewed_headers, line_item=skewed_lines),
        spread=True,
    )
    return join_latest_lines(
        other_headers, shop.replacing(line_item=other_lines), staging=staging
    ).unionByName(skewed_rows)


def _stage_deduplicated(
    headers: DataFrame, shop: Shop, version: str, staging: ScratchFolder | None
) -> DataFrame:
    """Stage the headers' order lines and check for duplicate keys, keeping the latest row for each key."""
    order_by = [version, "line_id", "session_id"]
    columns = [*ORDER_COLUMNS, version, "copies"]
    headers = materialize(headers, staging, codec=HIGH_COMPRESSION_CODEC)
    rows = _expand_staged_headers(headers, shop, staging)
    # A header has one row per variant, so duplicate keys are only possible when an order number is duplicated.
    if headers.groupBy("order_id").count().where("count > 1").isEmpty():
        return materialize(rows.select(columns), staging, codec=HIGH_COMPRESSION_CODEC)
    staged = materialize(
        rows.select(*ORDER_COLUMNS, *order_by, "copies"),
        staging,
        codec=HIGH_COMPRESSION_CODEC,
    )
    duplicate_keys = staged.groupBy(*ORDER_KEY).count().where("count > 1")
    if duplicate_keys.isEmpty():
        return staged.select(columns)
    duplicate_rows, unique_rows = match_keys(
        staged, materialize(duplicate_keys, staging), ORDER_KEY
    )
    deduplicated = materialize(
        latest_with_totals(
            duplicate_rows, ORDER_KEY, order_by, {"copies": F.sum("copies")}
        ),
        staging,
    )
    return unique_rows.select(columns).union(deduplicated.select(columns))
