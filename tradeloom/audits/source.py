"""Source table audits that detect data the order sync silently drops or converts to null."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import ArrayType

from tradeloom.functions.documents import json_keys
from tradeloom.functions.money import minor_to_major
from tradeloom.functions.numbers import sum_or_zero
from tradeloom.functions.times import month_start, utc_literal
from tradeloom.operators.dedup import latest_with_totals
from tradeloom.operators.joins import skew_join
from tradeloom.plans.order_lines import (
    ORDER_KEY,
    join_discounts,
    join_payments,
    latest_payments,
    placed_orders,
    provider_sessions,
)
from tradeloom.plans.rules import DEFAULT_RULES, START_OF_HISTORY, ShopRules
from tradeloom.plans.sales import line_value, with_line_totals
from tradeloom.sources.shop import Shop

# Maps each foreign key column to its parent table.
FOREIGN_KEYS = {
    "shop_order.customer_id": "shop_customer",
    "shop_order.distributor_id": "distributor",
    "shop_order.cart_id": "cart",
    "payment_session.cart_id": "cart",
    "line_item.order_id": "shop_order",
    "loyalty_ledger.reference_id": "shop_order",
    "line_item.variant_id": "product_variant",
    "money_amount.variant_id": "product_variant",
    "product_variant.product_id": "product",
    "product.category_ids": "product_category",
}

JSON_COLUMNS = ("cart.context", "payment_session.data")


def order_exclusion_reasons(
    shop: Shop, since: datetime = START_OF_HISTORY, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Return each order excluded from the extract, with its first failed filter and the number of failed filters."""
    customers_df = shop["shop_customer"].selectExpr(
        "id AS customer_id", "ts_pincode", "true AS has_customer"
    )
    paid_carts_df = (
        provider_sessions(shop["payment_session"], rules)
        .selectExpr("cart_id", "true AS is_paid")
        .distinct()
    )
    orders_df = skew_join(
        shop["shop_order"].join(customers_df, "customer_id", "left"),
        paid_carts_df,
        "cart_id",
        "left",
    )

    status = col("ts_order_status")
    postal_code = col("ts_pincode")
    exclusion_reasons = array(
        when(status.isNull(), "null status").when(
            status.isin(*rules.unplaced_statuses), "excluded status"
        ),
        when(isnull("has_customer"), "no customer")
        .when(postal_code.isNull(), "null postal code")
        .when(postal_code == rules.excluded_postal_code, "excluded postal code"),
        when(isnull("is_paid"), "no payment"),
        when(
            isnull("updated_at") | (col("updated_at") <= utc_literal(since)),
            "not updated",
        ),
    )
    excluded_df = orders_df.withColumn(
        "failures", array_compact(exclusion_reasons)
    ).where("size(failures) > 0")
    return excluded_df.selectExpr(
        "display_id AS order_id",
        "failures[0] AS reason",
        "size(failures) AS failed_filters",
    )


def dangling_references(shop: Shop) -> DataFrame:
    """Check referential integrity by counting total, null and dangling values for each foreign key."""

    def audit_foreign_key(foreign_key: str, parent_table: str) -> DataFrame:
        table, column = foreign_key.split(".")
        is_array = isinstance(shop[table].schema[column].dataType, ArrayType)
        grouped = (
            shop[table]
            .select((explode(column) if is_array else col(column)).alias("value"))
            .groupBy("value")
        )
        joined_df = grouped.count().join(
            shop[parent_table].select("id"), col("value") == col("id"), "left"
        )
        is_dangling = isnotnull("value") & isnull("id")
        return joined_df.agg(
            lit(foreign_key).alias("reference"),
            sum_or_zero("count").alias("total_values"),
            sum_or_zero(when(isnull("value"), col("count"))).alias("null_values"),
            sum_or_zero(when(is_dangling, col("count"))).alias("dangling_values"),
            count_if(is_dangling).alias("dangling_distinct"),
        )

    return reduce(
        DataFrame.union,
        (
            audit_foreign_key(foreign_key, parent_table)
            for foreign_key, parent_table in FOREIGN_KEYS.items()
        ),
    )


def duplicate_line_loss(lines_df: DataFrame) -> DataFrame:
    """Report the quantity and amount lost per variant by deduplicating to the latest line per order and variant."""
    line_values_df = (
        lines_df.dropna(subset=ORDER_KEY)
        .select(*ORDER_KEY, "id", "quantity", line_value().alias("value"))
        .fillna(0)
    )
    aggregations = {
        "lines": count("*"),
        "all_quantity": F.sum("quantity"),
        "all_value": F.sum("value"),
    }
    duplicate_groups_df = latest_with_totals(
        line_values_df, ORDER_KEY, ["id"], aggregations
    ).where("lines > 1")
    return duplicate_groups_df.groupBy("variant_id").agg(
        count("*").alias("orders_affected"),
        F.sum(col("lines") - 1).alias("lines_dropped"),
        F.sum(col("all_quantity") - col("quantity")).alias("quantity_lost"),
        minor_to_major(F.sum(col("all_value") - col("value"))).alias("amount_lost"),
    )


def json_key_inventory(shop: Shop) -> DataFrame:
    """Return the count and share of rows containing each top-level key, per JSON column and month."""

    def count_json_keys(qualified_column: str) -> DataFrame:
        table, column = qualified_column.split(".")
        df = shop[table].withColumn("created_month", month_start(col("created_at")))
        keys_df = df.select(
            "created_month", explode(json_keys(col(column))).alias("json_key")
        )
        key_counts_df = keys_df.groupBy("created_month", "json_key").agg(
            count("*").alias("documents")
        )
        monthly_totals_df = df.groupBy(col("created_month").alias("month")).agg(
            count("*").alias("all_rows")
        )
        return key_counts_df.join(
            monthly_totals_df, col("created_month").eqNullSafe(col("month"))
        ).select(
            lit(qualified_column).alias("source"),
            *key_counts_df.columns,
            expr("documents / all_rows AS share")
        )

    return reduce(DataFrame.union, map(count_json_keys, JSON_COLUMNS))


def payment_reconciliation(shop: Shop, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Find placed orders whose latest payment plus loyalty discount does not match their line total."""
    orders_df = (
        placed_orders(shop["shop_order"], rules)
        .transform(join_payments, latest_payments(shop["payment_session"], rules))
        .transform(join_discounts, shop["loyalty_ledger"])
        .transform(with_line_totals, shop["line_item"])
        .fillna(0, ["paid", "discount"])
        .withColumnRenamed("line_value", "line_amount")
        .withColumn("difference", expr("paid + discount - line_amount"))
    )
    amounts = [
        minor_to_major(col(name)).alias(name)
        for name in ("paid", "discount", "line_amount", "difference")
    ]
    return orders_df.where("difference != 0").select(
        col("display_id").alias("order_id"), *amounts
    )
