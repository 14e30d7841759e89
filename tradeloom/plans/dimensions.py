"""Propagate retailer, distributor and product dimension changes to existing fact rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from tradeloom.folders import ScratchFolder
from tradeloom.functions.text import clean_text
from tradeloom.operators.dedup import latest_per_key
from tradeloom.operators.joins import broadcast_if_small, skew_join
from tradeloom.plans.order_lines import ORDER_CLEANING
from tradeloom.workspace import materialize

# Column lineage: source table -> {fact column: source column}.
_LINEAGE = {
    "shop_customer": {
        "retailer_name": "first_name",
        "contact": "phone",
        "ts_pincode": "ts_pincode",
    },
    "product": {"style": "ts_style"},
    "distributor": {"distributor": "business_name"},
}


def compute_dimension_updates(
    facts: DataFrame, changes: DataFrame, orders: DataFrame, staging: ScratchFolder
) -> DataFrame:
    """Apply the latest change per dimension id and return only the fact rows that differ. Nulls also overwrite.

    The fact table stores only the distributor's name, which may not be unique, so its id is looked up in ``orders``.
    """
    latest_changes = materialize(
        latest_per_key(changes, ["source_table", "id"], ["change_id"]), staging
    )

    def get_updates(table: str, join_key: str) -> DataFrame:
        columns = (
            _conform_to_fact(name, col(source))
            for name, source in _LINEAGE[table].items()
        )
        table_changes = latest_changes.where(col("source_table") == table)
        return table_changes.select(col("id").alias(join_key), *columns)

    def join_updates(
        df: DataFrame, table: str, updates: DataFrame, join_key: str
    ) -> DataFrame:
        # Broadcast the updates when they are small enough, to avoid shuffling the wide fact rows.
        packed = broadcast_if_small(updates).select(
            join_key, struct(*_LINEAGE[table]).alias(f"new_{table}")
        )
        return skew_join(df, packed, join_key, "left")

    latest_orders = latest_per_key(orders, ["display_id"], ["updated_at", "id"])
    by_order = latest_orders.selectExpr("display_id AS order_id", "distributor_id")
    by_order = by_order.join(
        get_updates("distributor", "distributor_id"), "distributor_id"
    ).drop("distributor_id")
    # Join on order first: rows are clustered by order and compress well in that shuffle, but not after any other.
    joined = join_updates(
        facts, "distributor", materialize(by_order, staging), "order_id"
    )
    joined = join_updates(
        joined,
        "shop_customer",
        get_updates("shop_customer", "customer_id"),
        "customer_id",
    )
    joined = join_updates(
        joined, "product", get_updates("product", "product_id"), "product_id"
    )
    new_values = {
        name: when(isnull(f"new_{table}"), col(name))
        .otherwise(col(f"new_{table}")[name])
        .alias(name)
        for table, names in _LINEAGE.items()
        for name in names
    }
    changed = joined.where(struct(*new_values) != struct(*new_values.values()))
    return changed.withColumns(new_values).select(facts.columns)


def _conform_to_fact(name: str, value: Column) -> Column:
    return (clean_text(value) if name in ORDER_CLEANING.texts else value).alias(name)
