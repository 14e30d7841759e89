"""Audits of the catalogue's implicit selection rules for category levels and the current price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count_distinct, isnull, struct

from tradeloom.functions.money import minor_to_major
from tradeloom.operators.dedup import latest_with_totals
from tradeloom.operators.filters import exclude_soft_deleted
from tradeloom.plans.catalog import CATEGORY_LEVELS, base_prices, category_paths


def phantom_category_paths(
    products_df: DataFrame, categories_df: DataFrame
) -> DataFrame:
    """Return non-deleted products whose three independently selected levels match none of their category paths."""
    grouped_by_product = category_paths(
        exclude_soft_deleted(products_df), categories_df
    ).groupBy("product_id")
    levels_df = grouped_by_product.agg(
        *(F.max(level).alias(level) for level in CATEGORY_LEVELS),
        count_distinct("handle").alias("handle_count"),
        F.max(struct(*CATEGORY_LEVELS)).alias("greatest_path"),
    )
    # A path with the max segment at every level is also the max path, so only that path needs checking.
    return levels_df.where(struct(*CATEGORY_LEVELS) != col("greatest_path")).drop(
        "greatest_path"
    )


def ambiguous_base_prices(prices_df: DataFrame) -> DataFrame:
    """Return variants whose current price was selected by a null timestamp, an id tie-break or across currencies."""
    candidates_df = base_prices(prices_df).where("variant_id IS NOT NULL")
    # Wrap the amount in a struct so that min and max compare nulls instead of skipping them.
    amount_struct = struct("amount")
    per_timestamp_df = latest_with_totals(
        candidates_df.select(
            "variant_id", "created_at", "id", "amount", "currency_code"
        ),
        ["variant_id", "created_at"],
        ["id"],
        {
            "tied": F.min(amount_struct) != F.max(amount_struct),
            "least": F.min("currency_code"),
            "greatest": F.max("currency_code"),
        },
    )
    current_prices_df = latest_with_totals(
        per_timestamp_df.withColumn("undated", isnull("created_at")),
        ["variant_id"],
        ["undated", "created_at"],
        {
            "undated_wins": bool_or("undated") & ~bool_and("undated"),
            "mixed_currency": ~F.min("least").eqNullSafe(F.max("greatest")),
        },
    )
    return current_prices_df.where("undated_wins OR tied OR mixed_currency").select(
        "variant_id",
        col("id").alias("price_id"),
        minor_to_major(col("amount")).alias("price"),
        *("undated_wins", "tied", "mixed_currency"),
    )
