"""Deduplication by key. Both operators reduce each input partition before the shuffle, so hot keys cause no skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, row_number, struct


def nulls_last_ordering(column: str) -> list[Column]:
    """Return sort expressions that treat null as greater than any other value."""
    return [col(column).isNull(), col(column)]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values per key, ranking nulls lowest. Null keys compare equal."""
    window = Window.partitionBy(*keys).orderBy(
        *(desc_nulls_last(column) for column in order_by)
    )
    return (
        df.withColumn("_rank", row_number().over(window))
        .where("_rank = 1")
        .drop("_rank")
    )


def latest_with_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Deduplicate like ``latest_per_key`` and aggregate all rows of each key in the same pass. Supports streaming.

    An aggregate replaces any existing column with the same name.
    """
    value_columns = [
        name for name in df.columns if name not in {*keys, *order_by, *aggregates}
    ]
    latest_row = F.max(struct(*order_by, *value_columns)).alias("_winner")
    grouped = df.groupBy(*keys).agg(
        latest_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(*keys, "_winner.*", *aggregates)
