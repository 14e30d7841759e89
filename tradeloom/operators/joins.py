"""Joins that keep work evenly distributed when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    octet_length,
    struct,
)

from tradeloom.folders import ScratchFolder
from tradeloom.functions.numbers import sum_or_zero
from tradeloom.workspace import HIGH_COMPRESSION_CODEC, materialize

BROADCAST_SETTING = "spark.tradeloom.broadcastKeyBytes"
DEFAULT_BROADCAST_KEY_BYTES = 128 * 2**20

# Per-row hash table overhead, excluding the key strings.
_ROW_OVERHEAD_BYTES = 100


def fits_broadcast(keys_df: DataFrame) -> bool:
    """Return whether the estimated size of ``keys_df`` is within ``spark.tradeloom.broadcastKeyBytes``."""
    (size_bytes,) = keys_df.agg(_estimate_size_bytes(keys_df.columns)).first()
    return size_bytes <= _get_broadcast_limit(keys_df.sparkSession)


def max_broadcast_rows(spark: SparkSession, row_bytes: int) -> int:
    """Return the number of fixed-size rows that fit within the broadcast limit."""
    return _get_broadcast_limit(spark) // (row_bytes + _ROW_OVERHEAD_BYTES)


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``keys_df`` if it passes ``fits_broadcast``."""
    return broadcast(keys_df) if fits_broadcast(keys_df) else keys_df


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    scratch: ScratchFolder | None,
    partition_by: str | None = None,
) -> DataFrame:
    """Left join a lookup table, broadcasting all of it or as many of its most referenced entries as fit the limit.

    Only rows with no broadcast match are shuffled by ``key``; the rest are repartitioned by ``partition_by`` before
    the lookup values are added. Both inputs are read more than once. Without ``scratch``, this is a plain join.
    """

    def maybe_repartition(input_df: DataFrame) -> DataFrame:
        return input_df.repartition(partition_by) if partition_by else input_df

    if scratch is None:
        return maybe_repartition(df.join(lookup, key, "left"))
    hot_lookup, cold_lookup = _split_lookup_by_frequency(lookup, df, key, scratch)
    hot_lookup = broadcast(hot_lookup)
    if cold_lookup is None:
        return maybe_repartition(df).join(hot_lookup, key, "left")
    cold_df = df.join(hot_lookup, key, "left_anti").join(cold_lookup, key, "left")
    combined = maybe_repartition(
        cold_df.unionByName(
            df.join(hot_lookup, key, "left_semi"), allowMissingColumns=True
        )
    )
    value_columns = [name for name in lookup.columns if name != key]
    joined = combined.join(
        hot_lookup.select(key, struct(*value_columns).alias("_entry")), key, "left"
    )
    return joined.withColumns(
        {name: coalesce(name, col("_entry")[name]) for name in value_columns}
    ).drop("_entry")


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing downstream relies on the
    join's partitioning. That excludes the most common case: a table joined to an aggregate over the same key. Wrapping
    the join keys in an identity expression forces dedicated shuffles for the join. Spark still broadcasts a side that
    is small enough. Inner joins can be split on either side, other join types only on the left.
    """
    keys = [on] if isinstance(on, str) else list(on)
    identity_exprs = {key: greatest(key, key) for key in keys}
    non_null_right = right.dropna(subset=keys).withColumns(identity_exprs)
    return (
        left.withColumns(identity_exprs)
        .join(non_null_right, keys, how)
        .withColumns(identity_exprs)
    )


def expand_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    parent_keys: DataFrame,
    child_keys: DataFrame | None = None,
) -> DataFrame:
    """Left join parents to their children when the child table may be skewed on the join key.

    Spark cannot split the right side of a left join, so each childless parent gets a null placeholder child and an
    inner join is used instead. ``parent_keys`` must be a superset of the parents' keys, and ``child_keys`` exactly the
    children's keys. Reading them from plain scans avoids computing ``parents`` and ``children`` twice.
    """
    child_keys = children if child_keys is None else child_keys
    all_keys = parent_keys.select(key, lit(False).alias("by_child")).union(
        child_keys.select(key, lit(True))
    )
    childless = (
        all_keys.groupBy(key)
        .agg(F.max("by_child").alias("has_children"))
        .where("NOT has_children")
        .select(key)
    )
    return skew_join(
        parents, children.unionByName(childless, allowMissingColumns=True), key
    )


def _split_lookup_by_frequency(
    lookup: DataFrame, df: DataFrame, key: str, scratch: ScratchFolder
) -> tuple[DataFrame, DataFrame | None]:
    """Return the most referenced entries that fit the broadcast limit, and the other referenced entries or None."""
    if fits_broadcast(lookup):
        return lookup, None
    key_counts = df.groupBy(key).agg(F.count("*").alias("_uses"))
    matched = materialize(
        lookup.join(key_counts, key), scratch, codec=HIGH_COMPRESSION_CODEC
    )
    remaining_bytes = _get_broadcast_limit(df.sparkSession)
    # Safe to collect: the distinct counts sum to at most the row count n, so there are at most sqrt(2n) of them.
    for count, size_bytes in sorted(
        matched.groupBy("_uses").agg(_estimate_size_bytes(lookup.columns)).collect(),
        reverse=True,
    ):
        remaining_bytes -= size_bytes
        if remaining_bytes < 0:
            return matched.where(col("_uses") > count).drop("_uses"), matched.where(
                col("_uses") <= count
            ).drop("_uses")
    return matched.drop("_uses"), None


def _estimate_size_bytes(columns: Sequence[str]) -> Column:
    return sum_or_zero(octet_length(concat_ws("", *columns)) + _ROW_OVERHEAD_BYTES)


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_KEY_BYTES)))
