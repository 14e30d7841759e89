"""Audits of incremental loads: upsert changes, table drift and late data missed by the watermark."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    size,
    when,
    xxhash64,
)

from tradeloom.functions.numbers import floor_divide
from tradeloom.functions.times import micros_between
from tradeloom.operators.keyed import compare_by_key
from tradeloom.operators.ordered import ordered_groups


def upsert_change_feed(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each batch row's upsert action (``insert``, ``update`` or ``unchanged``) and its changed columns."""
    action = (
        when(isnull("before"), "insert")
        .when(size("changed") > 0, "update")
        .otherwise("unchanged")
    )
    diff_df = compare_by_key(target_df, batch_df, keys, "right")
    return diff_df.select(
        *keys,
        action.alias("action"),
        array_join("changed", ",").alias("changed_columns"),
    )


def table_drift(
    target_df: DataFrame,
    rebuilt_df: DataFrame,
    keys: Sequence[str],
    show: Sequence[str] = (),
) -> DataFrame:
    """Return the keys that are ``missing``, ``extra`` or ``stale`` in the target, compared with a full rebuild.

    The columns in ``show`` come from the rebuild, or from the target for an extra key. Other non-key columns are
    reduced to a fingerprint of two 64-bit hashes, so the shuffle size does not depend on their width.
    """
    value_columns = sorted(set(rebuilt_df.columns) - set(keys))
    # Hashes are type-sensitive and skip nulls, so cast to a common type and include a null flag per column.
    common_schema = (
        target_df.select(value_columns).union(rebuilt_df.select(value_columns)).schema
    )
    hash_inputs = [
        expr
        for field in common_schema
        for expr in (isnull(field.name), col(field.name).cast(field.dataType))
    ]
    hashes = [
        xxhash64(lit(seed), *hash_inputs).alias(f"_hash_{seed}") for seed in range(2)
    ]
    target_df, rebuilt_df = (
        df.select(*keys, *show, *hashes) for df in (target_df, rebuilt_df)
    )

    drift = (
        when(isnull("before"), "missing")
        .when(isnull("after"), "extra")
        .when(size("changed") > 0, "stale")
    )
    display_columns = [coalesce("after", "before")[name].alias(name) for name in show]
    return (
        compare_by_key(target_df, rebuilt_df, keys)
        .select(*keys, drift.alias("drift"), *display_columns)
        .dropna(subset="drift")
    )


def late_changes(
    changes_df: DataFrame, lookback: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Count, per arrival date, the late-arriving changes that a watermark at the preceding midnight would miss.

    A change is ``missed`` if it arrives after that midnight with an ``updated_at`` at or before it, and
    ``beyond_lookback`` if it also falls outside the lookback window. It is ``overtaken`` (out of order) if a later
    write to the same order arrived first.
    """
    deduplicated_df = changes_df.select(
        "id", "updated_at", "arrived_at", bitwise_not("change_id").alias("newest_first")
    ).distinct()
    arrivals_df = (
        ordered_groups(deduplicated_df, ["id"], ["newest_first"])
        .with_running_min("first_arrival", "arrived_at")
        .result()
    )

    arrived_at = col("arrived_at")
    updated_at = col("updated_at")
    midnight = arrived_at.cast("date").cast("timestamp_ntz")
    is_missed = (arrived_at > midnight) & (updated_at <= midnight)
    return arrivals_df.groupBy(arrived_at.cast("date").alias("arrival_date")).agg(
        count("*").alias("changes"),
        count_if(updated_at.isNull()).alias("undated"),
        count_if(is_missed).alias("missed"),
        count_if(is_missed & (updated_at <= midnight - lookback)).alias(
            "beyond_lookback"
        ),
        count_if(col("first_arrival") < arrived_at).alias("overtaken"),
        floor_divide(F.max(micros_between(updated_at, arrived_at)), 1_000_000).alias(
            "max_delay_seconds"
        ),
    )
