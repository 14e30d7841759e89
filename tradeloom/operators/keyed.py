"""Operators to validate, match, upsert and compare tables by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    expr,
    struct,
    when,
)

from tradeloom.errors import PrimaryKeyViolationError, SchemaMismatchError


def has_null_key(keys: Sequence[str]) -> Column:
    return expr(" OR ".join(f"`{key}` IS NULL" for key in keys))


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or null in any column, with the reason and row count."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("row_count"))
    reason = when(has_null_key(keys), "null_key").when(
        col("row_count") > 1, "duplicate"
    )
    return key_counts.select(*keys, reason.alias("reason"), "row_count").dropna(
        subset="reason"
    )


def require_primary_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``PrimaryKeyViolationError`` with an example violation unless the keys are non-null and unique."""
    violation = key_violations(df, keys).first()
    if violation:
        raise PrimaryKeyViolationError(
            f"primary key ({', '.join(keys)}) is violated, for example by {violation.asDict()}"
        )


def match_keys(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``target`` into rows with and without a matching key in ``batch``. Null keys never match."""
    batch_keys = batch.select(*keys)
    return target.join(batch_keys, list(keys), "left_semi"), target.join(
        batch_keys, list(keys), "left_anti"
    )


def upsert_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` into ``target`` by key, replacing matched rows in full. Each input is computed once."""
    merged = compare_by_key(target, batch, keys).select(
        *keys, coalesce("after", "before").alias("row")
    )
    return merged.select(*keys, "row.*").select(target.columns)


def align_by_name(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Align ``batch`` to the target schema, null-filling missing columns. Raise on extra columns or type mismatches."""
    target_types = dict(target.dtypes)
    mismatched_columns = [
        f"{name} {dtype}"
        for name, dtype in batch.dtypes
        if target_types.get(name) != dtype
    ]
    if mismatched_columns:
        raise SchemaMismatchError(
            f"the target has no such column: {', '.join(mismatched_columns)}"
        )
    return target.limit(0).unionByName(batch, allowMissingColumns=True)


def compare_by_key(
    before: DataFrame, after: DataFrame, keys: Sequence[str], how: str = "full"
) -> DataFrame:
    """Compare two versions of a table by joining them on ``keys``.

    The result has the keys, each side's non-key columns as the structs ``before`` and ``after`` (null if the key is
    missing on that side), and ``changed``: the sorted names of the columns that differ (null for unmatched keys).
    """
    value_columns = sorted(set(after.columns) - set(keys))
    old = before.select(*keys, struct(*value_columns).alias("before"))
    new = after.select(*keys, struct(*value_columns).alias("after"))
    changes = [
        when(~col("before")[name].eqNullSafe(col("after")[name]), name)
        for name in value_columns
    ]
    is_matched = col("before").isNotNull() & col("after").isNotNull()
    return old.join(new, list(keys), how).withColumn(
        "changed", when(is_matched, array_compact(array(*changes)))
    )
