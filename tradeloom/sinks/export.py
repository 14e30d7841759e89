"""Globally sorted exports: reading the files in part-number order returns the rows in sort order."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
)

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def write_sorted(df: DataFrame, sort_cols: Sequence[str], path: str) -> None:
    """Range-partition and sort ``df``, then write it to a new directory with an increasing ``sequence`` column.

    Compare part numbers numerically: beyond 100,000 parts, lexicographic file name order no longer matches.
    """
    df.orderBy(*sort_cols).withColumn(
        "sequence", monotonically_increasing_id()
    ).write.parquet(path)


def read_sorted(spark: SparkSession, path: str) -> DataFrame:
    """Read a sorted export and add a consecutive, 1-based ``position`` column without reshuffling the rows."""
    df = spark.read.parquet(path)
    partition_id = shiftright("sequence", _ROW_BITS).cast("int")
    row_counts = dict(df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
            initial=1,
        )
    )
    partition_offset = get(
        from_json(lit(json.dumps(offsets)), "array<bigint>"), partition_id
    )
    position = partition_offset + col("sequence").bitwiseAND(2**_ROW_BITS - 1)
    return df.select(position.alias("position"), "*").drop("sequence")
