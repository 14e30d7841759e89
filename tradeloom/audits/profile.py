"""Column profiling and deterministic sampling for manual inspection of any table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    left,
    length,
    lit,
    row_number,
    sha2,
    struct,
    when,
)

from tradeloom.functions.numbers import floor_divide, sum_or_zero

# Length of the hex digest prefix that distributes each group evenly across 4,096 buckets.
_BUCKET_DIGITS = 3


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus max length for string columns, in one scan."""
    strings_df = df.select(*(col(name).cast("string") for name in df.columns))
    unpivoted_df = strings_df.unpivot([], None, "column_name", "value")
    column_names_df = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    value_counts_df = (
        unpivoted_df.groupBy("column_name", "value")
        .count()
        .unionByName(column_names_df, allowMissingColumns=True)
    )
    is_string = col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    return value_counts_df.groupBy("column_name").agg(
        sum_or_zero("count").alias("row_count"),
        sum_or_zero(when(isnull("value"), col("count"))).alias("null_count"),
        count("value").alias("distinct_count"),
        F.max(when(is_string, length("value"))).alias("max_length"),
    )


def stratified_sample(
    df: DataFrame, group_column: str, id_column: str, rows_per_sample: int
) -> DataFrame:
    """Sample the ``ceil(group_size / rows_per_sample)`` rows per group whose ids have the smallest SHA-256 digests.

    Adds a ``group_size`` column. Row counts per digest prefix determine which buckets contribute to the sample, so
    only those buckets are ranked, each in its own window partition. Null group values form their own group.
    """
    digest = sha2(id_column, 256)
    hashed_df = df.withColumns(
        {
            "_digest": digest,
            "_bucket": struct(group_column, left(digest, lit(_BUCKET_DIGITS))),
        }
    )
    group_window = Window.partitionBy(col("_bucket")[group_column])
    buckets_df = hashed_df.groupBy("_bucket").agg(count("*").alias("_rows"))
    buckets_df = buckets_df.withColumn("group_size", F.sum("_rows").over(group_window))
    preceding_rows = F.sum("_rows").over(group_window.orderBy("_bucket")) - col("_rows")
    remaining_quota = (
        floor_divide(col("group_size") + rows_per_sample - 1, rows_per_sample)
        - preceding_rows
    )
    sampled_buckets_df = buckets_df.select(
        "_bucket", "group_size", remaining_quota.alias("_room")
    ).where("_room > 0")

    rank = row_number().over(Window.partitionBy("_bucket").orderBy("_digest"))
    ranked_df = hashed_df.join(sampled_buckets_df, "_bucket").withColumn("_rank", rank)
    return ranked_df.where("_rank <= _room").select(*df.columns, "group_size")
