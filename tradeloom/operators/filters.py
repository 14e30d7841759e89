"""Row filters with exact comparisons and SQL null semantics: a null never satisfies a comparison."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tradeloom.functions.times import utc_literal


def exclude_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Drop the rows whose ``column`` is one of ``values`` or null."""
    return df.where(col(column).isNotNull() & ~col(column).isin(*values))


def filter_by_value(df: DataFrame, column: str, value: str) -> DataFrame:
    return df.where(col(column) == value)


def filter_changed_since(
    df: DataFrame, since: datetime, column: str = "updated_at"
) -> DataFrame:
    """Keep rows updated strictly after ``since``. The column is not cast, which allows predicate pushdown."""
    return df.where(col(column) > utc_literal(since, df.schema[column].dataType))


def exclude_soft_deleted(df: DataFrame, column: str = "deleted_at") -> DataFrame:
    """Drop soft-deleted rows."""
    return df.where(col(column).isNull())
