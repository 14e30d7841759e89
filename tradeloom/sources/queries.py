"""Source queries: full scans, incremental scans and snapshot ingestion."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators.filters import filter_changed_since
from tradeloom.plans.rules import SNAPSHOT_AT
from tradeloom.sources.shop import open_shop, read_checked_table, read_table
from tradeloom.workspace import new_workspace_path


def snapshot_scan(
    spark: SparkSession, source_dir: str, table: str = "line_item"
) -> DataFrame:
    """Read a full source table after validating its schema."""
    return read_checked_table(spark, source_dir, table)


def incremental_scan(
    spark: SparkSession, source_dir: str, since: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Read change feed records updated after the high-water mark ``since``, pushing the filter down to the scan."""
    changes = filter_changed_since(read_table(spark, source_dir, "order_change"), since)
    return changes.select("change_id", "id", "updated_at", "ts_order_status")
