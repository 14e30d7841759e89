"""Reference DuckDB SQL for this package's queries, used to compute expected results in tests."""

from tradeloom.plans.sql import SNAPSHOT
from tradeloom.sources.schemas import SYNCED_TABLES

SNAPSHOT_SCAN = "SELECT * FROM line_item"

INCREMENTAL_SCAN = f"SELECT change_id, id, updated_at, ts_order_status FROM order_change WHERE updated_at > {SNAPSHOT}"

SOURCE_SNAPSHOT_LANDING = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count(first_column) AS null_keys,
        count(DISTINCT first_column) AS distinct_keys
    FROM {table} AS copied (first_column)
    """ for table in SYNCED_TABLES)
