"""The record that every sync attempt leaves, and the state that follows from all of them."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, fields
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame

from tradeloom.functions.times import naive_utc
from tradeloom.operators.dedup import latest_per_key

SUCCESS = "success"
FAILED = "failed"

Clock = Callable[[], datetime]


def utc_now() -> datetime:
    return naive_utc(datetime.now(timezone.utc))


def fixed_clock(moment: datetime) -> Clock:
    """A clock that stands still, for backfills and replays."""
    return lambda: naive_utc(moment)


@dataclass(frozen=True)
class SyncRun:
    """One attempt to sync one table.

    ``since`` is the mark that the run extracted from and ``mark`` the one up to which the table is loaded after it.
    ``rows_removed`` counts the stored rows that the run replaced or deleted. ``quarantine`` names the folder of the
    rows that it set aside. ``stream_batches`` counts the batches of the change feed that the table has absorbed.
    """

    table_name: str
    run_id: int
    last_sync_at: datetime
    status: str = SUCCESS
    error: str | None = None
    since: datetime | None = None
    mark: datetime | None = None
    rows_extracted: int = 0
    duplicates_dropped: int = 0
    rows_quarantined: int = 0
    rows_synced: int = 0
    rows_removed: int = 0
    target_rows: int = 0
    quarantine: str | None = None
    stream_batches: int = 0

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> "SyncRun":
        """Read a stored run whose times and numbers may be text."""
        readers = {
            "timestamp_ntz": datetime.fromisoformat,
            "bigint": int,
            "string": str,
        }
        present = {name: value for name, value in record.items() if value is not None}
        return cls(
            **{
                name: readers[LOG_COLUMNS[name]](value)
                for name, value in present.items()
            }
        )


def _column_type(annotation: type) -> str:
    return (
        "timestamp_ntz"
        if issubclass(datetime, annotation)
        else "bigint" if annotation is int else "string"
    )


LOG_COLUMNS = {column.name: _column_type(column.type) for column in fields(SyncRun)}


def require_success(run: SyncRun) -> SyncRun:
    """Turn a logged failure into an exception, for callers that cannot go on without the table."""
    if run.status == FAILED:
        raise RuntimeError(f"run {run.run_id} of {run.table_name} failed: {run.error}")
    return run


def sync_state(history: DataFrame) -> DataFrame:
    """One row per table, from its latest attempt, so a success clears an earlier error."""
    latest = latest_per_key(history, ["table_name"], ["run_id"])
    return latest.select("table_name", "last_sync_at", "rows_synced", "status", "error")
