"""Configuration options for the order sync."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from enum import StrEnum

from tradeloom.plans.rules import START_OF_HISTORY
from tradeloom.sources.schemas import PAYMENT_TABLES
from tradeloom.sync.log import FAILED, SyncRun


class WatermarkSource(StrEnum):
    """Which timestamp becomes the next run's watermark."""

    RUN_START = "run_start"
    # Misses orders that are written while the run is loading.
    RUN_END = "run_end"
    # The maximum update time extracted so far, which is unaffected by clock skew between the two systems.
    DATA = "data"


class RecoveryMode(StrEnum):
    """Whether the run after a logged failure does a full reload or resumes from the watermark."""

    RELOAD = "reload"
    RESUME = "resume"


class NullKeyAction(StrEnum):
    """How to handle a batch with null keys, caused by an order with no lines or a line with no known variant."""

    QUARANTINE = "quarantine"
    ERROR = "error"


class ReplaceScope(StrEnum):
    """Which target rows a changed order replaces."""

    LINES = "lines"
    # Also deletes removed lines, and orders that no longer qualify, from the target.
    ORDERS = "orders"


class ChangeDetection(StrEnum):
    """Which source writes count as a change to an order."""

    ORDER = "order"
    # Also new payment attempts and loyalty ledger entries, which change an order's total without updating its row.
    PAYMENTS = "payments"


@dataclass(frozen=True)
class SyncPolicy:
    mark_from: WatermarkSource = WatermarkSource.RUN_START
    after_failure: RecoveryMode = RecoveryMode.RESUME
    on_null_key: NullKeyAction = NullKeyAction.QUARANTINE
    replace: ReplaceScope = ReplaceScope.LINES
    watch: ChangeDetection = ChangeDetection.ORDER
    # How far before the watermark each run starts extracting, to pick up writes that were committed late.
    lookback: timedelta = timedelta(0)
    start: datetime = START_OF_HISTORY

    def __post_init__(self):
        if self.lookback < timedelta(0):
            raise ValueError("a negative look-back would skip changes")

    @property
    def watched_tables(self) -> tuple[str, ...]:
        """The tables in which a new row counts as a change to the related order."""
        return PAYMENT_TABLES if self.watch == ChangeDetection.PAYMENTS else ()

    def extract_since(self, last_run: SyncRun | None) -> datetime:
        """Return the timestamp after which the next run looks for changed orders."""
        if last_run is None or last_run.mark is None:
            return self.start
        if last_run.status == FAILED and self.after_failure == RecoveryMode.RELOAD:
            return self.start
        return last_run.mark - self.lookback

    def next_mark(
        self, run: SyncRun, max_updated_at: datetime | None, finished_at: datetime
    ) -> datetime:
        """Return the watermark to store once ``run`` has loaded its batch. The watermark never decreases."""
        candidates = {
            WatermarkSource.RUN_START: run.last_sync_at,
            WatermarkSource.RUN_END: finished_at,
            WatermarkSource.DATA: max_updated_at,
        }
        return max(filter(None, [self.start, run.mark, candidates[self.mark_from]]))


DEFAULT_POLICY = SyncPolicy()
