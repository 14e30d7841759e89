"""Skew-tolerant window functions over ordered groups.

A standard window processes each group in a single task. Here a skewed group is range-partitioned into consecutive
slices, the window is evaluated per slice, and the contribution of the other slices is joined in from a summary with
one row per slice. If no group is skewed, standard windows are used and the only overhead is one count.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tradeloom.folders import ScratchFolder
from tradeloom.workspace import materialize

SKEWED_GROUP_SETTING = "spark.tradeloom.hotGroupRows"
DEFAULT_SKEWED_GROUP_ROWS = 50_000


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order`` (ascending, nulls first). Created by ``ordered_groups``."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool
    scratch: ScratchFolder | None = None

    def with_row_number(self, name: str) -> "OrderedGroups":
        """Add a 1-based row number within each group."""
        local = row_number().over(self._within_slice).cast("bigint")
        return self._with(
            name,
            local,
            count("*"),
            F.sum("_summary").over(self._earlier_slices),
            _add_carry,
        )

    def with_running_sum(self, name: str, value: Column | str) -> "OrderedGroups":
        """Add the running sum up to and including the current row. ``value`` must not be null."""
        local = F.sum(value).over(self._up_to_row)
        return self._with(
            name,
            local,
            F.sum(value),
            F.sum("_summary").over(self._earlier_slices),
            _add_carry,
        )

    def with_running_min(self, name: str, value: Column | str) -> "OrderedGroups":
        """Add the running minimum up to and including the current row."""
        local = F.min(value).over(self._up_to_row)
        return self._with(
            name,
            local,
            F.min(value),
            F.min("_summary").over(self._earlier_slices),
            least,
        )

    def with_max_before(self, name: str, value: Column | str) -> "OrderedGroups":
        """Add the maximum over all preceding rows, or null for a group's first row."""
        local = F.max(value).over(
            self._within_slice.rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._with(
            name,
            local,
            F.max(value),
            F.max("_summary").over(self._earlier_slices),
            greatest,
        )

    def with_total(self, name: str, value: Column | str) -> "OrderedGroups":
        """Add the sum of ``value`` over the whole group."""
        full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        local = F.sum(value).over(self._within_slice.rowsBetween(*full_frame))
        carry = F.sum("_summary").over(self._across_slices.rowsBetween(*full_frame))
        return self._with(
            name,
            local,
            F.sum(value),
            carry,
            lambda subtotal, total: coalesce(total, subtotal),
        )

    def with_previous(self, name: str, *columns: str) -> "OrderedGroups":
        """Add the previous row's ``columns`` as a struct, which is null only on a group's first row."""
        row = struct(*columns)
        last_row = max_by(row, struct(*self.order))
        carry = lag("_summary").over(self._across_slices)
        return self._with(
            name, lag(row).over(self._within_slice), last_row, carry, coalesce
        )

    def with_next(self, name: str, *columns: str) -> "OrderedGroups":
        """Add the next row's ``columns`` as a struct, which is null only on a group's last row."""
        row = struct(*columns)
        first_row = min_by(row, struct(*self.order))
        carry = lead("_summary").over(self._across_slices)
        return self._with(
            name, lead(row).over(self._within_slice), first_row, carry, coalesce
        )

    def with_last_known(self, name: str, column: str) -> "OrderedGroups":
        """Add the last non-null value of ``column`` up to and including the current row (forward fill)."""
        local = last(column, ignorenulls=True).over(self._up_to_row)
        last_non_null = max_by(
            column, when(col(column).isNotNull(), struct(*self.order))
        )
        carry = last("_summary", ignorenulls=True).over(self._earlier_slices)
        return self._with(name, local, last_non_null, carry, coalesce)

    def where(self, condition: Column) -> "OrderedGroups":
        return replace(self, rows=self.rows.where(condition))

    def where_changed(self, column: str) -> "OrderedGroups":
        """Drop consecutive duplicates of ``column``, keeping the first row of each run. The comparison is null-safe."""
        run_starts = self.with_previous("_before", column).where(
            is_run_start("_before", column)
        )
        return replace(run_starts, rows=run_starts.rows.drop("_before"))

    def result(self) -> DataFrame:
        return self.rows.drop("_slice", "_whole_table")

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(
            *self.keys, *(["_slice"] if self.sliced else [])
        ).orderBy(*self.order)

    @property
    def _up_to_row(self) -> WindowSpec:
        return self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")

    @property
    def _earlier_slices(self) -> WindowSpec:
        return self._across_slices.rowsBetween(Window.unboundedPreceding, -1)

    def _with(
        self,
        name: str,
        local: Column,
        summary: Column,
        carry: Column,
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        """Add the per-slice result ``local``, combined with ``carry``, a window over the slices' ``summary`` values."""
        df = self.rows.withColumn(name, local)
        if not self.sliced:
            return replace(self, rows=df)
        slice_id = struct(*self.keys, "_slice")
        summaries = (
            self.rows.where("_slice > 0")
            .groupBy(*self.keys, "_slice")
            .agg(summary.alias("_summary"))
        )
        carry_df = materialize(
            summaries.select(slice_id.alias("_slice_id"), carry.alias("_carry")),
            self.scratch,
        )
        df = df.join(carry_df, slice_id == col("_slice_id"), "left")
        df = df.withColumn(name, combine(col(name), col("_carry")))
        return replace(self, rows=df.drop("_slice_id", "_carry"))


def ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scratch: ScratchFolder | None = None,
) -> OrderedGroups:
    """Prepare skew-tolerant windows over ``df``. ``order_by`` must uniquely identify each row within a group.

    A group is sliced if its row count exceeds ``spark.tradeloom.hotGroupRows``. The input is read more than once,
    so materialize it first if it is expensive. Slices are stored in ``scratch`` if given, otherwise in the workspace.
    """
    threshold = int(
        df.sparkSession.conf.get(SKEWED_GROUP_SETTING, str(DEFAULT_SKEWED_GROUP_ROWS))
    )
    sizes = df.groupBy(*keys).agg(count("*").alias("_size"))
    hot_keys = materialize(
        sizes.where(col("_size") > threshold).select(struct(*keys).alias("_hot_key")),
        scratch,
    )
    if hot_keys.isEmpty():
        return OrderedGroups(df, keys, order_by, sliced=False)
    is_hot_key = struct(*keys) == col("_hot_key")
    skewed = _slice(
        df.join(hot_keys, is_hot_key, "left_semi"), [*keys, *order_by], scratch
    )
    non_skewed = df.join(hot_keys, is_hot_key, "left_anti").withColumn("_slice", lit(0))
    return OrderedGroups(
        non_skewed.unionByName(skewed), keys, order_by, sliced=True, scratch=scratch
    )


def ordered_table(
    df: DataFrame, order_by: Sequence[str], scratch: ScratchFolder | None = None
) -> OrderedGroups:
    """Prepare global windows that treat the whole table as one group."""
    keyed = df.withColumn("_whole_table", lit(True))
    return OrderedGroups(
        _slice(keyed, order_by, scratch),
        ["_whole_table"],
        order_by,
        sliced=True,
        scratch=scratch,
    )


def is_run_start(previous: str, column: str) -> Column:
    """Check whether a row is first in its group or differs in ``column`` from the struct added by ``with_previous``."""
    return col(previous).isNull() | ~col(previous)[column].eqNullSafe(col(column))


def as_of_join(
    events: DataFrame, states: DataFrame, key: str, time_col: str, event_id: str
) -> DataFrame:
    """Join each event to its key's latest state at or before the event time, with nulls if there is none.

    ``states`` must have one row per key and time. Both sides are unioned into one timeline per key, so the cost is
    that of a sort, regardless of how many events and states a key has. Null keys and times never match.
    """
    value_columns = [name for name in states.columns if name not in (key, time_col)]
    valid_states = states.dropna(subset=[key, time_col]).select(
        key, time_col, struct(*value_columns).alias("_state")
    )
    # States have a null event id, so they sort before events with the same timestamp.
    timeline = materialize(events.unionByName(valid_states, allowMissingColumns=True))
    filled = (
        ordered_groups(timeline, [key], [time_col, event_id])
        .with_last_known("_in_force", "_state")
        .result()
    )
    return filled.where(col("_state").isNull()).select(*events.columns, "_in_force.*")


def _slice(
    df: DataFrame, order_by: Sequence[str], scratch: ScratchFolder | None = None
) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to give every reader the same slice ids.
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id() + 1),
        scratch,
    )


def _add_carry(local: Column, carry: Column) -> Column:
    return local + coalesce(carry, lit(0))
