"""A keyed table sink for streaming micro-batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tradeloom.operators.joins import broadcast_if_small
from tradeloom.sinks.table import Table, empty_table


class LayeredTable:
    """A table that stores each micro-batch's changes as a separate layer. Key matching is null-safe.

    Batches that were already applied are skipped, so replays are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        sort_by: Sequence[str] = (),
    ):
        self._table = Table(spark, path, sort_by=sort_by, key=keys)
        self._blank = empty_table(spark, schema)

    def read(
        self, matching: DataFrame | None = None, key_filter: Column | str = "true"
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined with ``matching`` on its key columns.

        Unmatched stored rows are not shuffled unless ``matching`` is too large to broadcast. A ``key_filter`` on a key
        column that the files are sorted by enables Parquet data skipping.
        """
        version = self._table.current()
        if version.schema is None:
            return self._blank
        return self._table.read(
            version,
            None if matching is None else broadcast_if_small(matching),
            key_filter,
        )

    def note(self, name: str):
        """Return a metadata value stored by an earlier ``apply``, or None if it is not set."""
        return self._table.current().notes.get(name)

    def has_applied(self, batch_id: int) -> bool:
        last_batch_id = self.note("batch_id")
        return last_batch_id is not None and last_batch_id >= batch_id

    def apply(
        self,
        batch_id: int,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        **metadata
    ) -> None:
        """Atomically commit ``upserts``, ``deletes`` and ``metadata``. Upserted and deleted keys must be disjoint."""
        if not self.has_applied(batch_id):
            draft = self._table.draft_layer(self._blank.unionByName(upserts), deletes)
            self._table.commit(draft, batch_id=batch_id, **metadata)
