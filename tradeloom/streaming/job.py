"""Base classes for streaming jobs: query startup, checkpoint recovery and micro-batch handling."""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tradeloom.errors import CheckpointMismatchError
from tradeloom.folders import Folder, ScratchFolder
from tradeloom.plans.rules import DEFAULT_RULES, ShopRules
from tradeloom.sources.shop import (
    STREAM_BATCH_BYTES,
    read_checked_table,
    read_table_stream,
)
from tradeloom.workspace import materialize

_QUERY_ID_FILE = "stream-id"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass
class StreamJob(ABC):
    """Streams tables from ``source_dir``, storing its checkpoint and output under ``location``.

    A new job at the same location resumes from the checkpoint. The output tracks applied batches by ID, so it is tied
    to the query that assigned those IDs: if the checkpoint is lost or replaced, the job fails to start.
    """

    spark: SparkSession
    source_dir: str
    location: str
    rules: ShopRules = DEFAULT_RULES
    batch_bytes: int = STREAM_BATCH_BYTES

    output_mode = "append"

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame."""

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the output sink on ``writer``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the stored result as of the last completed micro-batch."""

    def prepare(self) -> None:
        """Set up any state required by the first micro-batch. Called before every start."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start with a trigger interval such as ``"1 minute"``; without one, process all available data and stop."""
        self._tie_results_to_progress()
        self.prepare()
        writer = self.stream().writeStream.outputMode(self.output_mode)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _use_rocksdb_state_store(self.spark):
            query = self.sink(
                writer.option("checkpointLocation", f"{self.location}/progress")
            ).start()
        self._tie_results_to_progress()
        return query

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.result()

    def follow(self, table: str) -> DataFrame:
        """Read a source table as a stream after validating the schema of its existing files."""
        read_checked_table(self.spark, self.source_dir, table)
        return read_table_stream(self.spark, self.source_dir, table, self.batch_bytes)

    def _tie_results_to_progress(self) -> None:
        output = Folder(self.spark, self.location)
        checkpoint = Folder(self.spark, f"{self.location}/progress")
        query_id = (
            json.loads(checkpoint.read_text("metadata"))["id"]
            if checkpoint.has("metadata")
            else None
        )
        if not output.has(_QUERY_ID_FILE):
            if query_id:
                output.publish_text(_QUERY_ID_FILE, query_id)
        elif (expected_id := output.read_text(_QUERY_ID_FILE)) != query_id:
            raise CheckpointMismatchError(
                f"{checkpoint.path} is not that of query {expected_id}: restore it or use a new location"
            )


class UpsertingJob(StreamJob):
    """A streaming job that merges each micro-batch into its target tables."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int, staging: ScratchFolder) -> None:
        """Merge a staged micro-batch. Must be idempotent, because the last batch is replayed after a failure."""

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self._stage_and_store)

    def _stage_and_store(self, batch: DataFrame, batch_id: int) -> None:
        # Staging executes the streaming plan exactly once. Reading it back through the job's own session lets the
        # merge use adaptive query execution, which is disabled in a stateful stream's session.
        with ScratchFolder(self.spark, f"{self.location}/staging") as staging:
            self.store(materialize(batch, staging, self.spark), batch_id, staging)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of the on-heap state store for queries started in this block, unless a provider is set."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
