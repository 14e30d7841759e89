"""The sync target interface and its Parquet-backed implementation."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tradeloom.folders import Folder, RunFolder, ScratchFolder
from tradeloom.operators.dedup import latest_per_key
from tradeloom.operators.joins import broadcast_if_small, skew_join
from tradeloom.plans.catalog import PRODUCT_COLUMNS
from tradeloom.plans.order_lines import ORDER_COLUMNS, ORDER_KEY
from tradeloom.sinks.table import DatePartitioning, Table, Version, empty_table
from tradeloom.sync.log import LOG_COLUMNS, SyncRun

ORDERS = "orders"
PRODUCTS = "products"
TABLE_COLUMNS = {ORDERS: ORDER_COLUMNS, PRODUCTS: PRODUCT_COLUMNS}
# Order rows stored in files also record the run that wrote them and, for streamed rows, the change ID.
ORDER_COLUMNS_WITH_LINEAGE = {
    **ORDER_COLUMNS,
    "run_id": "bigint",
    "change_id": "bigint",
}

ORDER_MONTH_PARTITIONING = DatePartitioning("order_month", "order_date", "month")


@dataclass(frozen=True)
class PendingLoad:
    """A load that is written but not yet visible to readers. ``publish`` atomically commits it and logs the run."""

    publish: Callable[[SyncRun], None]
    rows_removed: int = 0


def to_schema_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


class Warehouse(ABC):
    """A store for synced tables and their run log. Staged batches and quarantined rows are files under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def prepare(self) -> None:
        """Create the target if it does not exist. Raise if it is unreachable."""
        Folder(self.spark, self.location).create()

    def next_run(self, table_name: str, started_at: datetime) -> SyncRun:
        """Create the next run from the last run's state, or from the table's row count if no run has been logged."""
        last_run = self.last_run(table_name)
        if last_run is None:
            return SyncRun(
                table_name, 1, started_at, target_rows=self.read(table_name).count()
            )
        previous_state = {
            "mark": last_run.mark,
            "target_rows": last_run.target_rows,
            "stream_batches": last_run.stream_batches,
        }
        return SyncRun(table_name, last_run.run_id + 1, started_at, **previous_state)

    def new_staging(self) -> ScratchFolder:
        """Return a staging directory that is not tied to a logged run."""
        return ScratchFolder(self.spark, f"{self.location}/staging")

    def staging_for(self, run: SyncRun) -> ScratchFolder:
        """Return the run's staging directory, cleared of any leftover files.

        A crashed run is never logged, so its retry gets the same run ID and reuses the directory.
        """
        return RunFolder(
            self.spark, f"{self.location}/staging", f"{run.table_name}-{run.run_id}"
        )

    def set_aside(
        self, run: SyncRun, null_key_df: DataFrame, rebuilt_df: DataFrame
    ) -> str | None:
        """Quarantine a run's null-key rows and release previously quarantined rows for the orders in ``rebuilt_df``.

        Return the quarantine batch name, or None if there are no new rows and no existing quarantine. Both changes
        take effect only once a logged run references that name.
        """
        entries_df = null_key_df.withColumn("is_release", lit(False))
        if self._quarantine_folder.exists():
            quarantined_ids_df = (
                self._quarantine_entries().select("order_id").distinct()
            )
            releases_df = quarantined_ids_df.join(
                rebuilt_df.select("order_id").distinct(), "order_id", "left_semi"
            )
            releases_df = releases_df.withColumns(
                {"run_id": lit(run.run_id).cast("bigint"), "is_release": lit(True)}
            )
            entries_df = entries_df.unionByName(releases_df, allowMissingColumns=True)
        elif not run.rows_quarantined:
            return None
        batch_name = f"batch-{uuid4().hex}"
        entries_df.hint("rebalance").write.parquet(
            f"{self._quarantine_folder.path}/quarantine={batch_name}"
        )
        return batch_name

    def quarantine(self) -> DataFrame:
        """Return each order's latest unreleased row without a variant, with the ``run_id`` that quarantined it."""
        committed_df = self._quarantine_entries().join(
            self.history(), "quarantine", "left_semi"
        )
        releases_df = (
            committed_df.where("is_release")
            .groupBy("order_id")
            .agg(F.max("run_id").alias("released_by"))
        )
        quarantined_df = committed_df.where("is_release IS NOT TRUE").join(
            releases_df, "order_id", "left"
        )
        unreleased_df = quarantined_df.where(
            "released_by IS NULL OR released_by <= run_id"
        )
        return latest_per_key(unreleased_df, ORDER_KEY, ["change_id", "run_id"]).select(
            *ORDER_COLUMNS, "run_id"
        )

    @abstractmethod
    def read(self, table_name: str) -> DataFrame:
        """Return the committed rows of ``orders`` or ``products``, or no rows if the table does not exist yet."""

    @abstractmethod
    def history(self) -> DataFrame:
        """Return all logged runs for both tables."""

    @abstractmethod
    def last_run(self, table_name: str) -> SyncRun | None:
        """Return the table's latest logged run, whether or not it succeeded."""

    @abstractmethod
    def record(self, run: SyncRun) -> None:
        """Log a run without modifying the table's data."""

    @abstractmethod
    def merge_orders(
        self, df: DataFrame, orders_to_replace: DataFrame | None = None
    ) -> PendingLoad:
        """Prepare an upsert of ``df`` that also removes existing rows whose order ID is in ``orders_to_replace``."""

    @abstractmethod
    def replace_products(self, df: DataFrame) -> tuple[int, PendingLoad]:
        """Prepare to overwrite the products table's schema and data. Return the new row count and the pending load."""

    @property
    def _quarantine_folder(self) -> Folder:
        return Folder(self.spark, f"{self.location}/quarantine")

    def _quarantine_entries(self) -> DataFrame:
        schema = f"{to_schema_ddl(ORDER_COLUMNS_WITH_LINEAGE)}, is_release boolean, quarantine string"
        if not self._quarantine_folder.exists():
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self._quarantine_folder.path)


class FileWarehouse(Warehouse):
    """A warehouse of Parquet tables. Each run's log entry is stored in its table's commit record.

    By default, a run appends only its own order rows as a new layer. With ``partitioning``, orders are partitioned by
    month or day instead, and a run rewrites the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partitioning: DatePartitioning | None = None,
    ):
        super().__init__(spark, location)
        self.tables = {
            ORDERS: Table(
                spark,
                f"{location}/{ORDERS}",
                partitioning,
                sort_by=ORDER_KEY,
                key=ORDER_KEY,
            ),
            PRODUCTS: Table(
                spark, f"{location}/{PRODUCTS}", sort_by=["product_id", "variant_id"]
            ),
        }

    def read(self, table_name: str) -> DataFrame:
        return self._read(table_name, TABLE_COLUMNS[table_name])

    def orders_with_origin(self, matching: DataFrame | None = None) -> DataFrame:
        """Return order rows with their ``run_id`` and latest ``change_id``, optionally limited to ``matching`` keys."""
        return self._read(
            ORDERS,
            ORDER_COLUMNS_WITH_LINEAGE,
            None if matching is None else broadcast_if_small(matching),
        )

    def history(self) -> DataFrame:
        log_paths = [
            table.commits.path
            for table in self.tables.values()
            if table.commits.exists()
        ]
        if not log_paths:
            return empty_table(self.spark, to_schema_ddl(LOG_COLUMNS))
        commits_df = self.spark.read.schema(
            f"notes struct<run: struct<{to_schema_ddl(LOG_COLUMNS)}>>"
        ).json(log_paths)
        return (
            commits_df.where("notes.run IS NOT NULL").select("notes.run.*").distinct()
        )

    def last_run(self, table_name: str) -> SyncRun | None:
        record = self.tables[table_name].current().notes.get("run")
        return SyncRun.from_record(record) if record else None

    def record(self, run: SyncRun) -> None:
        self._commit(self.tables[run.table_name].current(), run)

    def merge_orders(
        self, df: DataFrame, orders_to_replace: DataFrame | None = None
    ) -> PendingLoad:
        draft, rows_removed = self.tables[ORDERS].draft_merge(
            self._with_stored_changes(df), orders_to_replace
        )
        return PendingLoad(lambda run: self._commit(draft, run), rows_removed)

    def replace_products(self, df: DataFrame) -> tuple[int, PendingLoad]:
        table = self.tables[PRODUCTS]
        draft = table.draft_replace(df)
        return table.read(draft).count(), PendingLoad(
            lambda run: self._commit(draft, run)
        )

    def _with_stored_changes(self, df: DataFrame) -> DataFrame:
        """Copy each order's latest streamed ``change_id`` to its batch rows so older changes cannot overwrite them."""
        last_run = self.last_run(ORDERS)
        missing_change_id_df = df.where("change_id IS NULL")
        if (
            last_run is None
            or not last_run.stream_batches
            or missing_change_id_df.isEmpty()
        ):
            return df
        existing_df = self.orders_with_origin(
            matching=missing_change_id_df.select("order_id").distinct()
        )
        latest_change_ids_df = existing_df.groupBy("order_id").agg(
            F.max("change_id").alias("stored_id")
        )
        joined_df = skew_join(df, latest_change_ids_df, "order_id", "left")
        return joined_df.withColumn(
            "change_id", coalesce("change_id", "stored_id")
        ).select(df.columns)

    def _read(
        self,
        table_name: str,
        columns: Mapping[str, str],
        matching: DataFrame | None = None,
    ) -> DataFrame:
        table = self.tables[table_name]
        version = table.current()
        if version.schema is None:
            return empty_table(self.spark, to_schema_ddl(columns))
        return table.read(version, matching).select(*columns)

    def _commit(self, draft: Version, run: SyncRun) -> None:
        if draft.notes.get("run", {}).get("run_id", 0) >= run.run_id:
            raise FileExistsError(
                f"run {run.run_id} of {run.table_name} was logged by someone else"
            )
        self.tables[run.table_name].commit(draft, run=asdict(run))
