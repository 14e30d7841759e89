"""A Parquet table with atomic commits.

Data files are immutable. A write first creates new folders under ``data/``, producing a draft version, then publishes
a small commit file under ``commits/`` that lists the folders of the new version. A job that fails in between leaves
only unreferenced folders. Concurrency is optimistic: if two writers start from the same version, the second fails.

A table with a primary key is merge-on-read: an upsert writes only the batch's rows as a delta *layer*, so write cost
is proportional to the batch size. A date-partitioned table is copy-on-write: it rewrites the affected partitions
instead, which avoids the join at read time.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Literal
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, concat, lit
from pyspark.sql.types import StructType

from tradeloom.errors import SchemaMismatchError
from tradeloom.folders import Folder, ScratchFolder
from tradeloom.functions.times import month_start
from tradeloom.operators.dedup import latest_per_key
from tradeloom.operators.joins import broadcast_if_small, fits_broadcast
from tradeloom.operators.keyed import align_by_name, match_keys, require_primary_key
from tradeloom.operators.sieve import join_null_safe, sift, split_by_keys
from tradeloom.workspace import HIGH_COMPRESSION_CODEC, materialize, new_scratch_folder

# Layers are compacted into the older data once they reach this fraction of its size in bytes. This keeps both the
# layer count and write amplification logarithmic in the table size.
COMPACTION_RATIO = 0.5

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DatePartitioning:
    """Partitions rows into ``name=<date>`` folders by the day or month of the timestamp in ``column``."""

    name: str
    column: str
    unit: Literal["day", "month"]

    @property
    def value(self) -> Column:
        return (
            month_start(col(self.column))
            if self.unit == "month"
            else col(self.column).cast("date")
        )

    @property
    def folder_name(self) -> Column:
        return concat(
            lit(f"{self.name}="),
            coalesce(self.value.cast("string"), lit(_NULL_PARTITION)),
        )


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 precedes table creation, and ``notes`` holds writer-defined commit metadata."""

    number: int = 0
    schema: dict | None = None
    partitioning: dict | None = None
    key: Sequence[str] = ()
    folders: Sequence[str] = ()
    layers: Sequence[str] = ()
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def by_date(self) -> DatePartitioning | None:
        return self.partitioning and DatePartitioning(**self.partitioning)


class Table:
    """A versioned table at ``path``. ``draft_`` methods skip key validation and take effect only on ``commit``.

    ``partitioning`` and the primary ``key`` are persisted at table creation and can be omitted afterwards. Rows are
    sorted by ``sort_by`` within each file to improve the compression of repeated values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: DatePartitioning | None = None,
        sort_by: Sequence[str] = (),
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        self.sort_by = sort_by
        self.key = key
        self.commits = Folder(spark, f"{path}/commits")

    def current(self) -> Version:
        # Commit numbers are contiguous, so binary search finds the latest without listing the whole commit log.
        upper_bound = 1
        while self.commits.has(_commit_file_name(upper_bound)):
            upper_bound *= 2
        number = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda n: not self.commits.has(_commit_file_name(n)),
        )
        return (
            Version(**json.loads(self.commits.read_text(_commit_file_name(number))))
            if number
            else Version()
        )

    def exists(self) -> bool:
        return self.current().schema is not None

    def read(
        self,
        version: Version | None = None,
        matching: DataFrame | None = None,
        key_filter: Column | str = "true",
        scratch: ScratchFolder | None = None,
    ) -> DataFrame:
        """Read the current version, an earlier version or a draft. Large layers require a shuffle of keys.

        ``matching`` filters the result with a null-safe semi join on its columns. The filter is applied first, so
        non-matching stored rows are not shuffled if ``matching`` is broadcast.
        ``key_filter`` is a predicate on key columns only, and is pushed down to the scan of every layer. With a
        ``scratch`` folder, which must outlive the result, the keys of large layers are matched only once.
        """
        version = version or self.current()
        if version.schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")

        def filter_matching(rows: DataFrame) -> DataFrame:
            return (
                rows
                if matching is None
                else join_null_safe(rows, matching, "left_semi")
            )

        base_df = filter_matching(
            self._scan(version.folders, StructType.fromJson(version.schema)).where(
                key_filter
            )
        )
        if not version.layers:
            return base_df
        # Non-key columns could match a superseded row, so they are filtered only after deduplication.
        is_key_lookup = matching is not None and set(matching.columns) <= set(
            version.key
        )
        layers = self._scan_layers(version).where(key_filter)
        changes = filter_matching(layers) if is_key_lookup else layers
        if len(version.layers) == 1:
            latest_changes = changes
        elif matching is None:
            latest_changes = self._newest_changes(version, key_filter, scratch)
        else:
            latest_changes = latest_per_key(changes, version.key, ["_layer"])
        upserts = latest_changes.where("NOT _deleted").select(base_df.columns)
        changed_keys = changes.select(*version.key)
        if matching is None:
            _, unchanged = split_by_keys(base_df, changed_keys, scratch)
        else:
            unchanged = join_null_safe(base_df, changed_keys, "left_anti")
        return unchanged.union(upserts if is_key_lookup else filter_matching(upserts))

    def ensure(self, schema: StructType, key: Sequence[str] = ()) -> None:
        """Create an empty table with the given schema and primary key if the table does not exist."""
        version = self.current()
        if version.schema is None:
            self.commit(self._defined(replace(version, key=key), schema))

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the table's schema and data. The primary key is retained and enforced on the new rows."""
        draft = self.draft_replace(rows)
        if draft.key:
            require_primary_key(self.read(draft), draft.key)
        self.commit(draft, **notes)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append rows, resolving columns by name. Missing columns are set to null; extra columns are rejected.

        The whole batch is rejected if it would introduce a null or duplicate primary key.
        """
        base = self._base_for(rows)
        appended = replace(
            base, folders=self._write(self._aligned(rows, base), base), layers=()
        )
        if base.key:
            self._require_key_holds(base, self.read(appended))
        if base.layers:
            self.commit(self._layered(base, self.read(appended)), **notes)
        else:
            self.commit(
                replace(base, folders=[*base.folders, *appended.folders]), **notes
            )

    def upsert(self, batch: DataFrame, on: Sequence[str] = (), **notes: Any) -> int:
        """Delete rows that match the batch on the merge key ``on``, insert the batch, and return the deleted count.

        The merge key defaults to the primary key, and a new table uses ``on`` as its primary key. The whole batch is
        rejected if it would introduce a null or duplicate key.
        """
        base = self._base_for(batch, new_key=on)
        on = on or base.key
        if not on:
            raise ValueError(f"{self.path} has no key, so name the columns to match on")
        with new_scratch_folder(self.spark) as staging:
            staged = materialize(self._aligned(batch, base), staging)
            is_primary_key = set(on) == set(base.key)
            if is_primary_key or not base.key:
                require_primary_key(staged, on)
            else:
                self._require_key_holds(base, staged, replacing_on=on)
            draft, deleted_count = self.draft_merge(
                staged, None if is_primary_key else staged.select(*on), base
            )
        self.commit(draft, **notes)
        return deleted_count

    def compact(self) -> None:
        """Compact all layers into the base data, so reads need no join until the next upsert."""
        version = self.current()
        if version.layers:
            self.commit(self._flattened(version))

    def draft_replace(self, rows: DataFrame) -> Version:
        """Draft a full overwrite with ``rows``. Only an overwrite may change the schema or partitioning."""
        draft = self._defined(self.current(), rows.schema)
        return replace(draft, folders=self._write(rows, draft), layers=())

    def draft_merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        base: Version | None = None,
    ) -> tuple[Version, int]:
        """Draft a merge in which ``upserts`` replace rows with the same key, or rows matching ``deletes`` if given.

        Returns the draft and the number of rows removed. Both inputs are read more than once, so materialize them.
        """
        base = base or self._base_for(upserts)
        upserts = self._aligned(upserts, base)
        if not base.folders:
            return replace(base, folders=self._write(upserts, base)), 0
        delete_keys = upserts.select(*base.key) if deletes is None else deletes.dropna()
        if base.partitioning or not base.key:
            with ScratchFolder(self.spark, self.path) as scratch:
                return self._rewritten(base, upserts, delete_keys, scratch)
        can_broadcast = fits_broadcast(delete_keys)
        if deletes is None and not can_broadcast and self._would_fold(base, upserts):
            return self._overwritten(base, upserts)
        with new_scratch_folder(self.spark) as scratch:
            matched = self._rows_with(base, delete_keys, can_broadcast, scratch)
            if deletes is None:
                return self._layered(base, upserts), matched.count()
            matched = materialize(matched.select(*base.key), scratch)
            return (
                self._layered(base, upserts, match_keys(matched, upserts, base.key)[1]),
                matched.count(),
            )

    def draft_layer(
        self, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> Version:
        """Draft upserts and deletes on a keyed table without looking up existing rows. Their keys must be disjoint."""
        base = self._base_for(upserts)
        if not base.folders:
            return replace(
                base, folders=self._write(self._aligned(upserts, base), base)
            )
        return self._layered(base, self._aligned(upserts, base), deletes)

    def commit(self, draft: Version, **notes: Any) -> None:
        """Commit a draft, merging ``notes`` into the existing metadata. Fails if another writer committed first."""
        version = replace(
            draft, number=draft.number + 1, notes={**draft.notes, **notes}
        )
        self.commits.publish_text(
            _commit_file_name(version.number), json.dumps(asdict(version), default=str)
        )

    def unused_folders(self) -> list[str]:
        """List data folders outside the current version, which a retention job may delete once no job uses them."""
        version = self.current()
        write_ids = Folder(self.spark, f"{self.path}/data").names()
        on_disk = {
            folder
            for name in write_ids
            for folder in self._folders_of(f"data/{name}", version)
        }
        return [
            f"{self.path}/{folder}"
            for folder in sorted(on_disk - {*version.folders, *version.layers})
        ]

    def _defined(self, version: Version, schema: StructType) -> Version:
        partitioning = self.partitioning and asdict(self.partitioning)
        return replace(
            version,
            schema=schema.jsonValue(),
            partitioning=partitioning,
            key=self.key or version.key,
        )

    def _base_for(self, rows: DataFrame, new_key: Sequence[str] = ()) -> Version:
        """Return the base version for a write: the current one, or an empty one with the schema of ``rows``."""
        version = self.current()
        if version.schema is None:
            return self._defined(replace(version, key=new_key), rows.schema)
        if self.partitioning not in (None, version.by_date):
            raise SchemaMismatchError(
                f"the partitioning of {self.path} is {version.partitioning}"
            )
        return replace(version, key=version.key or self.key)

    def _aligned(self, rows: DataFrame, version: Version) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        schemas_match = rows.schema.simpleString() == schema.simpleString()
        return (
            rows
            if schemas_match
            else align_by_name(rows, empty_table(self.spark, schema))
        )

    def _require_key_holds(
        self, base: Version, incoming: DataFrame, replacing_on: Sequence[str] = ()
    ) -> None:
        new_keys = incoming.select(*base.key)
        with ScratchFolder(self.spark, self.path) as scratch:
            conflicts = self._rows_with(
                base, new_keys, fits_broadcast(new_keys), scratch
            )
            if replacing_on:
                _, conflicts = match_keys(conflicts, incoming, replacing_on)
            require_primary_key(new_keys.union(conflicts.select(*base.key)), base.key)

    def _rows_with(
        self,
        base: Version,
        keys: DataFrame,
        can_broadcast: bool,
        scratch: ScratchFolder,
    ) -> DataFrame:
        """Return rows matching ``keys``. If the keys cannot be broadcast, prefilter the rows to limit the shuffle."""
        if can_broadcast:
            return self.read(base, matching=broadcast(keys))
        candidates, _ = sift(self.read(base, scratch=scratch), keys, scratch)
        return join_null_safe(candidates, keys, "left_semi")

    def _layered(
        self, base: Version, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> Version:
        changes = upserts.withColumn("_deleted", lit(False))
        if deletes is not None:
            tombstones = deletes.select(*base.key, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        layers = [
            *base.layers,
            *self._write(
                changes.withColumn("_layer", lit(base.number).cast("bigint")), base
            ),
        ]

        sizes = [self._bytes_in([layer]) for layer in layers]
        if sum(sizes) >= COMPACTION_RATIO * self._bytes_in(base.folders):
            return self._flattened(replace(base, layers=layers))
        for start in range(len(layers) - 1):
            if sum(sizes[start + 1 :]) >= COMPACTION_RATIO * sizes[start]:
                merged = latest_per_key(
                    self._scan_layers(replace(base, layers=layers[start:])),
                    base.key,
                    ["_layer"],
                )
                return replace(
                    base, layers=[*layers[:start], *self._write(merged, base)]
                )
        return replace(base, layers=layers)

    def _flattened(self, version: Version) -> Version:
        with ScratchFolder(self.spark, self.path) as scratch:
            return replace(
                version,
                folders=self._write(self.read(version, scratch=scratch), version),
                layers=(),
            )

    def _would_fold(self, base: Version, upserts: DataFrame) -> bool:
        return (
            upserts.count()
            >= COMPACTION_RATIO * self.read(replace(base, layers=())).count()
        )

    def _overwritten(self, base: Version, upserts: DataFrame) -> tuple[Version, int]:
        """Merge a batch into the base data without an intermediate layer, so it is matched and written only once."""
        with ScratchFolder(self.spark, self.path) as scratch:
            matched, retained = split_by_keys(
                self.read(base, scratch=scratch), upserts.select(*base.key), scratch
            )
            return (
                replace(
                    base,
                    folders=self._write(retained.unionByName(upserts), base),
                    layers=(),
                ),
                matched.count(),
            )

    def _rewritten(
        self,
        base: Version,
        upserts: DataFrame,
        delete_keys: DataFrame,
        scratch: ScratchFolder,
    ) -> tuple[Version, int]:
        """Rewrite the partitions with inserts or deletes. An unpartitioned table counts as a single partition."""
        partition = base.by_date.folder_name if base.partitioning else lit("")
        matched = self.read(base, matching=broadcast_if_small(delete_keys))
        changes = (
            matched.select(partition, lit(1))
            .union(upserts.select(partition, lit(0)))
            .toDF("name", "lost")
        )
        deleted_counts = dict(changes.groupBy("name").sum("lost").collect())
        unaffected_folders = [
            f
            for f in base.folders
            if base.partitioning and _last_segment(f) not in deleted_counts
        ]
        affected = replace(
            base, folders=sorted(set(base.folders) - set(unaffected_folders))
        )
        _, retained = split_by_keys(self.read(affected), delete_keys.dropna(), scratch)
        if base.partitioning:
            # Retained rows are copied without a shuffle, so they are still grouped by partition.
            new_folders = self._write(upserts, base, already_grouped=retained)
        else:
            new_folders = self._write(upserts.unionByName(retained), base)
        return replace(base, folders=[*unaffected_folders, *new_folders]), sum(
            deleted_counts.values()
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _scan_layers(self, version: Version) -> DataFrame:
        schema = (
            StructType.fromJson(version.schema)
            .add("_deleted", "boolean")
            .add("_layer", "long")
        )
        return self._scan(version.layers, schema)

    def _newest_changes(
        self, version: Version, key_filter: Column | str, scratch: ScratchFolder | None
    ) -> DataFrame:
        """Return the latest change per key across layers, without shuffling the oldest layer, which is the largest."""
        oldest, newer = (
            self._scan_layers(replace(version, layers=layers)).where(key_filter)
            for layers in (version.layers[:1], version.layers[1:])
        )
        _, unchanged = split_by_keys(oldest, newer.select(*version.key), scratch)
        return unchanged.union(
            latest_per_key(newer, version.key, ["_layer"])
            if len(version.layers) > 2
            else newer
        )

    def _write(
        self,
        rows: DataFrame,
        version: Version,
        already_grouped: DataFrame | None = None,
    ) -> list[str]:
        root = f"data/{uuid4().hex}"
        partition_columns = []
        if version.partitioning:
            name = version.by_date.name
            value = version.by_date.value
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            rows = rows.withColumn(name, value).hint("rebalance", name)
            partition_columns = [name]
            if already_grouped is not None:
                rows = rows.unionByName(already_grouped.withColumn(name, value))
        if self.sort_by:
            rows = rows.sortWithinPartitions(*partition_columns, *self.sort_by)
        rows.write.partitionBy(partition_columns).parquet(
            f"{self.path}/{root}", compression=HIGH_COMPRESSION_CODEC
        )
        return self._folders_of(root, version)

    def _folders_of(self, root: str, version: Version) -> list[str]:
        if not version.partitioning:
            return [root]
        return [
            f"{root}/{name}"
            for name in Folder(self.spark, f"{self.path}/{root}").names()
        ]

    def _bytes_in(self, folders: Sequence[str]) -> int:
        return sum(
            Folder(self.spark, f"{self.path}/{folder}").size() for folder in folders
        )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimiser recognises as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def _commit_file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"


def _last_segment(folder: str) -> str:
    return folder.rpartition("/")[2]
