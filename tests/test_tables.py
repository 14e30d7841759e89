"""Tests for table sinks and sorted exports."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.compare import sorted_rows
from tests.shops import at, create_df
from tests.shuffles import measure_shuffle_rows
from tradeloom.errors import PrimaryKeyViolationError, SchemaMismatchError
from tradeloom.operators.joins import BROADCAST_SETTING
from tradeloom.sinks.export import read_sorted, write_sorted
from tradeloom.sinks.layered import LayeredTable
from tradeloom.sinks.table import DatePartitioning, Table

KEYED_SCHEMA = "key int, value string"
DATED_SCHEMA = "key int, created timestamp_ntz"


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, str(tmp_path / "table"))
    seeded_table.replace(create_df(KEYED_SCHEMA, [(1, "a"), (2, "b")]))
    return seeded_table


def test_upsert_replaces_whole_rows_and_is_idempotent(table):
    batch_df = create_df(KEYED_SCHEMA, [(2, None), (3, "c")])
    assert [table.upsert(batch_df, ["key"]) for _ in range(2)] == [1, 2]
    assert sorted_rows(table.read()) == [(1, "a"), (2, None), (3, "c")]


@pytest.mark.parametrize("batch", [[(None, "x"), (3, "y")], [(3, "x"), (3, "y")]])
def test_upsert_rejects_batch_with_null_or_duplicate_key(table, batch):
    with pytest.raises(PrimaryKeyViolationError):
        table.upsert(create_df(KEYED_SCHEMA, batch), ["key"])
    assert sorted_rows(table.read()) == [(1, "a"), (2, "b")]


def test_append_matches_columns_by_name(table):
    table.append(create_df("value string, key int", [("c", 3)]))
    table.append(create_df("key int", [(3,)]))
    with pytest.raises(SchemaMismatchError, match="extra"):
        table.append(create_df("key int, extra int", [(4, 4)]))
    assert sorted_rows(table.read()) == [(1, "a"), (2, "b"), (3, None), (3, "c")]


def test_replace_supports_self_referencing_query(table):
    snapshot_df = table.read()
    table.replace(table.read().where("key = 2").selectExpr("value AS renamed"))
    assert (table.read().columns, sorted_rows(table.read())) == (["renamed"], [("b",)])
    assert snapshot_df.count() == 2


def test_ensure_creates_table_only_if_missing(spark, tmp_path, table):
    new_table = Table(spark, str(tmp_path / "fresh"))
    assert not new_table.exists()
    for target in (table, new_table):
        target.ensure(create_df(DATED_SCHEMA, []).schema)
    assert (
        table.read().count(),
        new_table.read().count(),
        new_table.read().columns,
    ) == (2, 0, ["key", "created"])


def test_conflicting_concurrent_commit_is_rejected(table):
    first_draft, second_draft = (
        table.draft_replace(create_df(KEYED_SCHEMA, [(key, "new")])) for key in (8, 9)
    )
    assert table.read().count() == 2
    table.commit(first_draft)
    with pytest.raises(FileExistsError):
        table.commit(second_draft)
    assert sorted_rows(table.read()) == [(8, "new")]
    assert len(table.unused_folders()) == 2


@pytest.mark.parametrize("max_key_bytes", [0, 10_000], ids=["shuffled", "broadcast"])
def test_upsert_rewrites_only_affected_partitions(
    spark, configure, tmp_path, max_key_bytes
):
    configure({BROADCAST_SETTING: max_key_bytes})
    table = Table(spark, str(tmp_path), DatePartitioning("month", "created", "month"))
    table.replace(
        create_df(
            DATED_SCHEMA,
            [(1, "2024-01-05"), (2, "2024-02-05"), (3, "2024-02-06"), (4, None)],
        )
    )
    original_files = set(table.read().inputFiles())
    table.upsert(
        create_df(DATED_SCHEMA, [(2, "2024-03-01"), (4, "2024-03-02")]), ["key"]
    )

    unchanged_by_partition = {
        Path(file).parent.name: file in original_files
        for file in table.read().inputFiles()
    }
    assert unchanged_by_partition == {
        "month=2024-01-01": True,
        "month=2024-02-01": False,
        "month=2024-03-01": False,
    }
    expected_dates = ["2024-01-05", "2024-03-01", "2024-02-06", "2024-03-02"]
    assert sorted_rows(table.read()) == list(
        enumerate(map(at, expected_dates), start=1)
    )


def test_only_replace_can_change_partitioning(spark, tmp_path):
    monthly, daily = (
        Table(spark, str(tmp_path), DatePartitioning("on", "created", unit))
        for unit in ("month", "day")
    )
    monthly.replace(create_df(DATED_SCHEMA, [(1, "2024-01-05")]))
    with pytest.raises(SchemaMismatchError, match="month"):
        daily.upsert(create_df(DATED_SCHEMA, [(1, None)]), ["key"])
    daily.replace(daily.read())
    daily.upsert(create_df(DATED_SCHEMA, [(1, None)]), ["key"])
    assert sorted_rows(daily.read()) == [(1, None)]


def test_layered_table_matches_dict_before_and_after_compaction(spark, tmp_path):
    table = LayeredTable(spark, str(tmp_path), KEYED_SCHEMA, ["key"])
    rng = Random(3)
    layer_counts = set()
    expected = {key: rng.randbytes(8).hex() for key in [None, *range(3000)]}
    table.apply(-1, create_df(KEYED_SCHEMA, expected.items()))
    for batch_id in range(6):
        deleted_key, *upsert_keys = rng.sample([None, *range(5)], 3)
        bulk_keys = range(5, {1: 800, 5: 3000}.get(batch_id, 0))
        upserts = {key: rng.randbytes(8).hex() for key in [*upsert_keys, *bulk_keys]}
        table.apply(
            batch_id,
            create_df(KEYED_SCHEMA, upserts.items()).coalesce(1),
            create_df(KEYED_SCHEMA, [(deleted_key,)]),
        )
        table.apply(batch_id, create_df(KEYED_SCHEMA, [(99, "replayed")]))
        expected = {
            key: value
            for key, value in {**expected, **upserts}.items()
            if key != deleted_key
        }
        assert dict(table.read().collect()) == expected
        matched_df = table.read(matching=create_df("key int", [(None,), (1,), (2,)]))
        assert dict(matched_df.collect()) == {
            key: expected[key] for key in expected.keys() & {None, 1, 2}
        }
        layer_counts.add(len(Table(spark, str(tmp_path)).current().layers))
    assert layer_counts == {0, 1, 2}


def test_primary_key_is_enforced_in_every_write_mode(spark, tmp_path):
    Table(spark, str(tmp_path)).ensure(create_df(KEYED_SCHEMA, []).schema, key=["key"])
    table = Table(spark, str(tmp_path))
    table.append(create_df(KEYED_SCHEMA, [(1, "a"), (2, "b")]))
    invalid_writes = [
        (table.append, [(3, "c"), (2, "c")]),
        (table.append, [(None, "c")]),
        (table.replace, [(3, "c"), (3, "d")]),
        (lambda df: table.upsert(df, on=["value"]), [(2, "a")]),
    ]
    for write, batch in invalid_writes:
        with pytest.raises(PrimaryKeyViolationError):
            write(create_df(KEYED_SCHEMA, batch))
    assert (
        table.upsert(create_df(KEYED_SCHEMA, [(2, "a"), (3, "b")]), on=["value"]) == 2
    )
    assert sorted_rows(table.read()) == [(2, "a"), (3, "b")]


def test_small_upsert_does_not_rewrite_or_shuffle_table(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    table = Table(spark, str(tmp_path))
    table.upsert(
        spark.range(20_000).selectExpr("int(id) AS key", "string(id) AS value"), ["key"]
    )
    initial_version = table.current()
    for batch, merge_keys in (
        ([(5, "new"), (-1, "new")], []),
        ([(-2, "5")], ["value"]),
        ([(-3, "6")], ["value"]),
    ):
        assert (
            measure_shuffle_rows(
                spark, lambda: table.upsert(create_df(KEYED_SCHEMA, batch), merge_keys)
            )
            < 100
        )
    assert table.current().folders == initial_version.folders
    expected = [
        (-3, "6"),
        (-2, "5"),
        (-1, "new"),
        *((key, str(key)) for key in range(5)),
        (5, "new"),
        (7, "7"),
    ]
    assert sorted_rows(table.read().where("key < 8")) == expected
    table.compact()
    assert (table.current().layers, sorted_rows(table.read().where("key < 8"))) == (
        [],
        expected,
    )


def test_export_is_sorted_across_files(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.files.maxRecordsPerFile": 50,
        }
    )
    folder = tmp_path / "export"
    values = sorted(max(i, 300) for i in range(900))
    write_sorted(
        create_df("value int", [(value,) for value in reversed(values)]).repartition(5),
        ["value"],
        str(folder),
    )

    files = sorted(folder.glob("*.parquet"))
    assert len(files) > 8
    assert [
        value for file in files for value in pq.read_table(file)["value"].to_pylist()
    ] == values
    assert sorted_rows(read_sorted(spark, str(folder))) == list(
        enumerate(values, start=1)
    )
