from pathlib import Path

import pytest

from tests.compare import sorted_rows
from tests.shops import WORKED_EXAMPLE, write_shop
from tradeloom import cli
from tradeloom.streaming.totals import DiscountTotals
from tradeloom.sync.warehouse import ORDERS, FileWarehouse


@pytest.fixture
def source(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return write_shop(tmp_path / "source", WORKED_EXAMPLE)


def test_exit_code_reflects_table_sync_status(source, tmp_path, capsys):
    target_args = ["--target", str(tmp_path / "warehouse")]
    assert cli.main(["state", *target_args]) == 1
    assert (
        cli.main(["sync", "--source", source, *target_args, "--on-null-key", "error"])
        == 1
    )
    assert cli.main(["state", *target_args]) == 1
    assert "orders: failed" in capsys.readouterr().out
    assert cli.main(["sync", "--source", source, *target_args]) == 0
    assert "orders: success" in capsys.readouterr().out


def test_snapshot_sync_omits_late_line_item_until_order_is_reloaded(
    spark, source, tmp_path
):
    snapshot_dir = str(tmp_path / "snapshots")
    target = FileWarehouse(spark, str(tmp_path / "warehouse"))
    assert cli.main(["snapshot", "--source", source, "--target", snapshot_dir]) == 0
    write_shop(Path(source), {"line_item": [("l5", "o3", "v1")]})
    assert (
        cli.main(
            ["sync", "--source-snapshot", snapshot_dir, "--target", target.location]
        )
        == 0
    )
    assert sorted_rows(target.read(ORDERS), "order_id") == [(1,), (1,), (2,)]

    quarantine_path = str(tmp_path / "quarantined")
    target.quarantine().write.parquet(quarantine_path)
    assert (
        cli.main(
            [
                "reload",
                "--source",
                source,
                "--target",
                target.location,
                "--orders",
                quarantine_path,
            ]
        )
        == 0
    )
    assert sorted_rows(target.read(ORDERS), "order_id") == [(1,), (1,), (2,), (3,)]


def test_repair_commands_preserve_warehouse_partitioning(spark, source, tmp_path):
    target = FileWarehouse(spark, str(tmp_path / "warehouse"))
    path_args = ["--source", source, "--target", target.location]
    assert cli.main(["sync", *path_args, "--by-month"]) == 0
    line_deletion = {"change_id": 1, "id": "l3", "removed": True}
    style_update = {
        "change_id": 1,
        "source_table": "product",
        "id": "p1",
        "ts_style": "NEW",
    }
    changes = {
        "line_item": [("l5", "o3", "v1")],
        "line_item_change": [line_deletion],
        "dimension_change": [style_update],
    }
    write_shop(Path(source), changes)
    for command in ("reload --quarantined", "reload --changed-lines", "refresh"):
        assert cli.main([*command.split(), *path_args]) == 0
    assert cli.main(["compact", "--target", target.location]) == 0
    assert sorted_rows(target.read(ORDERS), "order_id", "style") == [
        (1, "NEW"),
        (2, "NEW"),
        (3, "NEW"),
    ]
    assert all("order_month=" in file for file in target.read(ORDERS).inputFiles())


def test_reload_changed_reads_all_change_feeds_unless_tables_are_specified(
    spark, source, tmp_path
):
    target = FileWarehouse(spark, str(tmp_path / "warehouse"))
    line_deletion = {"change_id": 1, "id": "l3", "removed": True}
    write_shop(
        Path(source),
        {
            "line_item_change": [line_deletion],
            "payment_change": [(1, "s3", "k2", "payu", 900)],
        },
    )
    reload_args = [
        "reload",
        "--source",
        source,
        "--target",
        target.location,
        "--changed",
    ]
    assert cli.main([*reload_args, "payment_session"]) == 0
    assert sorted_rows(target.read(ORDERS), "order_id", "total_amount") == [(2, 9)]
    assert cli.main(reload_args) == 0
    assert sorted_rows(target.read(ORDERS), "order_id", "variant_id") == [
        (1, "v1"),
        (2, "v2"),
    ]


def test_run_writes_query_result(spark, source, tmp_path):
    output = str(tmp_path / "result")
    assert (
        cli.main(["run", "key_violations", "--source", source, "--output", output]) == 0
    )
    assert sorted_rows(spark.read.parquet(output)) == [("o1", "v1", "duplicate", 2)]


def test_stream_processes_available_data_and_stops(spark, source, tmp_path):
    target = str(tmp_path / "totals")
    assert (
        cli.main(["stream", "discount-totals", "--source", source, "--target", target])
        == 0
    )
    totals = DiscountTotals(spark, source, target).result()
    assert sorted_rows(totals, "reference_id", "bookings") == [
        ("o1", 3),
        ("o2", 1),
        ("o99", 1),
    ]


def test_list_shows_each_query_once_with_description(capsys):
    cli.main(["list"])
    names = [
        line.partition(": ")[0]
        for line in capsys.readouterr().out.splitlines()
        if ": " in line
    ]
    assert "  order_summary" in names
    assert len(names) == len(set(names))


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("run no_such_report --source anywhere", "no query called no_such_report"),
        ("sync --source-database missing.toml --target anywhere", "missing.toml"),
    ],
)
def test_error_message_identifies_invalid_argument(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(arguments.split())
    assert complaint in capsys.readouterr().err
