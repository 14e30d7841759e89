"""Tests for consecutive sync runs against one target, with and without failures."""

from dataclasses import replace
from datetime import timedelta

import pytest

from tests.compare import sorted_rows
from tests.shops import (
    WORKED_EXAMPLE,
    at,
    order,
    create_shop,
    make_paid_order_tables,
    write_shop,
)
from tradeloom.operators.joins import BROADCAST_SETTING
from tradeloom.plans.feeds import get_change_feeds, find_affected_orders
from tradeloom.plans.order_changes import filter_to_orders
from tradeloom.sync import jobs, queries
from tradeloom.sync.log import FAILED, SUCCESS, SyncRun, get_sync_state
from tradeloom.sync.policy import RecoveryMode, WatermarkSource, SyncPolicy
from tradeloom.sync.warehouse import ORDERS, PRODUCTS, FileWarehouse

JANUARY = "2024-01-15"
FEBRUARY = "2024-02-15"
MARCH = "2024-03-15"


@pytest.fixture
def files(spark, tmp_path):
    return FileWarehouse(spark, str(tmp_path / "warehouse"))


def line(order_number, variant, quantity, unit_price=100):
    return (
        f"l{order_number}-{variant}-{quantity}",
        f"o{order_number}",
        variant,
        "M",
        quantity,
        unit_price,
    )


@pytest.mark.parametrize(
    ("changes", "touched"),
    [
        ({}, []),
        ({"dimension_change": [(1, "product", "p2")]}, [2]),
        (
            {
                "dimension_change": [
                    (1, "distributor", "d1"),
                    (2, "shop_customer", "p2"),
                ]
            },
            [3],
        ),
        (
            {
                "variant_change": [(1, "late", "p1")],
                "line_item_change": [(1, "l1-v1-1", "o2")],
            },
            [1, 2, 3],
        ),
        ({"order_change": [order(1, FEBRUARY, change_id=1, display_id=7)]}, [1, 7]),
    ],
    ids=[
        "nothing",
        "product",
        "distributor",
        "late variant and moved line",
        "renumbered order",
    ],
)
def test_finds_only_orders_affected_by_changes(spark, changes, touched):
    orders = (
        order(1, JANUARY),
        order(2, JANUARY),
        order(3, JANUARY, distributor_id="d1"),
        order(4, JANUARY),
    )
    lines = [line(1, "v1", 1), line(2, "v2", 1), line(3, "late", 1), line(4, "v1", 1)]
    shop = create_shop(
        make_paid_order_tables(
            *orders,
            line_item=lines,
            product_variant=[("v1", "p1"), ("v2", "p2")],
            **changes,
        )
    )
    assert sorted_rows(find_affected_orders(shop, get_change_feeds(shop))) == [
        (order_id,) for order_id in touched
    ]


@pytest.mark.parametrize(
    "corrupt",
    [
        {"line_item": [line(1, "v1", 1, unit_price=10**8), line(1, "v1", 2)]},
        {"payment_session": [("s1", "k1", "payu", 10**11), ("s2", "k1", "payu", 5)]},
    ],
    ids=["line", "payment"],
)
def test_out_of_range_amount_fails_order_sync_even_on_dropped_row(files, corrupt):
    state_df = jobs.sync_all(
        create_shop(make_paid_order_tables(order(1, JANUARY), **corrupt)), files
    )
    assert sorted_rows(state_df, "table_name", "status", "rows_synced") == [
        (ORDERS, FAILED, 0),
        (PRODUCTS, SUCCESS, 2),
    ]
    assert "out of range" in files.last_run(ORDERS).error


def test_strict_keys_reject_order_batch_but_load_products(spark, tmp_path):
    orders, products = sorted_rows(
        queries.sync_all_strict_keys(spark, write_shop(tmp_path, WORKED_EXAMPLE))
    )
    assert (*orders[:4], orders[5]) == (ORDERS, at("2024-07-01"), 0, FAILED, 0)
    assert "null" in orders[4]
    assert products == (PRODUCTS, at("2024-07-01"), 4, SUCCESS, None, 4)


def test_corrupt_order_log_raises_but_products_still_load(files):
    # Simulate a corrupt commit log entry.
    files.tables[ORDERS].commits.publish_text("0000000001.json", "{damaged")
    with pytest.raises(ValueError):
        jobs.sync_all(create_shop(WORKED_EXAMPLE), files)
    assert files.read(PRODUCTS).count() == 4


def test_unreachable_source_or_target_fails_before_writing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.sync_locations(
            spark, str(tmp_path / "missing"), str(tmp_path / "warehouse")
        )
    assert not list(tmp_path.iterdir())
    (tmp_path / "file").touch()
    with pytest.raises(Exception, match="not a directory"):
        jobs.sync_locations(spark, str(tmp_path), str(tmp_path / "file" / "warehouse"))


@pytest.mark.parametrize("max_key_bytes", [0, 10_000], ids=["shuffled", "broadcast"])
def test_filter_to_orders_keeps_only_matching_rows(configure, files, max_key_bytes):
    configure({BROADCAST_SETTING: max_key_bytes})
    shop = create_shop(WORKED_EXAMPLE)
    filtered_shop = filter_to_orders(
        shop, shop["shop_order"].where("cart_id = 'k1'"), files.new_staging()
    )
    assert sorted_rows(filtered_shop["line_item"], "id") == [("l1",), ("l2",), ("l3",)]
    assert sorted_rows(filtered_shop["payment_session"], "id") == [("s1",)]


def test_extract_since_respects_watermark_recovery_mode_and_lookback():
    successful_run = SyncRun(ORDERS, 1, at(MARCH), mark=at(FEBRUARY))
    failed_run = replace(successful_run, status=FAILED)
    assert SyncPolicy().extract_since(None) == at("2000-01-01")
    assert SyncPolicy().extract_since(successful_run) == at(FEBRUARY)
    assert SyncPolicy().extract_since(failed_run) == at(FEBRUARY)
    assert SyncPolicy(after_failure=RecoveryMode.RELOAD).extract_since(
        failed_run
    ) == at("2000-01-01")
    assert SyncPolicy(lookback=timedelta(days=31)).extract_since(successful_run) == at(
        JANUARY
    )


def test_next_watermark_uses_configured_source_and_never_regresses():
    run = SyncRun(ORDERS, 2, at(MARCH), mark=at(FEBRUARY))
    max_updated_at = at("2024-03-01")
    finished_at = at("2024-03-16")
    watermarks = {
        source: SyncPolicy(source).next_mark(run, max_updated_at, finished_at)
        for source in WatermarkSource
    }
    assert watermarks == {
        WatermarkSource.RUN_START: at(MARCH),
        WatermarkSource.RUN_END: finished_at,
        WatermarkSource.DATA: max_updated_at,
    }
    assert {
        SyncPolicy(WatermarkSource.DATA).next_mark(run, updated_at, finished_at)
        for updated_at in (None, at(JANUARY))
    } == {at(FEBRUARY)}
