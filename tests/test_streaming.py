"""Test that streaming jobs converge to the batch result regardless of arrival order, restarts and failures."""

from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, sorted_rows
from tests.shops import (
    create_arrow_table,
    at,
    append_source_file,
    create_df,
    order,
    create_shop,
    make_paid_order_tables,
    write_shop,
)
from tests.shuffles import measure_input_rows, measure_shuffle_rows
from tradeloom.errors import CheckpointMismatchError, SchemaMismatchError
from tradeloom.sinks.table import Table
from tradeloom.sources.schemas import SOURCE_SCHEMAS
from tradeloom.streaming import sql
from tradeloom.streaming.orders import (
    ChangeLanding,
    OrderLineSync,
    OverdueDispatches,
    StatusCounts,
)
from tradeloom.streaming.payments import CartPaymentMatch, RetryBursts
from tradeloom.streaming.totals import CurrentPrices, DiscountTotals, HourlyPayments
from tradeloom.sync.jobs import reload_orders

UPSERT_JOBS = {
    OrderLineSync: (["order_change"], sql.STREAM_SYNC_ORDERS),
    StatusCounts: (["order_change"], sql.STREAM_ORDER_STATUS_COUNTS),
    OverdueDispatches: (["order_change"], sql.STREAM_OVERDUE_DISPATCHES),
    CurrentPrices: (["money_amount"], sql.STREAM_CURRENT_PRICES),
    DiscountTotals: (["loyalty_ledger"], sql.STREAM_DISCOUNT_TOTALS),
    HourlyPayments: (["payment_session"], sql.STREAM_HOURLY_PAYMENTS),
    RetryBursts: (["payment_session"], sql.STREAM_PAYMENT_RETRY_BURSTS),
    CartPaymentMatch: (["cart", "payment_session"], sql.STREAM_CART_PAYMENT_MATCH),
}


@pytest.fixture
def source(configure, tmp_path):
    # Keep the partition count low: every restart opens one state store per partition.
    configure({"spark.sql.shuffle.partitions": 2})
    return Path(write_shop(tmp_path / "source", {}))


@pytest.fixture
def restart(spark, source, tmp_path):
    """Return a factory that recreates a job at the same location, so that only persisted state carries over."""
    return lambda job_cls, **options: job_cls(
        spark, str(source), str(tmp_path / "job"), **options
    )


@pytest.fixture
def arrive(source):
    return lambda table, *rows: append_source_file(
        source, table, create_arrow_table(SOURCE_SCHEMAS[table], rows)
    )


def make_order_change(change_id, order_number, updated_at, **overrides):
    return order(
        order_number,
        updated_at,
        **{"change_id": change_id, "arrived_at": "2024-07-09", **overrides},
    )


@pytest.mark.parametrize("job", UPSERT_JOBS)
def test_stream_matches_batch_after_out_of_order_data_restarts_and_crash(
    monkeypatch, small_data, source, restart, job
):
    streamed_tables, expected_sql = UPSERT_JOBS[job]
    tables = {
        name: pq.read_table(f"{small_data}/{name}.parquet") for name in SOURCE_SCHEMAS
    }
    for name in tables.keys() - streamed_tables:
        append_source_file(source, name, tables[name])

    def append_batch(batch_index):
        for name in streamed_tables:
            shuffled_indices = Random(name).sample(
                range(len(tables[name])), len(tables[name])
            )
            append_source_file(
                source, name, tables[name].take(shuffled_indices[batch_index::3])
            )

    def crash_after_commit(table, draft, commit=Table.commit, **metadata):
        commit(table, draft, **metadata)
        raise ConnectionError("crashed")

    append_batch(0)
    restart(job).catch_up()
    append_batch(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(Table, "commit", crash_after_commit)
        restart(job).catch_up()
    append_batch(2)
    assert_matches_sql(restart(job).catch_up(), expected_sql, small_data)


@pytest.mark.parametrize(
    "job", [StatusCounts, OverdueDispatches, RetryBursts, CartPaymentMatch]
)
def test_small_batch_does_not_shuffle_stored_history(
    spark, configure, medium_data, source, restart, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    streamed_tables, expected_sql = UPSERT_JOBS[job]
    append_source_file(
        source, "shop_order", pq.read_table(f"{medium_data}/shop_order.parquet")
    )
    shuffle_row_counts = []
    for batch_slice in (slice(-10), slice(-10, -5), slice(-5, None)):
        for name in streamed_tables:
            append_source_file(
                source,
                name,
                pq.read_table(f"{medium_data}/{name}.parquet")[batch_slice],
            )
        shuffle_row_counts.append(measure_shuffle_rows(spark, restart(job).catch_up))
    # The middle batch is not checked because it may trigger compaction of the large batch's layer.
    assert shuffle_row_counts[0] > 800 and shuffle_row_counts[-1] < 200
    assert_matches_sql(restart(job).result(), expected_sql, medium_data)


def test_missing_or_mismatched_checkpoint_raises(restart, arrive, tmp_path):
    arrive("loyalty_ledger", ("o1", 100))
    restart(DiscountTotals).catch_up()
    arrive("loyalty_ledger", ("o1", 100))
    checkpoint_dir = tmp_path / "job" / "progress"
    backup_dir = tmp_path / "backup"
    checkpoint_dir.rename(backup_dir)
    with pytest.raises(CheckpointMismatchError):
        restart(DiscountTotals).catch_up()
    backup_dir.rename(checkpoint_dir)
    assert sorted_rows(restart(DiscountTotals).catch_up(), "bookings") == [(2,)]
    # Use a dummy query ID to simulate another query's checkpoint.
    (checkpoint_dir / ".metadata.crc").unlink(missing_ok=True)
    (checkpoint_dir / "metadata").write_text(
        '{"id": "00000000-0000-0000-0000-000000000000"}'
    )
    with pytest.raises(CheckpointMismatchError):
        restart(DiscountTotals).catch_up()


def test_stream_fails_to_start_on_missing_source_column(source, restart):
    append_source_file(
        source,
        "loyalty_ledger",
        create_arrow_table("reference_id string, created_at timestamp_ntz", [("o1",)]),
    )
    with pytest.raises(SchemaMismatchError, match="discount_value"):
        restart(DiscountTotals).catch_up()


def test_landing_deduplicates_redelivered_changes(restart, arrive):
    valid_change = make_order_change(1, 1, "2024-07-01")
    undated_change = make_order_change(2, 1, None)
    arrive("order_change", valid_change, valid_change, undated_change)
    restart(ChangeLanding).catch_up()
    arrive("order_change", undated_change, valid_change)
    arrive(
        "order_change", make_order_change(3, 2, "2024-07-01", arrived_at="2024-07-10")
    )

    landing = restart(ChangeLanding, batch_bytes=1)
    assert sorted_rows(landing.catch_up(), "change_id") == [(1,), (3,)]
    assert sorted_rows(landing.quarantine(), "change_id") == [(2,)]
    partition_dirs = {Path(file).parent.name for file in landing.result().inputFiles()}
    assert partition_dirs == {"arrival_date=2024-07-09", "arrival_date=2024-07-10"}


def test_stale_or_ineligible_change_does_not_overwrite_row(source, restart, arrive):
    write_shop(source, make_paid_order_tables(order(1, "2024-06-01")))
    arrive(
        "order_change",
        make_order_change(5, 1, "2024-07-05"),
        make_order_change(6, 1, "2024-07-06", ts_order_status="payment pending"),
    )
    restart(OrderLineSync).catch_up()
    arrive("order_change", make_order_change(4, 1, "2024-07-08"))
    assert sorted_rows(restart(OrderLineSync).catch_up(), "order_id", "order_date") == [
        (1, at("2024-07-05"))
    ]


def test_stale_change_is_ignored_after_reload(source, restart, arrive):
    write_shop(source, make_paid_order_tables(order(1, "2024-06-01")))
    arrive("order_change", make_order_change(5, 1, "2024-07-05"))
    job = restart(OrderLineSync)
    job.catch_up()
    reload_orders(
        create_shop(make_paid_order_tables(order(1, "2024-07-06"))),
        job.warehouse,
        create_df("order_id bigint", [(1,)]),
    )
    arrive("order_change", make_order_change(4, 1, "2024-07-04"))
    assert sorted_rows(restart(OrderLineSync).catch_up(), "order_id", "order_date") == [
        (1, at("2024-07-06"))
    ]


def test_overdue_flag_is_set_as_event_time_advances_and_retracted_by_late_change(
    restart, arrive
):
    arrive(
        "order_change",
        make_order_change(1, 1, "2024-07-01"),
        make_order_change(3, 2, "2024-07-04"),
    )
    assert sorted_rows(restart(OverdueDispatches).catch_up()) == []
    arrive("order_change", make_order_change(4, 2, "2024-07-04 00:00:01"))
    assert sorted_rows(restart(OverdueDispatches).catch_up()) == [
        ("o1", at("2024-07-01"), at("2024-07-04"), None)
    ]
    arrive(
        "order_change",
        make_order_change(2, 1, "2024-07-04", ts_order_status="cancelled"),
    )
    assert sorted_rows(restart(OverdueDispatches).catch_up()) == []


def make_payment_attempt(session_number, time, provider="payu"):
    return {
        "id": f"s{session_number}",
        "cart_id": "k1",
        "provider_id": provider,
        "created_at": f"2024-03-10 {time}",
    }


def test_late_attempt_merges_two_bursts(restart, arrive):
    arrive(
        "payment_session",
        make_payment_attempt(1, "01:50"),
        make_payment_attempt(2, "01:50"),
        make_payment_attempt(3, "02:10"),
        make_payment_attempt(4, "02:20", None),
    )
    assert sorted_rows(restart(RetryBursts).catch_up(), "attempts", "providers") == [
        (2, 1),
        (2, 1),
    ]
    arrive(
        "payment_session",
        make_payment_attempt(5, "02:00", "manual"),
        make_payment_attempt(6, "02:30:00.000001"),
    )
    assert sorted_rows(restart(RetryBursts).catch_up()) == [
        ("k1", at("2024-03-10 01:50"), at("2024-03-10 02:20"), 5, 2)
    ]


def test_new_attempt_does_not_scan_old_bursts(spark, restart, arrive):
    history_size = 200_000
    timestamps = (
        at("2024-03-10") - timedelta(minutes=age) for age in range(history_size)
    )
    arrive(
        "payment_session",
        *(
            (f"old{n}", f"k{n + 1}", "payu", 1, None, timestamp)
            for n, timestamp in enumerate(timestamps)
        ),
    )
    restart(RetryBursts).catch_up()
    arrive("payment_session", make_payment_attempt(1, "00:10"))
    assert measure_input_rows(spark, restart(RetryBursts).catch_up) < history_size / 2
    assert sorted_rows(restart(RetryBursts).result()) == [
        ("k1", at("2024-03-10"), at("2024-03-10 00:10"), 2, 1)
    ]


def test_late_attempt_replaces_unmatched_cart_row(restart, arrive):
    arrive("cart", ("k1", None, "2024-03-10 01:00"))
    arrive(
        "payment_session",
        make_payment_attempt(1, "00:59"),
        make_payment_attempt(2, "03:00:01"),
        make_payment_attempt(3, "01:30", "manual"),
    )
    assert sorted_rows(
        restart(CartPaymentMatch).catch_up(), "cart_id", "session_id"
    ) == [("k1", None)]
    arrive(
        "payment_session",
        make_payment_attempt(4, "01:00"),
        make_payment_attempt(5, "03:00"),
    )
    assert sorted_rows(
        restart(CartPaymentMatch).catch_up(), "cart_id", "session_id"
    ) == [("k1", "s4"), ("k1", "s5")]
