"""Tests that syncs avoid shuffling irrelevant or pass-through rows."""

from functools import partial

import pytest

from tests.compare import sorted_rows
from tests.shops import (
    WORKED_EXAMPLE,
    make_large_text,
    create_df,
    order,
    create_shop,
    make_paid_order_tables,
    write_shop,
)
from tests.shuffles import (
    measure_shuffle_bytes,
    measure_input_rows,
    measure_shuffle_rows,
)
from tradeloom.audits.changes import table_drift
from tradeloom.operators.joins import BROADCAST_SETTING, join_lookup
from tradeloom.plans import batches
from tradeloom.plans.dimensions import compute_dimension_updates
from tradeloom.plans.feeds import get_change_feeds, with_feeds_applied
from tradeloom.plans.order_changes import (
    changed_orders,
    filter_to_orders,
    with_changes_applied,
)
from tradeloom.plans.order_lines import ORDER_KEY, build_order_fact
from tradeloom.plans.rules import DEFAULT_RULES, START_OF_HISTORY
from tradeloom.sinks.table import DatePartitioning, Table
from tradeloom.sources.schemas import PAYMENT_TABLES
from tradeloom.streaming.orders import OrderLineSync
from tradeloom.sync import queries
from tradeloom.sync.orders import OrderSync
from tradeloom.sync.warehouse import (
    ORDERS,
    ORDER_COLUMNS_WITH_LINEAGE,
    FileWarehouse,
    to_schema_ddl,
)
from tradeloom.workspace import materialize, new_scratch_folder

NUM_ROWS = 300
# One tenth of the total size of NUM_ROWS large rows.
MAX_SHUFFLE_BYTES = NUM_ROWS * 1000


@pytest.fixture
def scratch(spark, configure):
    """Yield a scratch folder, with the session configured to broadcast at most a few keys."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, BROADCAST_SETTING: 2000})
    with new_scratch_folder(spark) as folder:
        yield folder


def make_large_line_items():
    return [
        (f"l{i}", f"o{i}", "v1", make_large_text(i), 1, 100) for i in range(NUM_ROWS)
    ]


def staged(tables, scratch):
    return batches.order_batch(
        create_shop(tables), START_OF_HISTORY, DEFAULT_RULES, scratch
    )


def test_lines_of_ineligible_orders_are_not_shuffled(spark, scratch):
    tables = make_paid_order_tables(
        order(1, "2024-01-15"), line_item=make_large_line_items()
    )
    assert (
        measure_shuffle_bytes(spark, lambda: staged(tables, scratch))
        < MAX_SHUFFLE_BYTES
    )


def test_splitting_skewed_orders_preserves_results(monkeypatch, scratch):
    expected = sorted_rows(staged(WORKED_EXAMPLE, scratch))
    monkeypatch.setattr(batches, "MAX_LINES_TOGETHER", 2)
    assert sorted_rows(staged(WORKED_EXAMPLE, scratch)) == expected


def test_change_feed_shuffles_only_changed_rows(spark, scratch):
    shop = create_shop(
        {
            "line_item": make_large_line_items(),
            "line_item_change": [{"change_id": 1, "id": "l1", "removed": True}],
        }
    )
    lines_df = with_feeds_applied(shop, get_change_feeds(shop, ["line_item"]))[
        "line_item"
    ]
    assert measure_shuffle_bytes(spark, lines_df.collect) < MAX_SHUFFLE_BYTES
    assert lines_df.count() == NUM_ROWS - 1


def test_filtering_to_large_batch_shuffles_only_keys(spark, scratch):
    shop = create_shop(
        make_paid_order_tables(
            *(order(i, "2024-01-15") for i in range(100)),
            line_item=make_large_line_items(),
        )
    )

    def filter_lines():
        assert (
            len(
                filter_to_orders(shop, shop["shop_order"], scratch)[
                    "line_item"
                ].collect()
            )
            == 100
        )

    assert measure_shuffle_bytes(spark, filter_lines) < MAX_SHUFFLE_BYTES


def measure_large_upsert_shuffle_bytes(table):
    schema = "key int, created timestamp_ntz, value string"
    table.replace(
        create_df(
            schema,
            [(key, "2024-01-15", make_large_text(key)) for key in range(NUM_ROWS)],
        )
    )

    def upsert_and_read():
        assert (
            table.upsert(
                create_df(schema, [(key, "2024-01-15", "new") for key in range(100)])
            )
            == 100
        )
        values = {row.key: row.value for row in table.read().collect()}
        assert values == {
            key: "new" if key < 100 else make_large_text(key) for key in range(NUM_ROWS)
        }
        assert table.read().count() == NUM_ROWS

    return measure_shuffle_bytes(table.spark, upsert_and_read)


def test_large_delta_layer_does_not_shuffle_base_rows(spark, scratch):
    assert (
        measure_large_upsert_shuffle_bytes(Table(spark, scratch.path, key=["key"]))
        < MAX_SHUFFLE_BYTES
    )


def test_large_upsert_does_not_shuffle_unchanged_partition_rows(spark, scratch):
    table = Table(
        spark, scratch.path, DatePartitioning("month", "created", "month"), key=["key"]
    )
    assert measure_large_upsert_shuffle_bytes(table) < MAX_SHUFFLE_BYTES


def make_large_fact_df(**columns):
    rows = [
        {"order_id": i, "variant_id": "v1", "size": make_large_text(i), **columns}
        for i in range(NUM_ROWS)
    ]
    return create_df(to_schema_ddl(ORDER_COLUMNS_WITH_LINEAGE), rows)


def test_version_comparison_does_not_shuffle_streamed_rows(spark, scratch):
    job = OrderLineSync(spark, scratch.path, scratch.path)
    job.warehouse.tables[ORDERS].replace(
        make_large_fact_df(change_id=5).where("order_id < 3")
    )

    def compare():
        assert (
            len(
                job._newer_than_stored(
                    make_large_fact_df(change_id=5), scratch
                ).collect()
            )
            == NUM_ROWS - 3
        )

    assert measure_shuffle_bytes(spark, compare) < MAX_SHUFFLE_BYTES


def test_small_dimension_changes_are_broadcast(spark, scratch):
    shop = create_shop(
        {
            "dimension_change": [
                (1, "shop_customer", "c1", "New Name"),
                (2, "product", "p1"),
            ]
        }
    )
    stored_df = make_large_fact_df(customer_id="c1", product_id="p1")

    def refresh():
        rows = compute_dimension_updates(
            stored_df, shop["dimension_change"], shop["shop_order"], scratch
        ).collect()
        assert [row.retailer_name for row in rows] == ["New Name"] * NUM_ROWS

    assert measure_shuffle_bytes(spark, refresh) < MAX_SHUFFLE_BYTES


def test_drift_detection_does_not_shuffle_values(spark, scratch):
    def compare():
        drift_df = table_drift(
            make_large_fact_df(quantity=1), make_large_fact_df(quantity=2), ORDER_KEY
        )
        assert sorted_rows(drift_df, "drift") == [("stale",)] * NUM_ROWS

    assert measure_shuffle_bytes(spark, compare) < MAX_SHUFFLE_BYTES


def test_drift_detects_values_shifted_between_columns_and_ignores_type_widening(spark):
    target_rows = [
        (1, "a", None, 5),
        (2, "ab", "c", 5),
        (3, "", "c", 5),
        (4, "a", None, 5),
    ]
    rebuilt_rows = [
        (1, None, "a", 5),
        (2, "a", "bc", 5),
        (3, None, "c", 5),
        (4, "a", None, 5),
    ]
    target_df = create_df(
        "key int, city string, province string, quantity int", target_rows
    )
    rebuilt_df = create_df(
        "key int, city string, province string, quantity bigint", rebuilt_rows
    )
    assert sorted_rows(table_drift(target_df, rebuilt_df, ["key"])) == [
        (1, "stale"),
        (2, "stale"),
        (3, "stale"),
    ]


def test_staged_fact_matches_unstaged_fact(scratch):
    shop = create_shop(WORKED_EXAMPLE)
    assert sorted_rows(
        build_order_fact(shop, extract=partial(batches.order_batch, staging=scratch))
    ) == sorted_rows(build_order_fact(shop))


def test_oldest_delta_layer_is_not_shuffled(spark, scratch):
    table, expected = Table(spark, scratch.path, key=["key"]), {}
    for size in (3 * NUM_ROWS, NUM_ROWS, 10, 1):
        batch = {key: make_large_text(size * 1000 + key) for key in range(size)}
        table.upsert(create_df("key int, value string", list(batch.items())))
        expected |= batch
    assert len(table.current().layers) == 3

    def read():
        assert sorted(table.read().collect()) == sorted(expected.items())

    assert measure_shuffle_bytes(spark, read) < MAX_SHUFFLE_BYTES


def make_range_df(spark, start, end, value):
    return spark.range(start, end).selectExpr(
        "id AS key", "id DIV 2 AS pair", f"'{value}' AS value"
    )


def test_table_sized_upsert_is_written_once(spark, scratch):
    table = Table(spark, scratch.path, key=["key"])
    table.replace(make_range_df(spark, 0, 300, "old"))
    initial_folders = [f"{table.path}/{folder}" for folder in table.current().folders]
    assert table.upsert(make_range_df(spark, 100, 400, "new")) == 200
    assert table.unused_folders() == initial_folders
    assert sorted_rows(table.read()) == sorted_rows(
        make_range_df(spark, 0, 100, "old").union(make_range_df(spark, 100, 400, "new"))
    )


def make_large_orders():
    return [
        {
            "id": f"o{i}",
            "display_id": i,
            "cart_id": f"k{i}",
            "ts_order_status": make_large_text(i),
        }
        for i in range(NUM_ROWS)
    ]


def test_unchanged_orders_are_not_shuffled(spark, scratch):
    shop = create_shop(
        {
            "shop_order": make_large_orders(),
            "order_change": [{"change_id": 1, "id": "o0", "display_id": NUM_ROWS}],
        }
    )
    orders_df = with_changes_applied(shop)["shop_order"]
    assert measure_shuffle_bytes(spark, orders_df.collect) < MAX_SHUFFLE_BYTES
    assert sorted(row.display_id for row in orders_df.collect()) == list(
        range(1, NUM_ROWS + 1)
    )


def make_single_line_order_items(spark, num_rows):
    columns = [
        "concat('l', id) AS id",
        "concat('o', id) AS order_id",
        "'v1' AS variant_id",
        "'M' AS description",
    ]
    return spark.range(num_rows).selectExpr(
        *columns, "1 AS quantity", "100L AS unit_price"
    )


def restage_first_order(spark, shop, scratch):
    sync = OrderSync(FileWarehouse(spark, scratch.path))
    return sync.stage_again(
        shop, create_df("order_id bigint", [(1,), (None,)]), sync.begin(), scratch
    )


def test_reload_scans_line_items_once(spark, scratch):
    lines_df = materialize(make_single_line_order_items(spark, 10_000), scratch)
    shop = create_shop(make_paid_order_tables(order(1, "2024-01-15"))).replacing(
        line_item=lines_df
    )

    def reload():
        assert restage_first_order(spark, shop, scratch).run.rows_synced == 1

    assert measure_input_rows(spark, reload) < 11_000


def test_batch_shuffles_line_items_once(spark, scratch):
    lines = [(f"l{i}", "o1", "v1", "M", 1, 100) for i in range(1000)]
    tables = make_paid_order_tables(order(1, "2024-01-15"), line_item=lines)
    assert measure_shuffle_rows(spark, lambda: staged(tables, scratch)) < 1200


@pytest.mark.parametrize("entries, named", [(5, 10), (100, 5), (100, 110)])
def test_lookup_join_does_not_shuffle_hot_key_rows(spark, scratch, entries, named):
    lookup_df = create_df(
        "key int, label string",
        [(key, "first") for key in [None, *range(entries)]] + [(0, "b"), (3, "b")],
    )
    hot_key_rows = [(i % 2, make_large_text(i)) for i in range(NUM_ROWS)]
    df = create_df(
        "key int, value string",
        hot_key_rows + [(key, "rare") for key in [None, *range(named)]],
    )
    expected = sorted_rows(df.join(lookup_df, "key", "left"))

    def join():
        assert sorted_rows(join_lookup(df, lookup_df, "key", scratch)) == expected

    assert measure_shuffle_bytes(spark, join) < MAX_SHUFFLE_BYTES


def test_late_payment_detection_does_not_shuffle_orders(spark, scratch):
    payments = [
        {"id": f"s{i}", "cart_id": f"k{i % 50}", "created_at": "2024-01-15"}
        for i in range(60)
    ]
    ledger_entries = [
        (reference_id, 100, "2024-01-15")
        for reference_id in ("o49", "o50", "o50", None)
    ]
    shop = create_shop(
        {
            "shop_order": make_large_orders(),
            "payment_session": payments,
            "loyalty_ledger": ledger_entries,
        }
    )

    def find_changed_orders():
        rows = changed_orders(shop, START_OF_HISTORY, PAYMENT_TABLES).collect()
        assert sorted(row.display_id for row in rows) == list(range(51))

    assert measure_shuffle_bytes(spark, find_changed_orders) < MAX_SHUFFLE_BYTES


def test_large_upsert_shuffles_few_unmatched_target_keys(spark, scratch):
    table = Table(spark, scratch.path, key=["key"])
    table.replace(make_range_df(spark, 0, 20_000, "old"))

    def upsert():
        assert table.upsert(make_range_df(spark, 19_950, 20_050, "new")) == 50

    assert measure_shuffle_rows(spark, upsert) < 2000


def test_small_retailer_table_avoids_an_order_shuffle(spark, scratch):
    tables = make_paid_order_tables(
        *(order(i, "2024-01-15") for i in range(NUM_ROWS)),
        line_item=make_large_line_items()[:1],
    )
    inactive_retailers = [(f"idle{i}", "Idle Shop", None, "110001") for i in range(30)]
    padded_tables = {
        **tables,
        "shop_customer": [*tables["shop_customer"], *inactive_retailers],
    }
    baseline_shuffle_rows, padded_shuffle_rows = (
        measure_shuffle_rows(spark, partial(staged, source, scratch))
        for source in (tables, padded_tables)
    )
    assert baseline_shuffle_rows <= padded_shuffle_rows - NUM_ROWS


def test_reload_does_not_shuffle_unrelated_orders(spark, scratch):
    shop = create_shop({"shop_order": make_large_orders()})
    assert (
        measure_shuffle_bytes(spark, lambda: restage_first_order(spark, shop, scratch))
        < MAX_SHUFFLE_BYTES
    )


def test_large_group_upsert_shuffles_few_unmatched_target_keys(spark, scratch):
    table = Table(spark, scratch.path, key=["key"])
    table.replace(make_range_df(spark, 0, 20_000, "old"))

    def upsert():
        assert (
            table.upsert(
                make_range_df(spark, 0, 200, "new").where("key % 2 = 0"), on=["pair"]
            )
            == 200
        )

    assert measure_shuffle_rows(spark, upsert) < 2000
    assert dict(table.read().groupBy("value").count().collect()) == {
        "new": 100,
        "old": 19_800,
    }


def test_orders_join_discounts_and_lines_in_one_shuffle(spark, scratch):
    orders = (
        order(i, "2024-01-15", billing_address={"city": make_large_text(i)})
        for i in range(NUM_ROWS)
    )
    tables = make_paid_order_tables(
        *orders, loyalty_ledger=[(f"o{i}", 500) for i in range(NUM_ROWS)]
    )

    def stage():
        assert [row.total_amount for row in staged(tables, scratch).collect()] == [
            15
        ] * NUM_ROWS

    # Expect two shuffles: one on the cart key and one on the order key.
    assert measure_shuffle_bytes(spark, stage) < 2.5 * NUM_ROWS * len(
        make_large_text(0)
    )


@pytest.mark.parametrize(
    "query", [queries.record_sync, queries.sync_state, queries.release_quarantine]
)
def test_two_runs_each_shuffle_quarantined_order_lines_once(
    spark, scratch, tmp_path, query
):
    lines = [
        (f"l{i}", "o1", "v1" if i else "unknown", "M", 1, 100) for i in range(2000)
    ]
    source = write_shop(
        tmp_path, make_paid_order_tables(order(1, "2024-01-15"), line_item=lines)
    )
    assert (
        2 * len(lines)
        <= measure_shuffle_rows(spark, lambda: query(spark, source).collect())
        < 2.2 * len(lines)
    )
