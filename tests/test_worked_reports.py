"""Edge-case tests for reports, audits and market basket analysis, using hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.compare import sorted_rows
from tests.shops import at, order, make_paid_order_tables, write_shop
from tradeloom.audits import queries as audits
from tradeloom.mining import queries as mining
from tradeloom.reports import queries as reports


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, *columns, **tables: sorted_rows(
        query(spark, write_shop(tmp_path, tables)), *columns
    )


def make_order_change(
    change_id, order_number, updated_at, arrived_at="2024-07-09", **columns
):
    return order(
        order_number, updated_at, change_id=change_id, arrived_at=arrived_at, **columns
    )


def make_basket_tables(*baskets):
    lines = [
        (f"l{n}-{position}", f"o{n}", variant_id)
        for n, basket in enumerate(baskets)
        for position, variant_id in enumerate(basket)
    ]
    return {
        "line_item": lines,
        "product_variant": [(variant_id, variant_id.lower()) for variant_id in "aAbcd"],
    }


def test_abc_class_ends_at_exact_cumulative_share_threshold(run):
    amounts = {"p1": 50, "p2": 30, "p3": 15, "p4": 5, "p5": 0, "p6": -9}
    classes = run(
        reports.product_abc_classes,
        *("position", "product_id", "cumulative_share", "abc_class"),
        shop_order=[order(1, "2024-01-01")],
        line_item=[
            (product_id, "o1", product_id, "M", amount, 100)
            for product_id, amount in amounts.items()
        ],
        product_variant=[(product_id, product_id) for product_id in amounts],
    )
    assert classes == [
        (1, "p1", 0.5, "A"),
        (2, "p2", 0.8, "A"),
        (3, "p3", 0.95, "B"),
        (4, "p4", 1.0, "C"),
    ]


def test_tied_retailers_get_equal_rfm_scores(run):
    order_dates = [
        ("a", "06-30 23:59"),
        ("a", "01-01"),
        ("b", "06-30"),
        ("c", "06-01"),
        ("d", "07-01"),
        ("x", "06-01"),
    ]
    scores = run(
        reports.retailer_rfm,
        shop_order=[
            order(n, f"2024-{day}", customer_id=customer_id)
            for n, (customer_id, day) in enumerate(order_dates)
        ],
        shop_customer=[(customer_id,) for customer_id in "abcd"],
        line_item=[
            ("l1", "o2", None, None, 2, 150),
            ("l2", "o3", None, None, None, 150),
        ],
    )
    assert scores == [
        ("a", 1, 2, 0, 2, 4, 1),
        ("b", 1, 1, 3, 2, 1, 4),
        ("c", 30, 1, 0, 1, 1, 1),
    ]


def test_late_change_report_at_midnight_boundary(run):
    changes = [
        make_order_change(1, 1, "2024-07-09 23:00", arrived_at="2024-07-10 00:00"),
        *[
            make_order_change(
                2, 2, "2024-07-10 00:00", arrived_at="2024-07-10 00:00:00.000001"
            )
        ]
        * 2,
        make_order_change(
            3, 3, "2024-07-10 00:00:00.000001", arrived_at="2024-07-10 01:00"
        ),
        make_order_change(4, 4, "2024-07-07 00:00", arrived_at="2024-07-10 00:00:01.9"),
        make_order_change(
            5, 4, "2024-07-07 00:00:00.000001", arrived_at="2024-07-10 00:00:01"
        ),
        make_order_change(6, 5, None, arrived_at="2024-07-11 08:00"),
        make_order_change(7, 6, "2024-07-12 08:00:00.5", arrived_at="2024-07-12 08:00"),
    ]
    assert run(audits.late_change_report, order_change=changes) == [
        (date(2024, 7, 10), 5, 0, 3, 1, 1, 72 * 3600 + 1),
        (date(2024, 7, 11), 1, 1, 0, 0, 0, None),
        (date(2024, 7, 12), 1, 0, 0, 0, 0, -1),
    ]


def test_catalog_changes_at_snapshot_boundaries(run):
    actual = run(
        reports.catalog_changes,
        product=[
            ("old", None, None, None),
            ("new", None, None, "2024-07-01"),
            ("late", None, None, "2024-07-02"),
        ],
        product_variant=[
            *((variant_id, "old") for variant_id in ("raised", "priced", "undated")),
            ("added", "new"),
            ("unborn", "late"),
            ("removed", "old", None, "2024-07-01"),
            ("long gone", "old", None, "2024-01-01"),
        ],
        money_amount=[
            ("m1", "raised", 100, None, "2024-01-01"),
            ("m2", "raised", 900, None, "2024-07-01"),
            ("m3", "raised", 200, None, "2024-07-01"),
            ("m4", "priced", 300, None, "2024-02-01"),
            ("m5", "undated", 400, None, None),
            ("m6", "undated", 500, None, "2024-02-01"),
            ("m7", "removed", 600, None, "2023-01-01"),
        ],
    )
    assert actual == [
        ("added", "added", None, None),
        ("priced", "repriced", None, 3),
        ("raised", "repriced", 1, 2),
        ("removed", "removed", 6, None),
    ]


def test_uses_price_effective_at_order_time(run):
    timestamps = ["2024-01-31 23:59:59", "2024-02-01", "2024-03-01", None]
    actual = run(
        reports.line_price_at_order_time,
        shop_order=[order(n, timestamp) for n, timestamp in enumerate(timestamps)],
        line_item=[(f"l{n}", f"o{n}", "v1", None, 2, 300) for n in range(5)],
        money_amount=[
            ("m1", "v1", 900, None, "2024-02-01"),
            ("m2", "v1", 200, None, "2024-02-01"),
            ("m3", "v1", None, None, "2024-02-15"),
            ("m4", "v1", 700, None, None),
            ("m5", "v1", 800, None, "2024-01-01", "region"),
        ],
    )
    unpriced = (None, 3, None)
    assert actual == [
        ("l0", None, *unpriced),
        ("l1", "m2", 2, 3, -2),
        ("l2", "m3", *unpriced),
        ("l3", None, *unpriced),
    ]


def test_discount_allocation_uses_largest_remainder_then_lowest_id(run):
    prices = {"l1": 200, "l2": 100, "l3": 100, "l4": 100, "l5": 0}
    actual = run(
        reports.discount_allocation,
        *("line_id", "discount"),
        line_item=[
            (line_id, "o1", None, None, 1, price) for line_id, price in prices.items()
        ],
        loyalty_ledger=[("o1", 4), ("o1", 4), ("o1", None)],
    )
    assert actual == list(zip(prices, map(Decimal, ["0.03", "0.02", "0.02", "0.01"])))


def test_recurring_status_starts_new_history_interval(run):
    statuses = ["placed", None, None, "placed"]
    changes = [
        make_order_change(n, 1, f"2024-07-0{n}", ts_order_status=status)
        for n, status in enumerate(statuses, start=1)
    ]
    assert run(
        reports.order_status_history,
        shop_order=[order(1, None)],
        order_change=changes * 2,
    ) == [
        ("o1", 1, "placed", 2, None, at("2024-07-02"), False),
        ("o1", 2, None, 2, at("2024-07-02"), at("2024-07-04"), False),
        ("o1", 3, "placed", 1, at("2024-07-04"), None, True),
    ]


def test_payment_reconciliation_lists_only_mismatched_orders(run):
    tables = make_paid_order_tables(
        order(1, None),
        order(2, None),
        loyalty_ledger=[("o1", 100), ("o1", 100), ("o2", 100)],
    )
    tables["payment_session"].append(("t1", "k1", "payu", 800))
    assert run(audits.payment_reconciliation, **tables) == [(2, 10, 1, 10, 1)]


def test_classifies_all_drift_types_and_upsert_actions(spark, tmp_path):
    orders = [order(order_number, "2024-06-01") for order_number in range(1, 8)]
    changes = [
        make_order_change(1, 1, "2024-06-30"),
        make_order_change(2, 2, "2024-07-02", ts_order_status="payment pending"),
        make_order_change(3, 3, "2024-07-02"),
        make_order_change(4, 4, "2024-07-02", created_at="2024-06-01"),
        make_order_change(5, 6, "2024-07-01"),
        make_order_change(6, 7, "2024-07-02"),
    ]
    source = write_shop(
        tmp_path,
        make_paid_order_tables(*orders, shop_order=orders[:5], order_change=changes),
    )
    drift = sorted_rows(audits.incremental_drift(spark, source), "order_id", "drift")
    assert drift == [(1, "stale"), (2, "extra"), (6, "missing")]
    feed = sorted_rows(
        audits.upsert_change_feed(spark, source),
        "order_id",
        "action",
        "changed_columns",
    )
    assert feed == [
        (3, "update", "order_date"),
        (4, "unchanged", ""),
        (7, "insert", None),
    ]


def test_product_pairs_require_three_baskets_and_deduplicate_variants(run):
    tables = make_basket_tables("aAb", "ab", "Abc", "ac", "d", "b", "x")
    assert run(mining.products_bought_together, **tables) == [
        ("a", "b", 3, 4, 4, 0.75, 1.125)
    ]


def test_frequent_itemsets_require_min_support_of_ten(run):
    actual = run(
        mining.frequent_product_sets, **make_basket_tables(*["abcd"] * 9, "abc", "ad")
    )
    pairs = [(pair, 2, 10) for pair in ("a,b", "a,c", "a,d", "b,c")]
    assert actual == sorted(
        [
            ("a", 1, 11),
            ("b", 1, 10),
            ("c", 1, 10),
            ("d", 1, 10),
            *pairs,
            ("a,b,c", 3, 10),
        ]
    )
