"""Check that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest

from tests.compare import sorted_rows
from tests.shops import order, create_shop
from tradeloom.reports import estimates

pytestmark = pytest.mark.usefixtures("spark")


def test_active_retailers():
    rng = Random(6)
    days = [date(2024, 1, 1) + timedelta(offset) for offset in (0, 1, 29, 30, 90)]
    buyers = {
        day: [f"c{rng.randrange(9000)}" for _ in range(4000)] for day in days[:-1]
    } | {days[-1]: ["", ""]}
    included = [
        order(1, str(day), customer_id=customer)
        for day in days
        for customer in buyers[day]
    ]
    excluded = [
        order(1, None),
        order(1, "2024-06-01", customer_id=None),
        order(1, "2024-06-01", ts_order_status=None),
    ]

    actual = sorted_rows(
        estimates.active_retailers(
            create_shop({"shop_order": included + excluded})["shop_order"]
        )
    )
    assert [(day, order_count) for day, order_count, *_ in actual] == [
        (day, len(buyers[day])) for day in days
    ]
    for day, _, daily_active, trailing_active in actual:
        recent_buyers = {
            customer
            for other in days
            if 0 <= (day - other).days < 30
            for customer in buyers[other]
        }
        assert (daily_active, trailing_active) == pytest.approx(
            (len(set(buyers[day])), len(recent_buyers)), rel=0.05
        )


def test_line_amount_quantiles():
    rng = Random(7)
    prices = {
        "p1": [rng.randint(-500, 10**6) for _ in range(20_000)],
        "p2": [0],
        "p3": [5, 5, 7],
    }
    included = [
        ("l", "o", f"v-{product}", None, 1, price)
        for product in prices
        for price in prices[product]
    ]
    excluded = [
        ("l", "o", "v-p2", None, None, 1),
        ("l", "o", "unknown", None, 1, 1),
        ("l", "o", "orphan", None, 1, 1),
    ]
    shop = create_shop(
        {
            "line_item": included + excluded,
            "product_variant": [("orphan",), *((f"v-{p}", p) for p in prices)],
        }
    )

    actual = sorted_rows(
        estimates.line_amount_quantiles(
            shop["line_item"].repartition(8), shop["product_variant"]
        )
    )
    assert [(product, line_count) for product, line_count, *_ in actual] == [
        (product, len(prices[product])) for product in prices
    ]
    for product, line_count, *quantiles in actual:
        sorted_prices = sorted(prices[product])
        tolerance = 1 + 0.005 * line_count
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(sorted_prices, amount * 100) + 1
            max_rank = bisect_right(sorted_prices, amount * 100)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * line_count
                <= max_rank + tolerance
            )


def test_frequent_variants_when_cardinality_exceeds_sketch_capacity():
    counts = Counter({"bag": 30_000, "": 101, "just enough": 101, "too few": 49})
    counts.update(f"v{number}" for number in range(100_000 - counts.total()))
    variants = [None, *counts.elements()]
    Random(8).shuffle(variants)
    lines = create_shop({"line_item": [("l", "o", variant) for variant in variants]})[
        "line_item"
    ]

    actual = sorted_rows(estimates.frequent_variants(lines))
    assert [variant for variant, *_ in actual] == ["", "bag", "just enough"]
    assert all(
        abs(estimate - counts[variant]) <= 50 and total == 100_000
        for variant, estimate, total in actual
    )
    assert estimates.frequent_variants(lines.where("variant_id IS NULL")).count() == 0
