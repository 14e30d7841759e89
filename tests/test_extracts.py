"""Test the order line and catalog extracts on a dataset small enough to verify by hand."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tests.compare import sorted_rows
from tests.shops import WORKED_EXAMPLE, at, order, create_shop, make_paid_order_tables
from tradeloom.audits.source import order_exclusion_reasons
from tradeloom.plans.batches import order_batch
from tradeloom.plans.catalog import PRODUCT_COLUMNS, build_cleaned_catalog
from tradeloom.plans.order_lines import ORDER_COLUMNS, cleaned_order_lines, order_lines
from tradeloom.plans.rules import DEFAULT_RULES, ShopRules

pytestmark = pytest.mark.usefixtures("spark")

WATERMARK = at("2024-01-01")

CLEANED_ORDER_LINES = {
    "order_id": [1, 1, 2, 3],
    "order_date": [
        at("2024-02-27 10:00"),
        at("2024-02-27 10:00"),
        at("2024-03-02"),
        at("2024-03-03"),
    ],
    "dispatch_date": [at("2024-02-29"), at("2024-02-29"), None, None],
    "delivered_date": [at("2024-03-01"), at("2024-03-01"), None, None],
    "customer_id": ["c1", "c1", "c2", "c1"],
    "retailer_name": ["Corner Shop", "Corner Shop", None, "Corner Shop"],
    "contact": [" 555-0101", " 555-0101", None, " 555-0101"],
    "style": ["ST1", "ST1", "ST1", None],
    "variant_id": ["v1", "v3", "v2", None],
    "product_id": ["p1", "p1", "p1", None],
    "size": ["M", "XL", None, None],
    "quantity": [3, 1, None, None],
    "distributor": ["Depot One", "Depot One", None, "Depot One"],
    "line_item_amount": [Decimal("599.97"), Decimal("0.05"), None, None],
    "total_amount": [
        Decimal("1007.50"),
        Decimal("1007.50"),
        Decimal("0.00"),
        Decimal("0.05"),
    ],
    "mode": ["card", "card", None, None],
    "city": ["Northtown", "Northtown", None, "Northtown"],
    "province": [None, None, None, None],
    "ts_pincode": ["100001", "100001", "100002", "100001"],
    "platform": ["android", "android", "iphone", "web"],
}


def test_raw_extract_has_one_row_per_payment_and_line():
    extract = order_lines(
        create_shop(WORKED_EXAMPLE), WATERMARK, carry=["session_id", "line_id"]
    )
    assert sorted_rows(extract, "order_id", "session_id", "line_id", "size") == [
        (1, "s1", "l1", "M"),
        (1, "s1", "l2", " M "),
        (1, "s1", "l3", "XL"),
        (2, "s2", "l4", ""),
        (2, "s3", "l4", ""),
        (3, "s4", None, None),
    ]


def test_cleaning_keeps_last_line_and_payment():
    cleaned = cleaned_order_lines(create_shop(WORKED_EXAMPLE), WATERMARK)
    assert cleaned.dtypes == [
        (name, ORDER_COLUMNS[name]) for name in CLEANED_ORDER_LINES
    ]
    assert sorted_rows(cleaned) == list(zip(*CLEANED_ORDER_LINES.values()))


def test_batch_records_row_counts_before_deduplication():
    batch = order_batch(create_shop(WORKED_EXAMPLE), WATERMARK, DEFAULT_RULES)
    assert sorted_rows(batch, *ORDER_COLUMNS, "copies") == list(
        zip(*CLEANED_ORDER_LINES.values(), [2, 1, 2, 1])
    )


def test_every_excluded_order_has_a_reason():
    assert dict(
        sorted_rows(
            order_exclusion_reasons(create_shop(WORKED_EXAMPLE), WATERMARK),
            "order_id",
            "reason",
        )
    ) == {
        4: "excluded status",
        5: "excluded status",
        6: "null status",
        7: "excluded postal code",
        8: "null postal code",
        9: "no payment",
        10: "no payment",
        11: "not updated",
    }


def test_keeps_latest_order_for_duplicate_display_id():
    shop = create_shop(
        make_paid_order_tables(
            order(1, "2024-03-02"), order(2, "2024-03-01", display_id=1)
        )
    )
    assert sorted_rows(
        order_batch(shop, WATERMARK, DEFAULT_RULES), "order_id", "order_date"
    ) == [(1, at("2024-03-02"))]


def test_business_rules_are_configurable():
    tables = make_paid_order_tables(
        order(
            1, "2024-03-01", ts_order_status="not placed", shipped_at="2024-03-01 20:00"
        ),
        order(2, "2024-03-01", ts_order_status="draft", cart_id="k1"),
        payment_session=[("s1", "k1", "manual")],
        cart=[("k1", '{"user_agent": "Mozilla (iPhone)"}')],
    )
    rules = ShopRules(
        ("draft",), "manual", platform_patterns=(("%iphone%", "iphone"),), zone="+05:30"
    )
    extract = order_lines(create_shop(tables), WATERMARK, rules)
    assert sorted_rows(extract, "order_id", "dispatch_date", "platform") == [
        (1, date(2024, 3, 3), "iphone")
    ]


def test_catalog_has_one_row_per_active_variant():
    catalog = build_cleaned_catalog(create_shop(WORKED_EXAMPLE))
    assert catalog.dtypes == list(PRODUCT_COLUMNS.items())
    assert sorted_rows(catalog) == [
        (
            "p1",
            "ST1",
            "Tee",
            at("2023-01-01"),
            "v1",
            "M",
            Decimal("199.99"),
            "women",
            "tops",
            "tees",
        ),
        (
            "p1",
            "ST1",
            "Tee",
            at("2023-01-01"),
            "v2",
            "L",
            Decimal("25.00"),
            "women",
            "tops",
            "tees",
        ),
        (
            "p2",
            "ST2",
            "Cap",
            at("2023-02-01"),
            "v4",
            "One",
            None,
            "accessories",
            None,
            None,
        ),
        (
            "p5",
            None,
            "Sock",
            at("2023-05-01"),
            "v6",
            "S",
            Decimal("0.99"),
            None,
            None,
            None,
        ),
    ]


@pytest.mark.parametrize(
    ("collation", "greatest"), [("UTF8_BINARY", "apple"), ("UNICODE", "Zed")]
)
def test_collation_determines_max_category_segment(collation, greatest):
    tables = make_paid_order_tables(
        product=[{"id": "p1", "category_ids": ["g1", "g2"]}],
        product_category=[("g1", "apple"), ("g2", "Zed")],
    )
    catalog = build_cleaned_catalog(
        create_shop(tables), replace(DEFAULT_RULES, category_collation=collation)
    )
    assert set(sorted_rows(catalog, "category_level_1")) == {(greatest,)}
