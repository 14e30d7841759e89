"""Generate a small random shop dataset with nulls, ties, dangling foreign keys and boundary values.

All data is synthetic, including the malformed text and JSON documents.
"""

import json
from datetime import timedelta
from random import Random

from tests.shops import Rows, at

_BOUNDARY_DATES = "2000-01-01 2023-01-01 2024-01-01 2024-04-02 2024-06-28 2024-07-01 2024-08-01 2024-10-01".split()
_TIME_OFFSETS = [timedelta(microseconds=n) for n in (0, 0, 1, -1)] + [
    timedelta(minutes=n) for n in (10, 20, 120, 1110)
]
_DELAYS = [timedelta(days=n) for n in (0, 0, 0, 3, 8, 30, 90)]
_TEXTS = [
    "M",
    "M",
    "m",
    " M ",
    "L",
    "nan",
    " None",
    "NaN",
    "",
    "​M",
    "é",
    "～",
    "\U0001f600",
]
_STATUSES = ["placed"] * 5 + [
    "shipped",
    "delivered",
    "cancelled",
    "not placed",
    "payment pending",
    "Not Placed",
]
_SEGMENTS = ["men", "Women", "", " tops", "None", "～", "\U0001f600"]
_USER_AGENTS = [
    "okhttp/4",
    "OKHTTP",
    "iPhone",
    " iphone",
    "Mozilla (iPhone)",
    "Mozilla (Android)",
    "",
]
_AMOUNTS = ["12.50", "1.005", "-1.005", "+.5", "125e-2", " 7 ", "1,200", "NaN", ""]
_TIMESTAMP_STRINGS = [
    "2024-01-01T02:00:00+05:30",
    "2024-03-10 02:30:00.5",
    " 2024-02-29",
    "2023-02-29",
    "soon",
]
_PHONES = ["5550000001", "+999 555-000-0001", "5550000002", "0000000000", "555"]


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    rng = Random(seed)

    def pick_or_null(values):
        return None if rng.random() < 0.1 else rng.choice(values)

    def make_foreign_key(prefix, count):
        return pick_or_null(["", *(f"{prefix}{number}" for number in range(count + 1))])

    def make_timestamp():
        boundary_date = pick_or_null(_BOUNDARY_DATES)
        return boundary_date and at(boundary_date) + rng.choice(
            _TIME_OFFSETS
        ) + rng.choice(_DELAYS)

    def make_amount():
        return pick_or_null([0, 1, -250, 999, 999, 12345, 500_000])

    def make_json(**fields):
        body = {
            key: pick_or_null(values)
            for key, values in fields.items()
            if rng.random() < 0.9
        }
        malformed = [
            json.dumps([body]),
            json.dumps({"": body}),
            json.dumps(body)[:-1],
            "null",
        ]
        return pick_or_null([json.dumps(body)] * 12 + malformed)

    def make_order(number):
        address = pick_or_null(
            [{"city": pick_or_null(_TEXTS), "province": pick_or_null(_TEXTS)}]
        )
        keys_and_address = (
            make_foreign_key("c", 20),
            address,
            make_foreign_key("d", 3),
            make_foreign_key("k", 40),
        )
        return (
            f"o{number}",
            2**40 + number,
            make_timestamp(),
            make_timestamp(),
            pick_or_null([None, make_timestamp()]),
            make_timestamp(),
            *keys_and_address,
            pick_or_null(_STATUSES),
        )

    def make_rows(prefix, count, make_fields):
        return [(f"{prefix}{number}", *make_fields()) for number in range(count)]

    def make_payment():
        response = make_json(
            mode=_TEXTS,
            amount=_AMOUNTS,
            status=["success", "failure"],
            added_on=_TIMESTAMP_STRINGS,
        )
        return (
            make_foreign_key("k", 40),
            pick_or_null(["payu"] * 4 + ["PayU", "manual"]),
            make_amount(),
            response,
            make_timestamp(),
        )

    def make_product():
        category_ids = [make_foreign_key("g", 10) for _ in range(rng.randrange(5))]
        return (
            pick_or_null(_TEXTS),
            pick_or_null(_TEXTS),
            make_timestamp(),
            pick_or_null([None, None, make_timestamp()]),
            pick_or_null([category_ids]),
        )

    def make_category():
        return [
            pick_or_null(
                ["/".join(rng.choices(_SEGMENTS, k=depth)) for depth in range(5)]
            )
        ]

    def make_price():
        conditions = (
            pick_or_null([None] * 6 + [""]),
            pick_or_null([None] * 6 + ["trade"]),
            pick_or_null([None, 1, 1, 0]),
        )
        return (
            make_foreign_key("v", 30),
            make_amount(),
            pick_or_null(["aaa"] * 8 + ["AAA"]),
            make_timestamp(),
            *conditions,
        )

    def make_line_item():
        return (
            make_foreign_key("o", 130),
            make_foreign_key("v", 30),
            pick_or_null(_TEXTS),
            pick_or_null([-1, 0, 1, 1, 2, 7]),
            make_amount(),
        )

    changes = [
        (
            n * 3 - 50,
            *make_order(rng.randrange(70, 130)),
            make_timestamp() or at("2024-09-01"),
        )
        for n in range(200)
    ]
    changes_with_duplicates = changes + rng.sample(changes, 30)
    postal_codes = ["100001", "100002"] * 3 + ["888888", ""]
    return {
        "shop_order": [make_order(number) for number in range(110)],
        "order_change": rng.sample(
            changes_with_duplicates, len(changes_with_duplicates)
        ),
        "line_item": make_rows("l", 600, make_line_item),
        "payment_session": make_rows("s", 250, make_payment),
        "cart": make_rows(
            "k", 40, lambda: (make_json(user_agent=_USER_AGENTS), make_timestamp())
        ),
        "loyalty_ledger": [
            (make_foreign_key("o", 130), make_amount(), make_timestamp())
            for _ in range(100)
        ]
        * 2,
        "shop_customer": make_rows(
            "c",
            20,
            lambda: (
                pick_or_null(_TEXTS),
                pick_or_null(_PHONES),
                pick_or_null(postal_codes),
            ),
        ),
        "distributor": make_rows("d", 3, lambda: (pick_or_null(_TEXTS),)),
        "product": make_rows("p", 12, make_product),
        "product_variant": make_rows(
            "v",
            30,
            lambda: (
                make_foreign_key("p", 12),
                pick_or_null(_TEXTS),
                pick_or_null([None, None, make_timestamp()]),
            ),
        ),
        "money_amount": make_rows("m", 300, make_price),
        "product_category": make_rows("g", 10, make_category),
    }
