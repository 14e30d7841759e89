"""Test that rollups count distinct orders per group without a distinct aggregation on the order ID."""

import re

from tests.compare import sorted_rows
from tests.shops import create_df
from tradeloom.plans.catalog import CATEGORY_LEVELS
from tradeloom.reports.sales import category_rollup


def test_rollup_counts_distinct_orders_without_grouping_by_order_id(spark, capsys):
    lines = [
        (1, "a", 1, 1),
        (1, "b", 2, 1),
        (2, "a", 4, 1),
        (None, "b", 8, 1),
        (2, "gone", 16, 1),
    ]
    fact_df = create_df(
        "order_id bigint, variant_id string, quantity bigint, line_item_amount bigint",
        lines,
    )
    schema = ", ".join(f"{name} string" for name in ("variant_id", *CATEGORY_LEVELS))
    rollup_df = category_rollup(
        fact_df,
        create_df(schema, [("a", "men", "tops", "tees"), ("b", "men", "tops", None)]),
    )
    rollup_df.explain()
    assert not re.search(r"Aggregate\(keys?=\[[^\]]*order_id", capsys.readouterr().out)
    assert set(sorted_rows(rollup_df.drop("line_amount"))) == {
        (0, None, None, None, 2, 3, 31),
        *((depth, None, None, None, 1, 1, 16) for depth in (1, 2, 3)),
        (1, "men", None, None, 2, 2, 15),
        (2, "men", "tops", None, 2, 2, 15),
        (3, "men", "tops", None, 1, 1, 10),
        (3, "men", "tops", "tees", 2, 1, 5),
    }
