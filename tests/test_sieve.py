"""Test matching rows against key sets that are too large to broadcast."""

import pytest

from tests.compare import sorted_rows
from tests.shops import create_df
from tradeloom.operators.joins import BROADCAST_SETTING
from tradeloom.operators.sieve import split_by_keys
from tradeloom.workspace import new_scratch_folder


@pytest.mark.parametrize(
    "limit",
    [0, 1200, 10_000, 10**6],
    ids=["full", "two filters", "one filter", "broadcast"],
)
def test_split_by_keys_is_exact_regardless_of_filter_saturation(
    spark, configure, limit
):
    configure({BROADCAST_SETTING: limit})
    values = [None, *range(3000), 3]
    lookup_keys = [None, *range(0, 3000, 4), 4]
    df = create_df("place int, key int", enumerate(values))
    keys_df = create_df("key int", zip(lookup_keys))
    with new_scratch_folder(spark) as scratch_dir:
        matched, unmatched = (
            sorted_rows(split_df, "place")
            for split_df in split_by_keys(df, keys_df, scratch_dir)
        )
    assert sorted(matched) == [
        (i,) for i, value in enumerate(values) if value in lookup_keys
    ]
    assert sorted(unmatched) == [
        (i,) for i, value in enumerate(values) if value not in lookup_keys
    ]
