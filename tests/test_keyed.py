import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count

from tests.compare import sorted_rows
from tests.shops import create_df
from tradeloom.operators.dedup import (
    latest_per_key,
    latest_with_totals,
    nulls_last_ordering,
)
from tradeloom.operators.joins import expand_children, skew_join
from tradeloom.operators.keyed import (
    compare_by_key,
    key_violations,
    match_keys,
    upsert_rows,
)

pytestmark = pytest.mark.usefixtures("spark")

KEYED_SCHEMA = "key int, value int"
keyed_tables = st.dictionaries(st.integers(0, 6), st.none() | st.integers(0, 2))


def test_latest_per_key_treats_null_as_oldest_by_default():
    df = create_df(KEYED_SCHEMA, [(1, 5), (1, None), (None, 1), (None, 2)])
    assert sorted_rows(latest_per_key(df, ["key"], ["value"])) == [(None, 2), (1, 5)]
    assert sorted_rows(latest_per_key(df, ["key"], nulls_last_ordering("value"))) == [
        (None, 2),
        (1, None),
    ]


def test_totals_include_rows_dropped_by_deduplication():
    df = create_df(
        "key int, version int, note string", [(1, None, "a"), (1, 2, None), (1, 1, "b")]
    ).repartition(3)
    assert sorted_rows(
        latest_with_totals(df, ["key"], ["version"], {"notes": count("note")})
    ) == [(1, 2, None, 2)]


def test_null_and_duplicate_keys_are_violations():
    df = create_df(
        "a string, b string",
        [("x", "y"), ("x", "y"), ("x", None), ("", ""), (None, None), (None, None)],
    )
    expected = [
        (None, None, "null_key", 2),
        ("x", None, "null_key", 1),
        ("x", "y", "duplicate", 2),
    ]
    assert sorted_rows(key_violations(df, ["a", "b"])) == expected


def test_null_keys_never_match():
    matched_df, unmatched_df = match_keys(
        create_df(KEYED_SCHEMA, [(1, 1), (2, 2), (None, 3)]),
        create_df(KEYED_SCHEMA, [(1,), (1,), (None,)]),
        ["key"],
    )
    assert (sorted_rows(matched_df), sorted_rows(unmatched_df)) == (
        [(1, 1)],
        [(None, 3), (2, 2)],
    )


@settings(max_examples=8, deadline=None, database=None)
@given(keyed_tables, keyed_tables)
def test_upsert_is_idempotent_and_matches_dict_update(target, batch):
    updates_df = create_df(KEYED_SCHEMA, batch.items())
    upserted_df = upsert_rows(
        upsert_rows(create_df(KEYED_SCHEMA, target.items()), updates_df, ["key"]),
        updates_df,
        ["key"],
    )
    assert sorted_rows(upserted_df) == sorted({**target, **batch}.items())


def test_compare_by_key_uses_null_safe_equality_for_values():
    before_df = create_df(KEYED_SCHEMA, [(1, None), (2, None), (3, 1)])
    after_df = create_df(KEYED_SCHEMA, [(1, None), (2, 0), (4, 1)])
    diff_df = compare_by_key(before_df, after_df, ["key"])
    assert sorted_rows(diff_df, "key", "changed") == [
        (1, []),
        (2, ["value"]),
        (3, None),
        (4, None),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(how):
    left_df = create_df(KEYED_SCHEMA, [(1, 1), (1, 1), (2, 2), (None, 3)])
    right_df = create_df("key int, other int", [(1, 7), (1, 8), (3, 9), (None, 0)])
    assert sorted_rows(skew_join(left_df, right_df, "key", how)) == sorted_rows(
        left_df.join(right_df, "key", how)
    )


def test_expand_children_keeps_one_row_per_unmatched_parent():
    parents_df = create_df(KEYED_SCHEMA, [(1, 1), (2, 2)])
    children_df = create_df("key int, child int", [(1, 7), (1, 8), (3, 9), (None, 0)])
    expanded_df = expand_children(
        parents_df,
        children_df,
        "key",
        parent_keys=create_df("key int", [(1,), (2,), (2,), (4,)]),
    )
    assert sorted_rows(expanded_df) == [(1, 1, 7), (1, 1, 8), (2, 2, None)]
