"""Test that window functions over sliced groups match a pure Python reference over unsliced groups."""

from itertools import groupby
from random import Random

import pytest

from tests.compare import assert_matches_sql, sorted_rows
from tests.shops import create_df
from tradeloom.operators.ordered import (
    SKEWED_GROUP_SETTING,
    as_of_join,
    ordered_groups,
    ordered_table,
)
from tradeloom.reports import queries, sql

SCHEMA = "key string, step int, amount int, label string"


@pytest.fixture(params=[20, 1_000_000], ids=["sliced", "whole"])
def hot_group_rows(request, configure):
    configure(
        {
            SKEWED_GROUP_SETTING: request.param,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    return request.param


def make_grouped_rows():
    rng = Random(1)
    labels = [None] * 30 + ["a", "b"]
    group_sizes = {None: 60, "hot": 200, "quiet": 5, "single": 1}
    return [
        (key, n, rng.randint(-9, 9), rng.choice(labels))
        for key, size in group_sizes.items()
        for n in range(size)
    ]


def test_window_functions_match_python_reference(hot_group_rows):
    rows, expected = make_grouped_rows(), []
    for _, group_iter in groupby(rows, key=lambda row: row[0]):
        group = list(group_iter)
        _, _, amounts, labels = zip(*group)
        padded_labels = [None, *((label,) for label in labels), None]
        for row_number, row in enumerate(group, start=1):
            last_non_null = next(filter(None, reversed(labels[:row_number])), None)
            frame = amounts[:row_number]
            aggregates = (
                sum(frame),
                min(frame),
                max(frame[:-1], default=None),
                sum(amounts),
            )
            expected.append(
                (
                    *row,
                    row_number,
                    *aggregates,
                    padded_labels[row_number - 1],
                    padded_labels[row_number + 1],
                    last_non_null,
                )
            )

    groups = ordered_groups(create_df(SCHEMA, rows).repartition(5), ["key"], ["step"])
    windowed = (
        groups.with_row_number("number")
        .with_running_sum("so_far", "amount")
        .with_running_min("least", "amount")
        .with_max_before("greatest", "amount")
        .with_total("total", "amount")
        .with_previous("previous", "label")
        .with_next("next", "label")
        .with_last_known("known", "label")
    )
    assert groups.sliced == (hot_group_rows == 20)
    assert sorted_rows(windowed.result()) == expected


def test_where_changed_drops_consecutive_duplicates_across_slices(hot_group_rows):
    rows = make_grouped_rows()
    run_starts = [
        next(run) for _, run in groupby(rows, key=lambda row: (row[0], row[3]))
    ]
    assert (
        sorted_rows(
            ordered_groups(create_df(SCHEMA, rows), ["key"], ["step"])
            .where_changed("label")
            .result()
        )
        == run_starts
    )


def test_global_row_numbers_have_no_gaps(spark, hot_group_rows):
    numbered_df = (
        ordered_table(spark.range(500).repartition(7), ["id"])
        .with_row_number("position")
        .result()
    )
    assert sorted_rows(numbered_df) == [(n, n + 1) for n in range(500)]


def test_as_of_join_returns_latest_state_at_event_time(hot_group_rows):
    rng = Random(2)
    keys = ["hot"] * 6 + ["quiet", "new", None]
    events = [(n, rng.choice(keys), rng.choice([None, *range(30)])) for n in range(150)]
    states = [
        (key, time, f"{key} {time}")
        for key in ("hot", "quiet", None)
        for time in (None, 3, 4, 20)
    ]

    def get_state_as_of(key, time):
        candidates = [
            state
            for k, t, state in states
            if None not in (key, time, t) and k == key and t <= time
        ]
        return candidates[-1] if candidates else None

    input_dfs = create_df("id int, key string, time int", events), create_df(
        "key string, time int, state string", states
    )
    assert sorted_rows(as_of_join(*input_dfs, "key", "time", "id")) == [
        (*event, get_state_as_of(*event[1:])) for event in events
    ]


@pytest.mark.parametrize(
    "name",
    [
        "base_price_history",
        "discount_allocation",
        "order_status_history",
        "retailer_rfm",
    ],
)
def test_slicing_skewed_groups_does_not_change_reports(
    spark, configure, small_data, name
):
    configure(
        {
            SKEWED_GROUP_SETTING: 2,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    assert_matches_sql(
        getattr(queries, name)(spark, small_data),
        getattr(sql, name.upper()),
        small_data,
    )
