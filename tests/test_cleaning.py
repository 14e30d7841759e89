from datetime import date
from decimal import Decimal

import pytest

from tests.compare import sorted_rows
from tests.shops import at, create_df
from tradeloom.operators.cleaning import (
    CleaningProfile,
    clean_table,
    conform_types,
    normalize_column_names,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_replaces_each_inner_space_in_column_names_with_underscore():
    df = create_df("a int, b int", []).toDF(" Order  Date ", "Price.Net")
    assert normalize_column_names(df).columns == ["order__date", "price.net"]


def test_rejects_column_names_that_collide_after_normalization():
    with pytest.raises(ValueError, match="unit_price"):
        clean_table(create_df("a int, b int", []).toDF("Unit Price", "unit_price"))


def test_cleaning_without_profile_only_normalizes_column_names_and_nan():
    df = create_df(
        "a string, b double", [(" nan", float("nan")), ("", float("inf"))]
    ).toDF("Text", "Net.Weight")
    assert sorted_rows(clean_table(df)) == [("", float("inf")), (" nan", None)]


def test_profile_cleans_configured_columns_and_keeps_latest_row_per_key():
    profile = CleaningProfile(
        ("amount", "absent"), ("seen",), ("name",), key=("key",), last_by=("version",)
    )
    df = create_df(
        "key int, version int, amount string, seen string, name string, note string",
        [
            (None, 1, "1", None, "old", None),
            (None, 2, "2e1", "2024-01-01T02:00:00+02:00", " new ", " kept "),
            (1, 1, "many", "soon", "None", "None"),
        ],
    )
    cleaned = clean_table(df, profile)
    assert sorted_rows(cleaned) == [
        (None, 2, 20, at("2024-01-01"), "new", " kept "),
        (1, 1, None, None, None, "None"),
    ]
    assert sorted_rows(clean_table(cleaned, profile)) == sorted_rows(cleaned)


def test_conformed_types_depend_on_schema_not_values():
    schema = "a tinyint, b float, c decimal(5,1), d boolean, e date, f array<int>, g timestamp_ntz"
    conformed = conform_types(
        create_df(
            schema,
            [(None, 0.1, Decimal("1.5"), True, date(2024, 1, 2), [1], "2024-01-02")],
        )
    )
    expected_types = [
        "bigint",
        "decimal(38,10)",
        "decimal(5,1)",
        "boolean",
        "string",
        "string",
        "timestamp_ntz",
    ]
    assert [dtype for _, dtype in conformed.dtypes] == expected_types
    assert sorted_rows(conformed) == [
        (
            None,
            Decimal("0.1"),
            Decimal("1.5"),
            True,
            "2024-01-02",
            "[1]",
            at("2024-01-02"),
        )
    ]
