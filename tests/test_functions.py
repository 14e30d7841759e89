"""Unit tests for column expressions. The malformed numbers, timestamps and JSON documents are synthetic."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import DoubleType, FloatType, TimestampType

from tests.shops import at, create_df
from tradeloom.functions import documents, money, numbers, text, times

pytestmark = pytest.mark.usefixtures("spark")


def assert_maps(expression, data_type, cases):
    df = create_df(f"value {data_type}", [(value,) for value in cases])
    assert (
        dict(
            zip(
                cases,
                (result for (result,) in df.select(expression(col("value"))).collect()),
            )
        )
        == cases
    )


def test_clean_text_strips_unicode_whitespace_and_placeholders():
    cases = {
        " None ": None,
        "nan": None,
        " ": None,
        None: None,
        "NaN": "NaN",
        "null": "null",
        "~": "~",
    }
    assert_maps(
        text.clean_text,
        "string",
        {**cases, "　a  b\x1c": "a  b", "​M ": "​M", "à\u0085": "à"},
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text(text.WHITE_SPACE + "naNoe!~é😀​", max_size=8), min_size=20, max_size=60
    )
)
def test_clean_text_matches_python_reference(values):
    assert_maps(
        text.clean_text,
        "string",
        {v: None if v.strip() in ("", "nan", "None") else v.strip() for v in values},
    )


def test_classify_platform_requires_exact_iphone_user_agent():
    cases = {
        "OkHttp/4.9": "android",
        "iPhone": "iphone",
        "iPhone ": "web",
        "Mozilla (iPhone)": "web",
        None: "web",
    }
    assert_maps(text.classify_platform, "string", cases)


def test_missing_path_segments_are_empty():
    cases = {
        "/a": ["", "a", ""],
        "a/b/c/d": ["a", "b", "c"],
        "": ["", "", ""],
        None: [None, None, None],
    }
    assert_maps(lambda path: array(*text.split_levels(path)), "string", cases)


def test_json_text_reads_only_top_level_keys_of_valid_objects():
    present = {
        '{"mode": " card"}': " card",
        '{"mode": "a", "mode": "b"}': "b",
        '{"mode": "\\u00e9"}': "é",
    }
    absent = [
        '{"mode": null}',
        '{"a": {"mode": "x"}}',
        '{"Mode": "x"}',
        '[{"mode": "x"}]',
        "null",
        "",
        None,
    ]
    invalid = [
        '{"mode": "x"',
        '{"mode": "x"} more',
        "{'mode': 'x'}",
        '{"mode": "x",}',
        '{"mode": "x"}}]',
    ]
    invalid += [
        '{"mode":"UPI"},"x":1',
        '{"mode":"a"}},{"body":{"mode":"b"}',
        '{"mode":"a"},{"mode":"b"}',
    ]
    invalid += ['{"mode":"a"}]', '{"mode":"a"},{"mode":"0"}]', '{"mode":"a"},']
    cases = {**present, **dict.fromkeys(absent + invalid)}
    assert_maps(lambda document: documents.json_text(document, "mode"), "string", cases)


def test_json_number_text_preserves_precision():
    present = {
        f'{{"amount" : {number} }}': number
        for number in ("12345678901234567.891", "-1.50", "1E+2", "0")
    }
    present |= {
        '{"amount": "1,200"}': "1,200",
        '{"note": "\\"amount\\": 1,", "amount": 2.0}': "2.0",
    }
    absent = dict.fromkeys(
        ['{"amount": 01}', '{"amount": 1.}', '{"a": {"amount": 1}}', None]
    )
    assert_maps(
        lambda document: documents.json_number_text(document, "amount"),
        "string",
        present | absent,
    )


def test_json_keys_are_distinct_and_top_level():
    cases = {
        '{"a": null, "b": {"c": 1}, "a": 2}': ["a", "b"],
        "{}": [],
        '[{"a": 1}]': None,
        '{"a"': None,
        "3": None,
    }
    assert_maps(documents.json_keys, "string", cases)


def test_parse_decimal_is_exact_and_returns_null_for_invalid_input():
    valid = {
        " 12.5 ": "12.5",
        "1e3": "1000",
        "+.5": "0.5",
        "5.": "5",
        "125e-2": "1.25",
        "-5e-11": "-1e-10",
    }
    zeros = dict.fromkeys(["0e99", "1e-999999999"], 0)
    invalid = dict.fromkeys(
        [
            "",
            "abc",
            "NaN",
            "Infinity",
            "1,200",
            "12 INR",
            "1e28",
            "1e9999",
            "\t1",
            "٣",
            None,
        ]
    )
    cases = {
        **{raw: Decimal(value) for raw, value in valid.items()},
        **zeros,
        **invalid,
    }
    assert_maps(numbers.parse_decimal, "string", cases)


def test_float_to_decimal_uses_shortest_representation():
    cases = {
        0.1: Decimal("0.1"),
        2e23: Decimal("2e23"),
        1e28: None,
        float("inf"): None,
        float("nan"): None,
        None: None,
    }
    assert_maps(
        lambda value: numbers.float_to_decimal(value, DoubleType()), "double", cases
    )
    assert_maps(
        lambda value: numbers.float_to_decimal(value, FloatType()),
        "float",
        {0.1: Decimal("0.1")},
    )


def test_floor_divide_is_exact_beyond_double_precision():
    assert_maps(
        lambda value: numbers.floor_divide(value, 10),
        "bigint",
        {-1: -1, 19: 1, 2**62 + 1: (2**62 + 1) // 10},
    )


def test_parse_money_rounds_half_away_from_zero_without_double_rounding():
    cases = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.00499999999995": Decimal("1.00"),
        "n/a": None,
    }
    assert_maps(money.parse_money, "string", cases)


def test_line_amount_propagates_null_and_gross_total_treats_it_as_zero():
    assert_maps(
        lambda price: money.line_amount(price, lit(3)),
        "bigint",
        {19999: Decimal("599.97"), None: None},
    )
    totals = {5: Decimal("2.55"), None: Decimal("2.50")}
    assert_maps(lambda paid: money.gross_total(paid, lit(250)), "bigint", totals)


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    "corrupt",
    [
        lambda: money.line_amount(lit(10**8), lit(0)),
        lambda: money.line_amount(lit(-(10**7)), lit(10**4)),
        lambda: money.gross_total(lit(10**11 - 1), lit(1)),
        lambda: money.parse_money(lit("999999999.995")),
        lambda: money.parse_money(lit("1e50")),
    ],
)
def test_out_of_range_amounts_raise(spark, configure, corrupt, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(Exception, match="out of range"):
        spark.range(1).select(corrupt()).collect()


def test_parse_utc_converts_offsets_and_returns_null_for_invalid_input():
    valid = {
        "2024-01-01T02:00:00+05:30": at("2023-12-31 20:30"),
        "2024-01-01 02:00:00.25-00:30": at("2024-01-01 02:30:00.25"),
        "2024-03-10 02:30:00Z": at("2024-03-10 02:30"),
        " 2024-02-29 ": at("2024-02-29"),
    }
    invalid = [
        "2023-02-29",
        "2024-01-01 25:00:00",
        "2024-01-01 10:00",
        "2024-01-01Z",
        "2024",
        "junk",
        "",
        None,
    ]
    assert_maps(times.parse_utc, "string", {**valid, **dict.fromkeys(invalid)})


def test_to_utc_converts_timezone_aware_timestamps():
    cases = {datetime(2024, 11, 3, 6, 30, tzinfo=timezone.utc): at("2024-11-03 06:30")}
    assert_maps(lambda value: times.to_utc(value, TimestampType()), "timestamp", cases)


def test_day_after_respects_utc_offset():
    assert_maps(
        times.day_after,
        "timestamp_ntz",
        {"2023-12-31 23:59:59": date(2024, 1, 1), None: None},
    )
    cases = {
        "2023-12-31 18:29:59": date(2024, 1, 1),
        "2023-12-31 18:30:00": date(2024, 1, 2),
    }
    assert_maps(lambda time: times.day_after(time, "+05:30"), "timestamp_ntz", cases)


def test_hour_start_ignores_daylight_saving():
    assert_maps(
        times.hour_start, "timestamp_ntz", {"2024-03-10 02:30": at("2024-03-10 02:00")}
    )


def test_elapsed_time_ignores_daylight_saving():
    cases = {
        "2024-03-10 02:30": 3600 * 10**6,
        "2024-03-10 03:30": 7200 * 10**6,
        "2024-03-10 01:29:59.999999": -1,
    }
    start = times.utc_literal(at("2024-03-10 01:30"))
    assert_maps(lambda end: times.micros_between(start, end), "timestamp_ntz", cases)
