"""Table-level cleaning and type coercion. Every step ignores requested columns that are missing from the table."""

from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tradeloom.functions.numbers import float_to_decimal, parse_decimal
from tradeloom.functions.text import clean_text
from tradeloom.functions.times import to_utc
from tradeloom.operators.dedup import latest_per_key

_FLOATS = (FloatType, DoubleType)


@dataclass(frozen=True)
class CleaningProfile:
    """A table's numeric, timestamp and free-text columns, plus its deduplication key and ordering."""

    numbers: tuple[str, ...] = ()
    times: tuple[str, ...] = ()
    texts: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    last_by: tuple[str, ...] = ()


def clean_table(
    rows: DataFrame, profile: CleaningProfile = CleaningProfile()
) -> DataFrame:
    """Clean column names and values and, if the profile has a key, keep the latest row per key."""
    cleaned = clean_values(rows, profile)
    return (
        latest_per_key(cleaned, profile.key, profile.last_by)
        if profile.key
        else cleaned
    )


def clean_values(rows: DataFrame, profile: CleaningProfile) -> DataFrame:
    """Apply the row-level steps of ``clean_table``, without deduplicating."""
    return (
        normalize_column_names(rows)
        .transform(coerce_numeric, profile.numbers)
        .transform(coerce_utc, profile.times)
        .transform(clean_strings, profile.texts)
        .transform(nan_to_null)
    )


def normalize_column_names(rows: DataFrame) -> DataFrame:
    """Trim and lowercase column names and replace spaces with underscores. Raise ``ValueError`` on collisions."""
    names = [name.strip().lower().replace(" ", "_") for name in rows.columns]
    collisions = [name for name, count in Counter(names).items() if count > 1]
    if collisions:
        raise ValueError(
            f"column names collide once normalised: {', '.join(collisions)}"
        )
    return rows.toDF(*names)


def coerce_numeric(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse string columns as exact decimals, with null for invalid values. Numeric columns are unchanged."""

    def to_numeric(value: Column, kind: DataType) -> Column:
        return (
            value
            if isinstance(kind, NumericType)
            else parse_decimal(value.cast("string"))
        )

    return _convert_columns(rows, columns, to_numeric)


def coerce_utc(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert timestamp, date and string columns to timezone-naive UTC timestamps, with null for invalid values."""
    return _convert_columns(rows, columns, to_utc)


def clean_strings(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim Unicode whitespace and replace placeholder strings with null."""
    return _convert_columns(rows, columns, lambda value, _: clean_text(value))


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column. Infinities are preserved."""
    float_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, _FLOATS)
    ]
    return _convert_columns(
        rows, float_columns, lambda value, _: when(~isnan(value), value)
    )


def conform_types(rows: DataFrame) -> DataFrame:
    """Cast every column to a warehouse type (bigint, decimal, timestamp_ntz, boolean or string) by schema alone."""
    return _convert_columns(rows, rows.columns, _cast_to_warehouse_type)


def _cast_to_warehouse_type(value: Column, kind: DataType) -> Column:
    match kind:
        case DecimalType() | BooleanType():
            return value
        case IntegralType():
            return value.cast("bigint")
        case FloatType() | DoubleType():
            return float_to_decimal(value, kind)
        case TimestampType() | TimestampNTZType():
            return to_utc(value, kind)
        case _:
            return value.cast("string")


def _convert_columns(
    rows: DataFrame,
    columns: Iterable[str],
    convert: Callable[[Column, DataType], Column],
) -> DataFrame:
    selected_columns = set(columns)
    converted = {
        field.name: convert(col(f"`{field.name.replace('`', '``')}`"), field.dataType)
        for field in rows.schema
        if field.name in selected_columns
    }
    return rows.withColumns(converted) if converted else rows
