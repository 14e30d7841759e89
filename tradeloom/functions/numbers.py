"""Column expressions for converting numeric strings and floating-point values to exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    format_string,
    lit,
    pmod,
    when,
)
from pyspark.sql.types import DataType, DoubleType

_NUMBER_PATTERN = r"\A *[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"


def is_number(text: Column) -> Column:
    """Return whether a string is a number in decimal or scientific notation, ignoring surrounding spaces."""
    return text.rlike(_NUMBER_PATTERN)


def parse_decimal(text: Column, scale: int = 10) -> Column:
    """Parse a string as ``decimal(38, scale)``, rounding half away from zero; null on invalid input or overflow."""
    # The cast cannot handle extreme exponents such as 0e99 or 1e-999999999, so replace negligible values with "0".
    is_negligible = F.abs(text.try_cast("double")) < 10.0 ** -(scale + 1)
    return when(is_number(text), when(is_negligible, "0").otherwise(text)).try_cast(
        f"decimal(38,{scale})"
    )


def float_to_decimal(value: Column, float_type: DataType, scale: int = 10) -> Column:
    """Convert a float to ``decimal(38, scale)`` via its shortest round-trip string; null if non-finite or too large."""
    min_digits, max_digits = (15, 17) if isinstance(float_type, DoubleType) else (6, 9)
    # Before Java 19, some large values are formatted with extra digits: 2e23 becomes 1.9999999999999998E23.
    candidates = [
        format_string(f"%.{digits - 1}e", value)
        for digits in range(min_digits, max_digits + 1)
    ]
    round_trip_candidates = [
        when(text.try_cast(float_type) == value, text) for text in candidates
    ]
    shortest_if_large = when(
        F.abs(value) >= 10.0**min_digits, coalesce(*round_trip_candidates)
    )
    return coalesce(shortest_if_large, value.cast("string")).try_cast(
        f"decimal(38,{scale})"
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning zero if the group has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide integers without converting to floating point."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))
