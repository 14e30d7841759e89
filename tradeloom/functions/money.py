"""Exact money arithmetic. The source uses minor units (hundredths); the warehouse uses major units with scale 2."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when

from tradeloom.functions.numbers import is_number, parse_decimal, sum_or_zero

MONEY = "decimal(20,2)"
FACT_AMOUNT = "decimal(11,2)"

# Magnitudes at or above these limits are treated as corrupt. Unit prices are in minor units, amounts in major units.
UNIT_PRICE_LIMIT = 10**8
AMOUNT_LIMIT = 10**9


def minor_to_major(minor_units: Column) -> Column:
    """Convert minor currency units (hundredths) to major units."""
    return (minor_units.cast("decimal(20,0)") * Decimal("0.01")).cast(MONEY)


def sum_money(amount: Column | str) -> Column:
    """Sum amounts that are already in major units, treating nulls as zero."""
    return sum_or_zero(amount).cast(MONEY)


def round_money(amount: Column) -> Column:
    """Round to two decimal places, half away from zero. Fails the job if the magnitude reaches ``AMOUNT_LIMIT``."""
    return _enforce_limit(F.round(amount, 2), AMOUNT_LIMIT, "amount").cast(FACT_AMOUNT)


def parse_money(text: Column) -> Column:
    """Text as for ``round_money``, rounded in one step so that 1.00499999999995 stays 1.00; null if no number."""
    overflow_error = when(is_number(text), _raise_out_of_range(text, "amount"))
    return round_money(coalesce(parse_decimal(text, scale=2), overflow_error))


def line_amount(unit_price: Column, quantity: Column) -> Column:
    """Return an order line's amount in major units, or null if either input is null."""
    validated_price = _enforce_limit(unit_price, UNIT_PRICE_LIMIT, "unit price")
    return _to_fact_amount(validated_price.cast("bigint") * quantity)


def is_corrupt_line(unit_price: Column, quantity: Column) -> Column:
    """Return whether ``line_amount`` would raise an out-of-range error."""
    is_price_out_of_range = ~unit_price.between(
        1 - UNIT_PRICE_LIMIT, UNIT_PRICE_LIMIT - 1
    )
    is_amount_out_of_range = (
        F.abs(unit_price.cast("decimal(20,0)") * quantity) >= AMOUNT_LIMIT * 100
    )
    return coalesce(is_price_out_of_range | is_amount_out_of_range, lit(False))


def gross_total(paid: Column, discount: Column) -> Column:
    """Return the order total before its loyalty discount in major units, treating nulls as zero."""
    return _to_fact_amount(coalesce(paid, lit(0)) + coalesce(discount, lit(0)))


def _to_fact_amount(minor_units: Column) -> Column:
    return minor_to_major(
        _enforce_limit(minor_units, AMOUNT_LIMIT * 100, "amount in hundredths")
    ).cast(FACT_AMOUNT)


def _enforce_limit(value: Column, limit: int, label: str) -> Column:
    return when(F.abs(value) >= limit, _raise_out_of_range(value, label)).otherwise(
        value
    )


def _raise_out_of_range(value: Column, label: str) -> Column:
    return raise_error(concat(lit(f"{label} out of range: "), value.cast("string")))
