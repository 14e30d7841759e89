"""Weekly product demand forecasting by exponential smoothing, with the half-life tuned on the latest known weeks."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, posexplode, when

from tradeloom.functions.numbers import floor_divide, sum_or_zero
from tradeloom.functions.times import micros_between, utc_literal
from tradeloom.workspace import materialize

# Candidate half-lives: the number of weeks after which a sale's weight halves.
HALF_LIVES = (2, 4, 8, 13, 26)

_WEEK_MICROS = timedelta(weeks=1) // timedelta.resolution


def forecast_demand(
    sales: DataFrame,
    origin: datetime,
    weeks: int = 4,
    half_lives: Sequence[float] = HALF_LIVES,
) -> DataFrame:
    """Return weekly forecast and actual quantities from ``origin`` onwards for each product sold before it.

    ``sales`` is the output of ``product_sales``. Sales at or after ``origin`` are used only for the actuals.
    """
    week = floor_divide(
        micros_between(utc_literal(origin), col("ordered_at")), _WEEK_MICROS
    ).alias("week")
    weekly_sales = materialize(
        sales.groupBy("product_id", week).agg(F.sum("quantity").alias("quantity"))
    )
    per_product = weekly_sales.groupBy("product_id").agg(
        _smoothed_level(
            0, select_best_half_life(weekly_sales, weeks, half_lives)
        ).alias("forecast_quantity"),
        array(
            *(_sum_quantity_sold(offset, offset + 1) for offset in range(weeks))
        ).alias("actuals"),
    )
    forecasts = per_product.dropna().select(
        "*", posexplode("actuals").alias("ahead", "actual_quantity")
    )
    week_start = date_add(utc_literal(origin).cast("date"), 7 * col("ahead")).alias(
        "week_start"
    )
    return forecasts.select(
        "product_id", week_start, "actual_quantity", "forecast_quantity"
    )


def select_best_half_life(
    weekly_sales: DataFrame, weeks: int, half_lives: Sequence[float]
) -> float:
    """Return the half-life with the lowest squared error in a backtest over the ``weeks`` before week 0."""
    squared_errors = [
        (_smoothed_level(-weeks, half_life) - _sum_quantity_sold(-weeks, 0) / weeks)
        ** 2
        for half_life in half_lives
    ]
    per_product = weekly_sales.groupBy("product_id").agg(
        array(*squared_errors).alias("misses")
    )
    total_errors = per_product.agg(
        *(sum_or_zero(col("misses")[i]) for i in range(len(squared_errors)))
    ).first()
    return min(zip(total_errors, half_lives))[1]


def _sum_quantity_sold(start_week: int, end_week: int) -> Column:
    return sum_or_zero(
        when(col("week").between(start_week, end_week - 1), col("quantity"))
    )


def _smoothed_level(end_week: int, half_life: float) -> Column:
    """Return a product's smoothed weekly quantity before ``end_week``, or null if it has no earlier sales."""
    decay = 0.5 ** (1 / half_life)
    age = when(col("week") < end_week, end_week - 1 - col("week"))
    # Weeks without sales have no row but count as 0, back to the week before the first sale.
    total_weight = (1 - F.pow(decay, F.max(age) + 2)) / (1 - decay)
    return F.sum(col("quantity") * F.pow(decay, age)) / total_weight
