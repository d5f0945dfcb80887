"""Column expressions for flight performance measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, rint, try_divide, when

from sunward.vocabulary import PUNCTUAL_LABELS

KG_PER_TONNE = 1000
COMPARISON_DECIMALS = 6


def co2_kg_per_seat() -> Column:
    """Return estimated CO2 per seat in kg, or null if either input is null or the seat count is 0."""
    return try_divide("estimated_co2_total_tonnes", "seats") * KG_PER_TONNE


def is_punctual() -> Column:
    """Return whether a status message reports an early or on-time arrival, or null if unknown."""
    return col("arrival_actual_ingate_timeliness").isin(*PUNCTUAL_LABELS)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return try_divide(numerator, denominator) * 100


def percent_true(condition: Column) -> Column:
    """Aggregate function: return the percentage of rows where `condition` is true, ignoring nulls."""
    return percent(count_if(condition), count(condition))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate function: return the weighted mean of the non-null values."""
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def round_for_comparison(value: Column | str) -> Column:
    """Round a measure to six decimals so that summation order cannot affect a ranking.

    Uses floating-point arithmetic because `F.round` would allocate a `BigDecimal` for every row.
    """
    column = col(value) if isinstance(value, str) else value
    return rint(column * 10**COMPARISON_DECIMALS) / 10**COMPARISON_DECIMALS
