"""Exact arithmetic on unit counts and weights."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    greatest,
    lit,
    negative,
    when,
)

from tallybook.functions.columns import as_column
from tallybook.schemas import GRAMS, UNITS


def units(value: Column | str) -> Column:
    """Cast a computed unit count to one decimal place."""
    return as_column(value).cast(UNITS.simpleString())


def grams(value: Column | str) -> Column:
    """Cast a computed weight to two decimal places."""
    return as_column(value).cast(GRAMS.simpleString())


def to_hundredths(column_name: str) -> Column:
    """Convert a source column to integer hundredths, which Spark sums much faster than decimals.

    The intermediate cast to double is exact for up to fifteen digits; source values have ten.
    """
    return expr(f"CAST(rint(CAST({column_name} AS double) * 100) AS bigint)")


def from_hundredths(value: Column | str) -> Column:
    """Convert integer hundredths to an exact decimal."""
    return as_column(value) * lit(Decimal("0.01"))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def clamp_non_negative(value: Column | str) -> Column:
    """Replace null and negative values with 0."""
    return greatest(value, lit(0))


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over the rows that satisfy ``condition``. Return 0 if there are no values to sum."""
    if condition is not None:
        value = when(condition, as_column(value))
    return null_to_zero(F.sum(value))


def sum_inflow(delta: Column | str) -> Column:
    """Sum the positive deltas in a group."""
    return total(clamp_non_negative(delta))


def sum_outflow(delta: Column | str) -> Column:
    """Sum the absolute values of the negative deltas in a group."""
    return total(clamp_non_negative(negative(delta)))


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide and round half away from zero. Return null unless the denominator is positive.

    Decimal division already rounds its result, so rounding again can wrongly round up a value just below the
    midpoint. Integer division avoids this double rounding.
    """
    scaled_numerator = F.abs(numerator) * (2 * 10**decimals) + denominator
    quotient = call_function(
        "div", scaled_numerator, when(denominator > 0, denominator * 2)
    )
    return when(numerator < 0, -quotient).otherwise(quotient) * lit(
        Decimal(1).scaleb(-decimals)
    )
