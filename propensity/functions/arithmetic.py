"""Arithmetic expressions that are exact for counts and return null on division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, exp, lit, nullif


def floor_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``floor(numerator / denominator)`` for two counts."""
    return call_function("div", numerator, nullif(denominator, lit(0)))


def ceil_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``ceil(numerator / denominator)`` for two counts."""
    return floor_ratio(numerator + denominator - 1, denominator)


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Round the ratio half to even, using integer arithmetic to avoid floating-point error."""
    scaled = numerator * 10**decimals
    quotient = floor_ratio(scaled, denominator)
    twice_rem = 2 * (scaled - quotient * denominator)
    round_up = (twice_rem > denominator) | (
        (twice_rem == denominator) & (quotient % 2 == 1)
    )
    return (quotient + round_up.cast("long")) / 10**decimals


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))
