"""Deterministic rounding that matches exact decimal arithmetic.

The low-order bits of a sum of doubles depend on the order in which partitions are combined. That floating-point
error could break ties differently between runs, so a value that matches a tie to seven extra decimal places is
treated as a tie. Plain arithmetic is also much faster than Spark's rounding, which converts via decimal strings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NOISE_SCALE = 1e7


def remove_float_noise(value: Column) -> Column:
    """Round away floating-point error before comparing `value` with a threshold or truncating it."""
    return F.rint(value * _NOISE_SCALE) / _NOISE_SCALE


def round_half_up(value: Column, digits: int = 0) -> Column:
    """Round to `digits` decimal places, with ties away from zero."""
    return (
        value * 10.0**digits + F.signum(value) * (0.5 + 0.5 / _NOISE_SCALE)
    ).try_cast("long") / 10**digits


def round_half_even(value: Column, digits: int = 0) -> Column:
    """Round to `digits` decimal places, with ties to even. Never returns -0.0."""
    return F.rint(remove_float_noise(value * 10.0**digits)) / 10**digits + 0.0


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))
