"""Numeric column helpers for rounding, safe division and null handling."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bound on the relative error from converting a decimal to a double and scaling it.
SCALING_ERROR = 1e-15


def round_to(value: Column, places: int) -> Column:
    """Round a double by its decimal representation, with ties away from zero: 1.005 becomes 1.01.

    ``F.round`` does this through a string conversion, which is slow on hourly data. It is only used
    as a fallback for values too close to a tie to resolve with floating-point arithmetic.
    """
    scale = 10.0**places
    scaled = value * scale
    nearest = F.rint(scaled)
    is_unambiguous = F.abs(scaled - nearest) + SCALING_ERROR * F.abs(scaled) < 0.5
    # Adding zero normalizes -0.0 to 0.0.
    return (
        F.when(is_unambiguous, nearest / scale).otherwise(F.round(value, places)) + 0.0
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning null for a zero denominator so that one empty zone cannot fail a monthly run."""
    return F.try_divide(numerator, denominator)


def or_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return F.coalesce(amount, F.lit(0))


def coalesce_to_one(factor: Column | str) -> Column:
    """Replace a null factor with 1."""
    return F.coalesce(factor, F.lit(1))


def sum_non_null(*amounts: Column | str) -> Column:
    """Sum amounts row-wise with SQL ``SUM`` semantics: ignore nulls, and return null if all are null."""
    return F.when(F.coalesce(*amounts).isNotNull(), reduce(add, map(or_zero, amounts)))
