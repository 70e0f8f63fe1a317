"""Arithmetic on quantities and monetary amounts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

MONEY_DECIMALS = 4


def is_finite(number: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark sorts above infinity. Nulls propagate."""
    return (number > -math.inf) & (number < math.inf)


def is_positive(number: Column) -> Column:
    """Return whether the number is finite and greater than 0."""
    return (number > 0) & (number < math.inf)


def finite_or_zero(number: Column) -> Column:
    """Replace null, NaN and infinite values with 0 so they do not affect a sum."""
    return when(is_finite(number), number).otherwise(0.0)


def sum_or_zero(number: Column | str) -> Column:
    """Sum the column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(number), lit(0))


def line_revenue() -> Column:
    """Compute quantity times unit price. Returned items yield negative revenue."""
    return col("amount") * col("price")


def round_money(number: Column | str) -> Column:
    """Round to four decimals, with ties away from zero. This also removes floating-point noise from sums."""
    return F.round(number, MONEY_DECIMALS)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as floats: a zero divisor gives infinity with the numerator's sign, or NaN for 0/0."""
    return when(denominator == 0, numerator * math.inf).otherwise(
        numerator / denominator
    )
