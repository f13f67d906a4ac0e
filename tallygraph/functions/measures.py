"""Numeric column expressions shared by several operators."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(28,2)"
WIDE_INTEGER_TYPE = "decimal(38,0)"


def is_finite(column: str) -> Column:
    """Return false for NaN and infinities. Spark orders NaN above infinity; both predicates push down to Parquet."""
    return (F.col(column) > -math.inf) & (F.col(column) < math.inf)


def normalize_negative_zero(column: str) -> Column:
    """Convert -0.0 to 0.0. They compare equal, but differ as streaming state keys, which are compared bytewise."""
    return F.col(column) + 0.0


def to_fahrenheit(tenths_celsius: Column) -> Column:
    """Convert tenths of a degree Celsius to degrees Fahrenheit."""
    return tenths_celsius * 0.18 + 32


def truncating_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, truncating toward zero: -7 divided by 2 is -3."""
    return F.call_function("div", dividend, divisor)


def fast_round(value: Column, decimals: int) -> Column:
    """Round a double using float arithmetic. Spark's ``round`` converts via decimal strings, which is slow at scale."""
    return F.rint(value * 10.0**decimals) / 10.0**decimals


def cosine(xy: Column, xx: Column, yy: Column) -> Column:
    """Compute cosine similarity from the dot product and squared norms. Return 0 if either norm is zero."""
    return F.coalesce(F.try_divide(xy, F.sqrt(xx) * F.sqrt(yy)), F.lit(0.0))


def dot_product(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two array columns."""
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def has_same_last_digit(left: str, right: str) -> Column:
    """Check whether two ids end in the same decimal digit. Gives a deterministic 10% holdout of all pairs."""
    return F.abs(F.col(left) % 10) == F.abs(F.col(right) % 10)
