"""Lenient number parsing, null handling and rounding."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, rint, try_divide, when

_NUMBER_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark would otherwise sort NaN above every number and propagate it through sums."""
    return nanvl(value, lit(None))


def is_finite(value: Column | str) -> Column:
    """Check that the value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) <= sys.float_info.max


def finite(value: Column) -> Column:
    """Replace non-finite values with null."""
    return when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces. Return null if invalid."""
    return when(text.rlike(_NUMBER_PATTERN), finite(text.try_cast("double")))


def parse_count(text: Column) -> Column:
    """Parse a number and truncate it toward zero. Return 0 if it is invalid or overflows a 64-bit integer."""
    as_double = text.try_cast("double")
    as_long = coalesce(
        text.try_cast("long"), when(F.abs(as_double) < 2.0**63, as_double.cast("long"))
    )
    return coalesce(when(text.rlike(_NUMBER_PATTERN), as_long), lit(0))


def or_zero(value: Column | str) -> Column:
    """Replace null with zero, preserving the data type."""
    return coalesce(value, lit(0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to [low, high]. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def to_hundredths(value: Column) -> Column:
    """Scale by 100 and round half to even, so that sums are exact in any order."""
    return rint(value * 100)


def round2(value: Column) -> Column:
    """Round to two decimal places by scaling, rounding half to even and scaling back.

    Spark's ``round`` and ``bround`` use the decimal representation instead, and break ties differently.
    """
    return to_hundredths(value) / 100


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of the group's non-null values, as an aggregate expression."""
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def varies(value: Column | str) -> Column:
    """Check whether a group has multiple distinct values. This aggregate is exact, unlike a zero-variance test."""
    return F.min(value) < F.max(value)
