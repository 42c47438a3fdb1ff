"""Numeric column expressions that propagate nulls."""

import math
import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    nanvl,
    rint,
    try_divide,
    when,
)

# Values whose range is below this threshold are treated as constant.
MIN_SCALING_RANGE = 1e-9


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return when(F.abs(value) < math.inf, value)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip ``value`` to a range, preserving nulls. ``least`` and ``greatest`` alone would replace null with a bound."""
    return when(value.isNotNull(), least(greatest(value, lit(lower)), lit(upper)))


def min_max_scaled(value: Column, lower: Column, upper: Column) -> Column:
    """Min-max scale ``value`` so the bounds map to 0 and 1. Return 0 for every row if the bounds are equal."""
    value_range = upper - lower
    return when(value_range < MIN_SCALING_RANGE, 0.0).otherwise(
        (value - lower) / value_range
    )


def weighted_score(
    weights: Mapping[str, float], factors: Mapping[str, Column]
) -> Column:
    """Return the weighted sum of the factors clipped to [0, 1], or null if any factor is null."""
    weighted_sum = reduce(
        operator.add, (factors[name] * weight for name, weight in weights.items())
    )
    return clip(nanvl(weighted_sum, lit(None)), 0.0, 1.0)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even on the scaled double to match NumPy. ``bround`` uses decimal arithmetic instead."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def round_to_int(value: Column) -> Column:
    """Round half to even and cast to int, returning null on overflow."""
    return rint(value).try_cast("int")


def weighted_mean(value: str, weight: str) -> Column:
    """Aggregate the group means in column ``value`` into a mean weighted by the group sizes in column ``weight``."""
    return try_divide(F.sum(col(value) * col(weight)), F.sum(weight))
