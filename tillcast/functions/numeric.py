"""Column arithmetic that keeps NULL semantics and matches report rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL for a NULL operand or a zero divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Scale by ``10**digits``, round to the nearest integer with halves to even, scale back.

    This is the rounding of a double mean in the reports: 0.125 gives 0.12
    and 1.015 gives 1.01, because the scaled double is what gets rounded.
    """
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)
