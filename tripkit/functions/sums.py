"""Exact sums of money and distance columns.

The trip tables store two-decimal amounts as doubles. Summing doubles gives
a result that depends on the order rows arrive in, which differs between
runs and partitionings. Summing them as fixed-scale decimals is exact and
order-free; the result is handed back as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripkit.functions.casting import nan_to_null

# Precision of one value: 18 integer digits before the scale.
_VALUE_PRECISION = 20


def as_fixed(c: Column, scale: int = 2) -> Column:
    """A double as a decimal of the given scale; NaN reads as NULL."""
    return nan_to_null(c).cast(f"decimal({_VALUE_PRECISION},{scale})")


def exact_sum(c: Column, scale: int = 2) -> Column:
    """Exact sum of a two-decimal double column, as a double.

    NULL values are skipped; the sum is NULL when the group has no value.
    """
    return F.sum(as_fixed(c, scale)).cast("double")
