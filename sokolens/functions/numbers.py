"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def to_number(text: Column) -> Column:
    """Parse a decimal string as a double, or return null. A plain cast would also accept `12d` and `NaN`."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def round_to(value: Column, places: int) -> Column:
    """Round half away from zero, based on the double's shortest decimal representation.

    Scaling by a power of ten first would push some exact ties, such as 0.575, just below the midpoint.
    """
    return F.round(value, places)


def percent(part: Column, total: Column, places: int) -> Column:
    """Return `part` as a rounded percentage of `total`, or null when `total` is zero."""
    return round_to(F.try_divide(part * 100.0, total), places)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))
