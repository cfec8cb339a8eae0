"""Expressions that classify an item's condition as new or used."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sokolens import rules
from sokolens.functions.text import strip


def standard_condition(text: Column) -> Column:
    """Normalize the text to `New` or `Used`, ignoring case and surrounding whitespace; otherwise `N/A`."""
    normalized = F.lower(strip(text))
    return (
        F.when(text.isin(*rules.CONDITIONS), text)
        .when(normalized == "new", "New")
        .when(normalized == "used", "Used")
        .otherwise("N/A")
    )


def condition_from_attributes(values: Column) -> Column:
    """Return `New` or `Used` from the first attribute value equal to either (ignoring case), else `N/A`."""
    matches = F.filter(values, lambda value: F.lower(value).isin("new", "used"))
    return F.coalesce(F.initcap(F.get(matches, 0)), F.lit("N/A"))
