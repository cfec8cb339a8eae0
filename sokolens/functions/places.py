"""Expressions that map seller-entered regions to cities."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from sokolens import rules
from sokolens.functions.text import (
    first_matching_label,
    is_not_blank,
    strip,
    title_case,
)


def extract_locality(region: Column | str) -> Column:
    """Extract the most specific part of a region: the text before the first comma."""
    return strip(F.substring_index(region, ",", 1))


def normalize_location(
    region: Column | str, places: Mapping[str, str] = rules.PLACES
) -> Column:
    """Map a region to its city, falling back to its title-cased locality, or `Unknown` if blank."""
    location = F.coalesce(
        first_matching_label(region, places), title_case(extract_locality(region))
    )
    return F.when(is_not_blank(region), location).otherwise(rules.UNKNOWN_LOCATION)


def has_known_location() -> Column:
    """Check whether a listing's `location` is neither null nor `Unknown`."""
    return F.col("location") != rules.UNKNOWN_LOCATION
