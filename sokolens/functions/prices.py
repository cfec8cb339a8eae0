"""Expressions that parse and classify asking prices."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from sokolens import rules
from sokolens.functions.numbers import to_number
from sokolens.functions.text import SPACE, strip


def parse_price(displayed: Column | str) -> Column:
    """Shillings from a price as the site shows it, such as `KSh 25,000 / month`.

    A phrase like "negotiable" gives null even beside a number, "free" gives 0 and a range gives its
    lower end. Suffixes such as K and M are ignored.
    """
    text = F.lower(strip(displayed))
    amount = text
    for currency_mark in rules.CURRENCY_MARKS:
        amount = F.regexp_replace(amount, rf"{currency_mark}\.?{SPACE}*", "")
    amount = F.regexp_replace(amount, r"(?s),|[/-].*", "")
    return (
        F.when(text.rlike("|".join(map(re.escape, rules.NO_PRICE_PHRASES))), None)
        .when(text == "free", 0.0)
        .otherwise(
            F.regexp_extract(amount, r"[0-9]+(?:\.[0-9]+)?", 0).try_cast("double")
        )
    )


def parse_asking_price(value: Column, displayed: Column) -> Column:
    """Parse the advert's price value, using the displayed text only if the value is non-null but not numeric."""
    return F.when(
        value.isNotNull(), F.coalesce(to_number(strip(value)), parse_price(displayed))
    )


def price_source(value: Column) -> Column:
    """Return the source that `parse_asking_price` uses: `value`, `view` or `none`."""
    return (
        F.when(value.isNull(), "none")
        .when(to_number(strip(value)).isNull(), "view")
        .otherwise("value")
    )


def price_tier(
    price: Column,
    category: Column,
    bounds: Mapping[str, tuple[float, float]] = rules.TIER_BOUNDS,
    default_bounds: tuple[float, float] = rules.DEFAULT_TIER_BOUNDS,
) -> Column:
    """Classify a price as `budget`, `mid` or `premium` by its category's inclusive bounds; `unknown` if null."""

    def get_upper_bound(tier_index: int) -> Column:
        category_bounds = (
            F.when(category == name, limits[tier_index])
            for name, limits in bounds.items()
        )
        return F.coalesce(*category_bounds, F.lit(default_bounds[tier_index]))

    return (
        F.when(price.isNull(), "unknown")
        .when(price <= get_upper_bound(0), "budget")
        .when(price <= get_upper_bound(1), "mid")
        .otherwise("premium")
    )


def has_real_price() -> Column:
    """Check whether a listing's `price_kes` is at least `MIN_REAL_PRICE`. Lower prices are placeholders."""
    return F.col("price_kes") >= rules.MIN_REAL_PRICE
