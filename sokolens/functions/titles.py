"""Expressions that extract item attributes from listing titles: make, brand, model, year and bedrooms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sokolens import rules
from sokolens.functions.text import (
    NOT_SPACE,
    SPACE,
    WORD_CHARACTERS,
    first_matching_label,
    title_case,
)

_MODEL_YEAR_PATTERN = (
    rf"(?:\A|[^{WORD_CHARACTERS}])(19[89][0-9]|20[012][0-9])(?![{WORD_CHARACTERS}])"
)
_BEDROOM_COUNT_PATTERN = r"(?<![0-9])([0-9]{1,2})[ -]?(?:bdrm|bed|br)"


def car_make(title: Column | str) -> Column:
    """Return the car make used for grouping in the make mart, or `Other`."""
    return F.coalesce(
        first_matching_label(title, rules.CAR_MAKES), F.lit(rules.OTHER_LABEL)
    )


def extended_car_make(title: Column | str) -> Column:
    """Return the make from the extended list, falling back to the title's first word, or `Unknown` if blank."""
    first_word = title_case(F.regexp_substr(title, F.lit(f"{NOT_SPACE}+")))
    return F.coalesce(
        first_matching_label(title, rules.EXTENDED_CAR_MAKES),
        first_word,
        F.lit("Unknown"),
    )


def phone_brand(title: Column | str) -> Column:
    """Return the brand used for grouping in the phones report, or `Other`."""
    return F.coalesce(
        first_matching_label(title, rules.PHONE_BRANDS), F.lit(rules.OTHER_LABEL)
    )


def extended_phone_brand(title: Column | str) -> Column:
    """Return the brand from the extended list, or `Other`."""
    return F.coalesce(
        first_matching_label(title, rules.EXTENDED_PHONE_BRANDS),
        F.lit(rules.OTHER_LABEL),
    )


def market_segment(category: Column, title: Column | str) -> Column:
    """Return the segment for price comparisons: the make for cars, the brand for phones, otherwise `All`."""
    label = F.when(category == "cars", car_make(title)).when(
        category == "phones", phone_brand(title)
    )
    return label.otherwise("All")


def car_model(title: Column | str) -> Column:
    """Extract the lowercase word after the make, keeping only letters and digits; empty or null if absent."""
    matched_make = first_matching_label(title, {name: name for name in rules.CAR_MAKES})
    after_make = F.get(F.split(F.lower(title), matched_make, F.lit(2)), 1)
    next_word = F.regexp_extract(
        after_make, rf"\A{NOT_SPACE}*+{SPACE}++({NOT_SPACE}+)", 1
    )
    return F.regexp_replace(next_word, f"[^{WORD_CHARACTERS}]", "")


def phone_model(title: Column | str) -> Column:
    """Extract the lowercase word after the brand and any sub-brand, as in `Xiaomi Redmi Note`; empty if absent."""
    brand_pattern = "|".join(rules.EXTENDED_PHONE_BRANDS)
    return F.regexp_extract(
        F.lower(title), rf"\b(?:(?:{brand_pattern}){SPACE}+)++([{WORD_CHARACTERS}]+)", 1
    )


def extract_storage_gb(title: Column | str) -> Column:
    """Extract the first size in gigabytes, or null if absent."""
    return F.regexp_extract(title, rf"(?i)\b([0-9]{{1,4}}){SPACE}*gb\b", 1).try_cast(
        "int"
    )


def extract_estate(title: Column | str) -> Column:
    """Extract the lowercase word after "in", as in `Studio in Karen`; empty if absent."""
    return F.regexp_extract(F.lower(title), rf"\bin{SPACE}+([{WORD_CHARACTERS}]+)", 1)


def model_year(title: Column | str) -> Column:
    """Extract the first standalone year from 1980 to 2029, or null if absent."""
    return F.regexp_extract(title, _MODEL_YEAR_PATTERN, 1).try_cast("int")


def bedrooms(title: Column | str) -> Column:
    """Extract the bedroom count, as in `2bdrm` or `3 Bedroom`; 0 for a studio or bedsitter, otherwise null."""
    lowercased = F.lower(title)
    bedroom_count = F.regexp_extract(lowercased, _BEDROOM_COUNT_PATTERN, 1).try_cast(
        "int"
    )
    return F.coalesce(bedroom_count, F.when(lowercased.rlike("studio|bedsitter"), 0))
