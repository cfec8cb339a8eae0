"""Tag facts with the car make or phone brand extracted from their title."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sokolens.functions import titles


def tag_car_makes(facts: DataFrame, extended: bool = False) -> DataFrame:
    """Tag each car fact with its `make`, using the mart's make list or the extended list."""
    make = titles.extended_car_make("title") if extended else titles.car_make("title")
    return facts.filter("category = 'cars'").select(
        "listing_url", "scrape_date", "title", make.alias("make")
    )


def tag_phone_brands(facts: DataFrame, extended: bool = False) -> DataFrame:
    """Tag each phone fact with its `brand`, using the report's brand list or the extended list."""
    brand = (
        titles.extended_phone_brand("title")
        if extended
        else titles.phone_brand("title")
    )
    phones = facts.filter("category = 'phones'")
    return phones.select("listing_url", "scrape_date", "title", brand.alias("brand"))
