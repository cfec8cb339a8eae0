"""Rental prices by bedroom count and by estate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sokolens.functions.places import has_known_location, extract_locality
from sokolens.functions.prices import has_real_price
from sokolens.functions.titles import bedrooms
from sokolens.operators.quantiles import (
    listing_count,
    median_price,
    price_quantile,
    rank_price_counts,
    ranked_prices,
    count_by_price,
)
from sokolens.operators.skew import salted_join
from sokolens.session import materialize


def _filter_rentals(listings: DataFrame) -> DataFrame:
    return listings.filter(
        (F.col("category") == "property") & has_real_price() & has_known_location()
    )


def rent_by_bedrooms(adverts: DataFrame) -> DataFrame:
    """Compute rent quartiles per city and bedroom count, for rentals whose title states their size."""
    keys = ["location", "bedrooms"]
    rentals = (
        _filter_rentals(adverts)
        .withColumn("bedrooms", bedrooms("title"))
        .filter("bedrooms IS NOT NULL")
    )
    return (
        ranked_prices(rentals, keys)
        .groupBy(*keys)
        .agg(
            listing_count().alias("advert_count"),
            price_quantile(0.25).alias("q1_rent_kes"),
            price_quantile(0.5).alias("median_rent_kes"),
            price_quantile(0.75).alias("q3_rent_kes"),
        )
    )


def estate_rent_premiums(listings: DataFrame) -> DataFrame:
    """Compare each estate's median rent with its city's, and rank it within the city. Ties share a rank.

    The input must include `region_name`, since `location` only identifies the city.
    """
    keys = ["location", "estate"]
    rentals = (
        _filter_rentals(listings)
        .withColumn("estate", F.lower(extract_locality("region_name")))
        .filter("estate != ''")
    )
    price_counts = materialize(count_by_price(rentals, keys))
    estate_medians = materialize(
        rank_price_counts(price_counts, keys)
        .groupBy(*keys)
        .agg(listing_count().alias("listing_count"), median_price().alias("price_kes"))
    )
    city_medians = (
        rank_price_counts(price_counts, ["location"])
        .groupBy("location")
        .agg(median_price().alias("city_median_kes"))
    )
    ranked_medians = salted_join(
        ranked_prices(estate_medians, ["location"]), city_medians, ["location"]
    )
    return salted_join(
        estate_medians, ranked_medians, ["location", "price_kes"]
    ).selectExpr(
        *keys,
        "listing_count",
        "price_kes AS median_rent_kes",
        "city_median_kes",
        "price_kes / city_median_kes AS premium_ratio",
        "priced - below - listings + 1 AS estate_rank",
    )
