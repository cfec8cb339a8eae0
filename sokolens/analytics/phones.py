"""Used phone price comparisons across cities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sokolens import rules
from sokolens.functions.places import has_known_location
from sokolens.functions.prices import has_real_price
from sokolens.functions.titles import phone_brand
from sokolens.operators.quantiles import (
    listing_count,
    median_price,
    ranked_prices,
    count_by_price,
)
from sokolens.operators.skew import salted_join
from sokolens.session import materialize


def _filter_used_phones(facts: DataFrame) -> DataFrame:
    phones = facts.filter("category = 'phones' AND condition = 'Used'").filter(
        has_real_price() & has_known_location()
    )
    return phones.withColumn("brand", phone_brand("title"))


def _compute_median_prices(phones: DataFrame, *keys: str) -> DataFrame:
    aggregates = listing_count().alias("listing_count"), median_price().alias(
        "median_price_kes"
    )
    return (
        ranked_prices(phones, keys)
        .groupBy(*keys)
        .agg(*aggregates)
        .filter(f"listing_count >= {rules.MIN_GROUP_SIZE}")
    )


def used_phone_prices(facts: DataFrame) -> DataFrame:
    """Compute the median used phone price per brand and city, for groups that meet the minimum size."""
    return _compute_median_prices(_filter_used_phones(facts), "brand", "location")


def phone_city_premiums(facts: DataFrame) -> DataFrame:
    """Compare each city's median used price with the brand's across all known locations, including small ones.

    Returns one row per brand and city. To compare two cities, divide their `price_ratio` values.
    """
    price_counts = materialize(
        count_by_price(_filter_used_phones(facts), ["brand", "location"])
    )
    # Safe to broadcast: at most one row per entry in the brand list.
    brand_medians = F.broadcast(
        _compute_median_prices(price_counts, "brand").toDF(
            "brand", "brand_count", "brand_median_kes"
        )
    )
    city_medians = _compute_median_prices(price_counts, "brand", "location").join(
        brand_medians, "brand"
    )
    return city_medians.withColumn(
        "price_ratio", F.expr("median_price_kes / brand_median_kes")
    )


def phone_city_price_gaps(facts: DataFrame) -> DataFrame:
    """Compute the ratio of each brand's median used prices for every pair of cities.

    The self-join is on per-city medians, so the output is quadratic in the number of cities rather
    than the number of listings. Each brand's comparisons are distributed over several tasks.
    For a large number of locations, use `phone_city_premiums` instead.
    """
    city_medians = materialize(used_phone_prices(facts))
    left, right = (
        city_medians.toDF(
            "brand", f"location_{side}", f"count_{side}", f"median_{side}"
        )
        for side in "ab"
    )
    # Repartition explicitly, since Spark would size tasks by their small input rather than their output.
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        salted_join(
            left.repartition(num_partitions, "brand", "location_a"), right, ["brand"]
        )
        .filter("location_a < location_b")
        .select(
            "brand",
            "location_a",
            "location_b",
            "count_a",
            "count_b",
            "median_a",
            "median_b",
        )
        .withColumn("price_ratio", F.expr("median_a / median_b"))
    )
