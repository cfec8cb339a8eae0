"""Build the three data marts. Counts are in listing-days, and prices are rounded to two decimal places.

Each mart gives the same result whether computed from raw or pre-aggregated facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sokolens import rules
from sokolens.functions.numbers import percent, round_to
from sokolens.functions.places import has_known_location
from sokolens.functions.titles import car_make
from sokolens.operators.quantiles import (
    listing_count,
    mean_price,
    median_price,
    rank_price_counts,
    ranked_prices,
    count_by_price,
)

TOP_MAKES = 20


def price_aggregates(*stats: str, places: int) -> list[Column]:
    """Return rounded `<stat>_price_kes` aggregates over ranked price counts. Supports avg, median, min and max."""
    agg_exprs = {
        "avg": mean_price(),
        "median": median_price(),
        "min": F.min("price_kes"),
        "max": F.max("price_kes"),
    }
    return [
        round_to(agg_exprs[stat], places).alias(f"{stat}_price_kes") for stat in stats
    ]


def condition_count(condition: str) -> Column:
    """Return an aggregate counting the listings with `condition`. Expects price counts grouped by condition."""
    return listing_count(F.col("condition") == condition)


def _make(facts: DataFrame) -> Column:
    return (
        F.col("make")
        if "make" in facts.columns
        else F.when(F.col("category") == "cars", car_make("title"))
    )


def aggregate_facts(facts: DataFrame) -> DataFrame:
    """Pre-aggregate facts into daily counts, grouped by every column that the marts and model checks use.

    Non-null ids, titles and URLs are replaced with empty strings, preserving only whether they are null.
    """
    dimensions = [
        "scrape_date",
        "category",
        "location",
        "condition",
        "price_category",
        _make(facts).alias("make"),
    ]
    masked_cols = [
        F.when(F.isnotnull(name), "").alias(name)
        for name in ("listing_id", "title", "listing_url")
    ]
    return count_by_price(facts, [*dimensions, *masked_cols])


def daily_counts(digest: DataFrame) -> DataFrame:
    """Roll up pre-aggregated facts across price, location and condition.

    This leaves a few dozen rows per day, which is enough for the model checks.
    """
    keys = digest.drop("price_kes", "location", "condition", "listings").columns
    return digest.groupBy(*keys).agg(F.sum("listings").alias("listings"))


def tally_markets(facts: DataFrame) -> DataFrame:
    """Count listings by category, location, make and price.

    Accepts raw or pre-aggregated facts. Additional days add few new rows.
    """
    return count_by_price(
        facts, ["category", "location", _make(facts).alias("make")]
    ).filter("listings != 0")


def cars_by_make(facts: DataFrame, top: int = TOP_MAKES) -> DataFrame:
    """Return the most listed makes with price statistics. Unpriced cars are counted, and `Other` is ranked too."""
    cars_df = facts.filter("category = 'cars'").withColumn("make", _make(facts))
    makes_df = (
        ranked_prices(cars_df, ["make"], F.max("scrape_date").alias("scrape_date"))
        .groupBy("make")
        .agg(
            listing_count().alias("listing_count"),
            *price_aggregates("avg", "median", "min", "max", places=2),
            F.max("scrape_date").alias("latest_scrape_date"),
        )
    )
    # There is at most one row per entry in the make list, so an unpartitioned window is safe.
    rank = (
        F.row_number()
        .over(Window.orderBy(F.desc("listing_count"), "make"))
        .cast("bigint")
    )
    return makes_df.withColumn("rank", rank).filter(F.col("rank") <= top)


def category_volume(facts: DataFrame) -> DataFrame:
    """Return listing counts, price statistics and the new/used breakdown per category and day."""
    keys = ["category", "scrape_date"]
    new_count = condition_count("New")
    used_count = condition_count("Used")
    return (
        rank_price_counts(count_by_price(facts, [*keys, "condition"]), keys)
        .groupBy(*keys)
        .agg(
            listing_count().alias("listing_count"),
            *price_aggregates("avg", "median", places=2),
            new_count.alias("new_count"),
            used_count.alias("used_count"),
            condition_count("N/A").alias("unknown_count"),
            percent(new_count, new_count + used_count, places=2).alias("pct_new"),
        )
    )


def price_by_location(
    facts: DataFrame, min_listings: int = rules.MIN_GROUP_SIZE
) -> DataFrame:
    """Return price statistics for each category and known location with at least `min_listings` priced facts."""
    keys = ["category", "location"]
    return (
        ranked_prices(
            facts.filter("price_kes IS NOT NULL").filter(has_known_location()), keys
        )
        .groupBy(*keys)
        .agg(
            listing_count().alias("listing_count"),
            *price_aggregates("avg", "median", "min", "max", places=2),
        )
        .filter(F.col("listing_count") >= min_listings)
    )


MARTS = {
    "mart_cars_by_make": cars_by_make,
    "mart_category_volume": category_volume,
    "mart_price_by_location": price_by_location,
}
