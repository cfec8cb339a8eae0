"""Report datasets for the overview, cars and phones pages.

They cover the whole history, so an advert counts once for each day on which it was seen. Prices are
whole shillings. A fact-based report returns the same rows whether it is computed from the facts or
from the matching entry of `SHARED_AGGREGATES`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sokolens import rules
from sokolens.functions.numbers import percent, sum_or_zero
from sokolens.functions.titles import phone_brand
from sokolens.operators.marts import TOP_MAKES, condition_count, price_aggregates
from sokolens.operators.quantiles import (
    listing_count,
    listings_per_row,
    mean_price,
    rank_price_counts,
    ranked_prices,
    count_by_price,
)

TOP_CITIES = 10
VOLUME_POINTS = 30


def _listing_count(facts: DataFrame, alias: str = "listing_count") -> Column:
    return sum_or_zero(listings_per_row(facts)).alias(alias)


def _brand(facts: DataFrame) -> Column:
    return (
        F.col("brand")
        if "brand" in facts.columns
        else F.when(F.col("category") == "phones", phone_brand("title"))
    )


def _order_by_count_desc(report: DataFrame, label_column: str) -> DataFrame:
    return report.orderBy(F.desc("listing_count"), label_column)


def _round_prices(*price_columns: str) -> list[Column]:
    return [F.round(name).alias(name) for name in price_columns]


def _top_cities(
    by_location: DataFrame, category: str, *price_columns: str
) -> DataFrame:
    cities = _order_by_count_desc(
        by_location.filter(F.col("category") == category), "location"
    ).limit(TOP_CITIES)
    return cities.select("location", "listing_count", *_round_prices(*price_columns))


def category_summary(facts: DataFrame) -> DataFrame:
    """Return the listing count, mean and median price, and latest scrape date per category."""
    categories = (
        ranked_prices(facts, ["category"], F.max("scrape_date").alias("scrape_date"))
        .groupBy("category")
        .agg(
            listing_count().alias("listing_count"),
            *price_aggregates("avg", "median", places=0),
            F.max("scrape_date").cast("string").alias("latest_scrape"),
        )
    )
    return _order_by_count_desc(categories, "category")


def daily_volume(volume: DataFrame) -> DataFrame:
    """Return the latest data points for the volume chart, one per category and day."""
    latest = volume.orderBy(F.desc("scrape_date"), "category").limit(VOLUME_POINTS)
    return latest.select(
        F.col("scrape_date").cast("string"), "category", "listing_count"
    )


def total_stats(facts: DataFrame) -> DataFrame:
    """Return one row of coverage metrics. `Unknown` counts as a city."""
    location_stats = facts.groupBy("category", "location").agg(
        _listing_count(facts),
        F.min("scrape_date").alias("first_day"),
        F.max("scrape_date").alias("last_day"),
    )
    return location_stats.agg(
        sum_or_zero("listing_count").alias("total_listings"),
        F.count_distinct("category").alias("categories"),
        F.count_distinct("location").alias("cities"),
        F.max("last_day").cast("string").alias("latest_scrape_date"),
        F.min("first_day").cast("string").alias("first_scrape_date"),
    )


def price_tiers(facts: DataFrame) -> DataFrame:
    """Count budget, mid and premium listings per category."""
    tiers = facts.filter("price_category != 'unknown'").groupBy(
        "category", "price_category"
    )
    return tiers.agg(_listing_count(facts, "count")).orderBy(
        "category", F.desc("count"), "price_category"
    )


def cars_overview(facts: DataFrame) -> DataFrame:
    """Return one row of summary metrics for priced cars. Minimum and maximum prices are not rounded."""
    return ranked_prices(
        facts.filter("category = 'cars' AND price_kes IS NOT NULL"), ["category"]
    ).agg(
        listing_count().alias("total_listings"),
        *price_aggregates("avg", "median", places=0),
        F.min("price_kes").alias("min_price_kes"),
        F.max("price_kes").alias("max_price_kes"),
    )


def cars_price_buckets(facts: DataFrame) -> DataFrame:
    """Return a histogram of car prices. Each bucket's upper bound is exclusive."""
    upper_bounds = enumerate(rules.CAR_PRICE_BANDS.values(), start=1)
    bucket = F.coalesce(
        *(F.when(F.col("price_kes") < bound, index) for index, bound in upper_bounds)
    )
    label = F.element_at(F.lit(list(rules.CAR_PRICE_BANDS)), F.col("sort_order"))
    return (
        facts.filter("category = 'cars' AND price_kes IS NOT NULL")
        .groupBy(bucket.alias("sort_order"))
        .agg(_listing_count(facts))
        .select(label.alias("price_range"), "listing_count", "sort_order")
        .orderBy("sort_order")
    )


def top_makes(by_make: DataFrame) -> DataFrame:
    """Return the top car makes in rank order, with prices rounded to whole shillings."""
    prices = _round_prices("avg_price_kes", "median_price_kes")
    return (
        by_make.select("make", "listing_count", *prices, "rank")
        .orderBy("rank")
        .limit(TOP_MAKES)
    )


def cars_by_city(by_location: DataFrame) -> DataFrame:
    """Return median and mean prices for the cities with the most priced cars."""
    return _top_cities(by_location, "cars", "median_price_kes", "avg_price_kes")


def cars_price_tiers(facts: DataFrame) -> DataFrame:
    """Count cars per price tier, including unpriced listings."""
    tiers = (
        facts.filter("category = 'cars'")
        .groupBy("price_category")
        .agg(_listing_count(facts))
    )
    return _order_by_count_desc(tiers, "price_category")


def phones_overview(facts: DataFrame) -> DataFrame:
    """Return one row of summary metrics for all phones, including unpriced listings."""
    price_counts = count_by_price(
        facts.filter("category = 'phones'"), ["category", "condition"]
    )
    return rank_price_counts(price_counts, ["category"]).agg(
        listing_count().alias("total_listings"),
        *price_aggregates("avg", "median", places=0),
        condition_count("New").alias("new_count"),
        condition_count("Used").alias("used_count"),
    )


def brand_prices(facts: DataFrame) -> DataFrame:
    """Return the priced listing count and the minimum, median and maximum price per phone brand."""
    phones = facts.filter("category = 'phones' AND price_kes IS NOT NULL")
    brands = (
        ranked_prices(phones.withColumn("brand", _brand(facts)), ["brand"])
        .groupBy("brand")
        .agg(
            listing_count().alias("listing_count"),
            *price_aggregates("min", "median", "max", places=0),
        )
    )
    return _order_by_count_desc(brands, "brand")


def condition_breakdown(facts: DataFrame) -> DataFrame:
    """Return the count and percentage of new and used phones among those with a known condition."""
    counts = (
        facts.filter("category = 'phones' AND condition != 'N/A'")
        .groupBy("condition")
        .agg(_listing_count(facts))
    )
    # There are at most two rows, so an unpartitioned window is safe.
    percentage = percent(
        F.col("listing_count"),
        F.sum("listing_count").over(Window.partitionBy()),
        places=1,
    )
    return _order_by_count_desc(counts.withColumn("pct", percentage), "condition")


def phones_by_city(by_location: DataFrame) -> DataFrame:
    """Return the median price for the cities with the most priced phones."""
    return _top_cities(by_location, "phones", "median_price_kes")


def phones_tiers(facts: DataFrame) -> DataFrame:
    """Return the phone count and mean price per price tier. Counts include unpriced listings."""
    tiers = (
        facts.filter("category = 'phones'")
        .withColumn("listings", listings_per_row(facts))
        .groupBy("price_category")
        .agg(_listing_count(facts), F.round(mean_price()).alias("avg_price_kes"))
    )
    return _order_by_count_desc(tiers, "price_category")


def _tally_by_price(facts: DataFrame) -> DataFrame:
    keys = ["category", "condition", "price_category", _brand(facts).alias("brand")]
    return count_by_price(facts, keys, F.max("scrape_date").alias("scrape_date"))


def _tally_by_place(facts: DataFrame) -> DataFrame:
    return facts.groupBy("category", "location", "scrape_date").agg(
        _listing_count(facts, "listings")
    )


# Pre-aggregations that serve all ten fact-based reports with two scans of the fact table.
SHARED_AGGREGATES = {"by_price": _tally_by_price, "by_place": _tally_by_place}


@dataclass(frozen=True)
class Report:
    """A report definition: its page, transformation, source mart or aggregate, and listing count column."""

    page: str
    compute: Callable[[DataFrame], DataFrame]
    source: str = "by_price"
    count_column: str = "listing_count"

    @property
    def name(self) -> str:
        return self.compute.__name__


REPORTS = (
    Report("overview", category_summary),
    Report("overview", daily_volume, source="mart_category_volume"),
    Report("overview", total_stats, source="by_place", count_column="total_listings"),
    Report("overview", price_tiers, count_column="count"),
    Report("cars", cars_overview, count_column="total_listings"),
    Report("cars", cars_price_buckets),
    Report("cars", top_makes, source="mart_cars_by_make"),
    Report("cars", cars_by_city, source="mart_price_by_location"),
    Report("cars", cars_price_tiers),
    Report("phones", phones_overview, count_column="total_listings"),
    Report("phones", brand_prices),
    Report("phones", condition_breakdown),
    Report("phones", phones_by_city, source="mart_price_by_location"),
    Report("phones", phones_tiers),
)
