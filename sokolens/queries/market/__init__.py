"""Market analytics queries for prices, supply and the advert lifecycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sokolens.analytics import (
    cars,
    identity,
    lifecycle,
    outliers,
    phones,
    rentals,
    same_item,
    sketches,
    trends,
)
from sokolens.operators import adverts
from sokolens.operators.staging import stage_listings
from sokolens.queries.listings import clean_rows, latest_adverts, slim_facts
from sokolens.sources.inputs import Inputs


def car_model_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize asking prices per car make, model and city."""
    return cars.car_model_prices(latest_adverts(spark, data_dir))


def car_depreciation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of asking price that each make retains per year of age."""
    return cars.car_depreciation(latest_adverts(spark, data_dir))


def car_price_vs_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each car's price with cars of the same model and a similar year."""
    return cars.car_price_vs_comparables(latest_adverts(spark, data_dir))


def used_phone_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median used phone price per brand and city."""
    return phones.used_phone_prices(slim_facts(spark, data_dir))


def phone_city_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare used phone prices in each city with the brand's overall median."""
    return phones.phone_city_premiums(slim_facts(spark, data_dir))


def phone_city_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare used phone prices between each pair of cities, per brand."""
    return phones.phone_city_price_gaps(slim_facts(spark, data_dir))


def rent_by_bedrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rent quartiles per city and bedroom count."""
    return rentals.rent_by_bedrooms(latest_adverts(spark, data_dir))


def estate_rent_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's estates by their rent premium over the city median."""
    property_df = Inputs(spark, data_dir).adverts().filter("category = 'property'")
    listings = adverts.with_listing_columns(adverts.flatten_adverts(property_df))
    deduplicated_df = adverts.deduplicate_listings(
        listings, "category", "location", "region_name", "price_kes"
    )
    return rentals.estate_rent_premiums(deduplicated_df)


def weekly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained, mix-adjusted weekly price index per category."""
    return trends.weekly_price_index(slim_facts(spark, data_dir))


def rolling_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven-day rolling prices per category and city."""
    return trends.rolling_price_trend(slim_facts(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows with placeholder or mistyped prices."""
    return outliers.price_outliers(slim_facts(spark, data_dir))


def clipped_typical_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a typical price per category and city after iterative outlier removal."""
    return outliers.clipped_typical_prices(latest_adverts(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price deciles and medians per category and city."""
    return sketches.approx_price_quantiles(slim_facts(spark, data_dir))


def approx_distinct_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct advert counts per category, over 28 days and over the full history."""
    return sketches.approx_distinct_adverts(slim_facts(spark, data_dir))


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advert's price history with validity intervals."""
    return lifecycle.listing_price_history(slim_facts(spark, data_dir))


def daily_listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, retained, returning and delisted adverts per snapshot."""
    return lifecycle.daily_listing_churn(slim_facts(spark, data_dir))


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute advert survival curves per category and price tier."""
    return lifecycle.time_on_market(slim_facts(spark, data_dir))


def reposted_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adverts that were delisted and reposted under a new URL."""
    return lifecycle.reposted_adverts(
        stage_listings(Inputs(spark, data_dir).raw_listings())
    )


def advert_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listing IDs that are connected by shared URLs."""
    return identity.advert_identity_groups(Inputs(spark, data_dir).raw_listings())


def same_item_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each advert to a physical item, matching across changes in ID, text and price."""
    return same_item.match_same_items(clean_rows(spark, data_dir))


def true_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare distinct item counts with advert counts per category and city."""
    return same_item.true_supply(same_item_matching(spark, data_dir))
