"""Queries that apply the cleaning rules to decoded adverts, individually and combined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sokolens import schemas
from sokolens.functions.prices import parse_price
from sokolens.operators import adverts
from sokolens.sources.inputs import Inputs


def _adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    return adverts.flatten_adverts(Inputs(spark, data_dir).adverts())


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each advert's display price into a number."""
    return _adverts(spark, data_dir).select(
        "advert_row_id", parse_price("price_view").alias("price_kes")
    )


def resolve_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each advert's price from its numeric value, falling back to the display text."""
    return adverts.with_price(_adverts(spark, data_dir)).select(
        "advert_row_id", "price_kes", "price_source"
    )


def normalize_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each advert's region to a city."""
    return adverts.with_location(_adverts(spark, data_dir)).select(
        "advert_row_id", "location"
    )


def canonicalize_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advert's absolute URL without the query string."""
    return adverts.with_listing_url(_adverts(spark, data_dir)).select(
        "advert_row_id", "listing_url"
    )


def extract_url_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ID from each advert's URL."""
    return adverts.with_listing_url(_adverts(spark, data_dir)).select(
        "advert_row_id", "url_id", "id_kind"
    )


def assign_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each advert a listing ID and record the ID's source."""
    adverts_df = adverts.with_listing_id(
        adverts.with_listing_url(_adverts(spark, data_dir))
    )
    return adverts_df.select("advert_row_id", "id_source", "natural_id", "listing_id")


def extract_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the condition (New, Used or N/A) from each advert's attributes."""
    return adverts.with_condition(_adverts(spark, data_dir)).select(
        "advert_row_id", "condition"
    )


def description_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the description snippet for each advert."""
    return adverts.with_snippet(_adverts(spark, data_dir)).select(
        "advert_row_id", "description_snippet"
    )


def adverts_to_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert adverts that have a title to the listing schema."""
    return adverts.with_listing_columns(_adverts(spark, data_dir)).select(
        "advert_row_id", *schemas.LISTING
    )


def dedupe_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings per scrape date and category, keeping the first occurrence."""
    listings = adverts.with_listing_columns(_adverts(spark, data_dir))
    output_columns = [
        "advert_row_id",
        "scrape_date",
        "category",
        "listing_id",
        "page_num",
        "slot",
        "title",
        "price_kes",
    ]
    return adverts.deduplicate_listings(listings, *output_columns)
