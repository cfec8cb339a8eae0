"""Clean and deduplicate raw listings into facts: one row per URL and day, with its price tier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokolens import schemas
from sokolens.functions.conditions import standard_condition
from sokolens.functions.prices import price_tier
from sokolens.functions.text import is_not_blank, strip
from sokolens.operators.skew import window_by_key, first_per_key

LISTING_DAY_KEY = ("listing_url", "scrape_date")

# Required columns, mapped to the outcome assigned when the value is missing.
_REQUIRED = {"listing_id": "no_id", "title": "no_title", "listing_url": "no_url"}
_TIE_BREAKS = (
    "listing_id",
    "title",
    "price_kes",
    "location",
    "category",
    "condition",
    "description_snippet",
)


def _cleaned_values() -> dict[str, Column]:
    return {
        "title": strip("title"),
        "category": F.lower("category"),
        "condition": standard_condition(F.col("condition")),
        # Spark orders NaN above infinity, so this one comparison rules out both.
        "price_kes": F.when(F.abs("price_kes") < float("inf"), F.col("price_kes")),
    }


def _deduplication_order(df: DataFrame, **values: Column) -> list[Column]:
    """Order by latest `scraped_at`, breaking ties on the other columns to keep deduplication deterministic."""
    tie_breakers = (
        values.get(name, name) for name in _TIE_BREAKS if name in df.columns
    )
    return [F.desc_nulls_last("scraped_at"), *map(F.asc_nulls_last, tie_breakers)]


def clean_listings(raw: DataFrame) -> DataFrame:
    """Drop rows without an id, title or URL and standardise title, category, condition and price.

    `description_snippet` may be omitted from `raw`. It is the widest column and the last tie-breaker,
    so pruning it changes no other value here or downstream.
    """
    for name in _REQUIRED:
        raw = raw.filter(is_not_blank(name))
    return raw.select(
        *(name for name in schemas.LISTING if name in raw.columns)
    ).withColumns(_cleaned_values())


def deduplicate_listing_days(listings: DataFrame) -> DataFrame:
    """Keep the latest cleaned row for each URL and day. This operation is idempotent."""
    return first_per_key(listings, LISTING_DAY_KEY, _deduplication_order(listings))


def stage_listings(raw: DataFrame) -> DataFrame:
    """Clean the raw rows and deduplicate them by URL and day, across categories."""
    return deduplicate_listing_days(clean_listings(raw))


def with_price_tier(listings: DataFrame) -> DataFrame:
    """Add `price_category`."""
    return listings.withColumn(
        "price_category", price_tier(F.col("price_kes"), F.col("category"))
    )


def build_facts(raw: DataFrame) -> DataFrame:
    """Build the fact table, with one row per advert for each day it was seen."""
    return with_price_tier(stage_listings(raw))


def latest_adverts(listings: DataFrame) -> DataFrame:
    """Return the latest record per URL. Accepts facts, or cleaned rows to save a shuffle."""
    return first_per_key(
        listings,
        ["listing_url"],
        [F.desc("scrape_date"), *_deduplication_order(listings)],
    )


def earliest_adverts(listings: DataFrame) -> DataFrame:
    """Return the earliest daily record per URL. Accepts facts, or cleaned rows to save a shuffle."""
    return first_per_key(
        listings,
        ["listing_url"],
        [F.asc("scrape_date"), *_deduplication_order(listings)],
    )


def with_staging_outcome(raw: DataFrame) -> DataFrame:
    """Return every raw row, unchanged, with its `outcome`: kept, duplicate, no_id, no_title or no_url.

    Duplicates must be retained here, so a window group limit can't reduce a hot key. Instead, rows are
    ranked within each input partition first, and only the top rows are then ranked across partitions.
    """
    rejection_reason = F.coalesce(
        *(F.when(~is_not_blank(name), outcome) for name, outcome in _REQUIRED.items())
    )
    window = window_by_key(*LISTING_DAY_KEY, "outcome", "_heat").orderBy(
        *_deduplication_order(raw, **_cleaned_values())
    )
    drop_reason = F.coalesce(
        "outcome", F.when(F.row_number().over(window) > 1, "duplicate")
    )
    return (
        raw.withColumns({"outcome": rejection_reason, "_heat": F.spark_partition_id()})
        .withColumn("outcome", drop_reason)
        .withColumn("_heat", F.when(F.col("outcome").isNotNull(), F.col("_heat")))
        .withColumn("outcome", F.coalesce(drop_reason, F.lit("kept")))
        .drop("_heat")
    )
