"""Cleaning decoded adverts into listings.

The steps take adverts in the flat form that the payload decoder gives: `flatten_adverts` brings the
stored, nested form into it. `advert_row_id` may be of any type that identifies a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokolens import rules, schemas
from sokolens.functions import prices, urls
from sokolens.functions.conditions import condition_from_attributes
from sokolens.functions.places import normalize_location
from sokolens.functions.text import first_non_empty, is_not_blank, strip
from sokolens.functions.times import utc_day, utc_text


def flatten_adverts(adverts: DataFrame) -> DataFrame:
    """Replace `price_obj` and `attrs` by `price_value`, `price_view` and `attr_values`."""
    flat = adverts.selectExpr(
        "*",
        "price_obj.value AS price_value",
        "price_obj.view AS price_view",
        "attrs.value AS attr_values",
    )
    return flat.drop("price_obj", "attrs")


def region_text() -> Column:
    """An advert's region, or the place that it belongs to if the region is missing."""
    return first_non_empty("region_name", "region_parent_name")


def with_price(adverts: DataFrame) -> DataFrame:
    """Add `price_kes` and its `price_source`."""
    value = F.col("price_value")
    price = prices.parse_asking_price(value, F.col("price_view"))
    return adverts.withColumns(
        {"price_kes": price, "price_source": prices.price_source(value)}
    )


def with_location(adverts: DataFrame) -> DataFrame:
    """Add `location`, the city that the region belongs to."""
    return adverts.withColumn("location", region_text()).withColumn(
        "location", normalize_location("location")
    )


def with_condition(adverts: DataFrame) -> DataFrame:
    """Add `condition` from the attribute values."""
    return adverts.withColumn(
        "condition", condition_from_attributes(F.col("attr_values"))
    )


def with_snippet(adverts: DataFrame) -> DataFrame:
    """Add `description_snippet`: the start of the short description, else of the full one."""
    text = F.coalesce(first_non_empty("short_description", "description"), F.lit(""))
    return adverts.withColumn(
        "description_snippet", F.substring(text, 1, rules.SNIPPET_LENGTH)
    )


def with_listing_url(adverts: DataFrame, origin: str = rules.SITE_ORIGIN) -> DataFrame:
    """Add `listing_url`, the `url_id` in it and that id's `id_kind`: hex, segment or none."""
    url = F.col("listing_url")
    kind = F.when(urls.extract_hex_id(url).isNotNull(), "hex").when(
        urls.extract_segment_id(url).isNotNull(), "segment"
    )
    addressed = adverts.withColumn(
        "listing_url", urls.canonical_url(F.col("url"), origin)
    )
    return addressed.withColumns(
        {"url_id": urls.url_id(url), "id_kind": kind.otherwise("none")}
    )


def with_listing_id(adverts: DataFrame) -> DataFrame:
    """Add `natural_id`, `id_source` and `listing_id` to adverts that have their `url_id`.

    An advert with no id of its own gets a hash of its row id. A random id would change whenever a
    task is retried or the job is run again.
    """
    natural_id = F.coalesce(first_non_empty("guid", "slug"), "url_id")
    source = F.expr(
        "CASE WHEN guid != '' THEN 'guid' WHEN slug != '' THEN 'slug'"
        " WHEN natural_id IS NOT NULL THEN 'url' ELSE 'generated' END"
    )
    generated = F.concat(
        F.lit("generated-"), F.md5(F.col("advert_row_id").cast("string"))
    )
    identified = adverts.withColumn("natural_id", natural_id)
    return identified.withColumns(
        {"id_source": source, "listing_id": F.coalesce("natural_id", generated)}
    )


def with_listing_columns(
    adverts: DataFrame, origin: str = rules.SITE_ORIGIN
) -> DataFrame:
    """The titled adverts with the ten listing columns added. Of those only the price can be null."""
    stamps = {
        "title": strip("title"),
        "scraped_at": utc_text("fetched_at"),
        "scrape_date": utc_day("fetched_at"),
    }
    return (
        adverts.filter(is_not_blank("title"))
        .withColumns(stamps)
        .transform(with_price)
        .transform(with_condition)
        .transform(with_snippet)
        .transform(with_listing_url, origin)
        .transform(with_listing_id)
        .transform(with_location)
    )


def deduplicate_listings(listings: DataFrame, *columns: str) -> DataFrame:
    """`columns` of the first appearance of each id in a day's crawl of a category, and `times_seen`.

    Page order decides, not the time of day. It is an aggregation, so an advert pinned to every page
    is reduced before the shuffle.
    """
    keys = ["scrape_date", "category", "listing_id", F.isnull("natural_id")]
    first = F.min_by(
        F.struct(*(columns or schemas.LISTING)),
        F.struct("page_num", "slot", "advert_row_id"),
    )
    sightings = listings.groupBy(F.xxhash64(*keys), *keys).agg(
        first.alias("first"), F.count("*").alias("times_seen")
    )
    return sightings.select("first.*", "times_seen")
