"""End-to-end pipeline from stored captures to the listings of each crawl."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sokolens import rules
from sokolens.functions.times import utc_day
from sokolens.operators.adverts import deduplicate_listings, with_listing_columns
from sokolens.operators.crawl import PAGE_KEY, best_capture_per_page, score_captures
from sokolens.operators.payloads import DECODING_SETTINGS, with_adverts, with_payload
from sokolens.session import materialize, session_settings


def crawl_runs(captures_df: DataFrame) -> DataFrame:
    """Return each distinct `run_date` and `run_category` that was crawled, even if every fetch failed."""
    runs_df = captures_df.select(
        utc_day("fetched_at").alias("run_date"), F.col("category").alias("run_category")
    )
    return runs_df.distinct()


def decode_pages(captures_df: DataFrame) -> DataFrame:
    """Return the best capture of each page, even if its fetch failed, with its decoded `adverts`.

    `slots` holds the payload indices of all adverts, decodable or not, and is null if there is no payload.
    The HTML is dropped before the shuffle, and only the selected captures are decoded.
    """
    best_df = best_capture_per_page(with_payload(score_captures(captures_df)))
    return with_adverts(best_df).select(
        *PAGE_KEY, "preference", "fetched_at", "capture_id", "slots", "adverts"
    )


def store_decoded_pages(
    captures_df: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Materialize `decode_pages` using `store`, limiting the Arrow batches sent to Python to a few megabytes."""
    with session_settings(captures_df.sparkSession, DECODING_SETTINGS):
        return store(decode_pages(captures_df))


def page_adverts(df: DataFrame, *fields: str) -> DataFrame:
    """Explode decoded pages into one row per advert, with its page key and an `advert_row_id`.

    Spark reads every field of the structs that it explodes. Pass `fields` to prune the read to those and `slot`.
    """
    if fields:
        field_cols = (
            F.col(f"adverts.{name}").alias(name) for name in ("slot", *fields)
        )
        df = df.withColumn("adverts", F.arrays_zip(*field_cols))
    adverts_df = df.select(
        *PAGE_KEY, "fetched_at", "capture_id", F.inline_outer("adverts")
    ).filter("slot IS NOT NULL")
    return adverts_df.withColumn(
        "advert_row_id", F.concat_ws("/", "capture_id", "slot")
    )


def page_listings(pages_df: DataFrame, origin: str = rules.SITE_ORIGIN) -> DataFrame:
    """Return the listings from decoded pages, deduplicated by id within each day and category."""
    return deduplicate_listings(
        with_listing_columns(page_adverts(pages_df), origin)
    ).drop("times_seen")
