"""Build a crawl's page manifest and select the best stored capture of each page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokolens import rules
from sokolens.functions.times import utc_day
from sokolens.operators.skew import first_per_key

PAGE_KEY = ("scrape_date", "category", "page_num")

# Capture preference scores. Lower is better.
PLAIN_WITH_ADVERTS = 1
RENDERED_WITH_ADVERTS = 2
PLAIN_WITHOUT_ADVERTS = 3
RENDERED_WITHOUT_ADVERTS = 4
UNUSABLE = 5


def page_manifest(requests_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Expand requests for registered categories into distinct pages with their URLs."""
    last_page = F.col("first_page") + (
        F.greatest("page_count", F.lit(rules.MIN_PAGES_PER_REQUEST)) - 1
    )
    pages_df = requests_df.select(
        "run_date",
        "category",
        F.explode(F.sequence("first_page", last_page)).alias("page_num"),
    )
    url = F.expr("if(page_num = 1, base_url, concat(base_url, '?page=', page_num))")
    return (
        pages_df.distinct()
        .join(registry_df, "category")
        .select(*pages_df.columns, url.alias("url"))
    )


def rejected_requests(requests_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Return requests whose category isn't registered. Matching is case- and whitespace-sensitive."""
    return requests_df.join(registry_df, "category", "left_anti").select(
        *requests_df.columns
    )


def is_plain_fetch() -> Column:
    """Return whether a capture came from a plain HTTP request rather than the browser fallback."""
    return F.col("fetch_method") == "http"


def has_advert_list() -> Column:
    """Return whether a capture's HTML contains the advert list marker, or null for a failed fetch."""
    return F.col("html").contains(rules.PAYLOAD_MARKER)


def score_captures(captures_df: DataFrame) -> DataFrame:
    """Add `scrape_date` and a `preference` score, which is `UNUSABLE` for captures without usable HTML."""
    is_plain = is_plain_fetch()
    preference = (
        F.when(
            has_advert_list(),
            F.when(is_plain, PLAIN_WITH_ADVERTS).otherwise(RENDERED_WITH_ADVERTS),
        )
        .when(is_plain & (F.col("html") != ""), PLAIN_WITHOUT_ADVERTS)
        .when(~is_plain & F.col("html").isNotNull(), RENDERED_WITHOUT_ADVERTS)
        .otherwise(UNUSABLE)
    )
    return captures_df.withColumns(
        {"scrape_date": utc_day("fetched_at"), "preference": preference}
    )


def usable_captures(captures_df: DataFrame) -> DataFrame:
    """Score captures and filter out the unusable ones."""
    return score_captures(captures_df).filter(F.col("preference") != UNUSABLE)


def best_capture_per_page(scored_df: DataFrame) -> DataFrame:
    """Return the best-scoring capture per page, breaking ties by latest fetch. Drop `html` first if it isn't needed."""
    return first_per_key(
        scored_df, PAGE_KEY, ["preference", F.desc("fetched_at"), F.desc("capture_id")]
    )


def select_captures(captures_df: DataFrame) -> DataFrame:
    """Return the id, fetch method and score of each page's best usable capture."""
    best_df = best_capture_per_page(usable_captures(captures_df))
    return best_df.select(*PAGE_KEY, "capture_id", "fetch_method", "preference")
