"""Data quality audits for the crawl and for the tagging and location rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sokolens import rules
from sokolens.functions import titles
from sokolens.functions.numbers import sum_or_zero
from sokolens.functions.places import extract_locality
from sokolens.functions.text import (
    first_matching_label,
    strip,
    title_case,
    extract_words,
)
from sokolens.operators import crawl
from sokolens.operators.adverts import region_text
from sokolens.operators.payloads import advert_slots, with_payload
from sokolens.session import materialize

BASELINE_DAYS = 7
FREQUENT_WORD_PERCENT = 2

_TAGGED_CATEGORY_FILTER = "category IN ('cars', 'phones')"


def scrape_health(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Classify each category's daily volume as missing, low or ok against the previous week's median."""
    volumes = materialize(
        facts.groupBy("category", "scrape_date").agg(
            F.count("*").alias("listing_count")
        )
    )
    date_spine = volumes.agg(
        F.sequence(F.min("scrape_date"), F.max("scrape_date"))
    ).scalar()
    baseline_window = (
        Window.partitionBy("category")
        .orderBy("scrape_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    status = "CASE WHEN listing_count = 0 THEN 'missing' WHEN listing_count < baseline / 2 THEN 'low' ELSE 'ok' END"
    return (
        registry.select("category", date_spine.alias("days"))
        .select("category", F.explode("days").alias("scrape_date"))
        .join(volumes, ["category", "scrape_date"], "left")
        .fillna({"listing_count": 0})
        .withColumn(
            "baseline", F.percentile("listing_count", 0.5).over(baseline_window)
        )
        .withColumn("status", F.expr(status))
    )


def crawl_coverage(manifest: DataFrame, captures: DataFrame) -> DataFrame:
    """Count each crawl's planned pages by outcome: plain fetch, rendered, blocked or missing.

    Captures are reduced to a few metrics during the scan, so no page text is shuffled.
    """
    usable_captures = crawl.usable_captures(captures)
    captures_with_counts = with_payload(usable_captures).withColumn(
        "adverts", F.array_size(advert_slots("payload"))
    )
    pages = crawl.best_capture_per_page(captures_with_counts).withColumnRenamed(
        "scrape_date", "run_date"
    )
    preference = F.col("preference")
    return (
        manifest.join(pages, ["run_date", "category", "page_num"], "left")
        .groupBy("run_date", "category")
        .agg(
            F.count("*").alias("planned"),
            F.count_if(preference == crawl.PLAIN_WITH_ADVERTS).alias("plain"),
            F.count_if(preference == crawl.RENDERED_WITH_ADVERTS).alias("rendered"),
            F.count_if(preference >= crawl.PLAIN_WITHOUT_ADVERTS).alias("blocked"),
            F.count_if(preference.isNull()).alias("missing"),
            F.count("adverts").alias("with_payload"),
            sum_or_zero("adverts").alias("advert_count"),
        )
    )


def shared_url_losses(listings: DataFrame) -> DataFrame:
    """Find URLs whose clean rows have multiple ids on one day, and count listing-days lost to deduplication.

    Staging deduplicates by URL and day. That is correct for a renewed advert, but it also drops all
    but one of the paid slots, so these metrics show how much the marts undercount.
    """
    return (
        listings.groupBy("listing_url", "scrape_date")
        .agg(F.count_distinct("listing_id").alias("ids"))
        .filter("ids > 1")
        .groupBy("listing_url")
        .agg(
            F.count("*").alias("shared_days"),
            F.expr("sum(ids - 1)").alias("lost_listings"),
            F.max("ids").alias("most_ids_in_a_day"),
            F.min("scrape_date").alias("first_date"),
            F.max("scrape_date").alias("last_date"),
        )
    )


def tagger_disagreements(facts: DataFrame) -> DataFrame:
    """Summarize listings that the standard and extended make or brand lists label differently."""
    is_car = F.col("category") == "cars"
    extended_label = F.when(is_car, titles.extended_car_make("title")).otherwise(
        titles.extended_phone_brand("title")
    )
    labels = F.struct(
        titles.market_segment(F.col("category"), "title").alias("label"),
        extended_label.alias("extended_label"),
    )
    return (
        facts.filter(_TAGGED_CATEGORY_FILTER)
        .select("category", "listing_url", "title", F.inline(F.array(labels)))
        .filter("label != extended_label")
        .groupBy("category", "label", "extended_label")
        .agg(
            F.count("*").alias("listing_count"),
            F.count_distinct("listing_url").alias("url_count"),
            F.min("title").alias("example_title"),
        )
    )


def unmapped_locations(adverts: DataFrame) -> DataFrame:
    """Return locations that the city list does not match, with their most common spelling."""
    spellings = adverts.groupBy(strip(region_text()).alias("spelling")).agg(
        F.count("*").alias("adverts")
    )
    return (
        spellings.filter(
            (F.col("spelling") != "")
            & first_matching_label("spelling", rules.PLACES).isNull()
        )
        .groupBy(title_case(extract_locality("spelling")).alias("location"))
        .agg(
            F.sum("adverts").alias("advert_count"),
            F.count("*").alias("spelling_count"),
            F.min(F.struct(F.negative("adverts"), "spelling"))["spelling"].alias(
                "top_spelling"
            ),
        )
    )


def frequent_untagged_words(facts: DataFrame) -> DataFrame:
    """Find words in at least 2% of a category's `Other` titles, as candidate makes and misspellings to add.

    Counts are exact. Partial aggregation handles the skew from common words, so no sketch is needed.
    """
    untagged = facts.filter(_TAGGED_CATEGORY_FILTER).filter(
        titles.market_segment(F.col("category"), "title") == rules.OTHER_LABEL
    )
    # Add an empty-string sentinel to every title, so that its count is the category total.
    tokens = F.explode(F.array_union(extract_words("title"), F.array(F.lit("")))).alias(
        "word"
    )
    occurrences = untagged.select("category", tokens)
    word_counts = materialize(
        occurrences.groupBy("category", "word").agg(F.count("*").alias("title_count"))
    )
    # Safe to broadcast: at most two rows, one for cars and one for phones.
    totals = word_counts.filter("word = ''").selectExpr(
        "category", "title_count AS untagged_count"
    )
    return (
        word_counts.filter("word != ''")
        .join(F.broadcast(totals), "category")
        .filter(
            F.col("title_count") * 100
            >= F.col("untagged_count") * FREQUENT_WORD_PERCENT
        )
    )
