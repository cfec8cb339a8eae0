"""Advert lifecycle analytics: price changes, churn, time on market and reposts.

A URL has at most one fact per day, so its window partition is bounded by the number of days, even
for the URL that all paid slots share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sokolens.functions.prices import has_real_price
from sokolens.functions.text import fold
from sokolens.operators.skew import window_by_key
from sokolens.session import materialize

# An advert missing from the latest crawls for more than this many days counts as ended.
GRACE_DAYS = 3
MAX_REPOST_GAP_DAYS = 14
# Number of salt buckets for the join key of adverts with the same text and start date.
TEXT_SHARDS = 1024


def _history_window(*keys: str) -> WindowSpec:
    return window_by_key("listing_url", *keys).orderBy("scrape_date")


def listing_price_history(facts: DataFrame) -> DataFrame:
    """Build each advert's SCD Type 2 price history, numbered by `version`. Missing days don't close a version."""
    url_keys = ["url_hash", "listing_url"]
    date_window = Window.partitionBy(*url_keys).orderBy("scrape_date")
    version_window = Window.partitionBy(*url_keys).orderBy("version")
    is_same_price = (
        F.lag(F.struct("price_kes")).over(date_window).eqNullSafe(F.struct("price_kes"))
    )
    return (
        facts.withColumn("url_hash", F.xxhash64("listing_url"))
        .withColumn("repriced", ~is_same_price)
        .withColumn("version", F.count_if("repriced").over(date_window).cast("int"))
        .groupBy(*url_keys, "version")
        .agg(
            F.max("price_kes").alias("price_kes"),
            F.min("scrape_date").alias("valid_from"),
            F.max("scrape_date").alias("last_seen"),
            F.count("*").alias("days_seen"),
        )
        .select(
            "listing_url",
            "version",
            "price_kes",
            F.lag("price_kes").over(version_window).alias("previous_price_kes"),
            "valid_from",
            F.lead("valid_from").over(version_window).alias("valid_to"),
            "last_seen",
            "days_seen",
        )
    )


def price_drops(facts: DataFrame) -> DataFrame:
    """Return facts priced at least 10% below the advert's previous valid price, regardless of its age."""
    return (
        facts.filter(has_real_price())
        .select(
            "listing_url",
            "scrape_date",
            "category",
            "price_kes",
            F.lag("scrape_date").over(_history_window()).alias("previous_date"),
            F.lag("price_kes").over(_history_window()).alias("previous_price_kes"),
        )
        .filter("10 * price_kes <= 9 * previous_price_kes")
        .withColumn(
            "drop_pct",
            F.expr("100 * (previous_price_kes - price_kes) / previous_price_kes"),
        )
    )


def daily_listing_churn(facts: DataFrame) -> DataFrame:
    """Count new, retained, returning and churned adverts relative to the category's previous snapshot."""
    snapshot_keys = ["category", "scrape_date"]
    cohorts = (
        facts.withColumn(
            "seen_before", F.lag("scrape_date").over(_history_window("category"))
        )
        .groupBy(*snapshot_keys, "seen_before")
        .agg(F.count("*").alias("urls"))
    )
    # Only the most recently seen cohort can have been in the previous snapshot.
    snapshots = cohorts.groupBy(*snapshot_keys).agg(
        F.sum("urls").alias("listing_count"),
        F.expr("sum(if(seen_before IS NULL, urls, 0))").alias("new_count"),
        F.max(F.struct("seen_before", "urls")).alias("freshest"),
    )
    date_window = Window.partitionBy("category").orderBy("scrape_date")
    return (
        snapshots.withColumn(
            "previous",
            F.lag(F.struct("scrape_date", "listing_count")).over(date_window),
        )
        .withColumn(
            "kept_count",
            F.expr("if(freshest.seen_before = previous.scrape_date, freshest.urls, 0)"),
        )
        .selectExpr(
            *snapshot_keys,
            "previous.scrape_date AS previous_date",
            "listing_count",
            "new_count",
            "kept_count",
            "listing_count - new_count - kept_count AS returned_count",
            "coalesce(previous.listing_count, 0) - kept_count AS gone_count",
        )
    )


def advert_spans(listings: DataFrame, *columns: str) -> DataFrame:
    """Return one row per URL with its `first_day`, `last_day` and the values of `columns` on the first day."""
    spans = listings.groupBy(F.xxhash64("listing_url"), "listing_url").agg(
        F.min("scrape_date").alias("first_day"),
        F.max("scrape_date").alias("last_day"),
        F.min_by(F.struct(*columns), "scrape_date").alias("earliest"),
    )
    return spans.select("listing_url", "first_day", "last_day", "earliest.*")


def time_on_market(facts: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves of the share of adverts still listed, per category and initial price tier.

    Active adverts are right-censored: they count as at risk while observed, but not as ended.
    """
    segment_keys = ["category", "price_category"]
    cohorts = materialize(
        advert_spans(facts, *segment_keys)
        .groupBy(*segment_keys, "first_day", "last_day")
        .count()
    )
    days_missing = F.datediff(cohorts.agg(F.max("last_day")).scalar(), "last_day")
    durations = (
        cohorts.withColumn("ended", days_missing > GRACE_DAYS)
        .groupBy(
            *segment_keys,
            (F.datediff("last_day", "first_day") + 1).alias("days_listed"),
        )
        .agg(
            F.expr("sum(if(ended, count, 0)) AS ended_count"),
            F.expr("sum(if(ended, 0, count)) AS open_count"),
        )
    )
    segment_window = Window.partitionBy(*segment_keys)
    at_risk = F.sum(F.expr("ended_count + open_count")).over(
        segment_window.orderBy(F.desc("days_listed"))
    )
    survival = F.product(F.expr("1 - ended_count / at_risk")).over(
        segment_window.orderBy("days_listed")
    )
    counts = durations.select(
        *segment_keys,
        "days_listed",
        at_risk.alias("at_risk"),
        "ended_count",
        "open_count",
    )
    return counts.withColumn("survival", survival)


def reposted_adverts(facts: DataFrame) -> DataFrame:
    """Find adverts that appeared shortly after one with the same text, location and category was last seen.

    This is an as-of join that avoids generating candidate pairs. Adverts with the same text and end
    date are reduced to one, and each start date is matched to the latest preceding end event.
    """
    match_columns = ["category", "location", "title", "description_snippet"]
    adverts = materialize(
        advert_spans(facts, "price_kes", *match_columns).select(
            "listing_url",
            "first_day",
            "last_day",
            "price_kes",
            # Normalized text contains no tabs, so a tab is an unambiguous delimiter.
            F.unhex(F.sha2(F.concat_ws("\t", *map(fold, match_columns)), 256)).alias(
                "wording"
            ),
            F.pmod(F.hash("listing_url"), F.lit(TEXT_SHARDS)).alias("shard"),
        )
    )
    end_events = adverts.groupBy(
        "wording", F.date_add("last_day", 1).alias("first_day")
    ).agg(F.min(F.struct("last_day", "listing_url", "price_kes")).alias("earlier"))
    start_events = adverts.select("wording", "first_day", "shard").distinct()
    matches = (
        end_events.unionByName(start_events, allowMissingColumns=True)
        .withColumn(
            "earlier",
            F.max("earlier").over(Window.partitionBy("wording").orderBy("first_day")),
        )
        .withColumn("gap_days", F.datediff("first_day", "earlier.last_day"))
        .filter(F.col("gap_days") <= MAX_REPOST_GAP_DAYS)
    )
    return adverts.join(matches, start_events.columns).selectExpr(
        "listing_url",
        "earlier.listing_url AS earlier_url",
        "gap_days",
        "price_kes",
        "earlier.price_kes AS earlier_price_kes",
    )
