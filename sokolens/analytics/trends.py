"""Price trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sokolens.functions.places import has_known_location
from sokolens.functions.prices import has_real_price
from sokolens.functions.times import week_start
from sokolens.functions.titles import market_segment
from sokolens.operators.quantiles import (
    listing_count,
    mean_price,
    median_price,
    rank_price_counts,
    count_by_price,
)


def weekly_price_index(facts: DataFrame) -> DataFrame:
    """Compute a chained weekly price index (base 100) per category, adjusted for changes in listing mix.

    Each week is compared with the category's previous one within strata of city, condition and make
    or brand. The changes in mean log price are weighted by the previous week's listing counts.
    """
    stratum_keys = ["category", "location", "condition", "label"]
    week_keys = ["category", "week_start"]
    stratum_stats = (
        facts.filter(has_real_price())
        .withColumns(
            {
                "label": market_segment(F.col("category"), "title"),
                "week_start": week_start("scrape_date"),
            }
        )
        .groupBy(*stratum_keys, "week_start")
        .agg(F.count("*").alias("listings"), F.avg(F.log("price_kes")).alias("level"))
    )
    stratum_window = Window.partitionBy(*stratum_keys).orderBy("week_start")
    previous_stats = F.lag(F.struct("week_start", "listings", "level")).over(
        stratum_window
    )
    price_changes = (
        stratum_stats.withColumn("earlier", previous_stats)
        .groupBy(*week_keys, F.col("earlier.week_start").alias("since"))
        .agg(
            F.sum("listings").alias("listings"),
            F.count("*").alias("strata"),
            F.expr(
                "sum(earlier.listings * (level - earlier.level)) / sum(earlier.listings)"
            ).alias("change"),
        )
    )
    # Only the strata seen most recently can have been present in the previous week.
    weekly_changes = price_changes.groupBy(*week_keys).agg(
        F.sum("listings").alias("listing_count"),
        F.max(F.struct("since", "strata", "change")).alias("step"),
    )
    category_window = Window.partitionBy("category").orderBy("week_start")
    has_shared_strata = F.col("step.since") == F.lag("week_start").over(category_window)
    chain_links = weekly_changes.select(
        *week_keys,
        "listing_count",
        F.when(has_shared_strata, F.col("step.strata"))
        .otherwise(0)
        .alias("shared_strata"),
        F.when(has_shared_strata, F.exp("step.change")).otherwise(1.0).alias("link"),
    )
    return chain_links.withColumn(
        "price_index", F.product("link").over(category_window) * 100
    )


def rolling_price_trend(facts: DataFrame, days: int = 7) -> DataFrame:
    """Compute the rolling mean and median price over `days` days, per category, city and day with facts.

    Daily price counts, rather than individual listings, are exploded into the windows that contain them.
    """
    keys = ["category", "location", "scrape_date"]
    windowed_counts = (
        count_by_price(facts.filter(has_real_price() & has_known_location()), keys)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .withColumns(
            {
                "scrape_date": F.date_add("scrape_date", "age"),
                "same_day": F.expr("age = 0"),
            }
        )
    )
    return (
        rank_price_counts(count_by_price(windowed_counts, [*keys, "same_day"]), keys)
        .groupBy(*keys)
        .agg(
            listing_count(F.col("same_day")).alias("day_count"),
            listing_count().alias("window_count"),
            mean_price().alias("window_avg_kes"),
            median_price().alias("window_median_kes"),
        )
        .filter("day_count > 0")
    )
