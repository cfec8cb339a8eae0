"""Approximate aggregations using fixed-size, mergeable sketches, for histories too costly to aggregate exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sokolens import rules
from sokolens.functions.places import has_known_location

# Approximate quantiles have a relative rank error of at most 1 / 1000.
QUANTILE_ACCURACY = 1000
# 2 ** 15 registers take 32 KB and give a standard error of 0.6%.
HLL_LG_CONFIG_K = 15
RECENT_DAYS = 28


def approx_price_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th price percentiles per category and city."""
    return (
        facts.filter("price_kes IS NOT NULL")
        .filter(has_known_location())
        .groupBy("category", "location")
        .agg(
            F.count("*").alias("listing_count"),
            F.percentile_approx("price_kes", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias(
                "prices"
            ),
        )
        .filter(F.col("listing_count") >= rules.MIN_GROUP_SIZE)
        .selectExpr(
            "* EXCEPT (prices)",
            "prices[0] AS p10_kes",
            "prices[1] AS p50_kes",
            "prices[2] AS p90_kes",
        )
    )


def approx_distinct_adverts(facts: DataFrame) -> DataFrame:
    """Estimate rolling 28-day and cumulative distinct URL counts per category and day.

    Each daily HyperLogLog sketch is built once, and the windows merge sketches rather than rescan facts.
    """
    daily_sketches = facts.groupBy("category", "scrape_date").agg(
        F.count("*").alias("listing_count"),
        F.hll_sketch_agg("listing_url", HLL_LG_CONFIG_K).alias("urls"),
    )
    date_window = Window.partitionBy("category").orderBy(F.unix_date("scrape_date"))

    def estimate_distinct_since(start: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg("urls").over(
                date_window.rangeBetween(start, Window.currentRow)
            )
        )

    estimates = {
        "adverts_28d": estimate_distinct_since(1 - RECENT_DAYS),
        "adverts_to_date": estimate_distinct_since(Window.unboundedPreceding),
    }
    return daily_sketches.withColumns(estimates).drop("urls")
