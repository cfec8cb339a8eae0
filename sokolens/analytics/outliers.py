"""Outlier detection for placeholder and mistyped prices, and robust estimates of typical prices."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sokolens import rules
from sokolens.functions.places import has_known_location
from sokolens.functions.titles import market_segment
from sokolens.operators.checks import union_all
from sokolens.operators.quantiles import (
    listing_count,
    median_price,
    ranked_prices,
    count_by_price,
)
from sokolens.operators.skew import salted_join
from sokolens.session import materialize

OUTLIER_FACTOR = 10
CLIP_DEVIATIONS = 3
# Prevents floating-point error from clipping a group of identical prices.
CLIP_TOLERANCE = 1e-6

_MARKET_KEYS = ["category", "location"]


def price_outliers(facts: DataFrame) -> DataFrame:
    """Return facts priced over ten times, or under a tenth of, the median for their make, brand or category."""
    keys = ["category", "label"]
    label = market_segment(F.col("category"), "title").alias("label")
    priced_facts = materialize(
        facts.filter("price_kes IS NOT NULL").select(
            "listing_url", "scrape_date", "category", label, "price_kes"
        )
    )
    medians = (
        ranked_prices(priced_facts, keys)
        .groupBy(*keys)
        .agg(
            median_price().alias("group_median_kes"),
            listing_count().alias("group_size"),
        )
        .filter(F.col("group_size") >= rules.MIN_GROUP_SIZE)
    )
    price = F.col("price_kes")
    median = F.col("group_median_kes")
    direction = F.when(price * OUTLIER_FACTOR < median, "low").when(
        price > median * OUTLIER_FACTOR, "high"
    )
    return (
        salted_join(priced_facts, materialize(medians), keys)
        .select(*priced_facts.columns, median, direction.alias("direction"))
        .filter("direction IS NOT NULL")
    )


def _clip_once(prices: DataFrame) -> DataFrame:
    """Run one sigma-clipping pass over price counts, returning each market's statistics and log-price bounds."""
    offset = F.col("log_price") - F.col("centre")
    mean = F.sum(offset * F.col("listings")) / F.sum("listings")
    variance = (
        F.sum(offset * offset * F.col("listings")) / F.sum("listings") - mean * mean
    )
    max_deviation = (
        F.sqrt(F.greatest(variance, F.lit(0.0))) * CLIP_DEVIATIONS + CLIP_TOLERANCE
    )
    centre = F.max("centre") + mean
    return prices.groupBy(*_MARKET_KEYS).agg(
        F.coalesce(F.max("advert_count"), F.sum("listings")).alias("advert_count"),
        F.sum("listings").alias("kept_count"),
        F.min("price_kes").alias("min_price_kes"),
        F.max("price_kes").alias("max_price_kes"),
        centre.alias("centre"),
        F.greatest(F.min("log_price"), centre - max_deviation).alias("low"),
        F.least(F.max("log_price"), centre + max_deviation).alias("high"),
        (
            (F.min("log_price") >= centre - max_deviation)
            & (F.max("log_price") <= centre + max_deviation)
        ).alias("settled"),
    )


def clipped_typical_prices(adverts: DataFrame) -> DataFrame:
    """Compute the geometric mean price per category and city, sigma-clipping outliers until convergence.

    A market's inliers always form a contiguous price range, so each iteration carries forward only
    one range per unconverged market. The price counts are materialized only once.
    """
    price_counts = count_by_price(
        adverts.filter("price_kes > 0").filter(has_known_location()), _MARKET_KEYS
    )
    prices = materialize(price_counts.withColumn("log_price", F.log("price_kes")))
    inliers = prices.withColumns(
        {"centre": F.lit(0.0), "advert_count": F.lit(None).cast("bigint")}
    )
    converged = []
    for iteration in count():
        market_stats = materialize(_clip_once(inliers))
        converged.append(
            market_stats.filter("settled").withColumn("rounds", F.lit(iteration))
        )
        bounds = market_stats.filter("NOT settled").select(
            *_MARKET_KEYS, "advert_count", "centre", "low", "high"
        )
        if bounds.isEmpty():
            break
        inliers = salted_join(prices, bounds, _MARKET_KEYS).filter(
            "log_price BETWEEN low AND high"
        )
    return union_all(converged).selectExpr(
        *_MARKET_KEYS,
        "advert_count",
        "kept_count",
        "rounds",
        "exp(centre) AS typical_price_kes",
        "min_price_kes",
        "max_price_kes",
    )
