"""Learn budget, mid and premium price tiers from market data, for comparison with the fixed thresholds.

This is k-means on log price. In one dimension the clusters are intervals, so the two optimal split
points can be found by exhaustive search instead of by iteration. Spark aggregates each category into a
fine-grained histogram, and one task per category searches its bin boundaries.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sokolens.functions.prices import has_real_price
from sokolens.operators.quantiles import ranked_prices

# A bin with multiple distinct prices spans at most 2% in price and about 0.1% of the category's adverts.
BINS_PER_LOG_UNIT = 50
BINS_PER_CATEGORY = 1000

_TIER_SCHEMA = (
    "category string, tier string, category_count bigint, advert_count bigint,"
    " min_price_kes double, max_price_kes double, centre_kes double"
)


def _build_price_histogram(adverts: DataFrame) -> DataFrame:
    """Bin prices per category. The min and max get their own bins, so three distinct prices always give three bins."""
    bin_keys = (
        f"floor(ln(price_kes) * {BINS_PER_LOG_UNIT})",
        f"floor((below + listings / 2) / priced * {BINS_PER_CATEGORY})",
        "below = 0",
        "below + listings = priced",
    )
    return (
        ranked_prices(adverts.where(has_real_price()), ["category"])
        .groupBy("category", F.struct(*map(F.expr, bin_keys)).alias("bin"))
        .agg(
            F.sum("listings").alias("adverts"),
            F.expr("sum(listings * ln(price_kes))").alias("log_prices"),
            F.min("price_kes").alias("low"),
            F.max("price_kes").alias("high"),
        )
        .drop("bin")
    )


def learn_price_tiers(adverts: DataFrame) -> DataFrame:
    """Return three price tiers for each category that has at least three distinct real prices."""

    def split_into_tiers(bins: pd.DataFrame) -> pd.DataFrame:
        if len(bins) < 3:
            return pd.DataFrame()
        bins = bins.sort_values("low")
        centred_sums = bins.log_prices - bins.adverts * (
            bins.log_prices.sum() / bins.adverts.sum()
        )
        cum_counts = bins.adverts.cumsum().to_numpy()
        cum_sums = centred_sums.cumsum().to_numpy()

        def find_best_split(budget_end: int) -> tuple[float, int, int]:
            # Maximising the between-tier variance minimises the within-tier variance.
            mid_ends = np.arange(budget_end + 1, len(bins) - 1)
            between_sum_squares = (
                cum_sums[budget_end] ** 2 / cum_counts[budget_end]
                + (cum_sums[mid_ends] - cum_sums[budget_end]) ** 2
                / (cum_counts[mid_ends] - cum_counts[budget_end])
                + (cum_sums[-1] - cum_sums[mid_ends]) ** 2
                / (cum_counts[-1] - cum_counts[mid_ends])
            )
            return (
                between_sum_squares.max(),
                budget_end,
                mid_ends[between_sum_squares.argmax()],
            )

        _, budget_end, mid_end = max(map(find_best_split, range(len(bins) - 2)))
        tiers = {
            "budget": bins[: budget_end + 1],
            "mid": bins[budget_end + 1 : mid_end + 1],
            "premium": bins[mid_end + 1 :],
        }
        return pd.DataFrame(
            {
                "category": tier_bins.category.iloc[0],
                "tier": tier,
                "category_count": cum_counts[-1],
                "advert_count": tier_bins.adverts.sum(),
                "min_price_kes": tier_bins.low.min(),
                "max_price_kes": tier_bins.high.max(),
                "centre_kes": np.exp(
                    tier_bins.log_prices.sum() / tier_bins.adverts.sum()
                ),
            }
            for tier, tier_bins in tiers.items()
        )

    return (
        _build_price_histogram(adverts)
        .groupBy("category")
        .applyInPandas(split_into_tiers, _TIER_SCHEMA)
    )
