"""Exact medians, quantiles and ranks of prices for groups of any size.

Spark's `median` buffers all of a group's values in the memory of one task, and there are only three
large categories. Here rows are first pre-aggregated to a count per distinct price. Prices are then
split into narrow buckets that are ranked independently, so only a group's bucket totals need to fit
in one partition.

    ranked_prices(facts, ["category"]).groupBy("category").agg(listing_count(), price_quantile(0.5))
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sokolens.functions.numbers import sum_or_zero

# A bucket spans 1.6% of its price, giving about 1,300 buckets from one shilling to a billion.
BANDS_PER_LOG_UNIT = 64


def listings_per_row(df: DataFrame) -> Column:
    """Return the number of listings each row represents: `listings` if pre-aggregated, otherwise one."""
    return F.col("listings") if "listings" in df.columns else F.lit(1)


def count_by_price(
    df: DataFrame, keys: Sequence[str | Column], *aggregates: Column
) -> DataFrame:
    """Return one row per key and distinct `price_kes`, with its `listings` count and any extra aggregates.

    The input may be individual listings or counts at a finer grain.
    """
    return df.groupBy(*keys, "price_kes").agg(
        F.sum(listings_per_row(df)).alias("listings"), *aggregates
    )


def rank_price_counts(price_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `below`, the number of listings sorted before each row in its group, and `priced`, the group's total.

    Rows with a null price are retained but excluded from both counts. Rows that share a key and a price
    are ranked consecutively, so the input may have a finer grain, such as by condition.
    """
    bucketed = price_counts.withColumn(
        "_band",
        F.expr(
            f"floor(signum(price_kes) * log1p(abs(price_kes)) * {BANDS_PER_LOG_UNIT})"
        ),
    )
    # Both branches read the same columns of `price_counts`, which lets Spark compute it only once.
    extra_columns = [
        name
        for name in price_counts.columns
        if name not in (*keys, "price_kes", "listings")
    ]
    bucket_totals = bucketed.groupBy(*keys, "_band").agg(
        F.sum("listings").alias("listings"),
        *(F.max(name).alias(name) for name in extra_columns),
    )
    group_window = Window.partitionBy(*keys).orderBy("_band")
    priced = F.sum(F.expr("nvl2(_band, listings, 0)"))
    bucket_offsets = bucket_totals.select(
        *keys,
        *extra_columns,
        "_band",
        priced.over(group_window.rowsBetween(Window.unboundedPreceding, -1)).alias(
            "below"
        ),
        priced.over(
            group_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ).alias("priced"),
    )
    # Each bucket's offset row sorts first and seeds the running total, which avoids a join.
    bucket_window = (
        Window.partitionBy("_band", *keys)
        .orderBy("price_kes", "listings")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = F.sum(F.coalesce("listings", "below")).over(bucket_window)
    return (
        bucketed.unionByName(bucket_offsets, allowMissingColumns=True)
        .withColumns(
            {
                "below": running_total - F.col("listings"),
                "priced": F.first("priced").over(bucket_window),
            }
        )
        .filter("listings IS NOT NULL")
        .drop("_band")
    )


def ranked_prices(
    listings: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Count listings by price and rank the counts, ready for `groupBy(keys)` with the aggregates below."""
    return rank_price_counts(count_by_price(listings, keys, *aggregates), keys)


def listing_count(condition: Column | None = None) -> Column:
    """Aggregate price counts into the number of listings, priced or not, that meet `condition`."""
    return sum_or_zero(
        "listings" if condition is None else F.when(condition, F.col("listings"))
    )


def mean_price() -> Column:
    """Aggregate price counts into the mean listing price, ignoring null prices."""
    return F.expr(
        "try_divide(sum(price_kes * listings), sum(nvl2(price_kes, listings, 0)))"
    )


def price_quantile(share: float) -> Column:
    """Aggregate ranked price counts into the exact quantile, interpolated between the two nearest prices."""
    position = f"({share!r}D * (priced - 1))"
    lower = f"max(price_kes) FILTER (WHERE below <= floor({position}))"
    upper = f"max(price_kes) FILTER (WHERE below <= ceil({position}))"
    fraction = f"max({position} - floor({position}))"
    return F.expr(
        f"if({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"
    )


def median_price() -> Column:
    """Aggregate ranked price counts into the exact median."""
    return price_quantile(0.5)
