"""Car prices by model, age and comparable cars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sokolens.functions.places import has_known_location
from sokolens.functions.prices import has_real_price
from sokolens.functions.titles import car_make, car_model, model_year
from sokolens.operators.quantiles import (
    listing_count,
    median_price,
    ranked_prices,
    count_by_price,
)
from sokolens.operators.skew import salted_join
from sokolens.session import materialize

COMPARABLE_YEARS = 1


def priced_cars(adverts: DataFrame) -> DataFrame:
    """Return cars with a valid price, adding `make`, `model` and `model_year` parsed from the title."""
    attributes = F.struct(
        car_make("title").alias("make"),
        car_model("title").alias("model"),
        model_year("title").alias("model_year"),
    )
    # Use a generator so that filters on these columns don't each re-parse the title.
    return adverts.filter((F.col("category") == "cars") & has_real_price()).select(
        "*", F.inline(F.array(attributes))
    )


def car_model_prices(adverts: DataFrame) -> DataFrame:
    """Aggregate asking prices by make, model and city."""
    keys = ["make", "model", "location"]
    cars = priced_cars(adverts.filter(has_known_location())).filter("model != ''")
    return (
        ranked_prices(cars, keys)
        .groupBy(*keys)
        .agg(
            listing_count().alias("advert_count"),
            median_price().alias("median_price_kes"),
            F.min("price_kes").alias("min_price_kes"),
            F.max("price_kes").alias("max_price_kes"),
        )
    )


def car_depreciation(adverts: DataFrame) -> DataFrame:
    """Estimate each make's annual value retention with a least-squares regression of log price on age."""
    age = F.year("scrape_date") - F.col("model_year")
    log_price = F.log("price_kes")
    return (
        priced_cars(adverts)
        .filter("model_year IS NOT NULL")
        .groupBy("make")
        .agg(
            F.count("*").alias("advert_count"),
            F.exp(F.regr_slope(log_price, age)).alias("yearly_factor"),
            F.exp(F.regr_intercept(log_price, age)).alias("new_price_kes"),
            (F.min(age) < F.max(age)).alias("ages_differ"),
        )
        .filter("ages_differ")
        .drop("ages_differ")
    )


def car_price_vs_comparables(adverts: DataFrame) -> DataFrame:
    """Rank each car's price among cars of the same model from the same or an adjacent model year.

    To avoid a pairwise self-join, each price count is replicated to the years it is comparable with,
    and each car is joined to its own year's ranking on price.
    """
    peer_keys = ["make", "model", "model_year"]
    identified_cars = priced_cars(adverts).filter(
        "model != '' AND model_year IS NOT NULL"
    )
    cars = materialize(identified_cars.select("listing_url", *peer_keys, "price_kes"))
    comparables = (
        count_by_price(cars, peer_keys)
        .withColumn(
            "shift",
            F.explode(F.sequence(F.lit(-COMPARABLE_YEARS), F.lit(COMPARABLE_YEARS))),
        )
        .withColumn("model_year", F.expr("model_year + shift"))
    )
    ranked = materialize(
        ranked_prices(comparables, peer_keys, F.expr("any(shift = 0)").alias("asked"))
    )
    medians = ranked.groupBy(*peer_keys).agg(median_price().alias("peer_median_kes"))
    peer_stats = salted_join(ranked.filter("asked"), medians, peer_keys)
    return salted_join(cars, peer_stats, [*peer_keys, "price_kes"]).selectExpr(
        *cars.columns,
        "priced AS peer_count",
        "below AS cheaper_count",
        "peer_median_kes",
        "price_kes / peer_median_kes AS price_ratio",
    )
