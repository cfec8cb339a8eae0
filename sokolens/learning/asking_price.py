"""Fair asking price estimation from an advert's text, city and condition."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokolens import rules
from sokolens.functions.prices import has_real_price
from sokolens.functions.text import fold
from sokolens.learning.features import (
    data_role,
    get_fit_metrics,
    get_ridge_params,
    prefix_tokens,
    text_tokens,
    with_features,
)
from sokolens.session import materialize


def _build_feature_tokens() -> Column:
    """Build the category-prefixed feature tokens.

    Digits are split from letters in titles, so `128GB` and `128 GB`, or `2br` and `2 bed`, share tokens.
    """
    title_tokens = F.regexp_extract_all(fold("title"), F.lit(r"\p{L}+|\p{Nd}+"), 0)
    context_tokens = F.array(
        F.lit(""),
        F.concat(F.lit("in="), fold("location")),
        F.concat(F.lit("is="), fold("condition")),
    )
    return prefix_tokens(
        "category",
        F.concat(
            context_tokens,
            title_tokens,
            prefix_tokens(F.lit("text"), text_tokens("description_snippet")),
        ),
    )


def estimate_prices(adverts: DataFrame, latest_day: date | None) -> DataFrame:
    """Return each advert in a known category with its `data_role`, `predicted_price_kes` and the fit metrics."""
    role = F.when(has_real_price(), data_role(latest_day)).otherwise("unpriced")
    eligible_adverts = adverts.filter(
        F.col("category").isin(*rules.CATEGORIES)
    ).withColumn("data_role", role)
    return with_fair_price(
        eligible_adverts, ["listing_url", "category", "data_role", "price_kes"]
    )


def with_fair_price(adverts: DataFrame, output_columns: list[str]) -> DataFrame:
    """Return `output_columns` with `predicted_price_kes`, training on adverts whose `data_role` is `train`.

    The model is a ridge regression on log price, so each word, city and condition multiplies its
    category's baseline price by a factor. Predictions are clipped to the range of the training prices.
    """
    examples = materialize(
        with_features(adverts, _build_feature_tokens()).select(
            *output_columns, "features"
        )
    )
    train = examples.filter("data_role = 'train'").withColumn(
        "log_price", F.log("price_kes")
    )

    category_stats = (
        train.groupBy("category")
        .agg(
            F.count("*").alias("adverts"),
            F.avg("log_price").alias("mean"),
            F.min("log_price").alias("low"),
            F.max("log_price").alias("high"),
        )
        .collect()
    )
    if not category_stats:
        fallback_price = F.lit(float(rules.MIN_REAL_PRICE))
        return examples.select(
            *output_columns,
            fallback_price.alias("predicted_price_kes"),
            *get_fit_metrics(None),
        )

    train_count = sum(row.adverts for row in category_stats)
    global_mean = (
        math.fsum(row.mean * row.adverts for row in category_stats) / train_count
    )
    baseline = F.coalesce(
        *(
            F.when(F.col("category") == row.category, row.mean)
            for row in category_stats
        ),
        F.lit(global_mean),
    )
    regression = LinearRegression(solver="l-bfgs", **get_ridge_params(train_count))
    model = regression.fit(train.withColumn("label", F.col("log_price") - baseline))
    lower_bound = F.lit(min(row.low for row in category_stats))
    upper_bound = F.lit(max(row.high for row in category_stats))
    estimate = F.exp(
        F.least(F.greatest(baseline + F.col("prediction"), lower_bound), upper_bound)
    )
    return model.transform(examples).select(
        *output_columns, estimate.alias("predicted_price_kes"), *get_fit_metrics(model)
    )


def price_errors(estimates: DataFrame) -> DataFrame:
    """Compute the median and mean absolute log error per category on the test set. The median is approximate."""
    error = F.abs(F.log(F.col("predicted_price_kes") / F.col("price_kes")))
    return (
        estimates.filter("data_role = 'test'")
        .groupBy("category")
        .agg(
            F.count("*").alias("test_adverts"),
            F.percentile_approx(error, 0.5).alias("median_log_error"),
            F.avg(error).alias("mean_log_error"),
        )
    )
