"""Predict the probability that an advert is delisted within a week, from its price and text.

Absolute price is a weak predictor. What matters is the gap to the item's fair price, so the asking
price model runs first, and a logistic regression uses that gap and the advert's text tokens as features.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sokolens import rules
from sokolens.functions.prices import has_real_price
from sokolens.functions.text import fold
from sokolens.learning.asking_price import with_fair_price
from sokolens.learning.features import (
    get_fit_metrics,
    get_ridge_params,
    text_tokens,
    with_features,
)
from sokolens.session import materialize

WEEK_DAYS = 7
# Crawls can miss adverts, so the label is only reliable a few days after the week ends.
LABEL_MATURITY_DAYS = 10
TRAIN_AGE_DAYS = 24

# Most words don't predict a sale, so regularisation is much stronger than in the price model.
RIDGE_STRENGTH = 100.0
# An advert gets one token for each threshold that its log(asking price / fair price) exceeds.
PRICE_GAP_THRESHOLDS = [step / 50 for step in range(-25, 26)]

# Probabilities are rounded to this many decimal places to limit the number of points on the ROC curve.
CURVE_PLACES = 5

_ATTRIBUTE_COLUMNS = [
    "title",
    "description_snippet",
    "location",
    "condition",
    "price_kes",
]
_OUTPUT_COLUMNS = ["listing_url", "category", "data_role", "gone_in_week"]


def _build_feature_tokens() -> Column:
    price_gap = F.log(F.col("price_kes") / F.col("predicted_price_kes"))
    gap_tokens = F.array_compact(
        F.array(
            *(
                F.when(price_gap > threshold, f"gap>{threshold}")
                for threshold in PRICE_GAP_THRESHOLDS
            )
        )
    )
    attribute_tokens = (
        F.concat(F.lit(f"{name}="), fold(name))
        for name in ("category", "location", "condition")
    )
    return F.concat(
        gap_tokens,
        F.array(*attribute_tokens),
        text_tokens("title"),
        text_tokens("description_snippet"),
    )


def predict_sell_through(adverts: DataFrame, latest_day: date | None) -> DataFrame:
    """Return each priced advert with its `data_role`, `gone_in_week` label and predicted `gone_probability`.

    `adverts` holds the earliest fact row per URL with its `last_seen` date. The most recent adverts are
    `open` and have no label yet, the preceding two weeks are `test`, and only the rest are used for training.
    """
    age_days = F.datediff(F.lit(latest_day), "scrape_date")
    role_and_label = {
        "data_role": F.when(age_days < LABEL_MATURITY_DAYS, "open")
        .when(age_days < TRAIN_AGE_DAYS, "test")
        .otherwise("train"),
        "gone_in_week": F.when(
            age_days >= LABEL_MATURITY_DAYS,
            F.datediff("last_seen", "scrape_date") < WEEK_DAYS,
        ),
    }
    eligible_df = adverts.filter(
        F.col("category").isin(*rules.CATEGORIES) & has_real_price()
    ).withColumns(role_and_label)
    fair_price_df = with_fair_price(eligible_df, _OUTPUT_COLUMNS + _ATTRIBUTE_COLUMNS)
    features_df = materialize(
        with_features(fair_price_df, _build_feature_tokens()).select(
            *_OUTPUT_COLUMNS, "features"
        )
    )
    train_df = features_df.filter("data_role = 'train'").withColumn(
        "label", F.col("gone_in_week").cast("double")
    )

    train_size, positive_count = train_df.agg(
        F.count("*"), F.count_if("gone_in_week")
    ).first()
    if positive_count in (0, train_size):
        return features_df.select(
            *_OUTPUT_COLUMNS,
            F.lit((positive_count + 1) / (train_size + 2)).alias("gone_probability"),
            *get_fit_metrics(None),
        )
    model = LogisticRegression(**get_ridge_params(train_size, RIDGE_STRENGTH)).fit(
        train_df
    )
    probability = vector_to_array("probability")[1].alias("gone_probability")
    return model.transform(features_df).select(
        *_OUTPUT_COLUMNS, probability, *get_fit_metrics(model)
    )


def ranking_quality(predictions: DataFrame) -> DataFrame:
    """Return one row of test metrics: ROC AUC (ties count as half) and the observed and predicted delisting rates."""
    label_counts_df = (
        predictions.filter("data_role = 'test'")
        .groupBy(F.round("gone_probability", CURVE_PLACES).alias("probability"))
        .agg(
            F.count_if("gone_in_week").alias("gone"),
            F.count_if(~F.col("gone_in_week")).alias("stayed"),
        )
    )
    negatives_below = (
        F.sum("stayed").over(Window.orderBy("probability")) - F.col("stayed") / 2
    )
    return label_counts_df.withColumn("outranked", negatives_below).selectExpr(
        "zeroifnull(sum(gone + stayed)) AS test_adverts",
        "try_divide(sum(gone * outranked), double(sum(gone)) * sum(stayed)) AS area_under_roc",
        "sum(gone) / sum(gone + stayed) AS share_gone",
        "sum(probability * (gone + stayed)) / sum(gone + stayed) AS mean_probability",
    )
