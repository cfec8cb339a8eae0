"""Shared helpers for the text models: time-based train/test split and feature hashing."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Model
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokolens.functions.text import extract_words

HOLDOUT_DAYS = 14
# Feature hashing keeps the model size independent of the vocabulary and handles unseen words.
FEATURE_COUNT = 2**17
# L2 regularisation strength for the linear models, expressed as an equivalent number of adverts.
RIDGE_STRENGTH = 3.0
TOLERANCE = 1e-4
# Spark requires an iteration limit. This one is high enough that only the tolerance stops training.
_UNLIMITED_ITERATIONS = 2**31 - 1

FIT_METRIC_COLUMNS = ("iterations", "last_gain")


def get_ridge_params(
    train_size: int, strength: float = RIDGE_STRENGTH
) -> dict[str, float | bool]:
    """Return ridge parameters for a linear model. Features aren't standardised, so rare words are shrunk the most."""
    return {
        "regParam": strength / train_size,
        "standardization": False,
        "maxIter": _UNLIMITED_ITERATIONS,
        "tol": TOLERANCE,
    }


def get_fit_metrics(model: Model | None) -> list[Column]:
    """Return `iterations` and `last_gain`, the final iteration's loss reduction relative to the initial loss.

    Both are 0 if there is no model or it wasn't trained iteratively.
    """
    losses = (
        model.summary.objectiveHistory if getattr(model, "hasSummary", False) else [0.0]
    )
    last_gain = (losses[-2] - losses[-1]) / losses[0] if len(losses) > 1 else 0.0
    return [
        F.lit(value).alias(name)
        for name, value in zip(FIT_METRIC_COLUMNS, (len(losses) - 1, last_gain))
    ]


def data_role(latest_day: date | None) -> Column:
    """Return `test` for adverts first seen in the last two weeks, else `train`, for out-of-time evaluation."""
    return F.when(
        F.datediff(F.lit(latest_day), "scrape_date") < HOLDOUT_DAYS, "test"
    ).otherwise("train")


def text_tokens(column: str) -> Column:
    """Tokenise a text column into lower-case words, treating null as empty."""
    return extract_words(F.coalesce(column, F.lit("")))


def prefix_tokens(prefix: Column | str, tokens: Column) -> Column:
    """Prefix tokens with a column's value, so that the model learns separate weights for each value."""
    return F.transform(tokens, lambda token: F.concat_ws(":", prefix, token))


def with_features(adverts: DataFrame, tokens: Column) -> DataFrame:
    """Add `features`, a sparse binary vector of each advert's hashed tokens."""
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=FEATURE_COUNT, binary=True
    )
    return hashing_tf.transform(adverts.withColumn("tokens", tokens)).drop("tokens")
