"""Classify an advert's condition and category from its title and description."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokolens import rules
from sokolens.learning.features import (
    FIT_METRIC_COLUMNS,
    data_role,
    get_fit_metrics,
    get_ridge_params,
    text_tokens,
    with_features,
)
from sokolens.session import materialize

# Nearly all hashed features are unused, so add-one smoothing would give them most of the probability mass.
SMOOTHING = 0.01


def _build_text_tokens() -> Column:
    return F.concat(text_tokens("title"), text_tokens("description_snippet"))


def _with_probabilities(
    features_df: DataFrame,
    target: str,
    classes: Sequence[str],
    build_estimator: Callable[[int], Estimator],
) -> DataFrame:
    """Fit `build_estimator(train_size)` on the training rows and add per-class `probabilities` and fit metrics.

    Class weights are balanced. A class with no training rows gets probability 0, unless the training
    set is empty, in which case the probabilities are uniform.
    """
    train_df = features_df.filter("data_role = 'train'")
    class_counts = dict(train_df.groupBy(target).count().collect())
    train_classes = [name for name in classes if name in class_counts]
    if len(train_classes) < 2:
        probabilities = [
            float(name in train_classes) if train_classes else 1 / len(classes)
            for name in classes
        ]
        return features_df.select(
            "*", F.lit(probabilities).alias("probabilities"), *get_fit_metrics(None)
        )

    label = (F.array_position(F.lit(train_classes), F.col(target)) - 1).cast("int")
    train_size = sum(class_counts.values())
    weight = F.get(
        F.lit(
            [
                train_size / len(train_classes) / class_counts[name]
                for name in train_classes
            ]
        ),
        label,
    )
    model = build_estimator(train_size).fit(
        train_df.withColumns({"label": label, "weight": weight})
    )
    scored_df = model.transform(features_df).withColumn(
        "probability", vector_to_array("probability")
    )
    probabilities = (
        (
            F.col("probability")[train_classes.index(name)]
            if name in train_classes
            else F.lit(0.0)
        )
        for name in classes
    )
    return scored_df.select(
        "*", F.array(*probabilities).alias("probabilities"), *get_fit_metrics(model)
    )


def classify_conditions(adverts: DataFrame, latest_day: date | None) -> DataFrame:
    """Return each car and phone advert with its `data_role`, `new_probability` and `predicted_condition`.

    Uses logistic regression because only a few phrases are predictive of the condition. Naive Bayes
    accumulates noise from the uninformative features and is markedly less accurate.
    """

    def build_estimator(train_size: int) -> Estimator:
        return LogisticRegression(weightCol="weight", **get_ridge_params(train_size))

    role = F.when(F.col("condition") == "N/A", "unlabelled").otherwise(
        data_role(latest_day)
    )
    eligible_df = adverts.filter("category IN ('cars', 'phones')").withColumn(
        "data_role", role
    )
    output_columns = ["listing_url", "category", "condition", "data_role"]
    features_df = materialize(
        with_features(eligible_df, _build_text_tokens()).select(
            *output_columns, "features"
        )
    )
    return _with_probabilities(
        features_df, "condition", ["New", "Used"], build_estimator
    ).selectExpr(
        *output_columns,
        "probabilities[0] AS new_probability",
        "if(new_probability >= 0.5, 'New', 'Used') AS predicted_condition",
        *FIT_METRIC_COLUMNS,
    )


def find_misfiled_adverts(adverts: DataFrame, latest_day: date | None) -> DataFrame:
    """Predict each advert's category from its text and flag it as `suspect` if the posted category differs.

    Categories have distinct vocabularies, so Naive Bayes separates them in a single aggregation and
    is robust to the small amount of label noise.
    """

    def build_estimator(_train_size: int) -> Estimator:
        return NaiveBayes(smoothing=SMOOTHING, weightCol="weight")

    eligible_df = adverts.filter(F.col("category").isin(*rules.CATEGORIES)).withColumn(
        "data_role", data_role(latest_day)
    )
    output_columns = ["listing_url", "category", "data_role"]
    features_df = materialize(
        with_features(eligible_df, _build_text_tokens()).select(
            *output_columns, "features"
        )
    )
    predicted_category = F.lit(list(rules.CATEGORIES))[
        F.array_position("probabilities", F.array_max("probabilities")) - 1
    ]
    return (
        _with_probabilities(features_df, "category", rules.CATEGORIES, build_estimator)
        .select(
            *output_columns,
            predicted_category.alias("predicted_category"),
            *FIT_METRIC_COLUMNS,
        )
        .withColumn("suspect", F.expr("predicted_category != category"))
    )


def accuracy_by_class(predictions: DataFrame, target: str) -> DataFrame:
    """Return the test accuracy of `predicted_<target>` per class, plus an overall row labelled `all`."""
    is_correct = (F.col(target) == F.col(f"predicted_{target}")).cast("int")
    return (
        predictions.filter("data_role = 'test'")
        .select(target, is_correct.alias("right"))
        .rollup(target)
        .agg(F.count("*").alias("test_adverts"), F.avg("right").alias("accuracy"))
        .fillna({target: "all"})
    )
