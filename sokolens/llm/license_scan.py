"""Detect licence statements using only DataFrame operations.

A logistic regression on word unigrams and bigrams predicts each paragraph's licence family, or `unknown`.
Its probabilities are calibrated on held-out paragraphs, and each prediction is confirmed by comparing the
paragraph with the family's templates. The model is embedded in the expression, so no shuffle is needed.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sokolens.llm.expressions import (
    bind,
    nested_literal,
    create_local_table,
    evaluate_once,
    sample_training_rows,
)
from sokolens.llm.license_templates import (
    LICENSE_FAMILIES,
    UNKNOWN,
    LicenseFamily,
    generate_training_paragraphs,
)

# A newline ends a paragraph if it follows the end of a sentence or precedes a line with no letters or digits.
# Other newlines are treated as hard wrapping, which is common in licence headers.
PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[^\p{L}\p{N}\n]*+\n))"

# Words that carry no information about a licence unless paired with a non-stop word.
STOP_WORDS = "a an and any are as at be by for in is it not of on or that the this to with you".split()

HOLDOUT_FRACTION = 0.2
REG_PARAM = 1e-3
TOLERANCE = 1e-4

WEIGHT_BUCKETS_TYPE = "array<map<string, array<double>>>"
TEMPLATES_TYPE = "map<string, array<struct<template: string, bigrams: array<string>>>>"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(
        next_words, lambda word, index: F.concat_ws(" ", words[index], word)
    )


def _ngrams(words: Column) -> Column:
    return F.array_union(words, _bigrams(words))


def _fit_calibration(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search for the logit scale and the shift of class 0 that give the lowest held-out log loss.

    Targets are smoothed as in Platt scaling, so that separable examples don't cause overconfidence.
    """
    num_samples, num_classes = logits.shape
    targets = (np.eye(num_classes)[labels] * num_samples + 1) / (
        num_samples + num_classes
    )

    def log_loss(params: tuple[float, float]) -> float:
        adjusted = logits * params[0] + np.eye(num_classes)[0] * params[1]
        return -(
            targets * (adjusted - np.logaddexp.reduce(adjusted, axis=1, keepdims=True))
        ).sum()

    return (
        min(product(np.geomspace(0.25, 4, 33), np.linspace(-4, 4, 33)), key=log_loss)
        if num_samples
        else (1.0, 0.0)
    )


@dataclass(frozen=True)
class LicenseScanner:
    """A licence classifier with calibrated weights per n-gram and class, and templates per family. Class 0 is `unknown`."""

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: dict[str, list[dict]]
    held_out_accuracy: float

    @classmethod
    def standard(cls, spark: SparkSession) -> LicenseScanner:
        """Train a scanner on the built-in licence families in `license_templates`."""
        return cls.fit(
            create_local_table(
                spark, generate_training_paragraphs(), "paragraph string, family string"
            )
        )

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
        max_rows: int = 50_000,
        max_features: int = 20_000,
    ) -> LicenseScanner:
        """Train on at most `max_rows` rows of `paragraph` and `family`, sampled by hash.

        A fifth of the sample is held out for calibration. The vocabulary is the `max_features` most frequent
        n-grams. A null family is treated as `unknown`, and rows with a null paragraph are dropped.
        """
        family = F.coalesce("family", F.lit(UNKNOWN)).alias("family")
        sample = sample_training_rows(
            labelled.select("paragraph", family).dropna(), max_rows
        ).select(
            "family",
            bind(_words(F.col("paragraph")), _ngrams).alias("ngrams"),
            (F.rand(0) < HOLDOUT_FRACTION).alias("held_out"),
        )
        try:
            return cls._fit_sample(sample.persist(), families, max_features)
        finally:
            sample.unpersist()

    @classmethod
    def _fit_sample(
        cls, sample: DataFrame, families: Mapping[str, LicenseFamily], max_features: int
    ) -> LicenseScanner:
        training = sample.filter("NOT held_out")
        labels = {row.family for row in training.select("family").distinct().collect()}
        if UNKNOWN not in labels or len(labels) < 2:
            raise ValueError(
                "Training needs unknown paragraphs and those of at least one family."
            )
        classes = [UNKNOWN, *sorted(labels - {UNKNOWN})]
        ngram_counts = (
            training.select(F.explode("ngrams").alias("ngram")).groupBy("ngram").count()
        )
        informative_ngrams = ngram_counts.filter(
            F.size(F.array_except(F.split("ngram", " "), F.lit(STOP_WORDS))) > 0
        )
        vocabulary = [
            row.ngram
            for row in informative_ngrams.orderBy(F.desc("count"), "ngram").take(
                max_features
            )
        ]

        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "ngrams", "features", binary=True
        )
        label = F.array_position(F.lit(classes), F.col("family")) - 1
        examples = vectorizer.transform(sample).withColumn("label", label)
        regression = LogisticRegression(
            family="multinomial",
            regParam=REG_PARAM,
            standardization=False,
            tol=TOLERANCE,
            maxIter=2**31 - 1,
        )
        model = regression.fit(examples.filter("NOT held_out"))

        predictions = model.transform(examples.filter("held_out"))
        held_out = predictions.select(
            vector_to_array("rawPrediction"), "label"
        ).collect()
        logits = np.array([row[0] for row in held_out]).reshape(-1, len(classes))
        true_labels = np.array([row.label for row in held_out], int)
        scale, shift = _fit_calibration(logits, true_labels)
        shifts = np.eye(len(classes))[0] * shift
        return cls(
            classes,
            (model.interceptVector.toArray() * scale + shifts).tolist(),
            dict(
                zip(
                    vocabulary,
                    (model.coefficientMatrix.toArray().T * scale).round(4).tolist(),
                )
            ),
            _build_template_bigrams(sample.sparkSession, families),
            float(
                ((logits * scale + shifts).argmax(axis=1) == true_labels).sum()
                / max(1, len(true_labels))
            ),
        )

    def classify(self, docs: DataFrame) -> DataFrame:
        """Predict the most likely `family` of each `paragraph`, with its `probability` and the `unknown_probability`.

        `paragraph_number` is zero-based. Paragraphs with no vocabulary words other than stop words have no
        evidence for any family and are filtered out. `ngrams` lists the paragraph's n-grams.
        """
        keywords = sorted(
            {word for ngram in self.weights for word in ngram.split()}.difference(
                STOP_WORDS
            )
        )
        paragraphs = F.posexplode(
            F.split(F.col("text").cast("string"), PARAGRAPH_BREAK_PATTERN)
        )
        probabilities = F.col("probabilities")
        predicted_index = (
            F.array_position(probabilities, F.array_max(probabilities)) - 1
        )
        return (
            docs.select("doc_id", paragraphs.alias("paragraph_number", "paragraph"))
            .withColumn("words", evaluate_once(_words(F.col("paragraph"))))
            .filter(F.exists("words", lambda word: word.isin(keywords)))
            .withColumn("ngrams", evaluate_once(_ngrams(F.col("words"))))
            .withColumn(
                "probabilities", evaluate_once(self._probabilities(F.col("ngrams")))
            )
            .withColumn("family", F.lit(self.classes)[predicted_index])
            .withColumns(
                {
                    "probability": F.array_max(probabilities),
                    "unknown_probability": probabilities[0],
                }
            )
            .drop("words", "probabilities")
        )

    def scan(self, docs: DataFrame, min_similarity: float = 0.75) -> DataFrame:
        """Scan each document in full and return one row per paragraph that `classify` assigns to a known family.

        `template` is the family's best-matching template and `similarity` is the fraction of its bigrams found
        in the paragraph. The match is `confirmed` if `similarity` is at least `min_similarity`.

        A null or empty text has no matches, a null `doc_id` stays null, and duplicate rows are reported once
        per occurrence. Ties between classes prefer `unknown` and are otherwise broken by name; ties between
        templates prefer the longer one. Empty input returns no rows.
        """

        def score_template(template: Column) -> Column:
            bigrams = template["bigrams"]
            similarity = F.size(
                F.array_intersect(F.col("ngrams"), bigrams)
            ) / F.greatest(F.size(bigrams), F.lit(1))
            return F.struct(
                similarity.alias("similarity"),
                F.size(bigrams),
                template["template"].alias("template"),
            )

        best_match = F.array_max(
            F.transform(
                nested_literal(self.templates, TEMPLATES_TYPE)[F.col("family")],
                score_template,
            )
        )
        return (
            self.classify(docs)
            .filter(F.col("family") != UNKNOWN)
            .withColumn("nearest", best_match)
            .selectExpr(
                "* EXCEPT (ngrams, nearest)",
                "nearest.template",
                "nvl(nearest.similarity, 0) AS similarity",
            )
            .withColumn("confirmed", F.col("similarity") >= min_similarity)
        )

    def _probabilities(self, ngrams: Column) -> Column:
        """Compute the class probabilities for an array of n-grams.

        Spark map lookups are linear scans, so the weights are bucketed into many small maps by CRC32.
        """
        buckets: list[dict] = [{} for _ in self.weights]
        for ngram, weights in self.weights.items():
            buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = weights

        def add_weights(logits: Column, ngram: Column) -> Column:
            weights = nested_literal(buckets, WEIGHT_BUCKETS_TYPE)[
                F.crc32(ngram.cast("binary")) % len(buckets)
            ][ngram]
            return F.coalesce(
                F.zip_with(weights, logits, lambda weight, logit: weight + logit),
                logits,
            )

        def softmax(logits: Column) -> Column:
            def probability(logit: Column) -> Column:
                return 1 / F.aggregate(
                    logits,
                    F.lit(0.0),
                    lambda acc, other_logit: acc + F.exp(other_logit - logit),
                )

            return F.transform(logits, probability)

        return bind(
            F.aggregate(
                ngrams, nested_literal(self.intercepts, "array<double>"), add_weights
            ),
            softmax,
        )


def _build_template_bigrams(
    spark: SparkSession, families: Mapping[str, LicenseFamily]
) -> dict[str, list[dict]]:
    """Compute each family's template bigrams in Spark, so templates and paragraphs are tokenized identically."""
    template_rows = (
        (label, text)
        for label, family in families.items()
        for text in family.names + family.notices
    )
    templates: dict[str, list[dict]] = {}
    templates_df = create_local_table(
        spark, template_rows, "family string, template string"
    )
    for row in templates_df.withColumn(
        "bigrams", F.array_distinct(bind(_words(F.col("template")), _bigrams))
    ).collect():
        templates.setdefault(row.family, []).append(
            {"template": row.template, "bigrams": row.bigrams}
        )
    return templates
