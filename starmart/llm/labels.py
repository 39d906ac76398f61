"""Labelled documents for the classifiers: which rows may be learned from, and a logistic model as a column."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
SAMPLE = 20_000  # most labelled documents that a classifier learns from
TRAINING_TASKS = 4  # enough for so few rows; every step of a fit is a job, and so few sums are added up without another stage


def held_out() -> Column:
    """True for the fifth of all documents whose labels no classifier sees."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(FOLDS)) == 0


def training_documents(docs: DataFrame, labels: DataFrame, label: str, most: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0.0 or 1.0) of up to ``most`` labelled documents outside the held-out fold.

    Larger sets of labels are sampled by a hash of the id, so reruns learn from the same rows.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out()).select("doc_id", F.col(label).cast("double").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def weighted_column(intercept: float, weights: Iterable[float], features: list[Column]) -> Column:
    """The probability that a logistic model gives; features without weight stay out of the expression."""
    total = F.lit(float(intercept))
    for weight, feature in zip(weights, features):
        if weight:
            total = total + F.lit(float(weight)) * feature.cast("double")
    return 1 / (1 + F.exp(-total))


def logistic_column(training: DataFrame, features: list[Column]) -> Column:
    """The probability of label 1 as an expression of ``features``, fitted to ``label`` of ``training``.

    No weight is negative: the more of any feature, the higher the probability.
    With labels of one kind only, or none, the result is their share (0.5 without any).
    """
    low, high = training.agg(F.min("label"), F.max("label")).first()
    if low == high:
        return F.lit(0.5 if low is None else low)
    rows = training.select("label", array_to_vector(F.array(*[f.cast("double") for f in features])).alias("features")).coalesce(TRAINING_TASKS)
    least = Matrices.dense(1, len(features), [0.0] * len(features))
    model = LogisticRegression(maxIter=100, regParam=1e-4, lowerBoundsOnCoefficients=least).fit(rows)
    return weighted_column(model.intercept, model.coefficients.toArray(), features)
