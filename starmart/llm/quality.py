"""Text quality: a sparse ensemble of rules over text statistics.

Trees grown on labelled documents are taken apart: every path from a root is a rule, a conjunction
of bounds on statistics. A lasso-weighted logistic model keeps the few rules that matter, and the
result is one Spark column expression that anyone can read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import words as W
from starmart.llm.labels import TRAINING_TASKS, held_out, logistic_column, training_documents, weighted_column
from starmart.llm.tables import documents, stored

PART_BYTES = 4 << 20
TREES = 12
DEPTH = 3
LASSO = 1e-3
TOLERANCE = 1e-6  # the fit ends when a step moves no weight by more
LOW = 0.3  # documents scored below this are of low quality

_BYTES = np.arange(256)
_KINDS = {
    "capitals": (_BYTES >= 65) & (_BYTES <= 90),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "stops": np.isin(_BYTES, list(b".,;:?")),
    "shouts": _BYTES == ord("!"),
    "signs": np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_`{|}~")),
    "accents": _BYTES >= 128,
    "lines": _BYTES == 10,
}
STATISTICS = (*_KINDS, "words", "letters_a_word", "different_words", "different_pairs", "most_frequent_word")


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of its bytes by kind, its size in words (logarithm) and how varied these are."""
    data, at = W.text_bytes(texts)
    size = np.maximum(1, np.diff(at))
    shares = [np.diff(np.append(0, np.cumsum(kind[data]))[at]) / size for kind in _KINDS.values()]
    found = W.words_of(texts, fold_case=True)
    pairs = W.runs(found.hashes, 2)
    n = np.diff(found.bounds)
    varied = np.zeros((3, len(n)))
    for i, (a, b) in enumerate(zip(found.bounds, found.bounds[1:])):
        if b > a:
            s = np.sort(found.hashes[a:b])
            first = np.flatnonzero(np.append(True, s[1:] != s[:-1]))
            p = np.sort(pairs[a : b - 1])
            varied[:, i] = len(first) / (b - a), (1 + (p[1:] != p[:-1]).sum()) / max(1, len(p)), np.diff(first, append=b - a).max() / (b - a)
    return np.column_stack([*shares, np.log1p(n), size / np.maximum(1, n), *varied])


def _measure(names: list[str]):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text", PART_BYTES):
                x = text_statistics(part.column("text"))
                lists = pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), pa.array(x.reshape(-1)))
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in names], lists], names=[*names, "_statistics"])

    return measure


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text`` but with ``_statistics``, in the order of ``STATISTICS``."""
    names = [c for c in docs.columns if c != "text"]
    schema = docs.drop("text").withColumn("_statistics", F.array(F.lit(0.0))).schema
    return docs.mapInArrow(_measure(names), schema)


def rules_of(forest: str) -> list[tuple[tuple[int, str, float], ...]]:
    """All different paths in the printed form of MLlib's trees, as (statistic, comparison, bound) triples."""
    rules, path = set(), []
    for line in forest.splitlines():
        if step := re.match(r"( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path = [p for p in path if p[0] < len(step[1])] + [(len(step[1]), (int(step[2]), step[3], float(step[4])))]
            rules.add(tuple(sorted({condition for _, condition in path})))
    return sorted(rules)


def _holds(rule: tuple[tuple[int, str, float], ...]) -> Column:
    parts = [F.col("_statistics")[i] <= bound if sign == "<=" else F.col("_statistics")[i] > bound for i, sign, bound in rule]
    return reduce(and_, parts)


def lasso_fit(x: np.ndarray, y: np.ndarray, counts: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """Intercept and weights of the logistic model with the least mean loss plus ``penalty`` times its absolute weights.

    Row ``i`` of ``x`` occurs ``counts[i]`` times with label ``y[i]``. The penalty is on the weights
    of standardised columns, so rare and common rules are treated alike. Accelerated proximal
    gradient steps, which start anew whenever they overshoot.
    """
    share = counts / counts.sum()
    mean = share @ x
    spread = np.sqrt(share @ (x - mean) ** 2)
    varied = spread > 0
    z = np.column_stack([np.ones(len(x)), (x[:, varied] - mean[varied]) / spread[varied]])
    step = 4 / np.linalg.eigvalsh(z.T @ (z * share[:, None]))[-1]
    shrink = step * np.append(0.0, np.full(varied.sum(), penalty))
    at = ahead = np.zeros(z.shape[1])
    pace = 1.0
    while True:
        moved = ahead - step * (z.T @ (share * (0.5 + 0.5 * np.tanh(z @ ahead / 2) - y)))
        new = np.sign(moved) * np.maximum(np.abs(moved) - shrink, 0)
        if np.abs(new - ahead).max() <= TOLERANCE:
            break
        if (ahead - new) @ (new - at) > 0:
            pace = 1.0
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        at, ahead, pace = new, new + (pace - 1) / faster * (new - at), faster
    weights = np.zeros(x.shape[1])
    weights[varied] = new[1:] / spread[varied]
    return float(new[0] - weights @ mean), weights


def quality_column(docs: DataFrame, labels: DataFrame) -> Column:
    """The probability of good quality as an expression of ``_statistics``, learned from ``labels.quality``."""
    training = stored(measured(training_documents(docs, labels, "quality")))
    rows = training.select("label", array_to_vector("_statistics").alias("features")).coalesce(TRAINING_TASKS)
    if rows.select("label").distinct().count() < 2:
        return logistic_column(training, [])
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(rows)
    rules = [_holds(r) for r in rules_of(forest.toDebugString)]
    if not rules:
        return F.lit(0.5)
    # Documents for which the same rules hold count as one row, so at most SAMPLE short rows come back.
    alike = training.groupBy(F.array(*rules).alias("holds"), "label").count().orderBy("holds", "label").toPandas()
    x = np.array(alike["holds"].tolist(), dtype=float)
    return weighted_column(*lasso_fit(x, alike["label"].to_numpy(), alike["count"].to_numpy(), LASSO), rules)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the probability that readers would call it good, and whether it passes."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    score = quality_column(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return measured(docs).select(
        "doc_id", held_out().alias("held_out"), score.alias("score"), (score >= LOW).cast("int").alias("predicted")
    )
