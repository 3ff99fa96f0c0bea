"""Quality selection by ordinal regression on graded ratings.

A rating is a grade 0, 1, 2, ... One weight per hashed text feature gives a document a single
value; ordered thresholds cut that line into grades (cumulative-link model, logistic). From the
value follow the expected grade and the probability of reaching the top grade, by which documents
are selected.

Features are the distinct words and symbol runs of the whole text, and a few shares (repeated
words, upper-case words, distinct words) in tenths. Proximal steps keep the weights of words that
tell nothing at zero, so the model that travels to the tasks is small.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 22
#: At most about so many rated documents are used for training.
RATED_DOCUMENTS = 12_000
MIN_TOP_PROBABILITY = 0.5
_TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+")
_KNOWN_WORDS = 400_000


def text_features(text: str | None) -> set[str]:
    """The distinct features of a whole text; a null or blank text has only the shares of none."""
    text = text or ""
    words = text.split()
    n = max(1, len(words))
    found = set(_TOKEN.findall(text.lower()))
    found.add(f"repeated {10 * sum(map(eq, words, words[1:])) // n}")
    found.add(f"upper {10 * sum(map(str.isupper, words)) // n}")
    found.add(f"distinct {10 * len(set(words)) // n}")
    return found


def bucket(feature: str) -> int:
    return crc32(feature.encode()) % BUCKETS


class _Weights(dict):
    """Feature to weight, hashed on first use."""

    def __init__(self, by_bucket: dict[int, float]):
        self.by_bucket = by_bucket

    def __missing__(self, feature: str) -> float:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        weight = self[feature] = self.by_bucket.get(bucket(feature), 0.0)
        return weight


@dataclass
class GradeModel:
    """Non-zero weights by bucket, and ascending thresholds between the grades."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def values(self, texts: Iterator[str | None]) -> np.ndarray:
        weight = _Weights(self.weights)
        # Sorted, as a set gives its features in another order in each process.
        return np.array([sum(sorted(filter(None, map(weight.__getitem__, text_features(t))))) for t in texts])

    def reach(self, values: np.ndarray) -> np.ndarray:
        """Probability of at least grade 1, 2, ... (columns) for each value."""
        return _sigmoid(np.asarray(values)[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def train(features: list[np.ndarray], grades: np.ndarray, steps: int = 150, rate: float = 0.3,
          sparsity: float = 1e-4) -> GradeModel:
    """Fit weights and thresholds to documents given as arrays of distinct buckets.

    Full-batch proximal steps with a rate per weight. Without ratings, or with one grade only,
    every document reaches the top grade.
    """
    grades = np.asarray(grades, int)
    if len(set(grades.tolist())) < 2:
        return GradeModel({}, np.full(1, -20.0))
    sizes = np.array([len(f) for f in features])
    used, columns = np.unique(np.concatenate(features), return_inverse=True)
    starts, rows, n = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes), len(sizes)
    top = grades.max()
    above = grades[:, None] > np.arange(top)  # grade reaches level k + 1
    share = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
    thresholds = np.log((1 - share) / share)
    weights, scale, t_scale = np.zeros(len(used)), np.full(len(used), 1e-8), np.full(top, 1e-8)
    inside = np.arange(top)
    for _ in range(steps):
        value = np.add.reduceat(weights[columns], starts)
        p = _sigmoid(value[:, None] - thresholds)
        # P(grade) = reach(grade) - reach(grade + 1); its logarithm is differentiated.
        edge = np.hstack([np.ones((n, 1)), p, np.zeros((n, 1))])
        chance = np.maximum(edge[np.arange(n), grades] - edge[np.arange(n), grades + 1], 1e-9)
        slope = p * (1 - p)
        low, high = inside == grades[:, None] - 1, inside == grades[:, None]
        d_edge = (low * slope - high * slope) / chance[:, None] / n
        gradient = -np.bincount(columns, d_edge.sum(axis=1)[rows], len(used))
        scale += gradient ** 2
        step = rate / np.sqrt(scale)
        weights -= step * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * sparsity, 0)
        t_gradient = d_edge.sum(axis=0)
        t_scale += t_gradient ** 2
        thresholds = np.sort(thresholds - rate * t_gradient / np.sqrt(t_scale))
    kept = np.flatnonzero(weights)
    return GradeModel(dict(zip(used[kept].tolist(), weights[kept].tolist())), thresholds)


def different_texts(rated: DataFrame) -> DataFrame:
    """The distinct (text_hash, grade) of ``rated``; only these two columns are shuffled for it."""
    return rated.where("grade is not null").select("text_hash", F.col("grade").cast("int").alias("grade")).distinct()


def fit(rated: DataFrame, limit: int = RATED_DOCUMENTS) -> GradeModel:
    """Train on ``rated`` (text, grade); rows without a grade are left out.

    If ``rated`` is a join, give it also ``text_hash``, the ``xxhash64`` of each text, taken before the
    join. Texts that are only counted, or not drawn, then stay where they are.

    If there are more than ``limit`` different rated texts, about that many are drawn by their hash.
    Copies of a text with one grade count once, both in that number and in the sample, so they
    change neither. Features are taken from whole texts in the tasks; only their buckets are gathered.
    """
    if "text_hash" not in rated.columns:
        rated = rated.withColumn("text_hash", F.xxhash64("text"))
    share = min(1.0, limit / max(1, different_texts(rated).count()))

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [np.array(sorted(set(map(bucket, text_features(t)))), "<i4").tobytes() for t in part["text"]]
            yield pd.DataFrame({"features": found, "grade": part["grade"]})

    draw = F.pmod("text_hash", F.lit(1 << 20)) / float(1 << 20)
    drawn = rated.where("grade is not null").where(draw < share).select("text", F.col("grade").cast("int").alias("grade")).distinct()
    sample = drawn.mapInPandas(run, "features binary, grade int").toPandas()
    sample = sample.sort_values(["features", "grade"])
    return train([np.frombuffer(f, "<i4") for f in sample["features"]], sample["grade"].to_numpy())


def grade(quality: Column, toxic: Column) -> Column:
    """One graded rating from two judgements: 0 toxic, 1 poor, 2 good; null if neither says enough."""
    return F.when(toxic == 1, 0).when(quality == 0, 1).when(quality == 1, 2)


def with_quality(docs: DataFrame, model: GradeModel, min_probability: float = MIN_TOP_PROBABILITY) -> DataFrame:
    """``docs`` with expected_grade, top_probability and selected (it reaches ``min_probability``).

    Null and empty texts are graded like any other, by their features. Columns of these names
    are replaced.
    """
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            reach = model.reach(model.values(part))
            yield pd.DataFrame({"expected": reach.sum(axis=1), "top": reach[:, -1]})

    found = F.pandas_udf(score, "expected double, top double")
    return (docs.withColumn("_quality", found("text"))
            .withColumns({"expected_grade": F.col("_quality.expected"), "top_probability": F.col("_quality.top"),
                          "selected": F.col("_quality.top") >= min_probability}).drop("_quality"))
