"""Text quality by ordinal regression on graded ratings.

A cumulative-link model: one weight per hashed text feature gives a text's score,
and ordered thresholds cut the scores into grades, P(grade <= k) = sigmoid(t_k -
score).  All grades share the weights, so the model learns from every rating how
grades are ordered.  It gives the expected grade and, for selection, the
probability of each grade or a better one.

Features are words, runs of punctuation, words in capitals and immediate
repetitions, each hashed into one of ``N_BUCKETS`` weights.  A feature counts by the
root of its number, over a power of the text's length below one half (``LENGTH_POWER``),
so that a few insults still tell in a long text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_BUCKETS = 1 << 18
LENGTH_POWER = 0.35
TOKEN = re.compile(r"\w+|[^\w\s]+")
FEATURES = "buckets array<int>, values array<float>"


class _Buckets(dict):
    """Buckets of the tokens met so far; emptied when full."""

    def __missing__(self, token: str) -> int:
        if len(self) >= 200_000:
            self.clear()
        self[token] = bucket = crc32(token.encode()) % N_BUCKETS
        return bucket


BUCKETS = _Buckets()


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and values of a text's features; null and blank texts have none."""
    tokens = TOKEN.findall(text or "")
    counts = Counter(map(str.lower, tokens))
    counts["again "] = sum(map(str.__eq__, tokens, tokens[1:]))
    counts["capitals "] = sum(map(str.isupper, tokens))
    buckets = np.fromiter(map(BUCKETS.__getitem__, counts), np.int32, len(counts))
    values = np.fromiter(counts.values(), np.float32, len(counts))
    return buckets, np.sqrt(values) / np.float32(max(1, len(tokens)) ** LENGTH_POWER)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    """Shared weights and ordered thresholds; grades run from 0 to len(thresholds)."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, buckets: np.ndarray, values: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ..."""
        return _sigmoid(float(self.weights[buckets] @ values) - self.thresholds)


def fit_ordinal(rows: np.ndarray, buckets: np.ndarray, values: np.ndarray, grades: np.ndarray,
                turns: int = 300, rate: float = 0.3, penalty: float = 3e-5) -> OrdinalModel:
    """Maximum likelihood by Adam over all rated texts; entry i gives text ``rows[i]`` a feature.

    The first threshold is free and each next one lies above it by a positive gap,
    which keeps them in order.
    """
    n, top = len(grades), int(grades.max(initial=1))
    used, column = np.unique(buckets, return_inverse=True)
    share = np.array([(np.sum(grades <= k) + 1) / (n + 2) for k in range(top)])
    start = np.log(share / (1 - share))
    x = np.concatenate((np.zeros(len(used)), start[:1], np.log(np.maximum(np.diff(start), 1e-3))))
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for turn in range(1, turns + 1):
        w, gaps = x[:len(used)], np.exp(x[len(used) + 1:])
        cuts = x[len(used)] + np.concatenate(([0.0], np.cumsum(gaps)))
        score = np.bincount(rows, values * w[column], minlength=n)
        below = np.concatenate((np.zeros((n, 1)), _sigmoid(cuts - score[:, None]), np.ones((n, 1))), 1)
        low, high = below[np.arange(n), grades], below[np.arange(n), grades + 1]
        p = np.maximum(high - low, 1e-9)
        by_high, by_low = high * (1 - high) / p, -low * (1 - low) / p  # d log p / d threshold above, below
        by_cut = np.array([by_high[grades == k].sum() + by_low[grades == k + 1].sum() for k in range(top)])
        by_score = -(by_high + by_low)
        slope = np.concatenate((np.bincount(column, values * by_score[rows], minlength=len(used)) / n - penalty * w,
                                [by_cut.sum() / n], gaps * np.cumsum(by_cut[::-1])[::-1][1:] / n))
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        x = x + rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    weights = np.zeros(N_BUCKETS, np.float32)
    weights[used] = x[:len(used)]
    return OrdinalModel(weights, x[len(used)] + np.concatenate(([0.0], np.cumsum(np.exp(x[len(used) + 1:])))))


def graded(labels: DataFrame, quality: str = "quality", toxic: str = "toxic") -> DataFrame:
    """Ratings from two judgements: 0 poor text, 1 sound but toxic text, 2 sound text."""
    grade = F.when(F.col(quality) == 0, 0).when(F.col(toxic) == 1, 1).when(F.col(quality) == 1, 2)
    return labels.withColumn("grade", grade)


def train_quality_model(docs: DataFrame, ratings: DataFrame, key: str = "doc_id", grade: str = "grade",
                        text: str = "text", max_rated: int = 6_000) -> OrdinalModel:
    """Fit to about ``max_rated`` rated documents, picked by a hash of their key.

    Ratings without key or grade are left out and several ratings of a document
    count as the lowest.  Of rows that repeat a key, the smallest text counts.
    Without any rating every text has even chances.
    """
    rated = ratings.select(F.col(key).alias("key"), F.col(grade).alias("grade")).where("key is not null and grade is not null")
    share = max_rated / max(1, rated.count())
    picked = (rated.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share * 1_000_000)
              .groupBy("key").agg(F.min("grade").cast("int").alias("grade")))
    # The picked ratings are bounded by max_rated, whatever the number of documents.
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(picked), "key")
    found = found.groupBy("key").agg(F.first("grade").alias("grade"), F.min("text").alias("text"))
    sample = found.select("grade", _features(F.col("text")).alias("f")).toArrow()
    if not len(sample):
        return OrdinalModel(np.zeros(N_BUCKETS, np.float32), np.zeros(1))
    features = sample["f"].combine_chunks()
    buckets, values = features.field("buckets"), features.field("values")
    sizes = buckets.value_lengths().to_numpy()
    return fit_ordinal(np.repeat(np.arange(len(sizes)), sizes), buckets.flatten().to_numpy(),
                       values.flatten().to_numpy(), sample["grade"].to_numpy())


def _features(text: Column) -> Column:
    @F.arrow_udf(FEATURES)
    def features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [text_features(t.as_py()) for t in batch]
            yield pa.StructArray.from_arrays([pa.array([b for b, _ in found], pa.list_(pa.int32())),
                                              pa.array([v for _, v in found], pa.list_(pa.float32()))], ["buckets", "values"])

    return features(text)


def grade_quality(docs: DataFrame, model: OrdinalModel, text: str = "text", into: str = "grading") -> DataFrame:
    """Add the struct ``into``: ``expected`` grade and ``tails``, P(grade >= k) for k = 1, 2, ...

    Null and blank texts carry no evidence of quality and have expected grade 0.
    Rows, repeated ones too, and other columns stay; an existing column named ``into``
    is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    n_tails = len(model.thresholds)

    @F.arrow_udf("expected double, tails array<double>")
    def grade(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = []
            for t in batch:
                value = t.as_py()
                blank = value is None or not value.strip()
                found.append(np.zeros(n_tails) if blank else shared.value.tails(*text_features(value)))
            yield pa.StructArray.from_arrays([pa.array([float(x.sum()) for x in found], pa.float64()),
                                              pa.array(found, pa.list_(pa.float64()))], ["expected", "tails"])

    # Marked so that a filter on the result does not make Spark grade every text twice.
    return docs.withColumn(into, grade.asNondeterministic()(F.col(text)))
