"""A text quality classifier learned from trusted positives and unlabelled text.

A logistic model over simple text statistics minimises the non-negative
unbiased risk: the loss on trusted good documents weighted by the class prior,
plus the loss that unlabelled documents would have as bad ones, less the
share of it that hidden good documents cause. That difference estimates a
risk and cannot truly be below zero; a step that finds it there undoes it
rather than fitting it further.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import id_and_bytes, slices

#: Documents of each kind that the model is fitted on; prior and scores use all rows.
SAMPLE_DOCUMENTS = 8_000
STEPS = 1_500
RATE = 0.02
SHRINK = 1e-3
PUNCTUATION = np.array([*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])


def text_features(text: bytes) -> np.ndarray:
    """Shares of punctuation and character kinds, and how varied words and lines are."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(1, len(text))
    words, lines = text.split(), text.split(b"\n")
    n, distinct = max(1, len(words)), len(set(words))
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    kinds = [counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum(), counts[128:].sum(), counts[32], counts[10]]
    shape = [
        distinct / n, np.log(distinct + 1) / np.log(n + 2), np.log1p(n), len(text) / n / 10,
        len(set(lines)) / len(lines), max(map(len, words), default=0) / max(1, len(text)), repeated / n,
    ]
    return np.concatenate([np.sqrt(counts[PUNCTUATION]), kinds, shape])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class QualityModel:
    """A fitted model; without any positives to learn from, every score is 0.5."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        standard = np.clip((features - self.mean) / self.scale, -8, 8)
        return _sigmoid(standard @ self.weights[:-1] + self.weights[-1])


def fit_nonnegative(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative unbiased risk by full-batch gradient steps."""
    width = len(text_features(b""))
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width + 1))
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-6
    standard = lambda x: np.column_stack([np.clip((x - mean) / scale, -8, 8), np.ones(len(x))])
    good, mixed = standard(positive), standard(unlabelled)
    weights = first = second = np.zeros(width + 1)
    for step in range(1, STEPS + 1):
        on_good, on_mixed = good @ weights, mixed @ weights
        bad_risk = np.logaddexp(0, on_mixed).mean() - prior * np.logaddexp(0, on_good).mean()
        good_slope = prior * good.T @ (_sigmoid(on_good) - 1) / len(good)
        bad_slope = mixed.T @ _sigmoid(on_mixed) / len(mixed) - prior * good.T @ _sigmoid(on_good) / len(good)
        slope = (good_slope + bad_slope if bad_risk >= 0 else -bad_slope) + SHRINK * weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights = weights - RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, weights)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for about one row in ``folds``, fixed by the id alone; false without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def _features(batches):
    for ids, texts in slices(batches):
        packed = [text_features(text).tobytes() for text in texts]
        yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "features": packed})


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Fit on documents labelled good and on documents of any kind, whose labels are not used.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); the class prior
    is the share of good among all labelled rows that may be learned from.
    Held-out rows are never used. At most ``sample`` documents of each kind,
    taken in order of a hash of their id, are fitted on. Repeated ids count
    once, columns with other names take no part, and without any documents or
    good labels every score is one half.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    prior = known.agg(F.avg("quality")).first()[0] or 0.0
    by_hash = [F.xxhash64("doc_id"), "doc_id"]
    good = known.where("quality = 1").select("doc_id", F.lit(True).alias("good")).distinct().orderBy(*by_hash).limit(sample)
    # Labelled documents are part of the text at large, and may be all there is.
    mixed = docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id").distinct().select("doc_id", F.lit(False).alias("good")).orderBy(*by_hash).limit(sample)
    # Never more than twice the sample of ids.
    chosen = F.broadcast(good.unionByName(mixed))
    picked = id_and_bytes(docs).join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi").mapInArrow(_features, "doc_id long, features binary")
    rows = picked.join(chosen, "doc_id").toPandas().sort_values("doc_id", kind="stable")
    matrix = lambda part: np.array([np.frombuffer(x) for x in part["features"]])
    return fit_nonnegative(matrix(rows[rows["good"]]), matrix(rows[~rows["good"]]), float(prior))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The chance, from 0 to 1, that a text is good; null and empty texts are scored too."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack([text_features(x) for x in texts])) if len(texts) else np.array([], float))

    return score(F.coalesce(text, F.lit("")).cast("binary"))
