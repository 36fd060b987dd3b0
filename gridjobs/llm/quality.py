"""Text quality from trusted good documents and unlabelled web text.

Positive-unlabelled learning after Kiryo et al., Positive-Unlabeled Learning with
Non-Negative Risk Estimator (2017): the risk of the unlabelled documents less the
share of it that good documents explain estimates the risk of the bad ones, and
training keeps that estimate from falling below zero. Bad documents need no labels.
The share of good ones among all, the class prior, is estimated from the same texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gridjobs.llm.words import find_words, text_slices

_CLASSES = np.full(256, 9, dtype=np.int64)
for _number, _bytes in enumerate((
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)), b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
    b" \t", b"\n\r\x0b\x0c", b".,;:", b"!?", b"|", b"*#$%&@^~=_<>{}[]\\",
)):
    _CLASSES[list(_bytes)] = _number
N_CLASSES = 10
N_FEATURES = N_CLASSES + 11
_LINES = np.zeros(256, dtype=bool)
_LINES[[10, 13]] = True


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of numbers per document: what its bytes, words and lines are like."""
    n = len(offsets) - 1
    owner = np.repeat(np.arange(n), np.diff(offsets))
    classes = np.bincount(owner * N_CLASSES + _CLASSES[data], minlength=n * N_CLASSES).reshape(n, N_CLASSES)
    columns = [*(classes / np.maximum(np.diff(offsets), 1)[:, None]).T, np.log1p(np.diff(offsets))]
    for separators in (None, _LINES):
        parts = find_words(data, offsets, lower=True, **({} if separators is None else {"separators": separators}))
        count = np.diff(parts.first)
        doc, length = np.repeat(np.arange(n), count), parts.end - parts.start
        _, once = np.unique(parts.hash + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)
        some = np.maximum(count, 1)
        columns += [np.log1p(count), np.bincount(doc, length, n) / some, np.bincount(doc[once], length[once], n) / np.maximum(np.bincount(doc, length, n), 1)]
        if separators is None:
            last = _CLASSES[data[parts.end - 1]] if len(doc) else np.zeros(0, dtype=np.int64)
            again = (parts.hash[1:] == parts.hash[:-1]) & (doc[1:] == doc[:-1])
            columns += [np.bincount(doc[1:], again, n) / some, np.bincount(doc, last == 6, n) / some, np.bincount(doc, last >= 7, n) / some, np.bincount(doc, length <= 3, n) / some]
    return np.stack(columns, axis=1)


class QualityModel(NamedTuple):
    """A logistic model over steps: feature f exceeds its i-th threshold."""

    thresholds: np.ndarray
    weights: np.ndarray
    bias: float

    def steps(self, features: np.ndarray) -> np.ndarray:
        return (features[:, :, None] > self.thresholds).reshape(len(features), -1)

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.steps(features) @ self.weights + self.bias)))


def fit_quality(good: np.ndarray, unlabelled: np.ndarray, prior: float, n_steps: int = 12, rounds: int = 250,
                rate: float = 0.05, decay: float = 1e-3) -> QualityModel:
    """Minimises the non-negative risk of the logistic loss with Adam steps."""
    prior = min(max(prior, 0.01), 0.99)
    if not len(good) or not len(unlabelled):
        return QualityModel(np.zeros((N_FEATURES, 1)), np.zeros(N_FEATURES), float(np.log(prior / (1 - prior))))
    levels = np.linspace(0, 1, n_steps + 2)[1:-1]
    model = QualityModel(np.quantile(unlabelled, levels, axis=0).T, np.zeros(good.shape[1] * n_steps), 0.0)
    g, u = model.steps(good).astype(np.float32), model.steps(unlabelled).astype(np.float32)
    w, b = np.zeros(g.shape[1], dtype=np.float32), np.log(prior / (1 - prior))
    m, v = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for t in range(1, rounds + 1):
        pg, pu = 1 / (1 + np.exp(-(g @ w + b))), 1 / (1 + np.exp(-(u @ w + b)))
        # -log(1 - p) is the loss of calling a document bad when it counts as good
        bad_risk = -np.log1p(-np.minimum(pu, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(pg, 1 - 1e-9)).mean()
        dg, du = -prior * pg / len(g), pu / len(u)
        if bad_risk < 0:
            dg, du = -dg, -du
        else:
            dg = dg + prior * (pg - 1) / len(g)
        slope = np.append(dg.astype(np.float32) @ g + du.astype(np.float32) @ u + decay * w, dg.sum() + du.sum())
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        step = rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
        w, b = (w - step[:-1]).astype(np.float32), b - step[-1]
    return QualityModel(model.thresholds, w, float(b))


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good documents among the unlabelled ones.

    Above any score, the unlabelled hold at least that share of what the good ones hold
    there; where a model tells both apart best, hardly more. Each half of the documents
    is counted by a model that the other half trained."""
    if len(good) < 4 or len(unlabelled) < 4:
        return 0.5
    shares = []
    for half in (0, 1):
        model = fit_quality(good[half::2], unlabelled[half::2], 0.5)
        own, others = np.sort(model.score(good[1 - half :: 2])), np.sort(model.score(unlabelled[1 - half :: 2]))
        # Levels that keep half of the good ones or more leave enough documents to count.
        levels = own[: len(own) // 2 + 1]
        above_own, above_others = (1 - np.searchsorted(x, levels) / len(x) for x in (own, others))
        shares.append((above_others / above_own).min())
    return float(min(np.mean(shares), 1.0))


def train_quality(documents: DataFrame, labels: DataFrame, max_good: int = 4_000, max_unlabelled: int = 8_000) -> QualityModel:
    """Learns from the texts of documents labelled 1 and of any documents.

    `labels` holds doc_id and label; only its 1s, the good documents, are read. Training
    reads at most max_good and max_unlabelled documents, chosen by a hash of their ids.
    Without good documents every text scores 0.5."""
    good = _features(documents, sample_ids(labels.where("label = 1"), max_good))
    unlabelled = _features(documents, sample_ids(documents, max_unlabelled))
    return fit_quality(good, unlabelled, estimate_prior(good, unlabelled))


def sample_ids(rows: DataFrame, most: int) -> DataFrame:
    """The ids of at most `most` rows, the same for the same ids."""
    return rows.where("doc_id is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def _features(documents: DataFrame, ids: DataFrame) -> np.ndarray:
    texts = documents.select("doc_id", "text").join(F.broadcast(ids.distinct()), "doc_id")
    rows = texts.select(F.xxhash64("doc_id").alias("at"), "text").mapInArrow(_feature_rows, "at bigint, features binary").collect()
    return np.array([np.frombuffer(f) for _, f in sorted((r.at, bytes(r.features)) for r in rows)]).reshape(len(rows), -1)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [f.astype(float).tobytes() for _, _, data, offsets in text_slices(batch) for f in text_features(data, offsets)]
        yield pa.RecordBatch.from_arrays([batch.column("at"), pa.array(rows, pa.binary())], ["at", "features"])


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """All columns of `documents` and `score`, the probability that the text is good.

    Null and empty texts are scored like any other; a column named score is replaced."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text_features(data, offsets)) for _, _, data, offsets in text_slices(batch)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())], [*batch.schema.names, "score"])

    documents = documents.drop("score")
    return documents.mapInArrow(score, StructType([*documents.schema.fields, StructField("score", DoubleType())]))
