"""Quality classifier: naive Bayes support vectors over n-gram indicators.

A document is the set of n-grams it holds: one and two words, and one to three word
shapes (letter case, digits, symbols, closing symbols, a word said again). Each n-gram is
scaled by its class log-count ratio, and a linear hinge-loss model is fitted to the
scaled indicators by dual coordinate descent. A sigmoid fitted on documents left out of
that fit turns the margin into a score.

The model is fitted on a bounded sample of labelled documents. Scoring reads whole texts,
in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.llm.texts import Rolling, grams, mix, pieces, schema_with, word_spans

BITS = 18  # n-grams are hashed to 2**BITS features
SAMPLE = 8000  # labelled documents that a model is fitted on, about
LOWER, UPPER, DIGIT, SYMBOL, OTHER = 1, 2, 4, 8, 16

_KIND = np.full(256, SYMBOL, np.uint8)
_KIND[ord("a"):ord("z") + 1], _KIND[ord("A"):ord("Z") + 1], _KIND[ord("0"):ord("9") + 1] = LOWER, UPPER, DIGIT
_KIND[128:] = OTHER


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text: its number, and the feature, in order."""
    starts, ends, owner = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = Rolling(data, lower=True).ranges(starts, ends)
    kinds = _KIND[data]
    shape = np.bitwise_or.reduceat(kinds, starts).astype(np.uint64)
    closing = np.maximum(ends - 2, starts)
    closed = (kinds[ends - 1] == SYMBOL) & (kinds[closing] == SYMBOL)
    shape |= np.where(closed, data[ends - 1], 0).astype(np.uint64) << np.uint64(8)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    shape |= again.astype(np.uint64) << np.uint64(16)
    shape = mix(shape)
    found = [grams(h, owner, n) for h, n in ((words, 1), (words, 2), (shape, 1), (shape, 2), (shape, 3))]
    keys = np.concatenate([(o.astype(np.uint64) << np.uint64(BITS)) | (g >> np.uint64(64 - BITS)) for g, o in found])
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return (keys >> np.uint64(BITS)).astype(np.int64), (keys & np.uint64((1 << BITS) - 1)).astype(np.int64)


@dataclass
class QualityModel:
    weights: np.ndarray  # of each feature, its scale included
    scales: np.ndarray  # squared log-count ratio of each feature
    slope: float
    offset: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability that each text is good; a text without words scores as the average one."""
        owner, found = features(data, offsets)
        n = len(offsets) - 1
        margin = np.bincount(owner, self.weights[found], n) / np.sqrt(np.maximum(np.bincount(owner, self.scales[found], n), 1e-9))
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def fit(documents: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 15, seed: int = 5) -> QualityModel:
    """Fit a model to the distinct features of labelled documents (1 good, 0 bad)."""
    y = np.where(np.asarray(labels) == 1, 1.0, -1.0)
    counts = [np.bincount(np.concatenate([np.zeros(0, np.int64), *(d for d, s in zip(documents, y) if s == side)]),
                          minlength=1 << BITS) + 1.0 for side in (1, -1)]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    values = [ratio[d] / max(1e-9, np.sqrt(np.sum(ratio[d] ** 2))) for d in documents]
    order = np.random.default_rng(seed)
    apart = order.random(len(y)) < 0.25  # for the sigmoid
    bound = cost * np.where(y > 0, 0.5 / max(1e-9, np.mean(y > 0)), 0.5 / max(1e-9, np.mean(y < 0)))
    weight, alpha = np.zeros(1 << BITS), np.zeros(len(y))
    for _ in range(epochs):
        for i in order.permutation(np.flatnonzero(~apart)):
            if not len(documents[i]):
                continue
            slack = y[i] * (weight[documents[i]] @ values[i]) - 1  # the values have length 1
            new = min(max(alpha[i] - slack, 0.0), bound[i])
            weight[documents[i]] += (new - alpha[i]) * y[i] * values[i]
            alpha[i] = new
    margin = np.array([weight[documents[i]] @ values[i] for i in np.flatnonzero(apart)])
    slope, offset = _sigmoid(margin, y[apart] > 0)
    return QualityModel((weight * ratio).astype(np.float32), (ratio ** 2).astype(np.float32), slope, offset)


def _sigmoid(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits best, by Newton's method."""
    x, beta = np.column_stack([margin, np.ones(len(margin))]), np.array([1.0, 0.0])
    aim = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(50 if len(margin) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (aim - p) - 1e-3 * beta)
        beta += np.clip(step, -5, 5)
    return float(beta[0]), float(beta[1])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> QualityModel:
    """Fit a model to ``docs`` (``doc_id``, ``text``) labelled 0 or 1 in ``labels`` (``doc_id``
    and ``label``). At most about ``sample`` labelled documents are used, chosen by a hash of
    their id; their features are gathered on the driver. Null labels are left out."""
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in pieces(batch):
                owner, found = features(data, offsets)
                ends = np.searchsorted(owner, np.arange(len(offsets)))
                sets = [found[a:b].astype(np.int32).tobytes() for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([rows.column("label").cast(pa.int32()), pa.array(sets, pa.binary())], ["label", "features"])

    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label").mapInArrow(read, "label int, features binary").toPandas()
    return fit([np.frombuffer(f, np.int32).astype(np.int64) for f in rows["features"]], rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Score every whole text of ``docs``: the columns ``keep`` and ``score``, 0 to 1. Null and empty
    texts get the same score as any text of which the model knows nothing."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in pieces(batch):
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in keep), pa.array(shared.value.scores(data, offsets))], [*keep, "score"])

    return docs.select(*keep, "text").mapInArrow(read, schema_with(docs.select(*keep), score="double"))


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
