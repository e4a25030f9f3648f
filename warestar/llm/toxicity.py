"""Toxicity scores by logistic regression over hashed word n-grams.

The features of a text are its distinct words, their stems (the first bytes, for
languages with many word endings), pairs of neighbouring words and pairs with one
word between them, hashed to a fixed range.  FTRL-proximal
learning gives each feature its own learning rate and leaves most weights at
exactly zero, so the model is a short list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warestar.llm.words import mix, text_blocks, word_hashes

FEATURES_LOG2 = 20
STEM_BYTES = 5


@dataclass(frozen=True)
class Learning:
    """FTRL-proximal settings: rate, its smoothing, L1 and L2 penalties, passes."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 1.0
    passes: int = 3


def text_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of many texts, and the text that each belongs to."""
    words, firsts, stems = word_hashes(data, bounds, STEM_BYTES)
    of = np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))
    found, texts = [words, mix(stems + np.uint64(1))], [of, of]
    for gap in (1, 2):
        same = of[gap:] == of[:-gap]
        found.append(mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[same])
        texts.append(of[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - FEATURES_LOG2)).astype(np.int64), np.concatenate(texts)


def _train(texts: list[np.ndarray], labels: list[int], how: Learning) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and weights of the features whose weight is not zero; the last
    number, past all features, is the constant term."""
    z, n = np.zeros((1 << FEATURES_LOG2) + 1), np.zeros((1 << FEATURES_LOG2) + 1)

    def weights(z: np.ndarray, root: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= how.l1, 0.0, (np.sign(z) * how.l1 - z) / ((how.beta + root) / how.alpha + how.l2))

    for _ in range(how.passes):
        for own, label in zip(texts, labels):
            root = np.sqrt(n[own])
            w = weights(z[own], root)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            n[own] += error * error
            z[own] += error - (np.sqrt(n[own]) - root) / how.alpha * w
    w = weights(z, np.sqrt(n))
    return np.flatnonzero(w), w[w != 0]


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", most_rows: int = 16_000, how: Learning = Learning()) -> np.ndarray:
    """Learn weights from labelled texts.

    Learns from up to about ``most_rows`` labelled documents, half of them of
    each label if there are enough, chosen by a hash of the id; one task takes
    them one after the other.  The constant term is then set to the labels' true
    frequency.  Rows with a NULL label or id are left out; a NULL text is empty.
    Without labelled rows all weights are zero, which gives every text the
    score 0.5.
    """
    labelled = labels.select(F.col(id_col).alias("labelled_id"), F.col(label_col).cast("int").alias("label")).dropna()
    order = F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 40))
    counts = {r["label"]: r["count"] for r in labelled.where("label in (0, 1)").groupBy("label").count().collect()}
    part = {label: min(1.0, most_rows / 2 / n) for label, n in counts.items()}
    chosen = labelled.where(F.when(F.col("label") == 1, order < int(part.get(1, 0) * (1 << 40)))
                            .when(F.col("label") == 0, order < int(part.get(0, 0) * (1 << 40))))
    texts = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
             .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
             .select("text", "label", order.alias("place")).repartition(1).sortWithinPartitions("place", "label"))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, given = [], []
        for batch in batches:
            for row, data, bounds in text_blocks(batch.column("text")):
                numbers, of = text_features(data, bounds)
                numbers = numbers[np.argsort(of, kind="stable")]
                ends = np.cumsum(np.bincount(of, minlength=len(bounds) - 1))
                for k in range(len(bounds) - 1):
                    mine = np.unique(numbers[ends[k - 1] if k else 0: ends[k]])
                    own.append(np.append(mine, 1 << FEATURES_LOG2).astype(np.int32))
            given += batch.column("label").to_pylist()
        numbers, weights = _train(own, given, how)
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(weights)], ["feature", "weight"])

    model = texts.mapInArrow(train, "feature long, weight double").toPandas()
    weights = np.zeros((1 << FEATURES_LOG2) + 1)
    weights[model["feature"]] = model["weight"]
    if len(part) == 2:
        weights[-1] += np.log(part[0] / part[1])
    return weights


def score_toxicity(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: ``doc_id`` and ``score`` from 0 to 1.

    NULL and empty texts get the score of a text without features.  One row per
    input row; other columns of ``docs`` play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            total = np.full(len(batch), known[-1])
            for row, data, bounds in text_blocks(batch.column("text")):
                numbers, of = text_features(data, bounds)
                counts = known[numbers] != 0
                distinct = np.unique(of[counts] << FEATURES_LOG2 | numbers[counts])
                total[row: row + len(bounds) - 1] += np.bincount(
                    distinct >> FEATURES_LOG2, known[distinct & ((1 << FEATURES_LOG2) - 1)], len(bounds) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -700, 700))))], ["doc_id", "score"])

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(score, f"doc_id {dict(docs.dtypes)[id_col]}, score double"))
