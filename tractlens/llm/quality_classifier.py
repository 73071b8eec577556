"""A quality score for whole texts, learned from labelled documents.

A text is the set of its words and word pairs. Each feature is scaled by how
much more often good than bad texts have it (the log of the ratio), and a
linear model with hinge loss is fitted on top by dual coordinate descent.

The model is fitted on at most SAMPLE_DOCS labelled documents, chosen by a
hash of their ids. Of a text with more than SAMPLE_FEATURES features it sees so
many, drawn from all of them, which keeps what the fit holds below 400 MB.
Scoring reads every document in full.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_DOCS = 12_000
SAMPLE_FEATURES = 8_192
FEATURE_BITS = 18
EPOCHS = 10
COST = 1.0


def features(text: bytes, bits: int = FEATURE_BITS) -> np.ndarray:
    """Distinct feature numbers of a text's words and neighbouring word pairs."""
    words = text.lower().split()
    one = np.fromiter(map(crc32, words), np.uint64, len(words))
    two = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]
    mixed = np.concatenate([one, two]) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed >> np.uint64(64 - bits)).astype(np.int64)


def some_of(found: np.ndarray, most: int) -> np.ndarray:
    """At most so many of a text's features, the same ones on every run."""
    if len(found) <= most:
        return found
    return np.sort(np.random.default_rng(crc32(found.tobytes())).choice(found, most, replace=False))


@dataclass(frozen=True)
class QualityModel:
    """Weights of the scaled features, and how a margin becomes a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, text: bytes) -> float:
        return float(probability(self.slope * margin(self.weights, features(text)) + self.offset))


def margin(weights: np.ndarray, found: np.ndarray) -> float:
    return float(weights[found].sum() / np.sqrt(max(len(found), 1)))


def probability(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def descend(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, epochs: int,
            cost: float) -> np.ndarray:
    """Hinge-loss weights, times the ratios, by steps on one row's dual variable at a time."""
    weights, dual = np.zeros(len(ratios)), np.zeros(len(rows))
    scaled = [ratios[r] / np.sqrt(max(len(r), 1)) for r in rows]
    norms = np.array([s @ s for s in scaled])
    rng = np.random.default_rng(len(rows))
    for _ in range(epochs):
        for i in rng.permutation(np.flatnonzero(norms)):
            gradient = signs[i] * (weights[rows[i]] @ scaled[i]) - 1
            new = min(max(dual[i] - gradient / norms[i], 0.0), cost)
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * signs[i] * scaled[i]
                dual[i] = new
    return weights * ratios


def calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the margins, by Newton steps."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    at = np.zeros(2)
    for _ in range(50):
        p = probability(x @ at)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (good - p) - 1e-3 * at)
        at += step
        if np.abs(step).max() < 1e-8:
            break
    return float(at[0]), float(at[1])


def fit(rows: list[np.ndarray], good: np.ndarray, bits: int = FEATURE_BITS, epochs: int = EPOCHS,
        cost: float = COST) -> QualityModel:
    """Fit on feature sets and labels (1 good, 0 bad); every fifth row sets the curve.

    With one class alone, or no rows, every text gets the share of good rows
    (counting one more of each class).
    """
    if len(set(good.tolist())) < 2:
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(2 ** bits), 0.0, float(np.log(share / (1 - share))))
    held = np.arange(len(rows)) % 5 == 4
    if len(set(good[held].tolist())) < 2 or len(set(good[~held].tolist())) < 2:
        held[:] = False
    train = np.flatnonzero(~held)
    counts = np.ones((2, 2 ** bits))
    for i in train:
        counts[int(good[i]), rows[i]] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    ratios = np.log(shares[1] / shares[0])
    weights = descend([rows[i] for i in train], 2.0 * good[train] - 1, ratios, epochs, cost)
    check = np.flatnonzero(held) if held.any() else train
    return QualityModel(weights.astype(np.float32), *calibrate(
        np.array([margin(weights, rows[i]) for i in check]), good[check]))


def train_quality_model(docs: DataFrame, labels: DataFrame,
                        sample_docs: int = SAMPLE_DOCS,
                        sample_features: int = SAMPLE_FEATURES) -> QualityModel:
    """Fit on the labelled documents, ``sample_docs`` of them and ``sample_features`` each at most.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality. Ids with a
    null or unknown label, or with contradicting ones, are left out. A labelled
    row given twice counts twice.
    """
    known = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").alias("quality"),
                                    F.max("quality").alias("other"))
             .where("quality = other").select("doc_id", "quality")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs))

    def featured(batches):
        for batch in batches:
            found = [some_of(features(t or b""), sample_features).astype(np.int32)
                     for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["good", "features"])

    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .join(F.broadcast(known), "doc_id")
            .select(F.col("quality").cast("double").alias("good"), "text")
            .mapInArrow(featured, "good double, features array<int>").toArrow())
    flat = rows["features"].combine_chunks()
    sets = np.split(flat.flatten().to_numpy(), flat.offsets.to_numpy()[1:-1]) if len(flat) else []
    return fit(sets, rows["good"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Score every document from its text alone.

    Returns one row per input row: ``row`` (a struct of the input's columns),
    ``score`` from 0 to 1 and ``predicted``, 1 from a score of 0.5. Null and
    empty texts get the score of a text without features.
    """
    def scores(texts):
        for batch in texts:
            yield batch.map(lambda t: model.score(bytes(t or b""))).astype("float64")

    from collections.abc import Iterator

    import pandas as pd

    scores.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    scored = F.pandas_udf(scores, "double")
    return (docs.select(F.struct("*").alias("row"))
            .select("row", scored(F.col(f"row.`{text}`").cast("binary")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document of the folder.

    A third of the ids, by their checksum, is held out: their labels are never
    learned from and can measure the scores.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_quality_model(docs, labels.where(~held_out))
    return (score_quality(docs, model)
            .select("row.doc_id", "score", "predicted")
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                    "score", "predicted"))
