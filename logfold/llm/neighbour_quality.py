"""A quality classifier by the votes of the most similar labelled texts.

A text becomes a latent-semantic vector: counts of its words, of neighbouring
character kinds and of its degree of repetition are weighted by rarity and
projected on the main directions found in labelled texts. Every text is compared with every
labelled vector, in blocks of exact cosine products, and the labels of the
nearest ones are averaged by similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import compress, crc32, decompress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.common import in_share, read_table

#: Characters that have a kind of their own; letters, digits, white space and the rest are grouped.
MARKS = b".,;:!?|#$%&*<>=-_/\"'()"
KINDS = len(MARKS) + 6
#: Steps into which the degree of repetition is cut.
STEPS = 12
#: Groups into which words are hashed.
WORDS = 1024


def _kind_table() -> np.ndarray:
    kinds = np.full(256, 0, np.int64)  # other characters
    kinds[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = 1
    kinds[ord("A") : ord("Z") + 1] = 2
    kinds[ord("0") : ord("9") + 1] = 3
    kinds[ord(" ")] = 4
    kinds[ord("\n")] = 5
    for i, mark in enumerate(MARKS):
        kinds[mark] = 6 + i
    return kinds


def _features(texts: list[bytes | None]) -> np.ndarray:
    """A row per text: relative counts of pairs of character kinds, its repetition steps, and relative counts of words."""
    kinds = _kind_table()
    out = np.zeros((len(texts), KINDS * KINDS + 2 * STEPS + WORDS), np.float32)
    for row, text in zip(out, texts):
        if not text:
            continue
        codes = kinds[np.frombuffer(text, np.uint8)]
        pairs = np.bincount(codes[:-1] * KINDS + codes[1:], minlength=KINDS * KINDS)
        row[: KINDS * KINDS] = np.sqrt(pairs / max(1, len(text) - 1))
        words = text.lower().split()
        if words:
            row[-WORDS:] = np.sqrt(np.bincount([crc32(w) % WORDS for w in words], minlength=WORDS) / len(words))
        if len(words) > 3:
            fresh = len(set(zip(words, words[1:], words[2:]))) / (len(words) - 2)
            lines = text.split(b"\n")
            row[KINDS * KINDS + min(STEPS - 1, int((1 - fresh) * STEPS * 2))] = 0.5
            row[KINDS * KINDS + STEPS + min(STEPS - 1, int((1 - len(set(lines)) / len(lines)) * STEPS))] = 0.25
    return out


@dataclass
class NeighbourModel:
    """Labelled vectors with what is needed to project further texts beside them."""

    weights: np.ndarray  # features x directions
    vectors: np.ndarray  # labelled texts x directions, of length 1
    labels: np.ndarray
    neighbours: int

    def project(self, features: np.ndarray) -> np.ndarray:
        latent = features @ self.weights
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def scores(self, texts: list[bytes | None], block: int = 512) -> np.ndarray:
        """The similarity-weighted share of label 1 among each text's nearest neighbours; equally near ones all vote."""
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        out = np.full(len(texts), prior)
        k = min(self.neighbours, len(self.labels))
        for i in range(0, len(texts) if k else 0, block):
            features = _features(texts[i : i + block])
            cosine = self.project(features) @ self.vectors.T
            nearest = np.partition(cosine, -k, axis=1)[:, -k, None]
            votes = np.where(cosine >= nearest, np.maximum(cosine, 0) ** 8, 0)
            total = votes.sum(axis=1)
            known = total > 0
            out[i : i + block][known] = np.clip((votes @ self.labels)[known] / total[known], 0, 1)
        return out


def fit(
    docs: DataFrame,
    labels: DataFrame,
    key: str,
    text: str,
    label: str,
    max_labelled: int = 6000,
    directions: int = 48,
    neighbours: int = 15,
) -> NeighbourModel:
    """Fits the vectors of at most ``max_labelled`` labelled texts, chosen by a hash of their key.

    The bound keeps the model small enough to broadcast and the time per
    scored text constant, however many labels there are. Rows of ``labels``
    without a key or label are left out, and of contradicting labels the
    lower holds. A null text counts as empty.

    The features, most of them 0, reach the driver compressed and are
    unpacked a block at a time. Those that no labelled text has are left out
    of the search for directions, which takes memory by their square.
    """
    chosen = labels.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(label).cast("double").alias("label"))
    chosen = chosen.filter("label IS NOT NULL").orderBy(F.xxhash64(key), key).limit(max_labelled)

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for row in _features(texts.tolist())])

    @F.pandas_udf("binary")
    def packed(rows: pd.Series) -> pd.Series:
        return rows.map(lambda row: compress(row, 1))

    def unpacked(rows: np.ndarray) -> np.ndarray:
        return np.stack([np.frombuffer(decompress(row), np.float32) for row in rows])

    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    texts = docs.select(F.col(key), content.alias("text")).join(F.broadcast(chosen), key)
    rows = texts.select(key, "label", features("text").alias("features")).groupBy(key).agg(F.min(F.struct("features", "label")).alias("row"))
    rows = rows.orderBy(key).select(packed("row.features").alias("features"), "row.label").toPandas()
    if not len(rows):
        return NeighbourModel(np.zeros((1, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0), neighbours)
    blocks = np.array_split(rows["features"].to_numpy(), 1 + len(rows) // 512)
    having = sum((unpacked(block) > 0).sum(axis=0) for block in blocks)
    used = np.flatnonzero(having)
    rarity = np.log1p(len(rows) / (1 + having[used]))
    products = np.zeros((len(used), len(used)))
    for block in blocks:
        weighted = unpacked(block)[:, used] * rarity
        products += weighted.T @ weighted
    values, vectors = np.linalg.eigh(products)
    main = np.argsort(-values)[:directions]
    weights = np.zeros((len(having), len(main)), np.float32)
    weights[used] = rarity[:, None] * vectors[:, main]
    model = NeighbourModel(weights, np.zeros((0, len(main)), np.float32), rows["label"].to_numpy(np.float32), neighbours)
    model.vectors = np.concatenate([model.project(unpacked(block)) for block in blocks])
    return model


def score(spark: SparkSession, model: NeighbourModel, text: Column) -> Column:
    """The quality score of every text, from 0 to 1. An empty or null text gets the share of good labelled texts."""
    shared = spark.sparkContext.broadcast((model.weights, model.vectors, model.labels, model.neighbours))

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(NeighbourModel(*shared.value).scores(texts.tolist()))

    return run(F.coalesce(text, F.lit("")).cast("binary"))


def fit_quality(docs: DataFrame, labels: DataFrame) -> NeighbourModel:
    """A model of ``labels.quality``, from documents that are not held out."""
    return fit(docs, labels.filter(~in_share(F.col("doc_id"), 4, 2)), "doc_id", "text", "quality")


def rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document; a quarter of the labels is held out for measuring the classifier."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", in_share(F.col("doc_id"), 4, 2).alias("held_out"), score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
