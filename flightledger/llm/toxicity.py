"""Toxicity scores from a sparse logistic regression over hashed words, word pairs and skip pairs.

The model is trained by FTRL-proximal: every coordinate has its own learning
rate, and the L1 penalty keeps all but telling features at exactly zero, so
the weights that scoring tasks receive are a few kilobytes.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightledger.llm.arrays import LETTERS_AND_DIGITS, Words, mix, slices, text_bytes
from flightledger.llm.language_id import held_out

#: Labelled rows that training uses at most, chosen by a hash of their ids.
TRAINING_ROWS = 12_000
#: A feature seen in fewer training documents is left out.
MIN_DOCUMENTS = 3
STEM_BYTES = 5

Features = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def word_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of words, their stems, neighbouring pairs and pairs that skip one word, with each one's text."""
    words = Words(data, bounds, LETTERS_AND_DIGITS, stem_bytes=STEM_BYTES)
    h, doc = words.hash, words.doc
    found, of = [h, words.stem], [doc, doc]
    for skip in (1, 2):
        near = doc[skip:] == doc[:-skip]
        found.append(mix(h[:-skip] * np.uint64(3) + h[skip:] + np.uint64(skip))[near])
        of.append(doc[skip:][near])
    return (np.concatenate(found) >> np.uint64(32)).astype(np.uint32), np.concatenate(of)


class SparseLogistic:
    """Weights of the features that matter, sorted by feature, and a bias."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.features, self.weights, self.bias = features, weights, bias

    def scores(self, features: np.ndarray, doc: np.ndarray, docs: int) -> np.ndarray:
        """Probability per text; a feature counts once however often it occurs."""
        total = np.full(docs, self.bias)
        if len(self.features):
            # Most features have no weight: a small bitmap tells that cheaply.
            seen = np.zeros(1 << 20, bool)
            seen[self.features & np.uint32(0xFFFFF)] = True
            maybe = seen[features & np.uint32(0xFFFFF)]
            features, doc = features[maybe], doc[maybe]
            at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
            hit = self.features[at] == features
            once = np.unique(doc[hit] * len(self.features) + at[hit])
            np.add.at(total, once // len(self.features), self.weights[once % len(self.features)])
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def ftrl(
    documents: list[np.ndarray], labels: np.ndarray, epochs: int = 4,
    alpha: float = 1.0, beta: float = 1.0, l1: float = 8.0, l2: float = 0.1,
) -> SparseLogistic:
    """Train on documents given as arrays of distinct features, with labels 0 and 1."""
    if not documents:
        return SparseLogistic(np.zeros(0, np.uint32), np.zeros(0), 0.0)
    names, seen_in = np.unique(np.concatenate(documents), return_counts=True)
    names = names[seen_in >= min(MIN_DOCUMENTS, len(documents))]
    bias = len(names)
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)
    penalty = np.full(bias + 1, l1)
    penalty[bias] = 0

    def weights(i: np.ndarray | slice) -> np.ndarray:
        beyond = np.sign(z[i]) * np.maximum(np.abs(z[i]) - penalty[i], 0)
        return -beyond / ((beta + np.sqrt(n[i])) / alpha + l2)

    indexed = []
    for features in documents:
        at = np.minimum(np.searchsorted(names, features), max(bias - 1, 0))
        indexed.append(np.append(at[names[at] == features] if bias else at[:0], bias))
    order = np.random.default_rng(1)
    for _ in range(epochs):
        for d in order.permutation(len(indexed)):
            i = indexed[d]
            w = weights(i)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[d]
            rate = (np.sqrt(n[i] + gradient**2) - np.sqrt(n[i])) / alpha
            z[i] += gradient - rate * w
            n[i] += gradient**2
    final = weights(slice(None))
    used = np.flatnonzero(final[:bias])
    return SparseLogistic(names[used], final[used], float(final[bias]))


def train(docs: DataFrame, labels: DataFrame, label: str, featurise: Features = word_features, rows: int = TRAINING_ROWS) -> SparseLogistic:
    """Learn column ``label`` (0 or 1) of ``labels`` from the texts of at most ``rows`` of ``docs``.

    Texts become features where they lie; one task trains on the bounded
    sample and hands the driver the weights that are not zero. Rows with a
    null label are left out. Without any label every score is 0.5.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, doc = featurise(*text_bytes(batch["text"]))
            keys = np.unique((doc.astype(np.uint64) << np.uint64(32)) | found)
            split = np.searchsorted(keys >> np.uint64(32), np.arange(batch.num_rows + 1))
            values = pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["label"], pa.ListArray.from_arrays(pa.array(split, pa.int32()), values)], ["label", "features"]
            )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents: list[np.ndarray] = []
        labels: list[int] = []
        for batch in batches:
            documents += [np.array(x.values, dtype=np.int32).view(np.uint32) for x in batch["features"]]
            labels += batch["label"].to_pylist()
        model = ftrl(documents, np.array(labels))
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.features.tobytes()]), pa.array([model.weights.tobytes()]), pa.array([model.bias])],
            ["features", "weights", "bias"],
        )

    # The sample is taken on ids alone and has a fixed size, so texts are never shuffled.
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")
    row = (
        chosen.mapInArrow(features, "label int, features array<int>")
        .repartition(1)
        .mapInArrow(fit, "features binary, weights binary, bias double")
        .first()
    )
    return SparseLogistic(np.frombuffer(row[0], np.uint32), np.frombuffer(row[1]), row[2])


def score(docs: DataFrame, model: SparseLogistic, featurise: Features = word_features) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) from each whole text of ``docs``; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=1 << 20):
            found, doc = featurise(*text_bytes(batch["text"]))
            scores = shared.value.scores(found, doc, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, score double")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every one of ``documents``, learned from ``labels.toxic``; a fifth of the ids is held out."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(os.path.join(root, "labels.parquet")).select("doc_id", "toxic")
    model = train(docs, labels.where(~held_out(5, 0)), "toxic")
    return score(docs, model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
