"""Text quality by a vote of the most similar labelled documents.

Documents become vectors of words and word shapes, weighted by how rare each
term is, and are projected on the main directions of a labelled sample (latent
semantic analysis). Every document is compared with every labelled vector,
block by block, and the labels of the nearest ones are averaged by similarity.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightledger.llm.arrays import LETTERS_AND_DIGITS, Words, slices, text_bytes
from flightledger.llm.language_id import held_out
from flightledger.llm.shapes import shape_terms

#: Labelled documents that vote at most, chosen by a hash of their ids.
VOTERS = 5_000
#: Columns that hashed shapes and hashed words are dealt to.
SHAPES, WORDS = 512, 2048
TERMS = SHAPES + WORDS
DIRECTIONS = 24
NEIGHBOURS = 25


def term_vectors(batch: pa.RecordBatch) -> np.ndarray:
    """A row per text: the square roots of each hashed shape's share of its shapes and each word's of its words."""
    data, bounds = text_bytes(batch["text"])
    words = Words(data, bounds, LETTERS_AND_DIGITS)

    def shares(terms: np.ndarray, doc: np.ndarray, columns: int) -> np.ndarray:
        cell = doc * columns + (terms % np.uint64(columns)).astype(np.int64)
        counts = np.bincount(cell, minlength=batch.num_rows * columns).reshape(-1, columns).astype(np.float32)
        return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))

    return np.hstack([shares(*shape_terms(data, bounds), SHAPES), shares(words.hash, words.doc, WORDS)])


@dataclass
class Voters:
    """Labelled unit vectors, the projection that made them, and the label of texts that resemble none."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    default: float

    @classmethod
    def of(cls, terms: np.ndarray, labels: np.ndarray) -> "Voters":
        if not len(labels):
            return cls(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0), 0.5)
        rarity = np.log((1 + len(terms)) / (1 + (terms > 0).sum(0)))
        weighted = terms * rarity
        _, directions = np.linalg.eigh(weighted.T @ weighted)
        projection = (rarity[:, None] * directions[:, ::-1][:, :DIRECTIONS]).astype(np.float32)
        return cls(projection, unit(terms @ projection), labels.astype(float), float(labels.mean()))

    def vote(self, terms: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(terms), self.default)
        nearness = unit(terms @ self.projection) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-nearness, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(nearness, nearest, 1), 0)
        total = weight.sum(1)
        share = (weight * self.labels[nearest]).sum(1) / np.maximum(total, 1e-9)
        return np.where(total > 1e-9, np.clip(share, 0, 1), self.default)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def train(docs: DataFrame, labels: DataFrame, rows: int = VOTERS) -> Voters:
    """Voters from at most ``rows`` documents with a label; ``labels`` has ``doc_id`` and ``label`` (0 or 1, null ignored)."""
    sample = labels.where("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", "label")), "doc_id")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [row.tobytes() for row in term_vectors(batch)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(rows, pa.binary())], ["doc_id", "label", "terms"])

    typed = chosen.select(F.col("doc_id").cast("long"), F.col("label").cast("int"), "text")
    found = typed.mapInArrow(vectors, "doc_id long, label int, terms binary").toPandas().sort_values("doc_id")
    terms = np.frombuffer(b"".join(found["terms"]), np.float32).reshape(-1, TERMS)
    return Voters.of(terms, found["label"].to_numpy())


def score(docs: DataFrame, voters: Voters) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each whole text. Texts without words get the voters' mean label."""
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=1 << 20):
            for at in range(0, batch.num_rows, 1000):
                block = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(shared.value.vote(term_vectors(block)), pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(vote, "doc_id long, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every one of ``documents``, as ``labels.quality`` marks it; a third of the ids is held out."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(root, "labels.parquet")).select("doc_id", F.col("quality").alias("label"))
    return score(docs, train(docs, labels.where(~held_out(3, 1)))).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
