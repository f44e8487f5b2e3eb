"""Language identification with error-correcting output codes.

Each language gets a codeword of +1 and -1. For every position of the code, a
binary classifier on letter trigrams tells the languages with +1 there from
those with -1. A text's language is the one whose codeword fits the
classifiers' answers best; when two fit about equally well, the answer is
flagged as ambiguous.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightledger.llm.arrays import slices, text_bytes

UNDETERMINED = "und"
GRAM_BITS = 15
#: Two codewords whose shares differ by less than this are told apart only by chance.
AMBIGUOUS_GAP = 0.02

#: Letters count in lower case; everything else is a blank between words.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def trigrams(data: np.ndarray) -> np.ndarray:
    """The hashed letter trigram that begins at each byte but the last two."""
    x = _FOLD[data]
    code = (x[:-2] * np.uint32(0x9E3779B1)) ^ (x[1:-1] * np.uint32(0x85EBCA77)) ^ (x[2:] * np.uint32(0xC2B2AE3D))
    return (code * np.uint32(0x27D4EB2F)) >> np.uint32(32 - GRAM_BITS)


def text_trigrams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The trigram around each byte of ``data``. Texts lie between blanks, so none depends on its neighbours."""
    of_text = np.ones(len(data) + len(bounds), bool)
    of_text[bounds + np.arange(len(bounds))] = False
    spaced = np.full(len(of_text), 32, np.uint8)
    spaced[of_text] = data
    return trigrams(spaced)[of_text[1:-1]]


def gram_counts(docs: DataFrame) -> DataFrame:
    """How often each hashed trigram occurs per ``lang``, over whole texts: ``lang``, ``gram``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            data, bounds = text_bytes(batch["text"])
            grams = text_trigrams(data, bounds)
            langs = np.array(batch["lang"].to_pylist(), dtype=object)
            for lang in set(langs):
                mine = np.repeat(langs == lang, np.diff(bounds))
                counts = np.bincount(grams[mine], minlength=1 << GRAM_BITS)
                totals[lang] = totals.get(lang, 0) + counts
        for lang, counts in totals.items():
            gram = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(gram), pa.string()), pa.array(gram, pa.int32()), pa.array(counts[gram], pa.int64())],
                ["lang", "gram", "n"],
            )

    partial = docs.where("lang is not null and text is not null").select("lang", "text")
    return partial.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 per language, rows far apart: all useful splits for few languages, else the best random code found."""
    if languages <= 6:
        splits = range(1, 1 << max(languages - 1, 0))
        return np.array([[1 if (s >> i) & 1 else -1 for s in splits] for i in range(languages)]).reshape(languages, len(splits))
    length = int(np.ceil(10 * np.log2(languages)))
    rng = np.random.default_rng(seed)
    best, distance = None, -1
    for _ in range(200):
        code = rng.choice([-1, 1], (languages, length))
        code = code[:, np.abs(code.sum(0)) < languages]
        apart = (code.shape[1] - code @ code.T) // 2 + np.eye(languages, dtype=int) * length
        if apart.min() > distance:
            best, distance = code, apart.min()
    return best


class LanguageModel:
    """Codewords, the bit classifiers' trigram weights, and how far each answer can be trusted per language."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        self.code = codewords(len(self.languages))
        share = np.array([(counts[x] + 0.5) / (counts[x] + 0.5).sum() for x in self.languages]).reshape(-1, 1 << GRAM_BITS)
        self.weights = np.zeros((1 << GRAM_BITS, self.code.shape[1]), np.float32)
        for bit, column in enumerate(self.code.T):
            self.weights[:, bit] = np.log(share[column > 0].mean(0) / share[column < 0].mean(0))
        # A classifier's mean answer on a language's own text, times the bit it should give: its margin there.
        self.margin = np.maximum(self.code * (share @ self.weights), 1e-3)
        self.trust = self.margin / self.margin.sum(1, keepdims=True) if self.code.size else self.margin

    def decode(self, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language, its share and whether that is ambiguous, per row of mean classifier answers."""
        if not self.code.shape[1]:
            return np.zeros(len(answers), int), np.ones(len(answers)), np.zeros(len(answers), bool)
        fit = self.code * answers[:, None, :] / self.margin.mean()
        loss = (np.log1p(np.exp(-np.clip(4 * fit, -30, 30))) * self.trust).sum(2)
        share = np.exp(-2 * loss)
        share /= share.sum(1, keepdims=True)
        ranked = np.sort(share, axis=1)
        return share.argmax(1), ranked[:, -1], ranked[:, -1] - ranked[:, -2] < AMBIGUOUS_GAP


def train(docs: DataFrame) -> LanguageModel:
    """Learn from all rows with ``text`` and ``lang``. The driver receives 2^15 counts per language, whatever the input."""
    counts: dict[str, np.ndarray] = {}
    for batch in gram_counts(docs).toPandas().groupby("lang"):
        counts[batch[0]] = np.bincount(batch[1]["gram"], weights=batch[1]["n"], minlength=1 << GRAM_BITS)
    return LanguageModel(counts)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its whole text.

    Returns ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``. A
    text that is null or has no letter, and any text under a model without
    languages, is ``und`` with score 0 and not ambiguous.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches, limit=1 << 20):
            data, bounds = text_bytes(batch["text"])
            grams = text_trigrams(data, bounds)
            answers = np.zeros((batch.num_rows, model.weights.shape[1]), np.float32)
            for i, (start, end) in enumerate(zip(bounds, bounds[1:])):
                counted = grams[start:end]
                if len(counted):
                    answers[i] = model.weights.take(counted, axis=0).mean(0)
            known = np.array([bool(model.languages) and any(map(str.isalpha, t or "")) for t in batch["text"].to_pylist()], bool)
            if model.languages:
                best, score, ambiguous = model.decode(answers)
            else:
                best = score = ambiguous = np.zeros(batch.num_rows)
            names = [model.languages[int(b)] if k else UNDETERMINED for b, k in zip(best, known)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0), pa.float64()), pa.array(known & (ambiguous > 0))],
                ["doc_id", "lang_pred", "score", "ambiguous"],
            )

    out = "doc_id long, lang_pred string, score double, ambiguous boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, out)


def held_out(folds: int, fold: int) -> F.Column:
    """Whether a document is kept out of training: its id's CRC-32 falls in ``fold`` of ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every one of ``documents``; a quarter of them is held out of training."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    return identify(docs, train(docs.where(~held_out(4, 2)))).select(
        "doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "ambiguous"
    )
