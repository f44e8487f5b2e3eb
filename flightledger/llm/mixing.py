"""Mixing a corpus to target shares of domains when membership is soft.

A classifier learned from a labelled table gives every document a probability
for each domain. Documents then get sampling rates, as near to 1 as the
targets allow, whose expected domain shares of words match the targets. This
least-squares problem is solved by projected gradient steps on one price per
domain. A step needs a few totals from the whole corpus; a document's rate
follows from its probabilities and the prices, so no rates are stored between
steps and a lost task is simply run again.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightledger.llm.arrays import BLANK_SEPARATED, LETTERS_AND_DIGITS, Words, slices, text_bytes
from flightledger.llm.shapes import shape_terms
from flightledger.llm.toxicity import STEM_BYTES, train
from flightledger.session import Scratch

#: Shares of words by domain: mostly clean text, some junk and abuse so that models can recognise them.
TARGETS = {"clean": 0.97, "junk": 0.02, "toxic": 0.01}
#: Text of this domain is never given up for want of the others.
KEPT = "clean"
TRAINING_ROWS = 8_000
STEPS = 50
#: A fit ends when shares are this near to their targets.
SHARE_ERROR = 1e-4
#: A domain that holds less than this part of its target share counts as absent.
NEGLIGIBLE = 1e-3

logger = logging.getLogger(__name__)


def word_and_shape_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of words, their stems and their shapes, with each one's text."""
    words = Words(data, bounds, LETTERS_AND_DIGITS, stem_bytes=STEM_BYTES)
    shapes, of = shape_terms(data, bounds)
    found = np.concatenate([words.hash, words.stem, shapes])
    return (found >> np.uint64(32)).astype(np.uint32), np.concatenate([words.doc, words.doc, of])


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, ``n_words`` and ``posterior``, a probability per domain in the order of ``domains``.

    ``labelled`` has ``doc_id`` and ``domain``; one yes-or-no classifier per
    domain is learned from at most ``rows`` of its documents. A null text has
    no words. Without any usable label all domains are equally likely.
    """
    known = labelled.where(F.col("domain").isin(domains))
    models = [train(docs, known.withColumn("is_it", F.col("domain") == d), "is_it", word_and_shape_features, rows) for d in domains]
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=1 << 20):
            data, bounds = text_bytes(batch["text"])
            features, doc = word_and_shape_features(data, bounds)
            chance = np.array([m.scores(features, doc, batch.num_rows) for m in shared.value]).T + 1e-6
            chance /= chance.sum(1, keepdims=True)
            n_words = np.diff(Words(data, bounds, BLANK_SEPARATED).first)
            ends = np.arange(batch.num_rows + 1) * chance.shape[1]
            posterior = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(chance.ravel()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n_words, pa.int64()), posterior], ["doc_id", "n_words", "posterior"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, n_words long, posterior array<double>")


def rates_at(beyond: np.ndarray, prices: np.ndarray, max_rate: float) -> np.ndarray:
    """Rates nearest to 1 when documents pay ``prices`` for what they have of each domain ``beyond`` its target share."""
    return np.clip(min(1.0, max_rate) - beyond @ prices, 0, max_rate)


def fit_rates(
    posteriors: DataFrame, targets: dict[str, float], max_rate: float = 1.0, steps: int = STEPS, keep: str | None = None
) -> DataFrame:
    """Add ``rate`` (0 to ``max_rate``) so that the expected domain shares of ``n_words`` match ``targets``.

    ``posteriors`` comes from :func:`domain_posteriors` with the domains in the
    order of ``targets`` and is read once per step, so it should be a stored
    table. Of all rates that meet the targets, those nearest to 1 are taken.
    Targets that no choice of documents can reach are moved towards the shares
    of the whole table until one can.

    With ``keep``, documents of that domain stay, and the other targets are
    upper limits: scarce domains stay whole, and a document is thinned out at
    most as far as it belongs to domains above their limits. Domains with next
    to no words are left out of account; without any of ``keep``, all rates
    are 1. Shares that miss their targets are logged.
    """
    names, domains = list(targets), len(targets)

    def totals(prices: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each row of ``prices``: the value of the objective, words per domain, and the objective's curvature."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(prices), 1 + domains + domains**2))
            for batch in batches:
                posterior = np.array(batch["posterior"].flatten()).reshape(-1, domains)
                words, beyond = np.array(batch["n_words"], float), posterior - wanted
                for row, price in zip(total, prices):
                    rate = rates_at(beyond, price, max_rate)
                    moving = words * ((rate > 0) & (rate < max_rate))
                    row[0] += words @ ((rate - min(1.0, max_rate)) ** 2 / 2 + rate * (beyond @ price))
                    row[1 : domains + 1] += (words * rate) @ posterior
                    row[domains + 1 :] += ((beyond.T * moving) @ beyond).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["cell", "total"])

        sums = posteriors.select("n_words", "posterior").mapInArrow(add, "cell int, total double").groupBy("cell").sum("total")
        found = np.zeros((len(prices), 1 + domains + domains**2))
        for cell, total in sums.collect():
            found.flat[cell] = total
        return found[:, 0], found[:, 1 : domains + 1], found[:, domains + 1 :].reshape(-1, domains, domains)

    available = totals(np.zeros((1, domains)), np.zeros(domains))[1][0]
    whole = available.sum()
    available = available / (whole or 1.0)
    wanted = np.array(list(targets.values()), float)
    wanted = np.where(available > NEGLIGIBLE * wanted, wanted, 0.0)
    wanted = asked = wanted / wanted.sum() if wanted.any() else available
    low, high = np.full(domains, -np.inf), np.full(domains, np.inf)
    if keep is not None:
        # At its highest price, a domain's own documents are left out and others lose what they have of it.
        low, high = np.zeros(domains), min(1.0, max_rate) / np.maximum(1 - asked, 1e-9)
        high[names.index(keep)] = 0
        if not asked[names.index(keep)]:
            high[:] = 0
    price, prices, missed = np.zeros(domains), np.zeros((1, domains)), 0.0
    for _ in range(steps if whole else 0):
        value, words, curvature = totals(prices, wanted)
        if keep is None and not words.any(1).all():
            # Prices that no document can pay prove that no mixture has these shares.
            wanted, price, prices = (wanted + available) / 2, np.zeros(domains), np.zeros((1, domains))
            continue
        best = int(value.argmax())
        price, size = prices[best], words[best].sum() or 1.0
        slope = words[best] - wanted * words[best].sum()
        gap = words[best] / size - asked
        missed = np.abs(gap).max() if keep is None else gap[np.arange(domains) != names.index(keep)].max(initial=0)
        free = ~((price <= low) & (slope <= 0) | (price >= high) & (slope >= 0))
        if np.abs(slope[free]).max(initial=0) < SHARE_ERROR * size:
            break
        # The first short step always gains; those that follow the curvature mostly gain far more.
        short, long = slope / (2 * whole), np.zeros(domains)
        long[free] = np.linalg.pinv(curvature[best][np.ix_(free, free)] + 1e-9 * whole * np.eye(free.sum()), hermitian=True) @ slope[free]
        moves = [short * f for f in (0, 1, 10, 100)] + [long * f for f in (1, 0.5, 0.2, 0.05, 0.01)]
        prices = np.clip(price + np.array(moves), low, high)
    if missed > 10 * SHARE_ERROR:
        logger.warning("Shares of words miss their targets by up to %.4f", missed)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posterior = np.array(batch["posterior"].flatten()).reshape(-1, domains)
            rate = rates_at(posterior - wanted, price, max_rate)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rate)], [*batch.schema.names, "rate"])

    return posteriors.mapInArrow(apply, "doc_id long, n_words long, posterior array<double>, rate double")


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], max_rate: float = 1.0, keep: str | None = None) -> DataFrame:
    """How often to use each of ``docs``: ``copies`` is ``rate`` rounded up or down at random by the id's hash.

    ``keep`` names a domain that stays while the others are thinned out, see :func:`fit_rates`.
    Returns ``doc_id``, ``n_words``, ``posterior``, ``rate`` and ``copies``.
    Equal rows are treated alike; an empty table gives an empty result.
    """
    posteriors = Scratch(docs.sparkSession, "mixing").keep(domain_posteriors(docs, labelled, list(targets)), "posteriors")
    chance = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 32)) / float(1 << 32)
    return fit_rates(posteriors, targets, max_rate, keep=keep).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def label_domains(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain`` from a table of quality and toxicity labels; rows that lack both have no domain."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain")).where("domain is not null")


def mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """Sampling rates of all ``documents`` for the default targets, one column per domain probability. Clean text stays."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    labelled = label_domains(spark.read.parquet(os.path.join(root, "labels.parquet")))
    probabilities = [F.col("posterior")[i].alias(f"p_{name}") for i, name in enumerate(TARGETS)]
    return mix(docs, labelled, TARGETS, keep=KEPT).select("doc_id", "n_words", *probabilities, "rate", "copies")
