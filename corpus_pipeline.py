"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, decides about all
of them, and returns the documents it keeps with all their columns; the last
one returns packed sequences. Every stage's result is stored as Parquet and
read back, so a failed run can go on from the last finished stage.

A document is decided about by its id: rows that repeat an id and text stay or
go together. A null text counts as empty, texts of any length are read whole,
columns other than ``doc_id``, ``text`` and, for the language, ``lang`` do not matter and
are kept as they are. An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightledger.llm import exact_dedup, jaccard_join, language_id, mixing, packing
from flightledger.session import Scratch, new_run_dir


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``dropped``; few ids are broadcast, many are joined by a shuffle."""
    ids = dropped.select(F.col("doc_id").alias("id"))
    return docs.join(ids, docs["doc_id"] == ids["id"], "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, null and empty ones included, and those whose language is a toss-up."""
    found = language_id.identify(docs, language_id.train(docs))
    return _without(docs, found.where(F.col("ambiguous") | (F.col("lang_pred") == language_id.UNDETERMINED)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside: the one with the smallest id. All null and empty texts are one text."""
    index = exact_dedup.DigestIndex(spark, new_run_dir(spark, "digest-index"))
    return _without(docs, exact_dedup.exact_dedup(docs, index).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies. Texts without words are in no group and stay."""
    return _without(docs, jaccard_join.similar_groups(docs).where("component_id <> doc_id"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thin out junk and toxic text where they exceed their target shares; clean text stays. Empty texts weigh nothing."""
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    mixed = mixing.mix(docs, mixing.label_domains(labels), mixing.TARGETS, keep=mixing.KEPT)
    return _without(docs, mixed.where("copies = 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all remaining documents with their places in training sequences. An empty text is its end mark alone."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("mixing to target shares", mix_domains),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, sf_dir), f"stage-{number}")
        scratch.drop(f"stage-{number - 1}")
    return docs
