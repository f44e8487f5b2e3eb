"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. New documents are
reduced to one row per digest, those whose digest the index holds are removed
by a sort-merge anti join, and the rest is appended, so a later load is
deduplicated against all earlier ones without reading their texts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightledger.session import Scratch, new_run_dir


def normalised(text: F.Column | str) -> F.Column:
    """Text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


class DigestIndex:
    """Digests seen so far, each with the id of the document that was kept for it.

    ``path`` must be on storage the cluster shares. ``buckets`` counts when the
    index is created (default: the session's shuffle partitions) and is stored
    with it.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.table = "digest_index_" + hashlib.md5(path.encode()).hexdigest()[:16]
        layout = os.path.join(path, "layout")
        file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(layout)
        if not file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(file):
            count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            spark.range(1).select(F.lit(count).alias("buckets")).write.parquet(layout)
        self.buckets = spark.read.parquet(layout).first()[0]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}/digests'"
        )

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def append_new(self, firsts: DataFrame) -> None:
        """Add the rows (digest, keep_id) whose digest the index lacks; digests of ``firsts`` are distinct.

        Running it again after a failure adds nothing twice.
        """
        fresh = firsts.select("digest", "keep_id").join(self.read().hint("merge"), "digest", "left_anti")
        fresh.repartition(self.buckets, "digest").write.insertInto(self.table)


def exact_dedup(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Which documents stay when each text is kept once, over these documents and all indexed before.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns per row
    ``doc_id``, ``keep_id`` (the document that stays for its text: the one
    indexed earlier, else the smallest id), ``group_size`` (rows of ``docs``
    with that text), ``kept`` and ``text_sha256`` of the normalised text.
    Null and empty texts are equal. Rows that repeat an id and text are
    reported alike. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    digests = scratch.keep(docs.select("doc_id", F.unhex(F.sha2(normalised("text"), 256)).alias("digest")), "digests")
    groups = digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    index.append_new(groups)
    # Texts held once, and first seen here, keep their own id; only the others are joined back.
    known = groups.join(index.read().withColumnRenamed("keep_id", "indexed_id"), "digest").where(
        "group_size > 1 or not indexed_id <=> keep_id"
    )
    known = scratch.keep(known.select("digest", F.col("indexed_id").alias("keep_id"), "group_size", F.lit(True).alias("known")), "groups")
    keep_id = F.when(F.col("known"), F.col("keep_id")).otherwise(F.col("doc_id"))
    return digests.join(known, "digest", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all of ``documents``, with an index that starts empty."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    return exact_dedup(docs, DigestIndex(spark, new_run_dir(spark, "digest-index")))


#: Result of :func:`exact_duplicates` in DuckDB SQL.
EXACT_DUPLICATES_SQL = """
WITH d AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""
