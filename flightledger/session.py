"""Where jobs keep intermediate tables: the cluster's shared checkpoint folder.

Jobs cut long lineages with ``DataFrame.checkpoint()`` or with tables written
under ``spark.checkpoint.dir``; the folder must be on storage every executor
and the driver share, never a machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    This is the folder ``spark.checkpoint.dir`` names. When the session names
    none, a ``flightledger`` folder under the session's warehouse directory
    (the catalog's shared location) is used instead; the setting itself is
    left as it is.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "flightledger")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return os.path.join(shared_dir(spark), "runs", f"{job}-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and continue from the copy.

    Used for frames that many branches of one plan share (decoded requests,
    the writes of a refresh), so the optimizer sees a scan instead of
    re-planning the whole computation in every branch, and a lost executor
    re-reads the copy instead of recomputing it. One write job computes the
    frame exactly once (an eager ``checkpoint()`` would run it twice).
    """
    spark = df.sparkSession
    path = os.path.join(shared_dir(spark), "cut", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one run, in a folder of its own under the shared checkpoint folder.

    ``keep`` writes a frame once and continues from the copy; ``drop`` removes
    a copy of this run as soon as nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_dir(spark, job)
        self._kept: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(self.root, name)
        df.write.parquet(path)
        self._kept.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm = self.spark.sparkContext._jvm
        for name in set(names) & self._kept:
            path = jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, name))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._kept.discard(name)


# Session settings the jobs are designed for on a large cluster. Adaptive
# execution picks broadcast joins from runtime sizes (never from estimates),
# splits skewed shuffle partitions of sort-merge joins, and coalesces small
# shuffle partitions after each stage.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set :data:`RECOMMENDED_CONF` on ``spark`` where the session has not set the key itself."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
