"""Per-micro-batch folders that make ``foreachBatch`` outputs replay-safe.

Each micro-batch writes its outputs under ``<table>/batch_id=N``. A replay of
batch N (after a crash, before the checkpoint recorded it) rewrites exactly
those folders with the same rows, and readers of earlier state only look at
``batch_id < N``, so replays neither duplicate nor lose rows.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightledger.sources.sinks import folder_names, is_complete, path_exists


def batch_path(root: str, table: str, batch_id: int) -> str:
    return os.path.join(root, table, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, table, batch_id))


def read_batches(spark: SparkSession, root: str, table: str, schema: T.StructType, below: int | None = None) -> DataFrame:
    """Rows of ``table`` written by earlier micro-batches (``batch_id < below``)."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    path = os.path.join(root, table)
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).option("basePath", path).parquet(path)
    if below is not None:
        df = df.where(F.col("batch_id") < F.lit(below))
    return df


def batch_ids(spark: SparkSession, root: str, table: str) -> list[int]:
    """Numbers of the micro-batches that began to write ``table``, in order."""
    return sorted(int(name.removeprefix("batch_id=")) for name in folder_names(spark, os.path.join(root, table)) if name.startswith("batch_id="))


def once_per_record(seen: DataFrame) -> DataFrame:
    """Records that several micro-batches brought, once per ``sequence_number``, with their earliest arrival.

    A micro-batch only adds what it saw, so its work does not grow with the
    history; repeats are settled here, when the table is read.
    """
    at = F.col("first_received_at")
    fields = [c for c in seen.columns if c not in ("sequence_number", "first_received_at", "batch_id")]
    first = F.min(F.struct(at.isNull().alias("_undated"), at, *fields)).alias("_r")
    columns = [F.col(f"_r.{f}") for f in [*fields, "first_received_at"]]
    return seen.groupBy("sequence_number").agg(first).select("sequence_number", *columns)


def batch_refresh_time(spark: SparkSession, root: str, batch_id: int, now: dt.datetime | None = None) -> dt.datetime:
    """The refresh time of micro-batch ``batch_id``: fixed at its first run, reused on replay."""
    path = batch_path(root, "batches", batch_id)
    if not is_complete(spark, path):
        when = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        spark.range(1).select(
            F.lit(when.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz").alias("refresh_time")
        ).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).first()["refresh_time"]


class FoldedLog:
    """A table that grows by one folder per micro-batch and is summed up now and then.

    After every ``FOLD_EVERY`` batches, ``fold`` reduces all rows so far to one
    folder, so a reader opens that and the few batches after it, however long
    the stream has run. A replayed batch writes its folders again and reads only what lies before it.
    """

    FOLD_EVERY = 16

    def __init__(self, spark: SparkSession, root: str, table: str, schema: T.StructType, fold: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.table, self.schema, self.fold = spark, root, table, schema, fold

    def read(self, below: int | None = None) -> DataFrame:
        """All rows of batches before ``below`` (default: of all finished ones), earlier ones folded."""
        before = lambda ids: [n for n in ids if below is None or n < below]
        folds = before(batch_ids(self.spark, self.root, f"{self.table}_folded"))
        folded = next((n for n in reversed(folds) if is_complete(self.spark, batch_path(self.root, f"{self.table}_folded", n))), None)
        paths = [] if folded is None else [batch_path(self.root, f"{self.table}_folded", folded)]
        for n in before(batch_ids(self.spark, self.root, self.table)):
            path = batch_path(self.root, self.table, n)
            if (folded is None or n > folded) and is_complete(self.spark, path):
                paths.append(path)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        write_batch(rows.select(*self.schema.fieldNames()), self.root, self.table, batch_id)
        if (batch_id + 1) % self.FOLD_EVERY == 0:
            folded = self.fold(self.read(below=batch_id + 1)).select(*self.schema.fieldNames())
            write_batch(folded, self.root, f"{self.table}_folded", batch_id)
