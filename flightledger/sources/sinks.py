"""Sinks: plain Parquet tables and the bucketed report table.

The report is partitioned by a hash bucket of ``flight_id``. A refresh touches
few flights, so it rewrites only their buckets: the complete new contents of
those buckets are written to a staging folder first (Spark cannot overwrite a
path it is reading), then swapped in with dynamic partition overwrite. A
replay of the same step reuses a finished staging copy, so the swap is
idempotent.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightledger.sources import schemas

# Hash buckets of the report; each holds the rows of about 1/N of the flights.
# Size it so a bucket stays near a gigabyte: a refresh rewrites whole buckets.
DEFAULT_REPORT_BUCKETS = 32
_DONE = "_SUCCESS"


def write_table(df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return the table as read back."""
    df.write.mode("errorifexists").parquet(path)
    reader = df.sparkSession.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in folder ``path``; none if it does not exist."""
    fs, hpath = _fs_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its success marker exists)."""
    return path_exists(spark, os.path.join(path, _DONE))


def flight_bucket(flight_id, buckets: int):
    return F.pmod(F.xxhash64(flight_id), F.lit(buckets)).cast("int")


class ReportTable:
    """The report as Parquet, partitioned by ``flight_bucket``.

    ``buckets`` counts when the table is created. The count is stored with the
    table, and an existing table is always read and written with its own.
    ``extra`` names columns kept beside the report's own, for jobs that need to
    know more about a row; ``read`` leaves them out.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = DEFAULT_REPORT_BUCKETS, extra: tuple[T.StructField, ...] = ()
    ):
        self.spark = spark
        self.path = path
        self._schema = T.StructType(
            [*schemas.DELIVERY_REPORT.fields, *extra, T.StructField("flight_bucket", T.IntegerType())]
        )
        self._columns = [*schemas.REPORT_COLUMNS, *(field.name for field in extra)]
        self._new_buckets = buckets
        self._stored_buckets: int | None = None
        # Readers of the table skip names that begin with an underscore.
        self._layout = os.path.join(path, "_layout")

    @property
    def buckets(self) -> int:
        if self._stored_buckets is None and is_complete(self.spark, self._layout):
            self._stored_buckets = self.spark.read.schema("buckets int").parquet(self._layout).first()[0]
        if self._stored_buckets is None and is_complete(self.spark, self.path):
            raise ValueError(f"{self.path} does not say how many buckets it has; create it again")
        return self._stored_buckets or self._new_buckets

    def exists(self) -> bool:
        return is_complete(self.spark, self.path) and is_complete(self.spark, self._layout)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(self.path).select(*schemas.REPORT_COLUMNS)

    def _bucketed(self, df: DataFrame, buckets: int) -> DataFrame:
        """Rows with their bucket, shuffled so that a bucket lies together.

        Adaptive execution splits a bucket above the advisory partition size
        among several tasks and files, and lets one task write several small ones.
        """
        rows = df.withColumn("flight_bucket", flight_bucket(F.col("flight_id"), buckets))
        return rows.hint("rebalance", F.col("flight_bucket"))

    def create(self, report: DataFrame, replace_unfinished: bool = False) -> None:
        """Write the whole report as the table's first version.

        An existing folder is an error, except a first version this job left
        unfinished (no success marker) when ``replace_unfinished`` is set.
        """
        mode = "overwrite" if replace_unfinished and not self.exists() else "errorifexists"
        rows = report.select(*self._columns)
        self._bucketed(rows, self._new_buckets).write.mode(mode).partitionBy("flight_bucket").parquet(self.path)
        count = self.spark.range(1).select(F.lit(self._new_buckets).cast("int").alias("buckets"))
        count.write.parquet(self._layout)
        self._stored_buckets = self._new_buckets

    def touched(self, flights: DataFrame) -> list[int]:
        """Bucket ids of ``flights`` (column ``flight_id``): at most ``buckets`` small integers."""
        ids = flights.select(flight_bucket(F.col("flight_id"), self.buckets).alias("b")).distinct()
        return sorted(r["b"] for r in ids.collect())

    def rows_of_buckets(self, buckets: list[int]) -> DataFrame:
        """Current rows of the listed buckets; the literal filter prunes partitions at the scan."""
        table = self.spark.read.schema(self._schema).parquet(self.path)
        return table.where(F.col("flight_bucket").isin(buckets)).select(*self._columns)

    def in_buckets(self, df: DataFrame, buckets: list[int]) -> DataFrame:
        return df.where(flight_bucket(F.col("flight_id"), self.buckets).isin(buckets))

    def stage(self, new_rows: DataFrame, staging: str) -> DataFrame:
        """Store the complete new contents of some buckets in ``staging``; a finished copy there is kept.

        ``staging`` must be unique to this step (for instance named by batch
        id). Columns that the table lacks are stored too and returned.
        """
        if not is_complete(self.spark, staging):
            self._bucketed(new_rows, self.buckets).write.mode("overwrite").partitionBy("flight_bucket").parquet(staging)
        stored = T.StructType([*new_rows.schema.fields, self._schema["flight_bucket"]])
        return self.spark.read.schema(stored).parquet(staging)

    def swap_in(self, staged: DataFrame) -> None:
        """Replace the buckets that ``staged`` holds rows of."""
        (
            staged.select(*self._columns, "flight_bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("flight_bucket")
            .parquet(self.path)
        )

    def replace_buckets(self, new_rows: DataFrame, staging: str) -> None:
        """Swap in ``new_rows`` as the complete contents of the buckets they fall in.

        A finished copy in ``staging`` is reused, so replaying the step after a
        crash swaps the same rows in again.
        """
        self.swap_in(self.stage(new_rows, staging))
