"""Readers for the input tables and the report.

Every reader applies a declared schema, so Parquet scans prune columns and
push filters without any inference pass over the files.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from flightledger.sources import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder per table)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class DeliveryInputs:
    """The inputs every attribution job reads.

    ``raw_delivery`` holds delivery rows as loaded, restatements and repeated
    loads included; the jobs derive the current facts from it themselves.
    """

    raw_delivery: DataFrame
    import_metadata: DataFrame
    placement_maps: DataFrame
    alignment_conflicts: DataFrame
    report_calendar: DataFrame
    # When set, only current facts whose winning import is listed here count.
    fact_imports: DataFrame | None = None

    def with_(self, **changes: DataFrame) -> "DeliveryInputs":
        return replace(self, **changes)


def load_inputs(spark: SparkSession, root: str) -> DeliveryInputs:
    """Read the five attribution inputs found under ``root``.

    When no calendar is supplied, one is generated covering the delivery
    period with no gaps.
    """
    from flightledger.sources.sinks import path_exists

    raw = read_table(spark, root, "raw_delivery")
    if path_exists(spark, table_path(root, "report_calendar")):
        calendar = read_table(spark, root, "report_calendar")
    else:
        from flightledger.operators.temporal import date_spine

        calendar = date_spine(raw)
    return DeliveryInputs(
        raw_delivery=raw,
        import_metadata=read_table(spark, root, "import_metadata"),
        placement_maps=read_table(spark, root, "placement_maps"),
        alignment_conflicts=read_table(spark, root, "alignment_conflicts"),
        report_calendar=calendar,
    )


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read table ``name`` from a database over JDBC, cast to its declared schema.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries, so no single task pulls the table.
    """
    from pyspark.sql import functions as F

    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism)
        )
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.TABLES[name].fields])


def read_report(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "delivery_report")


def read_trigger_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trigger_events")
