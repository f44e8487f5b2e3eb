"""Load jobs: read input files under the declared schema and quarantine bad rows.

Parquet enforces no keys, defaults or NOT NULL, so those rules are data
operators here. A default fills a column only when the file lacks the column
altogether; an explicit null in the data stays null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightledger.operators.facts import current_facts
from flightledger.sources import schemas

# Defaults the table definitions give to columns a file may lack.
COLUMN_DEFAULTS = {
    "raw_delivery": {"impressions": 0, "clicks": 0},
    "placement_maps": {"is_deleted": False},
}


@dataclass(frozen=True)
class Loaded:
    """Rows kept and rows quarantined (with a ``reason`` column) by a load."""

    rows: DataFrame
    quarantine: DataFrame


def read_conformed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read ``path`` under the declared schema of ``table``, defaulting absent columns.

    The file's own column list comes from its footers only; columns it lacks
    take their declared default (or null), columns it has are read as they are.
    """
    schema: T.StructType = schemas.TABLES[table]
    present = set(spark.read.parquet(path).columns)
    have = T.StructType([f for f in schema.fields if f.name in present])
    df = spark.read.schema(have).parquet(path)
    defaults = COLUMN_DEFAULTS.get(table, {})
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _missing_any(columns: list[str]):
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def load_placement_maps(maps: DataFrame) -> Loaded:
    """Keep complete mappings whose six key columns name one version of the row.

    Rows sharing the key but differing elsewhere are all quarantined; exact
    copies collapse to one row.
    """
    missing = _missing_any(schemas.MAPPING_KEY)
    bad = maps.where(missing).withColumn("reason", F.lit("missing_required"))
    rest = maps.where(~missing)
    versions = rest.groupBy(*maps.columns).agg(F.count(F.lit(1)).alias("_copies"))
    counted = versions.withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy(*schemas.MAPPING_KEY)))
    rows = counted.where(F.col("_versions") == 1).select(*maps.columns)
    conflicting = counted.where(F.col("_versions") > 1).select(*schemas.MAPPING_KEY).distinct()
    clash = rest.join(conflicting, schemas.MAPPING_KEY, "left_semi").withColumn("reason", F.lit("conflicting_key"))
    return Loaded(rows, bad.unionByName(clash))


def load_delivery_report(report: DataFrame) -> Loaded:
    """Validate the report: required columns, then exact copies collapse, then key conflicts."""
    missing = _missing_any(["date", "flight_id"])
    bad = report.where(missing).withColumn("reason", F.lit("missing_required"))
    rest = report.where(~missing).distinct()
    counted = rest.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*schemas.REPORT_KEY)))
    rows = counted.where(F.col("_n") == 1).drop("_n")
    clash = counted.where(F.col("_n") > 1).drop("_n").withColumn("reason", F.lit("conflicting_key"))
    return Loaded(rows, bad.unionByName(clash))


def load_current_facts(raw: DataFrame) -> Loaded:
    """Current facts from raw delivery: complete rows only, latest import per key."""
    missing = _missing_any(schemas.RAW_DELIVERY_REQUIRED)
    bad = raw.where(missing).withColumn("reason", F.lit("missing_required"))
    facts = current_facts(raw.where(~missing))
    return Loaded(facts.select(*raw.columns), bad)
