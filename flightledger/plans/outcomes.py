"""What each request of a batch did to the report, without applying them one by one.

Inputs are fixed during a batch, so a request writes the same keys each time it
occurs. What it finds in the report follows from two facts per key: how many
rows the starting report has, and which request wrote the key first. From then
on the key has one row, live or tombstoned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightledger.functions.columns import flight_from_code
from flightledger.plans.batch import apply_all_requests
from flightledger.plans.refresh import RefreshResult
from flightledger.session import cut_lineage
from flightledger.sources.tables import DeliveryInputs


def _rows_of_flights(met: DataFrame, requests: DataFrame) -> DataFrame:
    """Per tombstoning request, how many owned rows its flight has when the request comes."""
    start = F.col("_seq").isNull()
    # A written key has one row from its first write on, whatever it had before.
    rows = met.where(start | (F.col("_seq") == F.col("_w"))).select(
        "flight_id", F.when(~start, F.col("_first_write")).alias("at"), F.when(start, 1).otherwise(1 - F.col("_held")).alias("growth")
    )
    known = rows.groupBy("flight_id", "at").agg(F.sum("growth").alias("growth")).withColumn("written", F.lit(True))
    asked = requests.where("flight_id is not null").select(
        "flight_id", F.col("position").alias("at"), F.lit(0).cast("long").alias("growth"), F.lit(False).alias("written")
    )
    # The starting rows come first; a request comes before the rows that it writes itself.
    order = Window.partitionBy("flight_id").orderBy(F.col("at").asc_nulls_first(), "written").rowsBetween(Window.unboundedPreceding, 0)
    events = known.unionByName(asked).withColumn("flight_rows", F.sum("growth").over(order))
    return events.where("not written").select(F.col("at").alias("position"), "flight_rows")


def refresh_outcomes(inputs: DeliveryInputs, report: DataFrame, requests: DataFrame) -> tuple[DataFrame, RefreshResult]:
    """Inserted, replaced and tombstoned rows of every request, and the report after all of them.

    ``requests`` holds ``sequence_number`` (unique), ``processing_id_type``,
    ``processing_id`` and ``_at``. They apply in ascending sequence number.
    """
    batch = apply_all_requests(inputs, report, requests)
    met, rejected = batch.met, batch.rejected
    kind, target = F.col("processing_id_type"), F.col("processing_id")
    same = Window.partitionBy("processing_id_type", "processing_id")
    # Writes carry the position of the last of equal requests.
    log = cut_lineage(batch.requests.select(
        "sequence_number", "processing_id_type", "processing_id", "position",
        F.when(kind == "li_code", flight_from_code(target)).when(kind == "flight_id", target).alias("flight_id"),
        F.min("position").over(same).alias("first"), F.max("position").over(same).alias("_seq"),
    ))
    found = F.when(F.col("_first_write") < F.col("_first"), 1).otherwise(F.col("_held"))
    effects = met.where("_seq is not null").select("_seq", found.alias("found")).groupBy("_seq").agg(
        F.count("*").alias("rows"), F.count_if(F.col("found") == 0).alias("new_rows"), F.sum("found").alias("matched")
    )
    once = F.col("position") == F.col("first")
    count = lambda name: F.coalesce(name, F.lit(0))
    outcomes = (
        log.join(effects, "_seq", "left")
        .join(rejected.withColumn("rejected", F.lit(True)), "_seq", "left")
        .join(_rows_of_flights(met, log), "position", "left")
        .withColumn("inserted_rows", F.when(once, count("new_rows")).otherwise(0))
        .withColumn("replaced_rows", count("rows") - F.col("inserted_rows"))
        .withColumn("tombstoned_rows", F.when(
            F.col("rejected").isNull() & F.col("flight_id").isNotNull(),
            count("flight_rows") - F.when(once, count("matched")).otherwise(count("rows")),
        ).otherwise(0))
    )
    changed = F.col("inserted_rows") + F.col("replaced_rows") + F.col("tombstoned_rows")
    outcome = F.when(F.col("rejected"), "rejected").when(changed == 0, "no_op").otherwise("applied")
    outcomes = outcomes.select(
        "sequence_number", "processing_id_type", "processing_id", outcome.alias("outcome"),
        *[F.col(c).cast("long").alias(c) for c in ("inserted_rows", "replaced_rows", "tombstoned_rows")],
    )
    return outcomes, batch.result
