"""Refresh requests from the trigger stream: unnesting, decoding and bookkeeping.

Delivery is at least once: a record may come again in a later invocation with
the same ``sequence_number``, and invocations can arrive hours late. Every
job here therefore counts a record once per sequence number, and orders
requests by that number (as text; all are 56-digit decimals).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightledger.functions.columns import id_text
from flightledger.functions.payload import encode_payload, with_decoded_payload

_RECORDS_SQL = """
SELECT invocation_id, received_at, CAST(pos - 1 AS INTEGER) AS position, rec.event_id,
       rec.kinesis.partition_key, rec.kinesis.sequence_number, rec.kinesis.data,
       rec.kinesis.approximate_arrival
FROM (SELECT invocation_id, received_at, unnest(records) AS rec,
             unnest(generate_series(1, len(records))) AS pos FROM trigger_events)
"""

READ_TRIGGER_RECORDS_SQL = _RECORDS_SQL

REDELIVERED_TRIGGER_RECORDS_SQL = f"""
SELECT sequence_number, count(DISTINCT invocation_id) AS deliveries, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at, count(DISTINCT data) <= 1 AND count(data) = count(*) AS same_data
FROM ({_RECORDS_SQL}) GROUP BY sequence_number HAVING count(DISTINCT invocation_id) > 1
"""


def read_trigger_records(events: DataFrame) -> DataFrame:
    """One row per record of each invocation, with its array position from 0."""
    return events.select(
        "invocation_id", "received_at", F.posexplode("records").alias("position", "rec")
    ).select(
        "invocation_id",
        "received_at",
        F.col("position").cast("int").alias("position"),
        F.col("rec.event_id").alias("event_id"),
        F.col("rec.kinesis.partition_key").alias("partition_key"),
        F.col("rec.kinesis.sequence_number").alias("sequence_number"),
        F.col("rec.kinesis.data").alias("data"),
        F.col("rec.kinesis.approximate_arrival").alias("approximate_arrival"),
    )


def decoded_records(events: DataFrame) -> DataFrame:
    """Records with their decoded request (or reject reason) and envelope fields."""
    return with_decoded_payload(read_trigger_records(events), "data")


def decode_triggers(events: DataFrame) -> DataFrame:
    return decoded_records(events).select(
        "invocation_id", "position", "sequence_number", "processing_id_type", "processing_id", "reject_reason"
    )


def _once_per_record(recs: DataFrame, keep, fields: list[str], count_as: str | None = None) -> DataFrame:
    """Records for which ``keep`` holds, once per sequence number, from their earliest such delivery.

    ``first_received_at`` is the earliest arrival over every delivery of the
    record.

    Selection is a conditional aggregate rather than a filter: a filter on the
    decode result would be pushed below the staged decode projections and
    inline the whole decode chain into one predicate.
    """
    at = F.when(keep, F.col("received_at"))
    aggs = [
        F.min_by(F.struct(*fields), at).alias("_r"),
        F.min("received_at").alias("first_received_at"),
        F.count_if(keep).alias("_kept"),
    ]
    if count_as:
        aggs.append(F.count_distinct("invocation_id").alias(count_as))
    out = recs.groupBy("sequence_number").agg(*aggs).where(F.col("_kept") > 0)
    cols = ["sequence_number", *[f"_r.{f}" for f in fields]]
    if count_as:
        cols.append(count_as)
    return out.select(*cols, "first_received_at")


def rejects_of(recs: DataFrame) -> DataFrame:
    """Rejected records of decoded ``recs``, once per sequence number, with delivery counts."""
    return _once_per_record(
        recs, F.col("reject_reason").isNotNull(), ["partition_key", "data", "reject_reason"], count_as="deliveries"
    )


def trigger_rejects(events: DataFrame) -> DataFrame:
    """Quarantine list: rejected records once per sequence number, with delivery counts."""
    return rejects_of(decoded_records(events))


def trigger_batch_outcome(events: DataFrame) -> DataFrame:
    """Per invocation: records carried, records rejected, and the stop-at-first-error cut."""
    return outcomes_of(events, decoded_records(events))


def outcomes_of(events: DataFrame, recs: DataFrame) -> DataFrame:
    """:func:`trigger_batch_outcome` of ``events`` whose decoded records are ``recs``."""
    per =recs.groupBy("invocation_id").agg(
        F.count_if(F.col("reject_reason").isNotNull()).cast("int").alias("n_rejected"),
        F.min(F.when(F.col("reject_reason").isNotNull(), F.col("position"))).alias("first_reject_position"),
    )
    inv = events.select("invocation_id", F.coalesce(F.size("records"), F.lit(0)).cast("int").alias("n_records"))
    out = inv.join(per, "invocation_id", "left").select(
        "invocation_id",
        "n_records",
        F.coalesce(F.col("n_rejected"), F.lit(0)).alias("n_rejected"),
        "first_reject_position",
    )
    return out.select(
        "*",
        F.coalesce(F.col("first_reject_position"), F.col("n_records")).cast("int").alias("n_applied_if_stop"),
        F.when(F.col("n_rejected") == 0, "ok")
        .when(F.col("n_rejected") < F.col("n_records"), "partial")
        .otherwise("failed")
        .alias("status"),
    )


def requests_of(recs: DataFrame) -> DataFrame:
    """Accepted requests of decoded ``recs``, once per sequence number, with their first arrival."""
    return _once_per_record(recs, F.col("reject_reason").isNull(), ["processing_id_type", "processing_id"])


def valid_requests(events: DataFrame) -> DataFrame:
    """Accepted requests once per sequence number, with their first arrival."""
    return requests_of(decoded_records(events))


def requests_before_errors(recs: DataFrame) -> DataFrame:
    """Accepted requests of decoded ``recs`` that a stop-at-first-error run applies, once per sequence number.

    A record counts when, in at least one invocation holding it, it stands
    before that invocation's first rejected record.
    """
    cut =Window.partitionBy("invocation_id")
    first_bad = F.min(F.when(F.col("reject_reason").isNotNull(), F.col("position"))).over(cut)
    marked = recs.withColumn("_cut", first_bad)
    keep = F.col("reject_reason").isNull() & (F.col("_cut").isNull() | (F.col("position") < F.col("_cut")))
    return _once_per_record(marked, keep, ["processing_id_type", "processing_id"])


def latest_pending_triggers(events: DataFrame) -> DataFrame:
    return (
        valid_requests(events)
        .groupBy("processing_id_type", "processing_id")
        .agg(
            F.min("sequence_number").alias("first_sequence_number"),
            F.max("sequence_number").alias("last_sequence_number"),
            F.count(F.lit(1)).alias("requests"),
        )
    )


def redelivered_trigger_records(events: DataFrame) -> DataFrame:
    recs = read_trigger_records(events)
    return (
        recs.groupBy("sequence_number")
        .agg(
            F.count_distinct("invocation_id").alias("deliveries"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            ((F.count_distinct("data") <= 1) & (F.count("data") == F.count(F.lit(1)))).alias("same_data"),
        )
        .where(F.col("deliveries") > 1)
    )


def backfill_line_item_triggers(maps: DataFrame) -> DataFrame:
    """One encoded line-item request per code of the mappings, deleted ones included."""
    codes = maps.select("li_code").distinct()
    return codes.select(
        F.col("li_code").alias("partition_key"),
        encode_payload(F.lit("li_code"), F.col("li_code")).alias("data"),
    )


def import_requests(imports: DataFrame) -> DataFrame:
    ids = imports.select(id_text(F.col("import_record_id")).alias("partition_key"))
    return ids.select("partition_key", encode_payload(F.lit("import_id"), F.col("partition_key")).alias("data"))


def backfill_import_triggers(imports: DataFrame) -> DataFrame:
    """One encoded import request per registered import."""
    return import_requests(imports.select("import_record_id").distinct())
