"""Keeping the report current from the trigger stream.

Each micro-batch decodes its records, quarantines the rejects, logs the new
valid requests (once per sequence number) and merges their effects into the
report buckets they touch. Report rows and flights carry the sequence number
of what last wrote or tombstoned them, so a record that arrives late still
takes its place by sequence number, at the cost of its own batch; a record
delivered again adds nothing. Inputs are re-read in every micro-batch, so a
refresh sees the facts and mappings as they are when it runs. What each batch
changed in the report is logged.

Every output of micro-batch N is written under ``batch_id=N`` (or staged
under that name before the bucket swap), and its refresh time is fixed the
first time it runs, so replaying a finished or half-finished batch leaves the
same report.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flightledger.operators.sequenced_merge import CHANGES, TOMBSTONES, WRITTEN_BY, last_tombstones, merge_in_sequence
from flightledger.operators.triggers import decoded_records, outcomes_of, rejects_of, requests_before_errors, requests_of
from flightledger.plans.batch import reachable_flights, request_effects
from flightledger.plans.refresh import refresh_time, repeated_key_refreshes
from flightledger.session import Scratch
from flightledger.sources.sinks import DEFAULT_REPORT_BUCKETS, ReportTable
from flightledger.sources.tables import load_inputs, read_report
from flightledger.streaming.sources import stream_table
from flightledger.streaming.state import FoldedLog, batch_path, batch_refresh_time, once_per_record, read_batches, write_batch

REQUEST_LOG = T.StructType(
    [
        T.StructField("sequence_number", T.StringType()),
        T.StructField("processing_id_type", T.StringType()),
        T.StructField("processing_id", T.StringType()),
        T.StructField("first_received_at", T.TimestampNTZType()),
        T.StructField("_at", T.TimestampNTZType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("sequence_number", T.StringType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("data", T.StringType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("first_received_at", T.TimestampNTZType()),
    ]
)

# The least and greatest sequence number that each micro-batch logged.
LOGGED_RANGES = T.StructType(
    [
        T.StructField("logged_in", T.LongType()),
        T.StructField("lowest", T.StringType()),
        T.StructField("highest", T.StringType()),
    ]
)


@dataclass
class RefreshStream:
    """The report refresh stream over ``tables_root``, keeping its state in ``state_dir``.

    ``on_error='skip'`` applies every valid record; ``'stop'`` applies, per
    invocation, only the records before its first rejected one. ``events`` is
    any streaming frame with the columns of ``trigger_events`` (a message
    queue, say); without it, that table's folder is watched.
    """

    spark: SparkSession
    tables_root: str
    state_dir: str
    on_error: str = "skip"
    buckets: int = DEFAULT_REPORT_BUCKETS
    events: DataFrame | None = None

    def __post_init__(self) -> None:
        if self.on_error not in ("skip", "stop"):
            raise ValueError("on_error must be 'skip' or 'stop'")
        self.table = ReportTable(self.spark, os.path.join(self.state_dir, "report"), self.buckets, extra=(WRITTEN_BY,))
        self.tombstones = FoldedLog(self.spark, self.state_dir, "tombstones", TOMBSTONES, last_tombstones)
        self.ranges = FoldedLog(self.spark, self.state_dir, "ranges", LOGGED_RANGES, lambda rows: rows.coalesce(1))

    def initialise(self) -> None:
        """Copy the starting report once; a restart goes on with the copy."""
        if not self.table.exists():
            start = read_report(self.spark, self.tables_root)
            self.table.create(start.withColumn(WRITTEN_BY.name, F.lit(None).cast("string")), replace_unfinished=True)

    def report(self) -> DataFrame:
        return self.table.read()

    def requests(self) -> DataFrame:
        return read_batches(self.spark, self.state_dir, "requests", REQUEST_LOG)

    def changes(self) -> DataFrame:
        """Every report row that a micro-batch inserted, replaced or tombstoned, as it stood afterwards."""
        return read_batches(self.spark, self.state_dir, "changes", CHANGES)

    def quarantine(self) -> DataFrame:
        return once_per_record(read_batches(self.spark, self.state_dir, "quarantine", QUARANTINE))

    def outcomes(self) -> DataFrame:
        return self.spark.read.option("basePath", os.path.join(self.state_dir, "outcomes")).parquet(
            os.path.join(self.state_dir, "outcomes")
        )

    def process_batch(self, events: DataFrame, batch_id: int) -> None:
        spark = self.spark
        at = batch_refresh_time(spark, self.state_dir, batch_id)

        scratch = Scratch(spark, "micro-batch")
        records = scratch.keep(decoded_records(events), "records")
        write_batch(outcomes_of(events, records), self.state_dir, "outcomes", batch_id)
        write_batch(rejects_of(records).select(*QUARANTINE.fieldNames()), self.state_dir, "quarantine", batch_id)

        accepted = requests_of(records) if self.on_error == "skip" else requests_before_errors(records)
        bounds = records.agg(F.min("sequence_number"), F.max("sequence_number")).first()
        new = accepted.join(self._logged_between(*bounds, batch_id), "sequence_number", "left_anti")
        write_batch(new.withColumn("_at", refresh_time(at)).select(*REQUEST_LOG.fieldNames()), self.state_dir, "requests", batch_id)
        scratch.drop("records")

        new = spark.read.schema(REQUEST_LOG).parquet(batch_path(self.state_dir, "requests", batch_id))
        lowest, highest = new.agg(F.min("sequence_number"), F.max("sequence_number")).first()
        self.ranges.write(spark.createDataFrame([(batch_id, lowest, highest)], LOGGED_RANGES), batch_id)
        if lowest is None:
            self.tombstones.write(spark.createDataFrame([], TOMBSTONES), batch_id)
            return
        self._merge(new, batch_id, scratch)

    def _logged_between(self, lowest: str | None, highest: str | None, batch_id: int) -> DataFrame:
        """Sequence numbers that earlier micro-batches logged, from those whose range meets the given one."""
        meets = (F.col("lowest") <= F.lit(highest)) & (F.col("highest") >= F.lit(lowest))
        batches = [r["logged_in"] for r in self.ranges.read(below=batch_id).where(meets).collect()]
        if not batches:
            return self.spark.createDataFrame([], "sequence_number string")
        paths = [batch_path(self.state_dir, "requests", n) for n in batches]
        return self.spark.read.schema(REQUEST_LOG).parquet(*paths).select("sequence_number")

    def _merge(self, requests: DataFrame, batch_id: int, scratch: Scratch) -> None:
        """Merge the effects of ``requests`` into the report buckets they reach, and log what changed."""
        inputs = load_inputs(self.spark, self.tables_root)
        touched = self.table.touched(reachable_flights(inputs, requests))
        writes, deletes = request_effects(inputs, requests)
        writes = scratch.keep(writes, "writes")
        rejected = repeated_key_refreshes(writes)
        self.tombstones.write(last_tombstones(deletes.join(rejected, "_seq", "left_anti")), batch_id)

        merged = merge_in_sequence(
            self.table.rows_of_buckets(touched),
            writes.join(rejected, "_seq", "left_anti"),
            self.tombstones.read(below=batch_id + 1),
        )
        merged = self.table.in_buckets(merged, touched)
        staged = self.table.stage(merged, os.path.join(self.state_dir, "staging", f"batch_id={batch_id}"))
        write_batch(staged.where("action is not null").select(*CHANGES.fieldNames()), self.state_dir, "changes", batch_id)
        self.table.swap_in(staged)
        scratch.drop("writes")

    def start(self, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
        self.initialise()
        source = self.events
        if source is None:
            source = stream_table(self.spark, self.tables_root, "trigger_events", max_files_per_trigger)
        writer = source.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", os.path.join(self.state_dir, "checkpoint")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def run_until_caught_up(self, max_files_per_trigger: int | None = None) -> DataFrame:
        q = self.start(max_files_per_trigger)
        q.awaitTermination()
        return self.report()
