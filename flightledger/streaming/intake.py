"""Streaming intake: request and quarantine tables, and import refresh requests.

Both jobs write each micro-batch under ``batch_id=N``, so a replayed batch
rewrites the same rows. A record (or an import) seen again, in the same or a
later micro-batch, adds no row: repeated records are merged when the table is
read, and imports are compared with those of earlier batches.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flightledger.operators.triggers import decoded_records, import_requests, rejects_of, requests_of
from flightledger.session import Scratch
from flightledger.streaming.refresh_stream import QUARANTINE
from flightledger.streaming.sources import stream_table
from flightledger.streaming.state import once_per_record, read_batches, write_batch

REQUESTS = T.StructType(
    [
        T.StructField("sequence_number", T.StringType()),
        T.StructField("processing_id_type", T.StringType()),
        T.StructField("processing_id", T.StringType()),
        T.StructField("first_received_at", T.TimestampNTZType()),
    ]
)

PUBLISHED = T.StructType([T.StructField("partition_key", T.StringType()), T.StructField("data", T.StringType())])


@dataclass
class TriggerIntake:
    """Decodes the trigger stream into a request table and a quarantine table.

    ``events`` is any streaming frame with the columns of ``trigger_events``;
    without it, that table's folder is watched.
    """

    spark: SparkSession
    tables_root: str
    state_dir: str
    events: DataFrame | None = None

    def process_batch(self, events: DataFrame, batch_id: int) -> None:
        scratch = Scratch(self.spark, "intake")
        records = scratch.keep(decoded_records(events), "records")
        write_batch(requests_of(records).select(*REQUESTS.fieldNames()), self.state_dir, "requests", batch_id)
        write_batch(rejects_of(records).select(*QUARANTINE.fieldNames()), self.state_dir, "quarantine", batch_id)
        scratch.drop("records")

    def requests(self) -> DataFrame:
        return once_per_record(read_batches(self.spark, self.state_dir, "requests", REQUESTS))

    def quarantine(self) -> DataFrame:
        return once_per_record(read_batches(self.spark, self.state_dir, "quarantine", QUARANTINE))

    def run_until_caught_up(self, max_files_per_trigger: int | None = None) -> DataFrame:
        source = self.events
        if source is None:
            source = stream_table(self.spark, self.tables_root, "trigger_events", max_files_per_trigger)
        q = (
            source.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", os.path.join(self.state_dir, "checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        return self.requests()


@dataclass
class ImportRequestPublisher:
    """Publishes one import refresh request per newly registered import, exactly once."""

    spark: SparkSession
    tables_root: str
    state_dir: str

    def process_batch(self, imports: DataFrame, batch_id: int) -> None:
        earlier = read_batches(self.spark, self.state_dir, "published", PUBLISHED, below=batch_id)
        fresh = import_requests(imports.select("import_record_id").distinct()).join(
            earlier.select("partition_key"), "partition_key", "left_anti"
        )
        write_batch(fresh, self.state_dir, "published", batch_id)

    def published(self) -> DataFrame:
        return read_batches(self.spark, self.state_dir, "published", PUBLISHED).drop("batch_id")

    def run_until_caught_up(self, max_files_per_trigger: int | None = None) -> DataFrame:
        source = stream_table(self.spark, self.tables_root, "import_metadata", max_files_per_trigger)
        q = (
            source.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", os.path.join(self.state_dir, "checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        return self.published()

