"""Keeping attributed delivery current while delivery loads arrive.

Loads come in any order and restate each other. Each micro-batch is reduced to
one fact per key and compared with the facts that counted so far; only facts
that change are attributed, with the ones they supersede taken out again (see
:mod:`flightledger.operators.attribution_changes`). A micro-batch therefore
costs what it changes plus reading earlier facts of its days, not a recompute
of the report.

The state is two logs with one folder per micro-batch: the facts that came to
count, and the changes of report rows. The report rows are the sum of all changes.
Mappings, conflicts, imports and the calendar must stay fixed; after a change of those, start with a new
state folder.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flightledger.operators.attribution_changes import CHANGES, attribution_changes, rows_after_changes, signed_facts, summed_changes, superseding_facts
from flightledger.operators.facts import current_facts
from flightledger.session import Scratch
from flightledger.sources.schemas import FACT_KEY, RAW_DELIVERY
from flightledger.sources.tables import load_inputs
from flightledger.streaming.sources import stream_table
from flightledger.streaming.state import FoldedLog

MEASURES = ["import_record_id", "impressions", "clicks"]
FACTS = T.StructType([f for f in RAW_DELIVERY.fields if f.name in {*FACT_KEY, *MEASURES}])


@dataclass
class AttributionStream:
    """Attributed rows of the delivery stream over ``tables_root``, with their state in ``state_dir``.

    ``deliveries`` is any streaming frame with the columns of ``raw_delivery``;
    without it, that table's folder is watched.
    """

    spark: SparkSession
    tables_root: str
    state_dir: str
    deliveries: DataFrame | None = None

    def __post_init__(self) -> None:
        self.facts = FoldedLog(self.spark, self.state_dir, "facts", FACTS, lambda rows: current_facts(rows, MEASURES))
        self.changes = FoldedLog(self.spark, self.state_dir, "changes", CHANGES, summed_changes)

    def rows(self) -> DataFrame:
        """The attributed rows as of the last finished micro-batch."""
        return rows_after_changes(self.changes.read())

    def process_batch(self, deliveries: DataFrame, batch_id: int) -> None:
        scratch = Scratch(self.spark, "delivery-batch")
        arrived = scratch.keep(current_facts(deliveries.select(*FACTS.fieldNames()), MEASURES), "arrived")
        first, last = arrived.agg(F.min("date"), F.max("date")).first()
        if first is None:
            return  # no fact with a date, so none that a report row could hold
        # Files of the log are sorted by day: these bounds skip most of them.
        held = self.facts.read(below=batch_id).where(F.col("date").between(F.lit(first), F.lit(last)))
        held = current_facts(held.join(arrived.select("placement_id", "date").distinct(), ["placement_id", "date"], "left_semi"), MEASURES)
        changed = scratch.keep(superseding_facts(arrived, held), "changed")
        self.facts.write(changed.select(*FACTS.fieldNames()).repartitionByRange("date", "placement_id").sortWithinPartitions("date"), batch_id)
        # The changes come last: with them, the batch is complete for readers.
        self.changes.write(attribution_changes(signed_facts(changed), load_inputs(self.spark, self.tables_root)), batch_id)
        scratch.drop("arrived", "changed")

    def start(self, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
        source = self.deliveries
        if source is None:
            source = stream_table(self.spark, self.tables_root, "raw_delivery", max_files_per_trigger)
        writer = source.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", os.path.join(self.state_dir, "checkpoint"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def run_until_caught_up(self, max_files_per_trigger: int | None = None) -> DataFrame:
        self.start(max_files_per_trigger).awaitTermination()
        return self.rows()
