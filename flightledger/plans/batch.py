"""Applying a batch of refresh requests, in stream order, as one plan.

Requests do not commute (an import refresh leaves partial sums that a later
flight refresh repairs), yet against one snapshot of the inputs their ordered
effect has a closed form (see :mod:`flightledger.operators.reconcile`). Each
request is first turned into its writes and tombstones, tagged with its
sequence number, and the merge keeps, per key, the last write and, per flight,
the last tombstone. Repeats of one ``(type, id)`` yield identical rows, so
only the last occurrence is computed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightledger.functions.columns import flight_from_code
from flightledger.operators.attribution import expected_delivery
from flightledger.operators.facts import by_placement_day
from flightledger.operators.reconcile import meet_writes, merge_met
from flightledger.plans.refresh import RefreshResult, apply_refreshes, refresh_time, repeated_key_refreshes
from flightledger.session import cut_lineage
from flightledger.plans.scope import codes_of_flights, flights_of_several_codes, scope_to_codes, scope_to_imports
from flightledger.sources.schemas import MATCH_KEY
from flightledger.sources.tables import DeliveryInputs


def last_requests(requests: DataFrame) -> DataFrame:
    """The last occurrence of each ``(processing_id_type, processing_id)``, with the place of its ``_first``.

    ``requests`` holds ``sequence_number``, ``processing_id_type``,
    ``processing_id`` and ``_at`` (the refresh time that applies it).
    """
    return requests.groupBy("processing_id_type", "processing_id").agg(
        F.max("sequence_number").alias("_seq"), F.max_by("_at", "sequence_number").alias("_at"),
        F.min("sequence_number").alias("_first"),
    )


def request_effects(inputs: DeliveryInputs, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Writes and flight tombstones of every request, tagged with ``_seq`` and ``_at``.

    Line-item and flight requests share one expected computation over the
    codes they name; import requests share one over the facts their imports
    win, with the import id kept in the grouping. Both scopes are cut by
    semi joins before the fact dedupe.
    """
    last = last_requests(requests)
    kind = F.col("processing_id_type")
    li = last.where(kind == "li_code").select(F.col("processing_id").alias("li_code"), "_seq", "_at")
    fl = last.where(kind == "flight_id").select(F.col("processing_id").alias("flight_id"), "_seq", "_at")
    im = last.where(kind == "import_id").select(
        F.col("processing_id").try_cast("bigint").alias("import_record_id"), "_seq", "_at"
    )

    codes = li.select("li_code").unionByName(codes_of_flights(inputs.placement_maps, fl))
    by_code = cut_lineage(expected_delivery(scope_to_codes(inputs, codes)))
    cols = [*MATCH_KEY, "impressions", "clicks", "_seq", "_at"]
    w_li = by_code.join(li, "li_code").select(*cols)
    w_fl = by_code.join(fl, "flight_id").select(*cols)
    by_import = expected_delivery(scope_to_imports(inputs, im.select("import_record_id")), by_import=True)
    w_im = by_import.join(im, "import_record_id").select(*cols)
    writes = w_li.unionByName(w_fl).unionByName(w_im)

    deletes = li.select(flight_from_code(F.col("li_code")).alias("flight_id"), "_seq", "_at").unionByName(
        fl.select("flight_id", "_seq", "_at")
    )
    return writes, deletes


def all_request_effects(inputs: DeliveryInputs, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`request_effects` for requests that reach most of the report, with each write's ``_first`` occurrence.

    Expected rows are computed once, per import, for all delivery. Import
    requests write them as they are, line-item and flight requests write their
    sums over all imports. A few requests are cheaper with scopes of their own.
    """
    kind, pid = F.col("processing_id_type"), F.col("processing_id")
    last = cut_lineage(last_requests(requests))
    tags = ["_seq", "_at", "_first"]
    li = last.where(kind == "li_code").select(pid.alias("li_code"), *tags)
    fl = last.where(kind == "flight_id").select(pid.alias("flight_id"), *tags)
    im = last.where(kind == "import_id").select(pid.try_cast("bigint").alias("import_record_id"), *tags)

    facts = by_placement_day(inputs.raw_delivery)
    by_import = cut_lineage(expected_delivery(inputs.with_(raw_delivery=facts), by_import=True))
    by_code = by_import.groupBy("li_code", *MATCH_KEY).agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")
    )
    codes = inputs.placement_maps.select("li_code").distinct().withColumn("flight_id", flight_from_code(F.col("li_code")))
    asked = li.unionByName(codes.join(fl, "flight_id").select("li_code", *tags))
    cols = [*MATCH_KEY, "impressions", "clicks", *tags]
    writes = by_code.join(asked, "li_code").select(*cols).unionByName(by_import.join(im, "import_record_id").select(*cols))
    deletes = li.withColumn("flight_id", flight_from_code(F.col("li_code"))).select("flight_id", "_seq", "_at")
    return writes, deletes.unionByName(fl.select("flight_id", "_seq", "_at"))


@dataclass(frozen=True)
class AppliedBatch:
    """A whole batch applied, with the stored frames that tell what each request did."""

    result: RefreshResult
    # The requests with their ``position`` in the order, which ``_seq`` and ``_first`` of the other frames mean.
    requests: DataFrame
    met: DataFrame
    rejected: DataFrame


def apply_all_requests(inputs: DeliveryInputs, report: DataFrame, requests: DataFrame) -> AppliedBatch:
    """Apply requests that reach most of the report; a few are cheaper with :func:`apply_requests`.

    Writes and owned rows meet once, in a stored frame that the report, the
    changes and any log read. Writes carry their request's position, which is
    much shorter than its sequence number.
    """
    requests = cut_lineage(requests.orderBy("sequence_number").withColumn("position", F.monotonically_increasing_id()))
    writes, deletes = all_request_effects(inputs, requests.withColumn("sequence_number", F.col("position")))
    writes = cut_lineage(writes)
    shared = writes.join(flights_of_several_codes(inputs.placement_maps), "flight_id", "left_semi")
    rejected = cut_lineage(repeated_key_refreshes(shared))
    met = cut_lineage(meet_writes(report, writes.join(rejected, "_seq", "left_anti")))
    merge = merge_met(report, met, deletes.join(rejected, "_seq", "left_anti"))
    named = requests.select(F.col("position").alias("_seq"), "sequence_number").join(rejected, "_seq", "left_semi")
    return AppliedBatch(RefreshResult(merge, named.select(F.col("sequence_number").alias("_seq"))), requests, met, rejected)


def apply_requests(
    inputs: DeliveryInputs, report: DataFrame, requests: DataFrame, at: Column | None = None
) -> RefreshResult:
    """Apply valid requests in ascending sequence number to ``report``.

    ``requests`` needs ``sequence_number``, ``processing_id_type`` and
    ``processing_id``; an ``_at`` column, when present, gives each request's
    refresh time, else ``at`` (default: now) applies to all.
    """
    if "_at" not in requests.columns:
        requests = requests.withColumn("_at", at if at is not None else refresh_time())
    requests = cut_lineage(last_requests(requests).withColumnRenamed("_seq", "sequence_number"))
    writes, deletes = request_effects(inputs, requests)
    return apply_refreshes(report, writes, deletes)


def batch_apply_triggers(
    inputs: DeliveryInputs, report: DataFrame, events: DataFrame, as_of: dt.datetime | None = None
) -> RefreshResult:
    """Decode every record of ``events`` and apply the valid ones in stream order."""
    from flightledger.operators.triggers import valid_requests

    return apply_requests(inputs, report, valid_requests(events), refresh_time(as_of))


def affected_flights(inputs: DeliveryInputs, requests: DataFrame) -> DataFrame:
    """Per valid request, the flights its refresh touches and whether it may tombstone."""
    kind = F.col("processing_id_type")
    pid = F.col("processing_id")
    base = cut_lineage(requests.select("sequence_number", "processing_id_type", "processing_id"))
    li = base.where(kind == "li_code").withColumn("flight_id", flight_from_code(pid))
    fl = base.where(kind == "flight_id").withColumn("flight_id", pid)
    imp = base.where(kind == "import_id").withColumn("import_record_id", pid.try_cast("bigint"))
    ids = imp.select("import_record_id").distinct()
    flights = (
        expected_delivery(scope_to_imports(inputs, ids), by_import=True)
        .select("import_record_id", "flight_id")
        .distinct()
    )
    im = imp.join(flights, "import_record_id").drop("import_record_id")
    return (
        li.withColumn("perform_deletions", F.lit(True))
        .unionByName(fl.withColumn("perform_deletions", F.lit(True)))
        .unionByName(im.withColumn("perform_deletions", F.lit(False)))
    )


def empty_scope_triggers(inputs: DeliveryInputs, requests: DataFrame) -> DataFrame:
    """Valid requests whose scope yields no expected rows, with the effect that has."""
    kind = F.col("processing_id_type")
    pid = F.col("processing_id")
    base = cut_lineage(requests.select("sequence_number", "processing_id_type", "processing_id"))
    li = base.where(kind == "li_code")
    fl = base.where(kind == "flight_id")
    imp = base.where(kind == "import_id").withColumn("import_record_id", pid.try_cast("bigint"))

    codes = li.select(F.col("processing_id").alias("li_code")).unionByName(
        codes_of_flights(inputs.placement_maps, fl.select(F.col("processing_id").alias("flight_id")))
    )
    by_code = cut_lineage(expected_delivery(scope_to_codes(inputs, codes)).select("li_code", "flight_id").distinct())
    ids = imp.select("import_record_id").distinct()
    by_import = (
        expected_delivery(scope_to_imports(inputs, ids), by_import=True).select("import_record_id").distinct()
    )
    li_empty = li.join(by_code.select(F.col("li_code").alias("processing_id")), "processing_id", "left_anti")
    fl_empty = fl.join(
        by_code.select(F.col("flight_id").alias("processing_id")).distinct(), "processing_id", "left_anti"
    )
    im_empty = imp.join(by_import, "import_record_id", "left_anti").drop("import_record_id")
    return (
        li_empty.unionByName(fl_empty)
        .withColumn("effect", F.lit("tombstone_flight"))
        .unionByName(im_empty.withColumn("effect", F.lit("no_op")))
        .select("sequence_number", "processing_id_type", "processing_id", "effect")
    )


def reachable_flights(inputs: DeliveryInputs, requests: DataFrame) -> DataFrame:
    """Every flight a request's refresh may write or tombstone, possibly a few more.

    Line-item and flight requests name their flight; an import request may
    reach the flights of any active mapping on a placement its rows deliver
    on. The superset is cheap (no attribution) and is enough to choose which
    report buckets to recompute, since recomputing an untouched flight gives
    back its current rows.
    """
    from flightledger.operators.attribution import attributable_mappings

    kind = F.col("processing_id_type")
    pid = F.col("processing_id")
    named = requests.where(kind != "import_id").select(
        F.when(kind == "li_code", flight_from_code(pid)).otherwise(pid).alias("flight_id")
    )
    ids = requests.where(kind == "import_id").select(pid.try_cast("bigint").alias("import_record_id"))
    placements = (
        inputs.raw_delivery.join(ids, "import_record_id", "left_semi").select("placement_id").distinct()
    )
    mapped = attributable_mappings(inputs.placement_maps).join(placements, "placement_id", "left_semi")
    via_imports = mapped.select(flight_from_code(F.col("li_code")).alias("flight_id"))
    return named.unionByName(via_imports).distinct()
