"""Job entry points: each takes a session and the folder holding the tables.

Every function reads the tables it needs under their declared schemas and
returns its result as a DataFrame. Jobs that maintain tables (refreshes,
loads, streams) write them under ``out`` (default: a fresh run folder in the
shared checkpoint folder) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flightledger.operators import (
    accounting, attribution, audits, conflicts, derived_conflicts, reconcile, report_stats, temporal, triggers,
)
from flightledger.plans import batch, outcomes, refresh
from flightledger.plans.in_place import refresh_in_place
from flightledger.session import cut_lineage, new_run_dir
from flightledger.sources import loaders, schemas
from flightledger.sources.sinks import DEFAULT_REPORT_BUCKETS, ReportTable, write_table
from flightledger.sources.tables import load_inputs, read_report, read_table, read_trigger_events, table_path

# The sitewide line item and its flight; the refresh jobs default to them.
SITEWIDE_LINE_ITEM = "LI-999001"
SITEWIDE_FLIGHT = "999001"


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    return out or new_run_dir(spark, job)


# Attribution ----------------------------------------------------------------


def creative_attribution(spark: SparkSession, root: str) -> DataFrame:
    return attribution.creative_attribution(load_inputs(spark, root))


def flight_fallback(spark: SparkSession, root: str) -> DataFrame:
    return attribution.flight_fallback(load_inputs(spark, root))


def expected_delivery(spark: SparkSession, root: str) -> DataFrame:
    return attribution.expected_delivery(load_inputs(spark, root))


def line_item_daily_creative(spark: SparkSession, root: str, li_code: str = SITEWIDE_LINE_ITEM) -> DataFrame:
    return attribution.line_item_daily_creative(load_inputs(spark, root), li_code)


def temporal_mapping_join(spark: SparkSession, root: str) -> DataFrame:
    return attribution.temporal_mapping_join(load_inputs(spark, root))


def active_mappings(spark: SparkSession, root: str) -> DataFrame:
    return attribution.active_mappings(read_table(spark, root, "placement_maps"))


def calendar_mapping_days(spark: SparkSession, root: str) -> DataFrame:
    return temporal.calendar_mapping_days(read_table(spark, root, "placement_maps"), read_table(spark, root, "report_calendar"))


def fallback_placement_days(spark: SparkSession, root: str) -> DataFrame:
    return attribution.fallback_placement_days(load_inputs(spark, root))


def mapping_envelope(spark: SparkSession, root: str) -> DataFrame:
    return temporal.mapping_envelope(read_table(spark, root, "placement_maps"))


def import_envelope(spark: SparkSession, root: str) -> DataFrame:
    return temporal.import_envelope(read_table(spark, root, "raw_delivery"))


def expected_flight_day_totals(spark: SparkSession, root: str) -> DataFrame:
    return attribution.expected_flight_day_totals(load_inputs(spark, root))


def conflict_withheld_delivery(spark: SparkSession, root: str) -> DataFrame:
    return attribution.conflict_withheld_delivery(load_inputs(spark, root))


# Audits ---------------------------------------------------------------------


def audit_delivery_keys(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_delivery_keys(read_table(spark, root, "raw_delivery"))


def audit_report_keys(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_report_keys(read_report(spark, root))


def duplicate_import_metadata(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_import_metadata(read_table(spark, root, "import_metadata"))


def missing_import_metadata(spark: SparkSession, root: str) -> DataFrame:
    return audits.missing_import_metadata(load_inputs(spark, root))


def unmapped_delivery(spark: SparkSession, root: str) -> DataFrame:
    return audits.unmapped_delivery(load_inputs(spark, root))


def mapping_fanout(spark: SparkSession, root: str) -> DataFrame:
    return audits.mapping_fanout(load_inputs(spark, root))


def flight_code_collisions(spark: SparkSession, root: str) -> DataFrame:
    return audits.flight_code_collisions(read_table(spark, root, "placement_maps"))


def multi_import_placement_days(spark: SparkSession, root: str) -> DataFrame:
    return audits.multi_import_placement_days(load_inputs(spark, root))


def unmatchable_vendor_ids(spark: SparkSession, root: str) -> DataFrame:
    return audits.unmatchable_vendor_ids(read_table(spark, root, "placement_maps"))


def mapping_range_issues(spark: SparkSession, root: str) -> DataFrame:
    return audits.mapping_range_issues(read_table(spark, root, "placement_maps"), read_table(spark, root, "report_calendar"))


def restated_delivery(spark: SparkSession, root: str) -> DataFrame:
    return audits.restated_delivery(read_table(spark, root, "raw_delivery"))


def out_of_window_delivery(spark: SparkSession, root: str) -> DataFrame:
    return audits.out_of_window_delivery(read_table(spark, root, "raw_delivery"), read_table(spark, root, "import_metadata"))


# Conflicts ------------------------------------------------------------------


def self_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return conflicts.self_conflicts(read_table(spark, root, "alignment_conflicts"))


def cross_conflict_line_items(spark: SparkSession, root: str) -> DataFrame:
    return conflicts.cross_conflict_line_items(read_table(spark, root, "alignment_conflicts"))


def fallback_line_items(spark: SparkSession, root: str) -> DataFrame:
    return conflicts.fallback_line_items(read_table(spark, root, "alignment_conflicts"))


def vetoed_line_items(spark: SparkSession, root: str) -> DataFrame:
    return conflicts.vetoed_line_items(read_table(spark, root, "alignment_conflicts"))


def conflict_days_by_line_item(spark: SparkSession, root: str) -> DataFrame:
    return conflicts.conflict_days_by_line_item(read_table(spark, root, "alignment_conflicts"))


def conflict_range_issues(spark: SparkSession, root: str) -> DataFrame:
    return conflicts.conflict_range_issues(read_table(spark, root, "alignment_conflicts"))


# Calendar -------------------------------------------------------------------


def report_calendar_gaps(spark: SparkSession, root: str) -> DataFrame:
    return temporal.report_calendar_gaps(read_table(spark, root, "report_calendar"))


def date_spine(spark: SparkSession, root: str) -> DataFrame:
    return temporal.date_spine(read_table(spark, root, "raw_delivery"))


# Report against current inputs ---------------------------------------------


def _report_and_expected(spark: SparkSession, root: str):
    """Inputs, the report, and the expected rows staged once for the joins that compare them."""
    inputs = load_inputs(spark, root)
    return inputs, read_report(spark, root), cut_lineage(attribution.expected_delivery(inputs))


def stale_report_rows(spark: SparkSession, root: str) -> DataFrame:
    inputs, rep, exp = _report_and_expected(spark, root)
    return reconcile.stale_report_rows(rep, exp, inputs.placement_maps)


def matched_report_rows(spark: SparkSession, root: str) -> DataFrame:
    _, rep, exp = _report_and_expected(spark, root)
    return reconcile.matched_report_rows(rep, exp)


def new_report_keys(spark: SparkSession, root: str) -> DataFrame:
    _, rep, exp = _report_and_expected(spark, root)
    return reconcile.new_report_keys(rep, exp)


def revivable_tombstones(spark: SparkSession, root: str) -> DataFrame:
    _, rep, exp = _report_and_expected(spark, root)
    return reconcile.revivable_tombstones(rep, exp)


def flights_fully_tombstoned(spark: SparkSession, root: str) -> DataFrame:
    inputs, rep, exp = _report_and_expected(spark, root)
    return reconcile.flights_fully_tombstoned(rep, exp, inputs.placement_maps)


def report_drift_by_flight(spark: SparkSession, root: str) -> DataFrame:
    _, rep, exp = _report_and_expected(spark, root)
    return reconcile.report_drift_by_flight(rep, exp)


def flights_per_import(spark: SparkSession, root: str) -> DataFrame:
    return refresh.flights_per_import(load_inputs(spark, root))


def stale_import_refreshes(spark: SparkSession, root: str) -> DataFrame:
    return refresh.stale_import_refreshes(load_inputs(spark, root))


def delivery_accounting(spark: SparkSession, root: str) -> DataFrame:
    return accounting.delivery_accounting(load_inputs(spark, root))


def derive_alignment_conflicts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Derive the conflicts of the current mappings and write them as a conflict table under ``out``."""
    found = derived_conflicts.derive_alignment_conflicts(read_table(spark, root, "placement_maps"))
    return write_table(found, os.path.join(_out(spark, out, "derive_alignment_conflicts"), "alignment_conflicts"))


# Report summaries -----------------------------------------------------------


def report_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    return report_stats.report_daily_totals(read_report(spark, root))


def flight_totals_live(spark: SparkSession, root: str) -> DataFrame:
    return report_stats.flight_totals_live(read_report(spark, root))


def report_provider_split(spark: SparkSession, root: str) -> DataFrame:
    return report_stats.report_provider_split(read_report(spark, root))


def approx_placements_per_flight(spark: SparkSession, root: str) -> DataFrame:
    return report_stats.approx_placements_per_flight(load_inputs(spark, root))


def approx_daily_impression_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return report_stats.approx_daily_impression_quantiles(load_inputs(spark, root))


# Trigger stream, read in batch ---------------------------------------------


def read_trigger_records(spark: SparkSession, root: str) -> DataFrame:
    return triggers.read_trigger_records(read_trigger_events(spark, root))


def decode_triggers(spark: SparkSession, root: str) -> DataFrame:
    return triggers.decode_triggers(read_trigger_events(spark, root))


def trigger_rejects(spark: SparkSession, root: str) -> DataFrame:
    return triggers.trigger_rejects(read_trigger_events(spark, root))


def trigger_batch_outcome(spark: SparkSession, root: str) -> DataFrame:
    return triggers.trigger_batch_outcome(read_trigger_events(spark, root))


def latest_pending_triggers(spark: SparkSession, root: str) -> DataFrame:
    return triggers.latest_pending_triggers(read_trigger_events(spark, root))


def redelivered_trigger_records(spark: SparkSession, root: str) -> DataFrame:
    return triggers.redelivered_trigger_records(read_trigger_events(spark, root))


def affected_flights(spark: SparkSession, root: str) -> DataFrame:
    requests = triggers.valid_requests(read_trigger_events(spark, root))
    return batch.affected_flights(load_inputs(spark, root), requests)


def empty_scope_triggers(spark: SparkSession, root: str) -> DataFrame:
    requests = triggers.valid_requests(read_trigger_events(spark, root))
    return batch.empty_scope_triggers(load_inputs(spark, root), requests)


def backfill_line_item_triggers(spark: SparkSession, root: str) -> DataFrame:
    return triggers.backfill_line_item_triggers(read_table(spark, root, "placement_maps"))


def backfill_import_triggers(spark: SparkSession, root: str) -> DataFrame:
    return triggers.backfill_import_triggers(read_table(spark, root, "import_metadata"))


# Refreshes that write the report ---------------------------------------------


def _write_refresh(
    spark: SparkSession, result: refresh.RefreshResult, out: str, feed: str | None, buckets: int = DEFAULT_REPORT_BUCKETS
) -> DataFrame:
    """Write the merged report and the rejected refreshes under ``out``, and the change feed if asked.

    ``feed`` is ``'all'`` (tombstoned keys and written rows), ``'written'``
    (written rows only) or None.
    """
    table = ReportTable(spark, os.path.join(out, "report"), buckets)
    table.create(result.report)
    if feed is not None:
        changes = result.merge.changes() if feed == "all" else result.merge.written
        changes.write.mode("errorifexists").parquet(os.path.join(out, "changes"))
    result.rejected.write.mode("errorifexists").parquet(os.path.join(out, "rejected"))
    return table.read()


def _in_place(spark: SparkSession, table: str, reachable: DataFrame, fn, out: str) -> DataFrame:
    """Refresh an existing bucketed report table at ``table``, rewriting only reachable buckets.

    ``out`` gets the change feed and the rejected refreshes; running the job again with it finishes a run that broke off.
    """
    report = ReportTable(spark, table)
    refresh_in_place(report, reachable, fn, out)
    return report.read()


def _one_request(spark: SparkSession, kind: str, pid: str) -> DataFrame:
    return spark.createDataFrame([("0", kind, pid)], "sequence_number string, processing_id_type string, processing_id string")


def refresh_line_item(
    spark: SparkSession, root: str, li_code: str = SITEWIDE_LINE_ITEM, out: str | None = None,
    as_of: dt.datetime | None = None, table: str | None = None,
) -> DataFrame:
    """Recompute one line item and merge it into the report.

    Without ``table`` the merged report is written as a new table under
    ``out``; with ``table`` (an existing bucketed report) only the flight's
    bucket is rewritten in place.
    """
    inputs = load_inputs(spark, root)
    if table:
        flights = spark.createDataFrame([(li_code[3:],)], "flight_id string")
        fn = partial(refresh.refresh_line_item, inputs, li_code=li_code, as_of=as_of)
        return _in_place(spark, table, flights, fn, _out(spark, out, "refresh_line_item"))
    res = refresh.refresh_line_item(inputs, read_report(spark, root), li_code, as_of)
    return _write_refresh(spark, res, _out(spark, out, "refresh_line_item"), "all")


def refresh_flight(
    spark: SparkSession, root: str, flight_id: str = SITEWIDE_FLIGHT, out: str | None = None,
    as_of: dt.datetime | None = None, table: str | None = None,
) -> DataFrame:
    """Recompute one flight across its codes and merge it (in place when ``table`` is given)."""
    inputs = load_inputs(spark, root)
    if table:
        flights = spark.createDataFrame([(flight_id,)], "flight_id string")
        fn = partial(refresh.refresh_flight, inputs, flight_id=flight_id, as_of=as_of)
        return _in_place(spark, table, flights, fn, _out(spark, out, "refresh_flight"))
    res = refresh.refresh_flight(inputs, read_report(spark, root), flight_id, as_of)
    return _write_refresh(spark, res, _out(spark, out, "refresh_flight"), "all")


def refresh_import(
    spark: SparkSession, root: str, import_record_id: int | None = None, out: str | None = None,
    as_of: dt.datetime | None = None, table: str | None = None,
) -> DataFrame:
    """Refresh one import (default: the smallest registered import id), in place when ``table`` is given."""
    inputs = load_inputs(spark, root)
    if import_record_id is None:
        import_record_id = refresh.smallest_import(inputs.import_metadata)
    if table:
        flights = batch.reachable_flights(inputs, _one_request(spark, "import_id", str(import_record_id)))
        fn = partial(refresh.refresh_import, inputs, import_record_id=import_record_id, as_of=as_of)
        return _in_place(spark, table, flights, fn, _out(spark, out, "refresh_import"))
    res = refresh.refresh_import(inputs, read_report(spark, root), import_record_id, as_of)
    return _write_refresh(spark, res, _out(spark, out, "refresh_import"), "written")


def rebuild_report_all_flights(
    spark: SparkSession, root: str, out: str | None = None, as_of: dt.datetime | None = None,
    buckets: int = DEFAULT_REPORT_BUCKETS,
) -> DataFrame:
    """Refresh every mapped flight and write the report as a new table of ``buckets`` buckets."""
    res = refresh.rebuild_all_flights(load_inputs(spark, root), read_report(spark, root), as_of)
    return _write_refresh(spark, res, _out(spark, out, "rebuild_report_all_flights"), "all", buckets)


def report_changes(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The change feed of a full rebuild: insert, replace and tombstone actions."""
    return refresh.rebuild_all_flights(load_inputs(spark, root), read_report(spark, root), as_of).merge.changes()


def refresh_line_item_changes(spark: SparkSession, root: str, li_code: str = SITEWIDE_LINE_ITEM) -> DataFrame:
    """What a refresh of one line item would insert, replace and tombstone; nothing is written to the report."""
    return refresh.refresh_line_item(load_inputs(spark, root), read_report(spark, root), li_code).merge.changes()


def reconcile_report(spark: SparkSession, root: str, out: str | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    res = refresh.reconcile_report(load_inputs(spark, root), read_report(spark, root), as_of)
    return _write_refresh(spark, res, _out(spark, out, "reconcile_report"), None)


def refresh_all_imports(spark: SparkSession, root: str, out: str | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    res = refresh.refresh_all_imports(load_inputs(spark, root), read_report(spark, root), as_of)
    return _write_refresh(spark, res, _out(spark, out, "refresh_all_imports"), None)


def batch_apply_triggers(
    spark: SparkSession, root: str, out: str | None = None, as_of: dt.datetime | None = None,
    table: str | None = None,
) -> DataFrame:
    """Decode the trigger table, quarantine rejects, and apply the valid requests in order.

    With ``table`` (an existing bucketed report) only the buckets the requests
    can reach are rewritten in place.
    """
    out = _out(spark, out, "batch_apply_triggers")
    records = cut_lineage(triggers.decoded_records(read_trigger_events(spark, root)))
    triggers.rejects_of(records).write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    requests = triggers.requests_of(records)
    inputs = load_inputs(spark, root)
    at = refresh.refresh_time(as_of)
    if table:
        fn = partial(batch.apply_requests, inputs, requests=cut_lineage(requests), at=at)
        return _in_place(spark, table, batch.reachable_flights(inputs, requests), fn, out)
    res = batch.apply_all_requests(inputs, read_report(spark, root), requests.withColumn("_at", at)).result
    return _write_refresh(spark, res, out, None)


def trigger_refresh_outcomes(
    spark: SparkSession, root: str, out: str | None = None, as_of: dt.datetime | None = None
) -> DataFrame:
    """Apply the trigger table's valid requests in order and log what each did; the report and its changes go to ``out``."""
    out = _out(spark, out, "trigger_refresh_outcomes")
    requests = triggers.valid_requests(read_trigger_events(spark, root)).select(
        "sequence_number", "processing_id_type", "processing_id", refresh.refresh_time(as_of).alias("_at")
    )
    log, result = outcomes.refresh_outcomes(load_inputs(spark, root), read_report(spark, root), requests)
    _write_refresh(spark, result, out, "all")
    return write_table(log, os.path.join(out, "outcomes"))


# Load jobs -------------------------------------------------------------------


def _write_loaded(loaded: loaders.Loaded, out: str, name: str, schema) -> DataFrame:
    loaded.quarantine.write.mode("errorifexists").parquet(os.path.join(out, f"{name}_quarantine"))
    return write_table(loaded.rows, os.path.join(out, name), schema)


def load_placement_maps(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    maps = loaders.read_conformed(spark, table_path(root, "placement_maps"), "placement_maps")
    out = _out(spark, out, "load_placement_maps")
    return _write_loaded(loaders.load_placement_maps(maps), out, "placement_maps", schemas.PLACEMENT_MAPS)


def load_delivery_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    rep = loaders.read_conformed(spark, table_path(root, "delivery_report"), "delivery_report")
    out = _out(spark, out, "load_delivery_report")
    return _write_loaded(loaders.load_delivery_report(rep), out, "delivery_report", schemas.DELIVERY_REPORT)


def load_current_facts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    raw = loaders.read_conformed(spark, table_path(root, "raw_delivery"), "raw_delivery")
    out = _out(spark, out, "load_current_facts")
    return _write_loaded(loaders.load_current_facts(raw), out, "current_facts", schemas.RAW_DELIVERY)


# Streams ---------------------------------------------------------------------


def stream_refresh_report(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    from flightledger.streaming.refresh_stream import RefreshStream

    stream = RefreshStream(spark, root, _out(spark, state_dir, "stream_refresh_report"))
    return stream.run_until_caught_up()


def stream_refresh_stop_on_error(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    from flightledger.streaming.refresh_stream import RefreshStream

    stream = RefreshStream(spark, root, _out(spark, state_dir, "stream_refresh_stop_on_error"), on_error="stop")
    return stream.run_until_caught_up()


def stream_trigger_quarantine(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    from flightledger.streaming.intake import TriggerIntake

    return TriggerIntake(spark, root, _out(spark, state_dir, "stream_trigger_quarantine")).run_until_caught_up()


def stream_import_triggers(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    from flightledger.streaming.intake import ImportRequestPublisher

    return ImportRequestPublisher(spark, root, _out(spark, state_dir, "stream_import_triggers")).run_until_caught_up()


def stream_delivery_attribution(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    from flightledger.streaming.attribution_stream import AttributionStream

    return AttributionStream(spark, root, _out(spark, state_dir, "stream_delivery_attribution")).run_until_caught_up()


# Further audits -------------------------------------------------------------


def out_of_placement_run_delivery(spark: SparkSession, root: str) -> DataFrame:
    return audits.out_of_placement_run_delivery(read_table(spark, root, "raw_delivery"))


def time_zone_label_issues(spark: SparkSession, root: str) -> DataFrame:
    return audits.time_zone_label_issues(read_table(spark, root, "import_metadata"))
