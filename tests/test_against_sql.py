"""Each query against DuckDB SQL written independently over the same tables."""

import os

import pytest

from flightledger import jobs
from flightledger.operators import (
    accounting, attribution, audits, conflicts, derived_conflicts, reconcile, report_stats, temporal, triggers,
)
from flightledger.plans import refresh
from oracle import assert_same, data_dir, duck

CASES = {
    "creative_attribution": (jobs.creative_attribution, attribution.CREATIVE_ATTRIBUTION_SQL),
    "flight_fallback": (jobs.flight_fallback, attribution.FLIGHT_FALLBACK_SQL),
    "expected_delivery": (jobs.expected_delivery, attribution.EXPECTED_DELIVERY_SQL),
    "line_item_daily_creative": (jobs.line_item_daily_creative, attribution.LINE_ITEM_DAILY_CREATIVE_SQL),
    "temporal_mapping_join": (jobs.temporal_mapping_join, attribution.TEMPORAL_MAPPING_JOIN_SQL),
    "active_mappings": (jobs.active_mappings, attribution.ACTIVE_MAPPINGS_SQL),
    "calendar_mapping_days": (jobs.calendar_mapping_days, temporal.CALENDAR_MAPPING_DAYS_SQL),
    "fallback_placement_days": (jobs.fallback_placement_days, attribution.FALLBACK_PLACEMENT_DAYS_SQL),
    "mapping_envelope": (jobs.mapping_envelope, temporal.MAPPING_ENVELOPE_SQL),
    "import_envelope": (jobs.import_envelope, temporal.IMPORT_ENVELOPE_SQL),
    "expected_flight_day_totals": (jobs.expected_flight_day_totals, attribution.EXPECTED_FLIGHT_DAY_TOTALS_SQL),
    "conflict_withheld_delivery": (jobs.conflict_withheld_delivery, attribution.CONFLICT_WITHHELD_DELIVERY_SQL),
    "audit_delivery_keys": (jobs.audit_delivery_keys, audits.AUDIT_DELIVERY_KEYS_SQL),
    "audit_report_keys": (jobs.audit_report_keys, audits.AUDIT_REPORT_KEYS_SQL),
    "duplicate_import_metadata": (jobs.duplicate_import_metadata, audits.DUPLICATE_IMPORT_METADATA_SQL),
    "missing_import_metadata": (jobs.missing_import_metadata, audits.MISSING_IMPORT_METADATA_SQL),
    "unmapped_delivery": (jobs.unmapped_delivery, audits.UNMAPPED_DELIVERY_SQL),
    "mapping_fanout": (jobs.mapping_fanout, audits.MAPPING_FANOUT_SQL),
    "flight_code_collisions": (jobs.flight_code_collisions, audits.FLIGHT_CODE_COLLISIONS_SQL),
    "multi_import_placement_days": (jobs.multi_import_placement_days, audits.MULTI_IMPORT_PLACEMENT_DAYS_SQL),
    "unmatchable_vendor_ids": (jobs.unmatchable_vendor_ids, audits.UNMATCHABLE_VENDOR_IDS_SQL),
    "mapping_range_issues": (jobs.mapping_range_issues, audits.MAPPING_RANGE_ISSUES_SQL),
    "restated_delivery": (jobs.restated_delivery, audits.RESTATED_DELIVERY_SQL),
    "out_of_window_delivery": (jobs.out_of_window_delivery, audits.OUT_OF_WINDOW_DELIVERY_SQL),
    "self_conflicts": (jobs.self_conflicts, conflicts.SELF_CONFLICTS_SQL),
    "cross_conflict_line_items": (jobs.cross_conflict_line_items, conflicts.CROSS_CONFLICT_LINE_ITEMS_SQL),
    "fallback_line_items": (jobs.fallback_line_items, conflicts.FALLBACK_LINE_ITEMS_SQL),
    "vetoed_line_items": (jobs.vetoed_line_items, conflicts.VETOED_LINE_ITEMS_SQL),
    "conflict_days_by_line_item": (jobs.conflict_days_by_line_item, conflicts.CONFLICT_DAYS_BY_LINE_ITEM_SQL),
    "conflict_range_issues": (jobs.conflict_range_issues, conflicts.CONFLICT_RANGE_ISSUES_SQL),
    "report_calendar_gaps": (jobs.report_calendar_gaps, temporal.REPORT_CALENDAR_GAPS_SQL),
    "date_spine": (jobs.date_spine, temporal.DATE_SPINE_SQL),
    "stale_report_rows": (jobs.stale_report_rows, reconcile.STALE_REPORT_ROWS_SQL),
    "matched_report_rows": (jobs.matched_report_rows, reconcile.MATCHED_REPORT_ROWS_SQL),
    "new_report_keys": (jobs.new_report_keys, reconcile.NEW_REPORT_KEYS_SQL),
    "revivable_tombstones": (jobs.revivable_tombstones, reconcile.REVIVABLE_TOMBSTONES_SQL),
    "flights_fully_tombstoned": (jobs.flights_fully_tombstoned, reconcile.FLIGHTS_FULLY_TOMBSTONED_SQL),
    "report_drift_by_flight": (jobs.report_drift_by_flight, reconcile.REPORT_DRIFT_BY_FLIGHT_SQL),
    "flights_per_import": (jobs.flights_per_import, refresh.FLIGHTS_PER_IMPORT_SQL),
    "stale_import_refreshes": (jobs.stale_import_refreshes, refresh.STALE_IMPORT_REFRESHES_SQL),
    "refresh_line_item_changes": (jobs.refresh_line_item_changes, refresh.REFRESH_LINE_ITEM_CHANGES_SQL),
    "delivery_accounting": (jobs.delivery_accounting, accounting.DELIVERY_ACCOUNTING_SQL),
    "derive_alignment_conflicts": (jobs.derive_alignment_conflicts, derived_conflicts.DERIVE_ALIGNMENT_CONFLICTS_SQL),
    "report_changes": (jobs.report_changes, refresh.REPORT_CHANGES_SQL),
    "report_daily_totals": (jobs.report_daily_totals, report_stats.REPORT_DAILY_TOTALS_SQL),
    "flight_totals_live": (jobs.flight_totals_live, report_stats.FLIGHT_TOTALS_LIVE_SQL),
    "report_provider_split": (jobs.report_provider_split, report_stats.REPORT_PROVIDER_SPLIT_SQL),
    "read_trigger_records": (jobs.read_trigger_records, triggers.READ_TRIGGER_RECORDS_SQL),
    "redelivered_trigger_records": (jobs.redelivered_trigger_records, triggers.REDELIVERED_TRIGGER_RECORDS_SQL),
    "out_of_placement_run_delivery": (jobs.out_of_placement_run_delivery, audits.OUT_OF_PLACEMENT_RUN_DELIVERY_SQL),
    "time_zone_label_issues": (jobs.time_zone_label_issues, audits.TIME_ZONE_LABEL_ISSUES_SQL),
}

REFRESHES = {
    "refresh_line_item": (jobs.refresh_line_item, refresh.REFRESH_LINE_ITEM_SQL),
    "refresh_flight": (jobs.refresh_flight, refresh.REFRESH_FLIGHT_SQL),
    "refresh_import": (jobs.refresh_import, refresh.REFRESH_IMPORT_SQL),
    "rebuild_report_all_flights": (jobs.rebuild_report_all_flights, refresh.REBUILD_REPORT_ALL_FLIGHTS_SQL),
    "reconcile_report": (jobs.reconcile_report, refresh.RECONCILE_REPORT_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    root = os.path.join(data_dir(), request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, tables, name):
    root, con = tables
    job, sql = CASES[name]
    assert_same(job(spark, root), con, sql)


@pytest.mark.parametrize("name", sorted(REFRESHES))
def test_refresh_matches_sql(spark, tables, scratch, name):
    root, con = tables
    job, sql = REFRESHES[name]
    written = job(spark, root, out=os.path.join(scratch, name), as_of=refresh.PINNED_REFRESH_TIME)
    assert_same(written, con, sql)


def test_line_item_rows_come_newest_first(spark, tables):
    root, _ = tables
    dates = [r["date"] for r in jobs.line_item_daily_creative(spark, root).collect()]
    assert dates == sorted(dates, reverse=True)
