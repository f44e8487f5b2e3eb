"""The one-plan batch jobs against refreshes applied one at a time."""

from collections import Counter

import pytest

from flightledger.operators.triggers import decode_triggers
from flightledger.plans import batch, refresh
from flightledger.sources.tables import load_inputs, read_report, read_trigger_events
from oracle import _norm, data_dir, duck
from reference_model import ExpectedRows, REPORT_COLUMNS, apply_in_order, records, report_rows, valid_in_order

AT = refresh.PINNED_REFRESH_TIME


def _multiset(rows):
    return Counter(tuple(_norm(r[c]) for c in REPORT_COLUMNS) for r in rows)


def _spark_multiset(df):
    return Counter(tuple(_norm(r[c]) for c in REPORT_COLUMNS) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    import os

    root = os.path.join(data_dir(), request.param)
    con = duck(root)
    return root, con, ExpectedRows(con)


def test_decode_matches_reference_decoder(spark, case):
    root, con, _ = case
    want = {(r["invocation_id"], r["position"]): (r["processing_id_type"], r["processing_id"], r["reject_reason"]) for r in records(con)}
    got = {
        (r["invocation_id"], r["position"]): (r["processing_id_type"], r["processing_id"], r["reject_reason"])
        for r in decode_triggers(read_trigger_events(spark, root)).collect()
    }
    assert got == want


def test_batch_apply_equals_one_at_a_time(spark, case):
    root, con, expected = case
    want = apply_in_order(report_rows(con), valid_in_order(records(con)), expected, AT)
    res = batch.batch_apply_triggers(load_inputs(spark, root), read_report(spark, root), read_trigger_events(spark, root), AT)
    assert _spark_multiset(res.report) == _multiset(want)


def test_refresh_all_imports_equals_ascending_import_refreshes(spark, case):
    root, con, expected = case
    ids = sorted({r[0] for r in con.sql("SELECT import_record_id FROM import_metadata").fetchall()})
    want = apply_in_order(report_rows(con), [(None, "import_id", str(i)) for i in ids], expected, AT)
    res = refresh.refresh_all_imports(load_inputs(spark, root), read_report(spark, root), AT)
    assert _spark_multiset(res.report) == _multiset(want)


def test_batch_replay_changes_nothing(spark, case):
    root, con, expected = case
    reqs = valid_in_order(records(con))
    once = apply_in_order(report_rows(con), reqs, expected, AT)
    twice = apply_in_order(once, reqs, expected, AT)
    assert _multiset(once) == _multiset(twice)
    inputs = load_inputs(spark, root)
    events = read_trigger_events(spark, root)
    first = batch.batch_apply_triggers(inputs, read_report(spark, root), events, AT).report
    again = batch.batch_apply_triggers(inputs, first, events, AT).report
    assert _spark_multiset(again) == _spark_multiset(first)
