"""The outcome log of a batch against refreshes applied one at a time."""

import os
from collections import Counter

import pytest

from flightledger import OWNED_PROVIDER, jobs
from flightledger.plans.refresh import PINNED_REFRESH_TIME as AT
from flightledger.sources.schemas import MATCH_KEY
from flightledger.sources.sinks import ReportTable
from oracle import _norm, data_dir, duck
from reference_model import ExpectedRows, REPORT_COLUMNS, apply_one, records, report_rows, valid_in_order


def _key(row):
    return tuple(row[c] for c in MATCH_KEY)


def _one_at_a_time(report, requests, expected):
    log = {}
    for seq, kind, pid in requests:
        flight = pid[3:] if kind == "li_code" else pid if kind == "flight_id" else None
        rows = expected.of(kind, pid)
        keys = {_key(r) for r in rows}
        owned = Counter(_key(r) for r in report if r["provider"] == OWNED_PROVIDER)
        if len(keys) < len(rows):
            log[seq] = (kind, pid, "rejected", 0, 0, 0)
            continue
        inserted = sum(k not in owned for k in keys)
        gone = sum(n for k, n in owned.items() if k[0] == flight and k not in keys)
        log[seq] = (kind, pid, "applied" if keys or gone else "no_op", inserted, len(keys) - inserted, gone)
        report = apply_one(report, rows, flight, AT)
    return log, report


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outcomes_equal_one_at_a_time(spark, scratch, folder):
    root = os.path.join(data_dir(), folder)
    con = duck(root)
    want, report = _one_at_a_time(report_rows(con), valid_in_order(records(con)), ExpectedRows(con))
    out = os.path.join(scratch, f"outcomes-{folder}")
    got = jobs.trigger_refresh_outcomes(spark, root, out=out, as_of=AT).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want
    assert len(got) == len(want)
    rows = lambda found: Counter(tuple(_norm(r[c]) for c in REPORT_COLUMNS) for r in found)
    assert rows(ReportTable(spark, os.path.join(out, "report")).read().collect()) == rows(report)
