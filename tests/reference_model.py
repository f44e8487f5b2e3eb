"""Brute-force references for the jobs that have no single SQL statement.

``decode`` checks one payload with the Python standard library. ``apply_in_order``
applies refreshes one at a time, in sequence order, to a list of report rows,
the way a single writer would, taking each refresh's expected rows from DuckDB.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

from flightledger.operators.attribution import CURRENT_FACTS_SQL, EXPECTED_DELIVERY_SQL, expected_delivery_sql

OWNED = "doubleclick"
REPORT_COLUMNS = ["date", "flight_id", "creative_id", "impressions", "clicks", "provider", "time_zone", "updated_at", "is_deleted"]


class _Reject(Exception):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Reject("bad_json")
    return dict(pairs)


def _no_constants(name):
    raise _Reject("bad_json")


def decode(data):
    """(processing_id_type, processing_id, reject_reason) of one payload."""
    try:
        if data is None or not re.fullmatch(r"[A-Za-z0-9+/=]*", data):
            return None, None, "bad_base64"
        padded = data if "=" in data else data + "=" * (-len(data) % 4)
        try:
            raw = base64.b64decode(padded, validate=True)
        except (binascii.Error, ValueError):
            return None, None, "bad_base64"
        try:
            text = raw.decode("utf-8")
        except UnicodeDecodeError:
            return None, None, "bad_utf8"
        try:
            obj = json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_no_constants)
        except (ValueError, _Reject):
            return None, None, "bad_json"
        if not isinstance(obj, dict):
            return None, None, "bad_json"
        t = obj.get("processing_id_type")
        i = obj.get("processing_id")
        if t is None:
            return None, None, "missing_type"
        if i is None:
            return None, None, "missing_id"
        if not isinstance(t, str) or t not in ("li_code", "flight_id", "import_id"):
            return None, None, "unknown_type"
        if not isinstance(i, str):
            return None, None, "id_not_string"
        if t == "import_id" and not re.fullmatch(r"-?[0-9]+", i, flags=re.ASCII):
            return None, None, "bad_import_id"
        return t, i, None
    except RecursionError:
        return None, None, "bad_json"


def records(con):
    """Every record of trigger_events as dicts, with its invocation fields."""
    rows = con.sql(
        "SELECT invocation_id, received_at, records FROM trigger_events"
    ).fetchall()
    out = []
    for inv, received, recs in rows:
        for pos, rec in enumerate(recs or []):
            k = rec["kinesis"] or {}
            out.append(
                dict(invocation_id=inv, received_at=received, position=pos, sequence_number=k.get("sequence_number"),
                     partition_key=k.get("partition_key"), data=k.get("data"))
            )
    for r in out:
        r["processing_id_type"], r["processing_id"], r["reject_reason"] = decode(r["data"])
    return out


def valid_in_order(recs, stop_on_error=False):
    """Valid requests once per sequence number, in ascending sequence number."""
    chosen = {}
    by_inv = {}
    for r in recs:
        by_inv.setdefault(r["invocation_id"], []).append(r)
    for inv, rs in by_inv.items():
        rs.sort(key=lambda r: r["position"])
        for r in rs:
            if r["reject_reason"] is not None:
                if stop_on_error:
                    break
                continue
            chosen.setdefault(r["sequence_number"], (r["processing_id_type"], r["processing_id"]))
    return [(s, *chosen[s]) for s in sorted(chosen)]


class ExpectedRows:
    """Expected rows per refresh scope, computed once by DuckDB and filtered in Python."""

    def __init__(self, con):
        cols = ["date", "li_code", "flight_id", "creative_id", "time_zone", "impressions", "clicks"]
        self.all = [dict(zip(cols, r)) for r in con.sql(f"SELECT {', '.join(cols)} FROM ({EXPECTED_DELIVERY_SQL})").fetchall()]
        facts = f"SELECT * FROM ({CURRENT_FACTS_SQL}) x"
        rel = con.sql(f"SELECT {', '.join(cols)}, import_record_id FROM ({expected_delivery_sql(facts, by_import=True)})")
        self.by_import = {}
        for r in rel.fetchall():
            d = dict(zip(cols + ["import_record_id"], r))
            self.by_import.setdefault(d["import_record_id"], []).append(d)

    def of(self, kind, pid):
        if kind == "li_code":
            return [r for r in self.all if r["li_code"] == pid]
        if kind == "flight_id":
            return [r for r in self.all if r["flight_id"] == pid]
        try:
            return self.by_import.get(int(pid), [])
        except ValueError:
            return []


def _key(r):
    return (r["flight_id"], r["date"], r["creative_id"], r["time_zone"])


def apply_one(report, expected, tombstone_flight, at):
    """One refresh applied to a list of report rows; a repeated key rejects it."""
    keys = [_key(e) for e in expected]
    if len(keys) != len(set(keys)):
        return report
    wanted = set(keys)
    out = []
    for r in report:
        if r["provider"] == OWNED and _key(r) in wanted:
            continue
        if r["provider"] == OWNED and tombstone_flight is not None and r["flight_id"] == tombstone_flight:
            r = dict(r, is_deleted=True, updated_at=at)
        out.append(r)
    for e in expected:
        out.append(dict(date=e["date"], flight_id=e["flight_id"], creative_id=e["creative_id"],
                        impressions=e["impressions"], clicks=e["clicks"], provider=OWNED,
                        time_zone=e["time_zone"], updated_at=at, is_deleted=False))
    return out


def apply_in_order(report, requests, expected: ExpectedRows, at):
    for _, kind, pid in requests:
        flight = pid[3:] if kind == "li_code" else pid if kind == "flight_id" else None
        report = apply_one(report, expected.of(kind, pid), flight, at)
    return report


def report_rows(con):
    return [dict(zip(REPORT_COLUMNS, r)) for r in con.sql(f"SELECT {', '.join(REPORT_COLUMNS)} FROM delivery_report").fetchall()]
