"""Reports about refresh requests, worked out by hand on a few invocations made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import seed
from flightledger.functions.payload import encode_payload
from flightledger.operators import triggers
from flightledger.plans import batch
from flightledger.sources import schemas

BAD = "not base64!"


def at(hour, minute=0):
    return dt.datetime(2025, 9, 14, hour, minute)


@pytest.fixture(scope="module")
def events(spark):
    keys = [("li_code", "LI-4400017"), ("import_id", "1"), ("flight_id", "777"), ("import_id", "99")]
    frame = spark.createDataFrame(keys, "kind string, id string")
    rows = frame.select("kind", "id", encode_payload(F.col("kind"), F.col("id")).alias("data")).collect()
    data = {(r["kind"], r["id"]): r["data"] for r in rows}

    def record(number, text):
        return {"event_id": None, "event_source": None, "kinesis": {
            "partition_key": "p", "sequence_number": str(number), "data": text, "approximate_arrival": None}}

    invocations = [
        ("mixed", at(10), [record(1, data[keys[0]]), record(2, BAD), record(3, data[keys[1]])]),
        ("empty", at(10, 5), []),
        ("all rejected", at(10, 10), [record(4, BAD)]),
        # Received earliest; record 2 comes again. Flight 777 has no mapping and import 99 no rows.
        ("early", at(9), [record(2, BAD), record(5, data[keys[2]]), record(6, data[keys[3]]), record(7, data[keys[0]])]),
    ]
    return spark.createDataFrame(invocations, schemas.TRIGGER_EVENTS)


def _set(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_outcome_of_each_invocation(events):
    assert _set(triggers.trigger_batch_outcome(events)) == {
        ("mixed", 3, 1, 1, 1, "partial"),
        ("empty", 0, 0, None, 0, "ok"),
        ("all rejected", 1, 1, 0, 0, "failed"),
        ("early", 4, 1, 0, 0, "partial"),
    }


def test_rejected_records_count_their_deliveries(events):
    got = triggers.trigger_rejects(events)
    columns = ["sequence_number", "partition_key", "data", "reject_reason", "deliveries", "first_received_at"]
    assert _set(got.select(*columns)) == {
        ("2", "p", BAD, "bad_base64", 2, at(9)),
        ("4", "p", BAD, "bad_base64", 1, at(10, 10)),
    }


def test_repeated_requests_are_pending_once(events):
    assert _set(triggers.latest_pending_triggers(events)) == {
        ("li_code", "LI-4400017", "1", "7", 2),
        ("import_id", "1", "3", "3", 1),
        ("flight_id", "777", "5", "5", 1),
        ("import_id", "99", "6", "6", 1),
    }


def test_flights_that_each_request_touches(spark, events):
    got = batch.affected_flights(seed.inputs(spark), triggers.valid_requests(events))
    assert _set(got.select("sequence_number", "flight_id", "perform_deletions")) == {
        ("1", "4400017", True),
        ("7", "4400017", True),
        ("5", "777", True),
        ("3", "4400017", False),
        ("3", "4400392", False),
    }


def test_requests_without_expected_rows(spark, events):
    got = batch.empty_scope_triggers(seed.inputs(spark), triggers.valid_requests(events))
    assert _set(got) == {("5", "flight_id", "777", "tombstone_flight"), ("6", "import_id", "99", "no_op")}
