"""Refreshes that arrive in any order, split or repeated give the report of one ordered batch.

All rows are made up for the tests.
"""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flightledger.operators.reconcile import merge_report
from flightledger.operators.sequenced_merge import CHANGES, TOMBSTONES, merge_in_sequence, replay_changes
from flightledger.sources.schemas import DELIVERY_REPORT, REPORT_COLUMNS

DAY = dt.date(2025, 5, 1)
START = dt.datetime(2025, 5, 2)
WRITES = "flight_id string, date date, creative_id string, time_zone string, impressions bigint, clicks bigint, _seq string, _at timestamp_ntz"
KEYS = [(flight, creative, zone) for flight in "ab" for creative in ("1", None) for zone in ("UTC", None)]


def _row(flight, creative, zone, impressions, provider="doubleclick", deleted=False):
    values = {
        "date": DAY, "flight_id": flight, "creative_id": creative, "impressions": impressions, "clicks": 0, "provider": provider,
        "time_zone": zone, "updated_at": START, "is_deleted": deleted,
    }
    return tuple(values[f.name] for f in DELIVERY_REPORT.fields)


def _refreshes(rng, count):
    """Per refresh: its number, its written rows and the flight it tombstones, if any."""
    made = []
    for n in range(count):
        seq, at, flight = f"{n:04d}", START + dt.timedelta(hours=n + 1), rng.choice("abc")
        keys = [k for k in KEYS if k[0] == flight and rng.random() < 0.5]
        written = [(f, DAY, c, z, 100 + n, None if rng.random() < 0.2 else n, seq, at) for f, c, z in keys]
        made.append((written, [(flight, seq, at)] if rng.random() < 0.5 else []))
    return made


def _bag(df):
    return Counter(tuple(r) for r in df.select(*REPORT_COLUMNS).collect())


@pytest.mark.parametrize("seed", range(3))
def test_any_arrival_order_gives_the_ordered_result(spark, seed):
    rng = random.Random(seed)
    # The report starts with a repeated key, a tombstoned row and rows of others.
    rows = [_row(*k, 7) for k in KEYS[:5]] + [_row(*KEYS[0], 8), _row(*KEYS[6], 9, deleted=True), _row(*KEYS[0], 5, provider=None), _row("a", "1", "UTC", 5, "vidplex")]
    start = spark.createDataFrame(rows, DELIVERY_REPORT)
    refreshes = _refreshes(rng, 9)
    frame = lambda part, side, schema: spark.createDataFrame([r for refresh in part for r in refresh[side]], schema)
    want = _bag(merge_report(start, frame(refreshes, 0, WRITES), frame(refreshes, 1, TOMBSTONES)).report)

    arrival = rng.sample(refreshes, len(refreshes))
    report, known, log = start.withColumn("written_by", F.lit(None).cast("string")), [], []
    for number, part in enumerate([arrival[:4], arrival[4:7], arrival[4:7], arrival[7:]]):
        known += part
        merged = merge_in_sequence(report, frame(part, 0, WRITES), frame(known, 1, TOMBSTONES)).collect()
        changed = [r for r in merged if r["action"] is not None]
        assert number != 2 or not changed, "a repeated batch changes nothing"
        log += [(*(r[f.name] for f in CHANGES.fields), number) for r in changed]
        schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in DELIVERY_REPORT.fields)}, written_by string"
        report = spark.createDataFrame([tuple(r[c] for c in [*(f.name for f in DELIVERY_REPORT.fields), "written_by"]) for r in merged], schema)
    assert _bag(report) == want

    logged = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CHANGES.fields)
    assert _bag(replay_changes(start, spark.createDataFrame(log, f"{logged}, batch_id bigint"))) == want


def test_actions_name_what_happened(spark):
    start = spark.createDataFrame([_row("a", "1", "UTC", 7), _row("a", "2", "UTC", 7), _row("b", "1", "UTC", 7)], DELIVERY_REPORT)
    writes = [("a", DAY, "1", "UTC", 50, 5, "3", START), ("a", DAY, "3", "UTC", 60, 6, "3", START), ("b", DAY, "4", "UTC", 1, 1, "1", START)]
    deletes = [("a", "3", START), ("b", "2", START)]
    merged = merge_in_sequence(
        start.withColumn("written_by", F.lit(None).cast("string")), spark.createDataFrame(writes, WRITES), spark.createDataFrame(deletes, TOMBSTONES)
    )
    assert {(r["flight_id"], r["creative_id"]): (r["action"], r["impressions"]) for r in merged.collect()} == {
        ("a", "1"): ("replace", 50), ("a", "2"): ("tombstone", 7), ("a", "3"): ("insert", 60),
        ("b", "1"): ("tombstone", 7), ("b", "4"): ("tombstone", 1),
    }
