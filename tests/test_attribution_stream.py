"""Attributed delivery kept as a stream equals a full recompute, whatever order loads arrive in."""

import os
import shutil
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flightledger.jobs import expected_delivery
from flightledger.streaming.attribution_stream import AttributionStream
from flightledger.streaming.state import FoldedLog

FIXED = ["import_metadata", "placement_maps", "alignment_conflicts", "report_calendar"]


def rows(df):
    return Counter(map(tuple, df.collect()))


def release(table, folder, name):
    """Add ``table`` to ``folder`` as one file that the stream sees as newest."""
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    time.sleep(0.01)


@pytest.fixture(params=["sf_dir", "odd_dir"])
def source(request, scratch):
    given, root = request.getfixturevalue(request.param), os.path.join(scratch, "tables")
    os.makedirs(root)
    for t in FIXED:
        shutil.copy(f"{given}/{t}.parquet", root)
    return given, root


def test_shuffled_restated_and_repeated_loads(spark, scratch, source, monkeypatch):
    given, root = source
    monkeypatch.setattr(FoldedLog, "FOLD_EVERY", 3)
    raw = pq.read_table(f"{given}/raw_delivery.parquet")
    # Later imports first, then all others in turns, then a load that was there before.
    raw = raw.sort_by([("import_record_id", "descending")])
    half = raw.num_rows // 2
    parts = [raw.slice(0, half), *(raw.slice(half).take(pa.array(range(k, raw.num_rows - half, 3))) for k in range(3)), raw.slice(half // 2, half)]
    folder, state = f"{root}/raw_delivery.parquet", f"{scratch}/state"
    for k, part in enumerate(parts[:2]):
        release(part, folder, k)
    AttributionStream(spark, root, state).run_until_caught_up(1)
    assert rows(AttributionStream(spark, root, state).rows()) == rows(expected_delivery(spark, root))
    for k, part in enumerate(parts[2:], 2):
        release(part, folder, k)
    stream = AttributionStream(spark, root, state)  # a restart
    got, want = rows(stream.run_until_caught_up(1)), rows(expected_delivery(spark, given))
    assert got == want
    # A batch that ran before is replayed: nothing changes, folded or not.
    for k in (3, 4):
        stream.process_batch(spark.read.parquet(f"{folder}/{k}.parquet"), k)
        assert rows(stream.rows()) == want


def test_restatement_to_an_unregistered_import_takes_rows_out(spark, scratch, source):
    given, root = source
    raw = pq.read_table(f"{given}/raw_delivery.parquet")
    release(raw, f"{root}/raw_delivery.parquet", "0")
    moved = raw.set_column(0, raw.schema.field(0), pa.array([10**9] * raw.num_rows, pa.int64()))
    stream = AttributionStream(spark, root, f"{scratch}/state")
    assert stream.run_until_caught_up().count() > 0
    release(moved, f"{root}/raw_delivery.parquet", "1")
    assert stream.run_until_caught_up().count() == 0
