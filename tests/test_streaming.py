"""Streaming jobs: late arrivals, restarts and replays give the batch result."""

import os
import shutil
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest

from flightledger.operators import triggers
from flightledger.operators.sequenced_merge import replay_changes
from flightledger.sources import schemas
from flightledger.sources.tables import read_report, read_trigger_events
from flightledger.streaming.intake import ImportRequestPublisher, TriggerIntake
from flightledger.streaming.refresh_stream import RefreshStream
from oracle import _norm, data_dir, duck
from reference_model import ExpectedRows, REPORT_COLUMNS, apply_in_order, records, report_rows, valid_in_order

NO_TIME = [c for c in REPORT_COLUMNS if c != "updated_at"]
INPUTS = ["raw_delivery", "import_metadata", "placement_maps", "alignment_conflicts", "report_calendar", "delivery_report"]


def _split_table(src: str, dst_dir: str, parts: int, order) -> list[str]:
    """Write the rows of ``src`` as ``parts`` files whose modification times follow ``order``."""
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    os.makedirs(dst_dir, exist_ok=True)
    paths = []
    for rank, i in enumerate(order):
        path = os.path.join(dst_dir, f"part-{rank:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        stamp = time.time() - 1000 + rank
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


@pytest.fixture()
def stream_tables(scratch):
    """A copy of the sf0.01 inputs with trigger_events as four files, the late half first."""
    src = os.path.join(data_dir(), "sf0.01")
    root = os.path.join(scratch, "tables")
    os.makedirs(root)
    for t in INPUTS:
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(root, f"{t}.parquet"))
    staged = os.path.join(scratch, "staged_events")
    # Later records arrive in the first micro-batches, earlier ones after them.
    _split_table(os.path.join(src, "trigger_events.parquet"), staged, 4, order=[2, 3, 0, 1])
    return src, root, staged


def _release(staged: str, root: str, count: int) -> None:
    dst = os.path.join(root, "trigger_events.parquet")
    os.makedirs(dst, exist_ok=True)
    for name in sorted(os.listdir(staged))[:count]:
        if not os.path.exists(os.path.join(dst, name)):
            shutil.copy2(os.path.join(staged, name), os.path.join(dst, name))


def _rows(df, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def _model(src, stop_on_error=False):
    con = duck(src)
    want = apply_in_order(report_rows(con), valid_in_order(records(con), stop_on_error), ExpectedRows(con), None)
    return Counter(tuple(_norm(r[c]) for c in NO_TIME) for r in want)


def test_stream_with_late_records_and_a_restart_equals_batch(spark, stream_tables, scratch):
    src, root, staged = stream_tables
    state = os.path.join(scratch, "state")
    _release(staged, root, 2)
    RefreshStream(spark, root, state).run_until_caught_up(max_files_per_trigger=1)
    _release(staged, root, 4)
    stream = RefreshStream(spark, root, state)
    final = stream.run_until_caught_up(max_files_per_trigger=1)
    assert _rows(final, NO_TIME) == _model(src)
    times = {r["refresh_time"] for r in spark.read.parquet(os.path.join(state, "batches")).collect()}
    start = read_report(spark, root)
    changed = final.where("provider = 'doubleclick'").exceptAll(start)
    assert {r["updated_at"] for r in changed.collect()} <= times

    assert _rows(replay_changes(start, stream.changes()), REPORT_COLUMNS) == _rows(final, REPORT_COLUMNS)

    # Replaying the last finished micro-batch leaves the report exactly as it was.
    before = _rows(final, REPORT_COLUMNS)
    commits = os.path.join(state, "checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    again = RefreshStream(spark, root, state).run_until_caught_up(max_files_per_trigger=1)
    assert _rows(again, REPORT_COLUMNS) == before


def test_stream_in_stream_order_applies_each_batch_incrementally(spark, scratch):
    src = os.path.join(data_dir(), "sf0.01")
    root = os.path.join(scratch, "tables")
    os.makedirs(root)
    for t in INPUTS:
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(root, f"{t}.parquet"))
    events = pq.read_table(os.path.join(src, "trigger_events.parquet"))
    ordered = os.path.join(scratch, "ordered.parquet")
    pq.write_table(events.sort_by("received_at"), ordered)
    _split_table(ordered, os.path.join(root, "trigger_events.parquet"), 3, order=[0, 1, 2])
    final = RefreshStream(spark, root, os.path.join(scratch, "state")).run_until_caught_up(max_files_per_trigger=1)
    assert _rows(final, NO_TIME) == _model(src)


def test_stop_on_error_stream_applies_records_before_the_first_reject(spark, stream_tables, scratch):
    src, root, staged = stream_tables
    _release(staged, root, 4)
    final = RefreshStream(spark, root, os.path.join(scratch, "state"), on_error="stop").run_until_caught_up(1)
    assert _rows(final, NO_TIME) == _model(src, stop_on_error=True)


def test_trigger_intake_counts_each_record_once(spark, stream_tables, scratch):
    src, root, staged = stream_tables
    _release(staged, root, 4)
    intake = TriggerIntake(spark, root, os.path.join(scratch, "intake"))
    got = intake.run_until_caught_up(max_files_per_trigger=1)
    events = read_trigger_events(spark, src)
    valid = triggers.valid_requests(events)
    # The late half of the table comes first, so many first arrivals are only known from a later micro-batch.
    cols = ["sequence_number", "processing_id_type", "processing_id", "first_received_at"]
    assert _rows(got, cols) == _rows(valid, cols)
    qcols = ["sequence_number", "partition_key", "data", "reject_reason", "first_received_at"]
    assert _rows(intake.quarantine(), qcols) == _rows(triggers.trigger_rejects(events), qcols)

    own = spark.readStream.schema(schemas.TRIGGER_EVENTS).parquet(os.path.join(root, "trigger_events.parquet"))
    supplied = TriggerIntake(spark, "unused", os.path.join(scratch, "supplied"), events=own).run_until_caught_up()
    assert _rows(supplied, cols) == _rows(valid, cols)


def test_import_requests_are_published_once(spark, scratch):
    src = os.path.join(data_dir(), "sf0.01")
    root = os.path.join(scratch, "tables")
    folder = os.path.join(root, "import_metadata.parquet")
    # The same registrations arrive twice, in different micro-batches.
    _split_table(os.path.join(src, "import_metadata.parquet"), folder, 2, order=[0, 1])
    dup = os.path.join(folder, "part-900.parquet")
    pq.write_table(pq.read_table(os.path.join(src, "import_metadata.parquet")), dup)
    pub = ImportRequestPublisher(spark, root, os.path.join(scratch, "pub"))
    got = pub.run_until_caught_up(max_files_per_trigger=1)
    again = ImportRequestPublisher(spark, root, os.path.join(scratch, "pub")).run_until_caught_up(1)
    want = triggers.backfill_import_triggers(spark.read.parquet(os.path.join(src, "import_metadata.parquet")))
    assert _rows(got, ["partition_key", "data"]) == _rows(want, ["partition_key", "data"])
    assert got.count() == again.count()
