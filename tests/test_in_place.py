"""Refreshing an existing bucketed report in place equals merging the whole report."""

import os
from collections import Counter

import pytest

from flightledger import jobs
from flightledger.plans import refresh
from flightledger.sources.sinks import ReportTable
from flightledger.sources.tables import read_report

COLS = ["date", "flight_id", "creative_id", "impressions", "clicks", "provider", "time_zone", "updated_at", "is_deleted"]


def _rows(df):
    return Counter(tuple(r[c] for c in COLS) for r in df.collect())


def test_in_place_refreshes_match_whole_table_merges(spark, sf_dir, scratch):
    at = refresh.PINNED_REFRESH_TIME
    path = os.path.join(scratch, "report")
    ReportTable(spark, path).create(read_report(spark, sf_dir))
    jobs.refresh_line_item(spark, sf_dir, "LI-999001", as_of=at, table=path)
    jobs.refresh_import(spark, sf_dir, as_of=at, table=path)
    got = _rows(ReportTable(spark, path).read())

    whole_dir = os.path.join(scratch, "whole")
    first = jobs.refresh_line_item(spark, sf_dir, "LI-999001", out=whole_dir, as_of=at)
    inputs = jobs.load_inputs(spark, sf_dir)
    second = refresh.refresh_import(inputs, first, refresh.smallest_import(inputs.import_metadata), at).report
    assert got == _rows(second)


def test_in_place_batch_matches_whole_table_batch(spark, sf_dir, scratch):
    at = refresh.PINNED_REFRESH_TIME
    path = os.path.join(scratch, "report")
    ReportTable(spark, path).create(read_report(spark, sf_dir))
    got = _rows(jobs.batch_apply_triggers(spark, sf_dir, out=os.path.join(scratch, "a"), as_of=at, table=path))
    want = _rows(jobs.batch_apply_triggers(spark, sf_dir, out=os.path.join(scratch, "b"), as_of=at))
    assert got == want


def test_in_place_changes_equal_those_of_a_whole_table_merge(spark, sf_dir, scratch):
    path, at = os.path.join(scratch, "report"), refresh.PINNED_REFRESH_TIME
    ReportTable(spark, path).create(read_report(spark, sf_dir))
    jobs.refresh_line_item(spark, sf_dir, "LI-999001", f"{scratch}/a", at, path)
    jobs.refresh_line_item(spark, sf_dir, "LI-999001", f"{scratch}/b", at)
    for table in ("changes", "rejected"):
        in_place, whole = (Counter(map(tuple, spark.read.parquet(f"{scratch}/{run}/{table}").collect())) for run in "ab")
        assert in_place == whole


@pytest.mark.parametrize("step", ["changes", "staging", "swap"])
def test_a_run_that_broke_off_is_finished_by_the_next(spark, sf_dir, scratch, monkeypatch, step):
    """The report holds the old rows until the swap; a swap that broke off half-way is done again."""
    path, at, out = os.path.join(scratch, "report"), refresh.PINNED_REFRESH_TIME, f"{scratch}/run"
    table = ReportTable(spark, path)
    table.create(read_report(spark, sf_dir))
    before = _rows(table.read())
    want = _rows(jobs.refresh_line_item(spark, sf_dir, "LI-999001", f"{scratch}/whole", at))

    replace = ReportTable.replace_buckets

    def broken(self, rows, staging):
        if step == "swap":
            replace(self, rows, staging)
        elif step == "staging":
            self._bucketed(rows, self.buckets).write.partitionBy("flight_bucket").parquet(staging)
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(ReportTable, "replace_buckets", broken)
    with pytest.raises(RuntimeError):
        jobs.refresh_line_item(spark, sf_dir, "LI-999001", out, at, path)
    assert _rows(table.read()) == (want if step == "swap" else before)
    changes = Counter(map(tuple, spark.read.parquet(f"{out}/changes").collect()))
    monkeypatch.setattr(ReportTable, "replace_buckets", replace)
    assert _rows(jobs.refresh_line_item(spark, sf_dir, "LI-999001", out, at, path)) == want
    assert changes == Counter(map(tuple, spark.read.parquet(f"{out}/changes").collect()))
