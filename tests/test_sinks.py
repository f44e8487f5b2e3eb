"""The bucketed report table: bucket swaps are idempotent and never leave other buckets."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flightledger.sources.sinks import ReportTable
from flightledger.sources.tables import read_report


def _rows(df):
    return Counter(tuple(r) for r in df.select(sorted(df.columns)).collect())


def test_swapping_the_same_staged_buckets_twice_changes_nothing(spark, sf_dir, scratch):
    table = ReportTable(spark, os.path.join(scratch, "report"), buckets=8)
    report = read_report(spark, sf_dir)
    table.create(report)
    buckets = table.touched(report.select("flight_id").where("flight_id = '999001'"))
    changed = table.rows_of_buckets(buckets).withColumn("clicks", F.lit(0).cast("bigint"))
    staging = os.path.join(scratch, "staging")
    table.replace_buckets(changed, staging)
    once = _rows(table.read())
    table.replace_buckets(changed, staging)
    assert _rows(table.read()) == once
    untouched = report.where(~F.pmod(F.xxhash64("flight_id"), F.lit(8)).isin(buckets))
    assert _rows(table.in_buckets(table.read(), [b for b in range(8) if b not in buckets])) == _rows(untouched)


def test_creating_over_an_existing_table_fails(spark, sf_dir, scratch):
    table = ReportTable(spark, os.path.join(scratch, "report"), buckets=4)
    table.create(read_report(spark, sf_dir))
    with pytest.raises(Exception):
        table.create(read_report(spark, sf_dir))
