"""A report table keeps its own bucket count, whatever later jobs assume."""

import datetime as dt

import pytest

from flightledger import jobs
from flightledger.functions.payload import with_decoded_payload
from flightledger.sources.sinks import ReportTable
from flightledger.sources.tables import read_report

AT = dt.datetime(2025, 6, 1)


@pytest.mark.parametrize("buckets", [8, 64])
def test_in_place_refresh_equals_whole_merge(spark, sf_dir, scratch, buckets):
    whole = jobs.refresh_line_item(spark, sf_dir, out=f"{scratch}/whole", as_of=AT)
    ReportTable(spark, f"{scratch}/table", buckets).create(read_report(spark, sf_dir))
    in_place = jobs.refresh_line_item(spark, sf_dir, as_of=AT, table=f"{scratch}/table")
    assert in_place.count() == whole.count()
    assert in_place.exceptAll(whole).isEmpty()


def test_text_after_the_object_is_rejected(spark):
    # Requests made up for the test, some with text that tries to look like the parser's own end mark.
    good = '{"processing_id_type":"li_code","processing_id":"LI-1"}'
    tails = ["", " ", " x", ',"~end-of-payload~"] junk', ',"e":"~end-of-payload~"} junk', "{}", ',"~end-of-payload~"]']
    rows = spark.createDataFrame([(i, good + t) for i, t in enumerate(tails)], "i int, t string").selectExpr("i", "base64(encode(t, 'UTF-8')) data")
    rows = rows.selectExpr("i", "regexp_replace(data, '[\r\n]', '') data")
    reasons = [r.reject_reason for r in with_decoded_payload(rows).orderBy("i").collect()]
    assert reasons == [None, None, *["bad_json"] * 5]
