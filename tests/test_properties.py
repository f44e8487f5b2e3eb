"""Properties of the one-plan batch: it equals its requests applied singly, in order."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flightledger.plans import batch, refresh
from flightledger.plans.refresh import refresh_time
import seed as S

AT = dt.datetime(2025, 10, 11)
COLS = ["date", "flight_id", "creative_id", "impressions", "clicks", "provider", "time_zone", "is_deleted", "updated_at"]

REQUESTS = [
    ("li_code", "LI-4400017"), ("li_code", "LI-4400392"), ("li_code", "XX-4400017"), ("li_code", "LI-1"),
    ("flight_id", "4400017"), ("flight_id", "4400392"), ("flight_id", "5500000"),
    ("import_id", "1"), ("import_id", "2"), ("import_id", "3"),
]


def _inputs(spark):
    # A second import reports in another zone: more of one placement's first day, and a day of another that had none.
    facts = S.seed_facts() + [S.fact(61000918, S.DAYS[0], 33, 3, import_id=2, ad_id=4),
                              S.fact(61000733, S.DAYS[2], 7, None, import_id=2)]
    # For the last two days, flight 4400017 is also served under a code with another prefix.
    maps = S.seed_mappings() + [S.mapping("XX-4400017", 880999, 61000733, S.DAYS[2], S.DAYS[3])]
    return S.inputs(spark, facts=facts, maps=maps, imports=[S.registration(), S.registration(2, S.LONDON)])


def _start(spark):
    dropped = S.report_row("4400017", 880500, S.DAYS[1], 64, 2)
    return S.report(spark, [
        dropped, dict(dropped, time_zone=None), *S.golden("4400392")[1:],
        S.report_row("4400392", 880377, S.DAYS[0], 20, 0, provider="vidplex"),
    ])


def _rows(df):
    return Counter(tuple(r[c] for c in COLS) for r in df.collect())


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.sampled_from(REQUESTS), min_size=1, max_size=5))
def test_batch_equals_requests_applied_singly(spark, reqs):
    inputs = _inputs(spark)
    report = _start(spark)
    for kind, pid in reqs:
        if kind == "li_code":
            report = refresh.refresh_line_item(inputs, report, pid, AT).report
        elif kind == "flight_id":
            report = refresh.refresh_flight(inputs, report, pid, AT).report
        else:
            report = refresh.refresh_import(inputs, report, int(pid), AT).report
        # Each step's report is small; rebuilding it keeps the chain of plans short.
        report = spark.createDataFrame(report.collect(), report.schema)
    table = spark.createDataFrame(
        [(f"{k:056d}", kind, pid) for k, (kind, pid) in enumerate(reqs)],
        "sequence_number string, processing_id_type string, processing_id string",
    )
    together = batch.apply_requests(inputs, _start(spark), table, refresh_time(AT)).report
    assert _rows(together) == _rows(report)
    whole = batch.apply_all_requests(inputs, _start(spark), table.withColumn("_at", refresh_time(AT))).result.report
    assert _rows(whole) == _rows(report)
