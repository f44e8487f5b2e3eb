"""Plan shape: built-in expressions only, no nested loops over facts, pruned scans."""

import os
import re

import pytest

from oracle import data_dir

from flightledger import jobs
from flightledger.operators import attribution
from flightledger.plans.outcomes import refresh_outcomes
from flightledger.plans.refresh import refresh_time
from flightledger.plans.scope import scope_to_line_item
from flightledger.sources.tables import load_inputs
import seed as S


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def _subtrees(plan: str, operator: str):
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if operator in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            sub = [line]
            for nxt in lines[i + 1:]:
                if len(nxt) - len(nxt.lstrip(" :+-")) <= depth:
                    break
                sub.append(nxt)
            yield "\n".join(sub)


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.01")


@pytest.mark.parametrize(
    "name",
    ["creative_attribution", "flight_fallback", "expected_delivery", "temporal_mapping_join", "unmapped_delivery",
     "mapping_fanout", "calendar_mapping_days", "decode_triggers", "report_drift_by_flight"],
)
def test_no_python_and_no_nested_loop_over_facts(spark, root, name):
    plan = _plan(getattr(jobs, name)(spark, root))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas", plan)
    for sub in _subtrees(plan, "BroadcastNestedLoopJoin"):
        assert "raw_delivery" not in sub
    assert "CartesianProduct" not in plan


@pytest.mark.parametrize("name", ["calendar_mapping_days", "fallback_placement_days", "flight_fallback", "temporal_mapping_join"])
def test_ranges_are_joined_on_days_or_months(spark, root, name):
    plan = _plan(getattr(jobs, name)(spark, root))
    assert "NestedLoopJoin" not in plan
    assert name != "temporal_mapping_join" or re.search(r"Join \[placement_id#\d+L?, month#\d+\]", plan)


def test_fact_scan_reads_only_the_columns_attribution_uses(spark, root):
    plan = _plan(jobs.creative_attribution(spark, root))
    schemas = [
        m.group(1)
        for line in plan.splitlines()
        if "raw_delivery.parquet" in line
        for m in [re.search(r"ReadSchema: struct<([^>]*)>", line)]
        if m
    ]
    assert schemas
    for s in schemas:
        cols = {c.split(":")[0] for c in s.split(",")}
        assert cols <= {"import_record_id", "placement_id", "ad_id", "campaign_id", "date", "impressions", "clicks"}


def test_line_item_scope_bounds_the_dates_of_the_fact_scan(spark, root):
    plan = _plan(attribution.expected_delivery(scope_to_line_item(load_inputs(spark, root), "LI-999001")))
    scans = [line for line in plan.splitlines() if "raw_delivery.parquet" in line]
    assert scans
    for line in scans:
        assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(date,.*LessThanOrEqual\(date,", line)


def test_line_item_filter_reaches_the_mapping_scan(spark, root):
    df = attribution.creative_attribution(scope_to_line_item(load_inputs(spark, root), "LI-999001"))
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "placement_maps.parquet" in line]
    assert scans and all(re.search(r"PushedFilters: \[[^\]]*EqualTo\(li_code,LI-999001\)", line) for line in scans)


def test_writes_of_a_batch_meet_the_report_once(spark):
    schema = "sequence_number string, processing_id_type string, processing_id string"
    requests = spark.createDataFrame([("1", "li_code", "LI-4400017"), ("2", "import_id", "1")], schema)
    log, result = refresh_outcomes(S.inputs(spark), S.report(spark, S.golden()), requests.withColumn("_at", refresh_time()))
    for df in (log, result.report, result.merge.changes(), result.rejected):
        by_key = [line for line in _plan(df).splitlines() if re.search(r"(Exchange|Join|Aggregate|Window)\b.*creative_id", line)]
        assert not by_key
