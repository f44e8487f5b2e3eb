"""Input readers: a missing calendar is generated from the delivery period."""

import os
import shutil

from flightledger.operators.attribution import expected_delivery
from flightledger.sources.tables import load_inputs

from oracle import data_dir


def test_missing_calendar_is_generated(spark, scratch):
    src = os.path.join(data_dir(), "sf0.01")
    root = os.path.join(scratch, "tables")
    os.makedirs(root)
    for t in ["raw_delivery", "import_metadata", "placement_maps", "alignment_conflicts"]:
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(root, f"{t}.parquet"))
    inputs = load_inputs(spark, root)
    days = [r["report_date"] for r in inputs.report_calendar.orderBy("report_date").collect()]
    lo, hi = inputs.raw_delivery.selectExpr("min(date)", "max(date)").first()
    assert days[0] == lo and days[-1] == hi and len(days) == (hi - lo).days + 1
    assert expected_delivery(inputs).count() > 0
