"""A small hand-checkable seed: two line items, four creatives, nine delivery cells.

All rows are made up for the tests. Flight 4400017 (line item LI-4400017) has
creatives 880105 and 880231 on placements 61000450 and 61000733 over four
days; flight 4400392 has two creatives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from flightledger.sources import schemas
from flightledger.sources.tables import DeliveryInputs

D = dt.date
NY = "America/New_York"
LONDON = "Europe/London"
OWNED = "doubleclick"
T0 = dt.datetime(2025, 9, 14, 12, 0, 0)
DAYS = [D(2025, 9, 10), D(2025, 9, 11), D(2025, 9, 12), D(2025, 9, 13)]

# (line item, creative, placement, [(day, impressions, clicks)])
CELLS = [
    ("LI-4400017", 880105, 61000450, [(DAYS[0], 7310, 12), (DAYS[1], 6125, 9), (DAYS[2], 8047, 0), (DAYS[3], 150, 1)]),
    ("LI-4400017", 880231, 61000733, [(DAYS[1], 402, 5), (DAYS[3], 377, 6)]),
    ("LI-4400392", 880377, 61000918, [(DAYS[0], 26, 0), (DAYS[2], 91, 8)]),
    ("LI-4400392", 880412, 61001204, [(DAYS[2], 1264, 15)]),
]


def fact(placement, day, imp, clk, import_id=1, ad_id=None, campaign_id=1):
    row = {f.name: None for f in schemas.RAW_DELIVERY.fields}
    row.update(
        import_record_id=import_id, advertiser="adv", advertiser_id=1, campaign="c", campaign_id=campaign_id,
        placement_id=placement, placement_rate=None, ad_id=ad_id or placement, site_keyname="site", date=day,
        impressions=imp, clicks=clk,
    )
    return row


def seed_facts():
    return [fact(p, d, i, c) for _, _, p, cells in CELLS for d, i, c in cells]


def mapping(code, creative, placement, start=DAYS[0], end=DAYS[3], vendor=OWNED, deleted=False):
    return dict(li_code=code, creative_rtb_id=creative, date_start=start, date_end=end, vendor=vendor,
                vendor_id=str(placement), campaign_rtb_id=None, is_deleted=deleted)


def seed_mappings():
    return [mapping(code, cr, p) for code, cr, p, _ in CELLS]


def conflict(code, code2, start=DAYS[0], end=DAYS[3]):
    return dict(li_code=code, li_code_2=code2, vendor=OWNED, date_start=start, date_end=end, creative_ids=None, vendor_ids=None)


def registration(import_id=1, zone=NY):
    row = {f.name: None for f in schemas.IMPORT_METADATA.fields}
    row.update(import_record_id=import_id, s3_path="p", credential="c", profile_id=1, report_time_zone=zone)
    return row


def report_row(flight, creative, day, imp, clk, zone=NY, provider=OWNED, deleted=False, at=T0):
    return dict(date=day, flight_id=flight, creative_id=None if creative is None else str(creative), impressions=imp,
                clicks=clk, provider=provider, time_zone=zone, updated_at=at, is_deleted=deleted)


def golden(flight=None):
    """The report rows a refresh of the seed writes (A: flight 4400017, B: 4400392)."""
    rows = []
    for code, cr, _, cells in CELLS:
        if flight is None or code[3:] == flight:
            rows += [report_row(code[3:], cr, d, i, c) for d, i, c in cells]
    return rows


def inputs(spark: SparkSession, facts=None, maps=None, conflicts=(), imports=None, calendar=None) -> DeliveryInputs:
    cal = calendar or [D(2025, 8, 12) + dt.timedelta(days=k) for k in range(61)]
    return DeliveryInputs(
        raw_delivery=spark.createDataFrame(facts if facts is not None else seed_facts(), schemas.RAW_DELIVERY),
        import_metadata=spark.createDataFrame(imports if imports is not None else [registration()], schemas.IMPORT_METADATA),
        placement_maps=spark.createDataFrame(maps if maps is not None else seed_mappings(), schemas.PLACEMENT_MAPS),
        alignment_conflicts=spark.createDataFrame(list(conflicts), schemas.ALIGNMENT_CONFLICTS),
        report_calendar=spark.createDataFrame([(d,) for d in cal], schemas.REPORT_CALENDAR),
    )


def report(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, schemas.DELIVERY_REPORT)
