"""What a refresh does to the report, rule by rule.

All rows are made up for the tests. Each test puts its cases side by side in one report: every case is a
flight of its own, named for what is special about it, so one run shows all of them.
"""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flightledger.operators.attribution import expected_delivery
from flightledger.operators.reconcile import merge_report
from flightledger.plans import batch, refresh
from flightledger.plans.refresh import refresh_time, writes_of
from seed import conflict, fact, inputs, mapping, registration, report, report_row

MON, TUE, WED = dt.date(2025, 3, 3), dt.date(2025, 3, 4), dt.date(2025, 3, 5)
NOW = dt.datetime(2025, 3, 9, 6, 30)
REQUEST = "sequence_number string, processing_id_type string, processing_id string"


def serve(code, creative, placement, vendor="doubleclick"):
    return mapping(code, creative, placement, MON, WED, vendor)


def refreshed(spark, world, before, requests):
    """The report after ``requests`` (type, id) in turn, by flight: sorted (day, creative, impressions, clicks, state)."""
    numbered = [(f"{n:056d}", *r) for n, r in enumerate(requests)]
    after = batch.apply_requests(world, report(spark, before), spark.createDataFrame(numbered, REQUEST), refresh_time(NOW)).report
    return by_flight(after.collect())


def by_flight(rows):
    found = defaultdict(list)
    for r in rows:
        found[r["flight_id"]].append((r["date"], r["creative_id"], r["impressions"], r["clicks"], "gone" if r["is_deleted"] else "live"))
    return {flight: sorted(cells, key=str) for flight, cells in found.items()}


@pytest.mark.parametrize("kind", ["li_code", "flight_id", "import_id"])
def test_fate_of_a_report_row(spark, kind):
    """Each flight delivered 40 impressions on Monday; what the report says beforehand differs."""
    delivered = ["absent", "live", "tombstoned", "foreign", "unowned", "unasked"]
    world = inputs(
        spark, facts=[fact(n, MON, 40, 4) for n, _ in enumerate(delivered)],
        maps=[serve(f"LI-{name}", 6, n) for n, name in enumerate(delivered)], imports=[registration()],
    )
    old = {"day": TUE, "imp": 13, "clk": 2}
    before = [
        report_row("live", 6, MON, 39, 1), report_row("tombstoned", 6, MON, 39, 1, deleted=True),
        report_row("foreign", 6, MON, 39, 1, provider="vidplex"), report_row("unowned", 6, MON, 39, 1, provider=None),
        report_row("live", 6, **old), report_row("idle", None, **old), report_row("idle", None, zone="Asia/Tokyo", **old),
        report_row("foreign", 6, provider="DoubleClick", **old), report_row("elsewhere", 6, **old),
    ]
    asked = ["absent", "live", "tombstoned", "foreign", "unowned", "idle"]
    requests = [("import_id", "1")] if kind == "import_id" else [(kind, "LI-" * (kind == "li_code") + name) for name in asked]
    fresh, vanished = (MON, "6", 40, 4, "live"), "live" if kind == "import_id" else "gone"
    want = {
        "absent": [fresh], "tombstoned": [fresh],
        "live": [fresh, (TUE, "6", 13, 2, vanished)],
        "foreign": [(MON, "6", 39, 1, "live"), fresh, (TUE, "6", 13, 2, "live")],
        "unowned": [(MON, "6", 39, 1, "live"), fresh],
        "idle": [(TUE, None, 13, 2, vanished)] * 2,
        "elsewhere": [(TUE, "6", 13, 2, "live")],
    }
    if kind == "import_id":
        want["unasked"] = [fresh]
    assert refreshed(spark, world, before, requests) == want


def test_conflicts_withhold_days_or_move_them_to_flight_level(spark):
    """Each line item runs two creatives on one placement, with 10, 20 and 30 impressions from Monday to Wednesday."""
    names = ["clean", "unclassified", "own", "vetoed", "partner", "uncharted", "retired"]
    ids = {name: 500 + n for n, name in enumerate(names)}
    maps = [serve(f"LI-{name}", c, placement) for name, placement in ids.items() for c in (1, 2)]
    for m in maps:
        if m["li_code"] == "LI-retired":
            m["is_deleted"] = None if m["creative_rtb_id"] == 1 else True
    world = inputs(
        spark, facts=[fact(p, day, n, None) for p in ids.values() for day, n in ((MON, 10), (TUE, 20), (WED, 30))], maps=maps,
        conflicts=[
            conflict("LI-unclassified", None, TUE, TUE),
            conflict("LI-own", "LI-own", MON, TUE), conflict("LI-own", "LI-own", TUE, WED), conflict("LI-own", "LI-own", WED, MON),
            # Years before any delivery, and still no flight-level rows.
            conflict("LI-vetoed", "LI-vetoed", TUE, WED), conflict("LI-vetoed", "LI-partner", dt.date(2019, 7, 1), dt.date(2019, 7, 2)),
            conflict("LI-uncharted", "LI-uncharted", MON, TUE),
        ],
        calendar=[TUE, WED],
    )
    both = lambda day, n: [(day, "1", n, None, "live"), (day, "2", n, None, "live")]
    all_days = both(MON, 10) + both(TUE, 20) + both(WED, 30)
    assert refreshed(spark, world, [], [("li_code", f"LI-{name}") for name in names]) == {
        "clean": all_days, "partner": all_days,
        "unclassified": both(MON, 10) + both(WED, 30),
        "own": [(TUE, None, 20, None, "live"), (WED, None, 30, None, "live")],  # the calendar lacks Monday
        "vetoed": both(MON, 10),
        "uncharted": [(TUE, None, 20, None, "live"), *both(WED, 30)],
    }


def test_what_counts_and_how_often(spark):
    """5 impressions and 1 click each, once per mapping and per registration of the import."""
    names = ["once", "two vendors", "registered twice", "unregistered", "no clicks known", "some clicks known"]
    of_import = {"registered twice": 7, "unregistered": 8}
    facts = [fact(n, MON, 5, None if "known" in name else 1, of_import.get(name, 1)) for n, name in enumerate(names)]
    facts.append(fact(5, MON, 5, 1, ad_id=99))
    world = inputs(
        spark, facts=facts, maps=[serve(f"LI-{name}", 3, n) for n, name in enumerate(names)] + [serve("LI-two vendors", 3, 1, "dcm")],
        imports=[registration(), registration(7), registration(7)],
    )
    got = refreshed(spark, world, [], [("flight_id", name) for name in names])
    assert {flight: cells[0][2:4] for flight, cells in got.items()} == {
        "once": (5, 1), "two vendors": (10, 2), "registered twice": (10, 2), "no clicks known": (5, None), "some clicks known": (10, 1),
    }


def test_placement_ids_compare_as_text(spark):
    """Placement 4071 delivered; only its plain number names it."""
    spelled = ["4071", "04071", "4071 ", " 4071", "4071\n", "+4071", "4071.0", "4e3", "id4071", ""]
    world = inputs(spark, facts=[fact(4071, TUE, 8, 0)], maps=[serve(f"LI-{n}", 3, text) for n, text in enumerate(spelled)])
    assert refreshed(spark, world, [], [("import_id", "1")]) == {"0": [(TUE, "3", 8, 0, "live")]}


@pytest.mark.parametrize("zone", [None, "Mars/Olympus"])
def test_a_repeated_refresh_adds_nothing(spark, zone):
    world = inputs(spark, facts=[fact(1, MON, 3, 3), fact(1, TUE, 4, 4)], maps=[serve("LI-again", 2, 1)], imports=[registration(zone=zone)])
    once = refreshed(spark, world, [], [("import_id", "1")])
    before = [report_row("again", 2, day, 0, 0, zone=zone) for day in (MON, TUE)]
    assert once == refreshed(spark, world, before, [("import_id", "1"), ("li_code", "LI-again")]) == {
        "again": [(MON, "2", 3, 3, "live"), (TUE, "2", 4, 4, "live")]
    }


def test_zones_have_rows_of_their_own(spark):
    """One placement-day comes from two imports in two zones; the report still has a third zone's row."""
    world = inputs(
        spark, facts=[fact(1, MON, 70, 7), fact(1, MON, 20, 2, import_id=2, ad_id=5)], maps=[serve("LI-zones", 4, 1)],
        imports=[registration(1, "Europe/Oslo"), registration(2, "Asia/Tokyo")],
    )
    before = [report_row("zones", 4, MON, 90, 9, zone="Africa/Accra")]
    assert refreshed(spark, world, before, [("li_code", "LI-zones")])["zones"] == [
        (MON, "4", 20, 2, "live"), (MON, "4", 70, 7, "live"), (MON, "4", 90, 9, "gone"),
    ]


def test_the_order_of_requests_matters(spark):
    """An import refresh writes that import's part of a day, a flight refresh the whole."""
    world = inputs(
        spark, facts=[fact(1, WED, 600, 60), fact(1, WED, 11, 1, import_id=2, ad_id=5)], maps=[serve("LI-parts", 4, 1)],
        imports=[registration(), registration(2)],
    )
    whole, part = ("flight_id", "parts"), ("import_id", "2")
    assert refreshed(spark, world, [], [whole, part])["parts"] == [(WED, "4", 11, 1, "live")]
    assert refreshed(spark, world, [], [part, whole])["parts"] == [(WED, "4", 611, 61, "live")]


def test_codes_that_do_not_fit_their_flight(spark):
    """Two codes that write one flight's key reject its refresh; a code without mappings empties the flight it names."""
    maps = [serve("LI-shared", 4, 1), serve("ZZ-shared", 4, 1), serve("LI-typo", 4, 1)]
    world = inputs(spark, facts=[fact(1, MON, 9, 9)], maps=maps)
    before = [report_row(flight, 4, TUE, 2, 2) for flight in ("shared", "typo")]
    assert refreshed(spark, world, before, [("flight_id", "shared"), ("li_code", "IL-typo")]) == {
        "shared": [(TUE, "4", 2, 2, "live")], "typo": [(TUE, "4", 2, 2, "gone")],
    }


def test_changes_and_their_time(spark):
    """The merge tells what it tombstoned, tombstones from before included, and what it wrote; all bear the refresh time."""
    world = inputs(spark, facts=[fact(1, MON, 9, 1), fact(1, TUE, 8, 1)], maps=[serve("LI-told", 4, 1)])
    before = report(spark, [report_row("told", 4, MON, 9, 1), report_row("told", 5, TUE, 2, 2), report_row("told", 5, WED, 3, 3, deleted=True)])
    at = refresh_time(NOW)
    emptied = spark.createDataFrame([("told", "0")], "flight_id string, _seq string").withColumn("_at", at)
    merged = merge_report(before, writes_of(expected_delivery(world), F.lit("0"), at), emptied)
    assert {(r["date"], r["creative_id"], r["impressions"]) for r in merged.tombstoned.collect()} == {(TUE, "5", 2), (WED, "5", 3)}
    assert {(r["date"], r["creative_id"], r["impressions"]) for r in merged.written.collect()} == {(MON, "4", 9), (TUE, "4", 8)}
    assert {r["updated_at"] for r in merged.report.collect()} == {NOW}
    alone = refresh.refresh_line_item(world, before, "LI-told", NOW).report
    assert sorted(map(tuple, alone.collect()), key=str) == sorted(map(tuple, merged.report.collect()), key=str)
