"""Refresh plans: recompute a scope and merge it into the report.

Every plan reduces to ordered writes and flight tombstones handed to
:func:`flightledger.operators.reconcile.merge_report`:

* a line-item refresh writes the expected rows of its code and tombstones the
  rest of its flight (the code without its first three characters, taken from
  the request even when no mapping has that code);
* a flight refresh does the same for every code carrying the flight;
* an import refresh writes the rows its import's current facts produce and
  tombstones nothing;
* a refresh whose expected rows repeat a report key is rejected whole and
  changes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightledger.functions.columns import flight_from_code
from flightledger.operators.attribution import expected_delivery
from flightledger.operators.reconcile import MergeResult, merge_report
from flightledger.plans.scope import scope_to_flight, scope_to_import, scope_to_line_item
from flightledger.sources.schemas import MATCH_KEY
from flightledger.session import cut_lineage
from flightledger.sources.tables import DeliveryInputs


def refresh_time(as_of: dt.datetime | None = None) -> Column:
    """One timestamp for every row a run writes or tombstones, fixed on the driver."""
    when = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(when.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


@dataclass(frozen=True)
class RefreshResult:
    merge: MergeResult
    # ``_seq`` of every refresh left out because its expected rows repeat a report key.
    rejected: DataFrame

    @property
    def report(self) -> DataFrame:
        return self.merge.report


def writes_of(expected: DataFrame, seq: Column, at: Column) -> DataFrame:
    return expected.select(*MATCH_KEY, "impressions", "clicks", seq.alias("_seq"), at.alias("_at"))


def repeated_key_refreshes(writes: DataFrame) -> DataFrame:
    """Refreshes (by ``_seq``) whose rows repeat a match key, null equal to null."""
    return (
        writes.groupBy("_seq", *MATCH_KEY)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("_seq")
        .distinct()
    )


def apply_refreshes(report: DataFrame, writes: DataFrame, deletes: DataFrame | None) -> RefreshResult:
    """Drop refreshes that repeat a key, then merge what is left.

    The writes (expected rows of every refresh, already aggregated to report
    grain) are materialised once in the shared checkpoint folder: the reject
    check, the merge and the change feed all read that copy instead of each
    re-planning and re-running the attribution.
    """
    return merge_accepted(report, cut_lineage(writes), deletes)


def merge_accepted(report: DataFrame, writes: DataFrame, deletes: DataFrame | None) -> RefreshResult:
    """Merge stored ``writes`` and ``deletes``, but for those of refreshes that repeat a key."""
    rejected = repeated_key_refreshes(writes)
    ok_writes = writes.join(rejected, "_seq", "left_anti")
    ok_deletes = None if deletes is None else deletes.join(rejected, "_seq", "left_anti")
    return RefreshResult(merge_report(report, ok_writes, ok_deletes), rejected)


def _one_flight(report: DataFrame, flight: Column, seq: Column, at: Column) -> DataFrame:
    return report.sparkSession.range(1).select(flight.alias("flight_id"), seq.alias("_seq"), at.alias("_at"))


def refresh_line_item(
    inputs: DeliveryInputs, report: DataFrame, li_code: str, as_of: dt.datetime | None = None
) -> RefreshResult:
    """Recompute one line-item code and merge it, tombstoning its flight's vanished rows.

    The flight comes from the code itself, so a code with the wrong prefix
    finds no mappings and tombstones the real flight's owned rows.
    """
    at = refresh_time(as_of)
    seq = F.lit("0")
    expected = expected_delivery(scope_to_line_item(inputs, li_code))
    deletes = _one_flight(report, flight_from_code(F.lit(li_code)), seq, at)
    return apply_refreshes(report, writes_of(expected, seq, at), deletes)


def refresh_flight(
    inputs: DeliveryInputs, report: DataFrame, flight_id: str, as_of: dt.datetime | None = None
) -> RefreshResult:
    """Recompute a flight across every code carrying it and merge it with tombstoning."""
    at = refresh_time(as_of)
    seq = F.lit("0")
    expected = expected_delivery(scope_to_flight(inputs, flight_id))
    deletes = _one_flight(report, F.lit(flight_id), seq, at)
    return apply_refreshes(report, writes_of(expected, seq, at), deletes)


def refresh_import(
    inputs: DeliveryInputs, report: DataFrame, import_record_id: int, as_of: dt.datetime | None = None
) -> RefreshResult:
    """Upsert the rows one import's current facts produce; nothing is tombstoned.

    A key fed by several imports receives this import's partial sums.
    """
    at = refresh_time(as_of)
    expected = expected_delivery(scope_to_import(inputs, import_record_id))
    return apply_refreshes(report, writes_of(expected, F.lit("0"), at), None)


def smallest_import(imports: DataFrame) -> int | None:
    """The smallest registered import id (one scalar from a global min)."""
    row = imports.agg(F.min("import_record_id")).first()
    return None if row is None else row[0]


def rebuild_all_flights(
    inputs: DeliveryInputs, report: DataFrame, as_of: dt.datetime | None = None
) -> RefreshResult:
    """Refresh every flight the mappings name, all in one plan.

    Flights never share report rows, so the order of their refreshes does not
    matter and each flight is its own refresh (``_seq`` = flight id): a flight
    whose codes repeat a key is left unchanged, the others are rewritten and
    their vanished owned rows tombstoned. Flights of the report that no
    mapping names, and rows of other providers, pass through.
    """
    at = refresh_time(as_of)
    expected = expected_delivery(inputs)
    flights = inputs.placement_maps.select(flight_from_code(F.col("li_code")).alias("flight_id")).distinct()
    deletes = flights.select("flight_id", F.col("flight_id").alias("_seq"), at.alias("_at"))
    return apply_refreshes(report, writes_of(expected, F.col("flight_id"), at), deletes)


def reconcile_report(inputs: DeliveryInputs, report: DataFrame, as_of: dt.datetime | None = None) -> RefreshResult:
    """Upsert every freshly computed row without tombstoning; flights repeating a key are skipped."""
    at = refresh_time(as_of)
    expected = expected_delivery(inputs)
    return apply_refreshes(report, writes_of(expected, F.col("flight_id"), at), None)


def refresh_all_imports(
    inputs: DeliveryInputs, report: DataFrame, as_of: dt.datetime | None = None
) -> RefreshResult:
    """Import refreshes for every registered import, in ascending import id, as one plan.

    Expected rows are computed once with the import id kept in every grouping
    key; each key ends with the rows of the greatest import feeding it. Facts
    of unregistered imports have no time zone and drop out by themselves.
    """
    at = refresh_time(as_of)
    expected = expected_delivery(inputs, by_import=True)
    return apply_refreshes(report, writes_of(expected, F.col("import_record_id"), at), None)


# Refresh time used when a run must be reproducible: tests and their reference SQL.
PINNED_REFRESH_TIME = dt.datetime(2026, 2, 1)


def merge_sql(expected: str, delete_flights: str | None, per_flight: bool) -> str:
    """DuckDB SQL for one merge, as a reference for tests.

    ``expected`` is a query of expected rows; ``delete_flights`` a query of the
    flights to tombstone (or None). With ``per_flight`` each flight is its own
    refresh, else one repeated key rejects everything.
    """
    at = f"TIMESTAMP '{PINNED_REFRESH_TIME:%Y-%m-%d %H:%M:%S}'"
    unit = "flight_id" if per_flight else "'all'"
    deletes = delete_flights or "SELECT CAST(NULL AS VARCHAR) AS flight_id WHERE false"
    match = """e.flight_id = o.flight_id AND e.date = o.date
      AND e.creative_id IS NOT DISTINCT FROM o.creative_id AND e.time_zone IS NOT DISTINCT FROM o.time_zone"""
    return f"""
WITH e0 AS ({expected}),
rejected AS (SELECT DISTINCT {unit} AS unit FROM e0 GROUP BY flight_id, date, creative_id, time_zone HAVING count(*) > 1),
e AS (SELECT * FROM e0 WHERE {unit} NOT IN (SELECT unit FROM rejected)),
del AS (SELECT flight_id FROM ({deletes}) d WHERE {unit} NOT IN (SELECT unit FROM rejected)),
owned AS (SELECT * FROM delivery_report WHERE provider = 'doubleclick'),
unmatched AS (SELECT o.* FROM owned o WHERE NOT EXISTS (SELECT 1 FROM e WHERE {match}))
SELECT * FROM delivery_report WHERE provider IS DISTINCT FROM 'doubleclick'
UNION ALL
SELECT date, flight_id, creative_id, impressions, clicks, provider, time_zone,
       CASE WHEN flight_id IN (SELECT flight_id FROM del) THEN {at} ELSE updated_at END,
       CASE WHEN flight_id IN (SELECT flight_id FROM del) THEN true ELSE is_deleted END
FROM unmatched
UNION ALL
SELECT date, flight_id, creative_id, impressions, clicks, 'doubleclick', time_zone, {at}, false FROM e
"""


def _changes_sql(expected: str, delete_flights: str) -> str:
    match = """e.flight_id = o.flight_id AND e.date = o.date
      AND e.creative_id IS NOT DISTINCT FROM o.creative_id AND e.time_zone IS NOT DISTINCT FROM o.time_zone"""
    return f"""
WITH e0 AS ({expected}),
rejected AS (SELECT DISTINCT flight_id FROM e0 GROUP BY flight_id, date, creative_id, time_zone HAVING count(*) > 1),
e AS (SELECT * FROM e0 WHERE flight_id NOT IN (SELECT flight_id FROM rejected)),
del AS (SELECT flight_id FROM ({delete_flights}) d WHERE flight_id NOT IN (SELECT flight_id FROM rejected)),
owned AS (SELECT * FROM delivery_report WHERE provider = 'doubleclick')
SELECT CASE WHEN EXISTS (SELECT 1 FROM owned o WHERE {match}) THEN 'replace' ELSE 'insert' END AS action,
       date, flight_id, creative_id, time_zone, impressions, clicks FROM e
UNION ALL
SELECT 'tombstone', o.date, o.flight_id, o.creative_id, o.time_zone, o.impressions, o.clicks FROM owned o
WHERE o.flight_id IN (SELECT flight_id FROM del) AND NOT EXISTS (SELECT 1 FROM e WHERE {match})
"""


def _import_facts(import_filter: str) -> str:
    from flightledger.operators.attribution import CURRENT_FACTS_SQL

    return f"SELECT * FROM ({CURRENT_FACTS_SQL}) cf WHERE {import_filter}"


def _build_reference_sql():
    from flightledger.operators.attribution import EXPECTED_DELIVERY_SQL, expected_delivery_sql

    mapped = "SELECT DISTINCT substr(li_code, 4) AS flight_id FROM placement_maps"
    smallest = "import_record_id = (SELECT min(import_record_id) FROM import_metadata)"
    return {
        "refresh_line_item": merge_sql(
            f"SELECT * FROM ({EXPECTED_DELIVERY_SQL}) x WHERE li_code = 'LI-999001'",
            "SELECT '999001' AS flight_id",
            per_flight=False,
        ),
        "refresh_flight": merge_sql(
            f"SELECT * FROM ({EXPECTED_DELIVERY_SQL}) x WHERE flight_id = '999001'",
            "SELECT '999001' AS flight_id",
            per_flight=False,
        ),
        "refresh_import": merge_sql(expected_delivery_sql(_import_facts(smallest)), None, per_flight=False),
        "rebuild_report_all_flights": merge_sql(EXPECTED_DELIVERY_SQL, mapped, per_flight=True),
        "reconcile_report": merge_sql(EXPECTED_DELIVERY_SQL, None, per_flight=True),
        "report_changes": _changes_sql(EXPECTED_DELIVERY_SQL, mapped),
        "refresh_line_item_changes": _changes_sql(
            f"SELECT * FROM ({EXPECTED_DELIVERY_SQL}) x WHERE li_code = 'LI-999001'", "SELECT '999001' AS flight_id"
        ),
        "stale_import_refreshes": f"""
WITH e AS ({expected_delivery_sql(_import_facts("import_record_id IN (SELECT import_record_id FROM import_metadata)"), by_import=True)}),
ok AS (SELECT * FROM e WHERE import_record_id NOT IN (
  SELECT import_record_id FROM e GROUP BY import_record_id, date, flight_id, creative_id, time_zone HAVING count(*) > 1)),
w AS (SELECT *, max(import_record_id) OVER (PARTITION BY date, flight_id, creative_id, time_zone) AS final_import_record_id FROM ok)
SELECT import_record_id, date, flight_id, creative_id, time_zone, impressions, clicks, final_import_record_id
FROM w WHERE import_record_id < final_import_record_id
""",
        "flights_per_import": f"""
SELECT import_record_id, count(*) AS n_rows, count(DISTINCT flight_id) AS n_flights,
       list_sort(list_distinct(list(flight_id))) AS flights
FROM ({expected_delivery_sql(_import_facts("import_record_id IN (SELECT import_record_id FROM import_metadata)"), by_import=True)}) x
GROUP BY import_record_id
""",
    }


_REFERENCE_SQL = _build_reference_sql()
REFRESH_LINE_ITEM_SQL = _REFERENCE_SQL["refresh_line_item"]
REFRESH_FLIGHT_SQL = _REFERENCE_SQL["refresh_flight"]
REFRESH_IMPORT_SQL = _REFERENCE_SQL["refresh_import"]
REBUILD_REPORT_ALL_FLIGHTS_SQL = _REFERENCE_SQL["rebuild_report_all_flights"]
RECONCILE_REPORT_SQL = _REFERENCE_SQL["reconcile_report"]
REPORT_CHANGES_SQL = _REFERENCE_SQL["report_changes"]
FLIGHTS_PER_IMPORT_SQL = _REFERENCE_SQL["flights_per_import"]
REFRESH_LINE_ITEM_CHANGES_SQL = _REFERENCE_SQL["refresh_line_item_changes"]
STALE_IMPORT_REFRESHES_SQL = _REFERENCE_SQL["stale_import_refreshes"]


def flights_per_import(inputs: DeliveryInputs) -> DataFrame:
    """Per registered import, the rows and flights its import refresh would write."""
    expected = expected_delivery(inputs, by_import=True)
    return expected.groupBy("import_record_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("flight_id")).alias("flights"),
    ).select("import_record_id", "n_rows", F.size("flights").cast("bigint").alias("n_flights"), "flights")


def stale_import_refreshes(inputs: DeliveryInputs) -> DataFrame:
    """Report keys that an import's refresh wrote and a later import's refresh overwrote, with the lost partial sums.

    Imports are refreshed in ascending id. One whose rows repeat a report key
    is rejected, so it neither writes nor overwrites.
    """
    values = ["impressions", "clicks", "import_record_id"]
    writes = cut_lineage(expected_delivery(inputs, by_import=True).select(*MATCH_KEY, *values))
    rejected = repeated_key_refreshes(writes.withColumn("_seq", F.col("import_record_id")))
    applied = writes.join(rejected.withColumnRenamed("_seq", "import_record_id"), "import_record_id", "left_anti")
    final = F.max("import_record_id").over(Window.partitionBy(*MATCH_KEY))
    return applied.withColumn("final_import_record_id", final).where("import_record_id < final_import_record_id").select(
        "import_record_id", "date", "flight_id", "creative_id", "time_zone", "impressions", "clicks", "final_import_record_id"
    )
