"""Data-quality audits of the inputs: keys, registrations, mappings and windows.

Each audit names rows the report silently mishandles (dropped, doubled or
never matched) so that a data team can fix the inputs rather than the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightledger.functions.columns import covers, flight_from_code, is_plain_decimal
from flightledger.operators.attribution import CURRENT_FACTS_SQL, attributable_mappings
from flightledger.operators.facts import current_facts
from flightledger.sources.schemas import FACT_KEY
from flightledger.sources.tables import DeliveryInputs

AUDIT_DELIVERY_KEYS_SQL = """
WITH versions AS (SELECT DISTINCT * FROM raw_delivery)
SELECT r.ad_id, r.placement_id, r.campaign_id, r.date, count(*) AS n_rows,
       count(DISTINCT r.import_record_id) AS n_imports,
       (SELECT count(*) FROM versions v WHERE v.ad_id = r.ad_id AND v.placement_id = r.placement_id
          AND v.campaign_id = r.campaign_id AND v.date = r.date) AS n_versions
FROM raw_delivery r GROUP BY r.ad_id, r.placement_id, r.campaign_id, r.date HAVING count(*) > 1
"""

DUPLICATE_IMPORT_METADATA_SQL = """
SELECT import_record_id, count(*) AS n_rows,
       list_sort(list_distinct(list(report_time_zone) FILTER (WHERE report_time_zone IS NOT NULL))) AS zones,
       bool_or(report_time_zone IS NULL) AS null_zone
FROM import_metadata GROUP BY import_record_id HAVING count(*) > 1
"""

MISSING_IMPORT_METADATA_SQL = f"""
SELECT import_record_id, count(*) AS n_facts, sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks, min(date) AS first_date, max(date) AS last_date
FROM ({CURRENT_FACTS_SQL}) f
WHERE import_record_id NOT IN (SELECT import_record_id FROM import_metadata)
GROUP BY import_record_id
"""

UNMAPPED_DELIVERY_SQL = f"""
WITH facts AS ({CURRENT_FACTS_SQL}),
maps AS (SELECT * FROM placement_maps WHERE is_deleted = false),
unmapped AS (
  SELECT f.* FROM facts f WHERE NOT EXISTS (
    SELECT 1 FROM maps m WHERE m.vendor_id = CAST(f.placement_id AS VARCHAR)
      AND f.date BETWEEN m.date_start AND m.date_end))
SELECT placement_id, count(*) AS n_facts, sum(impressions)::BIGINT AS impressions,
       min(date) AS first_date, max(date) AS last_date,
       EXISTS (SELECT 1 FROM maps m WHERE m.vendor_id = CAST(u.placement_id AS VARCHAR)
               AND m.date_start <= m.date_end) AS mapped_elsewhere
FROM unmapped u GROUP BY placement_id
"""

MAPPING_FANOUT_SQL = f"""
WITH facts AS ({CURRENT_FACTS_SQL}),
pd AS (SELECT placement_id, date, count(*) AS n_facts FROM facts GROUP BY placement_id, date)
SELECT pd.placement_id, pd.date, count(*) AS n_mappings, count(DISTINCT m.li_code) AS n_line_items,
       count(DISTINCT m.vendor) AS n_vendors, max(pd.n_facts) AS n_facts
FROM pd JOIN placement_maps m ON m.vendor_id = CAST(pd.placement_id AS VARCHAR)
  AND pd.date BETWEEN m.date_start AND m.date_end AND m.is_deleted = false
GROUP BY pd.placement_id, pd.date HAVING count(*) >= 2
"""

FLIGHT_CODE_COLLISIONS_SQL = """
SELECT substr(li_code, 4) AS flight_id, count(DISTINCT li_code) AS n_codes,
       list_sort(list_distinct(list(li_code))) AS codes
FROM placement_maps GROUP BY substr(li_code, 4) HAVING count(DISTINCT li_code) >= 2
"""

MULTI_IMPORT_PLACEMENT_DAYS_SQL = f"""
SELECT f.placement_id, f.date, i.report_time_zone AS time_zone, count(DISTINCT f.import_record_id) AS n_imports,
       list_sort(list_distinct(list(f.import_record_id))) AS imports
FROM ({CURRENT_FACTS_SQL}) f JOIN import_metadata i ON i.import_record_id = f.import_record_id
GROUP BY f.placement_id, f.date, i.report_time_zone HAVING count(DISTINCT f.import_record_id) >= 2
"""

UNMATCHABLE_VENDOR_IDS_SQL = """
SELECT * FROM placement_maps WHERE NOT coalesce(regexp_full_match(vendor_id, '0|[1-9][0-9]*'), false)
"""

MAPPING_RANGE_ISSUES_SQL = """
SELECT *, CASE WHEN date_start > date_end THEN 'reversed' ELSE 'open_ended' END AS issue
FROM placement_maps
WHERE date_start > date_end OR date_end > (SELECT max(report_date) FROM report_calendar)
"""

RESTATED_DELIVERY_SQL = """
WITH v AS (SELECT DISTINCT ad_id, placement_id, campaign_id, date, import_record_id, impressions FROM raw_delivery),
w AS (SELECT *, max(import_record_id) OVER (PARTITION BY ad_id, placement_id, campaign_id, date) AS win FROM v)
SELECT o.import_record_id AS old_import_record_id, n.import_record_id AS new_import_record_id,
       count(*) AS n_keys, sum(o.impressions)::BIGINT AS old_impressions, sum(n.impressions)::BIGINT AS new_impressions
FROM w o JOIN w n ON n.ad_id = o.ad_id AND n.placement_id = o.placement_id AND n.campaign_id = o.campaign_id
  AND n.date = o.date AND n.import_record_id = o.win
WHERE o.import_record_id <> o.win
GROUP BY 1, 2
"""

OUT_OF_WINDOW_DELIVERY_SQL = """
WITH win AS (
  SELECT import_record_id, try_strptime(start_date, '%Y-%m-%d')::DATE AS ws, try_strptime(end_date, '%Y-%m-%d')::DATE AS we
  FROM import_metadata
  WHERE regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
ok AS (SELECT * FROM win WHERE ws IS NOT NULL AND we IS NOT NULL),
b AS (SELECT import_record_id, min(ws) AS ws, max(we) AS we FROM ok GROUP BY 1),
outside AS (
  SELECT r.import_record_id, r.date FROM raw_delivery r
  WHERE r.import_record_id IN (SELECT import_record_id FROM ok)
    AND NOT EXISTS (SELECT 1 FROM ok WHERE ok.import_record_id = r.import_record_id AND r.date BETWEEN ok.ws AND ok.we))
SELECT o.import_record_id, count(*) AS n_rows, count(*) FILTER (WHERE o.date < b.ws) AS n_before,
       count(*) FILTER (WHERE o.date > b.we) AS n_after
FROM outside o JOIN b USING (import_record_id) GROUP BY o.import_record_id
"""

AUDIT_REPORT_KEYS_SQL = """
SELECT date, flight_id, time_zone, provider, creative_id, count(*) AS n_rows,
       count(*) FILTER (WHERE is_deleted = false) AS live_rows
FROM delivery_report GROUP BY ALL HAVING count(*) > 1
"""


def audit_delivery_keys(raw: DataFrame) -> DataFrame:
    """Fact keys held by more than one raw row, with their imports and distinct versions.

    Whole rows are grouped first (null equal to null), so each distinct
    version is one row before the per-key counts.
    """
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(*FACT_KEY)
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count_distinct("import_record_id").alias("n_imports"),
            F.count(F.lit(1)).alias("n_versions"),
        )
        .where(F.col("n_rows") > 1)
    )


def audit_report_keys(report: DataFrame) -> DataFrame:
    return (
        report.groupBy("date", "flight_id", "time_zone", "provider", "creative_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("is_deleted") == F.lit(False)).alias("live_rows"),
        )
        .where(F.col("n_rows") > 1)
    )


def duplicate_import_metadata(imports: DataFrame) -> DataFrame:
    return (
        imports.groupBy("import_record_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_set("report_time_zone")).alias("zones"),
            F.bool_or(F.col("report_time_zone").isNull()).alias("null_zone"),
        )
        .where(F.col("n_rows") > 1)
    )


def missing_import_metadata(inputs: DeliveryInputs) -> DataFrame:
    facts = current_facts(inputs.raw_delivery, ["import_record_id", "impressions", "clicks"])
    return (
        facts.join(inputs.import_metadata.select("import_record_id"), "import_record_id", "left_anti")
        .groupBy("import_record_id")
        .agg(
            F.count(F.lit(1)).alias("n_facts"),
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def _placement_days(inputs: DeliveryInputs) -> DataFrame:
    """Current facts summed per placement and day (all imports together)."""
    facts = current_facts(inputs.raw_delivery, ["import_record_id", "impressions"])
    return facts.groupBy("placement_id", "date").agg(
        F.count(F.lit(1)).alias("n_facts"), F.sum("impressions").alias("impressions")
    )


def unmapped_delivery(inputs: DeliveryInputs) -> DataFrame:
    """Facts no active mapping covers, per placement.

    Facts are first summed per placement and day, so the anti join sees one
    row per placement-day however many ads a sitewide placement carries.
    """
    pd_ = _placement_days(inputs).alias("p")
    maps = attributable_mappings(inputs.placement_maps)
    m = maps.alias("m")
    cond = (F.col("p.placement_id") == F.col("m.placement_id")) & covers(
        F.col("p.date"), F.col("m.date_start"), F.col("m.date_end")
    )
    per_placement = (
        pd_.join(m, cond, "left_anti")
        .groupBy("placement_id")
        .agg(
            F.sum("n_facts").alias("n_facts"),
            F.sum("impressions").alias("impressions"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    # A mapping whose range is reversed or open covers no date at all.
    mapped = maps.where("date_start <= date_end").select("placement_id").distinct().withColumn("_mapped", F.lit(True))
    return per_placement.join(mapped, "placement_id", "left").select(
        "placement_id",
        "n_facts",
        "impressions",
        "first_date",
        "last_date",
        F.coalesce(F.col("_mapped"), F.lit(False)).alias("mapped_elsewhere"),
    )


def mapping_fanout(inputs: DeliveryInputs) -> DataFrame:
    pd_ = _placement_days(inputs).alias("p")
    m = attributable_mappings(inputs.placement_maps).alias("m")
    cond = (F.col("p.placement_id") == F.col("m.placement_id")) & covers(
        F.col("p.date"), F.col("m.date_start"), F.col("m.date_end")
    )
    return (
        pd_.join(m, cond)
        .groupBy("p.placement_id", "p.date")
        .agg(
            F.count(F.lit(1)).alias("n_mappings"),
            F.count_distinct("m.li_code").alias("n_line_items"),
            F.count_distinct("m.vendor").alias("n_vendors"),
            F.max("p.n_facts").alias("n_facts"),
        )
        .where(F.col("n_mappings") >= 2)
    )


def flight_code_collisions(maps: DataFrame) -> DataFrame:
    codes = maps.select("li_code").distinct().withColumn("flight_id", flight_from_code(F.col("li_code")))
    return (
        codes.groupBy("flight_id")
        .agg(F.array_sort(F.collect_list("li_code")).alias("codes"))
        .select("flight_id", F.size("codes").cast("bigint").alias("n_codes"), "codes")
        .where(F.col("n_codes") >= 2)
    )


def multi_import_placement_days(inputs: DeliveryInputs) -> DataFrame:
    facts = current_facts(inputs.raw_delivery, ["import_record_id"])
    zones = inputs.import_metadata.select("import_record_id", F.col("report_time_zone").alias("time_zone"))
    fed = facts.select("placement_id", "date", "import_record_id").distinct().join(zones, "import_record_id")
    return (
        fed.groupBy("placement_id", "date", "time_zone")
        .agg(F.array_sort(F.collect_set("import_record_id")).alias("imports"))
        .select("placement_id", "date", "time_zone", F.size("imports").cast("bigint").alias("n_imports"), "imports")
        .where(F.col("n_imports") >= 2)
    )


def unmatchable_vendor_ids(maps: DataFrame) -> DataFrame:
    return maps.where(~is_plain_decimal(F.col("vendor_id")))


def mapping_range_issues(maps: DataFrame, calendar: DataFrame) -> DataFrame:
    last_day = calendar.agg(F.max("report_date")).scalar()
    issue = (
        F.when(F.col("date_start") > F.col("date_end"), "reversed")
        .when(F.col("date_end") > last_day, "open_ended")
    )
    return maps.withColumn("issue", issue).where(F.col("issue").isNotNull())


def restated_delivery(raw: DataFrame) -> DataFrame:
    """Superseded imports per fact key, paired with the import that won.

    One row per (key, import) first (copies collapse), then the winner is the
    greatest import of the key; the window is partitioned by the full fact
    key, so no partition is larger than the loads of one key.
    """
    from pyspark.sql import Window

    versions = raw.groupBy(*FACT_KEY, "import_record_id").agg(F.max("impressions").alias("impressions"))
    w = Window.partitionBy(*FACT_KEY)
    ranked = versions.select(
        "import_record_id",
        "impressions",
        F.max("import_record_id").over(w).alias("new_import_record_id"),
        F.max_by("impressions", "import_record_id").over(w).alias("new_impressions"),
    )
    return (
        ranked.where(F.col("import_record_id") != F.col("new_import_record_id"))
        .groupBy(F.col("import_record_id").alias("old_import_record_id"), "new_import_record_id")
        .agg(
            F.count(F.lit(1)).alias("n_keys"),
            F.sum("impressions").alias("old_impressions"),
            F.sum("new_impressions").alias("new_impressions"),
        )
    )


def import_windows(imports: DataFrame) -> DataFrame:
    """Import windows read from ISO date text; text that is not such a date gives no window."""
    iso = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

    def as_date(c: str):
        return F.when(F.col(c).rlike(iso), F.try_to_date(F.col(c), "yyyy-MM-dd"))

    return (
        imports.select("import_record_id", as_date("start_date").alias("ws"), as_date("end_date").alias("we"))
        .where(F.col("ws").isNotNull() & F.col("we").isNotNull())
    )


def out_of_window_delivery(raw: DataFrame, imports: DataFrame) -> DataFrame:
    """Raw rows dated outside every window of their import.

    Rows are counted per import and day first; only those counts meet the
    import's few registered windows.
    """
    per_day = raw.groupBy("import_record_id", "date").agg(F.count(F.lit(1)).alias("c"))
    wins = import_windows(imports)
    tested = (
        per_day.join(wins, "import_record_id")
        .groupBy("import_record_id", "date", "c")
        .agg(
            F.bool_or(covers(F.col("date"), F.col("ws"), F.col("we"))).alias("inside"),
            F.min("ws").alias("ws"),
            F.max("we").alias("we"),
        )
        .where(~F.col("inside"))
    )
    return tested.groupBy("import_record_id").agg(
        F.sum("c").alias("n_rows"),
        F.sum(F.when(F.col("date") < F.col("ws"), F.col("c")).otherwise(0)).alias("n_before"),
        F.sum(F.when(F.col("date") > F.col("we"), F.col("c")).otherwise(0)).alias("n_after"),
    )



OUT_OF_PLACEMENT_RUN_DELIVERY_SQL = f"""
SELECT placement_id, count(*) AS n_facts,
       count(*) FILTER (WHERE date < placement_start_date) AS n_before,
       count(*) FILTER (WHERE date > placement_end_date) AS n_after,
       sum(impressions)::BIGINT AS impressions
FROM ({CURRENT_FACTS_SQL}) f
WHERE date < placement_start_date OR date > placement_end_date
GROUP BY placement_id
"""

TIME_ZONE_LABEL_ISSUES_SQL = """
SELECT report_time_zone,
       CASE WHEN report_time_zone IS NULL THEN 'null'
            WHEN report_time_zone <> trim(report_time_zone, E' \\t\\n\\r') THEN 'padded'
            WHEN report_time_zone = 'Unknown/Local' THEN 'unknown'
            ELSE 'lower_case' END AS issue,
       count(*) AS n_registrations, count(DISTINCT import_record_id) AS n_imports
FROM import_metadata
WHERE report_time_zone IS NULL OR report_time_zone <> trim(report_time_zone, E' \\t\\n\\r')
   OR report_time_zone = 'Unknown/Local'
   OR (report_time_zone = lower(report_time_zone) AND regexp_matches(report_time_zone, '[a-z]'))
GROUP BY report_time_zone
"""


def out_of_placement_run_delivery(raw: DataFrame) -> DataFrame:
    """Current facts dated before their placement's start or after its end, per placement.

    Such rows are still attributed when a mapping covers the day; the audit
    shows how much delivery falls outside the booked run. Null run dates never
    count as outside.
    """
    facts = current_facts(
        raw, ["import_record_id", "placement_start_date", "placement_end_date", "impressions"]
    )
    before = F.col("date") < F.col("placement_start_date")
    after = F.col("date") > F.col("placement_end_date")
    return (
        facts.where(before | after)
        .groupBy("placement_id")
        .agg(
            F.count(F.lit(1)).alias("n_facts"),
            F.count_if(before).alias("n_before"),
            F.count_if(after).alias("n_after"),
            F.sum("impressions").alias("impressions"),
        )
    )


def time_zone_label_issues(imports: DataFrame) -> DataFrame:
    """Zone labels that split one zone's report rows: null, padded, unknown or lower-case labels.

    The zone is an opaque grouping label, so 'Europe/London ' and
    'europe/london' report apart from 'Europe/London'.
    """
    tz = F.col("report_time_zone")
    padded = tz != F.trim(tz, F.lit(" \t\n\r"))
    lower = (tz == F.lower(tz)) & tz.rlike("[a-z]")
    issue = (
        F.when(tz.isNull(), "null")
        .when(padded, "padded")
        .when(tz == "Unknown/Local", "unknown")
        .when(lower, "lower_case")
    )
    return (
        imports.withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .groupBy("report_time_zone", "issue")
        .agg(F.count(F.lit(1)).alias("n_registrations"), F.count_distinct("import_record_id").alias("n_imports"))
    )
