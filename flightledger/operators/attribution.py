"""Attribution of current delivery facts to line items, creatives and time zones.

``creative_attribution`` gives daily totals per line item and creative on the
days no conflict of the line item covers; ``flight_fallback`` gives flight-level
totals (creative null) on self-conflict days of line items whose conflicts are
all self conflicts; ``expected_delivery`` is their union, everything a refresh
would write.

Plan shape: raw rows are deduped to current facts, summed per placement, day
and import, given the import's time zones, and only then joined to the
mappings. The fan-out joins therefore run on placement-day totals, not on
ad-level rows, which removes the skew of sitewide placements with hundreds of
ads. With ``by_import=True`` the import id stays in every grouping key, which
yields the rows an import-scoped refresh writes for each import at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightledger.functions.columns import covers, flight_from_code, id_text, is_active, placement_id_of
from flightledger.operators.conflicts import drop_withheld, fallback_codes, keep_withheld, self_conflicts
from flightledger.operators.facts import current_facts, facts_of_imports, placement_day_totals
from flightledger.operators.temporal import covered_days
from flightledger.sources.tables import DeliveryInputs

CURRENT_FACTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ad_id, placement_id, campaign_id, date
                               ORDER BY import_record_id DESC) AS rn
  FROM raw_delivery) WHERE rn = 1
"""

ACTIVE_MAPPINGS_SQL = "SELECT * FROM placement_maps WHERE is_deleted = false"


def matches_sql(facts: str) -> str:
    """SQL for every (fact, active mapping, import registration) match; ``facts`` is a query."""
    return f"""
WITH facts AS ({facts}),
maps AS (SELECT * FROM placement_maps WHERE is_deleted = false)
SELECT f.*, m.li_code, m.creative_rtb_id, m.vendor, m.date_start, m.date_end, i.report_time_zone AS time_zone
FROM facts f
JOIN maps m ON m.vendor_id = CAST(f.placement_id AS VARCHAR) AND f.date BETWEEN m.date_start AND m.date_end
JOIN import_metadata i ON i.import_record_id = f.import_record_id
"""


def creative_attribution_sql(facts: str, by_import: bool = False) -> str:
    extra = ", import_record_id" if by_import else ""
    return f"""
WITH matches AS ({matches_sql(facts)})
SELECT date, li_code, substr(li_code, 4) AS flight_id, CAST(creative_rtb_id AS VARCHAR) AS creative_id,
       time_zone, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks{extra}
FROM matches x
WHERE NOT EXISTS (SELECT 1 FROM alignment_conflicts c
                  WHERE c.li_code = x.li_code AND x.date BETWEEN c.date_start AND c.date_end)
GROUP BY date, li_code, creative_rtb_id, time_zone{extra}
"""


FALLBACK_PLACEMENT_DAYS_SQL = """
WITH cross_codes AS (
  SELECT li_code FROM alignment_conflicts
  WHERE li_code IS NOT NULL AND li_code_2 IS NOT NULL AND li_code <> li_code_2),
self_days AS (
  SELECT DISTINCT c.li_code, k.report_date
  FROM alignment_conflicts c JOIN report_calendar k ON k.report_date BETWEEN c.date_start AND c.date_end
  WHERE c.li_code = c.li_code_2 AND c.li_code NOT IN (SELECT li_code FROM cross_codes))
SELECT DISTINCT m.vendor_id, d.report_date, m.li_code, m.vendor
FROM placement_maps m JOIN self_days d
  ON d.li_code = m.li_code AND d.report_date BETWEEN m.date_start AND m.date_end
WHERE m.is_deleted = false
"""


def flight_fallback_sql(facts: str, by_import: bool = False) -> str:
    extra = ", f.import_record_id" if by_import else ""
    return f"""
WITH facts AS ({facts}), days AS ({FALLBACK_PLACEMENT_DAYS_SQL})
SELECT f.date, d.li_code, substr(d.li_code, 4) AS flight_id, CAST(NULL AS VARCHAR) AS creative_id,
       i.report_time_zone AS time_zone, sum(f.impressions)::BIGINT AS impressions,
       sum(f.clicks)::BIGINT AS clicks{extra}
FROM facts f
JOIN days d ON d.vendor_id = CAST(f.placement_id AS VARCHAR) AND d.report_date = f.date
JOIN import_metadata i ON i.import_record_id = f.import_record_id
GROUP BY f.date, d.li_code, i.report_time_zone{extra}
"""


def expected_delivery_sql(facts: str, by_import: bool = False) -> str:
    return f"""
({creative_attribution_sql(facts, by_import)}) UNION ALL ({flight_fallback_sql(facts, by_import)})
"""


CREATIVE_ATTRIBUTION_SQL = creative_attribution_sql(CURRENT_FACTS_SQL)
FLIGHT_FALLBACK_SQL = flight_fallback_sql(CURRENT_FACTS_SQL)
EXPECTED_DELIVERY_SQL = expected_delivery_sql(CURRENT_FACTS_SQL)

TEMPORAL_MAPPING_JOIN_SQL = f"""
WITH facts AS ({CURRENT_FACTS_SQL})
SELECT f.import_record_id, f.ad_id, f.placement_id, f.campaign_id, f.date, f.impressions, f.clicks,
       m.li_code, m.creative_rtb_id, m.vendor, m.date_start, m.date_end
FROM facts f JOIN placement_maps m
  ON m.vendor_id = CAST(f.placement_id AS VARCHAR) AND f.date BETWEEN m.date_start AND m.date_end
WHERE m.is_deleted = false
"""

LINE_ITEM_DAILY_CREATIVE_SQL = f"""
SELECT * FROM ({CREATIVE_ATTRIBUTION_SQL}) WHERE li_code = 'LI-999001' ORDER BY date DESC
"""

EXPECTED_FLIGHT_DAY_TOTALS_SQL = f"""
SELECT date, flight_id, time_zone, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       count(*) AS n_rows
FROM ({EXPECTED_DELIVERY_SQL}) GROUP BY date, flight_id, time_zone
"""


def active_mappings(maps: DataFrame) -> DataFrame:
    """Mappings in force: ``is_deleted`` false; true and null are left out."""
    return maps.where(is_active(maps.is_deleted))


def attributable_mappings(maps: DataFrame) -> DataFrame:
    """Active mappings whose ``vendor_id`` is the exact text of an integer placement id."""
    return active_mappings(maps).withColumn("placement_id", placement_id_of(F.col("vendor_id"))).where(
        F.col("placement_id").isNotNull()
    )


def _by_import(by_import: bool) -> list[str]:
    return ["import_record_id"] if by_import else []


def placement_day_zone_totals(inputs: DeliveryInputs) -> DataFrame:
    """Current-fact totals per placement, day and import, one row per time zone of the import.

    An import without metadata drops out; an import registered twice counts
    once per registration, as the report has always done.
    """
    facts = current_facts(inputs.raw_delivery, ["import_record_id", "impressions", "clicks"])
    facts = facts_of_imports(facts, inputs.fact_imports)
    zones = inputs.import_metadata.select("import_record_id", F.col("report_time_zone").alias("time_zone"))
    return placement_day_totals(facts).join(zones, "import_record_id")


def _with_report_columns(df: DataFrame, creative: F.Column, by_import: bool) -> DataFrame:
    return df.select(
        "date",
        "li_code",
        flight_from_code(F.col("li_code")).alias("flight_id"),
        creative.alias("creative_id"),
        "time_zone",
        "impressions",
        "clicks",
        *_by_import(by_import),
    )


def creative_attribution(inputs: DeliveryInputs, by_import: bool = False) -> DataFrame:
    """Daily totals per line item, creative and time zone on conflict-free days.

    A fact counts once per active mapping valid on its day (not an as-of
    join). Conflicts only depend on ``(li_code, date)``, both grouping keys, so
    the anti join runs after the aggregate, on far fewer rows.
    """
    totals = placement_day_zone_totals(inputs).alias("t")
    maps = attributable_mappings(inputs.placement_maps).alias("m")
    cond = (F.col("t.placement_id") == F.col("m.placement_id")) & covers(
        F.col("t.date"), F.col("m.date_start"), F.col("m.date_end")
    )
    keys = ["date", "li_code", "creative_rtb_id", "time_zone", *_by_import(by_import)]
    sums = (
        totals.join(maps, cond)
        .select("t.date", "m.li_code", "m.creative_rtb_id", "t.time_zone", "t.import_record_id", "t.impressions", "t.clicks")
        .groupBy(*keys)
        .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    )
    kept = drop_withheld(sums, inputs.alignment_conflicts)
    return _with_report_columns(kept, id_text(F.col("creative_rtb_id")), by_import)


def conflict_withheld_delivery(inputs: DeliveryInputs) -> DataFrame:
    """The matches creative attribution drops because a conflict covers their day."""
    totals = placement_day_zone_totals(inputs).alias("t")
    maps = attributable_mappings(inputs.placement_maps).alias("m")
    cond = (F.col("t.placement_id") == F.col("m.placement_id")) & covers(
        F.col("t.date"), F.col("m.date_start"), F.col("m.date_end")
    )
    sums = (
        totals.join(maps, cond)
        .select("t.date", "m.li_code", "t.time_zone", "t.n_facts", "t.impressions", "t.clicks")
        .groupBy("date", "li_code", "time_zone")
        .agg(
            F.sum("n_facts").alias("matches"),
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
        )
    )
    return keep_withheld(sums, inputs.alignment_conflicts).select(
        "date", "li_code", "time_zone", "matches", "impressions", "clicks"
    )


def self_conflict_days(conflicts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct ``(li_code, report_date)`` inside a self conflict of a fallback line item."""
    ranges = self_conflicts(conflicts).join(fallback_codes(conflicts), "li_code", "left_semi")
    return covered_days(ranges, calendar).select("li_code", "report_date").distinct()


def fallback_placement_days(inputs: DeliveryInputs) -> DataFrame:
    """Distinct ``(vendor_id, report_date, li_code, vendor)`` eligible for fallback rows.

    Distinct on purpose: a placement shared by several creatives of the line
    item counts once per vendor, not once per mapping.
    """
    days = self_conflict_days(inputs.alignment_conflicts, inputs.report_calendar).alias("d")
    maps = active_mappings(inputs.placement_maps).alias("m")
    cond = (F.col("m.li_code") == F.col("d.li_code")) & covers(
        F.col("d.report_date"), F.col("m.date_start"), F.col("m.date_end")
    )
    return maps.join(days, cond).select("m.vendor_id", "d.report_date", "m.li_code", "m.vendor").distinct()


def flight_fallback(inputs: DeliveryInputs, by_import: bool = False) -> DataFrame:
    """Flight-level daily totals, creative null, on self-conflict days of fallback line items."""
    days = fallback_placement_days(inputs).withColumn("placement_id", placement_id_of(F.col("vendor_id"))).alias("d")
    totals = placement_day_zone_totals(inputs).alias("t")
    cond = (F.col("t.placement_id") == F.col("d.placement_id")) & (F.col("t.date") == F.col("d.report_date"))
    keys = ["date", "li_code", "time_zone", *_by_import(by_import)]
    sums = (
        totals.join(days, cond)
        .select("t.date", "d.li_code", "t.time_zone", "t.import_record_id", "t.impressions", "t.clicks")
        .groupBy(*keys)
        .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    )
    return _with_report_columns(sums, F.lit(None).cast("string"), by_import)


def expected_delivery(inputs: DeliveryInputs, by_import: bool = False) -> DataFrame:
    """Creative rows plus fallback rows: everything a refresh of these inputs writes.

    The two parts never share a ``(date, li_code)``: creative rows only exist
    on days no conflict covers, fallback rows only on self-conflict days.
    """
    return creative_attribution(inputs, by_import).unionByName(flight_fallback(inputs, by_import))


def temporal_mapping_join(inputs: DeliveryInputs) -> DataFrame:
    """Every current fact paired with every active mapping valid on its day.

    Facts and mappings meet by placement and month, so a placement's delivery is
    spread over as many tasks as it has months. Mappings are cut to the delivery period first.
    """
    raw = inputs.raw_delivery
    facts = current_facts(raw, ["import_record_id", "impressions", "clicks"])
    month = lambda day: F.year(day) * 12 + F.month(day)
    first, last = (raw.agg(of("date")).scalar() for of in (F.min, F.max))
    reaches = (F.col("date_start") <= F.col("date_end")) & (F.col("date_start") <= last) & (F.col("date_end") >= first)
    months = F.sequence(month(F.greatest("date_start", first)), month(F.least("date_end", last)))
    maps = attributable_mappings(inputs.placement_maps)
    maps = maps.withColumn("month", F.explode(F.when(reaches, months).otherwise(F.array().cast("array<int>")))).alias("m")
    facts = facts.withColumn("month", month(F.col("date"))).alias("f")
    cond = (F.col("f.placement_id") == F.col("m.placement_id")) & (F.col("f.month") == F.col("m.month")) & covers(
        F.col("f.date"), F.col("m.date_start"), F.col("m.date_end")
    )
    return facts.join(maps, cond).select(
        "f.import_record_id", "f.ad_id", "f.placement_id", "f.campaign_id", "f.date", "f.impressions",
        "f.clicks", "m.li_code", "m.creative_rtb_id", "m.vendor", "m.date_start", "m.date_end",
    )


def line_item_daily_creative(inputs: DeliveryInputs, li_code: str) -> DataFrame:
    """Creative rows of one line item, newest day first.

    The code filter reaches the mapping scan, and facts are cut to that line
    item's placements before they are deduped.
    """
    from flightledger.plans.scope import scope_to_line_item

    return creative_attribution(scope_to_line_item(inputs, li_code)).orderBy(F.col("date").desc())


def expected_flight_day_totals(inputs: DeliveryInputs) -> DataFrame:
    return (
        expected_delivery(inputs)
        .groupBy("date", "flight_id", "time_zone")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


CONFLICT_WITHHELD_DELIVERY_SQL = f"""
WITH matches AS ({matches_sql(CURRENT_FACTS_SQL)})
SELECT date, li_code, time_zone, count(*) AS matches, sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks
FROM matches x
WHERE EXISTS (SELECT 1 FROM alignment_conflicts c
              WHERE c.li_code = x.li_code AND x.date BETWEEN c.date_start AND c.date_end)
GROUP BY date, li_code, time_zone
"""
