"""Date-range operators: calendar expansion, envelopes and generated calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightledger.functions.columns import id_text, is_active

CALENDAR_MAPPING_DAYS_SQL = """
SELECT m.li_code, m.creative_rtb_id, m.date_start, m.date_end, m.vendor, m.vendor_id, k.report_date
FROM placement_maps m JOIN report_calendar k ON k.report_date BETWEEN m.date_start AND m.date_end
WHERE m.is_deleted = false
"""

MAPPING_ENVELOPE_SQL = """
SELECT li_code, vendor_id, min(date_start) AS min_date, max(date_end) AS max_date
FROM placement_maps GROUP BY li_code, vendor_id
"""

IMPORT_ENVELOPE_SQL = """
SELECT import_record_id, CAST(placement_id AS VARCHAR) AS vendor_id, min(date) AS min_date, max(date) AS max_date
FROM raw_delivery GROUP BY import_record_id, placement_id
"""

REPORT_CALENDAR_GAPS_SQL = """
SELECT d::DATE AS report_date
FROM (SELECT unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY)) AS d FROM report_calendar)
WHERE d::DATE NOT IN (SELECT report_date FROM report_calendar)
"""

DATE_SPINE_SQL = """
SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS report_date FROM raw_delivery
"""


def covered_days(ranges: DataFrame, calendar: DataFrame, start: str = "date_start", end: str = "date_end") -> DataFrame:
    """``ranges`` with a row for each ``report_date`` of the calendar that they cover.

    Ranges are cut to the calendar's first and last day, spelled out day by day
    and joined on the day, so an end in 2099 costs no more than the calendar's.
    Reversed ranges and ones with a null bound cover nothing.
    """
    first, last = (calendar.agg(of("report_date")).scalar() for of in (F.min, F.max))
    reaches = (F.col(start) <= F.col(end)) & (F.col(start) <= last) & (F.col(end) >= first)
    days = F.sequence(F.greatest(F.col(start), first), F.least(F.col(end), last))
    spelled = ranges.withColumn("report_date", F.explode(F.when(reaches, days).otherwise(F.array().cast("array<date>"))))
    return spelled.join(calendar.select("report_date"), "report_date")


def calendar_mapping_days(maps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each active mapping expanded to the calendar days it covers."""
    return covered_days(maps.where(is_active(maps.is_deleted)), calendar).select(
        "li_code", "creative_rtb_id", "date_start", "date_end", "vendor", "vendor_id", "report_date"
    )


def mapping_envelope(maps: DataFrame) -> DataFrame:
    """Earliest start and latest end per line item and placement, deleted mappings included."""
    return maps.groupBy("li_code", "vendor_id").agg(
        F.min("date_start").alias("min_date"), F.max("date_end").alias("max_date")
    )


def import_envelope(raw: DataFrame) -> DataFrame:
    """First and last delivery day per import and placement."""
    return raw.groupBy("import_record_id", "placement_id").agg(
        F.min("date").alias("min_date"), F.max("date").alias("max_date")
    ).select("import_record_id", id_text(F.col("placement_id")).alias("vendor_id"), "min_date", "max_date")


def days_between(first: F.Column, last: F.Column) -> F.Column:
    return F.explode(F.sequence(first, last))


def date_spine(raw: DataFrame) -> DataFrame:
    """Every day from the first to the last delivery date, no gaps and no repeats."""
    bounds = raw.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).where(F.col("lo").isNotNull())
    return bounds.select(days_between(F.col("lo"), F.col("hi")).alias("report_date"))


def report_calendar_gaps(calendar: DataFrame) -> DataFrame:
    """Days strictly between the first and last calendar date that the calendar lacks."""
    bounds = calendar.agg(F.min("report_date").alias("lo"), F.max("report_date").alias("hi")).where(
        F.col("lo").isNotNull()
    )
    spine = bounds.select(days_between(F.col("lo"), F.col("hi")).alias("report_date"))
    return spine.join(calendar.select("report_date"), "report_date", "left_anti")
