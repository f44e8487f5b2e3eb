"""Summaries of the report table as it stands, and approximate pacing statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightledger import OWNED_PROVIDER
from flightledger.functions.columns import covers, flight_from_code, is_owned
from flightledger.operators.attribution import attributable_mappings, expected_delivery, placement_day_zone_totals
from flightledger.operators.conflicts import drop_withheld
from flightledger.sources.tables import DeliveryInputs

REPORT_DAILY_TOTALS_SQL = """
SELECT date, provider, time_zone, count(*) AS n_rows, sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks
FROM delivery_report WHERE is_deleted = false GROUP BY date, provider, time_zone
"""

FLIGHT_TOTALS_LIVE_SQL = """
SELECT flight_id, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       min(date) AS first_date, max(date) AS last_date, count(DISTINCT creative_id) AS n_creatives,
       count(*) FILTER (WHERE creative_id IS NULL) AS flight_level_rows
FROM delivery_report WHERE provider = 'doubleclick' AND is_deleted = false GROUP BY flight_id
"""

REPORT_PROVIDER_SPLIT_SQL = """
SELECT provider, coalesce(provider = 'doubleclick', false) AS owned, count(*) AS n_rows,
       count(*) FILTER (WHERE is_deleted = false) AS live_rows,
       count(*) FILTER (WHERE is_deleted = true) AS tombstones,
       count(*) FILTER (WHERE is_deleted IS NULL) AS unknown_flag
FROM delivery_report GROUP BY provider
"""


def report_daily_totals(report: DataFrame) -> DataFrame:
    live = report.where(F.col("is_deleted") == F.lit(False))
    return live.groupBy("date", "provider", "time_zone").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
    )


def flight_totals_live(report: DataFrame, owned: str = OWNED_PROVIDER) -> DataFrame:
    live = report.where(is_owned(F.col("provider"), owned) & (F.col("is_deleted") == F.lit(False)))
    return live.groupBy("flight_id").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("creative_id").alias("n_creatives"),
        F.count_if(F.col("creative_id").isNull()).alias("flight_level_rows"),
    )


def report_provider_split(report: DataFrame, owned: str = OWNED_PROVIDER) -> DataFrame:
    return report.groupBy("provider").agg(
        F.first(is_owned(F.col("provider"), owned)).alias("owned"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("is_deleted") == F.lit(False)).alias("live_rows"),
        F.count_if(F.col("is_deleted") == F.lit(True)).alias("tombstones"),
        F.count_if(F.col("is_deleted").isNull()).alias("unknown_flag"),
    )


def approx_placements_per_flight(inputs: DeliveryInputs) -> DataFrame:
    """Distinct placements per flight among surviving creative matches.

    The conflict test needs each placement-day of a line item once anyway, so
    the count that follows is exact at no further cost worth saving by an estimate.
    """
    totals = placement_day_zone_totals(inputs).alias("t")
    maps = attributable_mappings(inputs.placement_maps).alias("m")
    cond = (F.col("t.placement_id") == F.col("m.placement_id")) & covers(
        F.col("t.date"), F.col("m.date_start"), F.col("m.date_end")
    )
    used = totals.join(maps, cond).select("t.date", "m.li_code", "t.placement_id").distinct()
    kept = drop_withheld(used, inputs.alignment_conflicts)
    placements = kept.select(flight_from_code(F.col("li_code")).alias("flight_id"), "placement_id").distinct()
    return placements.groupBy("flight_id").agg(F.count("*").cast("double").alias("approx_placements"))


def approx_daily_impression_quantiles(inputs: DeliveryInputs, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of each flight's daily expected impressions.

    ``percentile_approx`` keeps a bounded quantile summary per flight; its
    rank error is at most ``n_days / accuracy``.
    """
    daily = (
        expected_delivery(inputs)
        .groupBy("flight_id", "date")
        .agg(F.sum("impressions").alias("v"))
        .where(F.col("v").isNotNull())
    )
    return daily.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.percentile_approx("v", 0.5, accuracy).alias("p50"),
        F.percentile_approx("v", 0.95, accuracy).alias("p95"),
    )
