"""What becomes of all current delivery: reported by creative, by flight, or missing, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightledger.functions.columns import covers, placement_id_of
from flightledger.operators.attribution import (
    CURRENT_FACTS_SQL, FALLBACK_PLACEMENT_DAYS_SQL, attributable_mappings, fallback_placement_days,
)
from flightledger.operators.conflicts import drop_withheld
from flightledger.operators.facts import current_facts, placement_day_totals
from flightledger.session import cut_lineage
from flightledger.sources.tables import DeliveryInputs

DELIVERY_ACCOUNTING_SQL = f"""
WITH f AS ({CURRENT_FACTS_SQL}),
registered AS (SELECT import_record_id, count(*) AS times FROM import_metadata GROUP BY import_record_id),
mapped AS (
  SELECT d.placement_id, d.date, count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM alignment_conflicts c WHERE c.li_code = m.li_code AND d.date BETWEEN c.date_start AND c.date_end
         )) AS times
  FROM (SELECT DISTINCT placement_id, date FROM f) d
  JOIN placement_maps m ON m.is_deleted = false AND m.vendor_id = CAST(d.placement_id AS VARCHAR)
   AND d.date BETWEEN m.date_start AND m.date_end
  GROUP BY d.placement_id, d.date),
fallback AS (SELECT vendor_id, report_date, count(*) AS times FROM ({FALLBACK_PLACEMENT_DAYS_SQL}) GROUP BY vendor_id, report_date),
fates AS (
  SELECT f.date, f.impressions, f.clicks,
         coalesce(r.times * (coalesce(m.times, 0) + coalesce(b.times, 0)), 0) AS times,
         CASE WHEN r.times IS NULL THEN 'unregistered' WHEN m.times IS NULL THEN 'unmapped'
              WHEN m.times > 0 THEN 'creative' WHEN b.times > 0 THEN 'flight' ELSE 'withheld' END AS fate
  FROM f LEFT JOIN registered r ON r.import_record_id = f.import_record_id
  LEFT JOIN mapped m ON m.placement_id = f.placement_id AND m.date = f.date
  LEFT JOIN fallback b ON b.vendor_id = CAST(f.placement_id AS VARCHAR) AND b.report_date = f.date)
SELECT date, fate, count(*) AS n_facts,
       coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicks,
       coalesce(sum(impressions * times), 0)::BIGINT AS reported_impressions,
       coalesce(sum(clicks * times), 0)::BIGINT AS reported_clicks
FROM fates GROUP BY date, fate
"""


def _times_reported(inputs: DeliveryInputs, days: DataFrame) -> DataFrame:
    """Per mapped placement and day, how often a fact counts in creative rows and in flight-level rows."""
    d, m = days.alias("d"), attributable_mappings(inputs.placement_maps).alias("m")
    valid = (F.col("d.placement_id") == F.col("m.placement_id")) & covers(F.col("d.date"), F.col("m.date_start"), F.col("m.date_end"))
    day = ["placement_id", "date"]
    matches = d.join(m, valid).groupBy("d.placement_id", "d.date", "m.li_code").agg(F.count("*").alias("n"))
    none = F.lit(0).cast("long")
    mapped = matches.select(*day, none.alias("by_creative"), none.alias("by_flight"))
    creative = drop_withheld(matches, inputs.alignment_conflicts).select(*day, F.col("n").alias("by_creative"), none.alias("by_flight"))
    fallback = fallback_placement_days(inputs).select(
        placement_id_of(F.col("vendor_id")).alias("placement_id"), F.col("report_date").alias("date"),
        none.alias("by_creative"), F.lit(1).cast("long").alias("by_flight"),
    )
    ways = mapped.unionByName(creative).unionByName(fallback)
    return ways.groupBy(*day).agg(F.sum("by_creative").alias("by_creative"), F.sum("by_flight").alias("by_flight"))


def delivery_accounting(inputs: DeliveryInputs) -> DataFrame:
    """Facts and measures per day and fate, and what the facts of each fate add to the report.

    All current facts of one placement, day and import share their fate, so
    only their totals meet mappings and conflicts. A fact can count several
    times in the report: once per mapping and per registration of its import.
    """
    facts = current_facts(inputs.raw_delivery, ["import_record_id", "impressions", "clicks"])
    totals = cut_lineage(placement_day_totals(facts))
    registered = inputs.import_metadata.groupBy("import_record_id").agg(F.count("*").alias("registrations"))
    ways = _times_reported(inputs, totals.select("placement_id", "date").distinct())
    fate = (
        F.when(F.col("registrations").isNull(), "unregistered")
        .when(F.col("by_creative").isNull(), "unmapped")
        .when(F.col("by_creative") > 0, "creative")
        .when(F.col("by_flight") > 0, "flight")
        .otherwise("withheld")
    )
    times = F.col("registrations") * (F.col("by_creative") + F.col("by_flight"))
    total = lambda value, name: F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name)
    return (
        totals.join(registered, "import_record_id", "left")
        .join(ways, ["placement_id", "date"], "left")
        .groupBy("date", fate.alias("fate"))
        .agg(
            total(F.col("n_facts"), "n_facts"), total(F.col("impressions"), "impressions"), total(F.col("clicks"), "clicks"),
            total(F.col("impressions") * times, "reported_impressions"), total(F.col("clicks") * times, "reported_clicks"),
        )
    )
