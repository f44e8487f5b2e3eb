"""Deriving the conflict table from the placement mappings.

Two active mappings of one placement clash on the days both cover when they
name different line items, or different creatives of one line item. Mappings
are never paired with each other: each one is compared with the merged days of
another line item, or with the days on which its own line item has several
creatives, so a placement with many mappings stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightledger.operators.attribution import active_mappings
from flightledger.session import cut_lineage

PLACEMENT = ["vendor", "vendor_id"]
PAIR = ["li_code", "li_code_2", "vendor"]

DERIVE_ALIGNMENT_CONFLICTS_SQL = """
WITH m AS (SELECT * FROM placement_maps WHERE is_deleted = false AND date_start <= date_end),
clashes AS (
  SELECT a.li_code, b.li_code AS li_code_2, a.vendor, a.vendor_id, a.creative_rtb_id AS one, b.creative_rtb_id AS other,
         greatest(a.date_start, b.date_start) AS s, least(a.date_end, b.date_end) AS e
  FROM m a JOIN m b ON a.vendor = b.vendor AND a.vendor_id = b.vendor_id
   AND a.date_start <= b.date_end AND b.date_start <= a.date_end
   AND (a.li_code <> b.li_code OR a.creative_rtb_id <> b.creative_rtb_id)),
marked AS (
  SELECT *, coalesce(s > max(e) OVER (PARTITION BY li_code, li_code_2, vendor ORDER BY s, e, vendor_id, one, other
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1, true) AS begins FROM clashes),
runs AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY li_code, li_code_2, vendor ORDER BY s, e, vendor_id, one, other
                                   ROWS UNBOUNDED PRECEDING) AS run FROM marked)
SELECT li_code, li_code_2, vendor, min(s) AS date_start, max(e) AS date_end,
       list_sort(list_distinct(list_concat(list(one), list(other)))) AS creative_ids,
       list_sort(list_distinct(list(vendor_id))) AS vendor_ids
FROM runs GROUP BY li_code, li_code_2, vendor, run
"""


def merged_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """The longest unbroken runs of days that ``date_start`` to ``date_end`` cover, per ``keys``.

    Ranges are first reduced to one per start day, so a window never holds
    more rows of a key than there are days.
    """
    starts = ranges.groupBy(*keys, "date_start").agg(F.max("date_end").alias("date_end"))
    order = Window.partitionBy(*keys).orderBy("date_start")
    reached = F.max("date_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("date_start") > F.date_add(reached, 1), F.lit(True))
    numbered = starts.withColumn("_begins", begins.cast("int")).withColumn("_run", F.sum("_begins").over(order))
    runs = numbered.groupBy(*keys, "_run").agg(F.min("date_start").alias("date_start"), F.max("date_end").alias("date_end"))
    return runs.drop("_run")


def _rotation_days(maps: DataFrame) -> DataFrame:
    """Runs of days on which a line item has two or more creatives on one placement."""
    keys = [*PLACEMENT, "li_code"]
    creatives = merged_ranges(maps, [*keys, "creative_rtb_id"])
    starts = creatives.select(*keys, F.col("date_start").alias("day"), F.lit(1).alias("change"))
    ends = creatives.select(*keys, F.date_add("date_end", 1).alias("day"), F.lit(-1).alias("change"))
    changes = starts.unionByName(ends).groupBy(*keys, "day").agg(F.sum("change").alias("change"))
    order = Window.partitionBy(*keys).orderBy("day")
    counted = changes.select(
        *keys, F.col("day").alias("date_start"), F.date_sub(F.lead("day").over(order), 1).alias("date_end"),
        F.sum("change").over(order).alias("creatives"),
    )
    return merged_ranges(counted.where("creatives > 1"), keys)


def _shared_days(maps: DataFrame, runs: DataFrame, same_code: bool) -> DataFrame:
    """The part of each mapping that lies within ``runs`` of the same placement."""
    m, r = maps.alias("m"), runs.alias("r")
    codes = F.col("m.li_code") == F.col("r.li_code")
    cond = (
        (F.col("m.vendor") == F.col("r.vendor")) & (F.col("m.vendor_id") == F.col("r.vendor_id"))
        & (codes if same_code else ~codes)
        & (F.col("m.date_start") <= F.col("r.date_end")) & (F.col("r.date_start") <= F.col("m.date_end"))
    )
    return m.join(r, cond).select(
        "m.li_code", F.col("r.li_code").alias("li_code_2"), "m.vendor", "m.vendor_id", "m.creative_rtb_id",
        F.greatest("m.date_start", "r.date_start").alias("date_start"), F.least("m.date_end", "r.date_end").alias("date_end"),
    )


def derive_alignment_conflicts(maps: DataFrame) -> DataFrame:
    """One row per pair of line items, vendor and unbroken run of days on which mappings of the two clash.

    A line item can clash with itself. A clash of two line items gives a row
    from each side. Mappings that are deleted or have a reversed range take no
    part.
    """
    maps = active_mappings(maps).where("date_start <= date_end")
    cross = _shared_days(maps, merged_ranges(maps, [*PLACEMENT, "li_code"]), same_code=False)
    turned = {"li_code": F.col("li_code_2"), "li_code_2": F.col("li_code")}
    from_other_side = cross.withColumns(turned)
    own = _shared_days(maps, _rotation_days(maps), same_code=True)
    pieces = cut_lineage(cross.unionByName(from_other_side).unionByName(own))
    runs = merged_ranges(pieces, PAIR)
    p = pieces.withColumnsRenamed({"date_start": "_start", "date_end": "_end"})
    return (
        p.join(runs, PAIR)
        .where(F.col("_start").between(F.col("date_start"), F.col("date_end")))
        .groupBy(*PAIR, "date_start", "date_end")
        .agg(
            F.array_sort(F.collect_set("creative_rtb_id")).alias("creative_ids"),
            F.array_sort(F.collect_set("vendor_id")).alias("vendor_ids"),
        )
    )
