"""What a change of delivery facts changes in the attributed report rows.

With mappings, conflicts and imports fixed, every attributed sum is linear in
the facts: taking a superseded fact out and putting its successor in changes
the sums by the difference of what the two contribute. So a change is a set of
facts with a sign, and what it does to the report is their attribution, summed
with that sign. Beside the measures, each row counts its facts and its non-null
measures, which tell when a row disappears and when a sum is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightledger.functions.columns import covers, flight_from_code, id_text, placement_id_of
from flightledger.operators.attribution import attributable_mappings, fallback_placement_days
from flightledger.operators.conflicts import drop_withheld
from flightledger.sources.schemas import FACT_KEY
from flightledger.sources.tables import DeliveryInputs

ROW_KEY = ["date", "li_code", "creative_id", "time_zone"]
#: Signed number of facts, sums of their measures, and how many of these are not null.
COUNTS = ["facts", "impressions", "known_impressions", "clicks", "known_clicks"]

CHANGES = T.StructType(
    [
        T.StructField("date", T.DateType()),
        *[T.StructField(c, T.StringType()) for c in ROW_KEY[1:]],
        *[T.StructField(c, T.LongType()) for c in COUNTS],
    ]
)


def superseding_facts(arrived: DataFrame, held: DataFrame) -> DataFrame:
    """Facts of ``arrived`` that count from now on, each with the fact of ``held`` that it supersedes as ``old_*`` columns.

    Both have one row per fact key. A fact of an older or the same import changes nothing.
    """
    old = held.select(*[F.col(c).alias(f"old_{c}") for c in held.columns])
    match = F.lit(True)
    for c in FACT_KEY:
        match = match & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    newer = F.col("old_import_record_id").isNull() | (F.col("import_record_id") > F.col("old_import_record_id"))
    return arrived.join(old, match, "left").where(newer)


def signed_facts(changed: DataFrame) -> DataFrame:
    """The facts of :func:`superseding_facts` with sign 1, and those they supersede with sign -1."""
    columns = ["placement_id", "date", "import_record_id", "impressions", "clicks"]
    new = changed.select(*columns, F.lit(1).alias("sign"))
    old = changed.where("old_import_record_id is not null").select(*[F.col(f"old_{c}").alias(c) for c in columns], F.lit(-1).alias("sign"))
    return new.unionByName(old)


def _sums(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in COUNTS])


def attribution_changes(facts: DataFrame, inputs: DeliveryInputs) -> DataFrame:
    """Changes of attributed rows (:data:`ROW_KEY`, :data:`COUNTS`) that signed ``facts`` cause; rows may repeat a key.

    Facts are summed per placement, day and import before they meet mappings and conflicts.
    """
    sign = F.col("sign").cast("long")
    counted = facts.select(
        "placement_id", "date", "import_record_id", sign.alias("facts"),
        *[x for m in ("impressions", "clicks") for x in ((sign * F.coalesce(m, F.lit(0))).alias(m), (sign * F.col(m).isNotNull().cast("int")).alias(f"known_{m}"))],
    )
    zones = inputs.import_metadata.select("import_record_id", F.col("report_time_zone").alias("time_zone"))
    totals = _sums(counted, ["placement_id", "date", "import_record_id"]).join(zones, "import_record_id")
    # A restatement within one zone often leaves nothing to attribute.
    totals = _sums(totals, ["placement_id", "date", "time_zone"]).where(" or ".join(f"{c} <> 0" for c in COUNTS)).alias("t")

    maps = attributable_mappings(inputs.placement_maps).alias("m")
    served = (F.col("t.placement_id") == F.col("m.placement_id")) & covers(F.col("t.date"), F.col("m.date_start"), F.col("m.date_end"))
    creative = totals.join(maps, served).select("t.date", "m.li_code", id_text(F.col("m.creative_rtb_id")).alias("creative_id"), "t.time_zone", *COUNTS)
    creative = drop_withheld(_sums(creative, ROW_KEY), inputs.alignment_conflicts)

    days = fallback_placement_days(inputs).withColumn("placement_id", placement_id_of(F.col("vendor_id"))).alias("d")
    shown = (F.col("t.placement_id") == F.col("d.placement_id")) & (F.col("t.date") == F.col("d.report_date"))
    flight = totals.join(days, shown).select("t.date", "d.li_code", F.lit(None).cast("string").alias("creative_id"), "t.time_zone", *COUNTS)
    return creative.select(*ROW_KEY, *COUNTS).unionByName(_sums(flight, ROW_KEY))


def summed_changes(changes: DataFrame) -> DataFrame:
    """One row per report row; rows whose changes cancel out are gone."""
    return _sums(changes, ROW_KEY).where("facts <> 0")


def rows_after_changes(changes: DataFrame) -> DataFrame:
    """The attributed rows that all ``changes`` since an empty report lead to."""
    measure = lambda m: F.when(F.col(f"known_{m}") > 0, F.col(m)).alias(m)
    return summed_changes(changes).select(
        "date", "li_code", flight_from_code(F.col("li_code")).alias("flight_id"), "creative_id", "time_zone", measure("impressions"), measure("clicks")
    )
