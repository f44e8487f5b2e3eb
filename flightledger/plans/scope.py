"""Restricting the inputs to the scope of a refresh.

A line-item or flight refresh depends only on the mappings and conflicts of
its codes, and on facts of their placements; an import refresh on the current
facts its import wins. Cutting the inputs first lets the filters reach the
Parquet scans and keeps the fact dedupe to the placements that matter. Every
cut here is exact: placement and date are part of the fact key, so filtering by
them commutes with the dedupe, and each code's result depends only on rows with
that code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightledger.functions.columns import flight_from_code, is_active, placement_id_of
from flightledger.operators.facts import keys_held_by_imports
from flightledger.sources.tables import DeliveryInputs


def _facts_of_placements(raw: DataFrame, maps: DataFrame) -> DataFrame:
    pids = maps.select(placement_id_of(F.col("vendor_id")).alias("placement_id")).where(
        F.col("placement_id").isNotNull()
    )
    return raw.join(pids.distinct(), "placement_id", "left_semi")


def _facts_of_mapped_days(raw: DataFrame, maps: DataFrame) -> DataFrame:
    """Raw rows of the placements of ``maps``, from the first to the last day an active mapping covers.

    The two dates are looked up first (one row), so that they reach the fact
    scan as plain filters and whole files of other dates are skipped.
    """
    covering = maps.where(is_active(F.col("is_deleted")) & (F.col("date_start") <= F.col("date_end")))
    first, last = covering.agg(F.min("date_start"), F.max("date_end")).first()
    in_range = F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    return _facts_of_placements(raw.where(in_range), maps)


def scope_to_line_item(inputs: DeliveryInputs, li_code: str) -> DeliveryInputs:
    """Inputs of one line-item code, compared exactly."""
    maps = inputs.placement_maps.where(F.col("li_code") == F.lit(li_code))
    return inputs.with_(
        placement_maps=maps,
        alignment_conflicts=inputs.alignment_conflicts.where(F.col("li_code") == F.lit(li_code)),
        raw_delivery=_facts_of_mapped_days(inputs.raw_delivery, maps),
    )


def scope_to_flight(inputs: DeliveryInputs, flight_id: str) -> DeliveryInputs:
    """Inputs of every code carrying ``flight_id``, whatever its prefix."""
    maps = inputs.placement_maps.where(flight_from_code(F.col("li_code")) == F.lit(flight_id))
    return inputs.with_(
        placement_maps=maps,
        alignment_conflicts=inputs.alignment_conflicts.where(
            flight_from_code(F.col("li_code")) == F.lit(flight_id)
        ),
        raw_delivery=_facts_of_mapped_days(inputs.raw_delivery, maps),
    )


def scope_to_codes(inputs: DeliveryInputs, codes: DataFrame) -> DeliveryInputs:
    """Inputs of the line-item codes listed in ``codes`` (column ``li_code``)."""
    codes = codes.select("li_code").distinct()
    maps = inputs.placement_maps.join(codes, "li_code", "left_semi")
    return inputs.with_(
        placement_maps=maps,
        alignment_conflicts=inputs.alignment_conflicts.join(codes, "li_code", "left_semi"),
        raw_delivery=_facts_of_placements(inputs.raw_delivery, maps),
    )


def codes_of_flights(maps: DataFrame, flights: DataFrame) -> DataFrame:
    """Codes of ``placement_maps`` whose flight is listed in ``flights`` (column ``flight_id``)."""
    m = maps.select("li_code").distinct().withColumn("flight_id", flight_from_code(F.col("li_code")))
    return m.join(flights.select("flight_id").distinct(), "flight_id", "left_semi").select("li_code")


def flights_of_several_codes(maps: DataFrame) -> DataFrame:
    """Flights that more than one code carries; only their refreshes can repeat a report key."""
    codes = maps.select("li_code").distinct().groupBy(flight_from_code(F.col("li_code")).alias("flight_id"))
    return codes.agg(F.count("*").alias("codes")).where("codes > 1").select("flight_id")


def scope_to_import(inputs: DeliveryInputs, import_record_id: int) -> DeliveryInputs:
    ids = inputs.raw_delivery.sparkSession.range(1).select(F.lit(import_record_id).cast("bigint").alias("import_record_id"))
    return scope_to_imports(inputs, ids)


def scope_to_imports(inputs: DeliveryInputs, import_ids: DataFrame) -> DeliveryInputs:
    """Inputs of an import refresh: current facts won by one of ``import_ids``.

    Only fact keys held by those imports are deduped; a key whose latest row
    comes from another import drops out after the dedupe.
    """
    ids = import_ids.select(F.col("import_record_id").cast("bigint")).distinct()
    return inputs.with_(raw_delivery=keys_held_by_imports(inputs.raw_delivery, ids), fact_imports=ids)
