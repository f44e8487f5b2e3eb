"""Current delivery facts and their placement-day totals.

Raw delivery holds every load: exact repeats when a file was loaded twice, and
restatements when a later import revised a window. The current fact of a key
``(ad_id, placement_id, campaign_id, date)`` is its row from the greatest
import id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightledger.sources.schemas import FACT_KEY


def current_facts(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per fact key, taken from its greatest ``import_record_id``.

    ``columns`` limits the carried columns (default: all). The dedupe is one
    hash aggregate on the key with ``max_by`` per column, so map-side partial
    aggregation collapses repeated loads before the shuffle. Rows of one key
    and import are whole-row copies, so every column picks the same row.
    Filtering by placement or date commutes with this step (both are key
    columns); filtering by import does not, and must come after it.
    """
    if columns is None:
        columns = raw.columns
    carried = [c for c in columns if c not in FACT_KEY and c != "import_record_id"]
    aggs = [F.max("import_record_id").alias("import_record_id")]
    aggs += [F.max_by(c, "import_record_id").alias(c) for c in carried]
    out = raw.groupBy(*FACT_KEY).agg(*aggs)
    order = [c for c in raw.columns if c in set(FACT_KEY) | set(carried) | {"import_record_id"}]
    return out.select(*order)


def by_placement_day(raw: DataFrame) -> DataFrame:
    """Raw rows with the columns that totals need, all rows of a placement's day together.

    Placement and day are part of the fact key and of every total's key, so the
    dedupe and the totals that follow need no further shuffle.
    """
    return raw.select(*FACT_KEY, "import_record_id", "impressions", "clicks").repartition("placement_id", "date")


def facts_of_imports(facts: DataFrame, import_ids: DataFrame | None) -> DataFrame:
    """Restrict current facts to those whose winning import is in ``import_ids``."""
    if import_ids is None:
        return facts
    return facts.join(import_ids.select("import_record_id"), "import_record_id", "left_semi")


def keys_held_by_imports(raw: DataFrame, import_ids: DataFrame) -> DataFrame:
    """Raw rows on the placement-days that one of ``import_ids`` delivers on.

    Every fact key an import holds lies on one of its placement-days, and
    placement and day are key columns, so deduping only these rows gives
    exactly the current facts an import refresh can see. Placement-days are
    far fewer than ad-level keys, so adaptive execution can broadcast them
    and the cut happens before any shuffle of the fact table.
    """
    days = (
        raw.join(import_ids.select("import_record_id"), "import_record_id", "left_semi")
        .select("placement_id", "date")
        .distinct()
    )
    return raw.join(days, ["placement_id", "date"], "left_semi")


def placement_day_totals(facts: DataFrame) -> DataFrame:
    """Sums of current facts per ``(placement_id, date, import_record_id)``.

    Attribution only needs these totals, so the fan-out joins that follow run
    on this grain: a sitewide placement with hundreds of ads becomes one row
    per day and import before it meets its mappings. Sums keep SQL null
    semantics (all-null groups give null), so summing them again is exact.
    """
    return facts.groupBy("placement_id", "date", "import_record_id").agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
    )
