"""Merging refreshes that may come late into a report that knows when its rows were written.

Refreshes take effect in the order of their sequence numbers, whatever the
order they arrive in. Two clocks are enough to place a late one without the
refreshes before it: each report row carries the sequence number of the
refresh that last wrote it (``written_by``, null for rows no refresh wrote),
and each flight the number and time of the last refresh that tombstoned its
vanished rows. A write counts if its number is above the row's, a tombstone if
it is above the row's last write. Both only ever rise, so merging in any order
and any split, or twice, gives the same report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightledger import OWNED_PROVIDER
from flightledger.functions.columns import is_owned, null_safe_match
from flightledger.operators.reconcile import last_deletes, last_writes
from flightledger.sources.schemas import DELIVERY_REPORT, MATCH_KEY, REPORT_COLUMNS

WRITTEN_BY = T.StructField("written_by", T.StringType())
TOMBSTONES = T.StructType(
    [T.StructField("flight_id", T.StringType()), T.StructField("_seq", T.StringType()), T.StructField("_at", T.TimestampNTZType())]
)
CHANGES = T.StructType([T.StructField("action", T.StringType()), *DELIVERY_REPORT.fields])


def last_tombstones(deletes: DataFrame) -> DataFrame:
    """``deletes`` cut down to the last one of each flight."""
    return last_deletes(deletes).select("flight_id", F.col("_d").alias("_seq"), F.col("_dat").alias("_at"))


def _on_key(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    a, b = left.alias("a"), right.alias("b")
    return a.join(b, null_safe_match(a, b, MATCH_KEY), how)


def merge_in_sequence(report: DataFrame, writes: DataFrame, deletes: DataFrame, owned: str = OWNED_PROVIDER) -> DataFrame:
    """``report`` after ``writes`` and ``deletes``, with what happened to each row in ``action``.

    ``report`` has the report's columns and ``written_by``. ``deletes`` holds
    the new flight tombstones and the last earlier one of each flight.
    ``action`` is 'insert', 'replace', 'tombstone' or null for an unchanged row.
    The report side is only ever compared with the written keys and one row
    per flight, so it is not shuffled while those are small.
    """
    ours = is_owned(F.col("provider"), owned)
    owned_rows = report.where(ours)
    written = last_writes(writes)

    held = _on_key(owned_rows, written, "left_semi").groupBy(*MATCH_KEY).agg(F.max("written_by").alias("_held"))
    newest = (
        _on_key(written, held.withColumn("_had", F.lit(True)), "left")
        .where(F.col("_held").isNull() | (F.col("_held") < F.col("_w")))
        .select(
            *[f"a.{c}" for c in MATCH_KEY],
            "_v.impressions",
            "_v.clicks",
            F.lit(owned).alias("provider"),
            F.col("_v._at").alias("updated_at"),
            F.lit(False).alias("is_deleted"),
            F.col("_w").alias("written_by"),
            F.when(F.col("_had"), "replace").otherwise("insert").alias("action"),
        )
    )
    unwritten = _on_key(owned_rows, newest, "left_anti").withColumn("action", F.lit(None).cast("string"))

    rows = unwritten.unionByName(newest).join(last_deletes(deletes), "flight_id", "left")
    gone = F.col("_d").isNotNull() & (F.col("written_by").isNull() | (F.col("_d") > F.col("written_by")))
    news = F.col("action").isNotNull() | ~(F.col("is_deleted").eqNullSafe(True) & F.col("updated_at").eqNullSafe(F.col("_dat")))
    merged = rows.withColumns(
        {
            "action": F.when(gone & news, "tombstone").otherwise(F.col("action")),
            "updated_at": F.when(gone, F.col("_dat")).otherwise(F.col("updated_at")),
            "is_deleted": F.when(gone, True).otherwise(F.col("is_deleted")),
        }
    )
    columns = [*REPORT_COLUMNS, "written_by", "action"]
    untouched = report.where(~ours).withColumn("action", F.lit(None).cast("string"))
    return untouched.select(*columns).unionByName(merged.select(*columns))


def replay_changes(report: DataFrame, changes: DataFrame, owned: str = OWNED_PROVIDER) -> DataFrame:
    """The report that ``report`` became by ``changes`` (with the ``batch_id`` that made each).

    A changed row is logged as it stood afterwards, so the last batch that
    changed a key holds all its rows.
    """
    last = changes.groupBy(*MATCH_KEY).agg(F.max("batch_id").alias("_last"))
    final = _on_key(changes, last, "inner").where("batch_id = _last").select(*[F.col(f"a.{c}") for c in REPORT_COLUMNS])
    ours = is_owned(F.col("provider"), owned)
    kept = _on_key(report.where(ours), last, "left_anti")
    return report.where(~ours).select(*REPORT_COLUMNS).unionByName(kept.select(*REPORT_COLUMNS)).unionByName(final)
