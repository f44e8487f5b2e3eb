"""Merging freshly computed rows into the report: upserts and soft deletes.

Only owned rows (provider exactly ``doubleclick``) ever change. A refresh
writes its expected rows, replacing every owned row with the same
``(flight_id, date, creative_id, time_zone)`` (null equal to null), live or
tombstoned, and inserting the rest. A line-item or flight refresh also
tombstones the owned rows of its flight that it did not write: ``is_deleted``
becomes true and the measures stay.

Many refreshes applied in order have a closed form, so a whole batch is one
plan instead of a loop over triggers:

* a key's final values come from the last refresh that wrote it (``_w``);
* a flight's last line-item or flight refresh (``_d``) tombstones every owned
  key of the flight whose last write came before it, or that was never
  written by the batch;
* applying the same refresh again, or dropping all but its last occurrence,
  changes nothing.

``writes`` carries ``_seq`` (the refresh's position in the batch) and ``_at``
(its refresh time); ``deletes`` names the flights a refresh tombstones, with
the same two columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightledger import OWNED_PROVIDER
from flightledger.functions.columns import is_owned, null_safe_match
from flightledger.sources.schemas import MATCH_KEY, REPORT_COLUMNS

WRITE_COLUMNS = [*MATCH_KEY, "impressions", "clicks", "_seq", "_at"]


@dataclass(frozen=True)
class MergeResult:
    """The report after a merge and its change feed, all lazy DataFrames."""

    report: DataFrame
    # One row per written key: action 'insert' or 'replace', or 'tombstone' when a
    # later refresh of its flight deleted it again; measures are the written values.
    written: DataFrame
    # Owned report rows tombstoned without being written, measures kept.
    tombstoned: DataFrame

    def changes(self) -> DataFrame:
        cols = ["action", "date", "flight_id", "creative_id", "time_zone", "impressions", "clicks"]
        return self.written.select(*cols).unionByName(
            self.tombstoned.select(F.lit("tombstone").alias("action"), *cols[1:])
        )


def last_writes(writes: DataFrame) -> DataFrame:
    """Per match key, the values and position of the last refresh that wrote it."""
    return writes.groupBy(*MATCH_KEY).agg(
        F.max_by(F.struct("impressions", "clicks", "_at"), "_seq").alias("_v"),
        F.max("_seq").alias("_w"),
    )


def last_deletes(deletes: DataFrame) -> DataFrame:
    """Per flight, the position and time of its last tombstoning refresh."""
    return deletes.groupBy("flight_id").agg(F.max("_seq").alias("_d"), F.max_by("_at", "_seq").alias("_dat"))


def merge_report(
    report: DataFrame,
    writes: DataFrame,
    deletes: DataFrame | None = None,
    owned: str = OWNED_PROVIDER,
) -> MergeResult:
    """Apply ordered writes and flight tombstones to ``report`` in one plan.

    The owned rows meet the written keys in one anti join on the null-safe
    match key (hash-partitioned on it, so no flight's rows gather in one
    task); the per-flight tombstone markers are one row per flight and join
    by flight id. Rows of other or null providers pass through untouched,
    repeats included.
    """
    if deletes is None:
        deletes = writes.select("flight_id", "_seq", "_at").where(F.lit(False))
    w = last_writes(writes)
    d = last_deletes(deletes)

    owned_rows = report.where(is_owned(F.col("provider"), owned))
    rest = report.where(~is_owned(F.col("provider"), owned))

    wk = w.alias("w")
    o = owned_rows.alias("o")
    unmatched = o.join(wk, null_safe_match(o, wk, MATCH_KEY), "left_anti")
    marked = unmatched.join(d, "flight_id", "left")
    tomb = F.col("_d").isNotNull()
    kept = marked.select(
        *[
            F.when(tomb, F.lit(True)).otherwise(F.col(c)).alias(c)
            if c == "is_deleted"
            else F.when(tomb, F.col("_dat")).otherwise(F.col(c)).alias(c)
            if c == "updated_at"
            else F.col(c)
            for c in REPORT_COLUMNS
        ]
    )
    tombstoned = marked.where(tomb).select(*REPORT_COLUMNS)

    later_delete = F.col("_d").isNotNull() & (F.col("_d") > F.col("_w"))
    wd = w.join(d, "flight_id", "left").select(
        *MATCH_KEY,
        F.col("_v.impressions").alias("impressions"),
        F.col("_v.clicks").alias("clicks"),
        later_delete.alias("is_deleted"),
        F.when(later_delete, F.col("_dat")).otherwise(F.col("_v._at")).alias("updated_at"),
    )
    written_rows = wd.select(
        *[
            F.lit(owned).alias(c) if c == "provider" else F.col(c)
            for c in REPORT_COLUMNS
        ]
    )
    merged = rest.unionByName(kept).unionByName(written_rows)

    owned_keys = owned_rows.select(*MATCH_KEY).distinct().withColumn("_had", F.lit(True)).alias("k")
    wa = wd.alias("x")
    feed = wa.join(owned_keys, null_safe_match(wa, owned_keys, MATCH_KEY), "left").select(
        F.when(F.col("x.is_deleted"), "tombstone")
        .when(F.col("k._had").isNotNull(), "replace")
        .otherwise("insert")
        .alias("action"),
        *[F.col(f"x.{c}") for c in MATCH_KEY],
        "x.impressions",
        "x.clicks",
    )
    return MergeResult(report=merged, written=feed, tombstoned=tombstoned)


def meet_writes(report: DataFrame, writes: DataFrame) -> DataFrame:
    """Owned rows and all writes of a batch in one frame, each with what its key has; one shuffle for any number of uses.

    ``writes`` has :data:`WRITE_COLUMNS` and ``_first``, the first occurrence of
    its request. Owned rows have no ``_seq``. Added per key: ``_w`` and
    ``_first_write``, its last and first write, and ``_held``, its owned rows.
    """
    values = [*MATCH_KEY, "impressions", "clicks"]
    start = owned_report(report).select(*values, "updated_at", "is_deleted")
    written = writes.select(*values, F.col("_at").alias("updated_at"), F.lit(False).alias("is_deleted"), "_seq", "_first")
    key = Window.partitionBy(*MATCH_KEY)
    return start.unionByName(written, allowMissingColumns=True).select(
        "*",
        F.max("_seq").over(key).alias("_w"),
        F.min("_first").over(key).alias("_first_write"),
        F.count_if(F.col("_seq").isNull()).over(key).alias("_held"),
    )


def merge_met(report: DataFrame, met: DataFrame, deletes: DataFrame, owned: str = OWNED_PROVIDER) -> MergeResult:
    """The merge of :func:`merge_report` from the stored result of :func:`meet_writes`."""
    last = met.where(F.col("_w").isNull() | (F.col("_seq") == F.col("_w")))
    rows = last.join(last_deletes(deletes), "flight_id", "left")
    gone = F.col("_d").isNotNull() & (F.col("_w").isNull() | (F.col("_d") > F.col("_w")))
    rows = rows.select(
        *MATCH_KEY, "impressions", "clicks", F.lit(owned).alias("provider"), "_w", "_held", gone.alias("_gone"),
        F.when(gone, F.col("_dat")).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(gone, True).otherwise(F.col("is_deleted")).alias("is_deleted"),
    )
    rest = report.where(~is_owned(F.col("provider"), owned))
    action = F.when(F.col("_gone"), "tombstone").when(F.col("_held") > 0, "replace").otherwise("insert")
    return MergeResult(
        report=rest.select(*REPORT_COLUMNS).unionByName(rows.select(*REPORT_COLUMNS)),
        written=rows.where("_w is not null").select(action.alias("action"), *MATCH_KEY, "impressions", "clicks"),
        tombstoned=rows.where("_w is null and _gone").select(*REPORT_COLUMNS),
    )


def owned_report(report: DataFrame, owned: str = OWNED_PROVIDER) -> DataFrame:
    return report.where(is_owned(F.col("provider"), owned))


def _match(report: DataFrame, expected: DataFrame, how: str) -> DataFrame:
    r = report.alias("r")
    e = expected.alias("e")
    return r.join(e, null_safe_match(r, e, MATCH_KEY), how)


def stale_report_rows(report: DataFrame, expected: DataFrame, maps: DataFrame) -> DataFrame:
    """Owned rows of mapped flights that current inputs no longer produce."""
    from flightledger.functions.columns import flight_from_code

    flights = maps.select(flight_from_code(F.col("li_code")).alias("flight_id")).distinct()
    owned_rows = owned_report(report).join(flights, "flight_id", "left_semi")
    return _match(owned_rows, expected.select(*MATCH_KEY).distinct(), "left_anti").select(*REPORT_COLUMNS)


def matched_report_rows(report: DataFrame, expected: DataFrame) -> DataFrame:
    pairs = _match(owned_report(report), expected, "inner")
    return pairs.select(
        "r.date", "r.flight_id", "r.creative_id", "r.time_zone", "r.impressions", "r.clicks", "r.is_deleted",
        "e.li_code", F.col("e.impressions").alias("new_impressions"), F.col("e.clicks").alias("new_clicks"),
    )


def new_report_keys(report: DataFrame, expected: DataFrame) -> DataFrame:
    owned_keys = owned_report(report).select(*MATCH_KEY).distinct()
    e = expected.alias("e")
    k = owned_keys.alias("k")
    return e.join(k, null_safe_match(e, k, MATCH_KEY), "left_anti").select(*expected.columns)


def revivable_tombstones(report: DataFrame, expected: DataFrame) -> DataFrame:
    tombs = owned_report(report).where(F.col("is_deleted") == F.lit(True))
    return _match(tombs, expected.select(*MATCH_KEY).distinct(), "left_semi").select(*REPORT_COLUMNS)


def flights_fully_tombstoned(report: DataFrame, expected: DataFrame, maps: DataFrame) -> DataFrame:
    from flightledger.functions.columns import flight_from_code

    flights = maps.select(flight_from_code(F.col("li_code")).alias("flight_id")).distinct()
    empty = flights.join(expected.select("flight_id").distinct(), "flight_id", "left_anti")
    return (
        owned_report(report)
        .join(empty, "flight_id", "left_semi")
        .groupBy("flight_id")
        .agg(
            F.count(F.lit(1)).alias("owned_rows"),
            F.count_if(F.col("is_deleted") == F.lit(False)).alias("live_rows"),
        )
    )


def report_drift_by_flight(report: DataFrame, expected: DataFrame) -> DataFrame:
    """Per flight, how far the live owned rows are from what current inputs produce.

    Both sides are first reduced to one row per match key (and per distinct
    measures), so repeated rows are counted, never multiplied, and the full
    outer join sees at most one row per key and side.
    """
    live = owned_report(report).where(F.col("is_deleted") == F.lit(False))
    lk = live.groupBy(*MATCH_KEY).agg(F.count(F.lit(1)).alias("_ln"), F.sum("impressions").alias("_li"))
    ek = expected.groupBy(*MATCH_KEY).agg(F.count(F.lit(1)).alias("_en"), F.sum("impressions").alias("_ei"))
    a, b = lk.alias("a"), ek.alias("b")
    per_key = a.join(b, null_safe_match(a, b, MATCH_KEY), "full_outer").select(
        F.coalesce(F.col("a.flight_id"), F.col("b.flight_id")).alias("flight_id"), "_ln", "_li", "_en", "_ei"
    )
    counts = per_key.groupBy("flight_id").agg(
        F.sum("_ln").alias("live_rows"),
        F.sum("_en").alias("expected_rows"),
        F.sum(F.when(F.col("_ln").isNull(), F.col("_en"))).alias("missing_rows"),
        F.sum(F.when(F.col("_en").isNull(), F.col("_ln"))).alias("extra_rows"),
        F.sum("_li").alias("live_impressions"),
        F.sum("_ei").alias("expected_impressions"),
    )

    values = [*MATCH_KEY, "impressions", "clicks"]
    ev = expected.select(*values).distinct().withColumn("_same", F.lit(True))
    n_values = ev.groupBy(*MATCH_KEY).agg(F.count(F.lit(1)).alias("_nv"))
    lv = live.groupBy(*values).agg(F.count(F.lit(1)).alias("_n"))
    x, y = lv.alias("x"), ev.alias("y")
    with_same = x.join(y, null_safe_match(x, y, values), "left").select(*[F.col(f"x.{c}") for c in values], "x._n", "y._same")
    p, q = with_same.alias("p"), n_values.alias("q")
    changed = (
        p.join(q, null_safe_match(p, q, MATCH_KEY))
        .where(F.col("q._nv") > F.when(F.col("p._same"), 1).otherwise(0))
        .groupBy("p.flight_id")
        .agg(F.sum("p._n").alias("changed_rows"))
    )
    out = counts.join(changed, "flight_id", "left")
    return out.select(
        "flight_id",
        *[_zero_if_null(c) for c in ("live_rows", "expected_rows", "missing_rows", "extra_rows", "changed_rows",
                            "live_impressions", "expected_impressions")],
    )


def _zero_if_null(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def _expected():
    from flightledger.operators.attribution import EXPECTED_DELIVERY_SQL

    return EXPECTED_DELIVERY_SQL


_MATCH_SQL = """{a}.flight_id = {b}.flight_id AND {a}.date = {b}.date
  AND {a}.creative_id IS NOT DISTINCT FROM {b}.creative_id AND {a}.time_zone IS NOT DISTINCT FROM {b}.time_zone"""

STALE_REPORT_ROWS_SQL = f"""
WITH e AS ({_expected()})
SELECT r.* FROM delivery_report r
WHERE r.provider = 'doubleclick' AND r.flight_id IN (SELECT substr(li_code, 4) FROM placement_maps)
  AND NOT EXISTS (SELECT 1 FROM e WHERE {_MATCH_SQL.format(a='e', b='r')})
"""

MATCHED_REPORT_ROWS_SQL = f"""
WITH e AS ({_expected()})
SELECT r.date, r.flight_id, r.creative_id, r.time_zone, r.impressions, r.clicks, r.is_deleted, e.li_code,
       e.impressions AS new_impressions, e.clicks AS new_clicks
FROM delivery_report r JOIN e ON {_MATCH_SQL.format(a='e', b='r')}
WHERE r.provider = 'doubleclick'
"""

NEW_REPORT_KEYS_SQL = f"""
WITH e AS ({_expected()})
SELECT e.* FROM e WHERE NOT EXISTS (
  SELECT 1 FROM delivery_report r WHERE r.provider = 'doubleclick' AND {_MATCH_SQL.format(a='e', b='r')})
"""

REVIVABLE_TOMBSTONES_SQL = f"""
WITH e AS ({_expected()})
SELECT r.* FROM delivery_report r
WHERE r.provider = 'doubleclick' AND r.is_deleted = true
  AND EXISTS (SELECT 1 FROM e WHERE {_MATCH_SQL.format(a='e', b='r')})
"""

FLIGHTS_FULLY_TOMBSTONED_SQL = f"""
WITH e AS ({_expected()})
SELECT flight_id, count(*) AS owned_rows, count(*) FILTER (WHERE is_deleted = false) AS live_rows
FROM delivery_report
WHERE provider = 'doubleclick' AND flight_id IN (SELECT substr(li_code, 4) FROM placement_maps)
  AND flight_id NOT IN (SELECT flight_id FROM e)
GROUP BY flight_id
"""

REPORT_DRIFT_BY_FLIGHT_SQL = f"""
WITH e AS ({_expected()}),
l AS (SELECT * FROM delivery_report WHERE provider = 'doubleclick' AND is_deleted = false),
flights AS (SELECT flight_id FROM l UNION SELECT flight_id FROM e)
SELECT f.flight_id,
  (SELECT count(*) FROM l WHERE l.flight_id = f.flight_id) AS live_rows,
  (SELECT count(*) FROM e WHERE e.flight_id = f.flight_id) AS expected_rows,
  (SELECT count(*) FROM e WHERE e.flight_id = f.flight_id
     AND NOT EXISTS (SELECT 1 FROM l WHERE {_MATCH_SQL.format(a='l', b='e')})) AS missing_rows,
  (SELECT count(*) FROM l WHERE l.flight_id = f.flight_id
     AND NOT EXISTS (SELECT 1 FROM e WHERE {_MATCH_SQL.format(a='l', b='e')})) AS extra_rows,
  (SELECT count(*) FROM l WHERE l.flight_id = f.flight_id
     AND EXISTS (SELECT 1 FROM e WHERE {_MATCH_SQL.format(a='l', b='e')}
       AND (e.impressions IS DISTINCT FROM l.impressions OR e.clicks IS DISTINCT FROM l.clicks))) AS changed_rows,
  (SELECT coalesce(sum(impressions), 0) FROM l WHERE l.flight_id = f.flight_id)::BIGINT AS live_impressions,
  (SELECT coalesce(sum(impressions), 0) FROM e WHERE e.flight_id = f.flight_id)::BIGINT AS expected_impressions
FROM flights f
"""
