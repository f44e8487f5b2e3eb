"""Conflict classification.

A conflict row marks a date range in which a line item's mapping is ambiguous.
``li_code_2`` equal to ``li_code`` is a self conflict (among its own
creatives), another code a cross conflict, null an unclassified one. Any
conflict withholds the line item's creative rows on its days; only line items
whose conflicts are all self conflicts get flight-level fallback rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightledger.functions.columns import covers

SELF_CONFLICTS_SQL = """
SELECT * FROM alignment_conflicts
WHERE li_code IS NOT NULL AND li_code_2 IS NOT NULL AND li_code = li_code_2
"""

CROSS_CONFLICT_LINE_ITEMS_SQL = """
SELECT li_code, count(*) AS n_rows, list_sort(list_distinct(list(li_code_2))) AS partners
FROM alignment_conflicts
WHERE li_code IS NOT NULL AND li_code_2 IS NOT NULL AND li_code <> li_code_2
GROUP BY li_code
"""

FALLBACK_LINE_ITEMS_SQL = """
SELECT li_code, min(date_start) AS first_date, max(date_end) AS last_date, count(*) AS self_rows
FROM alignment_conflicts
WHERE li_code IS NOT NULL AND li_code = li_code_2
  AND li_code NOT IN (SELECT li_code FROM alignment_conflicts
                      WHERE li_code IS NOT NULL AND li_code_2 IS NOT NULL AND li_code <> li_code_2)
GROUP BY li_code
"""

VETOED_LINE_ITEMS_SQL = """
SELECT li_code,
       count(*) FILTER (WHERE li_code = li_code_2) AS self_rows,
       count(*) FILTER (WHERE li_code_2 IS NOT NULL AND li_code <> li_code_2) AS cross_rows
FROM alignment_conflicts
WHERE li_code IS NOT NULL
GROUP BY li_code
HAVING self_rows > 0 AND cross_rows > 0
"""

CONFLICT_RANGE_ISSUES_SQL = """
SELECT *, CASE WHEN li_code IS NULL THEN 'null_li_code'
               WHEN date_start IS NULL OR date_end IS NULL THEN 'null_bound'
               ELSE 'reversed' END AS issue
FROM alignment_conflicts
WHERE li_code IS NULL OR date_start IS NULL OR date_end IS NULL OR date_start > date_end
"""

CONFLICT_DAYS_BY_LINE_ITEM_SQL = """
WITH days AS (
  SELECT c.li_code,
         CASE WHEN c.li_code_2 IS NULL THEN 'unclassified'
              WHEN c.li_code_2 = c.li_code THEN 'self' ELSE 'cross' END AS kind,
         unnest(generate_series(c.date_start, c.date_end, INTERVAL 1 DAY))::DATE AS d
  FROM alignment_conflicts c
  WHERE c.li_code IS NOT NULL AND c.date_start IS NOT NULL AND c.date_end IS NOT NULL
    AND c.date_start <= c.date_end
), usable AS (
  SELECT DISTINCT li_code FROM alignment_conflicts
  WHERE li_code IS NOT NULL AND date_start IS NOT NULL AND date_end IS NOT NULL
)
SELECT u.li_code,
       count(DISTINCT d) FILTER (WHERE kind = 'self') AS self_days,
       count(DISTINCT d) FILTER (WHERE kind = 'cross') AS cross_days,
       count(DISTINCT d) FILTER (WHERE kind = 'unclassified') AS unclassified_days,
       count(DISTINCT d) AS any_days
FROM usable u LEFT JOIN days USING (li_code)
GROUP BY u.li_code
"""


def is_self(conflicts: DataFrame):
    return conflicts.li_code.isNotNull() & (conflicts.li_code == conflicts.li_code_2)


def is_cross(conflicts: DataFrame):
    return (
        conflicts.li_code.isNotNull()
        & conflicts.li_code_2.isNotNull()
        & (conflicts.li_code != conflicts.li_code_2)
    )


def self_conflicts(conflicts: DataFrame) -> DataFrame:
    """Conflict rows of a line item with itself, repeats kept."""
    return conflicts.where(is_self(conflicts))


def cross_conflict_codes(conflicts: DataFrame) -> DataFrame:
    """Distinct line items with a cross conflict on any date."""
    return conflicts.where(is_cross(conflicts)).select("li_code").distinct()


def cross_conflict_line_items(conflicts: DataFrame) -> DataFrame:
    return (
        conflicts.where(is_cross(conflicts))
        .groupBy("li_code")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_set("li_code_2")).alias("partners"),
        )
    )


def fallback_codes(conflicts: DataFrame) -> DataFrame:
    """Line items with a self conflict and no cross conflict at all.

    The veto has no date condition: one cross conflict anywhere disables the
    line item's fallback on every date.
    """
    return (
        self_conflicts(conflicts)
        .select("li_code")
        .distinct()
        .join(cross_conflict_codes(conflicts), "li_code", "left_anti")
    )


def fallback_line_items(conflicts: DataFrame) -> DataFrame:
    return (
        self_conflicts(conflicts)
        .join(cross_conflict_codes(conflicts), "li_code", "left_anti")
        .groupBy("li_code")
        .agg(
            F.min("date_start").alias("first_date"),
            F.max("date_end").alias("last_date"),
            F.count(F.lit(1)).alias("self_rows"),
        )
    )


def vetoed_line_items(conflicts: DataFrame) -> DataFrame:
    c = conflicts.where(conflicts.li_code.isNotNull())
    return (
        c.groupBy("li_code")
        .agg(
            F.count_if(is_self(c)).alias("self_rows"),
            F.count_if(is_cross(c)).alias("cross_rows"),
        )
        .where((F.col("self_rows") > 0) & (F.col("cross_rows") > 0))
    )


def withholding_ranges(conflicts: DataFrame) -> DataFrame:
    """Conflict ranges that withhold creative rows: any kind, both bounds present."""
    return conflicts.where(
        conflicts.li_code.isNotNull() & conflicts.date_start.isNotNull() & conflicts.date_end.isNotNull()
    ).select("li_code", "date_start", "date_end")


def drop_withheld(rows: DataFrame, conflicts: DataFrame, day: str = "date") -> DataFrame:
    """Rows whose ``(li_code, day)`` no conflict range of the same line item covers.

    Written as an anti join on ``li_code`` with the range as a residual, so it
    stays a hash join instead of an outer join filtered for nulls.
    """
    c = withholding_ranges(conflicts).alias("c")
    r = rows.alias("r")
    cond = (F.col("r.li_code") == F.col("c.li_code")) & covers(
        F.col(f"r.{day}"), F.col("c.date_start"), F.col("c.date_end")
    )
    return r.join(c, cond, "left_anti")


def keep_withheld(rows: DataFrame, conflicts: DataFrame, day: str = "date") -> DataFrame:
    """The complement of :func:`drop_withheld`: rows some conflict of their line item covers."""
    c = withholding_ranges(conflicts).alias("c")
    r = rows.alias("r")
    cond = (F.col("r.li_code") == F.col("c.li_code")) & covers(
        F.col(f"r.{day}"), F.col("c.date_start"), F.col("c.date_end")
    )
    return r.join(c, cond, "left_semi")


def conflict_range_issues(conflicts: DataFrame) -> DataFrame:
    issue = (
        F.when(F.col("li_code").isNull(), "null_li_code")
        .when(F.col("date_start").isNull() | F.col("date_end").isNull(), "null_bound")
        .when(F.col("date_start") > F.col("date_end"), "reversed")
    )
    return conflicts.withColumn("issue", issue).where(F.col("issue").isNotNull())


def covered_days(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Number of distinct days covered by the closed ranges of each ``keys`` group.

    Overlapping and touching ranges are merged in start order with a running
    maximum of the ends, so a range running to 2099 costs one row, not one
    row per day.
    """
    order = Window.partitionBy(*keys).orderBy("date_start", "date_end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max("date_end").over(before)
    starts_run = (prev_end.isNull() | (F.col("date_start") > F.date_add(prev_end, 1))).cast("int")
    runs = ranges.withColumn("_new", starts_run).withColumn(
        "_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    merged = runs.groupBy(*keys, "_run").agg(F.min("date_start").alias("s"), F.max("date_end").alias("e"))
    return merged.groupBy(*keys).agg(F.sum(F.datediff("e", "s") + 1).cast("bigint").alias("days"))


def conflict_days_by_line_item(conflicts: DataFrame) -> DataFrame:
    """Distinct covered days per line item and conflict kind, and over all kinds."""
    usable = conflicts.where(
        F.col("li_code").isNotNull() & F.col("date_start").isNotNull() & F.col("date_end").isNotNull()
    )
    kind = (
        F.when(F.col("li_code_2").isNull(), "unclassified")
        .when(F.col("li_code_2") == F.col("li_code"), "self")
        .otherwise("cross")
    )
    ranges = usable.where(F.col("date_start") <= F.col("date_end")).select(
        "li_code", kind.alias("kind"), "date_start", "date_end"
    )
    by_kind = (
        covered_days(ranges, ["li_code", "kind"])
        .groupBy("li_code")
        .pivot("kind", ["self", "cross", "unclassified"])
        .agg(F.first("days"))
    )
    any_kind = covered_days(ranges, ["li_code"]).withColumnRenamed("days", "any_days")
    codes = usable.select("li_code").distinct()
    out = codes.join(by_kind, "li_code", "left").join(any_kind, "li_code", "left")
    return out.select(
        "li_code",
        F.coalesce(F.col("self"), F.lit(0)).cast("bigint").alias("self_days"),
        F.coalesce(F.col("cross"), F.lit(0)).cast("bigint").alias("cross_days"),
        F.coalesce(F.col("unclassified"), F.lit(0)).cast("bigint").alias("unclassified_days"),
        F.coalesce(F.col("any_days"), F.lit(0)).cast("bigint").alias("any_days"),
    )
