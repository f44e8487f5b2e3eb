"""Running totals over groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_offset(df: DataFrame, group: str, order: str, value: str | int = 1, name: str = "offset") -> DataFrame:
    """Add the total of ``value`` over the rows before each row of its ``group``.

    Rows are ordered by a hash of ``order`` and then by ``order``, which should
    be unique within a group. They are dealt by that hash into parts; parts are
    summed first, so every window covers one part only. ``df`` is read twice.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    amount = F.lit(value) if isinstance(value, int) else F.col(value)
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(parts)).cast("int"))
    before = (Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    sums = dealt.groupBy(group, "_part").agg(F.sum(amount).alias("_sum"))
    starts = sums.select(
        F.col(group).alias("_group"), F.col("_part").alias("_of"),
        F.coalesce(F.sum("_sum").over(Window.partitionBy(group).orderBy("_part").rowsBetween(*before)), zero).alias("_start"),
    )
    within = F.coalesce(F.sum(amount).over(Window.partitionBy(group, "_part").orderBy(order).rowsBetween(*before)), zero)
    numbered = dealt.withColumn("_within", within)
    joined = numbered.join(starts, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_of")))
    return joined.withColumn(name, F.col("_start") + F.col("_within")).drop("_part", "_within", "_start", "_group", "_of")
