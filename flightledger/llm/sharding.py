"""Even shards that keep linked documents together, by balanced label propagation.

Documents with the same link key are neighbours. All start on shards dealt by
hash. In each round, the documents of a key move towards the shard where most
of their neighbours are, as far as that shard's quota allows. Documents
without neighbours then fill the room that is left, so that row counts differ
by one at most. Moves are decided on counts per key and shard, so a key that a
third of all documents share costs no more than any other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightledger.llm.ranks import with_offset
from flightledger.session import Scratch

SHARDS = 24
ROUNDS = 8


def _per_shard(values: list[int], shard: str = "shard") -> F.Column:
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), F.col(shard) + 1)


def _propagate(counts: DataFrame, capacity: list[int], rounds: int, scratch: Scratch) -> DataFrame:
    """``counts`` (link_key, shard, n) after the documents of each key have gathered."""
    shards = len(capacity)
    counts = scratch.keep(counts, "round-0")
    for turn in range(1, rounds + 1):
        used = {r["shard"]: r["n"] for r in counts.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        quota = [max(0, capacity[s] - used.get(s, 0)) for s in range(shards)]
        # More neighbours draw; a hash settles ties in the same way for all.
        pull = F.struct("n", F.xxhash64("link_key", "shard"), "shard")
        open_shards = counts.where(_per_shard(quota) > 0)
        best = open_shards.groupBy(F.col("link_key").alias("key")).agg(F.max(pull).alias("best"))
        # Documents in a full shard, which no neighbour can join, also leave it for an equal draw.
        leaves = (F.col("best") > pull) | ((_per_shard(quota) == 0) & (F.col("best.n") >= F.col("n")))
        drawn = counts.join(best, F.col("link_key") == F.col("key"), "left").withColumn(
            "target", F.when(leaves, F.col("best.shard")).otherwise(F.col("shard"))
        )
        # Small groups go first: large ones cannot stay whole anyway and would fill every shard.
        large = F.col("n") * 20 > max(capacity)
        wishes = drawn.where("target <> shard").groupBy("target", large.alias("large")).agg(F.sum("n").alias("n")).collect()
        if not wishes:
            break
        demand = {(r["target"], r["large"]): r["n"] for r in wishes}
        small_share = [min(1.0, quota[s] / demand.get((s, False), 1)) for s in range(shards)]
        left = [max(0, quota[s] - demand.get((s, False), 0)) for s in range(shards)]
        large_share = [min(1.0, left[s] / demand.get((s, True), 1)) for s in range(shards)]
        of_target = lambda shares: F.element_at(F.array(*map(F.lit, shares)), F.col("target") + 1)
        share = F.when(large, of_target(large_share)).otherwise(of_target(small_share))
        chance = F.pmod(F.xxhash64("link_key", "shard", F.lit(turn)), F.lit(1 << 30)) / float(1 << 30)
        moved = F.when(F.col("target") == F.col("shard"), 0).otherwise(F.floor(F.col("n") * share + F.when(share < 1, chance).otherwise(0)))
        split = drawn.withColumn("moved", F.least("n", moved)).select(
            "link_key", F.explode(F.array(F.struct("shard", (F.col("n") - F.col("moved")).alias("n")), F.struct(F.col("target").alias("shard"), F.col("moved").alias("n")))).alias("part")
        )
        after = split.where("part.n > 0").groupBy("link_key", "part.shard").agg(F.sum("part.n").alias("n"))
        counts = scratch.keep(after, f"round-{turn}")
        scratch.drop(f"round-{turn - 1}")
    return counts


def balanced_shards(nodes: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place there, without gaps) to ``nodes``.

    ``nodes`` has ``doc_id`` (unique and not null) and ``link_key``; nodes with
    equal keys are linked, a null key links with nothing. Shards hold equally
    many rows or one more. A key with more rows than a shard holds gathers
    only as far as there is free room; full shards do not swap rows. An empty table gives an empty result.
    Other columns stay; ones named ``shard`` or ``slot`` are replaced.
    """
    nodes = nodes.drop("shard", "slot")
    scratch = Scratch(nodes.sparkSession, "sharding")
    nodes = scratch.keep(nodes, "nodes")
    total = nodes.count()
    capacity = [(total + shards - 1 - s) // shards for s in range(shards)]

    first = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    keyed = nodes.where("link_key is not null")
    sizes = keyed.groupBy("link_key").agg(F.count("*").alias("n")).where("n > 1")
    linked = scratch.keep(keyed.join(sizes.select("link_key"), "link_key", "left_semi"), "linked")
    counts = _propagate(linked.groupBy("link_key", first.alias("shard")).agg(F.count("*").alias("n")), capacity, rounds, scratch)

    # A key's documents take the places of its parts one after the other.
    until = F.sum("n").over(Window.partitionBy("link_key").orderBy("shard"))
    parts = with_offset(counts, "shard", "link_key", "n", "part_slot")
    parts = parts.select(F.col("link_key").alias("key"), "shard", "part_slot", "n", until.alias("until"))
    number = with_offset(linked.select("doc_id", "link_key"), "link_key", "doc_id", name="number")
    seat = number.join(parts, (F.col("link_key") == F.col("key")) & (F.col("number") < F.col("until")) & (F.col("number") >= F.col("until") - F.col("n")))
    seat = seat.select("doc_id", "shard", (F.col("part_slot") + F.col("number") - F.col("until") + F.col("n")).alias("slot"))
    placed = scratch.keep(seat.where(F.col("slot") < _per_shard(capacity)), "placed")

    taken = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    free_from, ends, end = [taken.get(s, 0) for s in range(shards)], [], 0
    for s in range(shards):
        end += capacity[s] - free_from[s]
        ends.append(end)
    rest = nodes.select("doc_id").join(placed.select("doc_id"), "doc_id", "left_anti").withColumn("all", F.lit(0))
    rest = with_offset(scratch.keep(rest, "rest"), "all", "doc_id", name="number")
    shard = sum((F.col("number") >= e).cast("int") for e in ends[:-1]) if shards > 1 else F.lit(0)
    start = [e - capacity[s] for s, e in enumerate(ends)]
    filled = rest.withColumn("shard", shard).select("doc_id", "shard", (F.col("number") - _per_shard(start)).alias("slot"))
    return nodes.join(placed.unionByName(filled), "doc_id")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` on 24 shards of equal row counts, equal texts together where they fit."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    nodes = docs.select(
        "doc_id", (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), F.unhex(F.md5(data)).alias("link_key")
    )
    return balanced_shards(nodes).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
