"""Exact Jaccard join of documents on word shingles, up to connected groups.

Two similar sets must share one of their rarest shingles. The join therefore
counts all shingles, drops those that only one document has, and indexes the
rarest of the others. Two kinds of work are then skipped:

* Index entries that cannot lead to a result. An entry's position in its
  document's order of rarity bounds the sizes of sets it can match, so whole
  stretches of an index list are passed over.
* Answers that follow from other answers. In each index list one set, the
  pivot, is compared with the rest. Sets similar to it are in its group
  already and are not compared with each other, and two sets whose distances
  to the pivot differ too much cannot be similar. Only what neither rule
  settles is compared directly.

So a group of thousands of near copies costs a few comparisons per copy.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightledger.llm.arrays import BLANK_SEPARATED, Words, mix, slices, text_bytes
from flightledger.llm.components import components
from flightledger.session import Scratch

WORDS_PER_SHINGLE = 5
#: Similarity in hundredths.
SIMILARITY = 75
#: Once so few comparisons per index entry are left, all of them are made at once.
DIRECT_COMPARISONS = 50


def shingle_sets(data: np.ndarray, bounds: np.ndarray, k: int = WORDS_PER_SHINGLE) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's runs of ``k`` words; a shorter text is one run of all its words."""
    words = Words(data, bounds, BLANK_SEPARATED)
    factor = mix(np.arange(1, k + 1, dtype=np.uint64)) | np.uint64(1)
    h = words.hash
    runs = np.zeros(max(len(h) - k + 1, 0), np.uint64)
    for i in range(k):
        runs += h[i : i + len(runs)] * factor[i]
    runs = mix(runs)
    sets = []
    for start, end in zip(words.first, words.first[1:]):
        if end - start >= k:
            sets.append(np.unique(runs[start : end - k + 1]))
        elif end > start:
            n = int(end - start)
            sets.append(mix(np.array([(h[start:end] * factor[:n]).sum() + np.uint64(n)], np.uint64)))
        else:
            sets.append(h[:0])
    return sets


def _binary(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([a.tobytes() for a in arrays], pa.binary())


_BLOCK = "bucket int, batch long, shingles binary, docs binary, extra binary"


def _deal(buckets: int, k: int):
    """Texts to blocks of shingles by hash bucket, and one block with a negative bucket that lists a batch's documents.

    Documents of one task with equal sets are dealt once.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple, int] = {}
        for number, part in enumerate(slices(batches)):
            batch = (TaskContext.get().partitionId() << 32) + number
            ids = part["doc_id"].to_numpy(zero_copy_only=False)
            sets = shingle_sets(*text_bytes(part["text"]), k)
            prints = np.array([(s.sum(), mix(s).sum()) for s in sets], np.uint64).reshape(-1, 2).view(np.int64)
            same_as = np.array([seen.setdefault((*p, len(s)), i) if len(s) else i for p, s, i in zip(prints.tolist(), sets, ids)], np.int64)
            sizes = np.array([len(s) for s in sets], np.int32)
            own = np.flatnonzero((same_as == ids) & (sizes > 0))
            hashes = np.concatenate([sets[i] for i in own]) if len(own) else np.zeros(0, np.uint64)
            docs = np.repeat(own.astype(np.uint16), sizes[own])
            bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            used, starts = np.unique(bucket[order], return_index=True)
            low, docs = hashes[order].astype(np.uint32), docs[order]
            yield pa.RecordBatch.from_arrays([
                pa.array([*used.tolist(), -1 - batch % buckets], pa.int32()),
                pa.array([batch] * (len(used) + 1), pa.int64()),
                _binary([*np.split(low, starts[1:])[: len(used)], ids.astype(np.int64)]),
                _binary([*np.split(docs, starts[1:])[: len(used)], np.column_stack([same_as, prints])]),
                _binary([*[sizes[:0]] * len(used), sizes]),
            ], ["bucket", "batch", "shingles", "docs", "extra"])

    return deal


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _shared_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks without the shingles that one document alone has; ``extra`` tells how many documents have each."""
    for bucket, rows in groupby(_rows(batches), key=lambda r: r[0]):
        if bucket < 0:
            for row in rows:
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], schema=_ARROW_BLOCK)
            continue
        blocks = [(r[1], np.frombuffer(r[2], np.uint32), np.frombuffer(r[3], np.uint16)) for r in rows]
        shingles = np.concatenate([b[1] for b in blocks])
        order = np.argsort(shingles)
        ranked = shingles[order]
        starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        counts = np.diff(np.append(starts, len(ranked)))
        having = np.empty(len(ranked), np.uint16)
        having[order] = np.repeat(np.minimum(counts, 65535), counts).astype(np.uint16)
        out, at = [], 0
        for batch, low, docs in blocks:
            count = having[at : at + len(low)]
            at += len(low)
            if (shared := count > 1).any():
                out.append((batch, low[shared], docs[shared], count[shared]))
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array([bucket] * len(out), pa.int32()), pa.array([o[0] for o in out], pa.int64()), *(_binary([o[i] for o in out]) for i in (1, 2, 3))],
                schema=_ARROW_BLOCK,
            )


_ARROW_BLOCK = pa.schema([("bucket", pa.int32()), ("batch", pa.int64()), ("shingles", pa.binary()), ("docs", pa.binary()), ("extra", pa.binary())])
_SETS = "doc_id long, same_as long, print_1 long, print_2 long, n long, rare long, shared array<long>, indexed array<long>"


def _rare_first(similarity: int):
    """Blocks of one batch to its documents, with the shingles to compare and those to index, rarest first."""

    def regroup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_rows(batches), key=lambda r: r[1]):
            keys, docs, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.uint16)], [np.zeros(0, np.uint16)]
            for bucket, _, first, second, extra in rows:
                if bucket < 0:
                    ids, facts, sizes = np.frombuffer(first, np.int64), np.frombuffer(second, np.int64).reshape(-1, 3), np.frombuffer(extra, np.int32)
                else:
                    keys.append((np.int64(bucket) << 32) | np.frombuffer(first, np.uint32))
                    docs.append(np.frombuffer(second, np.uint16))
                    counts.append(np.frombuffer(extra, np.uint16))
            key, doc, count = np.concatenate(keys), np.concatenate(docs), np.concatenate(counts)
            order = np.lexsort((key, count, doc))
            key = key[order]
            ends = np.searchsorted(doc[order], np.arange(len(ids) + 1))
            rare, shared, indexed = np.zeros(len(ids), np.int64), [None] * len(ids), [None] * len(ids)
            for i, n in enumerate(sizes.tolist()):
                mine = key[ends[i] : ends[i + 1]]
                rare[i] = n - len(mine)
                # A similar set has this many of the n shingles, so it has one of the n - that + 1 rarest.
                first = n + (-similarity * n // 100) + 1 - int(rare[i]) if n else 0
                if len(mine) and first > 0:
                    shared[i], indexed[i] = mine, mine[:first]
            yield pa.RecordBatch.from_arrays([
                pa.array(ids), *map(pa.array, facts.T.copy()), pa.array(sizes, pa.int64()), pa.array(rare),
                pa.array(shared, pa.list_(pa.int64())), pa.array(indexed, pa.list_(pa.int64())),
            ], ["doc_id", "same_as", "print_1", "print_2", "n", "rare", "shared", "indexed"])

    return regroup


def comparable_sets(docs: DataFrame, k: int = WORDS_PER_SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """Each document's set size ``n`` and, where any other can be similar, its ``shared`` and ``indexed`` shingles.

    ``same_as`` is a document with an equal set, or the document itself. Equal
    sets that different tasks dealt are told by ``print_1`` and ``print_2``.
    ``rare`` counts the shingles that no other document has.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_deal(4 * parts, k), _BLOCK)
    shared = blocks.repartition(parts, "bucket").sortWithinPartitions("bucket").mapInArrow(_shared_only, _BLOCK)
    return shared.repartition(parts, "batch").sortWithinPartitions("batch").mapInArrow(_rare_first(similarity), _SETS)


def _reach(n: str, position: str, similarity: int) -> F.Column:
    """Size of the largest set that can be similar to this one, if this is the rarest shingle they share."""
    return F.floor((100 + similarity) * (F.col(n) - F.col(position)) / similarity) - F.col(n)


def _blocks(entries: DataFrame, similarity: int) -> tuple[DataFrame, DataFrame]:
    """Index entries as the smaller and as the larger set of a pair, by blocks of an index list.

    A block is what an index list has of smaller sets of about one size. A
    larger set looks only into the blocks within its reach, often none.
    """
    block = lambda size: F.floor(F.log(size.cast("double")) * 20).cast("int")
    outside = (F.col("component") != F.col("main")).alias("outside")
    common = ["shingle", "doc_id", "n", "reach", "component", "apart", outside]
    smaller = entries.where("reach >= n").select(*common, block(F.col("n")).alias("block"))
    least, most = F.ceil(F.col("n") * similarity / 100), F.least("n", "reach")
    larger = entries.where(most >= least).select(*common, F.explode(F.sequence(block(least), block(most))).alias("block"))
    return smaller, larger


def _comparisons(smaller: DataFrame, larger: DataFrame) -> int:
    """How many pairs of entries a join of the blocks looks at, leaving out pairs within a list's main group."""
    count = lambda side, name: side.groupBy("shingle", "block").agg(F.count("*").alias(name), F.sum(F.col("outside").cast("long")).alias(f"{name}_outside"))
    both = count(smaller, "s").join(count(larger, "l"), ["shingle", "block"])
    return both.agg(F.sum(F.expr("s * l - (s - s_outside) * (l - l_outside)"))).first()[0] or 0


def _direct_pairs(smaller: DataFrame, larger: DataFrame, similarity: int) -> DataFrame:
    """All pairs that neither position nor earlier answers rule out. One of the two is outside the list's main group."""
    x, y = F.col("x.apart"), F.col("y.apart")
    possible = (
        (F.col("y.n") >= F.col("x.n")) & (F.col("y.n") <= F.col("x.reach")) & (F.col("x.n") <= F.col("y.reach"))
        & (F.col("x.component") != F.col("y.component")) & F.coalesce(F.abs(x - y) <= 1 - similarity / 100 + 1e-9, F.lit(True))
    )
    join = lambda s, l: s.alias("x").join(l.alias("y"), ["shingle", "block"]).where(possible)
    found = join(smaller.where("outside"), larger).select("x.doc_id", F.col("y.doc_id").alias("other"))
    return found.union(join(smaller.where("not outside"), larger.where("outside")).select("x.doc_id", F.col("y.doc_id").alias("other")))


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with their sets' ``likeness``."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("shared").alias("shared_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("shared").alias("shared_b"))
    common = F.size(F.array_intersect("shared_a", "shared_b")).cast("long")
    return pairs.join(left, "a").join(right, "b").select("a", "b", common.alias("common"), (F.col("n_a") + F.col("n_b")).alias("sizes"))


def similar_groups(docs: DataFrame, k: int = WORDS_PER_SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``similarity`` hundredths.

    Takes ``doc_id`` (unique and not null) and ``text``. Returns per document
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links
    lead to. Null texts and texts without words link with nothing. An empty
    table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "jaccard-join")
    everything = scratch.keep(comparable_sets(docs, k, similarity), "sets")
    sets = everything.where("indexed is not null")
    prints = ["print_1", "print_2", "n"]
    firsts = sets.groupBy(*prints).agg(F.min("doc_id").alias("first"))
    copies = scratch.keep(sets.select("doc_id", *prints).join(firsts, prints).where("first <> doc_id").select("doc_id", "first"), "copies")
    distinct = sets.select("doc_id", "n", "rare", "indexed").join(copies.select("doc_id"), "doc_id", "left_anti")
    entries = distinct.select("doc_id", "n", "rare", F.posexplode("indexed").alias("at", "shingle"))
    entries = entries.withColumn("position", F.col("rare") + F.col("at")).withColumn("reach", _reach("n", "position", similarity))
    entries = scratch.keep(entries.select("shingle", "doc_id", "n", "rare", "reach", F.lit(None).cast("double").alias("apart")), "entries-0")
    links = everything.where("same_as <> doc_id").select(F.col("doc_id").alias("a"), F.col("same_as").alias("b"))
    links = links.union(copies)
    group, turn = None, 0
    while True:
        turn += 1
        if group is None:
            marked = entries.withColumn("component", F.col("doc_id"))
        else:
            found = group.select(F.col("node").alias("doc_id"), "component")
            marked = entries.join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        # Lists whose documents are all in one group have nothing left to find.
        parts = marked.groupBy("shingle", "component").agg(F.count("*").alias("part"))
        lists = parts.groupBy("shingle").agg(
            F.count("*").alias("groups"), F.max_by("component", F.struct("part", "component")).alias("main")
        ).where("groups > 1").select("shingle", "main")
        open_entries = scratch.keep(marked.join(lists, "shingle"), f"open-{turn}")
        scratch.drop(f"entries-{turn - 1}")
        entry_count = open_entries.count()
        if not entry_count:
            break
        smaller, larger = _blocks(open_entries, similarity)
        # Pivots settle most lists at little cost, so they always come first.
        last = turn > 1 and _comparisons(smaller, larger) <= DIRECT_COMPARISONS * entry_count
        if last:
            pairs = _direct_pairs(smaller, larger, similarity)
        else:
            # An original has fewer shingles of its own than its edited copies. It is the pivot of most of their lists,
            # and near to copies that are not near to each other.
            first = F.struct("rare", F.xxhash64("doc_id", F.lit(turn)), "doc_id", "n", "reach", "component")
            pivots = open_entries.groupBy("shingle").agg(F.min(first).alias("y")).select("shingle", "y.*")
            within = (F.col("x.n") <= F.col("y.reach")) & (F.col("y.n") <= F.col("x.reach"))
            pairs = open_entries.alias("x").join(pivots.alias("y"), "shingle").where("x.component <> y.component").where(within)
            pairs = pairs.select("x.doc_id", F.col("y.doc_id").alias("other"))
        pairs = pairs.select(F.greatest("doc_id", "other").alias("a"), F.least("doc_id", "other").alias("b")).distinct()
        compared = scratch.keep(_compare(pairs, sets), f"compared-{turn}")
        links = links.unionByName(compared.where((100 + similarity) * F.col("common") >= similarity * F.col("sizes")).select("a", "b"))
        group = components(links, scratch, f"components-{turn}")
        if last:
            break
        # Pivots are compared with their whole lists and leave them. What they found helps to settle the rest.
        apart = compared.select("a", "b", (1 - F.col("common") / (F.col("sizes") - F.col("common"))).alias("found"))
        rest = open_entries.join(pivots.select("shingle", F.col("doc_id").alias("pivot")), "shingle").where("doc_id <> pivot")
        rest = rest.withColumns({"a": F.greatest("doc_id", "pivot"), "b": F.least("doc_id", "pivot")}).join(apart, ["a", "b"], "left")
        entries = scratch.keep(rest.select("shingle", "doc_id", "n", "rare", "reach", F.col("found").alias("apart")), f"entries-{turn}")
        scratch.drop(f"open-{turn}")
    if group is None:
        group = components(links, scratch)
    group = group.withColumnRenamed("node", "doc_id")
    return everything.select("doc_id", F.col("n").alias("n_shingles")).join(group, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all ``documents``: five-word shingles, similarity of 0.75 or more."""
    return similar_groups(spark.read.parquet(os.path.join(root, "documents.parquet")))
