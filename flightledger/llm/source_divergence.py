"""How far the sources of a language differ in their vocabulary, pair by pair and term by term.

Every group of documents, a source within a language, gives each of the
language's terms a smoothed share of its words, in billionths. Two groups
differ in a term by ``(p - q)^2 / (p + q)``, rounded down, and in all by the sum
over all terms of the language.

A share depends only on how often the group has the term. So each group keeps
one bitmap of terms for each count that occurs; the terms that one source has
``i`` times and another ``j`` times are the set bits of the AND of two bitmaps, and their number
is multiplied by the one difference they share. Terms that a group lacks need
no bitmap: they are what is left when all its others are taken away. Bitmaps
are cut into words of 64 terms, which tasks handle one at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightledger.llm.arrays import byte_table, slices, text_bytes, word_strings
from flightledger.llm.ranks import with_offset
from flightledger.session import Scratch

#: A term belongs to a language if at least this many of its documents have it.
LEAST_DOCUMENTS = 10
#: How many of the terms that a source favours are reported.
TOP_TERMS = 10
#: Bytes of text whose terms a task counts at a time.
COUNTED_BYTES = 1 << 23
#: Sources that a task compares with as many others at a time.
TILE = 32

#: Terms are runs of ASCII letters and of all characters beyond ASCII; only A-Z are lower-cased.
_TERM_BYTES = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))


def term_counts(docs: DataFrame) -> DataFrame:
    """``n`` occurrences in ``documents`` documents of each ``term`` per ``lang`` and ``source``.

    A group also has one row with a null term and zeros, so groups without
    any term are there too.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=COUNTED_BYTES):
            data, bounds = text_bytes(batch["text"])
            words, doc = word_strings(_TERM_BYTES[data], bounds)
            words = words.dictionary_encode()
            terms = len(words.dictionary)
            pairs, times = np.unique(doc * terms + np.asarray(words.indices), return_counts=True)
            langs, sources = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
            group = np.asarray(langs.indices).astype(np.int64) * len(sources.dictionary) + np.asarray(sources.indices)
            keys, at = np.unique(group[pairs // max(terms, 1)] * terms + pairs % max(terms, 1), return_inverse=True)
            groups = np.unique(group)
            of = np.concatenate([keys // max(terms, 1), groups])
            yield pa.RecordBatch.from_arrays(
                [
                    langs.dictionary.take(pa.array(of // len(sources.dictionary))),
                    sources.dictionary.take(pa.array(of % len(sources.dictionary))),
                    pa.concat_arrays([words.dictionary.take(pa.array(keys % max(terms, 1))).cast(pa.string()), pa.nulls(len(groups), pa.string())]),
                    pa.array(np.append(np.bincount(at, times, len(keys)), np.zeros(len(groups))).astype(np.int64)),
                    pa.array(np.append(np.bincount(at, minlength=len(keys)), np.zeros(len(groups))).astype(np.int64)),
                ],
                ["lang", "source", "term", "n", "documents"],
            )

    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = texts.mapInArrow(count, "lang string, source string, term string, n long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(n: F.Column, words: F.Column, terms: F.Column) -> F.Column:
    """The smoothed share of a term in billionths, exact for counts of any size."""
    scaled = (n + 2).cast("decimal(27,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return _div(scaled, (words + 2 * terms).cast("decimal(20,0)")) + 1


def difference(p: F.Column, q: F.Column) -> F.Column:
    return _div((p - q) * (p - q), p + q)


def _div(a: F.Column, b: F.Column) -> F.Column:
    return F.call_function("div", a, b)


def _differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p[:, None] - q[None, :]) ** 2 // (p[:, None] + q[None, :])


def _tile_sums(number: np.ndarray, p: np.ndarray, bits: np.ndarray, left: np.ndarray, right: np.ndarray, first: tuple[int, int]) -> np.ndarray:
    """What the terms of one bitmap word add to the differences of two tiles of sources, if terms that both lack count 0.

    ``bits`` are the terms to which source ``number`` gives share ``p``; rows
    are in order of ``number``. ``left`` and ``right`` are the shares that each
    source of the tiles, which begin with the sources ``first``, gives to terms it lacks.
    """
    both_lack = _differences(left, right)
    total = np.zeros(both_lack.shape, np.int64)
    a = slice(*np.searchsorted(number, [first[0], first[0] + len(left)]))
    b = slice(*np.searchsorted(number, [first[1], first[1] + len(right)]))
    row, column = number[a] - first[0], number[b] - first[1]
    joint = np.bitwise_count(bits[a][:, None] & bits[b][None, :])
    i, j = np.nonzero(joint)
    n, p_i, p_j = joint[i, j].astype(np.int64), p[a][i], p[b][j]
    both_have = n * ((p_i - p_j) ** 2 // (p_i + p_j) - both_lack[row[i], column[j]])
    np.add.at(total.reshape(-1), row[i] * len(right) + column[j], both_have)
    for source, share_of, terms, others, lack, sums, of, met in (
        (row, p[a], bits[a], right, both_lack, total, i, column[j]),
        (column, p[b], bits[b], left, both_lack.T, total.T, j, row[i]),
    ):
        if len(source):
            # Terms of a bitmap that another source lacks: all but those it shares with any of the other's bitmaps.
            alone = np.repeat(np.bitwise_count(terms).astype(np.int64)[:, None], len(others), 1)
            np.subtract.at(alone.reshape(-1), of * len(others) + met, n)
            starts = np.flatnonzero(np.diff(source, prepend=-1))
            sums[source[starts]] += np.add.reduceat(alone * (_differences(share_of, others) - lack[source]), starts, axis=0)
    return total


def pair_sums(levels: DataFrame, unseen: dict[str, list[int]], spans: int) -> DataFrame:
    """``value`` for each ``lang`` and pair of sources (``number``, ``other``): their differences, if terms that both lack count 0.

    ``levels`` has the bitmaps: ``bits`` of word ``block`` are the terms to
    which source ``number`` gives share ``p``. ``unseen`` has, for each source of a language, its share of
    terms it lacks. The words of a language are summed up in ``spans`` tasks, for each pair of tiles of sources.
    """

    def add(key: tuple, rows: pa.Table) -> pa.Table:
        lang, left, right, _ = (k.as_py() for k in key)
        rows = rows.sort_by([("block", "ascending"), ("number", "ascending")])
        block, number, p, bits = (rows[c].to_numpy() for c in ("block", "number", "p", "bits"))
        shares = [np.array(unseen[lang][t * TILE : (t + 1) * TILE]) for t in (left, right)]
        total = np.zeros([len(s) for s in shares], np.int64)
        cuts = [*np.flatnonzero(np.diff(block, prepend=-1)), len(block)]
        for start, end in zip(cuts, cuts[1:]):
            total += _tile_sums(number[start:end], p[start:end], bits[start:end].view(np.uint64), *shares, (left * TILE, right * TILE))
        a, b = np.indices(total.shape).reshape(2, -1)
        a, b, value = a + left * TILE, b + right * TILE, total.ravel()
        if left != right:
            a, b, value = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([value, value])
        return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "number": a, "other": b, "value": value})

    tiles = F.create_map(*[F.lit(x) for k, v in unseen.items() for x in (k, (len(v) - 1) // TILE)])
    own, met = F.floor(F.col("number") / TILE), F.explode(F.sequence(F.lit(0), tiles[F.col("lang")]))
    tiled = levels.withColumn("own", own).withColumn("met", met).withColumn("span", F.pmod("block", F.lit(spans)))
    tiled = tiled.select("lang", F.least("own", "met").alias("left"), F.greatest("own", "met").alias("right"), "span", "block", "number", "p", "bits")
    parts = tiled.groupBy("lang", "left", "right", "span").applyInArrow(add, "lang string, number long, other long, value long")
    return parts.groupBy("lang", "number", "other").agg(F.sum("value").alias("value"))


def vocabulary_divergence(docs: DataFrame) -> DataFrame:
    """How the vocabularies of the sources of each language differ.

    Takes ``text``, ``lang`` and ``source``; null counts as empty, other columns
    are ignored, repeated rows count each time. Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank``. In part ``pair``, ``item`` is each other source of the
    language and ``value`` their difference over all terms. In part ``term``,
    ``item`` is one of the terms that the source favours most against the whole
    language. Ties are ranked by ``item``. A language without terms has pairs of
    value 0; a source alone in its language has none. An empty table gives an empty result.

    The number of sources in a language must be small enough for a result row per pair.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "divergence")
    counts = scratch.keep(term_counts(docs), "counts")
    kept = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
    kept = scratch.keep(kept.where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents"), "kept")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_words"))
    numbered = scratch.keep(with_offset(kept, "lang", "term", name="id"), "numbered")
    used = scratch.keep(counts.where("term is not null").join(numbered, ["lang", "term"]).drop("documents"), "used")

    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long") - 1
    zero = F.lit(0).cast("long")
    groups = counts.where("term is null").select("lang", "source").withColumn("number", number)
    groups = groups.join(used.groupBy("lang", "source").agg(F.sum("n").alias("words")), ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.select("lang", "source", "number", *[F.coalesce(c, zero).alias(c) for c in ("words", "terms", "lang_words")])
    # Where a language has no terms, no share is ever asked for.
    groups = groups.withColumn("unseen", F.when(F.col("terms") > 0, share(zero, F.col("words"), F.col("terms"))).otherwise(1))
    groups = scratch.keep(groups, "groups")
    unseen: dict[str, list[int]] = {}
    for r in groups.orderBy("lang", "number").collect():
        unseen.setdefault(r["lang"], []).append(r["unseen"])

    shares = used.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("words"), F.col("terms")))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("id") % 64).cast("int"))
    levels = shares.groupBy("lang", "number", "p", F.floor(F.col("id") / 64).alias("block")).agg(F.bit_or(bit).alias("bits"))
    pairs = groups.alias("g").join(groups.alias("h"), "lang").where("g.number <> h.number").select(
        "lang", "g.source", "g.number", F.col("h.number").alias("other"), F.col("h.source").alias("item"),
        (F.col("g.terms") * difference(F.col("g.unseen"), F.col("h.unseen"))).alias("both_lack"),
    )
    if unseen:
        spans = int(spark.conf.get("spark.sql.shuffle.partitions"))
        pairs = pairs.join(pair_sums(levels, unseen, spans), ["lang", "number", "other"], "left")
    else:
        pairs = pairs.withColumn("value", zero)
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", (F.col("both_lack") + F.coalesce("value", zero)).alias("value"))

    q = share(F.col("lang_n"), F.col("lang_words"), F.col("terms"))
    favoured = shares.withColumn("q", q).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), difference(F.col("p"), F.col("q")).alias("value")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(favoured.withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary differences between all sources of ``documents``."""
    return vocabulary_divergence(spark.read.parquet(os.path.join(root, "documents.parquet")))
