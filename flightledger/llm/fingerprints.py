"""I-Match fingerprints: hashes of a document's telling terms under many random lexicons.

Only terms within a band of inverse document frequency count: words that most
texts share say nothing, words of a single text may be noise. A random lexicon
is a set of terms whose hashes begin with the same bits; a document's telling
terms in it are sorted and hashed to one item. Texts that share most terms agree
in some items, equal texts in all. Lexicons get sparser and more numerous as
documents get longer, so that an item always rests on a few terms and every
telling term is in some lexicon of each size.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightledger.session import Scratch

#: Terms count if at least this many documents and at most this share of all documents have them.
LEAST_DOCUMENTS, GREATEST_SHARE = 2, 0.05
#: Texts of up to about ``FEW_TERMS`` telling terms deal them to 2^b random lexicons, once for each b; longer ones use more bits.
FEW_TERMS, LEXICON_BITS = 32, (3, 4, 5)


def distinct_terms(text: F.Column) -> F.Column:
    """64-bit hashes of the distinct lower-case words (letters and digits) of a text."""
    hashes = F.transform(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.xxhash64(w))
    return F.call_function("array_remove", F.array_distinct(hashes), F.xxhash64(F.lit("")))


def _no_terms() -> F.Column:
    return F.array().cast("array<bigint>")


class Lexicon:
    """The terms of ``docs`` (``doc_id``, ``text``) that are telling: those within the band of document frequency.

    Instead of asking for every term of every document whether it is telling,
    which would move them all, it tells documents which of their terms are not.
    A term of a single document names that document. Common terms are few:
    of documents with ``n`` terms each, at most ``n / GREATEST_SHARE`` terms reach that share. Up to ``MOST_LISTED``
    are listed for all tasks; if there are more, documents get lists of their own.
    """

    MOST_LISTED = 10_000

    def __init__(self, docs: DataFrame, documents: int, scratch: Scratch):
        held = docs.select("doc_id", F.explode(distinct_terms(F.col("text"))).alias("term"))
        counted = held.groupBy("term").agg(F.count("*").alias("documents"), F.min("doc_id").alias("holder"))
        self.frequencies = scratch.keep(counted, "frequencies")
        self.most = max(LEAST_DOCUMENTS, GREATEST_SHARE * documents)
        common = self.frequencies.where(F.col("documents") > self.most).select("term")
        listed = common.limit(self.MOST_LISTED + 1).collect()
        self._listed = [r["term"] for r in listed] if len(listed) <= self.MOST_LISTED else []
        outside = self.frequencies.where(F.col("documents") < LEAST_DOCUMENTS).select(F.col("holder").alias("doc_id"), "term")
        if len(listed) > self.MOST_LISTED:
            outside = outside.unionByName(held.join(common, "term").select("doc_id", "term"))
        #: ``outside``: terms of each ``doc_id`` that are not telling, listed ones left out.
        self.outside = outside.groupBy("doc_id").agg(F.collect_list("term").alias("outside"))

    def telling(self, terms: F.Column, outside: F.Column) -> F.Column:
        """``terms`` without listed common terms and those ``outside``."""
        return F.array_except(terms, F.concat(F.coalesce(outside, _no_terms()), F.array(*map(F.lit, self._listed)).cast("array<bigint>")))


def _with_items(df: DataFrame, terms: str, items: str) -> DataFrame:
    """Replace column ``terms`` by ``items``: a sorted 32-bit item per random lexicon that holds any of them, and one for all."""
    octave = F.floor(F.log2(F.greatest(F.size(terms), F.lit(1)) / FEW_TERMS) + 0.5)
    # Sorted terms of one lexicon are neighbours, whatever number of leading bits tells lexicons apart.
    rows = df.withColumns({terms: F.array_sort(terms), "octave": F.greatest(octave, F.lit(0)).cast("int")})
    starts = F.sequence(F.lit(1), F.greatest(F.size(terms), F.lit(1)))

    def opens_lexicon(i: F.Column, bits: int) -> F.Column:
        lexicon = lambda place: F.call_function("shiftright", F.get(terms, place), F.lit(64 - bits) - F.col("octave"))
        return (i == 1) | (lexicon(i - 1) != lexicon(i - 2))

    # A lexicon of fewer bits begins where one of more bits does.
    for b in sorted(LEXICON_BITS, reverse=True):
        rows = rows.withColumn(f"first_{b}", F.filter(starts, lambda i: opens_lexicon(i, b)))
        starts = F.col(f"first_{b}")
    found = F.array(F.hash(F.lit(0), terms))
    for b in LEXICON_BITS:
        end = lambda k: F.coalesce(F.get(f"first_{b}", k + 1), F.size(terms) + 1)
        part = F.transform(f"first_{b}", lambda i, k: F.hash(F.col("octave") + b, F.slice(terms, i, end(k) - i)))
        found = F.concat(found, part)
    return rows.withColumn(items, F.array_sort(F.array_distinct(found))).drop(terms, "octave", *[f"first_{b}" for b in LEXICON_BITS])


def likeness(a: F.Column, b: F.Column) -> F.Column:
    """Shared items as a part of the shorter fingerprint: 1 for equal ones, 0 for ones with nothing in common."""
    return F.size(F.array_intersect(a, b)) / F.least(F.size(a), F.size(b))


def as_text(items: F.Column) -> F.Column:
    return F.array_join(items.cast("array<string>"), " ")


def next_ids(ids: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``next_id`` to ``ids`` (unique ``doc_id``): the next smaller id; the smallest is followed by the greatest."""
    parts = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = ids.repartitionByRange(parts, F.desc("doc_id")).withColumn("part", F.spark_partition_id())
    ranges = scratch.keep(ranges, "ranges")
    firsts = ranges.groupBy("part").agg(F.max("doc_id").alias("first"))
    after = F.lead("first").over(Window.partitionBy(F.lit(0)).orderBy("part"))  # one row per range
    greatest = ranges.agg(F.max("doc_id").alias("greatest"))
    follow = firsts.select("part", after.alias("after")).join(F.broadcast(greatest))
    within = F.lead("doc_id").over(Window.partitionBy("part").orderBy(F.desc("doc_id")))
    return ranges.withColumn("within", within).join(follow, "part").select(
        *ids.columns, F.coalesce("within", "after", "greatest").alias("next_id")
    )


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all ``docs`` (``doc_id``, unique and not null, and ``text``), and of an edited copy of each.

    In the edited copy, the last third of the characters is replaced by the
    beginning of the next document. ``near_edited`` and ``near_next`` tell how
    alike a document's fingerprint is to that of its edited copy and to that of
    the next document. A null text counts as empty.
    """
    scratch = Scratch(docs.sparkSession, "fingerprints")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    third = F.floor(F.char_length("text") / 3).cast("int")
    tail = F.substring("text", F.lit(1), F.char_length("text") - third)
    word = r"^[\p{L}\p{N}]*+"
    last_word = lambda text: F.reverse(F.regexp_extract(F.reverse(text), word, 0))
    ids = docs.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), third.alias("third"), last_word(tail).alias("cut_word"))
    pairs = scratch.keep(next_ids(ids, scratch), "pairs")
    lexicon = Lexicon(docs, pairs.count(), scratch)

    # All joins need the same texts dealt by doc_id, so Spark shuffles them once.
    known = docs.join(lexicon.outside, "doc_id", "left")
    follows = F.col("p.next_id") == F.col("t.doc_id")
    head = F.substring("t.text", F.lit(1), F.col("third")).alias("head")

    # The words at the seam and at the end of an edited text may be new to it, so they are looked up.
    ends = pairs.alias("p").join(docs.alias("t"), follows).select("p.doc_id", "cut_word", head)
    edges = F.array(F.concat("cut_word", F.regexp_extract("head", word, 0)), last_word(F.col("head")))
    edges = ends.select("doc_id", F.explode(F.array_distinct(F.transform(edges, lambda w: F.xxhash64(F.lower(w))))).alias("term"))
    band = lexicon.frequencies.where(F.col("documents").between(LEAST_DOCUMENTS, lexicon.most)).select("term")
    unknown = edges.join(band, "term", "left_anti").groupBy("doc_id").agg(F.collect_list("term").alias("unknown"))

    def with_print(df: DataFrame, text: F.Column, outside: F.Column, name: str) -> DataFrame:
        """Add the fingerprint of ``text``. Without any telling term, all its terms make it."""
        df = df.withColumn("terms", distinct_terms(text)).withColumn("telling", lexicon.telling(F.col("terms"), outside))
        df = df.withColumn("telling", F.when(F.size("telling") > 0, F.col("telling")).otherwise(F.col("terms"))).drop("terms")
        return _with_items(df, "telling", name)

    printed = with_print(known, F.col("text"), F.col("outside"), "own")
    heads = pairs.alias("p").join(printed.alias("t"), follows).select(
        "p.doc_id", "n_chars", head, F.col("outside").alias("next_outside"), F.col("own").alias("following")
    )
    both = printed.join(heads, "doc_id").join(unknown, "doc_id", "left").withColumn("edited", F.concat(tail, "head"))
    outside = F.concat(*[F.coalesce(c, _no_terms()) for c in ("outside", "next_outside", "unknown")])
    return with_print(both, F.col("edited"), outside, "changed").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("following")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all ``documents`` and how they stand an edit of a third of the text."""
    return edited_fingerprints(spark.read.parquet(os.path.join(root, "documents.parquet")))
