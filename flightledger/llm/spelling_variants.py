"""Words that are one edit apart, and the commonest spelling that each leads to.

Two words that differ by one inserted or deleted letter have letter counts that
differ by 1 in all. Two that differ by one replaced letter have counts that
differ by 2 at most, even if the two halves of a word are counted apart. So a
word's near words lie in a small box around its vector of letter counts. Words
of one length are searched by words of their own length and, in a second tree, by
words of the next shorter one: a k-d tree is split by the count that halves its
words best, down to a few words, and only those searchers go down a branch that
are close enough to the bounds of its vectors. What is left is compared letter by letter.

Vectors are 64 bits that say "this letter at least once" or "at least twice".
So their distance is the number of bits that differ, and the AND and the OR of
some vectors are the bounds of the box they fill.

The top of the tree is cut into boxes of a bounded number of words, one task
each; words close to the edge of a box search it too.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightledger.llm.arrays import byte_table, slices, text_bytes, word_strings
from flightledger.session import Scratch

LEAST_LETTERS, LEAST_OCCURRENCES = 5, 3
#: One in so many pairs of a document and a word loses a letter when words are collected with ``garble``.
GARBLED = 97
#: How many times as frequent as a word another spelling must be to count as its proper form.
FORM_RATIO = 2
#: Words that a task searches at a time, about, and sampled words that find the bounds of its box.
BOX_WORDS, SAMPLE_PER_BOX = 100_000, 64
#: Words left in a branch of the tree when they are compared directly.
LEAF_WORDS = 48
#: Pairs of words whose letters are compared at a time.
COMPARED = 1 << 20
COUNTED_BYTES = 1 << 23

_LETTERS = byte_table(bytes(b for b in range(256) if not (b < 128 and chr(b).isalpha())))
#: Each letter's place in a vector: a to z have their own, other letters share six.
_PLACE = np.array([b - 97 if 97 <= b <= 122 else 26 + b % 6 for b in range(256)])
_NONE, _ALL = np.uint64(0), np.uint64(2**64 - 1)


def word_counts(docs: DataFrame, garble: bool = False) -> DataFrame:
    """``word`` and ``n``, its occurrences: runs of A-Z, a-z and the letters U+00C0 to U+00FF, with A-Z lower-cased.

    With ``garble``, spelling errors are made: where the CRC-32 of
    ``<doc_id>:<word>`` can be divided by 97, a letter that it picks is left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=COUNTED_BYTES):
            data, bounds = text_bytes(batch["text"])
            letters = _LETTERS[data]
            # U+00C0 to U+00FF are the byte C3 and one more.
            accented = np.flatnonzero(data == 0xC3)
            letters[accented], letters[accented + 1] = 0xC3, data[accented + 1]
            words, doc = word_strings(letters, bounds)
            words = words.dictionary_encode()
            spelled, of = words.dictionary, np.asarray(words.indices)
            times = np.bincount(of, minlength=len(spelled))
            if garble and len(of):
                pairs, repeats = np.unique(doc * len(spelled) + of, return_counts=True)
                doc, of = pairs // len(spelled), pairs % len(spelled)
                begun = np.array([crc32(b"%s:" % str("" if d is None else d).encode()) for d in batch["doc_id"].to_pylist()], object)
                written = np.array([*spelled.cast(pa.large_binary()).to_pylist(), None], object)[:-1]
                checks = np.fromiter(map(crc32, written[of], begun[doc]), np.int64, len(of))
                changed = np.flatnonzero(checks % GARBLED == 0)
                np.subtract.at(times, of[changed], repeats[changed])
                wrong: Counter[str] = Counter()
                for i in changed:
                    word = written[of[i]].decode()
                    at = int(checks[i]) % len(word)
                    wrong[word[:at] + word[at + 1 :]] += int(repeats[i])
                spelled = pa.concat_arrays([spelled, pa.array(wrong, pa.large_string())])
                times = np.append(times, np.fromiter(wrong.values(), np.int64, len(wrong)))
            yield pa.RecordBatch.from_arrays([spelled.cast(pa.string()), pa.array(times.astype(np.int64))], ["word", "n"])

    counted = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return counted.where("n > 0 and word <> ''").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: pa.Array, length: int) -> np.ndarray:
    """Equally long words as rows of bytes."""
    return np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8).reshape(-1, length)


def _vectors(letters: np.ndarray, halves: bool) -> np.ndarray:
    """64 bits for each word: which letters it has once and which twice, or which each of its ``halves`` has."""
    second = (np.arange(letters.shape[1]) >= letters.shape[1] // 2) * 32 * halves
    places = 32 * (1 + halves)
    at = _PLACE[letters] + second + np.arange(len(letters))[:, None] * places
    counts = np.bincount(at.ravel(), minlength=len(letters) * places).reshape(-1, places)
    bits = counts > 0 if halves else np.hstack([counts > 0, counts > 1])
    return np.packbits(bits, axis=1).view(np.uint64).ravel()


def _split(vectors: np.ndarray) -> tuple[np.uint64, np.ndarray]:
    """The bit that halves ``vectors`` best, and which of them have it. It is 0 if they are all equal."""
    bits = np.unpackbits(vectors.view(np.uint8).reshape(-1, 8), axis=1)
    share = bits.mean(0)
    best = int(np.abs(share - 0.5).argmin())
    if not 0 < share[best] < 1:
        return _NONE, np.zeros(len(vectors), bool)
    return np.packbits(np.arange(64) == best).view(np.uint64)[0], bits[:, best] > 0


def _away(vectors: np.ndarray, low: np.uint64, high: np.uint64) -> np.ndarray:
    """How far vectors are from a box: bits that all in it have and they lack, and the reverse."""
    return np.bitwise_count(low & ~vectors) + np.bitwise_count(vectors & ~high)


def _boxes(sample: np.ndarray, boxes: int) -> list[tuple[np.uint64, np.uint64]]:
    """Bounds of about ``boxes`` boxes that hold about equally many of ``sample`` and together all vectors."""
    done, todo = [], [(sample, _NONE, _ALL, boxes)]
    while todo:
        vectors, low, high, parts = todo.pop()
        bit, has = _split(vectors) if parts > 1 and len(vectors) else (_NONE, None)
        if not bit:
            done.append((low, high))
            continue
        more = min(max(round(parts * has.mean()), 1), parts - 1)
        todo += [(vectors[~has], low, high & ~bit, parts - more), (vectors[has], low | bit, high, more)]
    return done


def _branches(held: np.ndarray, asking: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search a k-d tree over the vectors ``held``: rows of each lowest branch, and rows of ``asking`` that may be near one."""
    todo = [(np.arange(len(held)), np.arange(len(asking)))]
    while todo:
        rows, who = todo.pop()
        vectors = held[rows]
        who = who[_away(asking[who], np.bitwise_and.reduce(vectors), np.bitwise_or.reduce(vectors)) <= reach]
        if not len(who):
            continue
        bit, has = _split(vectors) if len(rows) > LEAF_WORDS else (_NONE, None)
        if bit:
            todo += [(rows[~has], who), (rows[has], who)]
        else:
            yield rows, who


def _one_more(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the words ``long`` (rows) are the words ``short`` with one letter more."""
    same_start = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(1)
    same_end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return same_start + same_end >= short.shape[1]


def _near_pairs(held: np.ndarray, asking: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``held`` and ``asking`` (words as rows of letters, of equal length or one shorter) that are one edit apart."""
    same = held.shape[1] == asking.shape[1]
    reach = 2 if same else 1
    vectors, theirs = _vectors(held, same), _vectors(asking, same)
    found = [(np.zeros(0, np.int64),) * 2]
    for rows, who in _branches(vectors, theirs, reach):
        step = max(1, COMPARED // len(rows))
        for start in range(0, len(who), step):
            part = who[start : start + step]
            a, b = np.nonzero(np.bitwise_count(vectors[rows][:, None] ^ theirs[part][None, :]) <= reach)
            a, b = rows[a], part[b]
            near = (held[a] != asking[b]).sum(1) == 1 if same else _one_more(asking[b], held[a])
            found.append((a[near], b[near]))
    a, b = (np.concatenate(x) for x in zip(*found))
    return a, b


def _search_box(key: tuple, rows: pa.Table) -> pa.Table:
    """For each word of a box and each that searches it: how many near words it has there, and the commonest."""
    length, shorter = key[0].as_py(), key[1].as_py()
    rows = rows.combine_chunks()
    word, n, home = rows["word"].combine_chunks(), np.asarray(rows["n"]), np.asarray(rows["held"])
    held, asking = np.flatnonzero(home), np.flatnonzero(~home) if shorter else np.arange(len(home))
    of = near = np.zeros(0, np.int64)
    if len(held) and len(asking):
        a, b = _near_pairs(_letters(word.take(pa.array(held)), length), _letters(word.take(pa.array(asking)), length - shorter))
        a, b = held[a], asking[b]
        # Two words of this box find each other, others are found once.
        once = ~home[b]
        of, near = np.concatenate([a, b[once]]), np.concatenate([b, a[once]])
    place = np.empty(len(word), np.int64)
    place[np.asarray(pa.compute.sort_indices(word))] = np.arange(len(word))
    order = np.lexsort((place[near], -n[near], of))
    of, near = of[order], near[order]
    first = np.flatnonzero(np.diff(of, prepend=-1))
    return pa.table({
        "word": word.take(pa.array(of[first])), "n_near": np.diff(np.append(first, len(of))),
        "near": word.take(pa.array(near[first])), "near_n": n[near[first]],
    })


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (``word``, ``n``) that has any: ``n_near`` words one edit away, and the commonest, ``near`` (``near_n`` times).

    Words are distinct and made of a-z and U+00C0 to U+00FF. ``words`` is read three times.
    """
    lengths = words.groupBy(F.char_length("word").alias("length")).agg(F.count("*").alias("n")).where(F.col("n") > BOX_WORDS)
    boxes = {r["length"]: r["n"] // BOX_WORDS + 1 for r in lengths.collect()}
    # The sample grows with the number of boxes only: about 64 words for each 100,000.
    sampled = words.where(F.char_length("word").isin(list(boxes)) & (F.pmod(F.xxhash64("word"), F.lit(BOX_WORDS)) < SAMPLE_PER_BOX))
    sample: dict[int, list[str]] = {}
    for r in sampled.select("word").collect():
        sample.setdefault(len(r["word"]), []).append(r["word"])
    bounds = {
        (length, shorter): _boxes(_vectors(_letters(pa.array(some), length), not shorter), boxes[length])
        for length, some in sample.items() for shorter in (False, True)
    }

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(w) for w in batch["word"].to_pylist()], np.int64)
            for length in np.unique(lengths).tolist():
                own = batch.take(pa.array(np.flatnonzero(lengths == length)))
                letters = _letters(own["word"], length)
                # Words are held with those of their length, for either search, and search the next longer ones.
                for searched, shorter, holds in ((length, False, True), (length, True, True), (length + 1, True, False)):
                    vectors = _vectors(letters, not shorter)
                    at_home = np.zeros(len(letters), bool)
                    for box, (low, high) in enumerate(bounds.get((searched, shorter), [(_NONE, _ALL)])):
                        away = _away(vectors, low, high)
                        held = (away == 0) & holds
                        # Words of one length meet once: in the box that comes later.
                        visits = away <= 1 if not holds else (away <= 2) & at_home & (not shorter)
                        close = np.flatnonzero(held | visits)
                        at_home |= held
                        part = own.take(pa.array(close))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(close), x)) for x in (searched, shorter, box)] + [pa.array(held[close]), part["word"], part["n"]],
                            ["length", "shorter", "box", "held", "word", "n"],
                        )

    dealt = words.select("word", "n").mapInArrow(deal, "length long, shorter boolean, box long, held boolean, word string, n long")
    found = dealt.groupBy("length", "shorter", "box").applyInArrow(_search_box, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n")
    )


def roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """``word`` and ``root``, the last word that ``forms`` (``word``, ``form``) lead to, which must not go in circles."""
    links = scratch.keep(forms.select("word", F.col("form").alias("root")), "roots-0")
    turn = 0
    while True:
        # Each turn doubles the steps that a link spans.
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        turn += 1
        further = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        links = scratch.keep(further, f"roots-{turn}")
        moved = links.where("moved").limit(1).count()
        links = links.drop("moved")
        scratch.drop(f"roots-{turn - 1}")
        if not moved:
            return links


def spelling_groups(docs: DataFrame, garble: bool = False) -> DataFrame:
    """The words of ``docs`` (``doc_id``, ``text``) with their likely proper spelling.

    A word has at least 5 letters and occurs at least 3 times. Returns ``word``,
    its ``form``: the commonest word one edit away (of equal ones the first in the order of code
    points), if it is at least twice as frequent, else null; ``root``, the last
    word that forms lead to; ``n``, ``n_near`` (words one edit away) and ``form_n``. Null texts have no
    words, repeated rows count each time, other columns are ignored. An
    empty table gives an empty result. ``garble`` makes errors for tests, see :func:`word_counts`.
    """
    scratch = Scratch(docs.sparkSession, "spelling")
    words = word_counts(docs, garble).where((F.char_length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_OCCURRENCES))
    words = scratch.keep(words, "words")
    is_form = F.col("near_n") >= FORM_RATIO * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n"),
    )
    found = scratch.keep(found, "found")
    ends = roots(found.where("form is not null"), scratch)
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the words of all ``documents``, some of them garbled on purpose."""
    return spelling_groups(spark.read.parquet(os.path.join(root, "documents.parquet")), garble=True)
