"""Allow and block rules for web addresses, looked up in sorted digest arrays.

A rule names a host and the start of a path, such as ``example.com/en/``. It
fits an address of that host or of any host below it whose path starts so. The
longest rule that fits decides.

Rules are kept in files of sorted 64-bit digests with their full texts. Spark
hands the files to every executor, where all tasks share one mapping of them into
memory; a list of many millions of rules costs disk there, but no memory of its own
and no shuffle. For each address, the rules that could fit are
spelled out, a binary search over the digests finds those that exist, and
the stored texts confirm them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightledger.session import new_run_dir

#: Rules in one file of a list.
FILE_RULES = 8_000_000
#: Rules for the pages of the corpus: of example.com's English pages only those under www count, and no Spanish or French ones of .net.
PAGE_RULES = [
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"),
]


def host_and_path(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host, A-Z lower-cased, and path of an address; both empty if it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _as_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rules as one value: their number, digests, ends of texts, verdicts and texts."""
    digests, texts, block = [], [], []
    for batch in batches:
        digests.append(np.asarray(batch["digest"]))
        texts += [t.encode() for t in batch["rule"].to_pylist()]
        block += batch["block"].to_pylist()
    numbers = np.concatenate([[len(texts)], *digests, np.cumsum([0, *map(len, texts)])]).astype("<i8")
    content = numbers.tobytes() + bytes(block) + b"".join(texts)
    yield pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])


@lru_cache(maxsize=None)
def _mapped(path: str) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Digests, texts and verdicts of a file of rules, mapped into memory."""
    content = np.memmap(path, np.uint8, "r")
    n = int(content[:8].view("<i8")[0])
    digests, ends = content[8 : 8 + 8 * n].view("<i8"), content[8 + 8 * n : 16 + 16 * n]
    block, texts = content[16 + 16 * n : 16 + 17 * n], content[16 + 17 * n :]
    return digests, pa.LargeStringArray.from_buffers(n, pa.py_buffer(ends), pa.py_buffer(texts)), block > 0


def _share_files(spark: SparkSession, path: str) -> list[str]:
    """Have every executor fetch the files written to ``path``; returns their names there."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = []
    for f in files:
        if f.getPath().getName().startswith("part-"):
            spark.sparkContext.addFile(f.getPath().toString())
            names.append(f.getPath().getName())
    return names


class RuleList:
    """A list of rules in digest files under ``path``, a new folder on storage the cluster shares."""

    def __init__(self, rules: DataFrame, path: str):
        """Build the list from ``rule`` and ``verdict`` (``allow`` or ``block``). Null rules are left out; one given both ways blocks."""
        rules = rules.where("rule is not null").groupBy("rule").agg(F.max("verdict").alias("verdict"))
        rule_host = F.substring_index("rule", "/", 1)
        path_length = F.char_length("rule") - F.char_length(rule_host)
        found = rules.groupBy(path_length.alias("length")).agg(F.count("*").alias("n"), F.max(F.size(F.split(rule_host, r"\."))).alias("labels")).collect()
        # What rules look like tells which parts of an address are worth a look.
        self.path_lengths = sorted(r["length"] for r in found)
        self.most_labels = max([1, *(r["labels"] for r in found)])
        parts = sum(r["n"] for r in found) // FILE_RULES + 1
        dealt = rules.select(F.xxhash64("rule").alias("digest"), "rule", (F.col("verdict") == "block").alias("block"))
        dealt = dealt.repartitionByRange(parts, "digest").sortWithinPartitions("digest")
        # The text writer puts the bytes of a value into the file as they are.
        dealt.mapInArrow(_as_file, "content binary").select(F.col("content").cast("string").alias("value")).write.text(path)
        self.files = _share_files(rules.sparkSession, path)

    def judge(self, addresses: DataFrame, default: str = "allow") -> DataFrame:
        """Add ``rule``, the longest that fits an address (``host``, ``path``), and ``verdict``, that rule's or else ``default``.

        Of fitting rules of equal length, the one with the longer host counts. Null or empty hosts fit none.
        Other columns stay; ones named ``rule`` or ``verdict`` are replaced. Repeated rows are judged alike.
        """
        addresses = addresses.drop("rule", "verdict")
        others = addresses.columns
        host, files = F.col("host"), self.files
        labels = F.sequence(F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(self.most_labels)))
        hosts = F.when(host != "", F.transform(labels, lambda k: F.call_function("substring_index", host, F.lit("."), -k))).otherwise(F.array())
        starts = F.filter(F.array(*[F.lit(n) for n in self.path_lengths]).cast("array<int>"), lambda n: n <= F.char_length("path"))
        starts = F.transform(starts, lambda n: F.substring(F.col("path"), F.lit(1), n))
        could_fit = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda s: F.concat(h, s))))
        asked = addresses.withColumn("_rules", could_fit).withColumn("_digests", F.transform("_rules", lambda r: F.xxhash64(r)))

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lists, digests = batch["_rules"], np.asarray(batch["_digests"].flatten())
                spelled, row = lists.flatten(), np.asarray(pc.list_parent_indices(lists))
                best, blocks = np.full(len(batch), -1), np.zeros(len(batch), bool)
                length = np.zeros(len(batch), np.int64)
                lengths = np.asarray(pc.utf8_length(spelled))
                for name in files:
                    held, texts, block = _mapped(SparkFiles.get(name))
                    at, probe = np.searchsorted(held, digests), np.arange(len(digests))
                    while len(probe):
                        # Different rules may share a digest: go on to the next until it changes.
                        same = at < len(held)
                        same[same] = held[at[same]] == digests[probe[same]]
                        at, probe = at[same], probe[same]
                        right = np.asarray(pc.equal(texts.take(pa.array(at)), spelled.take(pa.array(probe)).cast(pa.large_string())), bool)
                        for i, p in zip(at[right], probe[right]):  # longer hosts come later
                            if lengths[p] >= length[row[p]]:
                                best[row[p]], length[row[p]], blocks[row[p]] = p, lengths[p], block[i]
                        at, probe = at[~right] + 1, probe[~right]
                rule = spelled.take(pa.array(best, mask=best < 0))
                verdict = np.where(best < 0, default, np.where(blocks, "block", "allow"))
                found = [rule.cast(pa.string()), pa.array(verdict, pa.string())]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), *found], [*others, "rule", "verdict"])

        schema = T.StructType([*addresses.schema, T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())])
        return asked.mapInArrow(look_up, schema)


def page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether the address of each of ``pages`` is allowed, by :data:`PAGE_RULES`; others are."""
    rules = RuleList(spark.createDataFrame(PAGE_RULES, "rule string, verdict string"), new_run_dir(spark, "url-rules"))
    host, path = host_and_path(F.col("url"))
    pages = spark.read.parquet(os.path.join(root, "pages.parquet")).select("page_id", host.alias("host"), path.alias("path"))
    return rules.judge(pages)
