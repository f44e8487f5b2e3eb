"""Packing tokenised documents into training sequences of a fixed length.

Documents are tokenised where they lie; only the lengths of their pieces are
shuffled. Pieces go to groups of bounded size, and each group is packed by
itself: in falling order of length, a piece goes to the open sequence that
leaves the sum of squared counts of open sequences per free length smallest.
Keeping those counts low and even leaves a fitting gap for most later pieces.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightledger.llm.arrays import slices
from flightledger.session import Scratch

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
#: Pieces packed together by one task; waste per group is a few sequences.
GROUP_PIECES = 100_000

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@lru_cache(maxsize=1)
def _encoding(vocabulary: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE tokenizer file's content. Added tokens' strings in a text become those tokens."""
    # Such files write each byte as a printable character: printable Latin-1 ones stand for themselves.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    spec = json.loads(vocabulary)
    if any(t[rule] for t in spec["added_tokens"] for rule in ("lstrip", "rstrip", "single_word")):
        raise ValueError("added tokens that take in blanks or match whole words only are not supported")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Each document's token ids and an end mark, cut into pieces of at most ``size`` tokens.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file that the
    driver can read. Only the first piece of a long document may be shorter
    than ``size``. Returns ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` and, if ``keep_ids``, the ``ids``. A null or empty text is
    the end mark alone.
    """
    with open(tokenizer, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(vocabulary.value).encode
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encode(text, allowed_special="all") if text else []
                ids.append(END_OF_DOCUMENT)
                data = np.array(ids, dtype="<u4")
                ends = range((len(ids) - 1) % size + 1, len(ids) + 1, size)
                for piece, end in enumerate(ends):
                    start = max(0, end - size) if piece else 0
                    part = data[start:end]
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(part), part if keep_ids else None))
            columns = list(zip(*rows))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            n = 6 if keep_ids else 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns[:n], types)], names[:n])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def pack(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, using few sequences of ``size``."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(size + 1)]
    count = np.zeros(size + 1, np.int64)
    used = 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        gaps = np.flatnonzero(count[length:]) + length
        if len(gaps):
            # Moving a sequence from gap g to g - length changes the sum of squares by 2 (count[g - length] - count[g] + 1);
            # a full one leaves the sum altogether.
            left = np.where(gaps == length, -1, count[gaps - length])
            gap = int(gaps[np.argmin(left - count[gaps])])
            number = open_by_gap[gap].pop()
            count[gap] -= 1
        else:
            gap, number, used = size, used, used + 1
        sequence[i], offset[i] = number, size - gap
        if gap > length:
            open_by_gap[gap - length].append(number)
            count[gap - length] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; sequences have no gaps.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``size``);
    other columns are kept. It is read twice, so it should be a stored table.
    """
    groups = -(-pieces.count() // group_pieces) or 1

    def place(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack(group["length"].to_numpy(), size)
        return group.assign(sequence_id=sequence * groups + group["packing_group"], offset=offset).drop(columns="packing_group")

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    spread = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    return pieces.withColumn("packing_group", spread).groupBy("packing_group").applyInPandas(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack them: one row per piece, see the two steps above."""
    scratch = Scratch(docs.sparkSession, "packing")
    return pack_pieces(scratch.keep(token_pieces(docs, tokenizer, size), "pieces"), size)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """All of ``documents`` packed into sequences of 1024 tokens."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    return pack_documents(docs, tokenizer or default_tokenizer())
