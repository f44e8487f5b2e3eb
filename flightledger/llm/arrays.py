"""Vectorised text helpers for Arrow batches: words and their hashes as numpy arrays.

Texts are handled as UTF-8 bytes, many documents at a time, so that a task
spends its time in numpy and not in a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices holding about ``limit`` bytes of text, one document at least.

    Memory per slice is then a fixed multiple of ``limit``, or of one text
    that is longer.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1
            to = min(max(to, at + 1), at + 50_000, batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column end to end, and each text's bounds in them; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _STEP)
    up[0] = 1
    down = np.full(size, np.uint64(pow(int(_STEP), -1, 1 << 64)))
    down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that every bit depends on all input bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _STEP
    return h ^ (h >> np.uint64(32))


class Words:
    """The words of many texts: ``hash`` of each, the text it is in (``doc``) and ``first``, each text's first word.

    ``fold`` maps every byte to the byte that is hashed in its place; bytes
    mapped to 0 separate words. ``stem`` hashes each word's first ``stem_bytes`` bytes.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, fold: np.ndarray, stem_bytes: int = 0):
        folded = fold[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = folded != 0
        cut = np.zeros(len(data) + 1, bool)
        cut[bounds] = True
        self.start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
        self.end = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
        up, down = _powers(1 << max(21, int(len(data) + 1).bit_length()))
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((folded.astype(np.uint64) + np.uint64(0x1F123BB5)) * up[: len(data)], out=total[1:])
        self.hash = mix((total[self.end] - total[self.start]) * down[self.start])
        if stem_bytes:
            to = np.minimum(self.end, self.start + stem_bytes)
            self.stem = mix((total[to] - total[self.start]) * down[self.start] + np.uint64(stem_bytes))
        self.first = np.searchsorted(self.start, bounds)
        self.doc = np.repeat(np.arange(len(bounds) - 1), np.diff(self.first))


def word_strings(folded: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of many texts as one string array, and the text each is in; bytes that are 0 in ``folded`` separate words."""
    inside = folded != 0
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    cuts = bounds[:-1][bounds[:-1] < len(folded)]
    start[cuts] = inside[cuts]
    letters = np.ascontiguousarray(folded[inside])
    offsets = np.append(np.flatnonzero(start[inside]), len(letters)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(letters))
    return words, np.searchsorted(bounds, np.flatnonzero(start), side="right") - 1


def byte_table(separators: bytes, lower: bool = True) -> np.ndarray:
    """A table for :class:`Words`: these bytes separate words, A-Z count as a-z if ``lower``."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[0] = 1
    table[list(separators)] = 0
    return table


#: Words are runs of anything but white space.
BLANK_SEPARATED = byte_table(SPACES)
#: Words are runs of letters and digits; bytes beyond ASCII count as letters.
LETTERS_AND_DIGITS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
