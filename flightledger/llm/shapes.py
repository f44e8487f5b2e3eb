"""What text looks like, whatever it says: word shapes such as ``Aa.`` or ``A!``, and repeated words."""

from __future__ import annotations

import numpy as np

from flightledger.llm.arrays import BLANK_SEPARATED, SPACES, Words, byte_table, mix

#: Upper-case letters become A, other letters a, digits 0; white space and signs stay.
_CLASS = np.array(
    [32 if b in SPACES else 65 if 65 <= b <= 90 else 97 if b >= 128 or 97 <= b <= 122 else 48 if 48 <= b <= 57 else b for b in range(256)],
    np.uint8,
)
_AS_WRITTEN = byte_table(SPACES, lower=False)
_REPEATED = np.uint64(0x5EED)


def shape_terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of each word's shape, and a special term for each word equal to the one before; with each one's text.

    A shape has each run of one character class once, so its count does not
    depend on word length.
    """
    kind = _CLASS[data]
    keep = np.ones(len(kind), bool)
    keep[1:] = kind[1:] != kind[:-1]
    keep[bounds[:-1][bounds[:-1] < len(kind)]] = True
    shapes = Words(kind[keep], np.concatenate([[0], np.cumsum(keep)])[bounds], _AS_WRITTEN)
    words = Words(data, bounds, BLANK_SEPARATED)
    again = words.doc[1:][(words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1])]
    terms = np.concatenate([shapes.hash, np.full(len(again), mix(np.array([_REPEATED]))[0])])
    return terms, np.concatenate([shapes.doc, again])
