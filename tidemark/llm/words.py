"""Splits Arrow string columns into words with a few array passes.

A word is a run of letters, or of letters and digits, where every non-ASCII
character counts as a letter.  Only A to Z are lower-cased.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: For each byte, whether it is part of a word.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
LETTERS_AND_DIGITS = LETTERS.copy()
LETTERS_AND_DIGITS[ord("0") : ord("9") + 1] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def words_of(texts: pa.Array, members: np.ndarray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """All words of a column, and where each text's words start (one entry more than texts).  Null texts count as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if bounds[-1] == bounds[0]:
        return pa.array([], pa.large_binary()), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    inside = members[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = (bounds - bounds[0])[:-1]
    edges = edges[edges < len(data)]
    starts[edges] = inside[edges]  # a word ends with its text
    first = np.flatnonzero(starts)
    kept = np.cumsum(inside)
    offsets = np.empty(len(first) + 1, np.int64)
    offsets[:-1] = kept[first] - 1
    offsets[-1] = kept[-1]
    found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[inside]])])
    return found, np.searchsorted(first, bounds - bounds[0])
