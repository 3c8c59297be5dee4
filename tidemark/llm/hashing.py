"""Vectorised hashing of the words in Arrow string columns.

A whole column is hashed with a few array passes instead of a Python loop over
words: every byte is weighted with a power of an odd number, and a word's hash
is the difference of two running sums, scaled back to position zero (all
modulo 2**64).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 18
#: A table of hashes has so many bits for each, up to a bound.
BITS_EACH, MOST_BITS = 32, 1 << 28
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

SPACE, WORD, MARK = 0, 1, 2
#: Words are runs of anything but white space.
WORDS = np.full(256, WORD, np.uint8)
WORDS[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = SPACE
#: Letters, digits and non-ASCII characters form words; runs of ASCII punctuation are tokens of their own.
WORDS_AND_MARKS = WORDS.copy()
WORDS_AND_MARKS[[i for i in range(33, 127) if not chr(i).isalnum() and chr(i) != "_"]] = MARK

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n + 1:
        size = max(n, BLOCK_BYTES) + 1
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every bit given."""
    x = x ^ np.uint64(seed * _BASE & _MASK)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _blank_wide_spaces(data: np.ndarray) -> np.ndarray:
    """Turn non-ASCII white space (no-break, ideographic and so on) into plain blanks."""
    n = len(data)
    spots = []
    for lead, ok in (
        (0xC2, lambda b, c: (b == 0x85) | (b == 0xA0)),
        (0xE1, lambda b, c: (b == 0x9A) & (c == 0x80)),
        (0xE2, lambda b, c: ((b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF))) | ((b == 0x81) & (c == 0x9F))),
        (0xE3, lambda b, c: (b == 0x80) & (c == 0x80)),
    ):
        at = np.flatnonzero(data == lead)
        if len(at):
            at = at[ok(data[np.minimum(at + 1, n - 1)], data[np.minimum(at + 2, n - 1)])]
            spots.append(at[:, None] + np.arange(2 if lead == 0xC2 else 3))
    if any(len(x) for x in spots):
        data = data.copy()
        data[np.concatenate([x.ravel() for x in spots])] = 32
    return data


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Slices of a string column of about ``size`` bytes each; one longer text is a slice of its own."""
    texts = texts.cast(pa.large_string())
    ends = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).cumsum()
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def token_hashes(texts: pa.Array, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of one text block, and where each text's tokens start (one entry more than texts).

    Null texts count as empty.  ``classes`` says for each byte whether it is white space or which kind of token it is in.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    data, bounds = _blank_wide_spaces(data), offsets - offsets[0]
    kind = classes[data]
    change = np.empty(len(data) + 1, bool)
    change[0] = change[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[bounds] = True
    edges = np.flatnonzero(change)
    first, last = edges[:-1], edges[1:]
    tokens = kind[first] != SPACE
    first, last = first[tokens], last[tokens]
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[last] - sums[first]) * down[first]), np.searchsorted(first, bounds)


def shingle_hashes(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed word runs of each text of a block, sorted within it, and where each text's runs start.

    Case is ignored.  A text of fewer words is one run of all its words; a text without words has none.
    """
    hashes, at = token_hashes(pc.utf8_lower(texts), WORDS)
    counts = np.diff(at)
    runs = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    owner = np.repeat(np.arange(len(counts)), runs)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    first, end = at[owner] + place, at[owner + 1]
    value = np.zeros(len(owner), np.uint64)
    for i in range(words):
        inside = first + i < end
        word = hashes[np.minimum(first + i, len(hashes) - 1)] if len(hashes) else value
        value = np.where(inside, mix(value + word, i + 1), value)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def bit_table(hashes: DataFrame) -> np.ndarray:
    """A table with a bit for each value of ``hashes`` (hash long), whose size has a fixed bound; see :func:`in_table`."""
    bits = min(MOST_BITS, max(64, 1 << (BITS_EACH * hashes.count()).bit_length()))
    bit = F.col("hash").bitwiseAND(F.lit(bits - 1))
    words = hashes.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(hash & 63))")).alias("bits")).toArrow()
    table = np.zeros(bits // 64, np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for all hashes that the table was made from, and for few others."""
    bit = hashes.view(np.uint64) & np.uint64(64 * len(table) - 1)
    return table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1) == 1
