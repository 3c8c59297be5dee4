"""Packs tokenised documents into fixed windows with the online sum-of-squares rule.

Each task keeps an array with the number of open windows at every fill level.  A
document's last piece goes to the level where placing it leaves the smallest sum
of squared counts, which keeps all levels in supply and so lets most windows be
filled exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tidemark.llm.encoding import encoder
from tidemark.llm.hashing import text_blocks

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
SEQUENCES_AT_ONCE = 256


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: bytes  # little-endian unsigned 32-bit
    doc_tokens: int

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: 4 * tokens]), self._replace(start=self.start + tokens, ids=self.ids[4 * tokens :])


class SumOfSquaresPacker:
    """Places pieces one by one; full windows are returned as soon as they are full."""

    def __init__(self, size: int):
        self.size = size
        self.open = np.zeros(size + 1, np.int64)
        self.windows: list[list[list[Piece]]] = [[] for _ in range(size + 1)]

    def best_level(self, tokens: int) -> int:
        """The fill level to place a piece at; 0 opens a new window, and of equal levels the fullest is taken."""
        last = self.size - tokens
        before, after = self.open[: last + 1], self.open[tokens:]
        change = 2 * (after - before + 1)
        change[-1] -= 1  # a window that gets full leaves the count
        change[0] = 2 * after[0] + 1
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return last - int(np.argmin(change[::-1]))

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece.ids) >= 4 * self.size:
            full, piece = piece.cut(self.size)
            yield [full]
        tokens = len(piece.ids) // 4
        if not tokens:
            return
        level = self.best_level(tokens)
        window = self.windows[level].pop() if level else []
        self.open[level] -= level > 0
        window.append(piece)
        if level + tokens == self.size:
            yield window
        else:
            self.windows[level + tokens].append(window)
            self.open[level + tokens] += 1

    def finish(self) -> Iterator[list[Piece]]:
        """Close the open windows: the emptiest are cut up to fill the fullest, so that one stays unfilled at most."""
        left = [(level, window) for level, at in enumerate(self.windows) for window in at]
        spare: list[Piece] = []
        first = 0
        while len(left) > first or spare:
            level, window = left.pop() if len(left) > first else (0, [])
            while level < self.size:
                if not spare:
                    if len(left) <= first:
                        break
                    spare, first = left[first][1], first + 1
                piece = spare.pop()
                if len(piece.ids) > 4 * (self.size - level):
                    piece, rest = piece.cut(self.size - level)
                    spare.append(rest)
                window.append(piece)
                level += len(piece.ids) // 4
            yield window


def _rows(sequences: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    rows = []
    for number, window in sequences:
        offset = 0
        for piece in window:
            length = len(piece.ids) // 4
            rows.append((piece.doc_id, piece.start, length, zlib.crc32(piece.ids), piece.doc_tokens, number, offset, piece.ids))
            offset += length
    kinds = [pa.int64()] * 7 + [pa.binary()]
    names = [x.split()[0] for x in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def pack(docs: DataFrame, tokenizer: str, *, end_id: int = 1, size: int = 2048) -> DataFrame:
    """One row per piece of a document in a window of ``size`` tokens, with its ids.

    A document is the ids of its whole text (null counts as empty) and ``end_id``.  ``start`` counts the document's ids
    before the piece, ``offset`` those before it in its window ``sequence_id``.  Documents are taken in the order of
    each task's input and windows never span tasks, so nothing is shuffled; each task leaves one window unfilled at most.
    Repeated rows are packed as often as they occur.  An empty table gives no windows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        packer = SumOfSquaresPacker(size)
        number = TaskContext.get().partitionId() << 36
        ready: list[tuple[int, list[Piece]]] = []

        def documents() -> Iterator[list[Piece]]:
            for batch in batches:
                doc_ids = iter(batch.column(0).to_pylist())
                for block in text_blocks(batch.column(1)):
                    for ids in encode(block.to_pylist()):
                        yield from packer.add(Piece(next(doc_ids), 0, ids + end, len(ids) // 4 + 1))
            yield from packer.finish()

        for window in documents():
            ready.append((number, window))
            number += 1
            if len(ready) == SEQUENCES_AT_ONCE:
                yield _rows(ready)
                ready = []
        if ready:
            yield _rows(ready)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)
