"""A searchable index of the words of a corpus, for finding benchmark passages in it.

Documents are dealt into shards.  For each shard the suffixes of its word
sequence are sorted, and what is kept is the word before each suffix, as a
wavelet matrix of bits, and the places of every ``SAMPLED``-th word.  A phrase is
found backwards from its last word: two ranks a word narrow the range of suffixes
that start with it.  The range's places follow by stepping back to a word whose
place is kept.  The texts themselves aren't needed for a search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.hashing import text_blocks
from tidemark.llm.words import LETTERS_AND_DIGITS, words_of

#: Bytes of text in a shard; a longer document is a shard of its own.
SHARD_BYTES = 12 << 20
#: In each document every so many words one place is kept.
SAMPLED = 16
#: Stands for a document's end, where no phrase goes on.
END = 0


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of a sequence in sorted order.  Every ``END`` in it is smaller than words and earlier ends."""
    n, ends = len(codes), codes == END
    first = np.where(ends, np.cumsum(ends) - 1, codes.astype(np.int64) + ends.sum())
    width = int(first.max(initial=0)).bit_length() or 1
    known = max(1, min(62 // width, n))
    key = np.zeros(n, np.int64)
    for i in range(known):  # as many words as fit are compared at once
        key <<= width
        key[: n - i] |= first[i:]
    order = np.argsort(key)
    new = np.ones(n, bool)
    new[1:] = np.diff(key[order]) != 0
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    while True:
        single = new.copy()
        single[:-1] &= new[1:]
        tied = np.flatnonzero(~single)  # suffixes equal in the words compared so far
        if not len(tied):
            return order
        suffix = order[tied]
        key = rank[suffix] * n + rank[suffix + known]
        by_key = np.argsort(key)
        order[tied], key = suffix[by_key], key[by_key]
        new[tied[1:]] = np.diff(key) != 0
        rank[order[tied]] = np.maximum.accumulate(np.where(new[tied], tied, 0))
        known *= 2


class WaveletMatrix:
    """Ranks and values of a sequence of numbers, kept as one row of bits for each binary digit."""

    def __init__(self, bits: np.ndarray, n: int) -> None:
        self.bits, self.n = bits, n
        self.ones = np.zeros((len(bits), bits.shape[1] + 1), np.int64)
        np.cumsum(np.bitwise_count(bits), axis=1, out=self.ones[:, 1:])
        self.zeros = n - self.ones[:, -1]

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        rows = []
        for digit in reversed(range(int(values.max(initial=0)).bit_length() or 1)):
            ones = (values >> digit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            rows.append(np.pad(packed, (0, -len(packed) % 8 + 8)).view("<u8"))
            values = np.concatenate([values[~ones], values[ones]])
        return cls(np.array(rows), len(values))

    def _ones_before(self, level: int, at: np.ndarray) -> np.ndarray:
        word, below = at >> 6, (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.ones[level, word] + np.bitwise_count(self.bits[level, word] & below)

    def rank(self, values: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each value comes before its place ``at``."""
        start = np.zeros(len(at), np.int64)
        for level in range(len(self.bits)):
            one = values >> (len(self.bits) - 1 - level) & 1 == 1
            ends = [self._ones_before(level, x) for x in (start, at)]
            start, at = (np.where(one, self.zeros[level] + ones, x - ones) for x, ones in zip((start, at), ends, strict=True))
        return at - start

    def value_and_rank(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value at each place, and how often it comes before."""
        value, start = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        for level in range(len(self.bits)):
            one = self.bits[level, at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1) == 1
            value = value * 2 + one
            ends = [self._ones_before(level, x) for x in (start, at)]
            start, at = (np.where(one, self.zeros[level] + ones, x - ones) for x, ones in zip((start, at), ends, strict=True))
        return value, at - start


@dataclass
class Shard:
    """The index of some documents.

    Words are numbered from 1 as in ``words``.  ``starts`` has the place of each document's first word, ends counting as
    words, and one entry more.
    """

    words: pa.Array
    starts: np.ndarray
    before: WaveletMatrix
    is_kept: WaveletMatrix
    kept: np.ndarray

    @classmethod
    def of(cls, texts: list[pa.Array]) -> Shard:
        parts = [words_of(block, LETTERS_AND_DIGITS) for text in texts for block in text_blocks(text, 1 << 20)]
        coded = pa.chunked_array([words.dictionary_encode() for words, _ in parts], pa.dictionary(pa.int32(), pa.large_binary())).unify_dictionaries()
        words = coded.chunk(0).dictionary
        sizes = np.concatenate([np.diff(at) for _, at in parts])
        starts = np.concatenate([[0], np.cumsum(sizes + 1)])
        codes = np.full(starts[-1], END, np.int32)
        inside = np.ones(len(codes), bool)
        inside[starts[1:] - 1] = False
        codes[inside] = np.concatenate([chunk.indices.to_numpy() for chunk in coded.chunks]) + 1
        order = suffix_order(codes)
        place = np.arange(len(codes)) - np.repeat(starts[:-1], sizes + 1)
        kept = place[order] % SAMPLED == 0
        return cls(words, starts, WaveletMatrix.of(codes[order - 1]), WaveletMatrix.of(kept.astype(np.int32)), order[kept].astype(np.int32))

    def first_rows(self) -> np.ndarray:
        """For each word the number of suffixes that start with a smaller one."""
        every = np.arange(len(self.words) + 2)
        return np.concatenate([[0], np.cumsum(self.before.rank(every, np.full(len(every), self.before.n)))])

    def find(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of phrases, as (number of the phrase, place).  Rows of ``phrases`` end with their last word; -1 is no word of the shard."""
        first = self.first_rows()
        number = np.flatnonzero(~((phrases < 0) & (np.arange(phrases.shape[1]) >= phrases.shape[1] - sizes[:, None])).any(axis=1) & (sizes > 0))
        low, high, done = np.zeros(len(number), np.int64), np.full(len(number), self.before.n), []
        for step in range(1, phrases.shape[1] + 1):
            word = phrases[number, -step].astype(np.int64)
            low, high = (first[word] + self.before.rank(word, x) for x in (low, high))
            ended = sizes[number] == step
            done.append((number[ended], low[ended], high[ended]))
            on = ~ended & (low < high)
            number, low, high = number[on], low[on], high[on]
        number, low, high = (np.concatenate(x) for x in zip(*done, strict=True))
        count = np.maximum(high - low, 0)
        number = np.repeat(number, count)
        return number, self._places(np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum()), first)

    def _places(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The places of suffixes, by stepping back to one that is kept."""
        out, on = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for steps in range(SAMPLED):
            kept, before = self.is_kept.value_and_rank(rows)
            hit = kept == 1
            out[on[hit]] = self.kept[before[hit]] + steps
            on, rows = on[~hit], rows[~hit]
            word, before = self.before.value_and_rank(rows)
            rows = first[word] + before
        return out


INDEX_COLUMNS = "ids array<{id}>, words binary, starts binary, bits binary, kept_bits binary, kept binary"


def _packed_words(words: pa.Array) -> bytes:
    sink = pa.BufferOutputStream()
    batch = pa.record_batch([words.cast(pa.large_binary())], ["word"])
    with pa.ipc.new_stream(sink, batch.schema) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def index_shards(docs: DataFrame) -> DataFrame:
    """The index of ``docs`` (doc_id, text), a row for each shard; every row of ``docs`` is in one."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            done = 0
            for block in text_blocks(batch.column(1), SHARD_BYTES):
                ids.append(batch.column(0).slice(done, len(block)))
                texts.append(block)
                done += len(block)
                size += block.nbytes
                if size >= SHARD_BYTES:
                    yield row(ids, texts)
                    ids, texts, size = [], [], 0
        if texts:
            yield row(ids, texts)

    def row(ids: list[pa.Array], texts: list[pa.Array]) -> pa.RecordBatch:
        shard = Shard.of(texts)
        data = [_packed_words(shard.words), *(x.tobytes() for x in (shard.starts, shard.before.bits, shard.is_kept.bits, shard.kept))]
        every = pa.concat_arrays(ids)
        ids = pa.ListArray.from_arrays(pa.array([0, len(every)], pa.int32()), every)
        return pa.RecordBatch.from_arrays([ids, *(pa.array([x], pa.binary()) for x in data)], ["ids", "words", "starts", "bits", "kept_bits", "kept"])

    return docs.select("doc_id", "text").mapInArrow(build, INDEX_COLUMNS.format(id=dict(docs.dtypes)["doc_id"]))


def opened(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, Shard]]:
    """The document ids and index of each shard in rows of an index."""
    for i in range(len(batch)):
        words, starts, bits, kept_bits, kept = (batch.column(c)[i].as_buffer() for c in range(1, 6))
        words, starts = pa.ipc.open_stream(words).read_all()["word"].combine_chunks(), np.frombuffer(starts, np.int64)
        digits = len(words).bit_length() or 1
        before, is_kept = (WaveletMatrix(np.frombuffer(x, "<u8").reshape(n, -1), starts[-1]) for x, n in ((bits, digits), (kept_bits, 1)))
        yield batch.column(0)[i].values, Shard(words, starts, before, is_kept, np.frombuffer(kept, np.int32))
