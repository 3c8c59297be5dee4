"""Finds passages of benchmarks in a corpus, by an index of the corpus, and cuts them out."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import new_table_path, shared_files, stored
from tidemark.llm.word_index import Shard, index_shards, opened
from tidemark.llm.words import LETTERS_AND_DIGITS, words_of

#: Consecutive words of a benchmark item that make a document contaminated.
WINDOW = 10
#: Benchmark texts are searched in blocks of about so many bytes.
PHRASE_BYTES = 8 << 20
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class Phrases:
    """The windows of some benchmark items, as numbers of their words."""

    def __init__(self, items: pa.Table, window: int) -> None:
        self.items = items["item"].combine_chunks()
        words, at = words_of(items["text"].combine_chunks(), LETTERS_AND_DIGITS)
        coded = words.dictionary_encode()
        self.words, code = coded.dictionary, np.append(coded.indices.to_numpy(), 0)
        n = np.diff(at)
        windows = np.where(n > 0, np.maximum(n - window + 1, 1), 0)
        self.item = np.repeat(np.arange(len(n)), windows)
        self.sizes = np.minimum(n, window)[self.item]
        end = at[self.item] + np.arange(len(self.item)) - np.repeat(np.cumsum(windows) - windows, windows) + self.sizes
        self.windows = code[np.maximum(end[:, None] - window + np.arange(window), 0)]

    def found_in(self, shard: Shard) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, first word and end of each occurrence of a window."""
        code = pc.fill_null(pc.index_in(self.words, shard.words), -2).to_numpy() + 1
        number, place = shard.find(code[self.windows] if len(code) else self.windows, self.sizes)
        return self.item[number], place, place + self.sizes[number]


def _merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans joined where they overlap or touch."""
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate(end[order]) if len(end) else end
    new = np.ones(len(start), bool)
    new[1:] = start[1:] > end[:-1]
    return start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)] if len(end) else end


def contaminated_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) what it shares with ``benchmark`` (item_id, text).

    Returns doc_id, n_words, ``spans`` (start and end in words of the passages found, merged) and ``items`` (the ids, as sorted
    strings, of items that have a window in the document).  A window is ``window`` consecutive words, or all words of a shorter
    item.  Only A to Z are lower-cased.  Null and empty texts have no words; items of one id count as one, and items without an
    id mark spans but aren't listed.  Other columns are not read.
    """
    spark, path = docs.sparkSession, new_table_path(docs.sparkSession, "phrases")
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    items.repartition(size // PHRASE_BYTES + 1).write.parquet(path)
    kind = dict(docs.dtypes)["doc_id"]
    index = stored(index_shards(docs), "word-index", "uncompressed")

    def blocks() -> Iterator[Phrases]:
        files, folder = shared_files(path)
        for file in pq.ParquetDataset(folder, filesystem=files).files:
            yield Phrases(pq.read_table(file, filesystem=files), window)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        only = list(blocks()) if size <= PHRASE_BYTES else None  # else a block at a time is in memory
        for batch in batches:
            for ids, shard in opened(batch):
                start = end = np.zeros(0, np.int64)
                named = pa.table({"doc": pa.array([], pa.int64()), "item": pa.array([], pa.string())})
                for phrases in only or blocks():
                    item, first, last = phrases.found_in(shard)
                    start, end = _merged(np.append(start, first), np.append(end, last))
                    pairs = np.unique(np.stack([np.searchsorted(shard.starts, first, "right") - 1, item]), axis=1)
                    named = pa.concat_tables([named, pa.table({"doc": pairs[0], "item": phrases.items.take(pa.array(pairs[1]))})])
                yield row_for_each(ids, shard.starts, start, end, named)

    def row_for_each(ids: pa.Array, starts: np.ndarray, start: np.ndarray, end: np.ndarray, named: pa.Table) -> pa.RecordBatch:
        doc = np.searchsorted(starts, start, "right") - 1
        spans = pa.StructArray.from_arrays([pa.array((x - starts[doc]).astype(np.int32)) for x in (start, end)], ["start", "end"])
        spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(ids) + 1)).astype(np.int32)), spans)
        named = named.filter(pc.is_valid(named["item"])).group_by(["doc", "item"]).aggregate([]).sort_by([("doc", "ascending"), ("item", "ascending")]).combine_chunks()
        at = np.searchsorted(named["doc"].to_numpy(), np.arange(len(ids) + 1)).astype(np.int32)
        items = pa.ListArray.from_arrays(pa.array(at), pa.concat_arrays([pa.array([], pa.string()), *named["item"].chunks]))
        return pa.RecordBatch.from_arrays([ids, pa.array(np.diff(starts) - 1), spans, items], ["doc_id", "n_words", "spans", "items"])

    return index.mapInArrow(search, f"doc_id {kind}, n_words long, spans array<struct<start: int, end: int>>, items array<string>")


def without_passages(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the text of the ``found`` spans cut out; doc_id must be unique.  Other documents and columns stay as they are."""

    @F.pandas_udf("string")
    def cut(texts, spans):
        out = []
        for text, places in zip(texts, spans, strict=True):
            if places is None:
                out.append(text)
                continue
            words, kept, done = [m.span() for m in WORD.finditer(text)], [], 0
            for place in places:
                kept.append(text[done : words[place["start"]][0]])
                done = words[place["end"] - 1][1]
            out.append("".join([*kept, text[done:]]))
        return texts.__class__(out)

    marked = found.where("size(spans) > 0").select(F.col("doc_id").alias("_found_id"), F.col("spans").alias("_found_spans"))
    both = docs.join(marked, F.col("doc_id") == F.col("_found_id"), "left")
    return both.withColumn("text", cut("text", "_found_spans")).drop("_found_id", "_found_spans")
