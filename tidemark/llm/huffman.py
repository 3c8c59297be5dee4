"""Token ids in files, compressed with one length-limited canonical Huffman code.

A code book is made from the counts of all ids of the corpus.  Files hold
independent blocks of whole documents; each block lists the bit offset of every
256th id, so a reader decodes all these stretches side by side, looking up whole
codes in one table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.encoding import encoder
from tidemark.llm.hashing import text_blocks
from tidemark.llm.storage import stored

LONGEST_CODE = 18
STRETCH = 256
BLOCK_IDS = 1 << 19
BLOCKS = "part int, ids_before long, doc_ids array<long>, doc_tokens array<long>, checkpoints array<long>, bits binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits by package merging; 0 for symbols that never occur."""
    used = np.flatnonzero(counts)
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols need codes of more than {longest} bits")
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    merged, single = weights, [np.ones(len(used), bool)]
    for _ in range(longest - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([weights, pairs])
        order = np.argsort(merged, kind="stable")
        merged = merged[order]
        single.append(order < len(used))
    take = 2 * len(used) - 2
    for level in reversed(single):
        symbols = int(level[:take].sum())
        lengths[used[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        longest = int(lengths.max())
        room = np.uint64(1) << (longest - lengths[order]).astype(np.uint64)
        codes[order] = (np.cumsum(room) - room) >> (longest - lengths[order]).astype(np.uint64)
    return codes


def write_bits(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' codes one after another, and the bit offset of every ``STRETCH``-th id."""
    size = lengths[ids]
    end = np.cumsum(size)
    at = end - size
    word = at >> 5
    code = codes[ids] << (64 - (at & 31) - size).astype(np.uint64)
    words = np.zeros(int(end[-1] >> 5) + 2 if len(ids) else 0, np.uint64)
    if len(ids):
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        words[word[first]] += np.add.reduceat(code >> np.uint64(32), first)
        words[word[first] + 1] += np.add.reduceat(code & np.uint64(0xFFFFFFFF), first)
    return words.astype(">u4").tobytes(), at[::STRETCH]


def decoding_table(lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For every run of bits as long as the longest code: the id it starts with and that id's code length."""
    longest = max(1, int(lengths.max(initial=0)))
    used = np.flatnonzero(lengths)
    used = used[np.lexsort((used, lengths[used]))]
    runs = 1 << (longest - lengths[used])
    ids = np.zeros(1 << longest, np.uint32)
    ids[: runs.sum()] = np.repeat(used, runs)
    return ids, lengths[ids].astype(np.int64), longest


def read_bits(bits: bytes, checkpoints: np.ndarray, n: int, table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """The ``n`` ids of a block; all stretches between checkpoints are decoded side by side."""
    ids, sizes, longest = table
    data = np.frombuffer(bits, np.uint8).astype(np.uint32)
    data = np.concatenate([data, np.zeros(4, np.uint32)])
    windows = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
    out = np.zeros((STRETCH, len(checkpoints)), np.uint32)
    at = checkpoints.astype(np.int64)
    last = len(windows) - 1
    for i in range(min(STRETCH, n)):
        run = (windows[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)) >> np.uint32(32 - longest)
        out[i] = ids[run]
        at += sizes[run]
    return out.T.reshape(-1)[:n]


def _tokenised(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        for batch in batches:
            done = 0
            for texts in text_blocks(batch.column(2)):
                part = batch.slice(done, len(texts))
                done += len(texts)
                ids = [np.frombuffer(x + end, "<u4") for x in encode(texts.to_pylist())]
                # Ids below 65,536 need only their low halves.
                ids = [x.astype("<u2").tobytes() + b"s" if x.max() < 1 << 16 else x.tobytes() for x in ids]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(ids, pa.binary())], ["doc_id", "tie", "ids"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("tie"), "text")
    return rows.mapInArrow(run, "doc_id long, tie long, ids binary")


def _unpacked(ids: bytes) -> np.ndarray:
    return np.frombuffer(ids[:-1], "<u2") if len(ids) % 2 else np.frombuffer(ids, "<u4")


def _counts(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs; one number per id of the vocabulary reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 256):
                found = np.bincount(np.concatenate([_unpacked(x.as_py()) for x in batch.column(0).slice(start, 256)]))
                total = np.pad(total, (0, max(0, len(found) - len(total))))
                total[: len(found)] += found
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r.id] = r.n
    return counts


def write_ids(docs: DataFrame, tokenizer: str, path: str, *, end_id: int = 0) -> None:
    """Encode every whole text (null counts as empty), add ``end_id``, and write all ids below the new folder ``path``.

    Documents are stored in ascending ``doc_id`` order, nulls first; rows that share an id are ordered by their text's hash.
    """
    spark = docs.sparkSession
    tokens = stored(_tokenised(docs, tokenizer, end_id), "token-ids")
    lengths = code_lengths(_counts(tokens))
    codes = canonical_codes(lengths)
    book = spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "id long, bits int")
    book.coalesce(1).write.parquet(f"{path}/codes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        parts: list[np.ndarray] = []
        held = 0

        def full() -> pa.RecordBatch:
            bits, checkpoints = write_bits(np.concatenate(parts), lengths, codes)
            row = {"part": part, "ids_before": before, "doc_ids": doc_ids, "doc_tokens": [len(x) for x in parts], "checkpoints": checkpoints.tolist(), "bits": bits}
            kinds = [pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds, strict=True)], list(row))

        for batch in batches:
            for doc_id, ids in zip(batch.column(0), batch.column(1), strict=True):
                doc_ids.append(doc_id.as_py())
                parts.append(_unpacked(ids.as_py()))
                held += len(parts[-1])
                if held >= BLOCK_IDS:
                    yield full()
                    doc_ids, parts, held, before = [], [], 0, before + held
        if parts:
            yield full()

    ordered = tokens.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    ordered.select("doc_id", "ids").mapInArrow(run, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every stored document; ``start`` counts the ids of all documents before it."""
    book = spark.read.schema("id long, bits int").parquet(f"{path}/codes").collect()  # one row per id of the vocabulary
    lengths = np.zeros(max((r.id for r in book), default=0) + 1, np.int64)
    for r in book:
        lengths[r.id] = r.bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(lengths, canonical_codes(lengths))
        for batch in batches:
            for i in range(len(batch)):
                sizes = np.asarray(batch["doc_tokens"][i].values, np.int64)
                ids = read_bits(batch["bits"][i].as_py(), np.asarray(batch["checkpoints"][i].values), int(sizes.sum()), table)
                ends = np.cumsum(sizes)
                texts = pa.Array.from_buffers(
                    pa.binary(), len(sizes), [None, pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
                )
                start = pa.array(batch["first_id"][i].as_py() + ends - sizes)
                yield pa.RecordBatch.from_arrays([batch["doc_ids"][i].values, start, pa.array(sizes), texts], ["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    size = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, x: a + x)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum(size).alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    blocks = blocks.join(F.broadcast(parts), "part")  # one row per written file
    blocks = blocks.withColumn("first_id", F.col("part_start") + F.col("ids_before"))
    return blocks.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
