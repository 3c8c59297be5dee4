"""Selects documents that read like a target set, by importance resampling.

Two generative models over hashed n-grams are counted: one over documents
labelled as good, one over all documents.  A document's importance weight is
the ratio of its likelihoods under the two, taken over a stretch of fixed length.  Sampling without replacement in
proportion to these weights is done with the Gumbel top-k rule: add independent
Gumbel noise to every log weight and keep the k largest.

A few abusive words vanish in such an average, so texts are also judged by their
worst word or pair of words: one that is far more frequent among documents
labelled as toxic than among good ones rules a text out.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import WORDS_AND_MARKS, mix, text_blocks, token_hashes
from tidemark.llm.storage import new_table_path, shared_files, stored

#: Log weights are whole multiples of this fraction, so that sums never depend on their order.
UNIT = 2.0**-20
PRIOR = 30
STRETCH = 40
#: The table of log ratios is kept in slices of so many buckets, and has as many slices as the corpus needs.
SLICE = 1 << 18
#: A task adds up so many n-grams before it passes their counts on.
COUNTED_AT_ONCE = 1 << 20


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens and neighbouring pairs of each text, and where each text's hashes start."""
    tokens, at = token_hashes(texts, WORDS_AND_MARKS)
    both = np.zeros(2 * len(tokens), np.uint64)
    both[::2] = tokens
    if len(tokens):
        both[1:-1:2] = mix(tokens[:-1] + (tokens[1:] << np.uint64(1)), 2)
    ends = np.zeros(len(both), bool)
    ends[2 * at[1:][np.diff(at) > 0] - 1] = True  # no pair starts at a text's last token
    starts = np.concatenate([[0], np.cumsum(~ends)])[2 * at]
    return both[~ends], starts


def _among(found: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which of the hashes ``found`` are in the sorted array ``wanted``."""
    if not len(wanted):
        return np.zeros(len(found), bool)
    return wanted[np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)] == found


def _document_counts(texts: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """(ngram, n): the number of ``texts`` (column ``text``) that hold an n-gram, for all n-grams or the ``wanted`` ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                found, at = _ngrams(block)
                owner = np.repeat(np.arange(len(block)), np.diff(at))
                if wanted is not None:
                    inside = _among(found, wanted)
                    found, owner = found[inside], owner[inside]
                order = np.lexsort((owner, found))
                found, owner = found[order], owner[order]
                new = np.ones(len(found), bool)
                new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
                ngrams, n = np.unique(found[new], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(ngrams.view(np.int64)), pa.array(n)], ["ngram", "n"])

    return texts.select("text").mapInArrow(count, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))


def toxic_ngrams(toxic: DataFrame, good: DataFrame, odds: float) -> np.ndarray:
    """Sorted hashes of the n-grams that are over ``odds`` times as frequent among the texts ``toxic`` as among ``good``.

    Texts that hold an n-gram are counted, however often they repeat it, and one more is added on both sides.  So an
    n-gram needs as many toxic examples as ``odds`` at least; only those that have them reach the driver.
    """
    frequent = _document_counts(toxic).where(F.col("n") + 1 > odds).toArrow()
    ngrams, n = frequent["ngram"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(ngrams)
    ngrams, n = ngrams[order], n[order]
    if not len(ngrams):
        return ngrams
    others = _document_counts(good, ngrams).toArrow()
    expected = np.zeros(len(ngrams))
    expected[np.searchsorted(ngrams, others["ngram"].to_numpy().view(np.uint64))] = others["n"].to_numpy()
    expected *= toxic.count() / max(1, good.count())
    return ngrams[n + 1 > odds * (expected + 1)]


def _places(ngrams: np.ndarray, slices: int) -> np.ndarray:
    """The bucket of each n-gram in a table of so many slices."""
    return (ngrams >> np.uint64(32)).astype(np.int64) % slices * SLICE + (ngrams & np.uint64(SLICE - 1)).astype(np.int64)


def table_slices(docs: DataFrame) -> int:
    """How many slices give two buckets to each distinct n-gram of ``docs``, by a count of every 64th hash."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                found = _ngrams(block)[0]
                found = np.unique(found[found >> np.uint64(58) == 0])
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["ngram"])

    return 1 + 2 * 64 * docs.select("text").mapInArrow(sample, "ngram long").distinct().count() // SLICE


def _shrunk(counts: np.ndarray) -> bytes:
    return pa.compress(counts.tobytes(), "zstd", asbytes=True)


def bucket_counts(data: bytes) -> np.ndarray:
    """The count of each bucket of a slice; they are kept compressed, as tasks hold many slices at once."""
    return np.frombuffer(pa.decompress(data, 8 * SLICE, "zstd"), np.int64)


def ngram_counts(docs: DataFrame, target: Column, slices: int) -> DataFrame:
    """(slice, target_total, raw_total, target, raw) over all ``docs``; ``target`` marks rows that also count for the target.

    ``bucket_counts`` unpacks the last two.  Slices without n-grams are left out.
    """

    def packed(keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Counts of the keys, twice a bucket's number and one more for the target, in a row for each slice."""
        keys = np.sort(keys)
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, n = keys[first], np.diff(first, append=len(keys))
        owner = keys // (2 * SLICE)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        for start, end in itertools.pairwise([*starts, len(keys)]):
            steps = np.diff(keys[start:end] % (2 * SLICE), prepend=0)  # small numbers, which compress well
            data = pa.compress(np.concatenate([steps, n[start:end]]).astype("<u4").tobytes(), "zstd", asbytes=True)
            yield pa.RecordBatch.from_arrays([pa.array([owner[start]]), pa.array([end - start]), pa.array([data])], ["slice", "n", "data"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [np.zeros(0, np.int64)], 0
        for batch in batches:
            marked = batch.column(1).to_numpy(zero_copy_only=False)
            done = 0
            for block in text_blocks(batch.column(0)):
                found, at = _ngrams(block)
                held.append(2 * _places(found, slices) + np.repeat(marked[done : done + len(block)], np.diff(at)))
                done += len(block)
                size += len(found)
                if size >= COUNTED_AT_ONCE:
                    yield from packed(np.concatenate(held))
                    held, size = [np.zeros(0, np.int64)], 0
        yield from packed(np.concatenate(held))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for number, parts in itertools.groupby(rows, lambda row: row[0].as_py()):
            total = np.zeros(2 * SLICE, np.int64)
            for _, n, data in parts:
                steps, counts = np.frombuffer(pa.decompress(data.as_py(), 8 * n.as_py(), "zstd"), "<u4").reshape(2, -1)
                total[np.cumsum(steps, dtype=np.int64)] += counts
            wanted, raw = total[1::2], total[::2] + total[1::2]
            row = {"slice": number, "target_total": wanted.sum(), "raw_total": raw.sum(), "target": _shrunk(wanted), "raw": _shrunk(raw)}
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row.values()], list(row))

    parts = docs.select("text", F.coalesce(target, F.lit(False)).alias("target")).mapInArrow(count, "slice long, n long, data binary")
    parts = parts.repartition("slice").sortWithinPartitions("slice")
    return parts.mapInArrow(add_up, "slice long, target_total long, raw_total long, target binary, raw binary")


def write_log_ratios(counts: DataFrame, path: str) -> None:
    """Write the log likelihood ratio of each bucket, in units of ``UNIT``, to a file for each slice in the new folder ``path``.

    ``PRIOR`` occurrences as expected from the raw model are added to the target's, so rare n-grams say little.
    """
    counts = stored(counts, "ngram-counts")
    target_total, raw_total = counts.agg(F.sum("target_total"), F.sum("raw_total")).first()
    share = (target_total or 0) / max(1, raw_total or 0)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = shared_files(path)
        files.create_dir(folder)
        for batch in batches:
            for number, target, raw in zip(*batch.columns, strict=True):
                target, raw = (bucket_counts(x.as_py()) for x in (target, raw))
                ratio = np.log((target + PRIOR) / (raw * share + PRIOR))
                with files.open_output_stream(f"{folder}/{number}") as out:
                    out.write(np.rint(ratio / UNIT).astype("<i4").tobytes())
            yield batch.select(["slice"])

    counts.select("slice", "target", "raw").mapInArrow(write, "slice long").agg(F.max("slice")).first()


def _looked_up(ngrams: np.ndarray, slices: int, path: str, opened: dict[int, np.ndarray]) -> np.ndarray:
    """The log ratios of n-grams; ``opened`` keeps the slices that have been read."""
    places = _places(ngrams, slices)
    order = np.argsort((places // SLICE).astype(np.min_scalar_type(slices)), kind="stable")
    places = places[order]
    owner = places // SLICE
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    out = np.zeros(len(ngrams), np.int64)
    for start, end in itertools.pairwise([*starts, len(places)]):
        number = int(owner[start])
        if number not in opened:
            files, folder = shared_files(path)
            with files.open_input_file(f"{folder}/{number}") as file:
                opened[number] = np.frombuffer(file.read_buffer(), "<i4")
        out[order[start:end]] = opened[number][places[start:end] % SLICE]
    return out


def log_weight(text: Column, path: str, slices: int, barred: np.ndarray) -> Column:
    """Log importance weight of an average stretch of ``STRETCH`` n-grams of a text; 0 for empty and null texts.

    Tasks read the log ratios from the files in ``path``.  The weight is null for texts with an n-gram whose hash is in the
    sorted array ``barred``.

    Whole documents would get weights in the power of their length, and a slight imbalance between the languages of the
    target examples would then outweigh everything else.  Texts of few n-grams are drawn towards 0.
    """
    opened: dict[int, np.ndarray] = {}

    @F.arrow_udf("long")
    def score(texts: pa.Array) -> pa.Array:
        sums, fine = [np.zeros(0, np.int64)], [np.zeros(0, bool)]
        for block in text_blocks(texts):
            found, at = _ngrams(block)
            hits = np.concatenate([[0], np.cumsum(_among(found, barred))])
            fine.append(hits[at[1:]] == hits[at[:-1]])
            total = np.concatenate([[0], np.cumsum(_looked_up(found, slices, path, opened))])
            sums.append((total[at[1:]] - total[at[:-1]]) * STRETCH // (np.diff(at) + STRETCH // 4))
        return pa.array(np.concatenate(sums), mask=~np.concatenate(fine))

    return score(text) * F.lit(UNIT)


def gumbel_noise(*columns: Column, seed: int) -> Column:
    """Standard Gumbel noise that is fixed by the given columns and the seed."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) + F.lit(0.5)) * F.lit(2.0**-53)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, column: str, k: int) -> float | None:
    """The exact k-th largest number of a column, found by counting in ever narrower ranges; None if there are fewer."""
    low, high, n = values.agg(F.min(column), F.max(column), F.count(column)).first()
    if k < 1 or k > n:
        return None
    above = 0
    while low < high:
        step = (high - low) / 1024
        if low + step <= low:
            break
        place = F.least(F.floor((F.col(column) - low) / step), F.lit(1023)).alias("place")
        inside = values.where(F.col(column).between(low, high)).groupBy(place)
        for row in inside.agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).orderBy(F.desc("place")).collect():
            if above + row.n >= k:
                low, high = row.low, row.high
                break
            above += row.n
    return high


def _examples(labels: DataFrame, wanted: str, most: int) -> DataFrame:
    """The ids of labelled documents for which ``wanted`` holds, at most ``most`` of them, picked by a hash."""
    ids = labels.where(wanted).where("doc_id is not null").select("doc_id").distinct()
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def resample(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_size: int | None = None,
    odds: float = 20.0,
    toxic_odds: float = 10.0,
    max_examples: int = 100_000,
    seed: int = 17,
) -> DataFrame:
    """The sampled rows of ``docs``, with all their columns and ``log_weight`` and ``sample_key`` in a struct ``sampling``.

    Target examples are documents that ``labels`` (doc_id, quality, toxic) marks as good and not toxic, at most
    ``max_examples`` of them.  The raw model counts every document.  ``sample_size`` defaults to the number of documents
    that the raw model does not make more than ``odds`` times as likely as the target model.  Null texts count as empty; an empty text has weight
    1.  Documents with an n-gram that is more than ``toxic_odds`` times as frequent among toxic examples, again at most ``max_examples``,
    as among target examples are never sampled.  Rows tied at the cut, such as repeated rows, all stay.  Without examples nothing can be told apart and every row stays.
    """
    good = _examples(labels, "quality = 1 and coalesce(toxic, 0) = 0", max_examples).withColumn("good", F.lit(True))
    toxic = _examples(labels, "toxic = 1", max_examples)
    texts = docs.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left")  # bounded by max_examples
    slices, path = table_slices(docs), new_table_path(docs.sparkSession, "log-ratios")
    write_log_ratios(ngram_counts(texts, F.col("good"), slices), path)
    barred = toxic_ngrams(docs.select("doc_id", "text").join(F.broadcast(toxic), "doc_id"), texts.where("good"), toxic_odds)
    weighed = docs.select(F.struct("*").alias("row")).withColumn("weight", log_weight(F.col("row.text"), path, slices, barred))
    key = F.col("weight") + gumbel_noise(F.col("row.doc_id"), F.col("row.text"), seed=seed)
    weighed = weighed.withColumn("key", key)
    keys = stored(weighed.select("weight", "key"), "sample-keys")
    if sample_size is None:
        sample_size = keys.where(F.col("weight") >= -math.log(odds)).count()
    cut = kth_largest(keys, "key", sample_size)
    kept = weighed.where("key is not null" if cut is None and sample_size else F.col("key") >= F.lit(cut))
    return kept.select("row.*", F.struct(F.col("weight").alias("log_weight"), F.col("key").alias("sample_key")).alias("sampling"))
