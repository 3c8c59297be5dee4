"""Finds near-duplicate texts with a chosen-path join on word n-grams.

Every text becomes a set of hashed runs of five words, and the set a sketch of 64
sampled tokens.  A run of the join gives each set a path of tokens: a hash of the
path so far picks about two of the set's tokens, and sets that pick the same
token go on together.  Similar sets share most tokens and so stay together;
others part after a step or two.  Small buckets are compared outright, large ones
are split again until links join nearly all of their sets, and what stays large to
the end is compared in blocks.  Runs are independent, and there are as many as the
target recall needs.  What the join brings together is then compared exactly, on the whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.hashing import bit_table, in_table, mix, shingle_hashes, text_blocks
from tidemark.llm.linking import links_in_groups, smallest_linked
from tidemark.llm.storage import settled, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TOKENS = 64
#: Tokens that a set picks at each step of a path, on average.
PICKED = 2.0
#: Sets that share less than half of their tokens part long before the last step.
STEPS = 8
SMALL_BUCKET = 32
#: Sets by which a large bucket is judged before all of it is compared with its first set.
JUDGED = 8
#: Share of equal sketch tokens from which sets are compared exactly: five standard deviations below the least similarity.
SKETCH_SIMILARITY = SIMILARITY - 5 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / TOKENS)
#: Exact comparison takes groups of texts in blocks of about so many characters.
BLOCK_CHARS = 4_000_000
EMPTY = np.uint32(0xFFFFFFFF)
NO_ID = -(2**63)


def runs_for(recall: float) -> int:
    """Runs after which a pair of just the least similarity has met in a smallest bucket with probability ``recall``."""
    meet = 1.0
    for _ in range(STEPS):
        meet = 1 - math.exp(-PICKED * SIMILARITY * meet)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, node, sketch) per row; ``node`` stands for the text's set of n-grams, null without words.

    Different sets get the same 64-bit ``node`` with odds of one in 2**64 a pair.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_blocks(batch.column(2)):
                values, at = shingle_hashes(texts, SHINGLE_WORDS)
                n = np.diff(at)
                owner = np.repeat(np.arange(len(n)), n)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values, 9))])
                node = mix(sums[at[1:]] - sums[at[:-1]], 10).view(np.int64)
                sketch = np.full(len(n) * TOKENS, EMPTY)
                slot = (values >> np.uint64(58)).astype(np.int64) + owner * TOKENS
                np.minimum.at(sketch, slot, (values & np.uint64(0xFFFFFFFE)).astype(np.uint32))
                rows = batch.slice(done, len(n))
                packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * TOKENS), len(n), [None, pa.py_buffer(sketch)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(node, mask=n == 0), packed], ["doc_id", "text_key", "node", "sketch"])
                done += len(n)

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(run, "doc_id long, text_key long, node long, sketch binary")


def _matrix(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint32).reshape(-1, TOKENS)


def _split(members: DataFrame) -> DataFrame:
    """The next step of the paths (node, path, sketch, component): a row (node, path, component) for each token that a set picks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.arange(TOKENS, dtype=np.uint64) << np.uint64(32)
        for batch in batches:
            for start in range(0, len(batch), 2048):
                part = batch.slice(start, 2048)
                sketch, node = _matrix(part.column(2)), part.column(0).to_numpy()
                path = part.column(1).to_numpy().view(np.uint64)
                step = mix(mix(path, 3)[:, None] ^ mix(slots + sketch, 4), 5)
                filled = sketch != EMPTY
                picked = filled & ((step >> np.uint64(11)) * 2.0**-53 < PICKED / np.maximum(filled.sum(1), 1)[:, None])
                row = np.nonzero(picked)[0]
                yield pa.RecordBatch.from_arrays([pa.array(node[row]), pa.array(mix(step[picked], 6).view(np.int64)), part.column(3).take(pa.array(row))], ["node", "path", "component"])

    return members.select("node", "path", "sketch", "component").mapInArrow(run, "node long, path long, component long")


def _similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    both = ((a == b) & (a != EMPTY)).sum(1)
    return both >= SKETCH_SIMILARITY * ((a != EMPTY) | (b != EMPTY)).sum(1)


def _compare_buckets(members: DataFrame) -> DataFrame:
    """Links (a, b) that join all similar sketches of buckets among the rows (node, path, sketch, same).

    The rows of a bucket that are ``same`` are joined already, and it has ``SMALL_BUCKET`` others at most, with which each row
    is compared.  Of the pairs found only enough are returned to join what they join.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, path, sketch = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, TOKENS), np.uint32)
        for batch in batches:
            for start in range(0, len(batch), 8192):
                part = batch.slice(start, 8192)
                old = len(node)
                node, path = np.append(node, part.column(0).to_numpy()), np.append(path, part.column(1).to_numpy())
                sketch = np.concatenate([sketch, _matrix(part.column(2))])
                begins = np.flatnonzero(np.append(True, path[1:] != path[:-1]))
                begin = np.repeat(begins, np.diff(np.append(begins, len(path))))
                first, second = [], []
                for step in range(SMALL_BUCKET):
                    at = old + np.flatnonzero((begin + step < np.arange(len(path)))[old:])
                    at = at[_similar(sketch[at], sketch[begin[at] + step])]
                    first.append(begin[at] + step)
                    second.append(at)
                to = smallest_linked(len(node), np.concatenate(first), np.concatenate(second))
                moved = np.flatnonzero(to != np.arange(len(to)))
                yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[to[moved]])], ["a", "b"])
                kept = slice(begins[-1], begins[-1] + SMALL_BUCKET)
                node, path, sketch = node[kept], path[kept], sketch[kept]

    ordered = members.repartition("path").sortWithinPartitions("path", "same", "node")
    return ordered.select("node", "path", "sketch").mapInArrow(run, "a long, b long")


def _dense_buckets(members: DataFrame) -> DataFrame:
    """(path, first) of the large buckets in which sets picked at random are similar to the first, which is picked so too.

    Sets that only share a passage fill large buckets without being similar.  It would gain nothing to compare these with one of them.
    """

    @F.arrow_udf("boolean")
    def dense(first: pa.Array, picked: pa.Array) -> pa.Array:
        first, picked = _matrix(first), _matrix(picked).reshape(-1, JUDGED, TOKENS)
        return pa.array(sum(_similar(first, picked[:, i]).astype(int) for i in range(JUDGED)) > 1)  # one may be the first itself

    picked = F.concat(*[F.min_by("sketch", F.xxhash64("node", F.lit(i))) for i in range(JUDGED)])
    first = F.min_by(F.struct("node", "sketch", "component"), F.xxhash64("path", "node"))
    buckets = members.groupBy("path").agg(first.alias("first"), picked.alias("picked"))
    return buckets.where(dense("first.sketch", "picked")).select("path", "first")


def _compare_with_first(members: DataFrame) -> DataFrame:
    """Links (a, b) from the sketches of large, dense buckets to the bucket's first node, where they are similar.

    Sets of one ``component`` are joined already and aren't compared.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 8192):
                part = batch.slice(start, 8192)
                same = pa.array(_similar(_matrix(part.column(2)), _matrix(part.column(3))))
                yield pa.RecordBatch.from_arrays([part.column(0).filter(same), part.column(1).filter(same)], ["a", "b"])

    pairs = members.join(_dense_buckets(members), "path").where("component <> first.component")
    pairs = pairs.select("node", "first.node", "sketch", "first.sketch").toDF("a", "b", "s", "t")
    return pairs.mapInArrow(run, "a long, b long")


def _not_joined(members: DataFrame, joined: DataFrame) -> DataFrame:
    """The rows of buckets whose nodes aren't all in one component of ``joined`` (node, component).

    ``same`` marks the largest part of a bucket that is in one, and ``others`` counts the rest of it.
    """
    joined = members.drop("component").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = joined.groupBy("path", "component").agg(F.count("*").alias("n"))
    parts = parts.groupBy("path").agg(F.max(F.struct("n", "component")).alias("part"), F.sum("n").alias("size"))
    parts = parts.select("path", F.col("part.component").alias("largest"), (F.col("size") - F.col("part.n")).alias("others")).where("others > 0")
    return joined.join(parts, "path").select("node", "path", "sketch", "component", F.expr("component = largest").alias("same"), "others")


def _similar_sketches(sketches: pa.Array) -> np.ndarray:
    """Which of the sketches are similar, as a matrix."""
    tokens = _matrix(sketches)
    both, either = np.zeros((2, len(tokens), len(tokens)), np.uint8)
    for token in tokens.T:
        filled = token != EMPTY
        both += (token[:, None] == token[None, :]) & filled
        either += filled[:, None] | filled[None, :]
    return both >= SKETCH_SIMILARITY * either


def _compare_all(members: DataFrame) -> DataFrame:
    """Links (a, b) that join all similar sketches of buckets of any size, by comparing all pairs in blocks.

    Paths often lead the same sets together; of buckets with the same members one is compared.
    """
    buckets = members.groupBy("path").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("nodes"))
    buckets = buckets.groupBy("size", "nodes").agg(F.min("path").alias("path")).select("path")
    items = members.join(buckets, "path").select(F.col("path").alias("group"), "node", F.lit(1).cast("long").alias("copies"), F.col("sketch").alias("item"))
    return links_in_groups(items, F.lit(1), BLOCK_CHARS, _similar_sketches).where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b"))


def candidate_links(sets: DataFrame, recall: float) -> DataFrame:
    """Links (a, b) that join all sets (node, sketch) which the chosen-path join finds similar by their sketches.

    Large buckets of mostly similar sets are compared with their first set.  If few sets of a bucket are then not joined to the others, these few are
    compared with the whole bucket, which goes no further.  Else it is split again; all pairs are compared in buckets that
    stay large to the last step.
    """
    members = sets.withColumn("path", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(runs_for(recall)).cast("long"))))
    members = members.withColumn("component", F.col("node"))
    links = None
    for _ in range(STEPS):
        paths = stored(_split(members), "paths")
        sizes = paths.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        members = stored(paths.join(sizes, "path").join(sets, "node"), "buckets")
        small = members.where(F.col("size") <= SMALL_BUCKET).withColumn("same", F.lit(False))
        large = members.where(F.col("size") > SMALL_BUCKET)
        found = stored(_compare_buckets(small).unionByName(_compare_with_first(large)), "found-links")
        links = found if links is None else links.unionByName(found)
        if large.isEmpty():
            return links
        # One link for each node is enough to go on with.
        joined = components(links)
        left = stored(_not_joined(large, joined), "large-buckets")
        links = joined.toDF("a", "b").unionByName(stored(_compare_buckets(left.where(F.col("others") <= SMALL_BUCKET)), "found-links"))
        members = left.where(F.col("others") > SMALL_BUCKET).select("node", "path", "sketch", "component")
        if members.isEmpty():
            return links
    return links.unionByName(_compare_all(members))


def _similar_texts(texts: pa.Array) -> np.ndarray:
    """Which of the texts have sets of n-grams that are similar enough, as a matrix."""
    parts, owners, done = [], [], 0
    for part in text_blocks(texts):
        values, at = shingle_hashes(part, SHINGLE_WORDS)
        parts.append(values)
        owners.append(np.repeat(np.arange(len(part)) + done, np.diff(at)))
        done += len(part)
    owner = np.concatenate(owners)
    n = np.bincount(owner, minlength=done).astype(np.float32)
    _, number, times = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    shared = times[number] > 1
    number, owner = np.unique(number[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(number, kind="stable")
    number, owner = number[order], owner[order]
    common = np.zeros((done, done), np.float32)
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, 1024):
        inside = slice(*np.searchsorted(number, [start, start + 1024]))
        has = np.zeros((done, 1024), np.float32)
        has[owner[inside], number[inside] - start] = 1
        common += has @ has.T
    return common >= SIMILARITY * (n[:, None] + n[None, :] - common) - 1e-3


def near_copies(docs: DataFrame, recall: float = 0.9999) -> DataFrame:
    """doc_id, text_key, class_id and n_links of every row of ``docs`` (doc_id, text).

    Two texts are linked if the Jaccard similarity of their sets of five-word runs, ignoring case, is at least 0.8.
    ``class_id`` is the smallest doc_id that links lead to, ``n_links`` the number of other rows linked directly, copies
    included.  A text of fewer words is one run; a null text or one without words links with nothing.  Null ids count as
    smaller than others.  ``text_key`` is the text's 64-bit hash, and ``first`` marks the row that its class is named by.
    """
    spark = docs.sparkSession
    rows = stored(_sketches(docs), "sketches")
    first = F.min(F.struct("doc_id", "text_key")).alias("first")
    sets = rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), first, F.first("sketch").alias("sketch"))
    sets = stored(sets, "sets")
    groups = settled(spark, lambda: components(candidate_links(sets.select("node", "sketch"), recall)).withColumnRenamed("component", "group"), "groups")
    wanted = stored(groups.join(sets, "node").select("group", "node", "copies", "first.*"), "compared-sets")
    # Few texts have a near copy; only these are shuffled.
    table = spark.sparkContext.broadcast(bit_table(wanted.select(F.col("text_key").alias("hash"))))

    @F.arrow_udf("boolean")
    def may_be_wanted(keys: pa.Array) -> pa.Array:
        return pa.array(in_table(table.value, keys.to_numpy()))

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").where(may_be_wanted("text_key"))
    same = texts.doc_id.eqNullSafe(wanted.doc_id) & (texts.text_key == wanted.text_key)
    texts = texts.join(wanted, same).select("group", "node", "copies", "text").dropDuplicates(["node"])
    texts = stored(texts.withColumnRenamed("text", "item"), "compared-texts")
    exact = stored(links_in_groups(texts, F.length("item"), BLOCK_CHARS, _similar_texts), "exact-links")
    classes = settled(spark, lambda: components(exact.select(F.col("node").alias("a"), F.col("root").alias("b"))), "components")
    links = exact.groupBy("node").agg(F.sum("links").alias("links"))
    sets = sets.select("node", "copies", "first").join(links, "node", "left").join(classes, "node", "left")
    sets = stored(sets.withColumn("component", F.coalesce("component", "node")), "classes")
    sets = sets.join(sets.groupBy("component").agg(F.min("first").alias("class_first")), "component")
    sets = sets.select("node", "class_first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = rows.select("doc_id", "text_key", "node", F.struct("doc_id", "text_key").alias("own")).join(sets, "node", "left")
    first = F.when(F.col("node").isNull(), F.col("own")).otherwise(F.col("class_first"))
    return found.select("doc_id", "text_key", first["doc_id"].alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), (first == F.col("own")).alias("first"))


def drop_near_copies(docs: DataFrame, recall: float = 0.9999) -> DataFrame:
    """``docs`` with one row of each class of near copies, the one with the smallest doc_id; all columns stay as they are.

    Texts without words are in no class and stay.  Of rows that repeat both id and text one stays.
    """
    first = near_copies(docs, recall).where("first").select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text_key").distinct()
    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("text_key"), F.struct("*").alias("row"))
    return rows.join(first, ["id", "text_key"]).dropDuplicates(["id", "text_key"]).select("row.*")
