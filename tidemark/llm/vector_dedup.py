"""Finds near-duplicate vectors by sorting them along random hashes.

A vector is hashed to the sides of random hyperplanes that it lies on, 64 bits
for each pass.  A pass sorts the vectors by its bits.  Vectors at a small angle
agree in the first bits more often than not, so they come to lie close together,
and comparing each with its next neighbours finds them.  Pairs missed in one pass
are found in another.  The passes sort and compare hashes only; the pairs of all
passes are joined, and each group is then compared in full, on the vectors.  Passes go
on until they add hardly any links, so large and dense labels get as many as they need.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.linking import links_in_groups, smallest_linked
from tidemark.llm.storage import stored

SIMILARITY = 0.98
#: Passes made at a time; there are always two such turns at least.
PASSES = 6
#: Passes end after a turn that adds at most so large a share of the links found before.
FEW_NEW = 0.001
NEIGHBOURS = 64
PASS_BYTES = 8
#: Neighbours are compared by the bits of so many passes, their own first.
COMPARED_PASSES = 4
#: Share of bits in which vectors at the least similarity differ.
_APART = math.acos(SIMILARITY) / math.pi
_COMPARED_BITS = 8 * PASS_BYTES * COMPARED_PASSES
#: Neighbours go on to the full comparison up to so many different bits: four standard deviations above those of the least similarity.
MOST_DIFFERENT = math.ceil(_COMPARED_BITS * _APART + 4 * math.sqrt(_COMPARED_BITS * _APART * (1 - _APART)))
#: Groups are compared in blocks of at most so many vectors.
BLOCK_VECTORS = 4096


def _unit_vectors(lists: pa.Array) -> np.ndarray:
    """Vectors of length one in double precision, shorter ones filled up with zeros."""
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    out /= np.abs(out).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return out / np.sqrt((out * out).sum(axis=1, keepdims=True))


def _hashed(vectors: DataFrame, *seed: int) -> DataFrame:
    """The rows (vec_id, node, family, embedding) with the ``bits`` of one turn of passes in place of the vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                x = _unit_vectors(part.column(3))
                size = x.shape[1]
                if size not in planes:
                    planes[size] = np.random.default_rng([*seed, size]).standard_normal((size, 8 * PASS_BYTES * PASSES))
                bits = np.packbits(x @ planes[size] > 0, axis=1)
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array([row.tobytes() for row in bits], pa.binary())], ["vec_id", "node", "family", "bits"])

    kind = dict(vectors.dtypes)["vec_id"]
    return vectors.select("vec_id", "node", "family", "embedding").mapInArrow(run, f"vec_id {kind}, node long, family long, bits binary")


def candidate_links(hashed: DataFrame) -> DataFrame:
    """Links (a, b) between the nodes of ``hashed`` (node, family, bits) that are neighbours in a pass and differ in few bits.

    Vectors of one family only are linked, and only as many links are returned as join all that are found.
    """
    width = PASS_BYTES * COMPARED_PASSES

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lane, node, bits = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, width // 8), np.uint64)
        for batch in batches:
            for start in range(0, len(batch), 8192):
                part = batch.slice(start, 8192)
                old = len(node)
                lane, node = np.append(lane, part.column(0).to_numpy()), np.append(node, part.column(2).to_numpy())
                bits = np.concatenate([bits, np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint64).reshape(-1, width // 8)])
                first, second = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for step in range(1, min(NEIGHBOURS, len(node) - 1) + 1):
                    low = max(0, old - step)  # pairs of earlier rows have been compared
                    different = np.bitwise_count(bits[low + step :] ^ bits[low : len(bits) - step]).sum(1)
                    at = low + np.flatnonzero((different <= MOST_DIFFERENT) & (lane[low + step :] == lane[low : len(lane) - step]))
                    first.append(at)
                    second.append(at + step)
                to = smallest_linked(len(node), np.concatenate(first), np.concatenate(second))
                moved = np.flatnonzero(to != np.arange(len(to)))
                yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[to[moved]])], ["a", "b"])
                lane, node, bits = lane[-NEIGHBOURS:], node[-NEIGHBOURS:], bits[-NEIGHBOURS:]

    # A lane is one pass over one family; its bits come first, then those of the next passes.
    rows = hashed.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(PASSES - 1))))
    turned = F.concat("bits", "bits").substr(F.col("pass") * PASS_BYTES + 1, F.lit(width))
    rows = rows.select(F.xxhash64("pass", "family").alias("lane"), turned.alias("bits"), "node")
    # Neighbours on both sides of a partition's edge are left to the other passes.
    rows = rows.repartitionByRange("lane", "bits", "node").sortWithinPartitions("lane", "bits", "node")
    return rows.mapInArrow(compare, "a long, b long")


def _new_links(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Those of the ``links`` (a, b) that join nodes of different ``groups`` (node, component), as links between components."""
    for end in ("a", "b"):
        known = groups.select(F.col("node").alias(end), "component")
        links = links.join(known, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    return stored(links.where("a <> b").distinct(), "new-links")


def _similar(items: pa.Array) -> np.ndarray:
    x = _unit_vectors(items)
    return x @ x.T >= SIMILARITY


def _compared(rows: DataFrame, nodes: DataFrame, groups: DataFrame) -> tuple[DataFrame, int]:
    """The links (node, root, links) within the groups, by full comparison of their vectors, and the number of links."""
    wanted = groups.withColumnRenamed("component", "group").join(nodes.select("node", "copies", "first_id"), "node").withColumnRenamed("node", "wanted")
    one = (F.col("node") == F.col("wanted")) & F.col("vec_id").eqNullSafe(F.col("first_id"))
    items = rows.join(wanted, one).select("group", "node", "copies", F.col("embedding").alias("item")).dropDuplicates(["node"])
    near = stored(links_in_groups(stored(items, "compared-vectors"), F.lit(1), BLOCK_VECTORS, _similar), "near-vectors")
    return near, near.agg(F.sum("links")).first()[0] or 0


def near_vectors(vectors: DataFrame, seed: int = 3) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``vectors`` (vec_id, embedding, label).

    Vectors of one label and size are linked at a cosine of at least 0.98.  ``component_id`` is the smallest vec_id that links
    lead to, ``n_links`` the number of other rows linked directly, equal vectors included.  A vector that is null, empty or
    zero, or holds a null or a number that isn't finite, or has no label, links with nothing.
    """
    fine = "label is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity')) and exists(embedding, x -> x <> 0)"
    family, node = F.xxhash64("label", F.size("embedding")), F.xxhash64("label", "embedding")
    rows = vectors.select("vec_id", F.when(F.expr(fine), node).alias("node"), family.alias("family"), "embedding")
    usable = rows.where("node is not null")
    nodes = _hashed(usable, seed, 0).groupBy("node", "family")
    nodes = stored(nodes.agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.max("bits").alias("bits")), "distinct-vectors")

    def hashed(turn: int) -> DataFrame:
        return _hashed(usable, seed, turn).groupBy("node", "family").agg(F.max("bits").alias("bits")) if turn else nodes.select("node", "family", "bits")

    groups = components(candidate_links(hashed(0)))
    near, n_near = _compared(rows, nodes, groups)
    for turn in itertools.count(1):
        new = _new_links(candidate_links(hashed(turn)), groups)
        if new.isEmpty():
            break
        groups, before = components(new.unionByName(groups.toDF("a", "b"))), n_near
        near, n_near = _compared(rows, nodes, groups)
        if n_near - before <= FEW_NEW * before:
            break
    nodes = nodes.drop("family", "bits")
    classes = components(near.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = near.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = nodes.join(links, "node", "left").join(classes, "node", "left")
    nodes = stored(nodes.withColumn("component", F.coalesce("component", "node")), "vector-classes")
    nodes = nodes.join(nodes.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    found = rows.select("vec_id", "node").join(nodes, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    n_links = F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0))
    return found.select("vec_id", n_links.alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
