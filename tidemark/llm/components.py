"""Connected components of a graph given by its links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.linking import smallest_linked
from tidemark.llm.storage import stored

#: Links that a task joins in memory at a time.
BLOCK_LINKS = 500_000


def _joined_in_blocks(links: DataFrame, count: int) -> DataFrame:
    """Links (a, b) from every node to the smallest that the links of its block lead to; they join what ``links`` join.

    A block is what one task reads, and at most ``BLOCK_LINKS`` of it.
    """

    def joined(ends: np.ndarray) -> pa.RecordBatch:
        nodes, at = np.unique(ends, return_inverse=True)
        first, second = at.reshape(2, -1)
        to = smallest_linked(len(nodes), first, second)
        moved = np.flatnonzero(to != np.arange(len(to)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[to[moved]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for start in range(0, len(batch), BLOCK_LINKS):
                part = batch.slice(start, BLOCK_LINKS)
                if size + len(part) > BLOCK_LINKS:
                    yield joined(np.concatenate(held, axis=1))
                    held, size = [], 0
                held.append(np.stack([part.column(0).to_numpy(), part.column(1).to_numpy()]))
                size += len(part)
        if held:
            yield joined(np.concatenate(held, axis=1))

    return links.coalesce(-(-count // BLOCK_LINKS)).mapInArrow(run, "a long, b long")


def _to_smallest(links: DataFrame) -> DataFrame:
    """Point every node ``a`` and its neighbours ``b`` at the smallest of them, as links (a, b) with a > b."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return links.join(smallest, "a")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Each task first joins the links of a block by itself, which is all there is to do if they fit in one.  Else large-star and
    small-star steps take turns with that until every node points at the smallest of its component.  A node with very
    many links is aggregated before it is shuffled.  Links with a null and links from a node to itself count for nothing.
    """
    links = stored(links.where("a <> b").select("a", "b"), "links")
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
        links = stored(_joined_in_blocks(links, found[0]), "links")
        if found[0] <= BLOCK_LINKS:
            break
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _to_smallest(large)
        small = small.select("a", F.col("m").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("m").alias("b")))
        links = stored(small.where("a <> b").distinct(), "links")
    named = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return named.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
