"""Compares the items of groups with each other, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A group is compared in blocks of at most so many items.
BLOCK_ITEMS = 1024


def smallest_linked(n: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the smallest item that links lead to."""
    label = np.arange(n)
    while len(first):
        before = label.copy()
        low = np.minimum(label[first], label[second])
        np.minimum.at(label, first, low)
        np.minimum.at(label, second, low)
        label = label[label]
        if (label == before).all():
            break
    return label


def _spanning(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of a symmetric matrix that are enough to join all it joins."""
    left = np.ones(len(linked), bool)
    first, second = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(len(linked)):
        reached = [start] if left[start] else []
        left[start] = False
        while reached:
            item = reached.pop()
            new = np.flatnonzero(linked[item] & left)
            left[new] = False
            first.append(np.full(len(new), item))
            second.append(new)
            reached += new.tolist()
    return np.concatenate(first), np.concatenate(second)


def links_in_groups(items: DataFrame, size: Column, block_size: int, linked: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """(node, root, links) for the items (group, node, copies, item) of each group.

    ``linked`` gives the matrix of links among some items.  ``links`` adds up the ``copies`` of the items linked directly, and
    links lead from each node to ``root``; both may come in several rows a node.  Blocks hold about ``block_size`` by ``size``
    at most, and a task two blocks, so a large group is spread over many tasks.
    """
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_ITEMS), F.ceil(F.sum(size) / block_size), F.lit(1))
    rows = items.join(items.groupBy("group").agg(blocks.alias("blocks")), "group")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = rows.select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "copies", "block", "item")

    def run(table: pa.Table) -> pa.Table:
        node, copies, block = (table[c].to_numpy() for c in ("node", "copies", "block"))
        links = linked(pa.concat_arrays(table["item"].chunks))
        np.fill_diagonal(links, False)
        if table["low"][0] != table["high"][0]:
            links &= block[:, None] != block[None, :]
        root = node[smallest_linked(len(node), *_spanning(links))]
        return pa.table({"node": node, "root": root, "links": links @ copies})

    return rows.groupBy("group", "low", "high").applyInArrow(run, "node long, root long, links long")
