"""Mines hard negatives: vectors of other labels that are almost as close to an anchor as its positives.

Candidates are written along a Hilbert curve through the vector space, so that
the vectors of one Parquet block (a row group) lie close together.  A zone map
keeps the smallest and largest value of each dimension in each block.  From it
follow bounds on the scores that an anchor can have in a block, and only blocks
that can hold a wanted score are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import new_table_path, shared_files, stored

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Vectors in a block.
BLOCK_VECTORS = 1024
#: Bits of each dimension that the curve follows.
CURVE_BITS = 4
#: A task searches for so many anchors at most, and holds the zones of so many blocks.
ANCHORS_AT_ONCE, ZONES_AT_ONCE = 512, 4096
#: Sums below this are exact in double precision.
_EXACT = 2.0**53


def hilbert_keys(x: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve, as big-endian bytes, of points whose coordinates have so many bits.

    Goes from coordinates to the transposed place by undoing the curve's turns from the coarsest bit on (Skilling, 2004).
    """
    x = x.astype(np.uint32).T.copy()
    for low in (np.uint32((1 << bit) - 1) for bit in range(bits - 1, 0, -1)):
        for i in range(len(x)):
            turned = x[i] & (low + 1) != 0
            swapped = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swapped)
            x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.uint32)
    for low in (np.uint32((1 << bit) - 1) for bit in range(bits - 1, 0, -1)):
        flip ^= np.where(x[-1] & (low + 1) != 0, low, 0).astype(np.uint32)
    x ^= flip
    planes = x.T[:, None, :] >> np.arange(bits - 1, -1, -1, dtype=np.uint32)[:, None] & 1
    return np.packbits(planes.reshape(len(planes), -1).astype(np.uint8), axis=1)


def _matrix(lists: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of so many numbers, shorter ones filled up with zeros."""
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), size))
    out[np.arange(size) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond a long are its largest or smallest value."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < _EXACT:
        return (a @ b.T).astype(np.int64)
    whole = [np.array([[int(v) for v in row] for row in x], object).reshape(x.shape) for x in (a, b)]
    return np.clip(whole[0] @ whole[1].T, -(1 << 63), (1 << 63) - 1).astype(np.int64)


class Best:
    """The ``k`` best (score, id) of each of ``n`` owners: higher scores first, ties by smaller id."""

    def __init__(self, n: int, k: int) -> None:
        self.k, self.least = k, np.full(n, -(1 << 63), np.int64)
        self.owner, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, owner: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if len(owner):
            owner, score, ids = (np.append(x, y) for x, y in ((self.owner, owner), (self.score, score), (self.id, ids)))
            order = np.lexsort((ids, ~score, owner))
            owner = owner[order]
            rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
            kept = rank < self.k
            self.owner, self.score, self.id = owner[kept], score[order][kept], ids[order][kept]
            last = rank[kept] == self.k - 1
            self.least[self.owner[last]] = self.score[last]

    def ranks(self) -> np.ndarray:
        return np.arange(len(self.owner)) - np.searchsorted(self.owner, self.owner)


def write_candidates(vectors: DataFrame, path: str) -> None:
    """Write ``vectors`` (vec_id, label, vector) to ``path`` along the Hilbert curve, in blocks of ``BLOCK_VECTORS``, with their ``place`` on it."""
    low, high, size = vectors.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector")), F.max(F.size("vector"))).na.fill(0).first()
    step = max(high - low, 1) / ((1 << CURVE_BITS) - 1)

    @F.arrow_udf("binary")
    def place(batch: pa.Array) -> pa.Array:
        keys = hilbert_keys(np.rint((_matrix(batch, size) - low) / step), CURVE_BITS)
        return pa.array([key.tobytes() for key in keys], pa.binary())

    placed = stored(vectors.withColumn("place", place("vector")), "curve-places")
    ordered = placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
    ordered.write.option("parquet.block.row.count.limit", BLOCK_VECTORS).parquet(path)


def zone_map(candidates: DataFrame, path: str, size: int) -> DataFrame:
    """(file, block, low, high) of each Parquet block of the candidates in ``path``, with the bounds of each dimension."""

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = shared_files(path)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                file = pq.ParquetFile(f"{folder}/{name}", filesystem=files)
                for block in range(file.num_row_groups):
                    x = _matrix(file.read_row_group(block, ["vector"])["vector"].combine_chunks(), size)
                    zone = [pa.array([name]), pa.array([block], pa.int32()), pa.array([x.min(axis=0)]), pa.array([x.max(axis=0)])]
                    yield pa.RecordBatch.from_arrays(zone, ["file", "block", "low", "high"])

    names = candidates.select(F.element_at(F.split("_metadata.file_path", "/"), -1).alias("file")).distinct()
    return names.mapInArrow(bounds, "file string, block int, low array<double>, high array<double>")


def _blocks(zones: str, path: str, anchors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, Iterator]]:
    """For pieces of the zone map: the least and largest score of each anchor in each block, and a reader of a block."""
    files, folder = shared_files(zones)
    candidates = shared_files(path)[1]
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    for file in pq.ParquetDataset(folder, filesystem=files).files:
        for piece in pq.ParquetFile(file, filesystem=files).iter_batches(ZONES_AT_ONCE):
            low, high = (_matrix(piece.column(c), anchors.shape[1]) for c in (2, 3))
            # Bounds of sums too large to be exact are widened by far more than their error.
            slack = np.abs(anchors).sum(axis=1)[:, None] * np.maximum(np.abs(low), np.abs(high)).max(axis=1) * 2.0**-40
            least, most = up @ low.T + down @ high.T - slack, up @ high.T + down @ low.T + slack

            def read(i: int, piece: pa.RecordBatch = piece) -> tuple[np.ndarray, pa.Array, np.ndarray]:
                rows = pq.ParquetFile(f"{candidates}/{piece.column(0)[i]}", filesystem=files).read_row_group(piece.column(1)[i].as_py())
                return rows["vec_id"].to_numpy(), rows["label"].combine_chunks(), _matrix(rows["vector"].combine_chunks(), anchors.shape[1])

            yield least, most, read


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low_percent: int = 30, high_percent: int = 90
) -> DataFrame:
    """Hard negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id (unique), label and embedding.  A score is the inner product of two vectors whose components were
    multiplied by ``SCALE`` and rounded down; higher scores come first, ties by smaller vec_id.  An anchor's positives are its
    first ``positives`` other rows of the same label.  Negatives have another label and a score from ``low_percent`` to
    ``high_percent`` percent of the positive's; the first ``negatives`` are returned.  Rows with a null id, label or vector, or
    a component that is null or not finite, take no part.  Shorter vectors are filled up with zeros.  Every anchor is compared
    with every row that can be wanted, so nothing is missed.
    """
    spark = vectors.sparkSession
    fine = "vec_id is not null and label is not null and embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    scaled = F.transform("embedding", lambda x: x.cast("double") * SCALE)
    vector = F.transform(scaled, lambda x: F.when(F.abs(x) < _EXACT, F.floor(x).cast("double")).otherwise(x))
    rows = vectors.where(fine).select("vec_id", "label", vector.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    path, zones = new_table_path(spark, "candidates"), new_table_path(spark, "zone-map")
    write_candidates(rows, path)
    candidates = spark.read.schema(rows.withColumn("place", F.lit(b"")).schema).parquet(path)
    anchors, size = candidates.where("is_anchor"), candidates.agg(F.max(F.size("vector"))).first()[0] or 0
    zone_map(candidates, path, size).repartition(1 + candidates.count() // (BLOCK_VECTORS * ZONES_AT_ONCE)).write.parquet(zones)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ANCHORS_AT_ONCE):
                yield found(batch.slice(start, ANCHORS_AT_ONCE))

    def found(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, labels, x = batch.column(0).to_numpy(), batch.column(1), _matrix(batch.column(2), size)
        names = labels.unique()
        label = pc.index_in(labels, names).to_numpy()
        near = Best(len(ids), positives)
        for _, most, read in _blocks(zones, path, x):
            for i in np.argsort(-most.max(axis=0)):
                wanted = np.flatnonzero(most[:, i] >= near.least)
                if len(wanted):
                    other, other_label, y = read(i)
                    score, same = _products(x[wanted], y), pc.fill_null(pc.index_in(other_label, names), -1).to_numpy()
                    a, b = np.nonzero((score >= near.least[wanted, None]) & (label[wanted, None] == same) & (ids[wanted, None] != other))
                    near.add(wanted[a], score[a, b], other[b])
        # Each positive has a window of wanted scores.
        owner, positive = near.owner, near.score
        lowest, highest = _window(positive, low_percent, high_percent)
        hard = Best(len(owner), negatives)
        for least, most, read in _blocks(zones, path, x):
            for i in np.argsort(-most.max(axis=0)):
                wanted = np.flatnonzero((most[owner, i] >= np.maximum(lowest, hard.least)) & (least[owner, i] <= highest))
                if len(wanted):
                    other, other_label, y = read(i)
                    anchor, of = np.unique(owner[wanted], return_inverse=True)
                    score, same = _products(x[anchor], y), pc.fill_null(pc.index_in(other_label, names), -1).to_numpy()
                    score, differs = score[of], label[owner[wanted], None] != same
                    a, b = np.nonzero(differs & (score >= np.maximum(lowest, hard.least)[wanted, None]) & (score <= highest[wanted, None]))
                    hard.add(wanted[a], score[a, b], other[b])
        pair = hard.owner
        columns = [ids[owner[pair]], near.id[pair], (hard.ranks() + 1).astype(np.int32), hard.id, positive[pair], hard.score]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    # Anchors next to each other on the curve want the same blocks.
    tasks = max(spark.sparkContext.defaultParallelism, 1 + anchors.count() // ANCHORS_AT_ONCE)
    dealt = anchors.repartitionByRange(tasks, "place", "vec_id").select("vec_id", "label", "vector")
    return dealt.mapInArrow(search, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def _window(score: np.ndarray, low_percent: int, high_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The whole numbers from ``low_percent`` to ``high_percent`` percent of each score."""
    exact = [int(s) for s in score]
    return np.array([-(-low_percent * s // 100) for s in exact], np.int64), np.array([high_percent * s // 100 for s in exact], np.int64)
