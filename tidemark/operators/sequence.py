"""Ordered look-backs that stay distributed.

A global "previous value" over a sorted column would put every row in one
task.  These helpers split the order into buckets: inside a bucket a window
does the work, and a small per-bucket summary (one row per bucket) carries the
values across bucket boundaries.  Buckets are fixed-width ranges of the order
column, so their size is bounded by the feed's rate, not by its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_distinct_value(values: DataFrame, col: str, bucket_width: int) -> DataFrame:
    """For each distinct value of ``col``: the next smaller distinct value (``prev``), or null.

    ``values`` must hold one row per distinct value of a BIGINT column.
    """
    b = values.select(F.col(col).alias("v")).withColumn("bucket", F.floor(F.col("v") / bucket_width))
    w_in = Window.partitionBy("bucket").orderBy("v")
    local = b.withColumn("prev_local", F.lag("v").over(w_in))
    bounds = b.groupBy("bucket").agg(F.max("v").alias("bucket_max"))
    # One row per non-empty bucket: the last value of the previous non-empty bucket.
    w_b = Window.orderBy("bucket")
    carry = bounds.select("bucket", F.lag("bucket_max").over(w_b).alias("carry"))
    return local.join(carry, "bucket").select(
        F.col("v").alias(col), F.coalesce("prev_local", "carry").alias("prev")
    )


def max_before(
    points: DataFrame, order_col: str, value_col: str, bucket_width_us: int, keys: tuple[str, ...] = ()
) -> DataFrame:
    """For each key and distinct ``order_col`` (a timestamp): the max ``value_col`` over strictly earlier rows.

    Returns ``keys``, ``order_col`` and ``max_before`` (null for the first).
    Rows are windowed per key and time bucket; a per-bucket summary carries
    the running maximum across buckets, so one busy key spans many tasks.
    """
    keys = tuple(keys)
    per_point = points.groupBy(*keys, order_col).agg(F.max(value_col).alias("_m"))
    us = F.unix_micros(F.col(order_col))
    b = per_point.withColumn("bucket", F.floor(us / bucket_width_us))
    w_in = Window.partitionBy(*keys, "bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("local_max", F.max("_m").over(w_in))
    per_bucket = b.groupBy(*keys, "bucket").agg(F.max("_m").alias("bucket_max"))
    w_b = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, "bucket", F.max("bucket_max").over(w_b).alias("carry"))
    joined = local.join(carry, [*keys, "bucket"])
    return joined.select(*keys, order_col, F.greatest(F.col("local_max"), F.col("carry")).alias("max_before"))


DEFAULT_BUCKETS = 4096


def seq_bucketing(raw: DataFrame, buckets: int = DEFAULT_BUCKETS) -> tuple[int, int]:
    """``(low, width)`` splitting the landed seq range into about ``buckets`` equal ranges.

    Reads only the seq column of the landed messages.
    """
    lo, hi = raw.agg(F.min("seq"), F.max("seq")).first()
    if lo is None:
        return 0, 1
    return int(lo), max(1, (int(hi) - int(lo)) // buckets + 1)


def with_neighbours(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    payload: list[str],
    bucketing: tuple[int, int],
    want_prev: bool = True,
    want_next: bool = True,
) -> DataFrame:
    """Add ``prev`` and ``next``: the adjacent row of the same key by ``order_col``.

    Each is a struct of ``order_col`` and ``payload`` (null at either end).
    Rows are windowed per key *and* order bucket, so a key holding a large
    share of all rows is spread over many tasks; a per-bucket summary (first
    and last row of each key and bucket) supplies neighbours across bucket
    edges.  ``order_col`` must be unique within a key.
    """
    lo, width = bucketing
    item = F.struct(F.col(order_col), *[F.col(c) for c in payload])
    b = df.withColumn("_bucket", F.floor((F.greatest(F.col(order_col), F.lit(lo)) - F.lit(lo)) / F.lit(width)))
    w = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    local = b
    if want_prev:
        local = local.withColumn("_prev_in", F.lag(item).over(w))
    if want_next:
        local = local.withColumn("_next_in", F.lead(item).over(w))
    summary = b.groupBy(*keys, "_bucket").agg(F.min(item).alias("_first"), F.max(item).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    edge_cols = [*keys, "_bucket"]
    if want_prev:
        edge_cols.append(F.lag("_last").over(wb).alias("_prev_edge"))
    if want_next:
        edge_cols.append(F.lead("_first").over(wb).alias("_next_edge"))
    out = local.join(summary.select(*edge_cols), [*keys, "_bucket"])
    if want_prev:
        out = out.withColumn("prev", F.coalesce("_prev_in", "_prev_edge")).drop("_prev_in", "_prev_edge")
    if want_next:
        out = out.withColumn("next", F.coalesce("_next_in", "_next_edge")).drop("_next_in", "_next_edge")
    return out.drop("_bucket")


def last_before(points: DataFrame, versions: DataFrame, key: str, order_col: str, payload: list[str], bucketing: tuple[int, int]) -> DataFrame:
    """``points`` with ``found``: the last row of ``versions`` of the same ``key`` that comes strictly before by ``order_col``.

    ``found`` is a struct of ``order_col`` and ``payload``, null if there is none or the key is null.  Rows are windowed per key
    and order bucket, and the last version of each bucket is carried on to the later ones, so neither a key with many points
    nor one with many versions is handled by a single task.  No two versions of a key may share ``order_col``.
    """
    lo, width = bucketing
    bucket = F.floor((F.greatest(F.col(order_col), F.lit(lo)) - F.lit(lo)) / F.lit(width)).alias("_bucket")
    version = F.struct(order_col, *payload)
    both = points.select("*", F.lit(None).cast(versions.select(version.alias("v")).schema["v"].dataType).alias("_version"), bucket)
    versions = versions.where(F.col(key).isNotNull()).select(key, order_col, version.alias("_version"), bucket)
    # A version at a point's own place doesn't count, so points come first.
    inside = Window.partitionBy(key, "_bucket").orderBy(order_col, F.col("_version").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    known = both.where(F.col(key).isNotNull()).unionByName(versions, allowMissingColumns=True).withColumn("_is_point", F.col("_version").isNull())
    known = known.withColumn("_inside", F.last("_version", ignorenulls=True).over(inside))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = known.groupBy(key, "_bucket").agg(F.max("_version").alias("_last")).withColumn("_carried", F.last("_last", ignorenulls=True).over(earlier))
    found = known.where("_is_point").join(buckets.drop("_last"), [key, "_bucket"]).withColumn("found", F.coalesce("_inside", "_carried"))
    rest = both.where(F.col(key).isNull()).withColumn("found", F.col("_version"))
    return found.select(*points.columns, "found").unionByName(rest.select(*points.columns, "found"))
