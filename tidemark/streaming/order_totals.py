"""Live totals of orders per status and currency, kept current while changes stream in.

Two checkpointed jobs work in turn or side by side.  :func:`start_order_entries`
writes the last change of each order in a micro-batch; the loaded orders are the
first entries.  :func:`start_order_totals` keeps each order's newest entry in
Spark's state store.  When a newer one comes it takes the old value out of the
totals and puts the new one in.  An entry that is older than the one kept, or
comes again, changes nothing, so neither landing order nor replays matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.functions.json_text import image_map
from tidemark.operators.mirror import BASE_SEQ, loaded_rows
from tidemark.sources.tables import read_change_log_stream
from tidemark.streaming.committed import last_committed
from tidemark.streaming.jobs import start_on_changes, start_query

ENTRY = "key string, seq long, live boolean, status string, currency string, cents long"
KEPT = "seq long, live boolean, status string, currency string, cents long"
TOTALS = "status string, currency string, orders long, cents long"


def _is_order() -> Column:
    return (F.col("db_name") == "shop") & (F.col("table_name") == "orders") & F.col("key").isNotNull()


def _entries(rows: DataFrame) -> DataFrame:
    """Entries from ``key``, ``seq`` and ``row``, the order's image or null if it was deleted."""
    image = image_map(F.col("row"))
    text = [F.try_variant_get(image[name], "$", "string").alias(name) for name in ("status", "currency")]
    cents = (F.coalesce(F.try_variant_get(image["total"], "$", "decimal(16,2)"), F.lit(0)) * 100).cast("long")
    return rows.select("key", "seq", F.col("row").isNotNull().alias("live"), *text, F.when(F.col("row").isNotNull(), cents).alias("cents"))


def write_loaded_orders(replica_rows: DataFrame, entries_dir: str) -> None:
    """Start the totals from the orders that were loaded before the feed."""
    loaded = loaded_rows(replica_rows).where(_is_order()).withColumn("seq", F.lit(BASE_SEQ).cast("long"))
    _entries(loaded).write.mode("overwrite").parquet(f"{entries_dir}/batch_id=loaded")


def start_order_entries(
    spark: SparkSession, landing_dir: str, entries_dir: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Write the last change of each order in every micro-batch of landed messages."""

    def write(changes: DataFrame, messages: DataFrame, batch_id: int) -> None:
        last = changes.where(_is_order()).groupBy("key").agg(F.max(F.struct("seq", "type", F.col("after_text").alias("row"))).alias("m"))
        rows = last.select("key", "m.seq", F.when(F.col("m.type") != "delete", F.col("m.row")).alias("row"))
        _entries(rows).write.mode("overwrite").parquet(f"{entries_dir}/batch_id={batch_id}")

    raw = read_change_log_stream(spark, landing_dir, max_files_per_trigger)
    return start_on_changes(raw, "order_entries", checkpoint, write, available_now=available_now)


def _moved(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What an order's new entries take out of the totals and put in."""
    old = tuple(state.get) if state.exists else None
    new = old
    for frame in frames:
        for seq, live, *values in frame[["seq", "live", "status", "currency", "cents"]].itertuples(index=False):
            if new is None or seq > new[0]:
                new = (int(seq), bool(live), *(None if pd.isna(v) else v for v in values[:2]), int(values[2]) if live else 0)
    if new != old:
        state.update(new)
        rows = [(*row[2:4], sign, sign * row[4]) for row, sign in ((old, -1), (new, 1)) if row and row[1]]
        yield pd.DataFrame(rows, columns=["status", "currency", "orders", "cents"])


def start_order_totals(spark: SparkSession, entries_dir: str, totals_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the totals in ``totals_dir``: each micro-batch writes them anew from those of the batch before."""

    def write(moved: DataFrame, batch_id: int) -> None:
        if batch_id:
            moved = moved.unionByName(moved.sparkSession.read.schema(TOTALS).parquet(f"{totals_dir}/batch_id={batch_id - 1}"))
        sums = moved.groupBy("status", "currency").agg(F.sum("orders").alias("orders"), F.sum("cents").alias("cents"))
        sums.where("orders <> 0").coalesce(1).write.mode("overwrite").parquet(f"{totals_dir}/batch_id={batch_id}")

    # A replayed batch replaces its files; what a missing one held comes again in the new one.
    entries = spark.readStream.schema(ENTRY).option("ignoreMissingFiles", "true").parquet(f"{entries_dir}/batch_id=*")
    moved = entries.groupBy("key").applyInPandasWithState(_moved, TOTALS, KEPT, "update", GroupStateTimeout.NoTimeout)
    return start_query(moved, "order_totals", checkpoint, write, available_now, "update")


def order_totals(spark: SparkSession, totals_dir: str, checkpoint: str) -> DataFrame:
    """The totals after the last finished micro-batch: status, currency, orders and total_amount."""
    totals = spark.read.schema(TOTALS).parquet(f"{totals_dir}/batch_id={last_committed(spark, checkpoint)}")
    return totals.select("status", "currency", "orders", (F.col("cents") / F.lit(100).cast("decimal(3,0)")).cast("decimal(22,2)").alias("total_amount"))
