"""Writes that take back what was changed in a time window, such as that of a faulty release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json_text import IMAGE_MAP_TYPE, NUMBER_MARK, drop_null_members, quote_numbers, unescape_surrogate_pairs, unquote_numbers
from tidemark.operators.mirror import IDENTITY, loaded_rows, present, state_events
from tidemark.plans.columns import changed_columns
from tidemark.plans.common import feed, output, staged, tables

DEFAULT_WINDOW = (1_772_420_400_000, 1_772_421_000_000)


def _columns(row: str) -> Column:
    """The columns of a row image, numbers marked so that they are written as they came."""
    return F.from_json(quote_numbers(F.col(row), NUMBER_MARK), IMAGE_MAP_TYPE)


def undo_writes(events: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """One row per identity that the changes committed in ``[start_ms, end_ms)`` left different: identity, action, row_json.

    A row that appeared is deleted and one that vanished is inserted again, if nothing happened to it since.  Of a row that is
    still there, the columns that later changes left alone are set back (``update``).  Otherwise later changes win (``keep``).
    Without a change in the window the result is empty.  Each row's three states are picked before rows are shuffled.
    """
    last, base = F.struct("seq", "type", "row"), F.col("es").isNull()
    moments = {"before": base | (F.col("es") < start_ms), "after": base | (F.col("es") < end_ms), "now": F.lit(True)}
    touched = F.count_if(F.col("es").between(start_ms, end_ms - 1)).alias("touched")
    states = events.groupBy(*IDENTITY).agg(touched, *(F.max(F.when(then, last)).alias(name) for name, then in moments.items())).where("touched > 0")
    rows = states.select(*IDENTITY, *(F.when(present(F.col(name)), drop_null_members(F.col(f"{name}.row"))).alias(name) for name in moments))
    was, then, now = (F.col(name).isNotNull() for name in moments)
    rows = rows.select("*", changed_columns(F.col("before"), F.col("after")).alias("changed"), changed_columns(F.col("after"), F.col("now")).alias("since"))
    rows = rows.where((was != then) | (was & then & (F.size("changed") > 0)))
    rows = rows.withColumn("back", F.array_except("changed", "since"))
    action = (
        F.when(~was & now & (F.size("since") == 0), "delete")
        .when(was & ~then & ~now, "insert")
        .when(was & then & now & (F.size("back") > 0), "update")
        .otherwise("keep")
    )
    rows = rows.withColumn("action", action)
    restored = F.map_concat(
        F.map_filter(_columns("now"), lambda name, _: ~F.array_contains("back", name)),
        F.map_filter(_columns("before"), lambda name, _: F.array_contains("back", name)),
    )
    restored = unescape_surrogate_pairs(unquote_numbers(F.to_json(restored)))
    return rows.select(*IDENTITY, "action", F.when(F.col("action") == "insert", F.col("before")).when(F.col("action") == "update", restored).alias("row_json"))


def undo_change_window(spark: SparkSession, feed_dir: str, start_ms: int = DEFAULT_WINDOW[0], end_ms: int = DEFAULT_WINDOW[1]) -> DataFrame:
    """The writes that undo a time window and keep everything changed since, written as a table for the job that applies them."""
    events = state_events(loaded_rows(tables(spark, feed_dir).replica_rows()), feed(spark, feed_dir))
    return staged(undo_writes(events, start_ms, end_ms), output(spark, feed_dir, "repairs/undo_writes"))
