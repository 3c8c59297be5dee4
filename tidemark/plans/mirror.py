"""Mirror jobs: final and point-in-time state, net changes, version history and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json_text import NUMBER_MARK, drop_null_members, quote_numbers, unquote_numbers
from tidemark.operators.mirror import (
    BASE_TYPE,
    IDENTITY,
    common_columns_equal,
    keyed_changes,
    loaded_rows,
    net_changes,
    present,
    state,
    state_events,
    with_previous,
)
from tidemark.operators.sequence import seq_bucketing, with_neighbours
from tidemark.plans.common import feed, output, staged, tables, write_table

DEFAULT_POINT_MS = 1772420400000  # 2026-03-02 03:00:00 UTC
DEFAULT_RANGE = (1772413200000, 1772416800000)  # 2026-03-02 01:00 to 02:00 UTC


def _events(spark: SparkSession, feed_dir: str, upto_ms: int | None = None) -> DataFrame:
    t = tables(spark, feed_dir)
    changes = feed(spark, feed_dir)
    if upto_ms is not None:
        changes = changes.where(F.col("es") <= upto_ms)
    return state_events(loaded_rows(t.replica_rows()), changes)


def replica_final_state(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Loaded mirror rows with the whole feed merged in, written as the mirror table."""
    path = output(spark, feed_dir, "mirror/final_state")
    write_table(state(_events(spark, feed_dir)), path)
    return spark.read.parquet(path)


def point_in_time_state(spark: SparkSession, feed_dir: str, at_ms: int = DEFAULT_POINT_MS) -> DataFrame:
    """The mirror as it stood once every change committed at or before ``at_ms`` was applied."""
    return state(_events(spark, feed_dir, at_ms))


def net_change_compaction(
    spark: SparkSession, feed_dir: str, start_ms: int = DEFAULT_RANGE[0], end_ms: int = DEFAULT_RANGE[1]
) -> DataFrame:
    """All changes of each row committed in ``[start_ms, end_ms)`` collapsed into one net change."""
    return net_changes(_events(spark, feed_dir), start_ms, end_ms)


def table_row_count_delta(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per mirrored table: rows at start, changes by type, rows at the end."""
    t = tables(spark, feed_dir)
    events = state_events(loaded_rows(t.replica_rows()), feed(spark, feed_dir))
    kinds = {"rows_start": BASE_TYPE, "inserts": "insert", "updates": "update", "deletes": "delete", "reads": "read"}
    rows = events.groupBy(*IDENTITY).agg(*[F.count_if(F.col("type") == kind).alias(name) for name, kind in kinds.items()], F.max(F.struct("seq", "type")).alias("last"))
    rows_end = F.count_if(F.col("last.type") != "delete").alias("rows_end")
    return rows.groupBy("db_name", "table_name").agg(*[F.sum(name).alias(name) for name in kinds], rows_end)


def row_version_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every row version an insert, read or update started, with the commit times it was valid between."""
    t = tables(spark, feed_dir)
    ch = keyed_changes(feed(spark, feed_dir)).select(*IDENTITY, "seq", "es", "type", "after_json")
    ch = staged(ch, output(spark, feed_dir, "history/changes"))  # its neighbours are found in two passes
    nxt = with_neighbours(ch, IDENTITY, "seq", ["es", "type"], seq_bucketing(t.change_log()), want_prev=False)
    return nxt.where(F.col("type") != "delete").select(
        *IDENTITY,
        F.col("seq").alias("version_seq"),
        F.col("es").alias("valid_from"),
        F.col("next.es").alias("valid_to"),
        F.col("next.type").alias("ended_by"),
        F.col("after_json").alias("row_json"),
    )


def row_lifetime(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How long rows inserted during the feed lived before their delete, per table.

    An insert pairs with the next insert-or-delete of its row when that is a delete.
    """
    t = tables(spark, feed_dir)
    ch = keyed_changes(feed(spark, feed_dir)).where(F.col("type").isin("insert", "delete")).select(*IDENTITY, "seq", "es", "type")
    paired = with_neighbours(ch, IDENTITY, "seq", ["es", "type"], seq_bucketing(t.change_log()), want_prev=False)
    paired = paired.where(F.col("type") == "insert")
    is_pair = F.coalesce(F.col("next.type") == "delete", F.lit(False))
    life = F.when(is_pair, F.col("next.es") - F.col("es"))
    out = paired.groupBy("db_name", "table_name").agg(
        F.count(F.when(is_pair, True)).alias("pairs"),
        F.min(life).alias("min_ms"),
        F.max(life).alias("max_ms"),
        F.avg(life).alias("avg_ms"),
        F.count(F.when(~is_pair, True)).alias("open_inserts"),
    )
    return out.where(F.col("pairs") > 0)


def _with_prior(spark: SparkSession, feed_dir: str) -> DataFrame:
    t = tables(spark, feed_dir)
    events = state_events(loaded_rows(t.replica_rows()), feed(spark, feed_dir), ["before_text"])
    return with_previous(staged(events, output(spark, feed_dir, "checks/events")), seq_bucketing(t.change_log()))


def before_image_continuity(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Updates and deletes whose before image disagrees with the mirror row they apply to."""
    ev = _with_prior(spark, feed_dir).where(F.col("type").isin("update", "delete"))
    has_prior = present(F.col("prev"))
    ok = common_columns_equal(F.col("before_text"), F.col("prev.row"))
    return ev.groupBy("db_name", "table_name").agg(
        F.count(F.when(has_prior, True)).alias("checked"),
        F.count(F.when(has_prior & ~ok, True)).alias("mismatched"),
        F.count(F.when(~has_prior, True)).alias("missing_prior"),
    )


def snapshot_consistency_check(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Snapshot reads compared with the mirror row at the moment they were read."""
    ev = _with_prior(spark, feed_dir).where(F.col("type") == "read")
    has_prior = present(F.col("prev"))
    ok = common_columns_equal(F.col("row"), F.col("prev.row"))
    return ev.groupBy("db_name", "table_name").agg(
        F.count(F.lit(1)).alias("reads"),
        F.count(F.when(has_prior & ok, True)).alias("matching"),
        F.count(F.when(has_prior & ~ok, True)).alias("differing"),
        F.count(F.when(~has_prior, True)).alias("missing"),
    )


def topic_replay_state(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Consumer side: table state rebuilt from the routed topic, each partition read in stored order.

    A key's records share one partition and are stored in ascending seq, so
    the record with the largest seq of an identity is the last one a consumer
    applies.
    """
    from tidemark.plans.publish import publish_routed_messages

    msgs = publish_routed_messages(spark, feed_dir)
    rec = F.from_json(quote_numbers(F.col("value"), NUMBER_MARK), "struct<data: array<string>, key: string, database: string, table: string, type: string>")
    parsed = msgs.select("seq", rec.alias("r")).select(
        "seq",
        F.col("r.database").alias("db_name"),
        F.col("r.table").alias("table_name"),
        F.col("r.key").alias("key"),
        F.col("r.type").alias("type"),
        unquote_numbers(F.col("r.data")[0]).alias("row"),
    ).where(F.col("key").isNotNull())
    last = parsed.groupBy(*IDENTITY).agg(F.max(F.struct("seq", "type", "row")).alias("last"))
    return last.where(present(F.col("last"))).select(*IDENTITY, drop_null_members(F.col("last.row")).alias("row_json"))


def topic_log_compaction(spark: SparkSession, feed_dir: str) -> DataFrame:
    """What a compacted keyed topic keeps: the last message of every message key."""
    from tidemark.plans.common import captured_records

    recs = captured_records(spark, feed_dir).select(
        F.coalesce(F.col("key"), F.lit("")).alias("message_key"), "seq", "db_name", "table_name", "type"
    )
    last = recs.groupBy("message_key").agg(F.max(F.struct("seq", "db_name", "table_name", "type")).alias("m"))
    return last.select("message_key", "m.seq", "m.db_name", "m.table_name", "m.type")
