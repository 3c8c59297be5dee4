"""Health of the landed feed: redelivery, malformed rows, heartbeats and late landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.changes import HEARTBEAT_PREFIX, change_messages, is_heartbeat, is_tombstone, parse_envelopes
from tidemark.operators.sequence import previous_distinct_value
from tidemark.plans.common import feed, tables

DAY_MS = 86_400_000


def duplicate_message_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each change message (seq and text) that landed more than once, with the landing spread."""
    raw = tables(spark, feed_dir).change_log().where(F.col("value_json").isNotNull())
    # Copies are grouped by a SHA-256 digest of the text, so the shuffle carries 32 bytes, not the message.
    return (
        raw.groupBy("seq", F.sha2("value_json", 256).alias("_digest"))
        .agg(
            F.min("topic").alias("topic"),
            F.count(F.lit(1)).alias("copies"),
            F.min("observed_at").alias("first_observed"),
            F.max("observed_at").alias("last_observed"),
        )
        .where(F.col("copies") > 1)
        .select(
            "seq",
            "topic",
            "copies",
            "first_observed",
            "last_observed",
            F.floor((F.unix_micros("last_observed") - F.unix_micros("first_observed")) / 1000).cast("bigint").alias("spread_ms"),
        )
    )


def feed_health_by_topic(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per landed topic: rows, tombstones, heartbeats, rejected, valid, distinct changes and repeats."""
    raw = tables(spark, feed_dir).change_log()
    checked = parse_envelopes(change_messages(raw)).select("topic", "seq", F.col("reject_reason").isNull().alias("ok"))
    per_seq = checked.groupBy("topic", "seq").agg(F.count_if("ok").alias("valid"), F.count_if(~F.col("ok")).alias("rejected"))
    parsed = per_seq.groupBy("topic").agg(
        F.sum("valid").alias("valid"), F.sum("rejected").alias("rejected"), F.count_if(F.col("valid") > 0).alias("distinct_changes")
    )
    base = raw.groupBy("topic").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(is_tombstone(), True)).alias("tombstones"),
        F.count(F.when(is_heartbeat() & ~is_tombstone(), True)).alias("heartbeats"),
    )
    out = base.join(parsed, "topic", "left")
    return out.select(
        "topic",
        "row_count",
        "tombstones",
        "heartbeats",
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        F.coalesce("valid", F.lit(0)).cast("bigint").alias("valid"),
        F.coalesce("distinct_changes", F.lit(0)).cast("bigint").alias("distinct_changes"),
        (F.coalesce("valid", F.lit(0)) - F.coalesce("distinct_changes", F.lit(0))).cast("bigint").alias("repeated"),
    )


def heartbeat_gaps(spark: SparkSession, feed_dir: str, gap_ms: int = 120_000) -> DataFrame:
    """Stretches longer than ``gap_ms`` between consecutive distinct heartbeat times."""
    raw = tables(spark, feed_dir).change_log()
    hb = raw.where(F.col("topic").startswith(HEARTBEAT_PREFIX) & F.col("value_json").isNotNull())
    v = F.try_parse_json("value_json")
    ts = F.try_variant_get(v, "$.ts_ms", "variant")
    stamps = (
        hb.select(
            F.when(
                F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)) & (F.schema_of_variant(ts) == "BIGINT"),
                F.try_variant_get(ts, "$", "bigint"),
            ).alias("ts_ms")
        )
        .where(F.col("ts_ms").isNotNull())
        .distinct()
    )
    pairs = previous_distinct_value(stamps, "ts_ms", DAY_MS)
    return pairs.where(F.col("prev").isNotNull() & ((F.col("ts_ms") - F.col("prev")) > gap_ms)).select(
        F.col("prev").alias("gap_start"), F.col("ts_ms").alias("gap_end"), (F.col("ts_ms") - F.col("prev")).alias("gap_ms")
    )


def late_arrival_report(spark: SparkSession, feed_dir: str, late_ms: int = 60_000) -> DataFrame:
    """Per database and commit hour: changes, late landings (over ``late_ms``), early landings, max lag."""
    f = feed(spark, feed_dir).withColumn("delay_ms", F.unix_millis("observed_at") - F.col("es"))
    return f.groupBy("db_name", F.date_trunc("hour", F.timestamp_millis("es")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("delay_ms") > late_ms, True)).alias("late"),
        F.count(F.when(F.col("delay_ms") < 0, True)).alias("early"),
        F.max("delay_ms").alias("max_delay_ms"),
    )
