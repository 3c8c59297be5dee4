"""Per-field views of change records, over the whole feed (all databases, no allow-lists)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.hashing import mixed_hash, partition_for, string_hash
from tidemark.operators.filters import database_allowed, table_allowed
from tidemark.plans.common import feed, tables
from tidemark.sources.settings import partition_ids

# Default allow-lists of the stand-alone filter queries (regular expressions, full match).
DEFAULT_DATABASES = ["shop", "crm", "billing", "tenant_00[1-9]", "tenant_01[0-9]"]
DEFAULT_TABLES = ["shop.orders", "crm.customers", r"tenant_0[0-9]+\.sessions"]
DEFAULT_ROUTE_TOPIC = "cdc.changes"


def _image_array(col: str) -> F.Column:
    return F.when(F.col(col).isNotNull(), F.concat(F.lit("["), F.col(col), F.lit("]")))


def before_image_old(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each change's before image as a one-element JSON array (null for inserts and reads)."""
    return feed(spark, feed_dir).select("seq", _image_array("before_json").alias("old_json"))


def after_image_data(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each change's after image as a one-element JSON array (null for deletes)."""
    return feed(spark, feed_dir).select("seq", _image_array("after_json").alias("data_json"))


def primary_key_names(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Key column names of each change in key order."""
    return feed(spark, feed_dir).select("seq", "pk_names")


def row_identity_key(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The ``name=value|`` row identity string of each change."""
    return feed(spark, feed_dir).select("seq", "db_name", "table_name", "key")


def change_origin_times(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Origin database and table, commit time (es) and connector read time (ts) per change."""
    return feed(spark, feed_dir).select("seq", "db_name", "table_name", "es", "ts")


def change_type_classify(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Change counts per table and change type (insert, update, delete, read)."""
    return feed(spark, feed_dir).groupBy("db_name", "table_name", "type").agg(
        F.count(F.lit(1)).alias("changes")
    )


def database_allow_list(
    spark: SparkSession, feed_dir: str, patterns: Sequence[str] = DEFAULT_DATABASES
) -> DataFrame:
    """Changes whose database fully matches one of ``patterns``."""
    return (
        feed(spark, feed_dir)
        .where(database_allowed(list(patterns)))
        .select("seq", "db_name", "table_name")
    )


def table_allow_list(
    spark: SparkSession, feed_dir: str, patterns: Sequence[str] = DEFAULT_TABLES
) -> DataFrame:
    """Changes whose ``db.table`` fully matches one of ``patterns``."""
    return (
        feed(spark, feed_dir).where(table_allowed(list(patterns))).select("seq", "db_name", "table_name")
    )


def key_string_hash(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Routing hash of every distinct key string (deduplicated before hashing)."""
    keys = feed(spark, feed_dir).where(F.col("key").isNotNull()).select("key").distinct()
    return keys.select("key", string_hash(F.col("key")).alias("string_hash"), mixed_hash(F.col("key")).alias("mixed_hash"))


def route_partition_index(
    spark: SparkSession, feed_dir: str, topic: str = DEFAULT_ROUTE_TOPIC
) -> DataFrame:
    """The topic partition each change is routed to; keyless changes go to the first partition."""
    t = tables(spark, feed_dir)
    parts = partition_ids(t.topic_partitions(), topic)
    return feed(spark, feed_dir).select(
        "seq", "key", partition_for(mixed_hash(F.col("key")), parts).alias("partition")
    )


def binlog_event_sizes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows per source log event (changes sharing file and position), per table; snapshot reads left out."""
    events = (
        feed(spark, feed_dir)
        .where(F.col("op") != "r")
        .groupBy("db_name", "table_name", "src_file", "src_pos")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return events.groupBy("db_name", "table_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("rows").alias("row_count"),
        F.max("rows").alias("max_rows"),
        F.count(F.when(F.col("rows") > 1, True)).alias("multi_row_events"),
    )
