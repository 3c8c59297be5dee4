"""Shared loading steps of the jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.changes import change_records, valid_changes
from tidemark.operators.filters import capture_filter
from tidemark.session import configure, table_path
from tidemark.sources.settings import capture_settings
from tidemark.sources.tables import FeedTables


def tables(spark: SparkSession, feed_dir: str) -> FeedTables:
    configure(spark)
    return FeedTables(spark, feed_dir)


def settings(t: FeedTables) -> dict[str, str]:
    return capture_settings(t.capture_config())


def feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every valid change, one per seq, all databases, no allow-lists."""
    t = tables(spark, feed_dir)
    return valid_changes(t.change_log())


def captured_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The valid changes the capture configuration takes."""
    t = tables(spark, feed_dir)
    return valid_changes(t.change_log(), keep=capture_filter(settings(t)))


def captured_records(spark: SparkSession, feed_dir: str) -> DataFrame:
    return change_records(captured_feed(spark, feed_dir))


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def staged(df: DataFrame, path: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that steps which read it twice don't compute it twice."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output(spark: SparkSession, feed_dir: str, name: str) -> str:
    """Where a job over ``feed_dir`` keeps its table ``name``.

    Outputs of different feeds never share a folder: the feed folder's name and
    a short digest of its full path name the parent folder.
    """
    tag = feed_dir.rstrip("/").rsplit("/", 1)[-1] or "feed"
    digest = hashlib.sha1(feed_dir.rstrip("/").encode()).hexdigest()[:10]
    return table_path(spark, f"{tag}-{digest}/{name}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system of that path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))
