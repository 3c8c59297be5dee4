"""Publishing change records to a Kafka broker.

Needs Spark's Kafka connector (``spark-sql-kafka``) on the cluster; without
it, Publish writes topic folders instead (``tidemark.plans.publish``).  The
broker path keeps the folder path's rules: the partition comes from the key
string, and each topic partition is written by exactly one task, in ascending
seq, so a consumer sees each row's changes in commit order.  Spark's Kafka
sink delivers at least once; a replayed micro-batch may resend messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.hashing import mixed_hash, partition_for
from tidemark.operators.filters import capture_filter
from tidemark.sources.tables import read_change_log_stream
from tidemark.streaming.jobs import start_on_changes


def routed_kafka_frame(records: DataFrame, topic: str, partitions: list[int]) -> DataFrame:
    """Rows in the Kafka sink's layout: topic, explicit partition, value bytes; one task per partition, seq order."""
    msgs = records.select(
        "seq",
        F.lit(topic).alias("topic"),
        partition_for(mixed_hash(F.col("key")), partitions).alias("partition"),
        F.encode(F.col("record_json"), "UTF-8").alias("value"),
    )
    return msgs.repartition(len(partitions), "partition").sortWithinPartitions("partition", "seq").drop("seq")


def keyed_kafka_frame(records: DataFrame, topic: str) -> DataFrame:
    """Rows in the Kafka sink's layout for the keyed variant: the key string (or empty) as message key."""
    return records.select(
        F.lit(topic).alias("topic"),
        F.encode(F.coalesce(F.col("key"), F.lit("")), "UTF-8").alias("key"),
        F.encode(F.col("record_json"), "UTF-8").alias("value"),
    )


def write_kafka(frame: DataFrame, bootstrap_servers: str, options: dict[str, str] | None = None) -> None:
    writer = frame.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def start_publish_to_kafka(
    spark: SparkSession,
    landing_dir: str,
    settings: dict[str, str],
    partitions: list[int],
    bootstrap_servers: str,
    checkpoint: str,
    available_now: bool = False,
    start_ms: int | None = None,
) -> StreamingQuery:
    """Publish as a stream into a broker topic (``publish.topic``), routed by key."""
    topic = settings["publish.topic"]

    def write(changes: DataFrame, messages: DataFrame, batch_id: int) -> None:
        write_kafka(routed_kafka_frame(changes, topic, partitions), bootstrap_servers)

    raw = read_change_log_stream(spark, landing_dir)
    return start_on_changes(raw, "publish_kafka", checkpoint, write, capture_filter(settings), start_ms, available_now)
