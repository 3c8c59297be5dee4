"""Declared schemas and readers for the feed folder.

A feed folder holds one Parquet table per name: ``change_log`` (the landed raw
messages), ``replica_rows`` (the mirror before the feed starts),
``schema_history``, ``capture_config``, ``topic_partitions`` and
``connector_runs``.  The change log is always read with a declared schema, so a
file with an unexpected layout fails fast instead of being inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHANGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key_json", T.StringType()),
        T.StructField("value_json", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
    ]
)

REPLICA_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("db_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("key_json", T.StringType()),
        T.StructField("row_json", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SCHEMA_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("schema_id", T.LongType()),
        T.StructField("db_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("key_columns", T.ArrayType(T.StringType())),
        T.StructField(
            "columns",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("name", T.StringType()),
                        T.StructField("data_type", T.StringType()),
                        T.StructField("nullable", T.BooleanType()),
                    ]
                )
            ),
        ),
    ]
)

CAPTURE_CONFIG_SCHEMA = T.StructType(
    [T.StructField("config_key", T.StringType()), T.StructField("config_value", T.StringType())]
)

TOPIC_PARTITIONS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("leader_broker", T.IntegerType()),
    ]
)

CONNECTOR_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("stopped_at", T.TimestampType()),
        T.StructField("startup_mode", T.StringType()),
    ]
)

SCHEMAS = {
    "change_log": CHANGE_LOG_SCHEMA,
    "replica_rows": REPLICA_ROWS_SCHEMA,
    "schema_history": SCHEMA_HISTORY_SCHEMA,
    "capture_config": CAPTURE_CONFIG_SCHEMA,
    "topic_partitions": TOPIC_PARTITIONS_SCHEMA,
    "connector_runs": CONNECTOR_RUNS_SCHEMA,
}


SCAN_PARTITIONS_CONF = "tidemark.scan.partitions"


def table_location(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def spread_scan(df: DataFrame) -> DataFrame:
    """Deal a scan out to as many tasks as the setting ``tidemark.scan.partitions`` says, if it is set.

    It helps where a feed is stored as a few large row groups, whose JSON a
    handful of tasks would parse.  It costs a shuffle of the raw messages.
    """
    wanted = df.sparkSession.conf.get(SCAN_PARTITIONS_CONF, None)
    return df.repartition(int(wanted)) if wanted else df


def read_change_log(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of landed change messages with the declared schema."""
    return spread_scan(spark.read.schema(CHANGE_LOG_SCHEMA).parquet(path))


def read_change_log_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of a folder of landed change-message files."""
    reader = spark.readStream.schema(CHANGE_LOG_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


@dataclass(frozen=True)
class FeedTables:
    """The tables of one feed folder, read with their declared schemas."""

    spark: SparkSession
    base: str

    def path(self, name: str) -> str:
        return table_location(self.base, name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def change_log(self) -> DataFrame:
        return read_change_log(self.spark, self.path("change_log"))

    def replica_rows(self) -> DataFrame:
        return self.read("replica_rows")

    def schema_history(self) -> DataFrame:
        return self.read("schema_history")

    def capture_config(self) -> DataFrame:
        return self.read("capture_config")

    def topic_partitions(self) -> DataFrame:
        return self.read("topic_partitions")

    def connector_runs(self) -> DataFrame:
        return self.read("connector_runs")
