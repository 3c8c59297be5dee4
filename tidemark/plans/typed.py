"""Typed mode: change and mirror rows read into the column types the schema history declares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.json_text import image_map
from tidemark.functions.mysql_types import spark_type, typed_value
from tidemark.operators.filters import capture_filter
from tidemark.operators.mirror import loaded_rows, state, state_events
from tidemark.plans.common import feed, output, settings, tables


def latest_schemas(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Latest schema version of every table."""
    t = tables(spark, feed_dir)
    w = Window.partitionBy("db_name", "table_name").orderBy(F.col("version").desc())
    return t.schema_history().withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def typed_mirror_per_table(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One typed mirror table per captured source table, with the columns of its latest schema version.

    Columns a table dropped are gone from its mirror; columns it gained are
    null for rows last written before they existed.  The merged mirror is
    written once, partitioned by database and table; each typed table then
    reads only its own partition, so the work per table does not grow with
    the number of tables.  Typed tables go to ``mirror/typed/<db>.<table>``;
    the result lists the captured tables; one without schema history has a
    null version and no typed table.
    """
    t = tables(spark, feed_dir)
    keep = capture_filter(settings(t))
    by_table = output(spark, feed_dir, "mirror/state_by_table")
    mirror = state(state_events(loaded_rows(t.replica_rows()), feed(spark, feed_dir))).where(keep)
    mirror.write.mode("overwrite").partitionBy("db_name", "table_name").parquet(by_table)
    # Declared schema: partition values stay text even when a name looks numeric.
    stored = spark.read.schema("key string, row_json string, db_name string, table_name string").parquet(by_table)
    counts = stored.groupBy("db_name", "table_name").agg(F.count(F.lit(1)).alias("rows"))
    written = []
    # One row per captured table: each becomes a table of its own.
    for sch in counts.join(latest_schemas(spark, feed_dir), ["db_name", "table_name"], "left").collect():
        ident = (sch["db_name"], sch["table_name"])
        if sch["columns"] is None:
            written.append((*ident, None, None, None, sch["rows"]))
            continue
        img = image_map(F.col("row_json"))
        cols = [typed_value(img[c["name"]], c["data_type"]).alias(c["name"]) for c in sch["columns"]]
        rows = stored.where((F.col("db_name") == ident[0]) & (F.col("table_name") == ident[1])).select("key", *cols)
        rows.write.mode("overwrite").parquet(output(spark, feed_dir, f"mirror/typed/{ident[0]}.{ident[1]}"))
        types = [spark_type(c["data_type"]) for c in sch["columns"]]
        written.append((ident[0], ident[1], sch["version"], [c["name"] for c in sch["columns"]], types, sch["rows"]))
    return spark.createDataFrame(
        written,
        "db_name string, table_name string, version int, columns array<string>, column_types array<string>, rows bigint",
    )
