"""Removes the personal data of deleted customers from the archive of change records.

The archive is a table of change records by database, table and commit day.  Only
days that hold records to be emptied are written anew.  The new rows are first
written beside the archive and then put in place of the old ones.  If the job dies
in between, its next run finds them and puts them in place before anything else.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json_text import NUMBER_MARK, image_members, quote_numbers, unquote_numbers
from tidemark.operators.changes import CHANGE_RECORD_COLUMNS, record_text
from tidemark.operators.mirror import BASE_SEQ, loaded_rows
from tidemark.plans.common import output, path_exists, tables
from tidemark.plans.normalize import normalize_changes
from tidemark.streaming.committed import numbered

FOLDERS = ["db_name", "table_name", "day"]
#: A task writes at most about so many records.
TASK_ROWS = 250_000
RECORD = "old array<string>, data array<string>, pkNames array<string>, key string, database string, es bigint, ts bigint, table string, type string"
ARCHIVE = (
    "seq bigint, type string, key string, pk_names array<string>, es bigint, ts bigint, observed_at timestamp, record_json string, "
    "erased boolean, db_name string, table_name string, day date"
)


def write_archive(records: DataFrame, archive: str) -> None:
    """Write change records as an archive in which nothing is erased yet."""
    rows = records.select(*CHANGE_RECORD_COLUMNS, F.lit(False).alias("erased"), F.to_date(F.timestamp_millis("es")).alias("day"))
    _write(rows, archive)


def _write(rows: DataFrame, archive: str) -> None:
    """Put rows, read from a table, in place of the archive folders they belong to; a busy folder is written by several tasks."""
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // TASK_ROWS))
    ordered = rows.repartitionByRange(tasks, *FOLDERS, "seq").sortWithinPartitions(*FOLDERS, "seq")
    ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*FOLDERS).parquet(archive)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    return spark.read.schema(ARCHIVE).parquet(archive)


def _is_customer() -> Column:
    return (F.col("db_name") == "crm") & (F.col("table_name") == "customers")


def _id_member(image: Column) -> Column:
    """The member ``"id":value`` of a row image as it was written, null if it has none."""
    return F.get(F.filter(image_members(image), lambda member: member.startswith('"id":')), 0)


def _id(image: Column) -> Column:
    return F.btrim(F.substring(_id_member(image), 6, 1 << 30), F.lit('"'))


def _images() -> Column:
    """The parsed record, with images as they were written."""
    record = F.from_json(quote_numbers(F.col("record_json"), NUMBER_MARK), RECORD)
    return record.withField("old", F.transform(record["old"], unquote_numbers)).withField("data", F.transform(record["data"], unquote_numbers))


def _finish(spark: SparkSession, archive: str) -> None:
    """Put the rows of the last rewrite in place, unless that was done."""
    rewrites = f"{archive}-rewrites"
    last = max(numbered(spark, rewrites, "run="), default=None)
    if last is None or path_exists(spark, f"{rewrites}/done={last}/_SUCCESS") or not path_exists(spark, f"{rewrites}/run={last}/_SUCCESS"):
        return
    _write(spark.read.schema(ARCHIVE).parquet(f"{rewrites}/run={last}"), archive)
    spark.range(0).write.mode("overwrite").parquet(f"{rewrites}/done={last}")


def erase_customers(spark: SparkSession, archive: str, replica_rows: DataFrame) -> None:
    """Empty the images of every record of a deleted customer, but for the id.

    A customer is erased if a delete record holds its id and no row of the mirror has it after all changes.  Records without a
    key count by the ids in their images.  A second run finds nothing to do.  Nothing else may write to the archive meanwhile,
    nor before the next run if this one dies.
    """
    _finish(spark, archive)
    customers = read_archive(spark, archive).where(_is_customer()).withColumn("record", _images())
    old, data = _id(F.col("record.old")[0]), _id(F.col("record.data")[0])
    owned = customers.select("seq", "day", "type", "key", "erased", data.alias("id"), F.array_distinct(F.array_compact(F.array(old, data))).alias("ids"))
    loaded = loaded_rows(replica_rows).where(_is_customer()).select("key", F.lit(BASE_SEQ).cast("long").alias("seq"), F.lit("base").alias("type"), _id(F.col("row")).alias("id"))
    events = loaded.unionByName(owned.select("key", "seq", "type", "id")).where(F.col("key").isNotNull())
    last = events.groupBy("key").agg(F.max(F.struct("seq", "type", "id")).alias("last"))
    live = last.where("last.type <> 'delete'").select("last.id")
    deleted = owned.where("type = 'delete'").select(F.explode("ids").alias("id")).distinct().join(live, "id", "left_anti")
    marked = owned.where("not erased").select("seq", "day", F.explode("ids").alias("id")).join(deleted, "id", "left_semi").select("seq", "day").distinct()

    # Whole days are written anew, with the records that stay as they are.
    # The days are few: sent to every task, they don't gather a day's records in one.
    rows = customers.join(F.broadcast(marked.select("day").distinct()), "day", "left_semi").join(marked.withColumn("marked", F.lit(True)), ["day", "seq"], "left")
    only_id = [F.when(F.col(f"record.{name}").isNotNull(), F.concat(F.lit("{"), F.coalesce(_id_member(F.col(f"record.{name}")[0]), F.lit("")), F.lit("}"))) for name in ("old", "data")]
    emptied = record_text(*only_id, F.col("record").dropFields("old", "data"))
    rows = rows.withColumn("record_json", F.when(F.col("marked"), emptied).otherwise(F.col("record_json"))).withColumn("erased", F.col("erased") | F.coalesce("marked", F.lit(False)))
    run = max(numbered(spark, f"{archive}-rewrites", "run="), default=-1) + 1
    new = rows.select(*read_archive(spark, archive).columns)
    new.write.mode("overwrite").parquet(f"{archive}-rewrites/run={run}")
    _finish(spark, archive)


def erase_deleted_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Archive all change records, erase deleted customers, and return the archive."""
    archive = output(spark, feed_dir, f"archive/changes-{uuid.uuid4().hex}")
    write_archive(normalize_changes(spark, feed_dir), archive)
    erase_customers(spark, archive, tables(spark, feed_dir).replica_rows())
    return read_archive(spark, archive).select("seq", "db_name", "table_name", "type", "key", "erased", "record_json")
