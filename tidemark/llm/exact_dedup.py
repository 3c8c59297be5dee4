"""Exact deduplication through an extendible-hash index on shared files.

Equal texts are first collapsed where they lie, by grouping on the texts' bytes,
so a text with any number of copies is one entry of the index.  Entries are
found by a 64-bit key.  The key range is cut into buckets: wherever a bucket is
overfull the directory doubles, that is, one more leading bit of the key tells
its two halves apart.  Owner tasks write neighbouring buckets to one file and
number the texts that share a key (a chain); look-ups compare digests within it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import new_table_path

BUCKET_ROWS = 4096
MOST_BITS = 40
NO_ID = -(2**63)


def _slot(key: Column, bits: int) -> Column:
    """The first ``bits`` bits of a key, as a number that rises with the key."""
    return F.shiftright(key, 64 - bits) + F.lit(1 << (bits - 1)) if bits else F.lit(0).cast("long")


def directory(entries: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """(slot, bucket, depth): the bucket of every slot of the fully doubled directory that has entries.

    A bucket of ``depth`` leading key bits holds at most ``bucket_rows`` entries unless no more bits tell its keys apart.
    ``bucket`` is its lowest slot.
    """
    bits = min(MOST_BITS, (4 * entries.count() // bucket_rows).bit_length())
    slots = entries.groupBy(_slot(F.col("key"), bits).alias("slot")).agg(F.count("*").alias("n"))
    halves = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    halves = halves.withColumn("half", F.floor(F.col("slot") / F.pow(F.lit(2.0), bits - F.col("depth"))))
    sizes = halves.groupBy("depth", "half").agg(F.sum("n").alias("size"))
    fitting = sizes.where((F.col("size") <= bucket_rows) | (F.col("depth") == bits))
    depths = halves.join(fitting, ["depth", "half"]).groupBy("slot").agg(F.min(F.struct("depth", "half")).alias("b"))
    lowest = (F.col("b.half") * F.pow(F.lit(2.0), bits - F.col("b.depth"))).cast("long")
    return depths.select("slot", lowest.alias("bucket"), F.col("b.depth").alias("depth"), F.lit(bits).alias("bits"))


def _keyed(text: Column) -> tuple[Column, Column]:
    text = F.coalesce(text, F.lit(""))
    return F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("text_sha256")


def write_index(docs: DataFrame, path: str, bucket_rows: int = BUCKET_ROWS) -> None:
    """Index the distinct texts of ``docs`` (doc_id, text) below the new folder ``path``.

    ``keep_id`` is the largest doc_id among a text's copies and ``group_size`` their number.  Null texts count as empty,
    null ids as smaller than all others.  An empty table gives an empty index.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).groupBy("text")
    texts = texts.agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    texts.select(*_keyed(F.col("text")), "keep_id", "group_size").write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    directory(texts, bucket_rows).write.parquet(f"{path}/directory")
    buckets = spark.read.parquet(f"{path}/directory")
    bits = (buckets.first() or {"bits": 0})["bits"]
    owned = texts.withColumn("slot", _slot(F.col("key"), bits)).join(buckets.drop("bits"), "slot").drop("slot")
    chain = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("text_sha256"))
    owned.repartitionByRange("bucket").withColumn("chain", chain).write.parquet(f"{path}/entries")


def find_copies(docs: DataFrame, path: str) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256, and the place of its text in the index.

    Exactly one row of each group of equal texts is kept: one with the largest doc_id, also where rows repeat an id.
    Rows whose text is not in the index are left out.
    """
    entries = docs.sparkSession.read.parquet(f"{path}/entries")
    rows = docs.select("doc_id", *_keyed(F.col("text"))).groupBy("doc_id", "key", "text_sha256").agg(F.count("*").alias("times"))
    found = rows.join(entries, ["key", "text_sha256"]).withColumn("time", F.explode(F.sequence(F.lit(1), "times")))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("time") == 1)
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256", "bucket", "depth", "chain")


def drop_copies(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` with one row of each distinct text, the one with the largest doc_id; all columns stay as they are.

    Of repeated rows with that id one stays.  ``path`` is where the index is written, by default a fresh shared folder.
    """
    spark: SparkSession = docs.sparkSession
    path = path or new_table_path(spark, "text-index")
    write_index(docs, path)
    keepers = spark.read.parquet(f"{path}/entries").select("key", "text_sha256", F.coalesce("keep_id", F.lit(NO_ID)).alias("id"))
    rows = docs.select(*_keyed(F.col("text")), F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.struct("*").alias("row"))
    rows = rows.join(keepers, ["key", "text_sha256", "id"])
    return rows.dropDuplicates(["key", "text_sha256", "id"]).select("row.*")
