"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root

#: The tables that this process began and has not removed, in order.
_begun: list[str] = []
#: Those behind the result of the last step done :func:`in_turn`.
_last_step: list[str] = []


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh path below the shared checkpoint folder; nothing is ever overwritten."""
    _begun.append(f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}")
    return _begun[-1]


def stored(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` once and read it back, so later steps never repeat its work, even after an executor is lost."""
    path = new_table_path(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, tables: list[str]) -> None:
    for path in tables:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def settled(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``build`` returns, and remove the tables that it wrote on the way."""
    before = len(_begun)
    result = stored(build(), name)
    _remove(spark, _begun[before:-1])
    del _begun[before:-1]
    return result


def in_turn(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """What ``build`` returns, as one of several steps whose results are each written before the next step begins.

    The tables that the step before needed are removed first.
    """
    _remove(spark, _last_step)
    before = len(_begun)
    result = build()
    _last_step[:] = _begun[before:]
    del _begun[before:]
    return result


def shared_files(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder, local files being mapped into memory, and the folder's path in it."""
    found, folder = fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(found, fs.LocalFileSystem) else found), folder


def in_written_order(docs: DataFrame) -> DataFrame:
    """The rows of a table of Parquet files in the order in which Spark wrote them.

    A plain scan hands files to tasks by size.  Files are named by the number of the task that wrote them, which gets a
    sixth digit in large tables, so it is compared as a number.
    """
    task = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("long")
    placed = docs.select("*", F.struct(task, "_metadata.file_path", "_metadata.row_index").alias("written_place"))
    return placed.orderBy("written_place").drop("written_place")
