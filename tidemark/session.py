"""Session settings the jobs rely on, and where they keep their output tables."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "tidemark.output.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job assumes: a UTC session clock and adaptive query execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep streaming checkpoints, lineage cuts and written tables below it,
    so they survive the loss of any executor.  When the session names none,
    a folder below the session's warehouse location (Spark's table location,
    shared on a cluster) is set as the checkpoint folder, or a new temporary
    folder if Spark runs inside this one process.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if re.match(r"local($|\[)", spark.sparkContext.master):
            root = tempfile.mkdtemp(prefix="run-")
        else:
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tidemark-checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder for the tables jobs write: ``tidemark.output.dir`` or a child of the checkpoint folder."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_root(spark) + "/tidemark-tables"


def table_path(spark: SparkSession, name: str) -> str:
    return os.path.join(output_root(spark), name)
