"""Prepares a text corpus for training: select, remove copies, mix sources, pack into windows.

Every stage reads what its predecessor wrote.  All but the last return the columns of ``documents``.  A stage's result must
be written before the next stage is called, which removes the tables that the result was made from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import exact_dedup, mixing, near_dedup, packing, quality
from tidemark.llm.storage import in_turn, in_written_order, new_table_path


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like those labelled as good."""
    return in_turn(spark, lambda: quality.resample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).drop("sampling"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return in_turn(spark, lambda: exact_dedup.drop_copies(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return in_turn(spark, lambda: near_dedup.drop_near_copies(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in an order that interleaves the sources by weight."""
    return in_turn(spark, lambda: mixing.in_mixed_order(docs, mixing.tempered_shares(docs)))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training windows of 2048 tokens, with their ids; windows are numbered in the mixed order."""
    return in_turn(spark, lambda: packing.pack(in_written_order(docs), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality", select_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        result, path = stage(spark, docs, sf_dir), new_table_path(spark, name.replace(" ", "-"))
        result.write.option("compression", "zstd").parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
