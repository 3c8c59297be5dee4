"""The corpus jobs over a folder of Parquet tables (documents, labels, pages, embeddings)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, divergence, exact_dedup, hard_negatives, huffman, mixing, near_dedup, packing, privacy, quality, url_filter, vector_dedup
from tidemark.llm.storage import new_table_path

ABUSIVE_WORDS = r"(?i)\b(idiot|moron|pathetic|scum|stupid)\b"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents sampled for their likeness to those labelled as good: doc_id, log_weight, sample_key."""
    kept = quality.resample(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return kept.select("doc_id", "sampling.*")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written to compressed files and read back: doc_id, start, n_tokens, ids_crc32."""
    path = new_table_path(spark, "id-files")
    huffman.write_ids(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), path, end_id=0)
    return huffman.read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the copy that stays, by an index of all texts."""
    docs, path = _table(spark, folder, "documents"), new_table_path(spark, "text-index")
    exact_dedup.write_index(docs, path)
    return exact_dedup.find_copies(docs, path)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document its class of near copies and the number of documents it is linked with."""
    return near_dedup.near_copies(_table(spark, folder, "documents")).select("doc_id", "class_id", "n_links", F.col("first").alias("kept"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document when sources are interleaved in proportion to the square root of their size."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", F.xxhash64("text").alias("text"))
    mixed = mixing.mix(docs, mixing.tempered_shares(docs))
    return mixed.select("row.doc_id", "row.source", "block", "position", "in_block")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all pages' addresses; the list has the addresses at which some page uses abusive words."""
    pages = _table(spark, folder, "pages")
    return url_filter.judge(pages, pages.where(F.col("html").rlike(ABUSIVE_WORDS)).select("url")).drop("address")


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For each vector its component of near duplicates and the number of vectors it is linked with."""
    return vector_dedup.near_vectors(_table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training windows of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1, size=2048).drop("ids")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data, and of terms that reveal it, in each document, and counts and a digest of the former."""
    found = privacy.private_spans(_table(spark, folder, "documents"))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in privacy.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_joined("base"), 256).alias("base_sha256"), _joined("spans").alias("spans"))


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For each document how many of its words lie in passages of benchmark items, and which items these are."""
    found = decontaminate.contaminated_spans(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    items = F.sha2(F.array_join("items", ","), 256)
    found = found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), "spans")
    return found.withColumn("contaminated", F.col("n_hit") > 0)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words set each source apart."""
    return divergence.audit(_table(spark, folder, "documents"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector, after the label of every seventh was changed to simulate label noise."""
    noisy = F.when(F.col("vec_id") % 7 == 0, F.pmod(F.col("label").cast("long") + 1, F.lit(10))).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(_table(spark, folder, "embeddings").withColumn("label", noisy), F.col("vec_id") % 100 == 0)
