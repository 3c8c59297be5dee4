"""Audits how the sources of a language differ in the words they use.

The words that count are those in enough documents of their language.  They are
found without counting every rare word: word beginnings of a few bytes are
counted first, and only words whose beginning is in enough documents are looked
at again, by a beginning three times as long, until whole words remain.  Which
beginnings are left is told to the tasks by a bit table of bounded size.  Words
that it lets through by mistake are counted and then dropped, so the result is
exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.hashing import bit_table, in_table, mix, text_blocks
from tidemark.llm.storage import stored
from tidemark.llm.words import LETTERS, words_of

#: A kept word is in so many documents of its language.
LEAST_DOCUMENTS = 30
#: Occurrences added to those of every kept word.
PRIOR = 5
#: Shares are counted in such parts.
UNIT = 1_000_000_000
#: Bytes in the first beginnings; each level multiplies them.
FIRST_BYTES, LEVEL_FACTOR = 4, 3
#: Texts are counted in blocks of so many bytes.
COUNTED_BYTES = 8 << 20
#: Shares compared by one task at a time.
CELLS = 1 << 20


def _beginning_hashes(words: pa.LargeBinaryArray, length: int) -> np.ndarray:
    """Hashes of the first ``length`` bytes of words that have as many."""
    if not len(words):
        return np.zeros(0, np.uint64)
    at = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words)]
    data, found = np.frombuffer(words.buffers()[2], np.uint8), np.zeros(len(words), np.uint64)
    for i in range(length):
        found = mix(found + data[at + i])
    return found


def _language_seeds(langs: pa.Array) -> np.ndarray:
    coded = langs.dictionary_encode()
    seeds = np.array([zlib.crc32(x.encode()) for x in coded.dictionary.to_pylist()], np.uint64)
    return seeds[coded.indices.to_numpy()]


def _codes(names: pa.Array) -> np.ndarray:
    return names.dictionary_encode().indices.to_numpy().astype(np.int64)


def _level(docs: DataFrame, start: int, end: int, table: np.ndarray | None) -> DataFrame:
    """(lang, source, item, n, docs) of words longer than ``start`` bytes whose beginning ``table`` has.

    Words of up to ``end`` bytes are counted whole, for each source.  Of longer ones the beginning is counted, with a null
    source and no ``n``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in text_blocks(batch.column(2), COUNTED_BYTES):
                lang, source = (batch.column(i).slice(done, len(block)) for i in (0, 1))
                done += len(block)
                words, at = words_of(block, LETTERS)
                coded = words.dictionary_encode()
                words, code = coded.dictionary, coded.indices.to_numpy()
                doc, size = np.repeat(np.arange(len(block)), np.diff(at)), pc.binary_length(words).to_numpy()
                left = size[code] > start
                code, doc = code[left], doc[left]
                if start and len(code):
                    long = np.flatnonzero(size > start)
                    hashes = np.zeros(len(words), np.uint64)
                    hashes[long] = _beginning_hashes(words.take(pa.array(long)), start)
                    hit = in_table(shared.value, mix(hashes[code] + _language_seeds(lang)[doc]))
                    code, doc = code[hit], doc[hit]
                whole = size[code] <= end
                yield from tallied(lang, source, words, code[whole], doc[whole])
                cut = pc.binary_slice(words, 0, end).dictionary_encode()
                yield from tallied(lang, None, cut.dictionary, cut.indices.to_numpy()[code[~whole]], doc[~whole])

    def tallied(lang, source, items, code, doc) -> Iterator[pa.RecordBatch]:
        """Occurrences and documents of each item in each group of the block's documents."""
        if not len(code):
            return
        group = _codes(lang) if source is None else _codes(lang) * len(source) + _codes(source)
        first, group = np.unique(group, return_index=True, return_inverse=True)[1:]
        pairs, n = np.unique(doc * len(items) + code, return_counts=True)
        keys, place = np.unique(group[pairs // len(items)] * len(items) + pairs % len(items), return_inverse=True)
        documents = np.bincount(place, minlength=len(keys))
        n = np.bincount(place, n, len(keys)).astype(np.int64)
        row = pa.array(first[keys // len(items)])
        source = pa.nulls(len(keys), pa.string()) if source is None else source.take(row)
        yield pa.RecordBatch.from_arrays([lang.take(row), source, items.take(pa.array(keys % len(items))).cast(pa.binary()), pa.array(n), pa.array(documents)], ["lang", "source", "item", "n", "docs"])

    found = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, item binary, n long, docs long")
    return found.groupBy("lang", "source", "item").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _hashed(beginnings: DataFrame, length: int) -> DataFrame:
    """The hash of each beginning (lang, item) of ``length`` bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                hashes = mix(_beginning_hashes(batch.column(1).cast(pa.large_binary()), length) + _language_seeds(batch.column(0)))
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], ["hash"])

    return beginnings.select("lang", "item").mapInArrow(run, "hash long")


def frequent_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, source, term, n): occurrences in each source of the words that at least ``least`` documents of their language have.

    ``docs`` has lang, source and text without nulls in the first two.  Each row is a document.
    """
    start, end, table, found = 0, FIRST_BYTES, None, None
    while start == 0 or table.any():
        counts = stored(_level(docs, start, end, table), "term-counts")
        whole = counts.where("source is not null")
        kept = whole.groupBy("lang", "item").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least)
        whole = whole.join(kept, ["lang", "item"], "left_semi").select("lang", "source", F.col("item").cast("string").alias("term"), "n")
        found = whole if found is None else found.unionByName(whole)
        table = bit_table(_hashed(counts.where(F.col("source").isNull() & (F.col("docs") >= least)), end))
        start, end = end, end * LEVEL_FACTOR
    return found


def _share(n: str, total: str) -> Column:
    """The smoothed share of a word with ``n`` of ``total`` occurrences among ``terms`` words, by exact arithmetic."""
    of = f"nullif(cast({total} as decimal(19,0)) + {PRIOR} * cast(terms as decimal(17,0)), 0)"
    return F.expr(f"1 + ({UNIT} * (cast({n} as decimal(19,0)) + {PRIOR})) div {of}")


def _distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the summed difference of shares between each two sources of a language.

    A language's words are dealt out in parts, so that a task holds about ``CELLS`` shares.
    """
    sources = groups.groupBy("lang").agg(F.greatest(F.lit(1), F.ceil(F.max("terms") * F.count("*") / CELLS)).alias("parts"))
    absent = groups.join(sources, "lang").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    absent = absent.select("lang", "part", "source", F.lit(None).cast("string").alias("term"), _share("0", "total").alias("share"))
    rows = shares.join(sources, "lang").withColumn("part", F.pmod(F.xxhash64("term"), "parts")).select("lang", "part", "source", "term", "share")

    def compare(table: pa.Table) -> pa.Table:
        known = pc.is_null(table["term"])
        names, rest = table.filter(known), table.filter(pc.invert(known))
        source = pc.index_in(rest["source"], names["source"].combine_chunks()).to_numpy()
        term = rest["term"].combine_chunks().dictionary_encode()
        n = len(names)
        shares = np.repeat(pc.fill_null(names["share"], 0).to_numpy()[:, None], len(term.dictionary), axis=1)
        shares[source, term.indices.to_numpy()] = rest["share"].to_numpy()
        value = np.array([np.abs(shares - row).sum(axis=1) for row in shares], np.int64)
        a, b = np.nonzero(~np.eye(n, dtype=bool))
        lang = names["lang"].take(pa.array(np.zeros(len(a), np.int64)))
        return pa.table({"lang": lang, "source": names["source"].take(pa.array(a)), "item": names["source"].take(pa.array(b)), "value": value[a, b]})

    found = absent.unionByName(rows).groupBy("lang", "part").applyInArrow(compare, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = 50) -> DataFrame:
    """How far the sources of each language differ: lang, source, part, item, value and rank.

    Part ``pair`` has a row for each other source of the language, with the summed difference of their shares of all kept
    words.  Part ``term`` has the ``top`` words that the source uses more than its language does.  Larger values come first,
    then smaller items by their bytes.  Nulls in lang, source and text count as empty; each row is a document; a language
    without kept words has pairs of value 0; an empty table gives no rows.  Other columns are not read.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(frequent_terms(docs, least), "frequent-terms")
    overall = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    sizes = overall.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = stored(groups.na.fill(0, ["total", "terms", "lang_total"]), "source-sizes")
    shares = stored(counts.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total")), "source-shares")

    pairs = _distances(shares, groups)
    terms = shares.join(overall, ["lang", "term"]).withColumn("value", F.col("share") - _share("lang_n", "lang_total"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair"))
    most = terms.where("value > 0").select("lang", "source", F.col("term").alias("item"), "value")
    most = most.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).withColumn("part", F.lit("term"))
    return ranked.unionByName(most).select("lang", "source", "part", "item", "value", "rank")
