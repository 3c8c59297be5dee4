"""Judges page addresses by host and path rules and a list of blocked addresses.

The list is summarised in a blocked Bloom filter: an address's hash picks one
block of eight 32-bit words and one bit in each word.  Pages that miss a bit are
certainly not listed; the few others are looked up in the list itself, which
removes false positives.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

WORDS = 8
#: Listed addresses per block of 256 bits; one in some thousand unlisted addresses passes.
PER_BLOCK = 16


class Rule(NamedTuple):
    """``verdict`` holds for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path up to the query or fragment; both empty for null or without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def canonical(host: Column, path: Column) -> Column:
    """One form for addresses of the same page: no scheme, query, fragment, leading www or m, .html or last slash."""
    return F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, r"(\.html?|/)$", ""))


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The matching rule with the most characters as a struct (rule, verdict), or null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _block(address: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(address), F.lit(blocks))


def _bit(address: Column, word: int) -> Column:
    return F.expr("1L") * F.pow(F.lit(2.0), F.pmod(F.xxhash64(address, F.lit(word)), F.lit(32))).cast("long")


def bloom_filter(addresses: DataFrame, blocks: int) -> DataFrame:
    """(block, w0 ... w7) of a table with the column ``address``; blocks without an address are left out."""
    words = [F.bit_or(_bit(F.col("address"), i)).alias(f"w{i}") for i in range(WORDS)]
    return addresses.groupBy(_block(F.col("address"), blocks).alias("block")).agg(*words)


def judge(pages: DataFrame, listed: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict and address of every row of ``pages`` (page_id, url).

    The longest matching rule decides.  Other pages are blocked if ``listed`` (column ``url``) has an address of the same
    canonical form, else allowed.  Null, empty and malformed urls have no address: no rule fits and the list is not asked.
    """
    listed = listed.select(canonical(*host_and_path(F.col("url"))).alias("address")).where("address <> ''").distinct()
    listed = stored(listed, "listed-addresses")
    blocks = max(1, listed.count() // PER_BLOCK)
    bloom = stored(bloom_filter(listed, blocks), "listed-bloom")
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)).withColumn("address", canonical(F.col("host"), F.col("path")))
    rows = rows.withColumn("block", F.when(F.col("found").isNull() & (F.col("address") != ""), _block(F.col("address"), blocks)))
    hits = rows.join(bloom, "block", "left")
    every_bit = F.lit(True)
    for i in range(WORDS):
        every_bit &= F.col(f"w{i}").bitwiseAND(_bit(F.col("address"), i)) != 0
    hits = hits.withColumn("asked", F.when(every_bit, F.col("address")))
    hits = hits.join(listed.withColumnRenamed("address", "asked").withColumn("listed", F.lit(True)), "asked", "left")
    verdict = F.coalesce("found.verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    return hits.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "address")
