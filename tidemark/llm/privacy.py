"""Finds personal data, and terms that give it away.

Addresses and numbers are found by pattern.  Each distinct value is an entity to
protect.  How much a term tells about an entity is estimated from all documents
that hold either or both: their pointwise mutual information, as a share of the
information that the entity itself carries.  Terms above a threshold are spans to
remove or generalise in the documents that mention the entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.spans import placed
from tidemark.llm.storage import stored

# Possessive repeats, and starts only where a run of characters starts or the last match ended, find the same matches as
# plain repeats but never scan a run twice.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A text without this character has no match.
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
#: A term must stand in so many different texts with an entity before its figures mean anything.
LEAST_TEXTS = 3
#: Shares of an entity's information from which a term that discloses them is generalised, or removed.
GENERALISE, REMOVE = 0.7, 0.9
SPAN = "struct<kind:string,start:int,end:int,value:string>"
#: Terms are words of letters, so only an email can overlap them.
WORD = r"[\p{L}\p{M}]{2,}+"


def _no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def _words(text: str) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _of_kind(kind: Column, places: Column) -> Column:
    return F.transform(places, lambda s: F.struct(kind.alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = lambda p: F.length(F.ltrim(p, F.lit("0"))) < 4
        small = F.forall(F.split(value, r"\."), part)
        return small & F.forall(F.split(value, r"\."), lambda p: F.right(F.concat(F.lit("000"), p), F.lit(3)).cast("int") <= 255)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "card":
        turned = F.split(F.reverse(digits), "")
        doubled = lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0))
        luhn = F.aggregate(F.transform(F.filter(turned, lambda d: d != ""), doubled), F.lit(0), lambda a, d: a + d) % 10 == 0
        return F.when(F.length(digits).between(13, 19), luhn).otherwise(False)
    return F.lit(True)


def with_base_spans(rows: DataFrame) -> DataFrame:
    """``rows`` (with a column text) and the array ``base`` of spans found by pattern, by kind and start."""
    for kind, pattern in PATTERNS.items():
        matches = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        none = F.array().cast("array<string>")
        rows = rows.withColumn(f"{kind}_found", F.when(F.contains("text", F.lit(NEEDED[kind])), matches).otherwise(none) if kind in NEEDED else matches)
    for kind, pattern in PATTERNS.items():
        gaps = F.when(F.size(f"{kind}_found") > 0, F.split("text", pattern, -1))
        rows = rows.withColumn(f"{kind}_between", gaps)

    def spans(kind: str) -> Column:
        found = F.filter(placed(F.col(f"{kind}_found"), F.col(f"{kind}_between")), lambda s: _valid(kind, s["value"]))
        return F.when(F.size(f"{kind}_found") > 0, _of_kind(F.lit(kind), found)).otherwise(_no_spans())

    # The text with as many @ in place of each email: words found in it never overlap one, and stand where they did.
    hidden = F.zip_with("email_between", "email_found", lambda b, f: F.concat(b, F.coalesce(F.repeat(F.lit("@"), F.length(f)), F.lit(""))))
    rows = rows.withColumn("other_text", F.when(F.size("email_found") > 0, F.array_join(hidden, "")).otherwise(F.col("text")))
    return rows.withColumn("base", F.concat(*map(spans, PATTERNS))).drop(*(f"{k}_{x}" for k in PATTERNS for x in ("found", "between")))


def revealing_terms(docs: DataFrame, mentions: DataFrame, texts: DataFrame) -> DataFrame:
    """(value, term, share): terms that disclose at least ``GENERALISE`` of an entity's information.

    ``docs`` (text) is the whole corpus.  ``texts`` (text_key, copies, other_text) has each different text that mentions an
    entity, and ``mentions`` a row (value, text_key) for each entity in it.
    """
    # A term needs several texts with an entity, and so does the entity itself.
    often = mentions.groupBy("value").agg(F.count("*").alias("texts")).where(F.col("texts") >= LEAST_TEXTS)
    mentions = mentions.join(often.select("value"), "value").join(texts, "text_key")
    mentions = stored(mentions.select("value", "copies", F.array_distinct(_words("other_text")).alias("terms")), "entity-texts")
    pairs = mentions.select("value", "copies", F.explode("terms").alias("term")).groupBy("value", "term")
    pairs = pairs.agg(F.sum("copies").alias("together"), F.count("*").alias("texts")).where(F.col("texts") >= LEAST_TEXTS)
    pairs = stored(pairs.join(mentions.groupBy("value").agg(F.sum("copies").alias("mentions")), "value"), "term-pairs")
    corpus = docs.select(F.explode(F.array_distinct(_words("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("times"))
    n = F.lit(float(docs.count()))
    tells = F.log2(F.col("together") * n / (F.col("mentions") * F.greatest("times", "together")))
    share = tells / F.log2(F.greatest(n / F.col("mentions"), F.lit(2.0)))
    return pairs.join(corpus, "term").select("value", "term", share.alias("share")).where(F.col("share") >= GENERALISE)


def private_spans(docs: DataFrame) -> DataFrame:
    """doc_id, text_key and the array ``spans`` (kind, start, end, value) of every row of ``docs`` (doc_id, text).

    Kinds are email, ip, card and phone, then ``term`` for terms to remove and ``hint`` for terms to generalise; within a kind
    spans are in order.  Positions count characters from 0, ends are exclusive.  A null text counts as empty, an empty
    text has no spans, and an empty table gives an empty one.  Terms never overlap the personal data itself.  Other columns
    of ``docs`` play no part, whatever their names.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    all_texts = rows.select("text")
    rows = with_base_spans(rows.withColumn("text_key", F.xxhash64("text")))
    rows = stored(rows.select("doc_id", "text_key", "base", F.when(F.size("base") > 0, F.col("other_text")).alias("other_text")), "personal-data")
    hits = rows.where("other_text is not null")
    # Copies of a text have the same spans, so each text is looked at once.
    texts = stored(hits.groupBy("text_key").agg(F.count("*").alias("copies"), F.first("base").alias("base"), F.first("other_text").alias("other_text")), "texts-with-data")
    values = F.array_distinct(F.transform("base", lambda s: s["value"]))
    mentions = texts.select("text_key", F.explode(values).alias("value"))
    terms = stored(revealing_terms(all_texts, mentions, texts.drop("base")), "revealing-terms")
    told = stored(mentions.join(terms, "value").groupBy("text_key", "term").agg(F.max("share").alias("share")), "told-terms")
    words = texts.join(told.select("text_key").distinct(), "text_key", "left_semi")
    words = words.select("text_key", F.explode(placed(_words("other_text"), F.split("other_text", WORD, -1))).alias("word"))
    found = words.join(told, (words.text_key == told.text_key) & (words.word.value == told.term)).select(words.text_key, "share", "word")
    spans = {"term": F.col("share") >= REMOVE, "hint": F.col("share") < REMOVE}
    more = found.groupBy("text_key").agg(*(F.sort_array(F.collect_list(F.when(which, F.col("word")))).alias(kind) for kind, which in spans.items()))
    more = more.select("text_key", F.concat(*(_of_kind(F.lit(kind), F.col(kind)) for kind in spans)).alias("more"))
    found = rows.drop("other_text").join(more, "text_key", "left")
    return found.select("doc_id", "text_key", "base", F.concat("base", F.coalesce("more", _no_spans())).alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with personal data replaced by its kind, revealing terms removed and hints cut to their first letter."""
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value"))))

    def add(state: Column, s: Column) -> Column:
        shown = F.when(s["kind"] == "term", "").when(s["kind"] == "hint", F.concat(F.left(s["value"], F.lit(1)), F.lit("."))).otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        kept = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        parts = F.concat(state["parts"], F.array(kept, shown))
        done = F.struct(s["end"].alias("at"), parts.alias("parts"))
        overlap = F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["parts"].alias("parts"))
        return F.when(s["start"] >= state["at"], done).otherwise(overlap)

    end = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    return F.aggregate(ordered, begin, add, end)
