"""Interleaves sources by target weight with proportionate-fair (Pfair) scheduling.

Every source is cut into blocks of documents.  A source with share q of a cycle
of S blocks must have its i-th block placed no earlier than slot floor((i-1)S/q)
and no later than slot ceil(iS/q).  Taking the released block with the earliest
deadline in each slot meets all of them, so at any point a source has received
its weight's share to within less than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

CYCLE_BLOCKS = 1000
BLOCK_DOCS = 16
#: Documents of one source are numbered in this many stretches side by side.
STRETCHES = 4096


def tempered_shares(docs: DataFrame, power: float = 0.5, cycle: int = CYCLE_BLOCKS) -> DataFrame:
    """(source, share): blocks per cycle in proportion to each source's number of documents to ``power``, one at least."""
    sizes = docs.groupBy("source").agg(F.count("*").alias("n"))
    total = sizes.agg(F.sum(F.pow("n", F.lit(power)))).first()[0] or 1.0
    share = F.greatest(F.lit(1), F.round(F.pow("n", F.lit(power)) * cycle / total)).cast("int")
    return sizes.select("source", share.alias("share"))


def _name(source: Column | str) -> Column:
    """A source's name that is never null, so that null is a source like any other and plain joins find it."""
    source = F.col(source) if isinstance(source, str) else source
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def _numbered(docs: DataFrame, block_docs: int, seed: int) -> DataFrame:
    """Rows with their block number (from 0) and place within their source, in an order fixed by a hash."""
    rows = docs.select(F.struct("*").alias("row")).withColumn("order", F.xxhash64(F.lit(seed), "row.doc_id", "row.text"))
    rows = rows.select(_name("row.source").alias("name"), F.pmod("order", F.lit(STRETCHES)).alias("stretch"), "order", "row")
    counts = rows.groupBy("name", "stretch").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("name").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.select("name", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "mix-counts")
    place = F.row_number().over(Window.partitionBy("name", "stretch").orderBy("order")) - 1
    rows = rows.withColumn("in_stretch", place).join(counts, ["name", "stretch"])
    rows = rows.withColumn("place", F.col("in_stretch") + F.col("before"))
    return rows.select("name", F.expr(f"place div {block_docs}").alias("block"), F.expr(f"place % {block_docs}").alias("in_block"), "row")


def cycle_schedule(quotas: DataFrame) -> DataFrame:
    """(cycle, source_no, nth, slot): the slot of each block in its cycle, by earliest deadline among released blocks.

    ``quotas`` holds for each cycle to plan an array ``quota`` with the number of blocks of every source.
    """
    total = "aggregate(quota, 0L, (a, q) -> a + q)"
    # A source's next block may be taken once released; of those the earliest deadline wins, then the first source.
    ready = """transform(quota, (q, i) -> if(q > 0 and state.done[i] < q and state.done[i] * total div greatest(q, 1L) < slot,
                 struct(((state.done[i] + 1) * total + q - 1) div q as deadline, i as source_no), null))"""
    step = f"""transform(array(array_min({ready})), best -> struct(
                 transform(state.done, (d, i) -> if(i = best.source_no, d + 1L, d)) as done,
                 concat(state.slots, array(struct(best.source_no as source_no, state.done[best.source_no] as nth, slot as slot))) as slots))[0]"""
    none = "cast(array() as array<struct<source_no:int,nth:bigint,slot:bigint>>)"
    plan = f"""aggregate(if(total > 0, sequence(1L, total), cast(array() as array<bigint>)),
                 struct(transform(quota, q -> 0L) as done, {none} as slots), (state, slot) -> {step}, state -> state.slots)"""
    planned = quotas.withColumn("total", F.expr(total)).select("cycle", F.explode(F.expr(plan)).alias("s"))
    return planned.select("cycle", "s.source_no", "s.nth", (F.col("s.slot") - 1).alias("slot"))


def block_slots(sources: DataFrame) -> DataFrame:
    """Where the blocks of sources (name, share, blocks) go: per cycle ``share`` blocks of each, while they last.

    A row places block ``nth`` of a source's cycle for the cycles from ``cycle`` up to ``until``; ``start`` is the position
    of the first of these cycles and ``length`` the blocks in each.  Each cycle is planned with what the sources have left
    for it.  Only cycles in which a source runs out differ from the one before, so at most two plans per source are made,
    however long the corpus is.
    """
    every = sources.agg(F.sort_array(F.collect_list(F.struct("name", "share", "blocks"))).alias("every"))
    last = F.expr("transform(every, s -> (s.blocks - 1) div s.share)")
    changes = F.array_distinct(F.concat(F.array(F.lit(0).cast("long")), last, F.transform(last, lambda c: c + 1)))
    quota = "transform(every, s -> greatest(0L, least(s.share, s.blocks - cycle * s.share)))"
    cycles = every.select("every", F.explode(changes).alias("cycle")).withColumn("quota", F.expr(quota))
    cycles = cycles.where("exists(quota, q -> q > 0)")
    spans = cycles.select(
        "every",
        "cycle",
        F.coalesce(F.lead("cycle").over(Window.orderBy("cycle")), F.col("cycle") + 1).alias("until"),  # two rows per source
        F.expr("aggregate(every, 0L, (a, s) -> a + least(s.blocks, cycle * s.share))").alias("start"),
        F.expr("aggregate(quota, 0L, (a, q) -> a + q)").alias("length"),
    )
    plans = cycle_schedule(cycles.select("cycle", "quota").repartition("cycle"))
    return plans.join(spans, "cycle").select(F.expr("every[source_no].name").alias("name"), "nth", "slot", "cycle", "until", "start", "length")


def mix(docs: DataFrame, shares: DataFrame, *, block_docs: int = BLOCK_DOCS, seed: int = 5) -> DataFrame:
    """Every row of ``docs`` as a struct ``row`` with its block's number in its source, that block's position, and in_block.

    ``shares`` (source, share) gives the target weights as whole blocks per cycle; a source without one gets one block, and
    null is a source like any other.  When a source runs out the others go on in proportion.  No row is dropped or
    repeated.  Sorting by (position, in_block) gives the mixed order.  An empty table stays empty.
    """
    sizes = docs.groupBy(_name("source").alias("name")).agg(F.ceil(F.count("*") / block_docs).alias("blocks"))
    shares = shares.groupBy(_name("source").alias("name")).agg(F.max("share").alias("share"))
    share = F.greatest(F.coalesce("share", F.lit(1)), F.lit(1)).cast("long").alias("share")
    sources = stored(sizes.join(shares, "name", "left").select("name", share, "blocks"), "mix-sources")
    slots = stored(block_slots(sources).withColumnRenamed("cycle", "since"), "mix-slots")
    rows = _numbered(docs, block_docs, seed).join(sources, "name")
    rows = rows.withColumn("cycle", F.expr("block div share")).withColumn("nth", F.expr("block % share"))
    rows = rows.join(slots, ["name", "nth"]).where("cycle >= since and cycle < until")
    position = F.col("start") + (F.col("cycle") - F.col("since")) * F.col("length") + F.col("slot")
    return rows.select("block", position.alias("position"), "in_block", "row")


def in_mixed_order(docs: DataFrame, shares: DataFrame, **options: int) -> DataFrame:
    """``docs`` with its own columns, sorted in the mixed order."""
    return mix(docs, shares, **options).orderBy("position", "in_block").select("row.*")
