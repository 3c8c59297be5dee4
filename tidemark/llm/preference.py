"""Formats pairs of preferred and rejected conversations for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.spans import running_totals

TURN_START, TURN_END = "<|{}|>\n", "<|end|>\n"


def _header(role: Column) -> Column:
    before, after = TURN_START.split("{}")
    return F.concat(F.lit(before), F.coalesce(role, F.lit("user")), F.lit(after))


def _body(text: Column) -> Column:
    return F.concat(F.coalesce(text, F.lit("")), F.lit(TURN_END))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t["role"]), _body(t["text"]))), "")


def _learnt_spans(turns: Column, role: str) -> Column:
    """Where the turns of ``role`` stand in the rendered text, as (start, end) in characters, their end marks included."""
    said = F.transform(turns, lambda t: F.struct(t["role"].alias("role"), F.length(_header(t["role"])).alias("header"), F.length(_body(t["text"])).alias("body")))
    ends = running_totals(F.transform(said, lambda t: t["header"] + t["body"]))
    spans = F.zip_with(said, ends, lambda t, end: F.struct(t["role"].alias("role"), (end - t["body"]).alias("start"), end.alias("end")))
    return F.transform(F.filter(spans, lambda s: s["role"] == role), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))


def format_pairs(turns: DataFrame, learnt_role: str = "assistant") -> DataFrame:
    """One row per pair of conversations: pair_id, prompt, chosen, rejected, chosen_mask, rejected_mask, prompt_turns.

    ``turns`` has the columns pair_id, preferred (boolean), turn, role and text.  The longest run of first turns that both
    conversations share in role and text is rendered once, as ``prompt``; what follows in each is its completion.  A mask
    lists the spans of its completion to learn from, those that ``learnt_role`` says; the rest is context.

    Turns are ordered by number, then role and text; repeated rows count once.  A null text is empty and a null role a user's.
    If one conversation is missing or is the start of the other, its completion is empty.  Rows without a pair or a side
    are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sides = {name: F.sort_array(F.collect_set(F.when(F.col("preferred") == value, turn))).alias(name) for name, value in (("yes", True), ("no", False))}
    pairs = turns.where("pair_id is not null and preferred is not null").select("pair_id", "preferred", "turn", "role", "text")
    pairs = pairs.groupBy("pair_id").agg(*sides.values())
    differs = "yes[i].role <> no[i].role or yes[i].text <> no[i].text"
    both = "least(size(yes), size(no))"
    shared = F.expr(f"if({both} = 0, 0, coalesce(get(filter(sequence(0, greatest({both}, 1) - 1), i -> {differs}), 0), {both}))")
    pairs = pairs.withColumn("prompt_turns", shared)
    rest = {name: F.slice(name, F.col("prompt_turns") + 1, F.greatest(F.size(name), F.lit(1))) for name in sides}
    return pairs.select(
        "pair_id",
        _render(F.slice("yes", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        _render(rest["yes"]).alias("chosen"),
        _render(rest["no"]).alias("rejected"),
        _learnt_spans(rest["yes"], learnt_role).alias("chosen_mask"),
        _learnt_spans(rest["no"], learnt_role).alias("rejected_mask"),
        "prompt_turns",
    )
