"""From landed raw messages to validated, deduplicated change records.

Each landed message carries a change envelope as JSON text::

    {"before": {..}|null, "after": {..}|null,
     "source": {"db", "table", "ts_ms", "file", "pos", "row", "snapshot", ...},
     "op": "c|u|d|r", "ts_ms": N}

The envelope is parsed once.  Row images are read as compact JSON text in which
numbers keep their written form and non-ASCII stays unescaped; ``source`` and the
top-level ``ts_ms`` are read as VARIANT so their JSON kinds can be checked.

Message kinds:

* tombstones (null value) and heartbeats (topic ``__debezium-heartbeat.*``)
  are neither changes nor rejects;
* a message that fails a check gets the first failing reason, in this order:
  ``bad_json`` (not a JSON object), ``no_source`` (no ``source`` object),
  ``bad_source`` (db or table not a string, a ``ts_ms`` not an integer),
  ``bad_op`` (op not one of c, u, d, r);
* everything else is a valid change.

The feed keeps one valid change per ``seq`` (the source position), taking the
earliest landing.  Redelivered copies are common in landed feeds, so this
deduplication happens in every job that counts changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.json_text import NUMBER_MARK, drop_null_members, quote_numbers, unescape_surrogate_pairs, unquote_numbers
from tidemark.functions.keys import key_map, key_string_from_map

HEARTBEAT_PREFIX = "__debezium-heartbeat."
CORRUPT_FIELD = "_malformed_text"
ENVELOPE_TYPE = (
    "struct<before: string, after: string, source: variant, op: string, ts_ms: variant, "
    f"{CORRUPT_FIELD}: string>"
)
# Malformed text lands in the corrupt-record field instead of yielding a
# partially filled envelope, so one parse both validates and extracts.
ENVELOPE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
CHANGE_TYPES = {"c": "insert", "u": "update", "d": "delete", "r": "read"}
REJECT_REASONS = ("bad_json", "no_source", "bad_source", "bad_op")

CHANGE_RECORD_COLUMNS = [
    "seq",
    "db_name",
    "table_name",
    "type",
    "key",
    "pk_names",
    "es",
    "ts",
    "observed_at",
    "record_json",
]


def is_tombstone() -> Column:
    return F.col("value_json").isNull()


def is_heartbeat() -> Column:
    return F.col("topic").startswith(HEARTBEAT_PREFIX)


def change_messages(raw: DataFrame) -> DataFrame:
    """Landed rows that should hold a change: no tombstones, no heartbeats."""
    return raw.where(~is_tombstone() & ~is_heartbeat())


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _sub(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def change_type(op: Column) -> Column:
    """Lower-case change type: only ``c`` (create) is renamed, to ``insert``."""
    expr = None
    for code, name in CHANGE_TYPES.items():
        expr = (F.when(op == code, F.lit(name)) if expr is None else expr.when(op == code, F.lit(name)))
    return expr


def _envelope_fields(e: Column) -> Column:
    """All parsed columns of one envelope ``e`` (a struct), including ``reject_reason``."""
    src = e["source"]
    ts_v = e["ts_ms"]
    op = e["op"]
    db_v = _sub(src, "$.db")
    stripped = F.btrim(F.col("value_json"), F.lit(" \t\r\n"))
    # The reader stops after the first value; as an array's content the text must be that one value.
    one_value = F.coalesce(F.json_array_length(F.concat(F.lit("["), F.col("value_json"), F.lit("]"))) == 1, F.lit(False))
    is_object_text = stripped.startswith("{") & stripped.endswith("}") & one_value
    # A path lookup only succeeds on an object, so the (costly) full kind of
    # ``source`` is needed only when ``source.db`` is missing.
    source_is_object = db_v.isNotNull() | F.coalesce(_kind(src).startswith("OBJECT"), F.lit(False))
    good_source = (
        F.coalesce(_kind(db_v) == "STRING", F.lit(False))
        & F.coalesce(_kind(_sub(src, "$.table")) == "STRING", F.lit(False))
        & F.coalesce(_kind(_sub(src, "$.ts_ms")) == "BIGINT", F.lit(False))
        & F.coalesce(_kind(ts_v) == "BIGINT", F.lit(False))
    )
    reason = (
        F.when(e.isNull() | e[CORRUPT_FIELD].isNotNull() | ~is_object_text, F.lit("bad_json"))
        .when(~source_is_object, F.lit("no_source"))
        .when(~good_source, F.lit("bad_source"))
        .when(~F.coalesce(op.isin(*CHANGE_TYPES), F.lit(False)), F.lit("bad_op"))
    )
    # A fraction where a name belongs was read as a marked string.
    names = F.concat(F.try_variant_get(db_v, "$", "string"), F.try_variant_get(src, "$.table", "string"))
    reason = F.when(reason.isNull() & names.contains(NUMBER_MARK), F.lit("bad_source")).otherwise(reason)
    return F.struct(
        reason.alias("reject_reason"),
        F.try_variant_get(db_v, "$", "string").alias("db_name"),
        F.try_variant_get(src, "$.table", "string").alias("table_name"),
        F.try_variant_get(src, "$.ts_ms", "bigint").alias("es"),
        F.try_variant_get(ts_v, "$", "bigint").alias("ts"),
        op.alias("op"),
        unquote_numbers(e["before"]).alias("before_text"),
        unquote_numbers(e["after"]).alias("after_text"),
        F.try_variant_get(src, "$.file", "string").alias("src_file"),
        F.try_variant_get(src, "$.pos", "bigint").alias("src_pos"),
        F.try_variant_get(src, "$.row", "bigint").alias("src_row"),
        F.try_variant_get(src, "$.snapshot", "string").alias("src_snapshot"),
    )


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Add parsed envelope columns and ``reject_reason`` (null for a valid change).

    The JSON text is parsed exactly once per row: projections materialize the
    parsed struct and the fields taken from it, and a generator expands these
    into columns.  The optimizer does not push filters below a generator, so a
    filter on ``reject_reason`` never re-inlines the parse.  The generator itself
    only unpacks, as it would evaluate what fields have in common once for each.
    """
    env = F.from_json(quote_numbers(F.col("value_json"), NUMBER_MARK), ENVELOPE_TYPE, ENVELOPE_OPTIONS)
    with_env = messages.select(*messages.columns, env.alias("_env"))
    with_fields = with_env.select(*messages.columns, _envelope_fields(F.col("_env")).alias("_fields"))
    return with_fields.select(*messages.columns, F.inline(F.array("_fields")))


def rejects_of(parsed: DataFrame) -> DataFrame:
    """Rejected rows of parsed messages, in the quarantine layout."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "seq", "topic", "observed_at", F.col("reject_reason").alias("reason"), "value_json"
    )


def rejected_messages(raw: DataFrame) -> DataFrame:
    """Every landed row that cannot be normalized, with its reason; repeats kept."""
    return rejects_of(parse_envelopes(change_messages(raw)))


def record_text(old: Column, data: Column, rest: Column) -> Column:
    """A change record as JSON text, from its images (null if there is none) and a struct of its other fields."""
    images = [F.coalesce(F.concat(F.lit(f'"{name}":['), image, F.lit("],")), F.lit("")) for name, image in (("old", old), ("data", data))]
    return unescape_surrogate_pairs(F.concat(F.lit("{"), *images, F.substring(F.to_json(rest), 2, 1 << 30)))


def with_change_columns(valid: DataFrame) -> DataFrame:
    """Derived columns of a valid change: type, key, pk_names and record_json."""
    keys = key_map(F.col("key_json"))
    before_c = drop_null_members(F.col("before_text"))
    after_c = drop_null_members(F.col("after_text"))
    out = (
        valid.withColumn("type", change_type(F.col("op")))
        .withColumn("pk_names", F.map_keys(keys))
        .withColumn("key", key_string_from_map(keys))
        .withColumn("before_json", before_c)
        .withColumn("after_json", after_c)
    )
    names = {"pkNames": "pk_names", "key": "key", "database": "db_name", "es": "es", "ts": "ts", "table": "table_name", "type": "type"}
    record = record_text(F.col("before_json"), F.col("after_json"), F.struct(*[F.col(c).alias(name) for name, c in names.items()]))
    return out.withColumn("record_json", record)


def earliest_per_seq(df: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """One row per ``seq`` and value of the columns ``also_by``: the earliest landing.

    Of copies landing at the same instant the one that carries its message key stays, then the one with the smallest key
    and message text by code point, so the choice never depends on the order rows arrive in.
    A single shuffle on ``seq``; seq values are near-unique, so no group is hot.
    """
    order = ["observed_at", F.col("key_json").isNull(), "key_json", "value_json", "topic"]
    rank = F.row_number().over(Window.partitionBy("seq", *also_by).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def changes_of(parsed: DataFrame, keep: Column | None = None) -> DataFrame:
    """The change feed from parsed messages: valid, one per seq, earliest landing first.

    ``keep`` is an optional filter (e.g. the capture allow-lists).  It is
    applied after the deduplication: the earliest landing of a seq decides
    the change, even when a later message reuses that seq for another table.
    """
    valid = parsed.where(F.col("reject_reason").isNull()).drop("reject_reason")
    deduped = earliest_per_seq(valid)
    if keep is not None:
        deduped = deduped.where(keep)
    return with_change_columns(deduped)


def valid_changes(raw: DataFrame, keep: Column | None = None) -> DataFrame:
    """The change feed of landed rows: see :func:`changes_of`."""
    return changes_of(parse_envelopes(change_messages(raw)), keep)


def change_records(feed: DataFrame) -> DataFrame:
    """The published change-record columns of a feed."""
    return feed.select(*CHANGE_RECORD_COLUMNS)
