"""Mirror state from a change feed.

A mirror row is identified by ``(db_name, table_name, key)``.  The mirror
starts from its loaded rows (``replica_rows``, copies counted once) and applies
changes in ascending ``seq``: insert, read and update set the row to the after
image (an upsert), delete removes it.  Keyless tables are left out.

The last change of an identity decides its state, so states are computed with
an aggregation (``max`` of a ``(seq, type, row)`` struct) rather than a sorted
window: the map-side combine folds a very busy row down to one candidate per
task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json_text import comparable_json, compact_json, drop_null_members, image_map
from tidemark.functions.keys import key_string
from tidemark.operators.sequence import with_neighbours

IDENTITY = ["db_name", "table_name", "key"]
BASE_SEQ = -(1 << 63)
BASE_TYPE = "base"


def loaded_rows(replica_rows: DataFrame) -> DataFrame:
    """Loaded mirror rows with identities; repeated copies count once.

    Rows are rewritten as compact JSON, the form change images arrive in.
    """
    rows = replica_rows.select(
        "db_name",
        "table_name",
        key_string(F.col("key_json")).alias("key"),
        compact_json(F.col("row_json")).alias("row"),
    )
    return rows.groupBy(*IDENTITY).agg(F.min("row").alias("row"))


def keyed_changes(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("key").isNotNull())


def state_events(loaded: DataFrame, changes: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Loaded rows and keyed changes as one event stream per identity.

    Columns: identity, ``seq`` (loaded rows first), ``es`` (null for loaded
    rows), ``type``, ``row`` (the after image; null for deletes) and the columns
    ``extra`` of the changes (null for loaded rows).
    """
    base = loaded.select(
        *IDENTITY,
        F.lit(BASE_SEQ).cast("bigint").alias("seq"),
        F.lit(None).cast("bigint").alias("es"),
        F.lit(BASE_TYPE).alias("type"),
        "row",
    )
    ch = keyed_changes(changes).select(*IDENTITY, "seq", "es", "type", F.col("after_text").alias("row"), *extra)
    return base.unionByName(ch, allowMissingColumns=True)


def _last(cond: Column | None = None) -> Column:
    s = F.struct("seq", "type", "row")
    return F.max(s if cond is None else F.when(cond, s))


def present(last: Column) -> Column:
    return last.isNotNull() & (last["type"] != "delete")


def state(events: DataFrame) -> DataFrame:
    """Identities present after all events, with their row as compact JSON (null columns left out)."""
    last = events.groupBy(*IDENTITY).agg(_last().alias("last"))
    return last.where(present(F.col("last"))).select(*IDENTITY, drop_null_members(F.col("last.row")).alias("row_json"))


def canonical_json(compact_row: Column) -> Column:
    """A row in a form where equal parsed JSON gives equal text (sorted keys, normalised numbers)."""
    return F.to_json(F.parse_json(compact_row))


def net_changes(events: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Net change per identity changed in ``[start_ms, end_ms)``: insert, delete, update or none."""
    ev = events.where(F.col("es").isNull() | (F.col("es") < end_ms))
    agg = ev.groupBy(*IDENTITY).agg(
        _last(F.col("es").isNull() | (F.col("es") < start_ms)).alias("before"),
        _last().alias("after"),
        F.count(F.when(F.col("es") >= start_ms, True)).alias("in_range"),
    ).where(F.col("in_range") > 0)
    was = present(F.col("before"))
    now = present(F.col("after"))
    before_row = drop_null_members(F.col("before.row"))
    after_row = drop_null_members(F.col("after.row"))
    net = (
        F.when(~was & now, F.lit("insert"))
        .when(was & ~now, F.lit("delete"))
        .when(was & now & (canonical_json(before_row) != canonical_json(after_row)), F.lit("update"))
        .otherwise(F.lit("none"))
    )
    return agg.select(*IDENTITY, net.alias("net_type"), F.when(now, after_row).alias("row_json"))


def with_previous(events: DataFrame, bucketing: tuple[int, int]) -> DataFrame:
    """Each event with the event just before it of the same identity (``prev``: seq, type and row)."""
    return with_neighbours(events, IDENTITY, "seq", ["type", "row"], bucketing, want_next=False)


def common_columns_equal(image_text: Column, row_text: Column) -> Column:
    """True when every column present in both images has equal parsed-JSON values."""

    def equal(rows: Column) -> Column:
        shared = F.filter(F.map_keys(rows["a"]), lambda k: F.map_contains_key(rows["b"], k))
        return F.forall(shared, lambda k: rows["a"][k].eqNullSafe(rows["b"][k]))

    a = F.transform_values(image_map(image_text), lambda k, v: comparable_json(v))
    b = F.transform_values(image_map(row_text), lambda k, v: comparable_json(v))
    # As the element of an array both images are parsed once, not once for every column.
    return F.transform(F.array(F.struct(a.alias("a"), b.alias("b"))), equal)[0]
