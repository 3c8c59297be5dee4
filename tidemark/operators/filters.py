"""Capture allow-lists and start positions.

Allow-list entries are case-sensitive regular expressions that must match the
whole name: the database name for the database list, ``db.table`` for the
table list (an unescaped ``.`` matches any character).  An empty list keeps
nothing; adding an entry never removes a change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.settings import split_list


def full_match_any(value: Column, patterns: Sequence[str]) -> Column:
    """True when ``value`` fully matches at least one pattern."""
    if not patterns:
        return F.lit(False)
    alternation = "|".join(f"(?:{p})" for p in patterns)
    return F.coalesce(value.rlike(f"^(?:{alternation})\\z"), F.lit(False))


def database_allowed(patterns: Sequence[str], db: Column | None = None) -> Column:
    return full_match_any(db if db is not None else F.col("db_name"), patterns)


def table_allowed(patterns: Sequence[str], db: Column | None = None, table: Column | None = None) -> Column:
    db = db if db is not None else F.col("db_name")
    table = table if table is not None else F.col("table_name")
    return full_match_any(F.concat(db, F.lit("."), table), patterns)


def capture_filter(settings: dict[str, str]) -> Column:
    """Both capture allow-lists from the job settings."""
    dbs = split_list(settings.get("capture.database.list"))
    tables = split_list(settings.get("capture.table.list"))
    return database_allowed(dbs) & table_allowed(tables)


def select_databases(changes: DataFrame, patterns: Sequence[str]) -> DataFrame:
    return changes.where(database_allowed(patterns))


def select_tables(changes: DataFrame, patterns: Sequence[str]) -> DataFrame:
    return changes.where(table_allowed(patterns))


def committed_from(changes: DataFrame, start_ms: int) -> DataFrame:
    """Changes committed at or after ``start_ms`` (the capture's start-from-latest mode)."""
    return changes.where(F.col("es") >= F.lit(int(start_ms)))
