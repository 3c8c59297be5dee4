"""Row identity from a change message's key.

The message key is a JSON object holding the primary-key columns in key order,
e.g. ``{"order_id":7,"line_no":2}``.  The identity string concatenates
``name=value|`` for every key column: strings unquoted, numbers as written,
JSON null as ``null``, nothing escaped.  A row is identified by
``(database, table, key)``; the key string alone carries no table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.json_text import quote_numbers

KEY_MAP_TYPE = "map<string,string>"


def key_map(key_json: Column) -> Column:
    """Key columns as an ordered ``MAP<STRING, STRING>`` (strings unquoted, numbers as text)."""
    return F.from_json(quote_numbers(key_json), KEY_MAP_TYPE)


def pk_names(key_json: Column) -> Column:
    """Key column names in key order; null when the message has no key."""
    return F.map_keys(key_map(key_json))


def key_string_from_map(keys: Column) -> Column:
    return F.array_join(
        F.transform(
            F.map_entries(keys),
            lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit("null")), F.lit("|")),
        ),
        "",
    )


def key_string(key_json: Column) -> Column:
    """The ``name=value|...`` identity string; null when the message has no key."""
    return key_string_from_map(key_map(key_json))
