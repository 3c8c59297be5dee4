"""Spark types for MySQL column types named in the schema history, and typed reads of image values.

Image values arrive as the capture connector writes them: integers, strings,
booleans, decimals as decimal text, DATETIME as epoch milliseconds.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = re.compile(r"^DECIMAL\s*\((\d+)\s*,\s*(\d+)\)$")


def spark_type(mysql_type: str) -> str:
    """Spark SQL type name for a MySQL column type."""
    t = mysql_type.strip().upper()
    if t == "TINYINT(1)":
        return "boolean"
    m = _DECIMAL.match(t)
    if m:
        return f"decimal({m.group(1)},{m.group(2)})"
    base = re.match(r"[A-Z]*", t).group(0)
    if base == "BIGINT":
        return "bigint"
    if base in ("INT", "INTEGER", "MEDIUMINT", "SMALLINT", "TINYINT", "YEAR"):
        return "int"
    if base in ("DOUBLE", "FLOAT", "REAL"):
        return "double"
    if base in ("DATETIME", "TIMESTAMP"):
        return "timestamp"
    if base == "DECIMAL":
        return "decimal(38,10)"
    return "string"


def typed_value(v: Column, mysql_type: str) -> Column:
    """A VARIANT image value read as the column's Spark type (null when it does not convert)."""
    target = spark_type(mysql_type)
    if target == "timestamp":
        return F.timestamp_millis(F.try_variant_get(v, "$", "bigint"))
    return F.try_variant_get(v, "$", target)
