"""Monitor metrics: size and lag per change, folded per database and window.

Size is the UTF-8 byte length of the published record JSON; lag is the
landing time (processing time, epoch ms, truncated) minus the commit time, and
may be negative under clock skew.  A delete counts like any other change.
Aggregations are partial-then-final, so one dominant database is absorbed by
the map-side combine before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.sizes import size_label

DEFAULT_WINDOW = "10 seconds"


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def with_metrics(records: DataFrame) -> DataFrame:
    """Add ``size`` (record bytes) and ``delay_ms`` (landing minus commit) to change records."""
    return records.withColumn("size", F.octet_length("record_json").cast("bigint")).withColumn(
        "delay_ms", epoch_ms(F.col("observed_at")) - F.col("es")
    )


def change_metrics(records: DataFrame) -> DataFrame:
    return with_metrics(records).select("seq", "db_name", "size", "delay_ms")


def totals(metrics: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    return metrics.groupBy(*by).agg(
        F.count(F.lit(1)).alias("change_count"),
        F.sum("size").alias("total_bytes"),
        F.sum("delay_ms").alias("total_delay_ms"),
    )


def window_report(
    metrics: DataFrame, by: Sequence[str] = ("db_name",), duration: str = DEFAULT_WINDOW
) -> DataFrame:
    """Per processing-time window and group: count, bytes, size label and mean lag.

    Windows are tumbling, aligned to the epoch, end exclusive, on ``observed_at``.
    """
    return report_rows(totals(metrics, [F.window("observed_at", duration).alias("w"), *by]), by)


def report_rows(window_totals: DataFrame, by: Sequence[str] = ("db_name",)) -> DataFrame:
    """Report rows from the totals of each window ``w`` and group."""
    return window_totals.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *by,
        "change_count",
        "total_bytes",
        size_label(F.col("total_bytes")).alias("size_label"),
        (F.col("total_delay_ms") / F.col("change_count")).alias("avg_delay_ms"),
    )
