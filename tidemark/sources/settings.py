"""Job settings held in small configuration tables.

``capture_config`` is a key/value table of job settings and
``topic_partitions`` lists the partitions of each output topic.  Both describe
the deployment, not the data, so their size does not grow with the feed; only
the settings that the jobs use and the ids of one topic reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SETTINGS_USED = (
    "capture.database.list",
    "capture.table.list",
    "publish.topic",
    "publish.keyed.topic",
    "report.window.seconds",
    "checkpoint.interval.ms",
)


def capture_settings(config: DataFrame) -> dict[str, str]:
    """Key/value settings of the capture jobs as a dict."""
    rows = config.where(F.col("config_key").isin(*SETTINGS_USED)).select("config_key", "config_value").collect()
    return {r["config_key"]: r["config_value"] for r in rows}


def split_list(value: str | None) -> list[str]:
    """A comma list from the settings, split without trimming; empty entries dropped."""
    if value is None:
        return []
    return [p for p in value.split(",") if p != ""]


def partition_ids(topic_partitions: DataFrame, topic: str) -> list[int]:
    """Ascending distinct partition ids of one topic."""
    rows = topic_partitions.where(F.col("topic") == topic).select("partition_id").distinct().collect()
    return sorted(r["partition_id"] for r in rows if r["partition_id"] is not None)
