"""Readers for the landed change feed and its side tables."""

from tidemark.sources.tables import (
    CHANGE_LOG_SCHEMA,
    FeedTables,
    read_change_log,
    read_change_log_stream,
)
from tidemark.sources.settings import capture_settings, partition_ids

__all__ = [
    "CHANGE_LOG_SCHEMA",
    "FeedTables",
    "read_change_log",
    "read_change_log_stream",
    "capture_settings",
    "partition_ids",
]
