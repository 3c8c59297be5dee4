"""tidemark: database change-feed jobs on Spark.

The library turns a landed MySQL change feed (one raw message per row change)
into flat change records, publishes them so that every primary key's changes
stay in one topic partition and in order, and reports change counts, bytes and
replication lag per database over time windows.  Every job is a chain of
DataFrame transformations, so the same code runs as a batch job or inside a
checkpointed Structured Streaming query.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
