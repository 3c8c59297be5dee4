"""Physical-plan properties the jobs rely on at scale."""

from pyspark.sql import functions as F

from tidemark.operators.changes import change_messages, parse_envelopes, valid_changes
from tidemark.operators.mirror import loaded_rows, state, state_events
from tidemark.plans.common import feed
from tidemark.sources.tables import FeedTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_message_is_parsed_once(spark, small_feed):
    raw = FeedTables(spark, small_feed).change_log()
    plan = _plan(parse_envelopes(change_messages(raw)).where(F.col("reject_reason").isNull()))
    assert plan.count("from_json(StructField(before") == 1


def test_tombstone_and_heartbeat_filters_reach_the_scan(spark, small_feed):
    raw = FeedTables(spark, small_feed).change_log()
    plan = valid_changes(raw).select("seq")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(value_json), Not(StringStartsWith(topic,__debezium-heartbeat.))" in plan or (
        "IsNotNull(value_json)" in plan and "StringStartsWith(topic,__debezium-heartbeat.)" in plan
    )


def test_counting_reports_prune_unused_columns(spark, small_feed):
    df = feed(spark, small_feed).groupBy("db_name").count()
    plan = _plan(df)
    assert "record_json" not in plan
    assert "regexp_extract_all" not in plan


def test_dedup_limits_each_seq_before_the_shuffle(spark, small_feed):
    plan = _plan(valid_changes(FeedTables(spark, small_feed).change_log()))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_mirror_state_is_a_partial_aggregation(spark, small_feed):
    t = FeedTables(spark, small_feed)
    plan = _plan(state(state_events(loaded_rows(t.replica_rows()), feed(spark, small_feed))))
    assert "partial_max" in plan
    # The only window is the per-seq deduplication; nothing is windowed by row identity.
    assert "windowspecdefinition(db_name" not in plan


def test_scan_is_spread_only_where_set(spark):
    from tidemark.sources.tables import SCAN_PARTITIONS_CONF, spread_scan

    few = spark.range(10).coalesce(1)
    assert spread_scan(few) is few
    spark.conf.set(SCAN_PARTITIONS_CONF, "7")
    try:
        assert spread_scan(few).rdd.getNumPartitions() == 7
    finally:
        spark.conf.unset(SCAN_PARTITIONS_CONF)
