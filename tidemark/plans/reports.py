"""Reports over the captured change records and their monitor metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.hashing import mixed_hash, partition_for, route_index
from tidemark.functions.sizes import size_label
from tidemark.operators.filters import committed_from, database_allowed, table_allowed
from tidemark.operators.metrics import with_metrics
from tidemark.operators.sequence import max_before
from tidemark.plans.common import captured_feed, captured_records, feed, output, path_exists, settings, staged, tables, write_table
from tidemark.plans.monitor import monitor_window_report
from tidemark.sources.settings import partition_ids, split_list

DEFAULT_START_MS = 1772425320000  # 2026-03-02 04:22:00 UTC
MINUTE_US = 60_000_000
HOUR_MS = 3_600_000
NEVER = 2**63 - 1


def metrics(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Captured change records with ``size`` and ``delay_ms``."""
    return with_metrics(captured_records(spark, feed_dir))


def captured_table_catalog(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every table seen in the feed, whether each allow-list takes it, and its change count."""
    t = tables(spark, feed_dir)
    cfg = settings(t)
    counts = feed(spark, feed_dir).groupBy("db_name", "table_name").agg(F.count(F.lit(1)).alias("changes"))
    db_ok = database_allowed(split_list(cfg.get("capture.database.list")))
    tb_ok = table_allowed(split_list(cfg.get("capture.table.list")))
    return counts.select(
        "db_name",
        "table_name",
        db_ok.alias("db_allowed"),
        tb_ok.alias("table_allowed"),
        (db_ok & tb_ok).alias("captured"),
        "changes",
    )


def change_sql_view(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Change records registered as the SQL view ``changes`` and summarised through SQL."""
    captured_records(spark, feed_dir).createOrReplaceTempView("changes")
    return spark.sql(
        """
        SELECT db_name, table_name, type,
               count(*) AS changes, min(es) AS first_es, max(es) AS last_es,
               count(DISTINCT key) AS keys
        FROM changes
        GROUP BY db_name, table_name, type
        """
    )


def start_from_latest(spark: SparkSession, feed_dir: str, start_ms: int = DEFAULT_START_MS) -> DataFrame:
    """Records committed at or after the job start; landing time plays no part."""
    return committed_from(captured_records(spark, feed_dir), start_ms).select("seq", "db_name", "table_name", "type", "es")


def run_ranges(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Commit-time range of each capture run: ``[start_ms, stop_ms)``, open-ended while running.

    A ``latest`` run starts at its start time; a ``checkpoint`` run resumes
    where the previous run of the same job stopped.
    """
    runs = tables(spark, feed_dir).connector_runs()
    w = Window.partitionBy("job_name").orderBy("started_at", "run_id")
    prev_stop = F.lag(F.unix_millis("stopped_at")).over(w)
    return runs.select(
        "run_id",
        "job_name",
        F.when(F.col("startup_mode") == "checkpoint", F.coalesce(prev_stop, F.unix_millis("started_at")))
        .otherwise(F.unix_millis("started_at"))
        .alias("start_ms"),
        F.unix_millis("stopped_at").alias("stop_ms"),
        F.unix_millis("started_at").alias("started_ms"),
    )


def in_time_ranges(changes: DataFrame, ranges: DataFrame) -> DataFrame:
    """Pairs of ``changes`` (es) and the ``ranges`` [start_ms, stop_ms) they were committed in; a null stop never ends.

    Ranges are split into hours, so that changes find theirs by the hour instead of being compared with all of them.
    """
    first, last = changes.agg(F.min("es"), F.max("es")).first()
    if first is None:
        first, last = 0, -1
    start = F.greatest("start_ms", F.lit(first))
    end = F.least(F.coalesce(F.col("stop_ms") - 1, F.lit(last)), F.lit(last))
    hours = F.sequence(F.floor(start / HOUR_MS), F.floor(end / HOUR_MS))
    hourly = ranges.where(F.col("start_ms").isNotNull() & (start <= end)).withColumn("hour", F.explode(hours))
    inside = (F.col("es") >= F.col("start_ms")) & (F.col("es") < F.coalesce("stop_ms", F.lit(NEVER)))
    return changes.withColumn("hour", F.floor(F.col("es") / HOUR_MS)).join(hourly, "hour").where(inside).drop("hour")


def connector_run_capture(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Changes each capture run took, honouring start-from-latest and resume-from-checkpoint."""
    runs = run_ranges(spark, feed_dir)
    recs = staged(captured_records(spark, feed_dir).select("seq", "es"), output(spark, feed_dir, "reports/commit_times"))
    hits = in_time_ranges(recs, runs.select("run_id", "start_ms", "stop_ms")).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("changes"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )
    return runs.select("run_id", "job_name").join(hits, "run_id", "left").select(
        "run_id",
        "job_name",
        F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"),
        "first_seq",
        "last_seq",
    )


def uncovered_ranges(runs: DataFrame) -> DataFrame:
    """Stretches [start_ms, stop_ms) after a job's first start in which none of its ``runs`` was capturing."""
    first = runs.where("started_ms is not null").groupBy("job_name").agg(F.min("started_ms").alias("first_start"))
    covered = runs.where("start_ms < coalesce(stop_ms, start_ms + 1)")
    covered = covered.select("job_name", "start_ms", F.coalesce("stop_ms", F.lit(NEVER)).alias("stop_ms"))
    # An empty range at the first start lets the stretch before the first covered one be found like the others.
    covered = covered.unionByName(first.select("job_name", F.col("first_start").alias("start_ms"), F.col("first_start").alias("stop_ms")))
    in_order = Window.partitionBy("job_name").orderBy("start_ms", "stop_ms")
    until = F.max("stop_ms").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    following = covered.select("job_name", until.alias("until"), F.lead("start_ms").over(in_order).alias("stop_ms"))
    gaps = following.join(first, "job_name").select("job_name", F.greatest("until", "first_start").alias("start_ms"), "stop_ms")
    return gaps.where(F.col("start_ms") < F.coalesce("stop_ms", F.lit(NEVER)))


def missed_changes_between_runs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Captured changes after a job's first start that no run of that job covered."""
    recs = captured_records(spark, feed_dir).select("seq", "db_name", "table_name", "es")
    recs = staged(recs, output(spark, feed_dir, "reports/commit_times_by_table"))
    missed = in_time_ranges(recs, uncovered_ranges(run_ranges(spark, feed_dir)))
    return missed.select("job_name", "seq", "db_name", "table_name", "es")


def capture_delay_breakdown(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Lag split into connector read delay (ts - es) and landing delay (landing - ts), per database."""
    r = captured_records(spark, feed_dir).select(
        "db_name",
        (F.col("ts") - F.col("es")).alias("read_ms"),
        (F.unix_millis("observed_at") - F.col("ts")).alias("land_ms"),
    )
    return r.groupBy("db_name").agg(
        F.count(F.lit(1)).alias("changes"),
        F.avg("read_ms").alias("avg_read_ms"),
        F.max("read_ms").alias("max_read_ms"),
        F.avg("land_ms").alias("avg_land_ms"),
        F.max("land_ms").alias("max_land_ms"),
        F.count(F.when(F.col("land_ms") < 0, True)).alias("negative_land"),
    )


def lag_percentiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Exact nearest-rank lag percentiles (50, 95, 99) and max per database.

    Delays are counted per distinct value (a map-side combine) and summed up per
    second, so that the distinct delays of one second are ordered in one task,
    never all those of a database.
    """
    m = metrics(spark, feed_dir)
    per_value = m.groupBy("db_name", "delay_ms").agg(F.count(F.lit(1)).alias("n"))
    per_value = per_value.withColumn("second", F.floor(F.col("delay_ms") / 1000))
    earlier = Window.partitionBy("db_name").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    seconds = per_value.groupBy("db_name", "second").agg(F.sum("n").alias("in_second"))
    seconds = seconds.withColumn("before", F.coalesce(F.sum("in_second").over(earlier), F.lit(0)))
    seconds = seconds.withColumn("total", F.sum("in_second").over(Window.partitionBy("db_name")))
    w = Window.partitionBy("db_name", "second").orderBy("delay_ms").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_value.withColumn("cum", F.sum("n").over(w)).join(seconds, ["db_name", "second"])
    cum = cum.withColumn("cum", F.col("cum") + F.col("before"))

    def pick(p: int) -> F.Column:
        # Smallest delay whose cumulative count reaches p% of the changes (integer arithmetic).
        return F.min(F.when(F.col("cum") * 100 >= F.col("total") * p, F.col("delay_ms"))).alias(f"p{p}_ms")

    return cum.groupBy("db_name").agg(
        F.first("total").alias("changes"), pick(50), pick(95), pick(99), F.max("delay_ms").alias("max_ms")
    )


def approx_lag_quantiles(spark: SparkSession, feed_dir: str, accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate lag quantiles per database (rank error about 1/accuracy)."""
    m = metrics(spark, feed_dir)
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], accuracy)
    return m.groupBy("db_name").agg(F.count(F.lit(1)).alias("changes"), q.alias("q")).select(
        "db_name",
        "changes",
        F.col("q")[0].cast("bigint").alias("q50_ms"),
        F.col("q")[1].cast("bigint").alias("q95_ms"),
        F.col("q")[2].cast("bigint").alias("q99_ms"),
    )


def throughput_per_minute(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Changes, bytes and counts by type per database and commit minute."""
    m = metrics(spark, feed_dir)
    return m.groupBy("db_name", F.date_trunc("minute", F.timestamp_millis("es")).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.sum("size").alias("total_bytes"),
        F.count(F.when(F.col("type") == "insert", True)).alias("inserts"),
        F.count(F.when(F.col("type") == "update", True)).alias("updates"),
        F.count(F.when(F.col("type") == "delete", True)).alias("deletes"),
    )


def hourly_rollup_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Change volume by commit hour, database and table, with subtotals and a grand total."""
    m = metrics(spark, feed_dir).withColumn("hour_start", F.date_trunc("hour", F.timestamp_millis("es")))
    r = m.rollup("hour_start", "db_name", "table_name").agg(
        F.count(F.lit(1)).alias("changes"),
        F.sum("size").alias("total_bytes"),
        F.avg("delay_ms").alias("avg_delay_ms"),
        F.grouping_id().alias("_gid"),
    )
    level = (3 - (F.bit_count("_gid"))).cast("int")
    return r.select("hour_start", "db_name", "table_name", level.alias("level"), "changes", "total_bytes", "avg_delay_ms")


def size_label_by_table(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Total record bytes per table with the human-readable size label."""
    m = metrics(spark, feed_dir)
    return (
        m.groupBy("db_name", "table_name")
        .agg(F.count(F.lit(1)).alias("changes"), F.sum("size").alias("total_bytes"))
        .withColumn("size_label", size_label(F.col("total_bytes")))
    )


def sliding_window_lag(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Smoothed lag per database: one-minute processing-time windows sliding every 10 seconds."""
    m = metrics(spark, feed_dir)
    return m.groupBy(F.window("observed_at", "60 seconds", "10 seconds").alias("w"), "db_name").agg(
        F.count(F.lit(1)).alias("changes"), F.avg("delay_ms").alias("avg_delay_ms"), F.max("delay_ms").alias("max_delay_ms")
    ).select(F.col("w.start").alias("window_start"), "db_name", "changes", "avg_delay_ms", "max_delay_ms")


def window_volume_anomalies(spark: SparkSession, feed_dir: str, z: float = 3.0) -> DataFrame:
    """Monitor windows whose change count exceeds the database's mean by more than ``z`` deviations."""
    report = monitor_window_report(spark, feed_dir)
    stats = report.groupBy("db_name").agg(
        F.avg("change_count").alias("mean_count"), F.stddev_pop("change_count").alias("sd_count")
    )
    j = report.join(stats, "db_name")
    return j.where((F.col("sd_count") > 0) & (F.col("change_count") > F.col("mean_count") + z * F.col("sd_count"))).select(
        "window_start",
        "db_name",
        "change_count",
        "mean_count",
        "sd_count",
        ((F.col("change_count") - F.col("mean_count")) / F.col("sd_count")).alias("z"),
    )


def event_time_window_report(
    spark: SparkSession, feed_dir: str, watermark_ms: int = 60_000, window: str = "10 seconds"
) -> DataFrame:
    """Commit-time windows per database; changes landing behind a one-minute watermark are dropped.

    The watermark seen by a change is the largest commit time among changes
    that landed strictly before it.  Late counts per database are written to a
    side table.
    """
    m = staged(metrics(spark, feed_dir).select("observed_at", "es", "db_name", "size", "delay_ms"), output(spark, feed_dir, "metrics/event_time_changes"))
    marks = max_before(m.select("observed_at", "es"), "observed_at", "es", MINUTE_US)
    tagged = m.join(marks, "observed_at").withColumn(
        "late", F.coalesce(F.col("es") < F.col("max_before") - watermark_ms, F.lit(False))
    )
    late = tagged.where("late").groupBy("db_name").agg(F.count(F.lit(1)).alias("late_records"))
    write_table(late, output(spark, feed_dir, "metrics/event_time_late_records"))
    on_time = tagged.where(~F.col("late")).withColumn("_t", F.timestamp_millis("es"))
    return on_time.groupBy(F.window("_t", window).alias("w"), "db_name").agg(
        F.count(F.lit(1)).alias("change_count"), F.sum("size").alias("total_bytes"), F.avg("delay_ms").alias("avg_delay_ms")
    ).select(F.col("w.start").alias("window_start"), "db_name", "change_count", "total_bytes", "avg_delay_ms")


def _publish_routing(spark: SparkSession, feed_dir: str):
    t = tables(spark, feed_dir)
    topic = settings(t)["publish.topic"]
    return topic, partition_ids(t.topic_partitions(), topic)


def partition_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Messages, bytes and keyless messages per partition of the publish topic, empty partitions included."""
    topic, parts = _publish_routing(spark, feed_dir)
    m = metrics(spark, feed_dir).select(
        partition_for(mixed_hash(F.col("key")), parts).alias("partition"), "size", F.col("key").isNull().alias("keyless")
    )
    per = m.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("size").alias("total_bytes"), F.count(F.when(F.col("keyless"), True)).alias("keyless")
    )
    all_parts = spark.createDataFrame([(p,) for p in parts], "partition int")
    # A row for each partition of one topic: small enough for a window over all, which saves counting the feed beforehand.
    total = F.sum("messages").over(Window.partitionBy())
    return all_parts.join(per, "partition", "left").select(
        "partition",
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce("total_bytes", F.lit(0)).cast("bigint").alias("total_bytes"),
        F.coalesce("keyless", F.lit(0)).cast("bigint").alias("keyless"),
        (F.coalesce("messages", F.lit(0)) / total).cast("double").alias("share"),
    )


def partition_count_sweep(spark: SparkSession, feed_dir: str, max_n: int = 64) -> DataFrame:
    """For n = 1..max_n partitions, how evenly key routing spreads the records.

    Records are counted per hash before the fan-out to every n.  Without records
    no partition count has an imbalance.
    """
    recs = captured_records(spark, feed_dir).groupBy(mixed_hash(F.col("key")).alias("m")).agg(F.count(F.lit(1)).alias("records"))
    recs = staged(recs, output(spark, feed_dir, "reports/records_per_hash"))
    fan = recs.select("m", "records", F.explode(F.sequence(F.lit(1), F.lit(max_n))).alias("n"))
    load = fan.groupBy("n", route_index(F.col("m"), F.col("n")).alias("p")).agg(F.sum("records").alias("c"))
    grid = spark.range(1, max_n + 1).select(F.col("id").cast("int").alias("n")).select(
        "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("p")
    )
    full = grid.join(load, ["n", "p"], "left").withColumn("c", F.coalesce("c", F.lit(0)))
    total = recs.agg(F.sum("records")).first()[0] or 0
    return full.groupBy("n").agg(F.max("c").alias("max_messages"), F.count(F.when(F.col("c") == 0, True)).cast("int").alias("empty_partitions")).select(
        F.col("n").cast("int").alias("n"),
        F.col("max_messages").cast("bigint").alias("max_messages"),
        (F.lit(float(total)) / F.col("n")).alias("mean_messages"),
        F.try_divide("max_messages", F.lit(float(total)) / F.col("n")).alias("imbalance"),
        "empty_partitions",
    )


def export_changes_by_table_hour(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write records to folders by database, table and commit hour; summarise the written folders.

    Folders are overwritten per partition on a rerun, so reruns never add copies.
    """
    recs = captured_records(spark, feed_dir).withColumn(
        "hour", F.date_format(F.timestamp_millis("es"), "yyyy-MM-dd'T'HH")
    )
    path = output(spark, feed_dir, "exports/changes_by_table_hour")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning on (folder, seq) splits a busy table-hour over several writer tasks;
    # the records are staged so its input sample does not re-run the normalization.
    records = staged(recs, f"{path}-staged")
    (
        records.repartitionByRange(n, "db_name", "table_name", "hour", "seq")
        .sortWithinPartitions("db_name", "table_name", "hour", "seq")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("db_name", "table_name", "hour")
        .parquet(path)
    )
    # Folders of earlier runs may hold tables that are no longer captured, so this run's records are summed up.
    return records.groupBy(
        "db_name",
        "table_name",
        F.to_timestamp(F.col("hour"), "yyyy-MM-dd'T'HH").alias("hour_start"),
    ).agg(F.count(F.lit(1)).alias("records"), F.min("seq").alias("min_seq"), F.max("seq").alias("max_seq"))


def deleted_rows_archive(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Archive of deleted rows: the last image of each delete and when it was committed.

    The archive is partitioned by delete date.  New deletes are appended; a
    delete already archived (same seq) is skipped, checking only the archive
    partitions of the dates being appended, so the append is idempotent and
    its cost does not grow with the archive.
    """
    deletes = captured_feed(spark, feed_dir).where(F.col("type") == "delete")
    rows = deletes.select(
        "seq",
        "db_name",
        "table_name",
        "key",
        F.timestamp_millis("es").alias("deleted_at"),
        F.col("before_json").alias("row_json"),
    ).withColumn("deleted_date", F.to_date("deleted_at"))
    rows = staged(rows, output(spark, feed_dir, "archive/deletes_of_this_run"))
    path = output(spark, feed_dir, "archive/deleted_rows_by_day")
    schema = "seq bigint, db_name string, table_name string, key string, deleted_at timestamp, row_json string, deleted_date date"
    new = rows
    if path_exists(spark, path):
        days = [r.deleted_date for r in rows.select("deleted_date").distinct().collect()]  # a row for each day of the feed
        existing = spark.read.schema(schema).parquet(path).where(F.col("deleted_date").isin(days)).select("deleted_date", "seq")
        new = rows.join(existing, ["deleted_date", "seq"], "left_anti")
    new.write.mode("append").partitionBy("deleted_date").parquet(path)
    # The archive may hold more: deletes of earlier runs over other tables.
    archive = spark.read.schema(schema).parquet(path)
    return archive.join(rows.select("deleted_date", "seq"), ["deleted_date", "seq"], "left_semi").drop("deleted_date")
