"""Run one tidemark job from the command line.

    spark-submit --py-files tidemark.zip -m tidemark normalize_changes /data/feed --out /data/out/records

The job reads the feed folder, and its result is written as Parquet to
``--out`` (or printed when ``--show`` is given).  Jobs that keep tables of
their own write them below ``tidemark.output.dir`` or the session's checkpoint
folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tidemark.plans import columns, fields, keys, landing, mirror, monitor, normalize, publish, reports, typed

JOBS = {
    "normalize_changes": normalize.normalize_changes,
    "reject_malformed_messages": normalize.reject_malformed_messages,
    "publish_routed_messages": publish.publish_routed_messages,
    "publish_keyed_messages": publish.publish_keyed_messages,
    "monitor_window_report": monitor.monitor_window_report,
    "window_report_by_table": monitor.window_report_by_table,
    "database_totals": monitor.database_totals,
    "replica_final_state": mirror.replica_final_state,
    "row_version_history": mirror.row_version_history,
    "typed_mirror_per_table": typed.typed_mirror_per_table,
    "export_changes_by_table_hour": reports.export_changes_by_table_hour,
    "deleted_rows_archive": reports.deleted_rows_archive,
    "lag_percentiles": reports.lag_percentiles,
    "feed_health_by_topic": landing.feed_health_by_topic,
    "hot_rows_top_k": keys.hot_rows_top_k,
    "image_schema_validation": columns.image_schema_validation,
    "captured_table_catalog": reports.captured_table_catalog,
    "route_partition_index": fields.route_partition_index,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark", description="Run one change-feed job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("feed_dir", help="folder holding change_log.parquet and the side tables")
    parser.add_argument("--out", help="write the job's result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.feed_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
