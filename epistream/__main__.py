"""Command line: run a query, the daily report job or the streaming job.

    python -m epistream list
    python -m epistream query continent_weekly /data/cases /out/continent_weekly
    python -m epistream daily-report /data/cases /warehouse/case_results --database case_results
    python -m epistream stream --kafka broker:9092 --feed-topic case_feed --checkpoints /ckpt/cases
    python -m epistream stream --feed-folder /data/cases/feed_log --folder-sink /topics --checkpoints /ckpt/cases
"""

from __future__ import annotations

import argparse
import sys

from epistream.plans import count_queries as CQ
from epistream.plans import feed_queries as FQ
from epistream.plans import report_queries as RQ
from epistream.plans import stream_queries as SQ


def _catalog() -> dict:
    modules = [FQ, CQ, RQ, SQ]
    names = {
        FQ: ["parse_feed", "rated_feed", "feed_quarantine", "continent_lookup", "country_metrics",
             "global_metrics", "continent_weekly", "continent_weekly_dedup", "area_continent_weekly", "late_message_profile",
             "country_weekly", "country_monthly", "top_countries", "top_countries_per_window",
             "latest_by_country", "latest_global", "positive_cases", "top_new_cases",
             "top_new_cases_per_date", "encode_weekly_messages", "land_feed_by_date",
             "trailing_week_trend", "cumulative_count_breaks", "ordered_weekly_growth",
             "daily_counts_feed_reconciliation"],
        CQ: ["running_totals", "global_rollup", "daily_counts_to_snapshots", "current_summary",
             "country_slug", "flatten_snapshot", "snapshot_feed_job", "snapshot_quarantine",
             "daily_counts_to_feed_job"],
        RQ: ["land_global_table", "land_country_table", "land_weekly_table", "land_continent_table",
             "land_top_countries_table", "register_result_tables", "result_table_audit",
             "scan_delimited_results", "digest_per_date", "daily_report_job", "land_results_job",
             "published_week_revisions", "feed_to_report_job"],
        SQ: ["case_stream_job", "stream_country_metrics", "stream_global_metrics",
             "stream_continent_weekly", "stream_country_weekly", "stream_top_countries",
             "stream_weekly_update_mode", "stream_bounded_distinct", "stream_running_totals",
             "case_stream_restart"],
    }
    return {name: getattr(module, name) for module in modules for name in names[module]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="epistream", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    q = sub.add_parser("query", help="run one query and write its rows as a new Parquet version")
    q.add_argument("name")
    q.add_argument("tables_dir")
    q.add_argument("output")
    d = sub.add_parser("daily-report", help="land result topics, audit, store and print the digest")
    d.add_argument("tables_dir")
    d.add_argument("root")
    d.add_argument("--database")
    s = sub.add_parser("stream", help="run the five-stream job until stopped")
    s.add_argument("--kafka", help="bootstrap servers of the feed and result topics")
    s.add_argument("--feed-topic", default="case_feed")
    s.add_argument("--feed-folder", help="read the feed log as Parquet files landing in a folder")
    s.add_argument("--folder-sink", help="publish result batches to folders instead of Kafka")
    s.add_argument("--checkpoints", required=True)
    s.add_argument("--rocksdb", action="store_true", help="keep streaming state in RocksDB")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(_catalog())))
        return 0

    from epistream.session import build_session

    if args.command == "query":
        from epistream.sources.versions import write_version

        spark = build_session(f"epistream-{args.name}")
        print(write_version(_catalog()[args.name](spark, args.tables_dir), args.output))
        return 0
    if args.command == "daily-report":
        spark = build_session("epistream-daily-report")
        log = RQ.result_log(spark, args.tables_dir)
        audit, digest = RQ.run_daily_report(spark, log, args.root, mail=print, database=args.database)
        audit.show(truncate=False)
        return 0

    from epistream.sources.feed import kafka_feed_stream, read_table_stream
    from epistream.streaming import job, sinks

    spark = build_session("epistream-stream", rocksdb_state=args.rocksdb)
    if args.feed_folder:
        raw = read_table_stream(spark, args.feed_folder, "feed_log")
        if not (args.folder_sink or args.kafka):
            parser.error("give --folder-sink or --kafka for the results")
    elif args.kafka:
        raw = kafka_feed_stream(spark, args.kafka, args.feed_topic)
    else:
        parser.error("give --kafka or --feed-folder")
    sink = sinks.FolderSink(args.folder_sink) if args.folder_sink else sinks.KafkaSink(args.kafka)
    job.start_case_stream_job(raw, sink, args.checkpoints)
    spark.streams.awaitAnyTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
