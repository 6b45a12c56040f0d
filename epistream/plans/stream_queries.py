"""Streaming queries run to completion over the input tables.

Each function streams an input table from its earliest row (an available-now
trigger drains what is there and stops), publishes through the folder sink
under a fresh folder of the checkpoint root, and returns the published
result decoded back into rows. In production the same streams run with the
default trigger against the Kafka feed and publish to Kafka topics.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epistream import schemas as S
from epistream.functions.codec import decode_columns, with_message
from epistream.operators.aggregates import latest_per_key
from epistream.plans import feed_queries as FQ
from epistream.session import ensure_utc, fresh_folder
from epistream.sources.feed import read_table, read_table_stream, spread_scan, table_stream
from epistream.sources.refresh import result_messages
from epistream.sources.slices import SliceStore
from epistream.streaming import job as J
from epistream.streaming import sinks as SK
from epistream.streaming import state as ST
from epistream.streaming.replay import replay


def decode_messages(messages: DataFrame, topic: str, schema: T.StructType) -> DataFrame:
    """JSON result messages decoded into the columns of ``schema``."""
    parsed = messages.select(F.try_parse_json(F.col("value")).alias("_json"))
    return parsed.select(*decode_columns(F.col("_json"), topic, schema))


def _run(spark: SparkSession, tables_dir: str, topics: list[str], purpose: str,
         output_mode: str = "complete", max_files_per_trigger: int | None = None) -> str:
    ensure_utc(spark)
    root = fresh_folder(spark, purpose)
    raw = table_stream(spark, tables_dir, "feed_log", max_files_per_trigger)
    queries = J.start_case_stream_job(
        raw, SK.FolderSink(f"{root}/topics"), f"{root}/checkpoints",
        J.Trigger(available_now=True), topics, output_mode,
    )
    J.run_until_drained(queries)
    return f"{root}/topics"


def _final_complete(spark: SparkSession, tables_dir: str, topic: str, batch_schema: T.StructType) -> DataFrame:
    topics_root = _run(spark, tables_dir, [topic], f"stream-{topic}")
    return SK.read_last_batch(spark, topics_root, topic, batch_schema)


def stream_country_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final complete output of the streaming distinct country observations."""
    schema = FQ.country_metrics(spark, tables_dir).schema
    return _final_complete(spark, tables_dir, S.TOPIC_COUNTRY, schema)


def stream_global_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final complete output of the streaming distinct world observations."""
    schema = FQ.global_metrics(spark, tables_dir).schema
    return _final_complete(spark, tables_dir, S.TOPIC_GLOBAL, schema)


def stream_continent_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final complete output of the streaming weekly continent metrics."""
    schema = FQ.continent_weekly(spark, tables_dir).schema
    return _final_complete(spark, tables_dir, S.TOPIC_CONTINENT, schema)


def stream_country_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final complete output of the streaming weekly country metrics."""
    schema = FQ.country_weekly(spark, tables_dir).schema
    return _final_complete(spark, tables_dir, S.TOPIC_WEEKLY, schema)


def stream_top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final ranking published by the streaming top-countries query."""
    schema = FQ.top_countries(spark, tables_dir).schema
    return _final_complete(spark, tables_dir, S.TOPIC_TOP, schema)


def case_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all five streaming queries and return every message they published."""
    topics_root = _run(spark, tables_dir, S.RESULT_TOPICS, "case-stream-job")
    return SK.read_result_log(spark, topics_root)


# The stored log is replayed in this many slices, each at least one micro-batch.
SLICES = 4


def _replayed(spark: SparkSession, tables_dir: str, purpose: str, topic: str, output_mode: str,
              build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Replay the feed into one result stream; return what it emitted, with ``batch_id``."""
    ensure_utc(spark)
    root = fresh_folder(spark, purpose)
    log = read_table(spark, tables_dir, "feed_log")

    def start():
        stream = build(J.rated_stream(spread_scan(read_table_stream(spark, f"{root}/source", "feed_log"))))
        return [SK.FolderSink(f"{root}/topics").start(
            with_message(stream, topic), topic, f"{root}/checkpoints", output_mode, J.Trigger(available_now=True))]

    replay(log, f"{root}/source", start, SLICES)
    return SK.read_batches(spark, f"{root}/topics", topic)


def stream_weekly_update_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly country metrics emitted in update mode: the latest row of each week.

    Unlike complete mode, the 7-day watermark drops messages that arrive a
    week behind the newest event time seen in an earlier batch.
    """
    emitted = _replayed(spark, tables_dir, "stream-weekly-update", S.TOPIC_WEEKLY, "update", ST.weekly_update_stream)
    keys = ["country_code", "country_name", "window_start"]
    return latest_per_key(emitted.drop("value"), keys, ["batch_id"]).drop("batch_id")


def stream_bounded_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct country observations with watermark-evicted state, in append mode."""
    emitted = _replayed(spark, tables_dir, "stream-bounded-distinct", S.TOPIC_COUNTRY, "append",
                        ST.bounded_country_metrics)
    return emitted.drop("value", "batch_id")


def run_with_restarts(spark: SparkSession, tables_dir: str, slices: int = SLICES) -> str:
    """Run the five-stream job over the feed, stopped and restarted from its checkpoints after each slice."""
    ensure_utc(spark)
    root = fresh_folder(spark, "case-stream-restart")

    def start():
        raw = spread_scan(read_table_stream(spark, f"{root}/source", "feed_log"))
        return J.start_case_stream_job(
            raw, SK.FolderSink(f"{root}/topics"), f"{root}/checkpoints", J.Trigger(available_now=True))

    replay(read_table(spark, tables_dir, "feed_log"), f"{root}/source", start, slices)
    return f"{root}/topics"


def case_stream_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly country output of a run that was stopped and restarted mid-feed."""
    schema = FQ.country_weekly(spark, tables_dir).schema
    return SK.read_last_batch(spark, run_with_restarts(spark, tables_dir), S.TOPIC_WEEKLY, schema)


def stream_shared_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages of all five results, kept by one stream that parses each feed message once."""
    ensure_utc(spark)
    root = fresh_folder(spark, "stream-shared-parse")

    def start():
        raw = spread_scan(read_table_stream(spark, f"{root}/source", "feed_log"))
        return [J.start_shared_parse_job(raw, f"{root}/results", f"{root}/checkpoint", J.Trigger(available_now=True))]

    replay(read_table(spark, tables_dir, "feed_log"), f"{root}/source", start, SLICES)
    return result_messages(SliceStore(spark, f"{root}/results"))


def stream_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals kept in per-area streaming state, with late days counted in."""
    ensure_utc(spark)
    root = fresh_folder(spark, "stream-running-totals")
    daily = table_stream(spark, tables_dir, "daily_counts")
    balances = read_table(spark, tables_dir, "opening_balances")
    with ST.map_state(spark):
        query = SK.FolderSink(f"{root}/out").start(
            ST.running_totals_stream(daily, balances), "running_totals",
            f"{root}/checkpoints/totals", "append", J.Trigger(available_now=True),
        )
        J.run_until_drained([query])
    batches = SK.read_batches(spark, f"{root}/out", "running_totals")
    if batches is None:
        return spark.createDataFrame([], ST.TOTALS_SCHEMA)
    return ST.latest_totals(batches)
