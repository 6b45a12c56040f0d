"""The streaming job: one feed stream in, five result streams out.

The feed is parsed and rated once per query plan, then branched into five
stateful aggregations:

* country metrics   distinct per-country observations
* global metrics    distinct world observations
* continent weekly  7-day windows per continent (7-day watermark)
* country weekly    7-day windows per country (7-day watermark)
* top countries     30-day windows per country (30-day watermark), re-ranked

In complete mode (the default) every micro-batch republishes the whole
result; the watermarks then drop nothing, so a message months late still
revises its window. Update mode bounds the state instead and drops late
messages. Each query has its own checkpoint, so a restart resumes its offsets
and state where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epistream import schemas as S
from epistream.functions.codec import with_message
from epistream.operators import aggregates as A
from epistream.operators import enrich as E
from epistream.operators import parse as P
from epistream.operators import ranking as R
from epistream.sources.landing import with_event_date
from epistream.sources.refresh import refresh_batch

WEEK_DELAY = "7 days"
MONTH_DELAY = "30 days"
EVENT_TIME = "extracted_timestamp"


def rated_stream(raw: DataFrame) -> DataFrame:
    """Parse and rate a raw feed stream (msg_id, publish_time, value)."""
    return E.with_rates(P.parse_feed(raw))


def _grouped_distinct(df: DataFrame, columns: list[str]) -> DataFrame:
    # Streaming dedup that is allowed in complete mode: a grouped count whose
    # count is dropped.
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).select(*columns)


def country_metrics_stream(rated: DataFrame) -> DataFrame:
    return _grouped_distinct(rated, A.COUNTRY_OBSERVATION)


def global_metrics_stream(rated: DataFrame) -> DataFrame:
    return _grouped_distinct(rated, A.GLOBAL_OBSERVATION)


def continent_weekly_stream(rated: DataFrame, delay: str = WEEK_DELAY) -> DataFrame:
    return A.continent_weekly(rated.withWatermark(EVENT_TIME, delay))


def country_weekly_stream(rated: DataFrame, delay: str = WEEK_DELAY) -> DataFrame:
    return A.country_weekly(rated.withWatermark(EVENT_TIME, delay))


def top_countries_stream(rated: DataFrame, delay: str = MONTH_DELAY, k: int = 10) -> DataFrame:
    """Top ``k`` (country, 30-day window) pairs; needs complete output mode."""
    return R.top_countries(A.country_monthly(rated.withWatermark(EVENT_TIME, delay)), k)


# Result topic -> builder of its result stream from the rated stream.
RESULT_STREAMS: dict[str, Callable[[DataFrame], DataFrame]] = {
    S.TOPIC_COUNTRY: country_metrics_stream,
    S.TOPIC_GLOBAL: global_metrics_stream,
    S.TOPIC_CONTINENT: continent_weekly_stream,
    S.TOPIC_WEEKLY: country_weekly_stream,
    S.TOPIC_TOP: top_countries_stream,
}


def result_streams(raw: DataFrame, rated: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five result streams, each with its JSON messages (``value``) beside the result columns.

    Pass ``rated`` (an already parsed and rated stream, such as the landed
    feed) to skip parsing the raw messages.
    """
    rated = rated_stream(raw) if rated is None else rated
    return {topic: with_message(build(rated), topic) for topic, build in RESULT_STREAMS.items()}


@dataclass
class Trigger:
    """How often micro-batches run: continuously, or drain what is there and stop."""

    available_now: bool = False
    processing_time: str | None = None

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        if self.processing_time:
            return writer.trigger(processingTime=self.processing_time)
        return writer


def start_case_stream_job(raw: DataFrame | None, sink, checkpoint_root: str,
                          trigger: Trigger | None = None,
                          topics: list[str] | None = None,
                          output_mode: str = "complete",
                          rated: DataFrame | None = None) -> list[StreamingQuery]:
    """Start one streaming query per result topic, each with its own checkpoint.

    ``sink`` publishes a stream of ``value`` messages to a topic (see
    ``epistream.streaming.sinks``). Give either the raw feed stream or an
    already rated stream (``rated``). Returns the started queries; wait on
    them with ``spark.streams.awaitAnyTermination()``.
    """
    trigger = trigger or Trigger()
    streams = result_streams(raw, rated)
    queries = []
    for topic in topics or S.RESULT_TOPICS:
        checkpoint = f"{checkpoint_root.rstrip('/')}/{topic}"
        queries.append(sink.start(streams[topic], topic, checkpoint, output_mode, trigger))
    return queries


def start_feed_landing(raw: DataFrame, path: str, checkpoint: str,
                       trigger: Trigger | None = None) -> StreamingQuery:
    """Parse and rate the raw feed once and append it, partitioned by event date.

    The five result queries can then stream the landed Parquet files
    (``landed_feed_stream``) instead of each reading and parsing the raw
    topic. The file sink commits each micro-batch atomically through its
    metadata log, so readers and restarts never see a partial batch.
    """
    writer = (
        with_event_date(rated_stream(raw))
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("event_date")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return (trigger or Trigger()).apply(writer).start()


def landed_feed_stream(spark, path: str, schema) -> DataFrame:
    """The landed rated feed as a stream, without the partition column."""
    stream = spark.readStream.schema(schema).parquet(path)
    return stream.drop("event_date") if "event_date" in stream.columns else stream


def start_shared_parse_job(raw: DataFrame, root: str, checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Keep all five results under ``root`` up to date with one query that parses each message once.

    A micro-batch is merged into the weeks and months it belongs to and committed for
    all results at once (see ``epistream.sources.refresh``). After a restart, a batch that
    was not committed is merged again from the start, and one that was is skipped.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(batch.sparkSession, batch, batch_id, root)

    writer = raw.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (trigger or Trigger()).apply(writer).start()


def run_until_drained(queries: list[StreamingQuery]) -> None:
    """Wait for every query started with an available-now trigger to finish."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
