"""Keeping stored results up to date while the feed is delivered.

Each load parses its own messages once and merges them into the slices they belong to.
The feed's earlier messages are never read again, late ones included.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from epistream.functions.codec import encode_result
from epistream import schemas as S
from epistream.operators.enrich import with_rates
from epistream.operators.parse import parse_feed
from epistream.operators.partials import OBSERVATIONS, WEEK_DAYS, WINDOWS, Kept, window_start
from epistream.operators.ranking import top_countries
from epistream.sources.slices import SLICE, SliceStore
from epistream.sources.versions import COMPACT, write_version

T = TypeVar("T")
EPOCH = dt.date(1970, 1, 1)
#: Loads whose messages are parsed at the same time.
PARSED_AT_ONCE = 4
_COUNTERS = {"country_weekly": "country_weeks", "continent_weekly": "continent_weeks", "country_monthly": "country_months"}
REPORT = ("delivery_date date, messages_loaded long, late_messages long, "
          + ", ".join(f"{c}_added long, {c}_updated long" for c in _COUNTERS.values()))


def _started(spark: SparkSession, pool: ThreadPoolExecutor, work: Callable[..., T], *args: object) -> Future[T]:
    """Start ``work`` in the pool. Its Spark jobs belong to this thread's job group, so they are cancelled with it."""
    return pool.submit(inheritable_thread_target(spark)(work), *args)


def parsed_once(spark: SparkSession, messages: DataFrame, root: str, results: Mapping[str, Kept]) -> DataFrame:
    """The rated messages of one load with their delivery ``day``, stored so that all results share one parse.

    Only the columns that the results are made of are kept.
    """
    needed = sorted(set().union(*[kept.inputs for kept in results.values()]))
    rated = with_rates(parse_feed(messages, keep=("publish_time",))).select(*needed, F.to_date("publish_time").alias("day"))
    return spark.read.schema(rated.schema).parquet(write_version(rated, f"{root}/parsed", options=COMPACT))


def merge_load(store: SliceStore, rated: DataFrame, results: Mapping[str, Kept],
               delivered: tuple[dt.date, dt.date] | None = None) -> dict[str, list[str]]:
    """Merge one load into the slices that its messages belong to; return these slices by result.

    With the load's first and last delivery day, the rows' delivery days are tracked.
    """
    kinds = {k.days: k for k in results.values()}
    touched = rated.select(*[k.slice_of(F.col("extracted_timestamp")).alias(str(d)) for d, k in kinds.items()]).distinct()
    rows = touched.collect()  # at most one row for each week and month
    slices = {name: sorted({r[str(kept.days)] for r in rows}) for name, kept in results.items()}
    merged = {name: kept.merged(store.read(name, kept.schema, slices[name]), rated, delivered) for name, kept in results.items()}
    # The results don't depend on each other, so none waits for the last tasks of another.
    with ThreadPoolExecutor(len(merged)) as pool:
        writes = [_started(store.spark, pool, store.write, name, rows, False) for name, rows in merged.items()]
    for write in writes:
        write.result()
    return slices


def result(store: SliceStore, name: str) -> DataFrame:
    """A stored result as of the last load, with the columns of the query of that name."""
    kept = (WINDOWS | OBSERVATIONS)[name]
    return kept.finish(store.read(name, kept.schema))


def _load_report(store: SliceStore, rated: DataFrame, slices: dict[str, list[str]]) -> DataFrame:
    """Per delivery day of the load: its messages, and the result rows that they added or changed."""
    ended = window_start(F.col("extracted_timestamp"), WEEK_DAYS) + F.expr(f"interval {WEEK_DAYS * 24} hours")
    report = rated.groupBy("day").agg(
        F.count("*").alias("messages_loaded"), F.count_if(ended <= F.col("day").cast("timestamp")).alias("late_messages"))
    for name, counter in _COUNTERS.items():
        rows = store.read(name, WINDOWS[name].schema, slices[name]).select("first_day", F.explode("days").alias("day"))
        report = report.join(rows.groupBy("day").agg(
            F.count_if(F.col("day") == F.col("first_day")).alias(f"{counter}_added"),
            F.count_if(F.col("day") > F.col("first_day")).alias(f"{counter}_updated")), "day", "left")
    return report.na.fill(0).withColumnRenamed("day", "delivery_date")


def refresh_by_day(spark: SparkSession, feed_log: DataFrame, root: str, days_per_load: int = 1) -> SliceStore:
    """Load the feed's delivery days that are not loaded yet, in order, some whole days at a time.

    After each load the weekly and monthly results stored under ``root`` equal those over
    all messages loaded so far. The table ``loads`` has a row for each delivery day (see
    ``REPORT``). A day is complete once loaded: running again only loads later days.
    """
    store = SliceStore(spark, root)
    first, last = feed_log.agg(F.min(F.to_date("publish_time")), F.max(F.to_date("publish_time"))).first()
    if first is None:
        return store
    day = first if store.last is None else max(first, EPOCH + dt.timedelta(store.last + 1))
    starts = [day + dt.timedelta(n) for n in range(0, (last - day).days + 1, days_per_load)]
    loads = [(start, min(last, start + dt.timedelta(days_per_load - 1))) for start in starts]

    def parsed(load: tuple[dt.date, dt.date]) -> DataFrame:
        start, end = F.lit(load[0]).cast("timestamp"), F.lit(load[1] + dt.timedelta(1)).cast("timestamp")
        return parsed_once(spark, feed_log.where((F.col("publish_time") >= start) & (F.col("publish_time") < end)), root, WINDOWS)

    # The feed is stored in order of delivery, so a load's messages lie in a few files, too few to
    # keep a cluster busy. The next loads are therefore parsed while earlier ones are merged.
    pool = ThreadPoolExecutor(PARSED_AT_ONCE)
    try:
        parses = [_started(spark, pool, parsed, load) for load in loads]
        for load, parse in zip(loads, parses):
            rated = parse.result()
            slices = merge_load(store, rated, WINDOWS, load)
            store.write("loads", _load_report(store, rated, slices).withColumn(SLICE, F.lit(str(load[0]))))
            store.commit((load[1] - EPOCH).days)
    finally:
        pool.shutdown(cancel_futures=True)
    return store


def refresh_batch(spark: SparkSession, messages: DataFrame, batch_id: int, root: str) -> None:
    """Merge one micro-batch into all five results; a batch that is committed already changes nothing."""
    store = SliceStore(spark, root)
    if store.last is None or batch_id > store.last:
        results = WINDOWS | OBSERVATIONS
        merge_load(store, parsed_once(spark, messages, root, results), results)
        store.commit(batch_id)


def result_messages(store: SliceStore) -> DataFrame:
    """All rows of the five results as the messages of their topics."""
    results = {
        S.TOPIC_COUNTRY: result(store, "country_metrics"), S.TOPIC_GLOBAL: result(store, "global_metrics"),
        S.TOPIC_WEEKLY: result(store, "country_weekly"), S.TOPIC_CONTINENT: result(store, "continent_weekly"),
        S.TOPIC_TOP: top_countries(result(store, "country_monthly"))}
    parts = [encode_result(rows, topic).select(F.lit(topic).alias("topic"), "value") for topic, rows in results.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
