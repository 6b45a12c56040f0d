"""Results that are kept up to date load by load equal those of starting over."""

from __future__ import annotations

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from epistream import schemas as S
from epistream.operators.enrich import with_rates
from epistream.operators.parse import parse_feed
from epistream.operators.partials import OBSERVATIONS, WINDOWS
from epistream.plans import feed_queries as FQ
from epistream.plans import feed_sql as FSQL
from epistream.sources import refresh as R
from epistream.sources.feed import read_table, read_table_stream
from epistream.sources.slices import SliceStore
from epistream.streaming import job as J
from tests.oracle import assert_same_frames, assert_same_rows

RESULTS = {name: getattr(FQ, name) for name in
           ("country_weekly", "continent_weekly", "country_monthly", "country_metrics", "global_metrics")}


def test_daily_refresh_report(spark, sf0001):
    assert_same_rows(FQ.daily_refresh_job(spark, sf0001), FSQL.DAILY_REFRESH_SQL, sf0001)


def test_stored_results_equal_a_fresh_run(spark, sf0001, tmp_path):
    """The feed comes in two parts; loading again changes nothing and old weeks keep their files."""
    log, root = read_table(spark, sf0001, "feed_log"), str(tmp_path)
    R.refresh_by_day(spark, log.where("publish_time < '2021-06-01'"), root, 300)
    before = SliceStore(spark, root)
    store = R.refresh_by_day(spark, log, root, 300)
    for name in ("country_weekly", "continent_weekly", "country_monthly"):
        assert_same_frames(R.result(store, name), RESULTS[name](spark, sf0001))
    assert store.folders["country_weekly", "2020-01-02"] == before.folders["country_weekly", "2020-01-02"]
    again = R.refresh_by_day(spark, log, root, 7)
    assert again.folders == store.folders and again.last == store.last
    # However the days are divided into loads, the report is the same.
    assert_same_rows(again.read("loads", R.REPORT), FSQL.DAILY_REFRESH_SQL, sf0001)


def test_refresh_of_an_empty_feed(spark, sf0001, tmp_path):
    store = R.refresh_by_day(spark, read_table(spark, sf0001, "feed_log").limit(0), str(tmp_path))
    assert store.last is None and R.result(store, "country_weekly").count() == 0


def test_loads_and_results_do_not_wait_for_each_other(spark, tmp_path, monkeypatch):
    """Two loads are parsed at once, and so are the three results written: one at a time, they would wait in vain."""
    # Made-up messages of the feed.
    line = "5,1,2,50,10,20,VN,Somewhere,1,2,5,10,50,20,somewhere,2020-03-0{}T00:00:00Z"
    log = spark.createDataFrame([(day, dt.datetime(2020, 3, day, 12), bytearray(line.format(day).encode())) for day in (5, 6)],
                                S.FEED_LOG_SCHEMA)
    parses, writes = threading.Barrier(2, timeout=60), threading.Barrier(3, timeout=60)
    parsed_once, write = R.parsed_once, SliceStore.write

    def parse_together(*args):
        parses.wait()
        return parsed_once(*args)

    def write_together(store, table, *args):
        if table in WINDOWS:
            writes.wait()
        write(store, table, *args)

    monkeypatch.setattr(R, "parsed_once", parse_together)
    monkeypatch.setattr(SliceStore, "write", write_together)
    store = R.refresh_by_day(spark, log, str(tmp_path))
    loads = store.read("loads", R.REPORT).orderBy("delivery_date").collect()
    assert [(r.messages_loaded, r.country_weeks_added, r.country_months_updated) for r in loads] == [(1, 1, 0), (1, 0, 1)]


def test_shared_parse_stream_survives_a_stop(spark, sf0001, tmp_path, monkeypatch):
    """The second micro-batch fails between its writes and its commit; the restart leaves no trace of that."""
    log, source, root = read_table(spark, sf0001, "feed_log"), f"{tmp_path}/source", f"{tmp_path}/results"

    def drain():
        raw = read_table_stream(spark, source, "feed_log")
        J.run_until_drained([J.start_shared_parse_job(raw, root, f"{tmp_path}/checkpoint", J.Trigger(available_now=True))])

    log.where(F.col("msg_id") % 2 == 0).write.mode("append").parquet(source)
    drain()
    committed = SliceStore(spark, root).folders
    log.where(F.col("msg_id") % 2 == 1).write.mode("append").parquet(source)
    with monkeypatch.context() as broken:
        broken.setattr(SliceStore, "commit", lambda self, load: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            drain()
    assert SliceStore(spark, root).folders == committed
    drain()
    store = SliceStore(spark, root)
    for name, query in RESULTS.items():
        assert_same_frames(R.result(store, name), query(spark, sf0001))
    R.refresh_batch(spark, log, store.last, root)
    assert SliceStore(spark, root).folders == store.folders


@pytest.mark.parametrize("name", [*WINDOWS, *OBSERVATIONS])
def test_merging_a_load_shuffles_its_rows_once(spark, tmp_path, name):
    """Aggregating messages by day first, and then with the kept rows, would move them twice."""
    kept = (WINDOWS | OBSERVATIONS)[name]
    # A made-up message of the feed.
    line = b"5,1,2,50,10,20,VN,Somewhere,1,2,5,10,50,20,somewhere,2020-03-05T00:00:00Z"
    log = spark.createDataFrame([(1, dt.datetime(2020, 3, 6), bytearray(line))], S.FEED_LOG_SCHEMA)
    rated = with_rates(parse_feed(log, keep=("publish_time",))).withColumn("day", F.to_date("publish_time"))
    merged = kept.merged(spark.createDataFrame([], kept.schema), rated)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert merged.count() == 1
    # Tracking delivery days costs neither another shuffle nor the slower aggregate for sets.
    tracked = kept.merged(spark.createDataFrame([], kept.schema), rated, (dt.date(2020, 1, 1), dt.date(2020, 3, 31)))
    plan = tracked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "ObjectHashAggregate" not in plan
    assert tracked.first().days == [dt.date(2020, 3, 6)]
