"""Streams equal batch over several micro-batches; late data; per-area state."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epistream import schemas as S
from epistream.functions.codec import encode_result
from epistream.operators import aggregates as A
from epistream.operators import enrich as E
from epistream.operators import parse as P
from epistream.operators import ranking as R
from epistream.operators import totals as TT
from epistream.plans import feed_queries as FQ
from epistream.plans import stream_queries as SQ
from epistream.plans.stream_queries import decode_messages
from epistream.sources.feed import read_table_stream
from epistream.streaming import job as J
from epistream.streaming import sinks as SK
from epistream.streaming import state as ST
from tests.oracle import assert_same_frames

# A small made-up feed: a week boundary, an unmapped country, zero
# denominators and one repeated message (the last line).
GOLDEN = [
    "100,2,40,1000,20,500,VN,Vietnam,2,40,100,20,1000,500,vietnam,2020-01-01T00:00:00Z",
    "100,2,40,1000,20,500,AM,Armenia,0,0,0,0,0,0,armenia,2020-01-01T00:00:00Z",
    "250,5,125,1250,25,625,VN,Vietnam,5,125,250,25,1250,625,vietnam,2020-01-02T00:00:00Z",
    "250,5,125,1250,25,625,AM,Armenia,0,0,0,0,0,0,armenia,2020-01-02T00:00:00Z",
    "950,35,625,2200,60,1250,VN,Vietnam,25,575,750,50,2000,1200,vietnam,2020-01-03T00:00:00Z",
    "950,35,625,2200,60,1250,AM,Armenia,10,50,200,10,200,50,armenia,2020-01-03T00:00:00Z",
    "950,35,625,2200,60,1250,VN,Vietnam,25,575,750,50,2000,1200,vietnam,2020-01-03T00:00:00Z",
]


def _log(spark, lines, first_id=0):
    rows = [(first_id + i, dt.datetime(2020, 1, 5), line.encode()) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, S.FEED_LOG_SCHEMA)


def _write_batches(spark, path, batches):
    first = 0
    for lines in batches:
        _log(spark, lines, first).coalesce(1).write.mode("append").parquet(path)
        first += len(lines)


def _rated(spark, lines):
    return E.with_rates(P.parse_feed(_log(spark, lines)))


def test_golden_continent_and_country_weeks(spark):
    rated = _rated(spark, GOLDEN)
    got = {(r.continent, r.window_start.day): r for r in A.continent_weekly(rated).collect()}
    asia = got[("Asia", 2)]
    assert (asia.continent_new_cases, asia.continent_new_deaths, asia.continent_new_recovered) == (1750, 55, 1275)
    assert asia.avg_death_rate == pytest.approx(2.333333, abs=1e-6)
    assert asia.avg_recovery_rate == pytest.approx(56.666667, abs=1e-6)
    assert got[("Asia", 26)].continent_new_cases == 100
    assert got[("Other", 26)].avg_death_rate == 0.0
    assert got[("Other", 2)].avg_recovery_rate == pytest.approx(12.5)
    weekly = {(r.country_code, r.window_start.day): r for r in A.country_weekly(rated).collect()}
    assert weekly[("VN", 2)].weekly_growth_rate == pytest.approx(200.0)
    assert weekly[("VN", 26)].weekly_growth_rate == 0.0
    assert weekly[("AM", 2)].weekly_growth_rate is None
    assert weekly[("AM", 26)].weekly_growth_rate is None
    top = R.top_countries(A.country_monthly(rated)).collect()
    assert [(r.country_code, r.total_cases, r.total_deaths) for r in top] == [("VN", 1850, 57), ("AM", 200, 10)]
    assert top[0].window_start == dt.datetime(2019, 12, 10)
    assert top[1].average_death_rate == pytest.approx(1.666667, abs=1e-6)
    assert A.country_metrics(rated).count() == 6 and A.global_metrics(rated).count() == 3


def test_five_streams_over_micro_batches_equal_batch(spark, tmp_path):
    source = str(tmp_path / "feed")
    batches = [GOLDEN[:2], GOLDEN[2:4], GOLDEN[4:]]
    _write_batches(spark, source, batches)
    raw = read_table_stream(spark, source, "feed_log", max_files_per_trigger=1)
    queries = J.start_case_stream_job(
        raw, SK.FolderSink(str(tmp_path / "topics")), str(tmp_path / "ckpt"), J.Trigger(available_now=True)
    )
    J.run_until_drained(queries)
    rated = _rated(spark, GOLDEN)
    batch = {
        S.TOPIC_COUNTRY: A.country_metrics(rated),
        S.TOPIC_GLOBAL: A.global_metrics(rated),
        S.TOPIC_CONTINENT: A.continent_weekly(rated),
        S.TOPIC_WEEKLY: A.country_weekly(rated),
        S.TOPIC_TOP: R.top_countries(A.country_monthly(rated)),
    }
    for topic, want in batch.items():
        messages = SK.read_last_batch(spark, str(tmp_path / "topics"), topic)
        assert_same_frames(decode_messages(messages, topic, want.schema), want)
    # Every batch republished the whole result so far.
    log = SK.read_result_log(spark, str(tmp_path / "topics"), [S.TOPIC_GLOBAL])
    assert sorted({r.batch_id for r in log.collect()}) == [0, 1, 2]


def _late_lines():
    # Four made-up messages: (day, new cases) sent one per micro-batch; the
    # last arrives two months after its week.
    rows = [("2020-01-02", 1), ("2020-03-01", 10), ("2020-03-02", 100), ("2020-01-03", 1000)]
    return [[f"0,0,0,0,0,0,VN,Vietnam,0,0,{n},0,{n},0,vietnam,{day}T00:00:00Z"] for day, n in rows]


@pytest.mark.parametrize("mode,expected", [("complete", 1001), ("update", 1)])
def test_late_message_counts_only_in_complete_mode(spark, tmp_path, mode, expected):
    source = str(tmp_path / "feed")
    _write_batches(spark, source, _late_lines())
    rated = J.rated_stream(read_table_stream(spark, source, "feed_log", max_files_per_trigger=1))
    stream = ST.weekly_update_stream(rated) if mode == "update" else J.country_weekly_stream(rated)
    sink = SK.FolderSink(str(tmp_path / "topics"))
    query = sink.start(encode_result(stream, S.TOPIC_WEEKLY), S.TOPIC_WEEKLY, str(tmp_path / "ckpt"),
                       mode, J.Trigger(available_now=True))
    J.run_until_drained([query])
    schema = A.country_weekly(_rated(spark, [lines[0] for lines in _late_lines()])).schema
    topics = str(tmp_path / "topics")
    # Complete mode: the last batch is the whole result. Update mode: every
    # batch carries the weeks it changed, so read them all.
    messages = SK.read_last_batch(spark, topics, S.TOPIC_WEEKLY) if mode == "complete" \
        else SK.read_topic(spark, topics, S.TOPIC_WEEKLY)
    rows = decode_messages(messages, S.TOPIC_WEEKLY, schema).collect()
    week = [r for r in rows if r.window_start == dt.datetime(2020, 1, 2)]
    assert max(r.weekly_new_cases for r in week) == expected


DAILY = "count_id bigint, country_code string, country_name string, report_time timestamp, " \
        "new_confirmed bigint, new_deaths bigint, new_recovered bigint, loaded_at timestamp"


def test_per_area_state_equals_batch_running_totals(spark, tmp_path):
    def t(day):
        return dt.datetime(2020, 1, day)

    # Made-up daily counts delivered in four micro-batches, with a reload
    # of day 2 inside the second and late first days in the last.
    batches = [
        [(1, "VN", "Vietnam", t(1), 100, 2, 40, t(2)), (2, "AM", "Armenia", t(1), 5, None, 1, t(2))],
        [(3, "VN", "Vietnam", t(2), 999, 9, 9, t(3)), (4, "VN", "Vietnam", t(2), 250, 5, 125, t(4)),
         (5, "AM", "Armenia", t(2), 7, 1, 1, t(3))],
        [(6, "VN", "Vietnam", t(3), None, 25, 575, t(5)), (7, "XK", "Kosovo", t(3), 3, 0, 0, t(5))],
        [(8, "AM", "Armenia", t(1), 50, 1, 1, t(9)), (9, "XK", "Kosovo", t(1), 2**60 + 1, None, 1, t(9))],
    ]
    source = str(tmp_path / "daily")
    for rows in batches:
        spark.createDataFrame(rows, DAILY).coalesce(1).write.mode("append").parquet(source)
    balances = spark.createDataFrame([("VN", 900, 18, 460, t(1))], S.OPENING_BALANCES_SCHEMA)
    daily_stream = read_table_stream(spark, source, "daily_counts", max_files_per_trigger=1)
    with ST.map_state(spark):
        query = SK.FolderSink(str(tmp_path / "out")).start(
            ST.running_totals_stream(daily_stream, balances), "totals", str(tmp_path / "ckpt"),
            "append", J.Trigger(available_now=True),
        )
        J.run_until_drained([query])
    last = SK.read_last_batch(spark, str(tmp_path / "out"), "totals", spark.createDataFrame([], ST.TOTALS_SCHEMA).schema)
    # The last batch brings late first days: it emits these areas' days and no other's.
    assert {(r.country_code, r.report_time.day) for r in last.collect()} == {("AM", 1), ("AM", 2), ("XK", 1), ("XK", 3)}
    got = ST.latest_totals(SK.read_batches(spark, str(tmp_path / "out"), "totals"))
    all_rows = spark.createDataFrame([r for b in batches for r in b], DAILY)
    want = TT.running_totals(all_rows, balances)
    assert_same_frames(got, want)


def test_landed_feed_drives_the_five_streams(spark, tmp_path):
    from epistream.sources.landing import with_event_date

    source = str(tmp_path / "feed")
    _write_batches(spark, source, [GOLDEN[:3], GOLDEN[3:]])
    raw = read_table_stream(spark, source, "feed_log", max_files_per_trigger=1)
    landed = str(tmp_path / "landed")
    J.run_until_drained([J.start_feed_landing(raw, landed, str(tmp_path / "ckpt-land"),
                                              J.Trigger(available_now=True))])
    schema = with_event_date(_rated(spark, GOLDEN)).schema
    rated = J.landed_feed_stream(spark, landed, schema)
    queries = J.start_case_stream_job(None, SK.FolderSink(str(tmp_path / "topics")), str(tmp_path / "ckpt"),
                                      J.Trigger(available_now=True), rated=rated)
    J.run_until_drained(queries)
    want = A.country_weekly(_rated(spark, GOLDEN))
    messages = SK.read_last_batch(spark, str(tmp_path / "topics"), S.TOPIC_WEEKLY)
    assert_same_frames(decode_messages(messages, S.TOPIC_WEEKLY, want.schema), want)
    assert spark.read.parquet(landed).count() == len(GOLDEN)


def test_rocksdb_state_store_runs_the_weekly_stream(spark, tmp_path):
    from epistream.session import ROCKSDB_PROVIDER

    source = str(tmp_path / "feed")
    _write_batches(spark, source, [GOLDEN[:4], GOLDEN[4:]])
    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, ROCKSDB_PROVIDER)
    try:
        raw = read_table_stream(spark, source, "feed_log", max_files_per_trigger=1)
        queries = J.start_case_stream_job(raw, SK.FolderSink(str(tmp_path / "topics")), str(tmp_path / "ckpt"),
                                          J.Trigger(available_now=True), topics=[S.TOPIC_WEEKLY])
        J.run_until_drained(queries)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
    want = A.country_weekly(_rated(spark, GOLDEN))
    messages = SK.read_last_batch(spark, str(tmp_path / "topics"), S.TOPIC_WEEKLY)
    assert_same_frames(decode_messages(messages, S.TOPIC_WEEKLY, want.schema), want)


def test_top_countries_ranked_from_update_mode_merges(spark, tmp_path):
    source = str(tmp_path / "feed")
    _write_batches(spark, source, [GOLDEN[:2], GOLDEN[2:4], GOLDEN[4:]])
    rated = J.rated_stream(read_table_stream(spark, source, "feed_log", max_files_per_trigger=1))
    sink = ST.MonthlyMergeSink(str(tmp_path / "merge"))
    query = sink.start(ST.monthly_update_stream(rated), str(tmp_path / "ckpt"), J.Trigger(available_now=True))
    J.run_until_drained([query])
    want = R.top_countries(A.country_monthly(_rated(spark, GOLDEN)))
    assert_same_frames(sink.ranking(spark), want)


def test_weekly_messages_decode_back_to_the_weekly_rows(spark, sf001):
    from epistream.plans import feed_queries as FQ

    messages = FQ.encode_weekly_messages(spark, sf001)
    weekly = FQ.country_weekly(spark, sf001)
    decoded = decode_messages(messages.select("value"), S.TOPIC_WEEKLY, weekly.schema)
    assert_same_frames(decoded, weekly)
    keys = messages.select("country_code", "country_name", "window_start")
    assert_same_frames(keys, weekly.select("country_code", "country_name", "window_start"))


def test_bounded_distinct_drops_only_late_repeats(spark, tmp_path):
    # Made-up messages: three days in order, a repeat inside the delay, then
    # a jump of two months. Late input is judged against the watermark of the
    # previous batch, so two batches later a repeat of the first day and a
    # new observation of an early January day fall behind it.
    day = "0,0,0,0,0,0,VN,Vietnam,1,1,{n},5,{n},5,vietnam,{d}T00:00:00Z"
    batches = [
        [day.format(n=1, d="2020-01-01"), day.format(n=2, d="2020-01-02")],
        [day.format(n=3, d="2020-01-03"), day.format(n=2, d="2020-01-02")],
        [day.format(n=9, d="2020-03-15")],
        [day.format(n=4, d="2020-03-14")],
        [day.format(n=1, d="2020-01-01"), day.format(n=7, d="2020-01-05")],
    ]
    source = str(tmp_path / "feed")
    _write_batches(spark, source, batches)
    rated = J.rated_stream(read_table_stream(spark, source, "feed_log", max_files_per_trigger=1))
    stream = encode_result(ST.bounded_country_metrics(rated), S.TOPIC_COUNTRY)
    query = SK.FolderSink(str(tmp_path / "topics")).start(
        stream, S.TOPIC_COUNTRY, str(tmp_path / "ckpt"), "append", J.Trigger(available_now=True))
    J.run_until_drained([query])
    schema = A.country_metrics(_rated(spark, GOLDEN)).schema
    got = decode_messages(SK.read_topic(spark, str(tmp_path / "topics"), S.TOPIC_COUNTRY), S.TOPIC_COUNTRY, schema)
    cases = sorted(r.country_new_confirmed for r in got.collect())
    # Each distinct observation once; both late rows are dropped (the new
    # one too, which the complete-mode distinct would still count).
    assert cases == [1, 2, 3, 4, 9]


def test_feed_to_daily_report_end_to_end(spark, tmp_path):
    from epistream.plans import report_queries as RQ

    source = str(tmp_path / "feed")
    _write_batches(spark, source, [GOLDEN[:3], GOLDEN[3:]])
    raw = read_table_stream(spark, source, "feed_log", max_files_per_trigger=1)
    topics = str(tmp_path / "topics")
    J.run_until_drained(J.start_case_stream_job(raw, SK.FolderSink(topics), str(tmp_path / "ckpt"),
                                                J.Trigger(available_now=True)))
    log = SK.read_result_log(spark, topics)
    mailed = []
    audit, digest = RQ.run_daily_report(spark, log, str(tmp_path / "tables"), mail=mailed.append,
                                        database="end_to_end")
    counts = {r.table_name: r.record_count for r in audit.collect()}
    assert counts == {"Global Metrics": 3, "Country Metrics": 6, "Top Countries Metrics": 2,
                      "Weekly Metrics": 4, "Continent Metrics": 4}
    row = digest.collect()[0]
    assert (row.report_date, row.new_cases, row.new_deaths, row.new_recoveries) == (
        dt.datetime(2020, 1, 3), 950, 35, 625)
    assert [(e.country_name, e.new_cases) for e in row.top_countries] == [
        ("Vietnam", 750), ("Vietnam", 250), ("Armenia", 200)]
    assert mailed and "Vietnam: +750 new cases" in mailed[0]


def test_text_files_feed_the_stream_job(spark, tmp_path):
    from epistream.sources.feed import text_feed_stream

    folder = tmp_path / "lines"
    folder.mkdir()
    (folder / "part-1.txt").write_text("\n".join(GOLDEN[:4]) + "\n", encoding="utf-8")
    (folder / "part-2.txt").write_text("\n".join(GOLDEN[4:]) + "\n", encoding="utf-8")
    raw = text_feed_stream(spark, str(folder), max_files_per_trigger=1)
    topics = str(tmp_path / "topics")
    J.run_until_drained(J.start_case_stream_job(raw, SK.FolderSink(topics), str(tmp_path / "ckpt"),
                                                J.Trigger(available_now=True), topics=[S.TOPIC_WEEKLY]))
    want = A.country_weekly(_rated(spark, GOLDEN))
    assert_same_frames(decode_messages(SK.read_last_batch(spark, topics, S.TOPIC_WEEKLY), S.TOPIC_WEEKLY,
                                       want.schema), want)


def test_weekly_messages_published_as_a_topic_version(spark, tmp_path):
    from epistream.sources.versions import latest_version

    rated = _rated(spark, GOLDEN)
    messages = encode_result(A.country_weekly(rated), S.TOPIC_WEEKLY)
    version = SK.publish_to_folder(messages, str(tmp_path / "topics"), S.TOPIC_WEEKLY)
    assert latest_version(spark, str(tmp_path / "topics" / S.TOPIC_WEEKLY)) == version
    want = A.country_weekly(rated)
    assert_same_frames(decode_messages(spark.read.parquet(version), S.TOPIC_WEEKLY, want.schema), want)


def test_restarted_job_equals_one_batch(spark, odd):
    root = SQ.run_with_restarts(spark, odd, slices=3)
    for topic, query in {
        S.TOPIC_COUNTRY: FQ.country_metrics, S.TOPIC_GLOBAL: FQ.global_metrics,
        S.TOPIC_CONTINENT: FQ.continent_weekly, S.TOPIC_WEEKLY: FQ.country_weekly, S.TOPIC_TOP: FQ.top_countries,
    }.items():
        want = query(spark, odd)
        assert_same_frames(SK.read_last_batch(spark, root, topic, want.schema), want)


def test_watermark_queries_drop_late_messages_only(spark, sf0001):
    weeks = SQ.stream_weekly_update_mode(spark, sf0001)
    every = FQ.country_weekly(spark, sf0001)
    assert 0 < weeks.count() <= every.count()
    total = F.sum("weekly_new_cases")
    assert weeks.agg(total).first()[0] < every.agg(total).first()[0]

    seen = SQ.stream_bounded_distinct(spark, sf0001)
    observed = FQ.country_metrics(spark, sf0001).select(*seen.columns)
    assert seen.count() == seen.distinct().count() < observed.count()
    assert seen.exceptAll(observed).isEmpty()
    untimed = "extracted_timestamp is null"
    assert seen.where(untimed).count() == observed.where(untimed).count() > 0
