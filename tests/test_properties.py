"""Laws between operators: round trips, sums and restarts."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epistream import schemas as S
from epistream.operators import aggregates as A
from epistream.operators import enrich as E
from epistream.operators import parse as P
from epistream.operators import totals as TT
from epistream.plans import count_queries as CQ
from epistream.plans import feed_queries as FQ
from epistream.sources import snapshots as SN
from epistream.sources.feed import read_table_stream
from epistream.streaming import job as J
from epistream.streaming import sinks as SK
from epistream.plans.stream_queries import decode_messages
from tests.oracle import assert_same_frames


def test_flattening_undoes_nesting(spark, sf001):
    totals = CQ.running_totals(spark, sf001)
    docs = TT.daily_snapshots(totals).select(
        F.unix_micros("report_time").alias("doc_id"), F.col("report_time").alias("fetched_at"),
        F.col("document").alias("body"),
    )
    flat = SN.flatten_snapshot(docs)
    got = flat.select(
        F.col("country_code"), F.col("country_name"), F.col("extracted_timestamp").alias("report_time"),
        F.col("country_new_confirmed").alias("new_confirmed"), F.col("country_new_deaths").alias("new_deaths"),
        F.col("country_new_recovered").alias("new_recovered"),
        F.col("country_total_confirmed").alias("total_confirmed"),
        F.col("country_total_deaths").alias("total_deaths"),
        F.col("country_total_recovered").alias("total_recovered"),
        F.col("country_slug"),
    )
    want = totals.drop("count_id").withColumn("country_slug", F.replace(F.lower("country_name"), F.lit(" "), F.lit("-")))
    assert_same_frames(got, want)
    # The world counts attached to each row are that day's rollup.
    world = flat.select(
        F.col("extracted_timestamp").alias("report_time"),
        F.col("global_new_confirmed").alias("new_confirmed"),
        F.col("global_total_confirmed").alias("total_confirmed"),
    ).distinct()
    rollup = TT.global_rollup(totals).select("report_time", "new_confirmed", "total_confirmed")
    assert_same_frames(world, rollup)


def test_continent_sums_equal_message_sums(spark, sf001):
    rated = FQ.rated_feed(spark, sf001)
    weekly = A.continent_weekly(rated).agg(
        F.sum("continent_new_cases"), F.sum("continent_new_deaths"), F.sum("continent_new_recovered"))
    direct = rated.where(F.col("extracted_timestamp").isNotNull()).agg(
        F.sum("country_new_confirmed"), F.sum("country_new_deaths"), F.sum("country_new_recovered"))
    assert tuple(weekly.first()) == tuple(direct.first())


def test_dedup_law_on_a_feed_without_repeats(spark, sf001):
    rated = A.drop_repeated_messages(FQ.rated_feed(spark, sf001))
    assert_same_frames(A.continent_weekly(rated, dedup=True), A.continent_weekly(rated))


_names = st.text(alphabet=st.characters(blacklist_characters=",\n\r", blacklist_categories=("Cs",)),
                 max_size=12)
_counts = st.one_of(st.none(), st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1))
_times = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1970, 1, 1),
                                           max_value=dt.datetime(2100, 1, 1)).map(lambda t: t.replace(microsecond=0)))


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(*[_counts] * 6, _names, _names, *[_counts] * 6, _names, _times),
                min_size=1, max_size=40))
def test_encoding_then_parsing_gives_the_row_back(spark, rows):
    # Made-up feed rows without commas in text fields.
    feed = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                 "msg_id bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}"
                                                               for f in S.FEED_SCHEMA.fields))
    encoded = feed.select("msg_id", SN.encode_feed(feed).alias("value"))
    parsed = P.parse_feed(encoded)
    assert sorted(parsed.collect()) == sorted(feed.collect())


def test_restarted_stream_equals_batch(spark, tmp_path):
    # Made-up messages for two areas over three weeks, one re-sent.
    lines = []
    for day in range(1, 22):
        for code in ("VN", "BR"):
            lines.append(f"{day},0,0,{day},0,0,{code},{code}land,1,{day % 4},{day * 3},"
                         f"{day},{day * 10},{day},{code.lower()}land,2020-01-{day:02d}T00:00:00Z")
    lines.append(lines[5])
    log = spark.createDataFrame([(i, None, v.encode()) for i, v in enumerate(lines)], S.FEED_LOG_SCHEMA)
    source = str(tmp_path / "feed")
    topics, ckpt = str(tmp_path / "topics"), str(tmp_path / "ckpt")
    for lo, hi in [(0, 15), (15, 30), (30, len(lines))]:
        log.where((F.col("msg_id") >= lo) & (F.col("msg_id") < hi)).coalesce(1).write.mode("append").parquet(source)
        raw = read_table_stream(spark, source, "feed_log", max_files_per_trigger=1)
        J.run_until_drained(J.start_case_stream_job(raw, SK.FolderSink(topics), ckpt, J.Trigger(available_now=True)))
    rated = E.with_rates(P.parse_feed(log))
    for topic, want in [(S.TOPIC_WEEKLY, A.country_weekly(rated)), (S.TOPIC_CONTINENT, A.continent_weekly(rated)),
                        (S.TOPIC_COUNTRY, A.country_metrics(rated))]:
        got = decode_messages(SK.read_last_batch(spark, topics, topic), topic, want.schema)
        assert_same_frames(got, want)


def test_lateness_matches_a_brute_force_scan(spark):
    from epistream.operators.lateness import seen_before

    # Made-up delivery order with late and early arrivals.
    days = [10, 12, 3, 40, 41, 5, 39, 80, 1, 79, 2, 45]
    rows = [(i, dt.datetime(2020, 1, 1) + dt.timedelta(days=d)) for i, d in enumerate(days)]
    df = spark.createDataFrame(rows, "msg_id bigint, extracted_timestamp timestamp")
    got = {r.msg_id: r.seen_before for r in seen_before(df, 4).collect()}
    for i, _ in rows:
        earlier = [t for j, t in rows if j < i]
        assert got[i] == (max(earlier) if earlier else None)


def test_results_do_not_depend_on_ansi_mode_or_time_zone(spark, odd):
    from epistream.plans import report_queries as RQ

    queries = [FQ.parse_feed, FQ.feed_quarantine, FQ.country_weekly, CQ.running_totals,
               CQ.flatten_snapshot, RQ.land_country_table]
    keys = ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")
    saved = {k: spark.conf.get(k) for k in keys}
    try:
        results = []
        for ansi, zone in [("true", "UTC"), ("false", "America/Sao_Paulo")]:
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            spark.conf.set("spark.sql.session.timeZone", zone)
            # Each query pins the session to UTC itself before reading.
            results.append([sorted(map(str, q(spark, odd).collect())) for q in queries])
        assert results[0] == results[1]
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
