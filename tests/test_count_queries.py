"""Daily-count, summary-document and snapshot queries."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from epistream.operators import totals as TT
from epistream.plans import count_queries as Q
from epistream.plans import count_sql as SQL
from epistream.sources import snapshots as SN
from epistream.operators import parse as P
from tests.oracle import assert_same_rows

CASES = [
    ("running_totals", SQL.RUNNING_TOTALS_SQL),
    ("global_rollup", SQL.GLOBAL_ROLLUP_SQL),
    ("country_slug", SQL.COUNTRY_SLUG_SQL),
    ("flatten_snapshot", SQL.FLATTEN_SNAPSHOT_SQL),
    ("snapshot_feed_job", SQL.SNAPSHOT_FEED_JOB_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, scale):
    tables = f"{data_root}/{scale}"
    assert_same_rows(getattr(Q, name)(spark, tables), sql, tables)


def _iso(ts):
    return ts.strftime("%Y-%m-%dT%H:%M:%SZ")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_documents_hold_that_days_rows_and_sums(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    totals = {}
    for r in Q.running_totals(spark, tables).collect():
        totals.setdefault(r.report_time, []).append(r)
    rollup = {r.report_time: r for r in Q.global_rollup(spark, tables).collect()}
    docs = Q.daily_counts_to_snapshots(spark, tables).collect()
    assert {d.report_time for d in docs} == set(totals)
    for d in docs:
        doc = json.loads(d.document)
        rows = sorted(totals[d.report_time], key=lambda r: (r.country_code, r.country_name))
        assert [e["CountryCode"] for e in doc["Countries"]] == [r.country_code for r in rows]
        for e, r in zip(doc["Countries"], rows):
            assert e["Country"] == r.country_name
            assert e["Slug"] == r.country_name.lower().replace(" ", "-")
            assert (e["NewConfirmed"], e["TotalConfirmed"]) == (r.new_confirmed, r.total_confirmed)
            assert (e["NewDeaths"], e["TotalDeaths"]) == (r.new_deaths, r.total_deaths)
            assert (e["NewRecovered"], e["TotalRecovered"]) == (r.new_recovered, r.total_recovered)
            assert e["Date"] == _iso(r.report_time)
        g, w = doc["Global"], rollup[d.report_time]
        assert (g["NewConfirmed"], g["NewDeaths"], g["NewRecovered"]) == (
            w.new_confirmed, w.new_deaths, w.new_recovered)
        assert (g["TotalConfirmed"], g["TotalDeaths"], g["TotalRecovered"]) == (
            w.total_confirmed, w.total_deaths, w.total_recovered)
        assert g["Date"] == _iso(d.report_time)


def test_current_summary_takes_each_areas_latest_row(spark, sf001):
    totals = Q.running_totals(spark, sf001).collect()
    latest = {}
    for r in totals:
        if r.country_code not in latest or r.report_time > latest[r.country_code].report_time:
            latest[r.country_code] = r
    rows = Q.current_summary(spark, sf001).collect()
    assert len(rows) == 1
    doc = json.loads(rows[0].document)
    assert rows[0].as_of == max(r.report_time for r in totals)
    assert [e["CountryCode"] for e in doc["Countries"]] == sorted(latest)
    assert doc["Global"]["TotalConfirmed"] == sum(r.total_confirmed for r in latest.values())
    assert doc["Global"]["Date"] == _iso(rows[0].as_of)


def test_current_summary_of_nothing_is_no_row(spark):
    daily = spark.createDataFrame([], "count_id bigint, country_code string, country_name string, "
                                  "report_time timestamp, new_confirmed bigint, new_deaths bigint, "
                                  "new_recovered bigint, loaded_at timestamp")
    balances = spark.createDataFrame([], "country_code string, total_confirmed bigint, "
                                     "total_deaths bigint, total_recovered bigint, as_of timestamp")
    assert TT.current_summary(TT.running_totals(daily, balances)).count() == 0


def test_running_totals_from_opening_balance(spark):
    # A worked example: a balance of 900/18/460 then three days of counts.
    def t(day):
        return dt.datetime(2020, 1, day)

    daily = spark.createDataFrame([
        (1, "VN", "Vietnam", t(1), 100, 2, 40, t(2)),
        (2, "VN", "Vietnam", t(2), 250, 5, 125, t(3)),
        (3, "VN", "Vietnam", t(2), 999, 9, 9, t(2)),      # older load of day 2 loses
        (4, "VN", "Vietnam", t(3), None, 25, 575, t(4)),  # NULL count adds 0
        (5, "vn", "vietnam", t(1), 7, 0, 0, t(2)),        # another area: case matters
        (6, "VN", "Vietnam", None, 5, 5, 5, t(5)),        # no day: dropped
    ], "count_id bigint, country_code string, country_name string, report_time timestamp, "
       "new_confirmed bigint, new_deaths bigint, new_recovered bigint, loaded_at timestamp")
    balances = spark.createDataFrame([("VN", 900, 18, None, t(1))],
                                     "country_code string, total_confirmed bigint, total_deaths bigint, "
                                     "total_recovered bigint, as_of timestamp")
    got = {(r.country_code, r.report_time.day): (r.count_id, r.total_confirmed, r.total_deaths, r.total_recovered)
           for r in TT.running_totals(daily, balances).collect()}
    assert got == {
        ("VN", 1): (1, 1000, 20, 40),
        ("VN", 2): (2, 1250, 25, 165),
        ("VN", 3): (4, 1250, 50, 740),
        ("vn", 1): (5, 7, 0, 0),
    }


def test_snapshot_messages_parse_back_to_flattened_rows(spark, sf001):
    flat = Q.flatten_snapshot(spark, sf001)
    encoded = Q.snapshot_feed_job(spark, sf001)
    parsed = P.parse_feed(encoded.withColumnRenamed("doc_id", "msg_id"), keep=("msg_id", "entry_pos"))
    names = [c for c in flat.columns if c not in ("doc_id", "entry_pos", "fetched_at")]
    no_comma = (~flat.country_name.contains(",")) & (~flat.country_code.contains(",")) \
        & (~flat.country_slug.contains(","))
    want = flat.where(no_comma).select(flat.doc_id.alias("msg_id"), "entry_pos", *names)
    got = parsed.join(want.select("msg_id", "entry_pos"), ["msg_id", "entry_pos"]).select(want.columns)
    assert sorted(got.collect()) == sorted(want.collect())


def test_flatten_edge_documents(spark):
    # Made-up documents covering the not-ready reply, cut-off text and odd elements.
    docs = [
        (1, '{"message": "Data not ready. Please wait."}'),
        (2, '{"Global": {"NewConfirmed": 5}, "Countries": [{"Country": "A'),
        (3, '{"Global": {"NewConfirmed": 5, "TotalConfirmed": "7"}, "Countries": ['
            '{"Country": "C\\u00f4te", "CountryCode": "CI", "NewConfirmed": "12", "NewDeaths": 1.5,'
            ' "TotalDeaths": null, "Date": "2020-03-05T00:00:00Z"}, null,'
            ' {"Country": "X", "CountryCode": "XK", "NewConfirmed": 3}]}'),
    ]
    df = spark.createDataFrame([(i, dt.datetime(2020, 1, 1), b) for i, b in docs],
                               "doc_id bigint, fetched_at timestamp, body string")
    rows = SN.flatten_snapshot(df).orderBy("doc_id", "entry_pos").collect()
    assert [(r.doc_id, r.entry_pos) for r in rows] == [(3, 0), (3, 2)]
    first, last = rows
    assert first.country_name == "Côte" and first.country_new_confirmed is None
    assert first.country_new_deaths is None and first.global_new_confirmed == 5
    assert first.global_total_confirmed is None
    assert first.extracted_timestamp == dt.datetime(2020, 3, 5)
    assert last.country_new_confirmed == 3 and last.extracted_timestamp is None


def test_snapshot_files_read_whole_and_flatten(spark, sf001, tmp_path):
    # Each stored body becomes one multi-line JSON file; reading the folder
    # back gives the same flattened rows (documents keyed by file).
    docs = Q.snapshot_docs(spark, sf001).orderBy("doc_id").limit(5).collect()
    folder = tmp_path / "docs"
    folder.mkdir()
    for d in docs:
        (folder / f"doc-{d.doc_id:05d}.json").write_text(d.body, encoding="utf-8")
    from_files = SN.flatten_snapshot(SN.read_snapshot_files(spark, str(folder)))
    from_table = SN.flatten_snapshot(
        spark.createDataFrame(docs, Q.snapshot_docs(spark, sf001).schema))
    cols = [c for c in from_table.columns if c not in ("doc_id", "fetched_at")]
    assert sorted(from_files.select(cols).collect()) == sorted(from_table.select(cols).collect())
    assert from_files.select("doc_id").distinct().count() == from_table.select("doc_id").distinct().count()


def test_published_daily_documents_read_back_one_per_file(spark, sf001, tmp_path):
    docs = Q.daily_counts_to_snapshots(spark, sf001)
    version = SN.publish_snapshots(docs, str(tmp_path / "snapshots"))
    files = list((tmp_path / "snapshots").glob("v-*/snapshot_at=*/part-*"))
    assert len(files) == docs.count()
    back = SN.flatten_snapshot(SN.read_snapshot_files(spark, version))
    totals = Q.running_totals(spark, sf001)
    assert back.count() == totals.count()
    assert sorted(r.country_total_confirmed for r in back.collect()) == sorted(
        r.total_confirmed for r in totals.collect())


def test_published_feed_messages_parse_like_the_documents(spark, sf001, tmp_path):
    messages = Q.snapshot_feed_job(spark, sf001)
    folder = str(tmp_path / "feed")
    back = spark.read.parquet(SN.publish_feed_messages(messages, folder))
    assert back.count() == messages.count()
    parsed = P.parse_feed(back.withColumnRenamed("doc_id", "msg_id"), keep=("msg_id", "entry_pos"))
    flat = Q.flatten_snapshot(spark, sf001)
    # Rows whose text fields hold no comma parse back to the flattened values.
    clean = "NOT (coalesce(country_name, '') LIKE '%,%' OR coalesce(country_code, '') LIKE '%,%'" \
            " OR coalesce(country_slug, '') LIKE '%,%')"
    want = flat.where(clean).select(F.col("doc_id").alias("msg_id"), "entry_pos", "country_new_confirmed",
                                    "extracted_timestamp")
    got = parsed.join(want.select("msg_id", "entry_pos"), ["msg_id", "entry_pos"]).select(want.columns)
    assert sorted(got.collect()) == sorted(want.collect())


def test_documents_without_rows_are_set_aside_with_a_reason(spark, tmp_path):
    # Made-up bodies, each with the reason it should get.
    bodies = {
        '{"Countries": [{"CountryCode": "AM"}]}': None,
        ' {"Global": 5, "Countries": [null, {}]}\n': None,
        '{"Countries": [{"CountryCode": "AM"}]} x': "not_json",
        '{"Countries": [{"CountryCode": "AM"}]}]': "not_json",
        '{"Countries": [{"CountryCode": "AM"': "not_json",
        '[{"Countries": [1]}]': "not_json",
        "": "not_json",
        '{"message": "Data not ready. Please wait."}': "not_ready",
        '{"message": "x", "Countries": null}': "no_countries",
        '{"countries": [1]}': "no_countries",
        '{"Countries": {"a": 1}}': "no_countries",
        '{"Countries": []}': "no_elements",
        '{"Countries": [null, null]}': "no_elements",
    }
    docs = spark.createDataFrame(
        [(i, dt.datetime(2020, 1, 1), body) for i, body in enumerate(bodies)],
        "doc_id long, fetched_at timestamp, body string")
    clean, aside = SN.split_snapshots(docs, str(tmp_path))
    got = {r.doc_id: r.reason for r in spark.read.parquet(aside).collect()}
    assert got == {i: reason for i, reason in enumerate(bodies.values()) if reason}
    assert {r.doc_id for r in SN.flatten_snapshot(docs).collect()} == {0, 1}
    assert sorted(spark.read.parquet(clean).collect()) == sorted(docs.where("doc_id < 2").collect())


def test_daily_feed_messages_parse_back_to_the_totals(spark, sf001):
    messages = Q.daily_counts_to_feed_job(spark, sf001).where("size(split(value, ',')) = 16")
    parsed = P.parse_feed(messages, keep=("report_time",))
    totals = Q.running_totals(spark, sf001).where("country_name not like '%,%'")
    got = parsed.selectExpr("country_code", "report_time", "country_new_confirmed", "country_total_recovered")
    want = totals.select("country_code", "report_time", "new_confirmed", "total_recovered")
    assert set(map(tuple, got.collect())) == set(map(tuple, want.collect()))
    world = parsed.selectExpr("extracted_timestamp", "global_new_confirmed", "global_total_deaths").distinct()
    rollup = Q.global_rollup(spark, sf001).select("report_time", "new_confirmed", "total_deaths")
    assert set(map(tuple, world.collect())) <= set(map(tuple, rollup.collect()))
