"""Landing, audit and digest queries over the result log."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from epistream import schemas as S
from epistream.operators import report as RP
from epistream.plans import feed_queries as FQ
from epistream.plans import report_queries as Q
from epistream.plans import report_sql as SQL
from tests.oracle import assert_same_rows

CASES = [
    ("land_global_table", SQL.LAND_GLOBAL_TABLE_SQL),
    ("land_country_table", SQL.LAND_COUNTRY_TABLE_SQL),
    ("land_weekly_table", SQL.LAND_WEEKLY_TABLE_SQL),
    ("land_continent_table", SQL.LAND_CONTINENT_TABLE_SQL),
    ("land_top_countries_table", SQL.LAND_TOP_COUNTRIES_TABLE_SQL),
    ("result_table_audit", SQL.RESULT_TABLE_AUDIT_SQL),
    ("published_week_revisions", SQL.PUBLISHED_WEEK_REVISIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, scale):
    tables = f"{data_root}/{scale}"
    assert_same_rows(getattr(Q, name)(spark, tables), sql, tables)


GLOBAL = "global_new_confirmed bigint, global_new_deaths bigint, global_new_recovered bigint, " \
         "global_total_confirmed bigint, global_total_deaths bigint, global_total_recovered bigint, " \
         "extracted_timestamp timestamp"
COUNTRY = "country_code string, country_name string, country_new_deaths bigint, " \
          "country_new_confirmed bigint, country_new_recovered bigint, death_rate decimal(10,6), " \
          "recovery_rate decimal(10,6), extracted_timestamp timestamp"


def _t(day):
    return dt.datetime(2020, 1, day)


def test_daily_digest_picks_latest_world_row_and_top_three(spark):
    world = spark.createDataFrame([
        (100, 2, 40, 0, 0, 0, _t(1)),
        (950, 35, 625, 0, 0, 0, _t(3)),
        (900, 99, 99, 0, 0, 0, _t(3)),
        (None, None, None, 0, 0, 0, None),
    ], GLOBAL)
    countries = spark.createDataFrame([
        ("VN", "Vietnam", 25, 750, 575, None, None, _t(3)),
        ("VN", "Vietnam", 5, 250, 125, None, None, _t(2)),
        ("AM", "Armenia", 10, 200, 50, None, None, _t(3)),
        ("ZZ", "<Zed & Co>", 1, 250, 1, None, None, _t(2)),
        ("AM", "Armenia", 0, 0, 0, None, None, _t(1)),
        ("XX", "None", 0, None, 0, None, None, _t(1)),
    ], COUNTRY)
    rows = RP.daily_digest(world, countries).collect()
    assert len(rows) == 1
    row = rows[0]
    assert (row.report_date, row.new_cases, row.new_deaths, row.new_recoveries) == (_t(3), 950, 35, 625)
    assert [(e.country_name, e.new_cases) for e in row.top_countries] == [
        ("Vietnam", 750), ("Vietnam", 250), ("<Zed & Co>", 250)]
    assert "950" in row.html and "&lt;Zed &amp; Co&gt;: +250 new cases" in row.html
    assert "Vietnam: +750 new cases" in row.html


def test_daily_digest_without_timed_world_row_is_empty(spark):
    world = spark.createDataFrame([(1, 1, 1, 1, 1, 1, None)], GLOBAL)
    countries = spark.createDataFrame([], COUNTRY)
    assert RP.daily_digest(world, countries).count() == 0


def test_digest_null_counts_print_na_and_thousands(spark):
    world = spark.createDataFrame([(1234567, None, 0, 0, 0, 0, _t(5))], GLOBAL)
    countries = spark.createDataFrame([], COUNTRY)
    row = RP.daily_digest(world, countries).collect()[0]
    assert "1,234,567" in row.html and "n/a" in row.html
    assert row.top_countries == []


def test_digest_per_date_ranks_within_each_date(spark):
    world = spark.createDataFrame([
        (10, 1, 1, 0, 0, 0, _t(1)), (20, 2, 2, 0, 0, 0, _t(2)), (30, 3, 3, 0, 0, 0, _t(2)),
    ], GLOBAL)
    countries = spark.createDataFrame([
        ("B", "Bee", 0, 5, 0, None, None, _t(1)),
        ("A", "Ay", 0, 5, 0, None, None, _t(1)),
        ("C", "Cee", 0, 9, 0, None, None, _t(1)),
        ("D", "Dee", 0, 1, 0, None, None, _t(1)),
        ("E", "Ee", 0, 7, 0, None, None, _t(4)),
    ], COUNTRY)
    got = {r.report_date: r for r in RP.digest_per_date(world, countries).collect()}
    assert set(got) == {_t(1), _t(2)}
    assert [e.country_name for e in got[_t(1)].top_countries] == ["Cee", "Ay", "Bee"]
    assert got[_t(2)].new_cases == 30 and got[_t(2)].top_countries == []


def test_daily_report_job_stores_digest_and_mails(spark, sf001, tmp_path):
    mailed = []
    log = Q.result_log(spark, sf001)
    audit, digest = Q.run_daily_report(spark, log, str(tmp_path / "tables"), mail=mailed.append,
                                       database="report_job_test")
    first_counts = sorted(audit.collect())
    assert len(first_counts) == 5
    rows = digest.collect()
    assert len(rows) == 1 and mailed == [rows[0].html]
    # A second run replaces the tables instead of appending to them.
    audit2, _ = Q.run_daily_report(spark, log, str(tmp_path / "tables"), database="report_job_test")
    assert first_counts == sorted(audit2.collect())


def test_landing_replaces_tables_and_accounts_for_dropped_messages(spark, tmp_path):
    # Made-up messages: only the first and the last hold exactly one JSON object.
    row = '{"Global_new_confirmed":5,"Extracted_timestamp":"2020-01-02 00:00:00"}'
    values = [row, None, "", row + " x", row + row, row + "]", "[" + row + "]", row[:-1], "5", f" {row}\n"]
    log = spark.createDataFrame(
        [(i, S.TOPIC_GLOBAL, 0, v) for i, v in enumerate(values)] + [(99, "another_topic", 0, "x")],
        "msg_id long, topic string, batch_id long, value string")
    runs = [Q.land_result_tables(spark, log, str(tmp_path), database="landing_test").collect() for _ in range(2)]
    assert sorted(runs[0]) == sorted(runs[1])
    counts = {r.table_name: tuple(r)[1:] for r in runs[0]}
    assert counts.pop("global_results") == (10, 8, 1)
    assert len(counts) == 4 and set(counts.values()) == {(0, 0, 0)}
    assert spark.table("landing_test.global_results").count() == 1


def test_feed_to_report_runs_twice_with_the_same_outcome(spark, sf0001):
    first, second = (Q.feed_to_report_job(spark, sf0001).collect() for _ in range(2))
    assert first == second and len(first) == 1
    counts = {e.table_name: e.record_count for e in first[0].table_counts}
    assert list(counts) == [label for _, _, label in S.RESULT_TABLES.values()]
    assert counts["Weekly Metrics"] == FQ.country_weekly(spark, sf0001).count()
    assert counts["Top Countries Metrics"] == 10
