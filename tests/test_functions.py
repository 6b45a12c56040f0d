"""Edge cases of the column expressions and small operators."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from epistream.functions.codec import sole_json_object
from epistream import schemas as S
from epistream.functions import codec
from epistream.functions.parsing import iso_timestamp, lenient_count
from epistream.functions.rates import percentage_of, spread_growth
from epistream.functions.text import grouped_count, html_escape, slug
from epistream.operators import enrich as E
from epistream.operators import parse as P


def _one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


@pytest.mark.parametrize("token,expected", [
    ("12", 12), (" 12 ", 12), ("1.9", 1), ("-0.5", 0), ("+7", 7), ("-3", -3), ("12.0", 12),
    ("3000000000", 3000000000), ("x", None), ("", None), ("NaN", None), ("n/a", None),
    ("1e5", None), ("99999999999999999999", None), ("12\n", None), (None, None),
])
def test_lenient_count(spark, token, expected):
    assert _one_col(spark, [token]).select(lenient_count(F.col("x"))).first()[0] == expected


@pytest.mark.parametrize("token,expected", [
    ("2020-03-05T00:00:00Z", dt.datetime(2020, 3, 5)),
    ("2020-03-05", dt.datetime(2020, 3, 5)),
    ("2020-03-05 10:15:00", dt.datetime(2020, 3, 5, 10, 15)),
    ("2020-03-05T02:00:00+02:00", dt.datetime(2020, 3, 5)),
    ("2020-03-05T00:00:00.250Z", dt.datetime(2020, 3, 5, 0, 0, 0, 250000)),
    ("2020-03-05T10:15Z", dt.datetime(2020, 3, 5, 10, 15)),
    ("2020-03-05 10:15", dt.datetime(2020, 3, 5, 10, 15)),
    ("2020-03-05T10:15+01:00", dt.datetime(2020, 3, 5, 9, 15)),
    ("N/A", None), ("", None), ("2020", None), (" 2020-03-05", None), ("2020-02-30", None),
    ("Extracted_timestamp", None), (None, None),
])
def test_iso_timestamp(spark, token, expected):
    assert _one_col(spark, [token]).select(iso_timestamp(F.col("x"))).first()[0] == expected


@pytest.mark.parametrize("num,den,expected", [
    (5, 0, 0.0), (5, -1, 0.0), (None, 0, 0.0), (5, None, None), (None, 10, None), (30, 10, 300.0),
    (1, 3, 1 / 3 * 100),
])
def test_rates(spark, num, den, expected):
    df = spark.createDataFrame([(num, den)], "n bigint, d bigint")
    assert df.select(percentage_of(F.col("n"), F.col("d"))).first()[0] == expected


def test_growth_is_null_on_zero_minimum(spark):
    df = spark.createDataFrame([(10, 0), (30, 10), (-5, -10), (None, None)], "mx bigint, mn bigint")
    assert [r[0] for r in df.select(spread_growth(F.col("mx"), F.col("mn"))).collect()] == [
        None, 200.0, -50.0, None]


@pytest.mark.parametrize("code,continent", [
    ("NA", "Africa"), ("VN", "Asia"), ("US", "North America"), ("BR", "South America"),
    ("AU", "Oceania"), ("GB", "Europe"), ("XK", "Other"), ("AM", "Other"), ("us", "Other"),
    ("", "Other"), (" BR", "Other"), ("BR-00001234", "Other"), (None, "Other"),
])
def test_continent_of(spark, code, continent):
    assert _one_col(spark, [code]).select(E.continent_of(F.col("x"))).first()[0] == continent


def test_continent_dictionary_is_complete():
    codes = [c for members in S.CONTINENT_CODES.values() for c in members]
    assert len(codes) == len(set(codes)) == 176
    assert {k: len(v) for k, v in S.CONTINENT_CODES.items()} == {
        "Africa": 53, "Asia": 40, "Europe": 44, "North America": 23, "Oceania": 4, "South America": 12}


@pytest.mark.parametrize("name,expected", [
    ("Côte d'Ivoire", "côte-d'ivoire"), ("Korea (South)", "korea-(south)"),
    ("Dulliska, Lower", "dulliska,-lower"), ("UPPER Case ", "upper-case-"), ("a\tb", "a\tb"), ("ΑΣ ΒΣ", "ασ-βσ"),
])
def test_slug(spark, name, expected):
    got = _one_col(spark, [name]).select(slug(F.col("x")).alias("s"), slug(slug(F.col("x"))).alias("ss")).first()
    assert got.s == expected and got.ss == expected


def test_grouped_count_and_escape(spark):
    df = spark.createDataFrame([(1234567, "<a & 'b'>"), (None, None)], "n bigint, s string")
    rows = df.select(grouped_count(F.col("n")), html_escape(F.col("s"))).collect()
    assert rows[0][0] == "1,234,567" and rows[0][1] == "&lt;a &amp; &#x27;b&#x27;&gt;"
    assert rows[1][0] == "n/a" and rows[1][1] is None


def test_parse_feed_positional_edge_cases(spark):
    # Made-up messages: extra token, missing tokens, comma in a name, bad
    # bytes, empty text fields and a NULL value.
    good = "1,2,3,4,5,6,VN,Vietnam,7,8,9,10,11,12,vietnam,2020-01-01T00:00:00Z"
    rows = [
        (1, good.encode()),
        (2, (good + ",extra").encode()),
        (3, b"1,2,3"),
        (4, "1,2,3,4,5,6,KR,Korea, South,7,8,9,10,11,12,korea,2020-01-01".encode()),
        (5, b"1,2,3,4,5,6,VN,Viet\xffnam,7,8,9,10,11,12,vietnam,2020-01-01"),
        (6, b",,,,,,,,,,,,,,,"),
        (7, None),
    ]
    df = spark.createDataFrame([(i, None, v) for i, v in rows], S.FEED_LOG_SCHEMA)
    got = {r.msg_id: r for r in P.parse_feed(df).collect()}
    assert got[1].country_total_recovered == 12 and got[1].extracted_timestamp == dt.datetime(2020, 1, 1)
    assert got[2] == got[1].__class__(*([2] + list(got[1])[1:]))
    assert got[3].global_new_recovered == 3 and got[3].country_code is None
    assert got[4].country_name == "Korea" and got[4].country_new_deaths is None
    assert got[4].extracted_timestamp is None
    assert got[5].country_name == "Viet�nam"
    assert got[6].country_code == "" and got[6].global_new_confirmed is None
    assert all(v is None for v in list(got[7])[1:])
    reasons = {r.msg_id: r.reason for r in P.quarantined(df).collect()}
    assert reasons == {3: "field_count", 2: "field_count", 4: "field_count", 5: "not_utf8",
                       6: "bad_count", 7: "null_value"}
    assert P.clean_messages(df).count() + len(reasons) == len(rows)


def test_quarantine_order_of_checks(spark):
    base = ["1", "2", "3", "4", "5", "6", "VN", "Vietnam", "7", "8", "9", "10", "11", "12", "vietnam",
            "2020-01-01"]

    def msg(**changes):
        tokens = list(base)
        for pos, value in changes.items():
            tokens[int(pos[1:])] = value
        return ",".join(tokens).encode()

    rows = [(1, msg(p15="N/A")), (2, msg(p6=" ")), (3, msg(p0="x", p15="N/A")), (4, msg())]
    df = spark.createDataFrame([(i, None, v) for i, v in rows], S.FEED_LOG_SCHEMA)
    got = {r.msg_id: (r.reason, r.value_text) for r in P.quarantined(df).collect()}
    assert got == {1: ("bad_time", msg(p15="N/A").decode()), 2: ("no_code", msg(p6=" ").decode()),
                   3: ("bad_count", msg(p0="x", p15="N/A").decode())}


def test_weekly_message_keys_and_null_growth(spark):
    import json

    df = spark.createDataFrame(
        [("VN", "Vietnam", 2.5, 10, 1, dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 9), None)],
        S.WEEKLY_RESULTS,
    )
    value = codec.encode_result(df, S.TOPIC_WEEKLY).first().value
    decoded = json.loads(value)
    assert list(decoded) == ["Country_code", "Country_name", "window_start", "window_end",
                             "Weekly_New_Cases", "Weekly_New_Deaths", "Weekly_Death_Rate"]
    assert decoded["window_start"] == "2020-01-02 00:00:00"


@pytest.mark.parametrize("code,continent", [
    ("VN-00012345", "Asia"), ("br-00001234", "South America"), (" NA-1 ", "Africa"), ("NA", "Africa"),
    ("XK-00000001", "Other"), ("BR00001234", "Other"), ("B", "Other"), ("", "Other"), (None, "Other"),
])
def test_area_continent_of(spark, code, continent):
    assert _one_col(spark, [code]).select(E.area_continent_of(F.col("x"))).first()[0] == continent


def test_continent_from_a_dimension_table(spark):
    # A caller-supplied dimension replaces the built-in dictionary.
    dim = spark.createDataFrame([("VN", "Asia"), ("NA", "Africa")], "country_code string, continent string")
    df = spark.createDataFrame([("VN",), ("NA",), ("XK",), (None,)], "country_code string")
    got = {r.country_code: r.continent for r in E.with_continent_table(df, dim).collect()}
    assert got == {"VN": "Asia", "NA": "Africa", "XK": "Other", None: "Other"}


def test_a_result_message_is_parsed_once(spark):
    """The check that a message is one whole JSON object and its fields share one parse."""
    values = ['{"a": 1}', ' \n{"a": 1} ', '{"a": 1} {"a": 2}', '{"a": 1}, 5', "[1]", "7", '"{"', "", "{", "null", None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string").repartition(2)
    read = rows.select("i", F.explode(F.array(sole_json_object(F.col("v")))).alias("j"))
    assert read._jdf.queryExecution().optimizedPlan().toString().count("parseJson(") == 1
    assert sorted(r.i for r in read.where("j is not null").select("i").collect()) == [0, 1]
