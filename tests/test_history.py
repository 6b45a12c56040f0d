"""Repaired messages and the history built from them, against plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from epistream import schemas as S
from epistream.operators import history as H
from epistream.operators.enrich import continent_of
from epistream.plans import feed_queries as FQ
from epistream.sources.feed import read_table
from pyspark.sql import functions as F

COUNT = re.compile(r" *([+-]?[0-9]+)(\.[0-9]*)? *")
EPOCH = dt.datetime(1970, 1, 1)


def count(token):
    found = COUNT.fullmatch(token)
    return int(found[1]) if found and -2**63 <= int(found[1]) < 2**63 else None


def time(token):
    if not re.fullmatch(r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?", token, re.ASCII):
        return None
    try:
        found = dt.datetime.fromisoformat(token)
    except ValueError:
        return None
    return found.astimezone(dt.timezone.utc).replace(tzinfo=None) if found.tzinfo else found


def readings(tokens):
    for name in range(1, len(tokens)):
        for slug in range(1, len(tokens) - 13 - name):
            texts = [*tokens[:7], ",".join(tokens[7:7 + name]), *tokens[7 + name:13 + name],
                     ",".join(tokens[13 + name:13 + name + slug]), tokens[13 + name + slug]]
            fields = [{S.COUNT: count, S.TIME: time}.get(kind, str)(t) for t, (_, kind) in zip(texts, S.FEED_FIELDS)]
            if all(f is not None for f in fields):
                yield fields


# Made up: names and slugs with commas, digits between them, and a second time.
SHIFTED = [
    "1,2,3,4,5,6,XX-1,Ostel, North,0,3,8,2,9,4,ostel,-north,2021-04-13T00:00:00Z",
    "1,2,3,4,5,6,XX-1,A,1,2,3,4,5,6,7,a,2021-04-13",
    "1,2,3,4,5,6,XX-1,A,1,2,3,4,5,6,a,2021-04-13,2021-04-14",
    "1,2,3,4,5,6,XX-1,A,,0,3,8,2,9,4,,2021-04-13 10:00:00+02:00,,",
    "x,2,3,4,5,6,XX-1,A,B,0,3,8,2,9,4,a,2021-04-13",
    "1,2,3,4,5,6,XX-1,A,B,0,3,8,x,9,4,a,2021-04-13",
    "1,2,3,4,5,6,XX-1,A,B,0,3,8,2,9,4,a,b,c,nothing",
    "1,2,3,4,5,6,XX-1,A,1,2,3,4,5,6,a,2021-04-13,extra",
    ",".join("1" * 40), ",".join([*"123456", "c", *["n, m"] * 9, *" 1.5|2|3|4|5|+6".split("|"), "s", "2021-01-01"]),
]


def test_repair_finds_the_only_reading(spark, sf001):
    made = spark.createDataFrame([(-i - 1, None, bytearray(t.encode())) for i, t in enumerate(SHIFTED)], S.FEED_LOG_SCHEMA)
    log = read_table(spark, sf001, "feed_log").unionByName(made)
    texts = {r.msg_id: r.text.split(",") for r in
             log.select("msg_id", F.make_valid_utf8(F.col("value").cast("string")).alias("text")).where("text is not null").collect()}
    expected = {}
    for key, tokens in texts.items():
        if len(tokens) > 16:
            ways = list(readings(tokens))
            status = {0: H.UNREADABLE, 1: H.REPAIRED}.get(len(ways), H.AMBIGUOUS)
            expected[key] = (status, *(ways[0] if len(ways) == 1 else [None] * 16))
    assert {r.msg_id: tuple(r)[1:] for r in H.repair_shifted(log).collect()} == expected
    assert {s for s, *_ in expected.values()} == {H.REPAIRED, H.AMBIGUOUS, H.UNREADABLE}


def start(day, days):
    since = (dt.datetime.combine(day, dt.time()) - EPOCH).days
    return EPOCH + dt.timedelta(since - since % days)


@pytest.fixture(scope="module")
def history(spark, sf001, tmp_path_factory):
    """The stored history, its rows, and every message as it was read."""
    log = read_table(spark, sf001, "feed_log")
    stored = FQ.store_history(spark, log, str(tmp_path_factory.mktemp("history")))
    return stored, stored.collect(), H.read_messages(log).collect()


def test_history_has_the_last_usable_message_of_each_day(history):
    _, rows, messages = history
    last = {}
    for m in messages:
        usable = all(m[c] is not None for c in S.COUNTRY_COUNT_COLUMNS) and m.extracted_timestamp and m.country_code
        assert bool(usable) == (m.reason is None)
        if usable:
            key = m.country_code, m.extracted_timestamp.date()
            last[key] = max(last.get(key, m), m, key=lambda x: x.msg_id)
    names = defaultdict(Counter)
    for (code, _), m in last.items():
        assert code == code.strip(" ").upper()
        names[code][m.country_name] += 1
    name = {code: min(n, key=lambda x: (-n[x], x)) for code, n in names.items()}
    assert {(r.country_code, r.report_date): tuple(r)[2:] for r in rows} == {
        key: (name[key[0]], *(m[c] for c in H.HISTORY_COUNTS), m.msg_id) for key, m in last.items()}


def test_drilldown(spark, history):
    stored, rows, _ = history
    codes = {r.country_code for r in rows}
    continents = {r.c: r.k for r in spark.createDataFrame([(c.split("-")[0],) for c in codes], "c string")
                  .select("c", continent_of(F.col("c")).alias("k")).collect()}
    groups = defaultdict(list)
    for r in rows:
        country = r.country_code.split("-")[0]
        path = (continents[country], country, r.country_code)
        for depth, level in enumerate(("world", "continent", "country", "area")):
            groups[(level, *path[:depth], *[None] * (3 - depth))].append(r)
    expected = {}
    for group, members in groups.items():
        for window in {start(r.report_date, 30) for r in members}:
            inside = [r for r in members if start(r.report_date, 30) == window]
            latest = {}
            for r in sorted(members, key=lambda r: r.report_date):
                if start(r.report_date, 30) <= window:
                    latest[r.country_code] = r
            cases, deaths = (sum(r[c] for r in latest.values()) for c in ("country_total_confirmed", "country_total_deaths"))
            expected[(*group, window)] = (
                window + dt.timedelta(30), sum(r.country_new_confirmed for r in inside),
                sum(r.country_new_deaths for r in inside), len({r.country_code for r in inside}), cases, deaths,
                pytest.approx(deaths / cases * 100 if cases > 0 else 0.0))
    assert {tuple(r)[:5]: tuple(r)[5:] for r in H.drilldown(stored).collect()} == expected


def test_outbreak_waves(history):
    stored, rows, _ = history
    weeks = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r in rows:
        week = weeks[r.country_code][start(r.report_date, 7)]
        week[0] += r.country_new_confirmed
        week[1] += r.country_new_deaths
    expected = []
    for code, known in weeks.items():
        order, mean, waves, wave = sorted(known), Fraction(sum(c for c, _ in known.values()), len(known)), [], []
        for week in [*order, None]:
            if week and known[week][0] > mean:
                wave.append(week)
            elif wave:
                waves.append(wave)
                wave = []
        for number, wave in enumerate(waves, 1):
            peak = max(wave, key=lambda w: (known[w][0], -w.timestamp()))
            expected.append((code, number, wave[0], wave[-1] + dt.timedelta(7), len(wave), sum(known[w][0] for w in wave),
                             sum(known[w][1] for w in wave), peak, known[peak][0], wave[-1] == order[-1]))
    assert sorted(map(tuple, H.outbreak_waves(stored).collect())) == sorted(expected) and expected


def test_nowcast(spark, sf001):
    parsed = FQ.P.parse_feed(read_table(spark, sf001, "feed_log"), keep=("msg_id", "publish_time"))
    first = {}
    for r in parsed.collect():
        key = r.country_code, r.extracted_timestamp
        if None not in (*key, r.country_new_confirmed):
            first[key] = min(first.get(key, r), r, key=lambda x: (x.publish_time, x.msg_id))
    last = (dt.datetime(2021, 12, 30) - EPOCH).days // 7 - 1
    cases = defaultdict(Counter)
    for r in first.values():
        week, published = ((t - EPOCH).days // 7 for t in (r.extracted_timestamp, r.publish_time))
        cases[week][max(0, published - week)] += r.country_new_confirmed

    def known(week, delay):
        return sum(n for d, n in cases[week].items() if d <= delay)

    factors = []
    for d in range(last - min(cases)):
        old = [v for v in cases if v <= last - d - 1]
        before = sum(known(v, d) for v in old)
        factors.append(sum(known(v, d + 1) for v in old) / before if before else 1.0)
    expected = {}
    for week in cases:
        if week <= last and min(cases[week]) <= last - week:
            scale = 1.0
            for f in factors[last - week:]:
                scale *= f
            expected[EPOCH + dt.timedelta(week * 7)] = (
                known(week, last - week), pytest.approx(known(week, last - week) * scale), sum(cases[week].values()))
    assert {r.window_start: tuple(r)[1:] for r in H.nowcast(parsed, FQ.NOWCAST_AT).collect()} == expected
