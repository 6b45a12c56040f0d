"""From raw messages to one trusted history of each area, and what builds on it.

Names with commas shift the fields behind them. Such a message has more tokens than
fields, and is repaired where just one way of joining tokens again gives readable counts
and a readable time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistream import schemas as S
from epistream.functions.parsing import decode_utf8, iso_timestamp, lenient_count
from epistream.functions.rates import death_rate
from epistream.operators.enrich import continent_of
from epistream.operators.parse import feed_fields, tokens
from epistream.operators.partials import MONTH_DAYS, WEEK_DAYS, window_start

REPAIRED, AMBIGUOUS, UNREADABLE = "repaired", "ambiguous", "unreadable"
# The first six tokens are world counts, the seventh is the code. The name starts after it.
_NAME, _COUNTRY_COUNTS = 7, 6


def _readings(found: Column) -> Column:
    """All ways to read surplus tokens: where the six country counts start, and where the time is.

    The name takes the tokens up to the counts, and the slug those up to the time; each has one at least.
    """
    counts = F.transform(found, lambda t: lenient_count(t).isNotNull())
    last = F.size(found) - 1
    times = F.filter(F.sequence(F.lit(_NAME + _COUNTRY_COUNTS + 2), last),
                     lambda i: iso_timestamp(F.get(found, i)).isNotNull())
    starts = F.filter(F.sequence(F.lit(_NAME + 1), F.greatest(last - _COUNTRY_COUNTS - 1, F.lit(_NAME + 1))),
                      lambda i: F.forall(F.slice(counts, i + 1, _COUNTRY_COUNTS), lambda c: c))
    pairs = F.flatten(F.transform(starts, lambda i: F.transform(
        F.filter(times, lambda t: t > i + _COUNTRY_COUNTS), lambda t: F.struct(i.alias("counts"), t.alias("time")))))
    return F.when(F.forall(F.slice(counts, 1, _COUNTRY_COUNTS), lambda c: c), pairs).otherwise(F.slice(pairs, 1, 0))


def _rejoined(found: Column, reading: Column) -> Column:
    """The sixteen tokens of a reading."""
    counts, time = reading["counts"], reading["time"]
    return F.concat(
        F.slice(found, 1, _NAME), F.array(F.array_join(F.slice(found, _NAME + 1, counts - _NAME), ",")),
        F.slice(found, counts + 1, _COUNTRY_COUNTS),
        F.array(F.array_join(F.slice(found, counts + _COUNTRY_COUNTS + 1, time - counts - _COUNTRY_COUNTS), ",")),
        F.array(F.get(found, time)))


def _split(raw: DataFrame, value: str) -> DataFrame:
    # One-row generators keep later filters from splitting and aligning again.
    return raw.select("msg_id", F.explode(F.array(tokens(decode_utf8(F.col(value))))).alias("_found"))


def _aligned(split: DataFrame) -> DataFrame:
    """Messages with surplus tokens, with a status and the tokens of their only reading."""
    read = split.select("msg_id", "_found", F.explode(F.array(_readings(F.col("_found")))).alias("_readings"))
    ways = F.size("_readings")
    return read.select(
        "msg_id", F.when(ways == 1, REPAIRED).when(ways > 1, AMBIGUOUS).otherwise(UNREADABLE).alias("status"),
        F.when(ways == 1, _rejoined(F.col("_found"), F.get("_readings", F.lit(0)))).alias("_tokens"))


def repair_shifted(raw: DataFrame, value: str = "value") -> DataFrame:
    """Every message with more than 16 tokens, with its fields if they can be read in just one way.

    ``status`` is ``repaired``, ``ambiguous`` or ``unreadable``; the fields of the latter two are NULL.
    """
    surplus = _split(raw, value).where(F.size("_found") > len(S.FEED_FIELDS))
    return _aligned(surplus).select("msg_id", "status", *feed_fields(F.col("_tokens")))


def read_messages(raw: DataFrame, value: str = "value") -> DataFrame:
    """Every message with its fields, repaired if need be, and why it can't be used (else NULL).

    Usable messages have six country counts, a time and a code. Codes come trimmed, in upper case.
    """
    split = _split(raw, value)
    surplus = F.size("_found") > len(S.FEED_FIELDS)
    plain = split.where(~F.coalesce(surplus, F.lit(False))).select(
        "msg_id", F.lit(None).cast("string").alias("status"), F.col("_found").alias("_tokens"))
    fields = plain.unionByName(_aligned(split.where(surplus))).select("msg_id", "status", *feed_fields(F.col("_tokens")))
    code = F.upper(F.trim("country_code"))
    lacks_count = F.lit(False)
    for name in S.COUNTRY_COUNT_COLUMNS:
        lacks_count = lacks_count | F.col(name).isNull()
    reason = (F.when(F.col("status").isin(AMBIGUOUS, UNREADABLE), F.col("status")).when(lacks_count, "bad_count")
              .when(F.col("extracted_timestamp").isNull(), "bad_time").when(F.coalesce(code, F.lit("")) == "", "no_code"))
    return fields.withColumns({"reason": reason, "country_code": code}).drop("status")


HISTORY_COUNTS = ["country_new_confirmed", "country_new_deaths", "country_new_recovered",
                  "country_total_confirmed", "country_total_deaths", "country_total_recovered"]


def trusted_history(messages: DataFrame) -> DataFrame:
    """One observation for each area and day: the usable message delivered last.

    An area has one name throughout: the one that most of these observations carry, the first
    in code point order on a tie.
    """
    days = messages.where(F.col("reason").isNull()).groupBy(
        "country_code", F.to_date("extracted_timestamp").alias("report_date")).agg(
        F.max_by(F.struct("country_name", *HISTORY_COUNTS), "msg_id").alias("last"), F.max("msg_id").alias("msg_id"))
    names = days.groupBy("country_code", F.col("last.country_name").alias("name")).agg(F.count("*").alias("n")) \
        .groupBy("country_code").agg(F.min_by("name", F.struct(-F.col("n"), F.col("name"))).alias("country_name"))
    return days.join(names, "country_code").select(
        "country_code", "report_date", "country_name", *[f"last.{c}" for c in HISTORY_COUNTS], "msg_id")


def drilldown(history: DataFrame) -> DataFrame:
    """New and total counts per 30 days for the world, each continent, each country and each area.

    Totals add up every area's latest count, also where it has no row in the window. They
    are carried as changes from one window of an area to its next, so each level is one sum.
    """
    start = window_start(F.col("report_date").cast("timestamp"), MONTH_DAYS)
    areas = history.groupBy(F.col("country_code").alias("area"), start.alias("window_start")).agg(
        F.sum("country_new_confirmed").alias("new_cases"), F.sum("country_new_deaths").alias("new_deaths"),
        F.max_by("country_total_confirmed", "report_date").alias("cases"),
        F.max_by("country_total_deaths", "report_date").alias("deaths"))
    by_time = Window.partitionBy("area").orderBy("window_start")
    country = F.substring_index("area", "-", 1)
    areas = areas.withColumns({
        "cases": F.col("cases") - F.lag("cases", 1, 0).over(by_time),
        "deaths": F.col("deaths") - F.lag("deaths", 1, 0).over(by_time),
        "country": country, "continent": continent_of(country)})
    names = ["continent", "country", "area"]
    levels = F.array(*[
        F.struct(F.lit(level).alias("level"), *[
            (F.col(n) if i < depth else F.lit(None).cast("string")).alias(n) for i, n in enumerate(names)])
        for depth, level in enumerate(["world", *names])])
    sums = areas.select("window_start", "new_cases", "new_deaths", "cases", "deaths", F.explode(levels).alias("g")) \
        .groupBy("g", "window_start").agg(
        *[F.sum(c).alias(c) for c in ("new_cases", "new_deaths", "cases", "deaths")], F.count("*").alias("n_areas"))
    so_far = Window.partitionBy("g").orderBy("window_start")
    return sums.select(
        "g.*", "window_start", (F.col("window_start") + F.expr(f"interval {MONTH_DAYS * 24} hours")).alias("window_end"),
        "new_cases", "new_deaths", "n_areas", F.sum("cases").over(so_far).alias("total_cases"),
        F.sum("deaths").over(so_far).alias("total_deaths"),
    ).withColumn("death_rate", death_rate(F.col("total_deaths"), F.col("total_cases")))


def outbreak_waves(history: DataFrame) -> DataFrame:
    """Runs of weeks in which an area has more cases than in its mean week.

    Weeks without a row are skipped: they enter no mean and end no wave.
    """
    weeks = history.groupBy(
        "country_code", window_start(F.col("report_date").cast("timestamp"), WEEK_DAYS).alias("week")).agg(
        F.sum("country_new_confirmed").alias("cases"), F.sum("country_new_deaths").alias("deaths"))
    area = Window.partitionBy("country_code")
    by_time = area.orderBy("week")
    whole = F.col("cases").cast("decimal(38,0)")
    weeks = weeks.withColumns({
        "place": F.row_number().over(by_time), "weeks": F.count("*").over(area),
        "high": whole * F.count("*").over(area) > F.sum(whole).over(area)})
    # Within a run, the place among all weeks and that among high weeks grow together.
    high = weeks.where("high").withColumn("run", F.col("place") - F.row_number().over(by_time))
    waves = high.groupBy("country_code", "run").agg(
        F.min("week").alias("wave_start"),
        (F.max("week") + F.expr(f"interval {WEEK_DAYS * 24} hours")).alias("wave_end"), F.count("*").alias("n_weeks"),
        F.sum("cases").alias("wave_cases"), F.sum("deaths").alias("wave_deaths"),
        F.min_by("week", F.struct(-F.col("cases"), F.col("week"))).alias("peak_start"), F.max("cases").alias("peak_cases"),
        (F.max("place") == F.first("weeks")).alias("ongoing"))
    return waves.withColumn("wave_no", F.row_number().over(area.orderBy("wave_start"))).select(
        "country_code", "wave_no", "wave_start", "wave_end", "n_weeks", "wave_cases", "wave_deaths",
        "peak_start", "peak_cases", "ongoing")


def nowcast(parsed: DataFrame, last_week_end: str) -> DataFrame:
    """Cases of each week as known at ``last_week_end``, and how many late reports will make of them.

    ``parsed`` has ``publish_time`` beside the fields. The first report of each area and time
    counts. Earlier weeks show by which factor the cases known after so many weeks grow within
    another one; a week is scaled by the factors of all weeks still to come.
    """
    def week(time: Column) -> Column:
        return F.floor(F.datediff(F.to_date(time), F.lit("1970-01-01")) / WEEK_DAYS).cast("int")

    first = parsed.where("country_code is not null and extracted_timestamp is not null "
                         "and country_new_confirmed is not null") \
        .groupBy("country_code", "extracted_timestamp").agg(F.min_by(
            F.struct(F.col("country_new_confirmed").alias("cases"), F.col("publish_time").alias("published")),
            F.struct("publish_time", "msg_id")).alias("r"))
    last = week(F.lit(last_week_end)) - 1
    # From here on there is one row for each week and delay.
    known = first.select(
        week(F.col("extracted_timestamp")).alias("week"), "r.cases",
        F.greatest(week(F.col("r.published")) - week(F.col("extracted_timestamp")), F.lit(0)).alias("delay")) \
        .groupBy("week", "delay").agg(F.sum("cases").alias("cases")).withColumn("age", last - F.col("week")) \
        .where("age >= 0")
    growth = known.where("age - 1 >= greatest(delay - 1, 0)").select(
        "cases", "delay", F.explode(F.expr("sequence(greatest(delay - 1, 0), age - 1)")).alias("d")) \
        .groupBy("d").agg(F.sum("cases").alias("after"), F.sum(F.when(F.col("delay") <= F.col("d"), F.col("cases"))).alias("before"))
    factor = F.when(F.coalesce("before", F.lit(0)) == 0, 1.0).otherwise(F.col("after") / F.col("before"))
    # A factor for weeks of age d counts for all weeks of that age or less.
    to_come = growth.select(F.explode(F.sequence(F.lit(0), F.col("d"))).alias("age"), factor.alias("factor")) \
        .groupBy("age").agg(F.product("factor").alias("factor"))
    weeks = known.groupBy("week", "age").agg(
        F.sum(F.when(F.col("delay") <= F.col("age"), F.col("cases"))).alias("reported_cases"),
        F.sum("cases").alias("eventual_cases"), F.min("delay").alias("soonest")).where("soonest <= age")
    return weeks.join(to_come, "age", "left").select(
        F.timestamp_seconds(F.col("week").cast("long") * WEEK_DAYS * 86400).alias("window_start"), "reported_cases",
        (F.col("reported_cases") * F.coalesce("factor", F.lit(1.0))).alias("estimated_cases"), "eventual_cases")
