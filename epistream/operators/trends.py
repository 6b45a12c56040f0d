"""Checks and trends over each area's observations in time order.

Re-sent messages are first reduced to the latest delivery of each (area, time).
What an area then holds is bounded by its reporting times, not by the number of
messages, so a window over one area stays small however often it is re-sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistream.functions.rates import spread_growth
from epistream.operators.aggregates import WEEK, latest_per_key
from epistream.operators.totals import KINDS, resolve_daily_counts

WEEK_MICROS = 7 * 24 * 3600 * 1_000_000
OBSERVATION = ["country_code", "extracted_timestamp"]


def latest_observations(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """One row per area code and time, with ``columns`` of its latest delivery."""
    dated = parsed.where(F.col("country_code").isNotNull() & F.col("extracted_timestamp").isNotNull())
    return latest_per_key(dated.select(*OBSERVATION, "msg_id", *columns), OBSERVATION, ["msg_id"]).drop("msg_id")


def trailing_week_trend(parsed: DataFrame) -> DataFrame:
    """Sums of the seven days up to each observation, and the change against the seven before.

    Days without a report are not filled in; a sum without any value is NULL.
    """
    rows = latest_observations(parsed, ["country_name", "country_new_confirmed", "country_new_deaths"])
    in_time = Window.partitionBy("country_code").orderBy(F.unix_micros("extracted_timestamp"))
    this_week = in_time.rangeBetween(1 - WEEK_MICROS, 0)
    week_before = in_time.rangeBetween(1 - 2 * WEEK_MICROS, -WEEK_MICROS)
    return rows.select(
        *OBSERVATION, "country_name",
        F.try_sum("country_new_confirmed").over(this_week).alias("cases_7d"),
        F.try_sum("country_new_deaths").over(this_week).alias("deaths_7d"),
        F.try_sum("country_new_confirmed").over(week_before).alias("prior_cases_7d"),
    ).withColumn("change_pct", spread_growth(F.col("cases_7d"), F.col("prior_cases_7d")))


def cumulative_count_breaks(parsed: DataFrame) -> DataFrame:
    """Observations where a total is not the area's previous total plus the new count.

    Each gap is what the total has too much; it is NULL where a count is missing.
    An area's first observation has nothing to follow from and never appears.
    """
    counts = [f"country_{span}_{kind}" for kind, _ in KINDS for span in ("new", "total")]
    in_time = Window.partitionBy("country_code").orderBy("extracted_timestamp")

    def gap(kind: str):
        total = F.col(f"country_total_{kind}")
        # Decimals, since the difference of two extreme counts leaves 64 bits.
        expected = F.lag(total).over(in_time).cast("decimal(20,0)") + F.col(f"country_new_{kind}")
        return (total - expected).try_cast("bigint").alias(f"{kind}_gap")

    gaps = [f"{kind}_gap" for kind, _ in KINDS]
    compared = latest_observations(parsed, counts).select(
        *OBSERVATION, F.lag("extracted_timestamp").over(in_time).alias("previous_timestamp"),
        *[gap(kind) for kind, _ in KINDS])
    broken = F.greatest(*[F.coalesce(F.col(g) != 0, F.lit(False)) for g in gaps])
    return compared.where(F.col("previous_timestamp").isNotNull() & broken)


def ordered_weekly_growth(parsed: DataFrame) -> DataFrame:
    """Growth of new cases from a country week's first reported day to its last.

    Messages without new cases are passed over. Messages of the same time are
    first reduced to the latest delivery, which also keeps re-sent ones from
    being shuffled twice.
    """
    country = ["country_code", "country_name"]
    usable = F.when(F.col("country_new_confirmed").isNotNull(), F.col("msg_id"))
    days = parsed.where(F.col("extracted_timestamp").isNotNull()).groupBy(*country, "extracted_timestamp").agg(
        F.max_by("country_new_confirmed", usable).alias("cases"))
    counted = F.when(F.col("cases").isNotNull(), F.col("extracted_timestamp"))
    weeks = days.groupBy(*country, F.window("extracted_timestamp", WEEK).alias("window")).agg(
        F.min_by("cases", counted).alias("first_new_cases"),
        F.max_by("cases", counted).alias("last_new_cases"))
    return weeks.select(
        *country, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "first_new_cases", "last_new_cases",
        spread_growth(F.col("last_new_cases"), F.col("first_new_cases")).alias("ordered_growth_rate"))


def reconcile(daily: DataFrame, parsed: DataFrame) -> DataFrame:
    """Compare a daily counts table with the feed per area code and UTC day.

    Each side gives its latest row of the day. ``status`` is agree, differ,
    only_table or only_feed; NULL counts equal each other.
    """
    key = ["country_code", "report_date"]
    # A table may hold several times of one day: the whole day has one row.
    table = resolve_daily_counts(daily.withColumn("report_time", F.date_trunc("day", "report_time"))).select(
        "country_code", F.to_date("report_time").alias("report_date"), F.lit(True).alias("in_table"),
        *[F.col(f"new_{k}").alias(f"table_new_{k}") for k, _ in KINDS])
    dated = parsed.where(F.col("country_code").isNotNull() & F.col("extracted_timestamp").isNotNull()).select(
        "country_code", F.to_date("extracted_timestamp").alias("report_date"), "msg_id",
        *[F.col(f"country_new_{k}").alias(f"feed_new_{k}") for k, _ in KINDS])
    feed = latest_per_key(dated, key, ["msg_id"]).withColumnRenamed("msg_id", "in_feed")
    equal = F.least(*[F.col(f"table_new_{k}").eqNullSafe(F.col(f"feed_new_{k}")) for k, _ in KINDS])
    status = (
        F.when(F.col("in_feed").isNull(), "only_table")
        .when(F.col("in_table").isNull(), "only_feed")
        .when(equal, "agree").otherwise("differ")
    )
    return table.join(feed, key, "full").select(
        *key, *[f"{side}_new_{k}" for side in ("table", "feed") for k, _ in KINDS], status.alias("status"))
