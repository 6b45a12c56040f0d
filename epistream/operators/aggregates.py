"""Distinct observations and windowed metrics over the rated feed.

Every aggregate here is algebraic (sum, avg, min, max, max_by, distinct), so
Spark computes a partial aggregate before the shuffle. A hot key, such as one
area re-sending its messages many times, is collapsed map-side and never
lands whole in one reduce task. All functions accept streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistream import schemas as S
from epistream.functions.rates import spread_growth
from epistream.operators.enrich import area_country, continent_of, with_continent

WEEK = "7 days"
MONTH = "30 days"

COUNTRY_OBSERVATION = [
    "country_code", "country_name", "country_new_deaths", "country_new_recovered",
    "country_new_confirmed", "extracted_timestamp", "recovery_rate", "death_rate",
]
GLOBAL_OBSERVATION = S.GLOBAL_COUNT_COLUMNS + ["extracted_timestamp"]


def country_metrics(rated: DataFrame) -> DataFrame:
    """Distinct per-country observations with their rates (NULL equals NULL)."""
    return rated.select(*COUNTRY_OBSERVATION).distinct()


def global_metrics(parsed: DataFrame) -> DataFrame:
    """Distinct world observations: six world counts and the time. Nothing is summed."""
    return parsed.select(*GLOBAL_OBSERVATION).distinct()


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep, for each key (NULL as one value), the row that is greatest in ``order``.

    ``max_by`` aggregates partially before the shuffle, so rows of a hot key
    never gather in one task. With a single, never-null order column and
    numeric payload it runs as a hash aggregate; unused columns are pruned.
    """
    payload = [c for c in df.columns if c not in keys]
    if len(order) == 1:
        return df.groupBy(*keys).agg(*[F.max_by(c, order[0]).alias(c) for c in payload]).select(*df.columns)
    ordering = F.struct(*[F.col(c) for c in order])
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), ordering).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload]).select(*df.columns)


def drop_repeated_messages(rated: DataFrame) -> DataFrame:
    """One row per (country_code, extracted_timestamp): the latest delivery (greatest msg_id)."""
    return latest_per_key(rated, ["country_code", "extracted_timestamp"], ["msg_id"])


def _timed(rated: DataFrame) -> DataFrame:
    return rated.where(F.col("extracted_timestamp").isNotNull())


def _window(duration: str, start_offset: str | None = None) -> Column:
    # Tumbling window: slide equals length, starts aligned to the Unix epoch.
    if start_offset:
        return F.window("extracted_timestamp", duration, duration, start_offset).alias("window")
    return F.window("extracted_timestamp", duration).alias("window")


def _bounds() -> list[Column]:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def continent_weekly(rated: DataFrame, window: str = WEEK, start_offset: str | None = None,
                     dedup: bool = False, by_area_prefix: bool = False) -> DataFrame:
    """New cases, deaths and recoveries per continent and week, with mean rates.

    Every timed message counts (repeats included) unless ``dedup`` keeps only
    the latest delivery of each (code, time). Means are unweighted means of
    the row rates. With ``by_area_prefix`` an area code counts toward the
    continent of its two-letter country prefix instead of needing an exact
    country code.
    """
    if dedup:
        # Keep only what the weekly sums need: columns packed into the
        # max_by struct would otherwise all cross the shuffle.
        needed = ["msg_id", "country_code", "extracted_timestamp", "country_new_confirmed",
                  "country_new_deaths", "country_new_recovered", "death_rate", "recovery_rate"]
        source = drop_repeated_messages(rated.select(*needed))
    else:
        source = rated
    timed = _timed(source)
    if by_area_prefix:
        located = timed.withColumn("_country", area_country(F.col("country_code"))) \
            .withColumn("continent", continent_of(F.col("_country")))
    else:
        located = with_continent(timed)
    agg = (
        located
        .groupBy("continent", _window(window, start_offset))
        .agg(
            F.try_sum("country_new_confirmed").alias("continent_new_cases"),
            F.try_sum("country_new_deaths").alias("continent_new_deaths"),
            F.try_sum("country_new_recovered").alias("continent_new_recovered"),
            F.avg("death_rate").alias("avg_death_rate"),
            F.avg("recovery_rate").alias("avg_recovery_rate"),
        )
    )
    return agg.select(
        "continent", "continent_new_cases", "continent_new_deaths", "continent_new_recovered",
        "avg_death_rate", "avg_recovery_rate", *_bounds(),
    )


def country_weekly(rated: DataFrame, window: str = WEEK, start_offset: str | None = None) -> DataFrame:
    """Weekly new cases and deaths per (code, name), mean death rate and growth.

    Growth is the spread of the week's daily new cases, ``(max - min) / min * 100``.
    """
    agg = (
        _timed(rated)
        .groupBy("country_code", "country_name", _window(window, start_offset))
        .agg(
            F.try_sum("country_new_confirmed").alias("weekly_new_cases"),
            F.try_sum("country_new_deaths").alias("weekly_new_deaths"),
            F.avg("death_rate").alias("weekly_death_rate"),
            F.max("country_new_confirmed").alias("_max"),
            F.min("country_new_confirmed").alias("_min"),
        )
    )
    return agg.select(
        "country_code", "country_name", "weekly_death_rate", "weekly_new_cases",
        "weekly_new_deaths", *_bounds(),
        spread_growth(F.col("_max"), F.col("_min")).alias("weekly_growth_rate"),
    )


def country_monthly(rated: DataFrame, window: str = MONTH, start_offset: str | None = None) -> DataFrame:
    """Thirty-day sums and means of daily new cases and deaths, with mean death rate."""
    agg = (
        _timed(rated)
        .groupBy("country_code", "country_name", _window(window, start_offset))
        .agg(
            F.try_sum("country_new_confirmed").alias("total_cases"),
            F.try_sum("country_new_deaths").alias("total_deaths"),
            F.avg("death_rate").alias("average_death_rate"),
            F.avg("country_new_confirmed").alias("monthly_avg_cases"),
            F.avg("country_new_deaths").alias("monthly_avg_deaths"),
        )
    )
    return agg.select(
        "country_name", "country_code", "average_death_rate", "monthly_avg_cases",
        "monthly_avg_deaths", "total_cases", "total_deaths", *_bounds(),
    )


LATEST_COLUMNS = [
    "country_code", "country_name", "country_new_confirmed", "country_new_deaths",
    "country_new_recovered", "country_total_confirmed", "country_total_deaths",
    "country_total_recovered", "country_slug", "extracted_timestamp", "msg_id",
]


def latest_by_country(parsed: DataFrame) -> DataFrame:
    """The newest message of each exact country code (ties: later delivery)."""
    timed = parsed.where(F.col("country_code").isNotNull() & F.col("extracted_timestamp").isNotNull())
    return latest_per_key(
        timed.select(*LATEST_COLUMNS), ["country_code"], ["extracted_timestamp", "msg_id"]
    ).select(*LATEST_COLUMNS)
