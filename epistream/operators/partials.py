"""The five results as partial aggregates that new messages can be merged into.

A result row is kept as the sums, counts and extremes of its messages. Merging those of
new messages gives the same row as starting over, whatever came when, so a late
message touches only the windows it belongs to.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistream import schemas as S
from epistream.functions.rates import spread_growth
from epistream.operators import aggregates as A
from epistream.operators.enrich import with_continent
from epistream.sources.slices import SLICE

WEEK_DAYS, MONTH_DAYS = 7, 30
NO_TIME = "none"
_COUNTS = {"country_new_confirmed", "country_new_deaths", "country_new_recovered"}
_KEY_TYPES = {"country_code": "string", "country_name": "string", "continent": "string",
              "window_start": "timestamp", "extracted_timestamp": "timestamp",
              "death_rate": "double", "recovery_rate": "double"}


def window_start(time: Column, days: int) -> Column:
    """Start of the window of so many days, counted from the Unix epoch; NULL without a time."""
    micros, length = F.unix_micros(time), F.lit(days * 86_400_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, length))


def _part_type(part: str) -> str:
    function, measure = part.split("_", 1)
    if function == "count":
        return "long"
    if measure not in _COUNTS:
        return "double"
    return "decimal(38,0)" if function == "sum" else "long"


def _part_of_message(part: str) -> Column:
    function, measure = part.split("_", 1)
    value = F.col(measure)
    return (value.isNotNull() if function == "count" else value).cast(_part_type(part)).alias(part)


_MERGE = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}
WORD_BITS = 64


@dataclass(frozen=True)
class Kept:
    """How a result is kept: its keys, the partial aggregates of each key and the days of a slice.

    A partial aggregate is named by its function and its measure, such as ``sum_death_rate``.
    ``finish`` turns kept rows into the result's own columns.
    """

    keys: tuple[str, ...]
    parts: tuple[str, ...]
    days: int
    finish: Callable[[DataFrame], DataFrame]

    @property
    def schema(self) -> str:
        """Columns of the stored rows.

        ``first_day`` is the delivery day of a row's first message and ``days`` are those of the
        last load's messages. Both are NULL where loads don't track delivery days.
        """
        columns = [f"{k} {_KEY_TYPES.get(k, 'long')}" for k in self.keys] + [f"{p} {_part_type(p)}" for p in self.parts]
        return ", ".join([*columns, "first_day date", "days array<date>"])

    @property
    def inputs(self) -> set[str]:
        """The columns of rated messages that the result is made of."""
        derived = {"continent": "country_code", "window_start": "extracted_timestamp"}
        return {derived.get(k, k) for k in self.keys} | {p.split("_", 1)[1] for p in self.parts}

    def slice_of(self, time: Column) -> Column:
        return F.coalesce(F.date_format(window_start(time, self.days), "yyyy-MM-dd"), F.lit(NO_TIME))

    def merged(self, kept: DataFrame, rated: DataFrame, delivered: tuple[dt.date, dt.date] | None = None) -> DataFrame:
        """The kept rows with the messages of ``rated`` added.

        Messages and kept rows are aggregated together, so each crosses the network once at most.
        To track delivery days, give the first and last ``day`` that the messages can have.
        """
        if "window_start" in self.keys:
            rated = rated.where(F.col("extracted_timestamp").isNotNull()) \
                .withColumn("window_start", window_start(F.col("extracted_timestamp"), self.days))
        if "continent" in self.keys:
            rated = with_continent(rated)
        fresh = [*self.keys, *[_part_of_message(p) for p in self.parts]]
        before = [*self.keys, *self.parts]
        merge = [_MERGE[p.split("_", 1)[0]](p).cast(_part_type(p)).alias(p) for p in self.parts]
        days = []
        if delivered:
            # A load's days are kept as bits while rows are merged: sets would not fit Spark's fast hash aggregate.
            first, last = delivered
            place = F.datediff("day", F.lit(first))
            words = [f"_days_{i}" for i in range((last - first).days // WORD_BITS + 1)]
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(WORD_BITS - 1))
            fresh += [F.col("day").alias("first_day"), F.col("day").alias("_from"), F.col("day").alias("_to"), *[
                F.when(F.floor(place / WORD_BITS) == i, bit).otherwise(F.lit(0).cast("long")).alias(w)
                for i, w in enumerate(words)]]
            no_day = F.lit(None).cast("date")
            before += ["first_day", no_day.alias("_from"), no_day.alias("_to"), *[F.lit(0).cast("long").alias(w) for w in words]]
            merge += [F.min("first_day").alias("first_day"), F.min("_from").alias("_from"), F.max("_to").alias("_to"),
                      *[F.bit_or(w).alias(w) for w in words]]
            days = ["first_day", _set_days(first, words).alias("days")]
        together = kept.select(*before).unionByName(rated.select(*fresh)).groupBy(*self.keys)
        rows = together.agg(*merge) if merge else together.agg(F.count(F.lit(1)).alias("_n"))
        time = "window_start" if "window_start" in self.keys else "extracted_timestamp"
        return rows.select(*self.keys, *self.parts, *days, self.slice_of(F.col(time)).alias(SLICE))


def _set_days(first: dt.date, words: list[str]) -> Column:
    """The days between ``_from`` and ``_to`` whose bits are set, counted from ``first``."""
    def is_set(day: Column) -> Column:
        place = F.datediff(day, F.lit(first))
        word = F.get(F.array(*words), F.floor(place / WORD_BITS).cast("int"))
        return F.getbit(word, place.bitwiseAND(WORD_BITS - 1)) == 1

    return F.coalesce(F.filter(F.sequence("_from", "_to"), is_set), F.array().cast("array<date>"))


def _total(measure: str) -> Column:
    return F.col(f"sum_{measure}").try_cast("long")


def _mean(measure: str) -> Column:
    return F.try_divide(F.col(f"sum_{measure}").cast("double"), F.col(f"count_{measure}"))


def _ends(days: int) -> list[Column]:
    return [F.col("window_start"), (F.col("window_start") + F.expr(f"interval {days * 24} hours")).alias("window_end")]


def _continent_weekly(kept: DataFrame) -> DataFrame:
    return kept.select(
        "continent", _total("country_new_confirmed").alias("continent_new_cases"),
        _total("country_new_deaths").alias("continent_new_deaths"),
        _total("country_new_recovered").alias("continent_new_recovered"),
        _mean("death_rate").alias("avg_death_rate"), _mean("recovery_rate").alias("avg_recovery_rate"),
        *_ends(WEEK_DAYS))


def _country_weekly(kept: DataFrame) -> DataFrame:
    return kept.select(
        "country_code", "country_name", _mean("death_rate").alias("weekly_death_rate"),
        _total("country_new_confirmed").alias("weekly_new_cases"),
        _total("country_new_deaths").alias("weekly_new_deaths"), *_ends(WEEK_DAYS),
        spread_growth(F.col("max_country_new_confirmed"), F.col("min_country_new_confirmed")).alias("weekly_growth_rate"))


def _country_monthly(kept: DataFrame) -> DataFrame:
    return kept.select(
        "country_name", "country_code", _mean("death_rate").alias("average_death_rate"),
        _mean("country_new_confirmed").alias("monthly_avg_cases"), _mean("country_new_deaths").alias("monthly_avg_deaths"),
        _total("country_new_confirmed").alias("total_cases"), _total("country_new_deaths").alias("total_deaths"),
        *_ends(MONTH_DAYS))


_SUMS = ("sum_country_new_confirmed", "sum_country_new_deaths", "sum_death_rate", "count_death_rate")

#: Windowed results.
WINDOWS = {
    "country_weekly": Kept(("country_code", "country_name", "window_start"),
                           (*_SUMS, "min_country_new_confirmed", "max_country_new_confirmed"), WEEK_DAYS, _country_weekly),
    "continent_weekly": Kept(("continent", "window_start"),
                             (*_SUMS, "sum_country_new_recovered", "sum_recovery_rate", "count_recovery_rate"),
                             WEEK_DAYS, _continent_weekly),
    "country_monthly": Kept(("country_code", "country_name", "window_start"),
                            (*_SUMS, "count_country_new_confirmed", "count_country_new_deaths"), MONTH_DAYS, _country_monthly),
}
#: Distinct observations: all columns are keys.
OBSERVATIONS = {
    "country_metrics": Kept(tuple(A.COUNTRY_OBSERVATION), (), MONTH_DAYS,
                            lambda kept: kept.select(*A.COUNTRY_OBSERVATION)),
    "global_metrics": Kept(tuple(S.GLOBAL_COUNT_COLUMNS) + ("extracted_timestamp",), (), MONTH_DAYS,
                           lambda kept: kept.select(*A.GLOBAL_OBSERVATION)),
}
