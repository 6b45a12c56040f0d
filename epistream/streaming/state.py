"""Stateful streaming variants: bounded state, update mode and per-area totals."""

from __future__ import annotations

import datetime as dt
import sys
from collections import namedtuple
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from epistream.operators import aggregates as A
from epistream.operators.ranking import top_countries
from epistream.session import ROCKSDB_PROVIDER
from epistream.sources.versions import latest_version, write_version
from epistream.streaming.job import EVENT_TIME, WEEK_DELAY, country_weekly_stream

DISTINCT_DELAY = "30 days"

# The state processor runs in Python workers; ship it by value so workers do
# not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def bounded_country_metrics(rated: DataFrame, delay: str = DISTINCT_DELAY) -> DataFrame:
    """Distinct country observations with state evicted by the watermark.

    The event time is part of the dedup key, so once the watermark passes a
    time its keys leave the state store. A row whose time lies more than
    ``delay`` behind the newest time seen in earlier batches is dropped as
    late, repeat or not (Spark judges late input against the previous
    batch's watermark). Observations without a time also appear once; their
    keys stay, as nothing tells when they are over. Use append mode.
    """
    rows = rated.select(*A.COUNTRY_OBSERVATION)
    timed = rows.where(F.col(EVENT_TIME).isNotNull()).withWatermark(EVENT_TIME, delay)
    untimed = rows.where(F.col(EVENT_TIME).isNull())
    return timed.dropDuplicates(A.COUNTRY_OBSERVATION).union(untimed.dropDuplicates(A.COUNTRY_OBSERVATION))


def weekly_update_stream(rated: DataFrame, delay: str = WEEK_DELAY) -> DataFrame:
    """Weekly country metrics for update or append output mode.

    In update mode each batch emits only the weeks it changed; in append mode
    a week is emitted once, after the watermark closes it. Either way a
    message later than ``delay`` behind the newest time seen is dropped and
    the state of closed weeks is evicted.
    """
    return country_weekly_stream(rated, delay)


KINDS = ["confirmed", "deaths", "recovered"]
TOTALS_SCHEMA = (
    "count_id long, country_code string, country_name string, report_time timestamp, "
    "new_confirmed long, new_deaths long, new_recovered long, "
    "total_confirmed long, total_deaths long, total_recovered long"
)
_TOTALS = Row(*[c.split()[0] for c in TOTALS_SCHEMA.split(", ")])
# A day in an area's state. Times are microseconds; ``previous`` leads to the day before.
_DAY = ("previous long, loaded_at long, count_id long, country_name string, "
        + ", ".join(f"new_{k} long" for k in KINDS) + ", " + ", ".join(f"total_{k} long" for k in KINDS))
_DayState = namedtuple("_DayState", [c.split()[0] for c in _DAY.split(", ")])


class RunningTotals(StatefulProcessor):
    """Keeps an area's days in a map, each with its totals, and emits those that change.

    A batch walks back from the newest day to the earliest one that it brings. So it reads
    and writes that day and later ones, whose totals change anyway, and none before.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.days = handle.getMapState("days", "report_time long", _DAY)
        self.newest = handle.getValueState("newest", "report_time long")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        fresh: dict[int, _DayState] = {}
        opening = (0, 0, 0)
        for row in rows:
            opening = tuple(row[f"balance_{k}"] or 0 for k in KINDS)
            day = _DayState(None, row.loaded_micros, row.count_id, row.country_name,
                            *(row[f"new_{k}"] for k in KINDS), *opening)
            if row.report_micros not in fresh or self._load(fresh[row.report_micros]) < self._load(day):
                fresh[row.report_micros] = day
        changed = self._changed(fresh)
        if not changed:
            return
        newest = self.newest.get() if self.newest.exists() else None
        later: dict[int, _DayState] = {}
        at = newest[0] if newest else None
        while at is not None:
            day = _DayState(*self.days.getValue((at,)))
            if at < min(changed):
                opening = day[-3:]
                break
            later[at], at = day, day.previous
        for time, day in sorted((later | changed).items()):
            opening = tuple(total + (new or 0) for total, new in zip(opening, day[4:7]))
            self.days.updateValue((time,), (at, *day[1:7], *opening))
            at = time
            yield _TOTALS(day.count_id, key[0], day.country_name, _time(time), *day[4:7], *opening)
        self.newest.update((at,))

    @staticmethod
    def _load(day: _DayState) -> tuple[int, int]:
        return day.loaded_at, day.count_id

    def _changed(self, fresh: dict[int, _DayState]) -> dict[int, _DayState]:
        """The days that are new or were loaded after what the state has."""
        out = {}
        for time, day in fresh.items():
            known = self.days.getValue((time,)) if self.newest.exists() else None
            if known is None or self._load(_DayState(*known)) < self._load(day):
                out[time] = day
        return out


def _time(micros: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def running_totals_stream(daily: DataFrame, balances: DataFrame) -> DataFrame:
    """Running totals kept incrementally in per-area state.

    ``daily`` is a stream of daily counts; ``balances`` a static table of
    opening balances joined to it (stream-static left join). Late and revised days
    correct all later totals: the newest batch's row of an area and day is the valid
    one (``latest_totals``). Use append mode, and start the query under ``map_state``.
    """
    opening = balances.select(
        F.col("country_code").alias("_bal_code"), *[F.col(f"total_{k}").alias(f"balance_{k}") for k in KINDS])
    timed = daily.where(F.col("report_time").isNotNull()).withColumns({
        "report_micros": F.unix_micros("report_time"), "loaded_micros": F.coalesce(F.unix_micros("loaded_at"), F.lit(0))})
    joined = timed.join(opening, timed["country_code"] == opening["_bal_code"], "left") \
        .drop("_bal_code", "report_time", "loaded_at")
    return joined.groupBy("country_code").transformWithState(RunningTotals(), TOTALS_SCHEMA, "Append", "None")


@contextmanager
def map_state(spark: SparkSession) -> Iterator[None]:
    """Queries started in this context keep their state in RocksDB, as map state needs it."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def latest_totals(batches: DataFrame) -> DataFrame:
    """The valid totals among published batches (with ``batch_id``)."""
    return A.latest_per_key(batches, ["country_code", "report_time"], ["batch_id"]).drop("batch_id")


MONTHLY_KEY = ["country_code", "country_name", "window_start"]


class MonthlyMergeSink:
    """Rank the top countries from update-mode monthly rows.

    A stream cannot be ranked outside complete mode. Here the 30-day country
    aggregates run in update mode (bounded state: closed windows are
    evicted), and every micro-batch merges its changed rows into a versioned
    table of all monthly rows (latest revision per key), then writes the
    top-``k`` ranking of that table as a new version. The merged table is
    one row per country and window, far smaller than the feed. A replayed
    batch merges the same revisions again and gives the same result.
    """

    def __init__(self, root: str, k: int = 10):
        self.root = root.rstrip("/")
        self.k = k

    @property
    def monthly_root(self) -> str:
        return f"{self.root}/monthly"

    @property
    def ranking_root(self) -> str:
        return f"{self.root}/top_countries"

    def start(self, monthly_updates: DataFrame, checkpoint: str, trigger):
        monthly_root, ranking_root, k = self.monthly_root, self.ranking_root, self.k

        def merge(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            updates = batch.withColumn("_batch", F.lit(batch_id).cast("long"))
            current = latest_version(spark, monthly_root)
            merged = updates if current is None else spark.read.parquet(current).unionByName(updates)
            latest = A.latest_per_key(merged, MONTHLY_KEY, ["_batch"])
            table = spark.read.parquet(write_version(latest, monthly_root))
            write_version(top_countries(table.drop("_batch"), k), ranking_root)

        writer = (
            monthly_updates.writeStream.outputMode("update")
            .foreachBatch(merge)
            .option("checkpointLocation", checkpoint)
        )
        return trigger.apply(writer).start()

    def ranking(self, spark) -> DataFrame | None:
        """The newest ranking, or None before the first batch."""
        path = latest_version(spark, self.ranking_root)
        return None if path is None else spark.read.parquet(path)


def monthly_update_stream(rated: DataFrame, delay: str = "30 days") -> DataFrame:
    """30-day country aggregates for update mode (the input of MonthlyMergeSink)."""
    return A.country_monthly(rated.withWatermark(EVENT_TIME, delay))
