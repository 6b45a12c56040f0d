"""Queries over the raw feed log.

Each function takes a Spark session and the folder holding the input tables,
and returns a lazy DataFrame. The shared prefix is the same everywhere:
read the log, parse it in one projection, add rates. Catalyst prunes the
columns each query does not need all the way down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epistream.functions.codec import encode_message
from epistream.operators import aggregates as A
from epistream.operators import enrich as E
from epistream.operators import history as H
from epistream.operators import lateness as LT
from epistream.operators import parse as P
from epistream.operators import ranking as R
from epistream.operators import trends as TR
from epistream.session import ensure_utc, fresh_folder, output_folder
from epistream.sources import landing as LD
from epistream.schemas import TOPIC_WEEKLY
from epistream.sources.feed import read_table, spread_scan
from epistream.sources.refresh import REPORT, refresh_by_day
from epistream.sources.versions import write_version


def feed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw message log."""
    ensure_utc(spark)
    return spread_scan(read_table(spark, tables_dir, "feed_log"))


def parse_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw message split into the 16 typed feed fields, keyed by msg_id."""
    return P.parse_feed(feed_log(spark, tables_dir))


def rated_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed feed with per-row death and recovery rates."""
    return E.with_rates(parse_feed(spark, tables_dir))


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed messages, stored apart with the first failing check; clean ones are passed on."""
    _, aside = LD.split_quarantine(feed_log(spark, tables_dir), output_folder(spark, "feed_quarantine"))
    return spark.read.parquet(aside)


def continent_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct feed country code with its continent."""
    return E.continent_lookup(parse_feed(spark, tables_dir))


def land_feed_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the rated feed partitioned by event date, then read the table back.

    A rerun replaces the table.
    """
    rated = rated_feed(spark, tables_dir)
    version = LD.land_feed_by_date(rated, output_folder(spark, "feed_by_date"))
    schema = LD.with_event_date(rated).schema
    return spark.read.schema(schema).parquet(version).select(*schema.fieldNames())


def country_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct per-country observations with their rates; repeats collapse."""
    return A.country_metrics(rated_feed(spark, tables_dir))


def global_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct world observations: the six world counts and the time."""
    return A.global_metrics(parse_feed(spark, tables_dir))


def continent_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly new cases, deaths and recoveries per continent, with mean rates."""
    return A.continent_weekly(rated_feed(spark, tables_dir))


def continent_weekly_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly continent metrics after keeping the latest delivery per (code, time)."""
    return A.continent_weekly(rated_feed(spark, tables_dir), dedup=True)


def area_continent_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly continent metrics with area codes counted toward their country's continent."""
    return A.continent_weekly(rated_feed(spark, tables_dir), by_area_prefix=True)


def late_message_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event week, messages trailing the event time already seen by over 7 and 30 days."""
    buckets = max(8, spark.sparkContext.defaultParallelism * 4)
    log = feed_log(spark, tables_dir)
    # The msg_id range comes from the raw log: a one-column scan, no parsing.
    return LT.late_message_profile(P.parse_feed(log), buckets, id_range=LT.msg_id_range(log))


def country_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly new cases and deaths per country, mean death rate and spread growth."""
    return A.country_weekly(rated_feed(spark, tables_dir))


def country_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty-day sums and means of daily new cases and deaths per country."""
    return A.country_monthly(rated_feed(spark, tables_dir))


def top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten (country, 30-day window) pairs with most new cases overall."""
    return R.top_countries(country_monthly(spark, tables_dir))


def top_countries_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten countries with most new cases within each 30-day window."""
    return R.top_countries_per_window(country_monthly(spark, tables_dir))


def latest_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest message of each exact country code."""
    return A.latest_by_country(parse_feed(spark, tables_dir))


def latest_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest world row: three daily world counts and their time."""
    return R.latest_global(global_metrics(spark, tables_dir))


def positive_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country observations with new cases above zero."""
    return R.positive_cases(country_metrics(spark, tables_dir))


def top_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three observations with most new cases over all dates, ranked."""
    return R.top_new_cases(positive_cases(spark, tables_dir))


def top_new_cases_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three observations with most new cases on each reporting time."""
    return R.top_new_cases_per_date(positive_cases(spark, tables_dir))


def encode_weekly_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each weekly country row with the JSON message the weekly topic carries.

    The messages are published to the weekly topic (a new version of a topic
    folder under the checkpoint root) and returned with their row keys.
    """
    weekly = country_weekly(spark, tables_dir)
    messages = weekly.select(
        "country_code", "country_name", "window_start",
        encode_message(TOPIC_WEEKLY).alias("value"),
    )
    return spark.read.parquet(write_version(messages, output_folder(spark, f"topics/{TOPIC_WEEKLY}")))


def trailing_week_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases and deaths of the seven days up to each observation, against the seven before."""
    return TR.trailing_week_trend(parse_feed(spark, tables_dir))


def cumulative_count_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations whose cumulative counts do not follow from the one before them."""
    return TR.cumulative_count_breaks(parse_feed(spark, tables_dir))


def ordered_weekly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of new cases from the first to the last reported day of each country week."""
    return TR.ordered_weekly_growth(parse_feed(spark, tables_dir))


def daily_counts_feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the registry's daily counts and the feed agree, differ or miss each other."""
    registry = read_table(spark, tables_dir, "feed_daily_counts")
    return TR.reconcile(registry, parse_feed(spark, tables_dir))


#: Delivery days that the refresh job takes at once when it catches up on a whole log.
DAYS_PER_LOAD = 180


def daily_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed in order of delivery, keeping the stored weekly and monthly results up to date.

    Returns what each delivery day added to the results and changed in them.
    """
    store = refresh_by_day(spark, feed_log(spark, tables_dir), fresh_folder(spark, "daily-refresh"), DAYS_PER_LOAD)
    return store.read("loads", REPORT)


def repair_shifted_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose fields shifted because a name holds commas, repaired where that is certain."""
    return H.repair_shifted(feed_log(spark, tables_dir))


def trusted_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store one trusted case history, with unusable messages and their reasons set aside."""
    return store_history(spark, feed_log(spark, tables_dir), output_folder(spark, "trusted_history"))


def store_history(spark: SparkSession, log: DataFrame, root: str) -> DataFrame:
    """Replace the history under ``root``/history and the table of unusable messages beside it.

    Messages are read once; both tables come from what was stored then.
    """
    read = H.read_messages(log)
    read = spark.read.schema(read.schema).parquet(write_version(read, f"{root}/messages"))
    write_version(read.where("reason is not null").select("msg_id", "reason"), f"{root}/unusable")
    return spark.read.parquet(write_version(H.trusted_history(read), f"{root}/history"))


def case_drilldown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table behind the dashboards: cases and deaths per 30 days at four levels."""
    levels = H.drilldown(trusted_history_job(spark, tables_dir))
    return spark.read.parquet(write_version(levels, output_folder(spark, "case_drilldown")))


def outbreak_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's outbreak waves: when they began, peaked and ended, and how large they were."""
    return H.outbreak_waves(trusted_history_job(spark, tables_dir))


#: When the nowcast is made: the end of a week.
NOWCAST_AT = "2021-12-30"


def case_nowcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many cases recent weeks will show once late reports are in."""
    parsed = P.parse_feed(feed_log(spark, tables_dir), keep=("msg_id", "publish_time"))
    return H.nowcast(parsed, NOWCAST_AT)
