"""Queries and jobs over the result topics: landing, audit and daily report.

The batch side of the pipeline reads the result log (the messages of the
five result topics), lands each topic into its result table, counts the
tables and writes the daily digest.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistream import schemas as S
from epistream.functions.codec import encode_result
from epistream.operators import aggregates as A
from epistream.operators import report as RP
from epistream.operators.enrich import with_rates
from epistream.operators.parse import parse_feed
from epistream.operators.ranking import top_countries
from epistream.session import ensure_utc, fresh_folder, output_folder
from epistream.sources import incremental as IL
from epistream.sources import results as RS
from epistream.sources import tables as TB
from epistream.sources.feed import read_table, spread_scan
from epistream.sources.versions import COMPACT, write_version
from epistream.streaming.sinks import publish_to_folder


def result_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages of the five result topics."""
    ensure_utc(spark)
    return spread_scan(read_table(spark, tables_dir, "result_log"))


# Catalog namespaces of the stored result tables, as Parquet and as delimited text.
DATABASE = "epistream_results"
TEXT_DATABASE = "epistream_text_results"


def _tables_root(spark: SparkSession) -> str:
    return output_folder(spark, "result_tables")


def land_table(spark: SparkSession, log: DataFrame, table: str, root: str,
               database: str | None = None) -> DataFrame:
    """Replace one result table by what its topic holds, and return the stored rows.

    The topic's count of messages and of dropped (unreadable) ones is stored
    as a new version of ``<root>/landing_counts/<table>``.
    """
    TB.register_result_tables(spark, root, database=database, tables=[table])
    stored = TB.replace_table(spark, RS.LANDERS[table](log), table, database)
    topic = S.RESULT_TABLES[table][1]
    write_version(RS.dropped_messages(log.where(F.col("topic") == topic)), f"{root}/landing_counts/{table}")
    return spark.read.schema(S.RESULT_TABLES[table][0]).parquet(stored)


def land_global_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """World results landed from their topic: the distinct decoded rows."""
    return land_table(spark, result_log(spark, tables_dir), "global_results", _tables_root(spark), DATABASE)


def land_country_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country results landed from their topic, rates narrowed to six decimals."""
    return land_table(spark, result_log(spark, tables_dir), "country_results", _tables_root(spark), DATABASE)


def land_weekly_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly results landed from their topic: the latest revision per country week."""
    return land_table(spark, result_log(spark, tables_dir), "weekly_metrics", _tables_root(spark), DATABASE)


def land_continent_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continent results landed from their topic: the latest revision per continent week."""
    return land_table(spark, result_log(spark, tables_dir), "continent_metrics", _tables_root(spark), DATABASE)


def land_top_countries_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top countries landed from their topic: the ranking of the last batch."""
    return land_table(spark, result_log(spark, tables_dir), "top_countries_metrics", _tables_root(spark), DATABASE)


def land_result_tables(spark: SparkSession, log: DataFrame, root: str,
                       fmt: str = "parquet", database: str | None = None) -> DataFrame:
    """Declare the five tables under ``root`` and replace each with its landed rows.

    Returns one row per table: the messages read, those dropped as unreadable
    and the rows the table now holds. It is stored under ``<root>/landing_counts/all``.
    """
    ensure_utc(spark)
    TB.register_result_tables(spark, root, fmt, database)
    for table, land in RS.LANDERS.items():
        TB.replace_table(spark, land(log), table, database)
    tables = {name: spark.table(TB.qualified(name, database)) for name in S.RESULT_TABLES}
    counts = RS.landing_counts(log, tables)
    return spark.read.parquet(write_version(counts, f"{root.rstrip('/')}/landing_counts/all"))


def land_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all five topics in one run and account for every dropped message."""
    return land_result_tables(spark, result_log(spark, tables_dir), _tables_root(spark), database=DATABASE)


def incremental_landing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the result topics batch by batch, and report what each batch changed in each table."""
    ensure_utc(spark)
    # A batch is small, so its rows aren't spread over more tasks.
    store = IL.land_new_batches(spark, read_table(spark, tables_dir, "result_log"), fresh_folder(spark, "incremental-landing"))
    return store.read("landings", IL.REPORT)


def published_week_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each published country week was revised, and when it last changed."""
    return RS.week_revisions(result_log(spark, tables_dir))


def result_table_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the five result tables, labelled, after landing the result log in them."""
    land_results_job(spark, tables_dir)
    return TB.table_audit({name: spark.table(TB.qualified(name, DATABASE)) for name in S.RESULT_TABLES})


def register_result_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare the result tables over what the result log holds, and list how far each column is filled.

    Tables that exist already are kept as they are declared.
    """
    land_results_job(spark, tables_dir)
    return TB.describe_result_tables(spark, DATABASE)


def scan_delimited_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the result tables as delimited text, then read them back by position.

    Returns all five tables in one frame: the table name, then each row's
    fields as JSON text keyed by column.
    """
    land_result_tables(spark, result_log(spark, tables_dir), output_folder(spark, "text_result_tables"),
                       "csv", TEXT_DATABASE)
    parts = [
        df.select(F.lit(name).alias("table_name"), F.to_json(F.struct("*")).alias("row"))
        for name, df in TB.scan_result_tables(spark, TEXT_DATABASE).items()
    ]
    return reduce(DataFrame.unionByName, parts)


def digest_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report digest per world reporting time."""
    log = result_log(spark, tables_dir)
    return RP.digest_per_date(RS.land_global(log), RS.land_country(log))


def run_daily_report(spark: SparkSession, log: DataFrame, root: str,
                     mail: Callable[[str], None] | None = None,
                     fmt: str = "parquet", database: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The daily batch job.

    1. declare the result tables if absent and land the result log into them;
    2. audit the row counts of the five tables and store the counts as a new
       version under ``root``/table_audit;
    3. build the digest from the landed world and country tables and store
       it as a new version under ``root``/daily_digest (readers take the
       newest version, so it replaces the previous digest);
    4. hand the HTML body over: to ``mail`` when given, else as a text file in a
       new version of ``root``/outbox, where a mail job picks it up.

    Returns (audit, digest), both read back from where they were stored.
    """
    root = root.rstrip("/")
    land_result_tables(spark, log, root, fmt, database)
    tables = {name: spark.table(TB.qualified(name, database)) for name in S.RESULT_TABLES}
    audit = spark.read.parquet(write_version(TB.table_audit(tables), f"{root}/table_audit"))
    digest = RP.daily_digest(tables["global_results"], tables["country_results"])
    stored = spark.read.parquet(write_version(digest, f"{root}/daily_digest"))
    bodies = stored.select("html")
    if mail is None:
        write_version(bodies, f"{root}/outbox", "text")
    else:
        for row in bodies.collect():  # one digest at most
            mail(row["html"])
    return audit, stored


def daily_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily job over the result log and return the stored digest."""
    _, digest = run_daily_report(spark, result_log(spark, tables_dir), _tables_root(spark), database=DATABASE)
    return digest


# Result topic -> its result computed from the rated feed.
FEED_RESULTS = {
    S.TOPIC_GLOBAL: A.global_metrics,
    S.TOPIC_COUNTRY: A.country_metrics,
    S.TOPIC_TOP: lambda rated: top_countries(A.country_monthly(rated)),
    S.TOPIC_WEEKLY: A.country_weekly,
    S.TOPIC_CONTINENT: A.continent_weekly,
}


def run_feed_to_report(spark: SparkSession, rated: DataFrame, root: str, database: str) -> DataFrame:
    """From the rated feed to the daily report, in one run.

    The five results are published as JSON messages under ``root``/topics, landed
    from there in the result tables, audited and reported. Returns the stored
    report row, which carries the audit as ``table_counts``; a rerun replaces all.
    """
    used = dict.fromkeys(A.COUNTRY_OBSERVATION + A.GLOBAL_OBSERVATION)
    rated = spark.read.parquet(write_version(rated.select(*used), f"{root}/rated_feed", options=COMPACT))
    published = []
    for topic, result in FEED_RESULTS.items():
        folder = publish_to_folder(encode_result(result(rated), topic), f"{root}/topics", topic)
        published.append(spark.read.parquet(folder).select(
            F.lit(0).cast("long").alias("msg_id"), F.lit(topic).alias("topic"),
            F.lit(0).cast("long").alias("batch_id"), "value"))
    audit, digest = run_daily_report(spark, reduce(DataFrame.unionByName, published), f"{root}/tables",
                                     database=database)
    counts = {row["table_name"]: row["record_count"] for row in audit.collect()}  # five rows
    entries = [
        F.struct(F.lit(label).alias("table_name"), F.lit(counts[label]).cast("long").alias("record_count"))
        for _, _, label in S.RESULT_TABLES.values()
    ]
    report = digest.withColumn("table_counts", F.array(*entries)).select(
        "report_date", "new_cases", "new_deaths", "new_recoveries", "top_countries", "table_counts", "html")
    return spark.read.parquet(write_version(report, f"{root}/report"))


def feed_to_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole flow once: raw feed, published results, stored tables, audit and report."""
    rated = with_rates(parse_feed(spread_scan(read_table(spark, tables_dir, "feed_log"))))
    ensure_utc(spark)
    return run_feed_to_report(spark, rated, output_folder(spark, "feed_to_report"), "epistream_feed_results")
