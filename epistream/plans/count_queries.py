"""Queries over daily counts, opening balances and summary documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistream.operators import totals as TT
from epistream.session import ensure_utc, output_folder
from epistream.sources import snapshots as SN
from epistream.sources.feed import read_table, spread_scan
from epistream.sources.versions import write_version


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "daily_counts"), read_table(spark, tables_dir, "opening_balances")


def running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative counts per area and day."""
    return TT.running_totals(*_inputs(spark, tables_dir))


def global_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """World counts per day, summed over the areas reporting that day."""
    return TT.global_rollup(running_totals(spark, tables_dir))


def daily_counts_to_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested summary document per report day, as stored in the snapshot topic."""
    documents = TT.daily_snapshots(running_totals(spark, tables_dir))
    return spark.read.parquet(write_version(documents, output_folder(spark, "daily_snapshots")))


def daily_counts_to_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts turned into the published feed: one message per area and day.

    The running totals are stored once; the daily summary documents and the
    messages are built from them and published.
    """
    root = output_folder(spark, "daily_feed")
    totals = spark.read.parquet(write_version(running_totals(spark, tables_dir), f"{root}/totals"))
    write_version(TT.daily_snapshots(totals), f"{root}/snapshots")
    rows = TT.feed_rows(totals)
    messages = rows.select("country_code", "report_time", SN.encode_feed(rows).alias("value"))
    return published_messages(spark, messages, f"{root}/feed")


def published_messages(spark: SparkSession, messages: DataFrame, root: str) -> DataFrame:
    """Publish feed messages as a new version of a feed folder and read them back as text."""
    stored = spark.read.parquet(SN.publish_feed_messages(messages, root))
    return stored.withColumn("value", F.col("value").cast("string"))


def current_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current summary document over every area's latest record."""
    return TT.current_summary(running_totals(spark, tables_dir))


def country_slug(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct area name with its URL slug."""
    daily, _ = _inputs(spark, tables_dir)
    return TT.country_slugs(daily)


def snapshot_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return spread_scan(read_table(spark, tables_dir, "snapshot_docs"))


def flatten_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched summary documents flattened to one feed row per country element."""
    return SN.flatten_snapshot(snapshot_docs(spark, tables_dir))


def snapshot_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched summary documents encoded as delimited feed messages, as published."""
    messages = SN.snapshot_feed_messages(snapshot_docs(spark, tables_dir))
    return published_messages(spark, messages, output_folder(spark, "snapshot_feed"))


def snapshot_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched documents that give no feed rows, stored apart with the reason."""
    _, aside = SN.split_snapshots(snapshot_docs(spark, tables_dir), output_folder(spark, "snapshot_quarantine"))
    return spark.read.parquet(aside).select("doc_id", "fetched_at", "reason")
