"""Landing the parsed feed: by event date, and with malformed messages set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epistream.functions.parsing import decode_utf8
from epistream.operators import parse as P
from epistream.sources.versions import latest_version, write_version


def with_event_date(rated: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC calendar date of the event time (NULL without one)."""
    return rated.withColumn("event_date", F.to_date("extracted_timestamp"))


def land_feed_by_date(rated: DataFrame, root: str) -> str:
    """Write the rated feed as a Parquet table partitioned by event date.

    Each run writes a new version under ``root``; readers take the newest,
    so a rerun replaces the table and never appends. Rows without a time go
    to the default (null) partition. The rebalance hint lets adaptive
    execution split a date holding a large share of the rows over several
    writers, while keeping each date's rows together. Returns the version.
    """
    dated = with_event_date(rated).hint("rebalance", "event_date")
    return write_version(dated, root, partition_by=["event_date"])


def read_feed_by_date(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read the newest landed version; filters on event_date prune folders."""
    path = latest_version(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_feed_by_date_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Stream the date-partitioned feed as new files land in it."""
    return spark.readStream.schema(schema).parquet(path)


def split_quarantine(raw: DataFrame, root: str) -> tuple[str, str]:
    """Write clean messages unchanged and malformed ones with their reason.

    Clean messages go to a new version under ``<root>/clean`` and quarantined
    ones (msg_id, reason, decoded text) under ``<root>/quarantine``; readers
    take the newest versions. Together they hold every message exactly once.
    Returns the two version folders.
    """
    judged = P.with_quarantine_reason(raw)
    clean = write_version(judged.where(F.col("reason").isNull()).drop("reason"), f"{root}/clean")
    text = F.when(~F.col("reason").isin("null_value", "not_utf8"), decode_utf8(F.col("value")))
    bad = judged.where(F.col("reason").isNotNull()).select("msg_id", "reason", text.alias("value_text"))
    return clean, write_version(bad, f"{root}/quarantine")
