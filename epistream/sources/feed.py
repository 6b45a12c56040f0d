"""Readers for the raw input tables, as batches or as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistream import schemas as S
from epistream.sources.versions import is_directory

_SCHEMAS = {
    "feed_log": S.FEED_LOG_SCHEMA,
    "result_log": S.RESULT_LOG_SCHEMA,
    "daily_counts": S.DAILY_COUNTS_SCHEMA,
    "feed_daily_counts": S.DAILY_COUNTS_SCHEMA,
    "opening_balances": S.OPENING_BALANCES_SCHEMA,
    "snapshot_docs": S.SNAPSHOT_DOCS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a Parquet input table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet input table, read with its declared schema (no inference)."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(tables_dir, name))


# Session setting: the number of tasks to spread raw rows over before parsing.
SPREAD_SETTING = "epistream.scan.spread"


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread raw rows over as many tasks as the session setting asks for, if it is set.

    Parsing the feed is CPU-bound. A large table arrives in many splits and
    needs no such shuffle; set it for tables stored as a few large row groups.
    """
    tasks = df.sparkSession.conf.get(SPREAD_SETTING, None)
    return df.repartition(int(tasks)) if tasks else df


def read_table_stream(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """An input table read as a stream of Parquet files.

    ``path`` is a folder that receives new files (the usual case) or a single
    file, which is streamed through a filter on its parent folder. Files are
    taken oldest first; ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(_SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, _, base = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", base).parquet(parent)


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """An input table of a tables folder, read as a stream."""
    return spread_scan(read_table_stream(spark, table_path(tables_dir, name), name, max_files_per_trigger))


def text_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed messages stored one per line in text files, as a stream.

    Shaped like the feed log: the file's modification time stands in for
    the delivery time, and lines carry no log position (``msg_id`` is NULL).
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(path)
    return lines.select(
        F.lit(None).cast("long").alias("msg_id"),
        F.col("_metadata.file_modification_time").alias("publish_time"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
    )


MAX_KAFKA_PARTITIONS = 100_000


def kafka_feed_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest",
                      min_partitions: int | None = None) -> DataFrame:
    """The feed topic as a stream shaped like the feed log.

    Subscribes from the earliest offset and tolerates offsets lost to
    retention. ``msg_id`` is made of the offset and the partition, since offsets
    repeat between partitions; the broker time becomes ``publish_time``. ``min_partitions`` (default: the cluster's
    parallelism) splits large topic partitions into more read tasks, so the
    per-message parsing is spread even when the topic has few partitions.
    Needs the Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
        .option("minPartitions", str(min_partitions or spark.sparkContext.defaultParallelism))
        .load()
    )
    return raw.select(
        (F.col("offset") * MAX_KAFKA_PARTITIONS + F.col("partition")).alias("msg_id"),
        F.col("timestamp").alias("publish_time"),
        F.col("value"),
    )
