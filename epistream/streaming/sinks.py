"""Sinks for result streams: a Kafka topic, a result table, or one folder per topic.

The folder sink writes each micro-batch into its own sub-folder,
``<root>/<topic>/batch_id=<n>/attempt=<id>``. A batch becomes visible to
readers only once an attempt's commit marker (``_SUCCESS``) exists, so a
reader never sees half a batch and a restart publishes no partial result. A
batch replayed after a failure is skipped when an attempt already committed,
and otherwise written as a new attempt; nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epistream import schemas as S
from epistream.sources.versions import child_folders, committed_children


class KafkaSink:
    """Publish messages to Kafka topics (needs the Kafka connector)."""

    def __init__(self, bootstrap_servers: str):
        self.bootstrap_servers = bootstrap_servers

    def start(self, stream: DataFrame, topic: str, checkpoint: str, output_mode: str, trigger):
        writer = (
            stream.select(F.col("value").cast("string").alias("value"))
            .writeStream.format("kafka")
            .outputMode(output_mode)
            .option("kafka.bootstrap.servers", self.bootstrap_servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .queryName(f"{topic}_to_kafka")
        )
        return trigger.apply(writer).start()


class FolderSink:
    """Publish each micro-batch of a topic as its own Parquet sub-folder.

    Topics carry a ``value`` column of JSON messages. A stream's other columns
    are written beside it, with their full precision.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def topic_path(self, topic: str) -> str:
        return f"{self.root}/{topic}"

    def start(self, stream: DataFrame, topic: str, checkpoint: str, output_mode: str, trigger):
        target = self.topic_path(topic)

        def publish(batch: DataFrame, batch_id: int) -> None:
            folder = f"{target}/batch_id={batch_id}"
            if committed_children(batch.sparkSession, folder, "attempt="):
                return  # already published by an earlier attempt
            batch.write.mode("errorifexists").parquet(f"{folder}/attempt={uuid.uuid4().hex[:12]}")

        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
        )
        return trigger.apply(writer).start()


class ResultTableSink:
    """Land a complete-mode result stream straight into its result table.

    Each micro-batch holds the whole result, so it replaces the table's
    contents (a new version the table is re-pointed at); a replayed batch
    lands the same rows again. The table must be declared first
    (``register_result_tables``).
    """

    def __init__(self, database: str | None = None):
        self.database = database

    def start(self, stream: DataFrame, topic: str, checkpoint: str, output_mode: str, trigger):
        from epistream.functions.codec import TOPIC_TABLE, decode_columns
        from epistream.sources.tables import replace_table

        table = TOPIC_TABLE[topic]
        schema = S.RESULT_TABLES[table][0]
        database = self.database

        def land(batch: DataFrame, batch_id: int) -> None:
            parsed = batch.select(F.try_parse_json(F.col("value")).alias("_json"))
            rows = parsed.select(*decode_columns(F.col("_json"), topic, schema))
            replace_table(batch.sparkSession, rows, table, database)

        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(land)
            .option("checkpointLocation", checkpoint)
        )
        return trigger.apply(writer).start()


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish a batch of ``value`` messages to a Kafka topic (needs the connector)."""
    (
        messages.select(F.col("value").cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def publish_to_folder(messages: DataFrame, root: str, topic: str) -> str:
    """Publish a batch of ``value`` messages as a new version of a topic folder.

    Returns the version folder; readers take the newest committed version.
    """
    from epistream.sources.versions import write_version

    return write_version(messages.select("value"), f"{root.rstrip('/')}/{topic}")


def _committed_attempts(spark: SparkSession, topic_path: str) -> dict[int, str]:
    """Batch id -> folder of its first committed attempt."""
    attempts = {}
    for batch_dir in child_folders(spark, topic_path, "batch_id="):
        committed = committed_children(spark, f"{topic_path}/{batch_dir}", "attempt=")
        if committed:
            attempts[int(batch_dir.split("=", 1)[1])] = f"{topic_path}/{batch_dir}/{committed[0]}"
    return attempts


def read_batches(spark: SparkSession, root: str, topic: str) -> DataFrame | None:
    """Every committed batch of a topic folder with its ``batch_id``, or None."""
    path = f"{root.rstrip('/')}/{topic}"
    attempts = _committed_attempts(spark, path)
    if not attempts:
        return None
    df = spark.read.option("basePath", path).parquet(*[attempts[b] for b in sorted(attempts)])
    return df.drop("attempt")


def read_topic(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """All committed messages of a topic folder, shaped like the result log.

    ``msg_id`` is the batch id: later batches are later messages, and within
    one batch of a keyed result each result key appears once, so "latest
    message per key" is well defined.
    """
    df = read_batches(spark, root, topic)
    if df is None:
        return spark.createDataFrame([], S.RESULT_LOG_SCHEMA)
    return df.select(
        F.col("batch_id").cast("long").alias("msg_id"),
        F.lit(topic).alias("topic"),
        F.col("batch_id").cast("long").alias("batch_id"),
        F.col("_metadata.file_modification_time").alias("publish_time"),
        F.col("value"),
    )


def read_last_batch(spark: SparkSession, root: str, topic: str,
                    schema: T.StructType = T.StructType([T.StructField("value", T.StringType())])) -> DataFrame:
    """The last committed batch of a topic (the complete result): its messages, or the columns of ``schema``.

    Walks back from the newest batch folder and stops at the first one with
    a committed attempt, so a long-running topic is not listed in full.
    """
    path = f"{root.rstrip('/')}/{topic}"
    batch_dirs = child_folders(spark, path, "batch_id=")
    for batch_dir in sorted(batch_dirs, key=lambda name: int(name.split("=", 1)[1]), reverse=True):
        committed = committed_children(spark, f"{path}/{batch_dir}", "attempt=")
        if committed:
            return spark.read.parquet(f"{path}/{batch_dir}/{committed[0]}").select(*schema.fieldNames())
    return spark.createDataFrame([], schema)


def read_result_log(spark: SparkSession, root: str, topics: list[str] | None = None) -> DataFrame:
    """Every committed message of the given topics as one result-log frame."""
    frames = [read_topic(spark, root, t) for t in (topics or S.RESULT_TOPICS)]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
