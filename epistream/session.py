"""Session helpers: time zone, checkpoint folder and a builder for jobs."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Every timestamp in this library is an instant read and written in UTC.
UTC = "UTC"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Window bounds are epoch-aligned regardless of the zone, but formatting,
    date extraction and zone-less parsing follow the session zone, so every
    public query calls this first.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    The folder comes from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory). Only a session that runs in one process may go
    without: it gets a fresh local folder, registered on the context. On a
    cluster each executor would write to a disk of its own, so that raises.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="epistream-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique sub-folder of the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def output_folder(spark: SparkSession, name: str) -> str:
    """The folder of a job's stored output: the same in every run, so a rerun replaces it.

    It lies in the folder that ``spark.checkpoint.dir`` names, which all executors share.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/epistream/{name}"


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "epistream", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  rocksdb_state: bool = False,
                  max_partition_bytes: str | None = None) -> SparkSession:
    """Builder used by the command-line jobs.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; skew handling splits oversized shuffle partitions. ``rocksdb_state``
    keeps streaming state in RocksDB on local disk instead of the executor
    heap, for long-running streams with large state. ``max_partition_bytes``
    (such as ``"256m"``) sizes scan splits so each fits executor memory.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if max_partition_bytes:
        builder = builder.config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    ckpt = os.environ.get("EPISTREAM_CHECKPOINT_DIR")
    if ckpt:
        builder = builder.config("spark.checkpoint.dir", ckpt)
    return builder.getOrCreate()
