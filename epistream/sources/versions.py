"""Versioned outputs: replace a table by writing a new folder, never by deleting.

A rerun of a job writes a fresh version folder next to the earlier ones,
``<root>/v-<UTC time>-<id>``, and readers take the newest committed version
(one whose ``_SUCCESS`` marker exists). Replacing is therefore atomic for
readers, a failed run leaves the previous version in place, and nothing a
caller pointed at is ever removed; pruning old versions is left to the
storage's retention policy.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v-"
COMMIT_MARKER = "_SUCCESS"
#: Writer options for Parquet files that a job reads again: about half the size of the default.
COMPACT = {"compression": "zstd"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a folder (on any Hadoop file system)."""
    _, hpath, fs = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def child_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix``."""
    _, hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix))


def committed_children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix`` that hold a commit marker."""
    jvm, hpath, fs = _fs(spark, path)
    return [
        name for name in child_folders(spark, path, prefix)
        if fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, f"{name}/{COMMIT_MARKER}"))
    ]


def new_version(root: str) -> str:
    """A fresh version folder under ``root``; names sort by creation time."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None,
                  options: dict[str, str] | None = None) -> str:
    """Write ``df`` as a new version under ``root`` and return its folder."""
    path = new_version(root)
    writer = df.write.format(fmt).mode("errorifexists").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version folder under ``root``, or None."""
    names = committed_children(spark, root, VERSION_PREFIX)
    return f"{root.rstrip('/')}/{names[-1]}" if names else None
