"""Stored tables that are brought up to date slice by slice.

A slice, such as a week, is a folder of its own. A load writes new folders for the slices
that it changes and leaves all others where they are. Then one commit points all tables
at their newest folders at once. Readers only see committed loads, so a job that was
stopped goes on after the last whole one, and nothing is deleted or half replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from epistream.sources.versions import COMPACT, child_folders, latest_version, write_version

SLICE = "slice"
_COMMIT = "table string, slice string, folder string, load long"


class SliceStore:
    """The tables under ``root`` as of the last commit, and the changes of the load at hand."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        newest = latest_version(spark, f"{self.root}/commits")
        # One row for each slice: as many as the tables' time periods.
        rows = spark.read.schema(_COMMIT).parquet(newest).collect() if newest else []
        self.folders = {(r.table, r.slice): r.folder for r in rows if r.slice is not None}
        #: The number of the last committed load, or None.
        self.last: int | None = max((r.load for r in rows), default=None)

    def read(self, table: str, schema: str, slices: Iterable[str] | None = None) -> DataFrame:
        """A table, or some slices of it; slices that don't exist have no rows."""
        wanted = None if slices is None else set(slices)
        folders = [f for (t, s), f in self.folders.items() if t == table and (wanted is None or s in wanted)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def write(self, table: str, rows: DataFrame, gather: bool = True) -> None:
        """Replace the slices that ``rows`` names in its column ``slice``, once committed.

        Rows of a slice are gathered first, so that it has few files. Without ``gather``, they are
        written where they are, which saves a shuffle of rows that an aggregation just dealt out.
        """
        folder = f"{self.root}/{table}/load-{uuid.uuid4().hex[:12]}"
        placed = rows.hint("rebalance", SLICE) if gather else rows
        placed.write.partitionBy(SLICE).options(**COMPACT).parquet(folder)
        for name in child_folders(self.spark, folder, f"{SLICE}="):
            self.folders[table, name.split("=", 1)[1]] = f"{folder}/{name}"

    def commit(self, load: int) -> None:
        """Make all changes since the last commit visible, as those of this load."""
        rows = [(t, s, f, load) for (t, s), f in self.folders.items()] + [(None, None, None, load)]
        write_version(self.spark.createDataFrame(rows, _COMMIT).coalesce(1), f"{self.root}/commits")
        self.last = load
