"""Replay a message log into a stream a slice at a time, in delivery order.

Streams over a stored log would take it as one micro-batch. A watermark only
drops what trails earlier batches, and a restart needs something new to read, so
the slices are landed one by one and the stream is run to the end after each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epistream.operators.lateness import msg_id_range
from epistream.sources.versions import COMPACT
from epistream.streaming.job import run_until_drained


def log_slices(log: DataFrame, slices: int) -> list[DataFrame]:
    """Split a log into ``slices`` ranges of ``msg_id`` of equal width."""
    low, high = msg_id_range(log)
    cuts = [low + (high + 1 - low) * i // slices for i in range(slices + 1)]
    return [log.where((F.col("msg_id") >= a) & (F.col("msg_id") < b)) for a, b in zip(cuts, cuts[1:])]


def replay(log: DataFrame, source: str, start: Callable[[], list[StreamingQuery]], slices: int) -> None:
    """Land each slice in the folder ``source``, then start the queries and let them drain it.

    ``start`` starts available-now queries over ``source``. They stop when
    drained and resume from their checkpoints at the next slice.
    """
    for part in log_slices(log, slices):
        part.write.mode("append").options(**COMPACT).parquet(source)
        run_until_drained(start())
