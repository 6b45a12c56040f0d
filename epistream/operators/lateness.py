"""How late messages arrive, measured against the event time already seen.

A streaming watermark trails the greatest event time seen so far; a message
whose event time is further behind than the delay is dropped by update and
append output. This profile measures, for every message, how far its event
time lies behind the greatest event time among the messages delivered before
it (in log order), and counts per event week how many would fall behind a
7-day and a 30-day delay.

The running maximum in log order is computed as a two-level scan: log
positions are dense, so ``msg_id`` is cut into equal ranges (buckets) from
its minimum and maximum; a window partitioned by bucket gives the maximum
before each message inside its bucket (the only shuffle of the messages),
and the maxima of earlier buckets come from a prefix over the per-bucket
summary (one row per bucket), joined back as a broadcast of that bounded
summary. No step holds more than one bucket of messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistream.operators.aggregates import WEEK

SECONDS_PER_DAY = 86400


def msg_id_range(df: DataFrame) -> tuple[int, int]:
    """Smallest and largest ``msg_id`` (a one-row aggregate)."""
    bounds = df.agg(F.min("msg_id").alias("lo"), F.max("msg_id").alias("hi")).first()
    return (bounds.lo or 0), (bounds.hi or 0)


def seen_before(timed: DataFrame, buckets: int, id_range: tuple[int, int] | None = None) -> DataFrame:
    """Add ``seen_before``: the greatest event time among earlier messages.

    ``id_range`` is any (low, high) covering the ``msg_id`` values, such as
    the range of the raw log; without it the range is computed from ``timed``.
    """
    lo, hi = id_range if id_range is not None else msg_id_range(timed)
    width = (hi - lo + 1) / buckets
    bucket = F.floor((F.col("msg_id") - F.lit(lo)) / F.lit(width)).cast("int")
    ranged = timed.withColumn("_bucket", bucket)
    inside = Window.partitionBy("_bucket").orderBy("msg_id").rowsBetween(Window.unboundedPreceding, -1)
    with_inside = ranged.withColumn("_inside", F.max("extracted_timestamp").over(inside))
    summary = ranged.groupBy("_bucket").agg(F.max("extracted_timestamp").alias("_bucket_max"))
    # One row per bucket: the prefix over it is bounded by the bucket count.
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select("_bucket", F.max("_bucket_max").over(earlier).alias("_before"))
    joined = with_inside.join(F.broadcast(prefix), "_bucket", "left")
    return joined.select(
        *timed.columns, F.greatest("_inside", "_before").alias("seen_before")
    )


def late_message_profile(parsed: DataFrame, buckets: int, delays_days: tuple[int, int] = (7, 30),
                         id_range: tuple[int, int] | None = None) -> DataFrame:
    """Per event week: messages, how many trail the seen maximum by more than
    each delay, and the largest lag in days."""
    timed = parsed.where(F.col("extracted_timestamp").isNotNull()).select("msg_id", "extracted_timestamp")
    lag_days = (
        F.unix_micros("seen_before") - F.unix_micros("extracted_timestamp")
    ) / F.lit(SECONDS_PER_DAY * 1_000_000)
    short, long = delays_days
    profiled = seen_before(timed, buckets, id_range).withColumn("_lag", lag_days)
    agg = profiled.groupBy(F.window("extracted_timestamp", WEEK).alias("window")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("_lag") > short, 1)).alias(f"late_{short}d"),
        F.count(F.when(F.col("_lag") > long, 1)).alias(f"late_{long}d"),
        F.max(F.greatest(F.col("_lag"), F.lit(0.0))).alias("max_lag_days"),
    )
    return agg.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "messages", f"late_{short}d", f"late_{long}d", "max_lag_days",
    )
