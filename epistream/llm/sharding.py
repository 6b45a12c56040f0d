"""Stable shards by jump consistent hashing.

A document's shard follows from its id and the number of shards alone. Start in
shard 0 and jump to ever higher ones, each jump drawn from a hash of the id and
the current shard; the last shard below the number of shards is the answer. One
more shard changes nothing but for the documents that jump into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Jumps tried for every row. Rows that need more, one in billions, go on to the end.
USUAL_JUMPS = 48


def jump_shard(key: Column | str, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of a key of any type. Null is a key too."""
    key = F.col(key) if isinstance(key, str) else key

    def jump(state: Column, _: Column) -> Column:
        here = state["next"]
        fraction = (F.shiftrightunsigned(F.xxhash64(key, here), 11) + 1) / F.lit(float(2**53))
        there = F.least((here + 1) / fraction, F.lit(float(shards))).cast("long")
        return F.when(here < shards, F.struct(here.alias("shard"), there.alias("next"))).otherwise(state)

    def after(jumps: int) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), start, jump)

    if shards <= USUAL_JUMPS:
        return after(shards)["shard"].cast("int")
    usual = after(USUAL_JUMPS)
    return F.when(usual["next"] >= shards, usual["shard"]).otherwise(after(shards)["shard"]).cast("int")


def sharded(docs: DataFrame, shards: int, slices: int = 64) -> DataFrame:
    """Place all documents: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``, ``grown_shard``.

    ``size`` is the text's UTF-8 bytes and 8 more; a null text has none. Slots
    count from 0 without gaps in each shard, in an order that mixes the documents:
    they are numbered within ``slices`` parts of a shard, chosen by hash, so that
    no task sorts a whole shard. ``grown_shard`` is the shard if there were one more.
    """
    placed = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        jump_shard("doc_id", shards).alias("shard"), _slice(slices).alias("slice"))
    counts = docs.groupBy(jump_shard("doc_id", shards).alias("shard"), _slice(slices).alias("slice")).count()
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    # shards * slices rows at most.
    offsets = counts.select("shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    order = Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("number", F.row_number().over(order))
            .join(F.broadcast(offsets), ["shard", "slice"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("offset") + F.col("number") - 1).cast("long").alias("slot"),
                    jump_shard("doc_id", shards + 1).alias("grown_shard")))


def _slice(slices: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("slice"), "doc_id"), F.lit(slices)).cast("int")
