"""Shards and slots."""

from __future__ import annotations

from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from epistream.llm.sharding import jump_shard, sharded


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(20000).select(
        *(jump_shard("id", n).alias(f"s{n}") for n in (1, 7, 8, 60, 61))).collect()
    assert {r.s1 for r in rows} == {0}
    for before, after in (("s7", "s8"), ("s60", "s61")):
        new = int(after[1:]) - 1
        moved = [r for r in rows if r[before] != r[after]]
        assert {r[after] for r in moved} == {new}
        assert abs(len(moved) / len(rows) - 1 / (new + 1)) < 0.02
    counts = Counter(r.s8 for r in rows)
    assert len(counts) == 8 and max(counts.values()) < 1.1 * min(counts.values())


def test_slots_have_no_gaps(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.concat(F.lit("é"), "id").alias("text"))
    odd = spark.createDataFrame([(None, None), (7, "é7"), (7, "other"), (9000, "")], "doc_id long, text string")
    rows = sharded(docs.unionAll(odd), 5, slices=3).collect()
    assert len(rows) == 504
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    seven = [r for r in rows if r.doc_id == 7]
    assert len({r.shard for r in seven}) == 1
    assert sorted((r.size, r.text_crc32) for r in seven) == sorted(
        (8 + len(t.encode()), crc32(t.encode())) for t in ("é7", "é7", "other"))
    assert next(r for r in rows if r.doc_id is None).size == 8
    assert sharded(docs.limit(0), 5).count() == 0
