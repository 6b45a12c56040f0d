"""Landing the feed by date and splitting off malformed messages."""

from __future__ import annotations

from pyspark.sql import functions as F

from epistream.plans import feed_queries as FQ
from epistream.sources import landing as LD
from epistream.sources.versions import latest_version


def test_rerun_replaces_the_dated_feed(spark, sf0001, tmp_path):
    rated = FQ.rated_feed(spark, sf0001)
    root = str(tmp_path / "by_date")
    first = LD.land_feed_by_date(rated, root)
    second = LD.land_feed_by_date(rated.where(F.col("msg_id") % 2 == 0), root)
    assert latest_version(spark, root) == second != first
    schema = LD.with_event_date(rated).schema
    landed = LD.read_feed_by_date(spark, root, schema)
    assert landed.count() == rated.where(F.col("msg_id") % 2 == 0).count()
    # Untimed rows sit in the null partition; dates prune to their folder.
    assert landed.where(F.col("event_date").isNull()).count() == \
        rated.where((F.col("msg_id") % 2 == 0) & F.col("extracted_timestamp").isNull()).count()
    plan = landed.where(F.col("event_date") == "2020-03-05")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_quarantine_split_keeps_every_message_once(spark, sf0001, tmp_path):
    raw = FQ.feed_log(spark, sf0001)
    clean, bad = LD.split_quarantine(raw, str(tmp_path / "split"))
    n_clean, n_bad = spark.read.parquet(clean).count(), spark.read.parquet(bad).count()
    assert n_clean + n_bad == raw.count()
    assert n_bad == FQ.feed_quarantine(spark, sf0001).count()
    assert spark.read.parquet(clean).columns == raw.columns
