"""Epidemic case-count analytics on Spark.

The package turns per-area daily case counts into the metrics an epidemic
dashboard needs: running totals, world totals, deduplicated country and world
observations, weekly country and continent trends, 30-day rankings, landed
result tables, a row-count audit and a daily digest. Every job is expressed
with the DataFrame / Spark SQL / Structured Streaming APIs so that Catalyst
plans it and the work scales with the cluster.

Layout:

* ``functions``  column expressions (lenient parsing, rates, slugs, JSON codecs)
* ``operators``  DataFrame -> DataFrame building blocks (batch and stream)
* ``sources``    readers and writers at the edges (feed log, snapshots,
                 result topics, delimited result tables)
* ``plans``      one function per named query, taking ``(spark, tables_dir)``
* ``streaming``  the five-stream job, its sinks, restart and per-area state
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
