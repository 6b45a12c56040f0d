"""Exact search for the vectors with the greatest inner products.

Vectors are stored in blocks, dimension by dimension. A query adds up its products with a
block a few dimensions at a time. What the dimensions still to come can add is bounded by
the lengths of the remaining parts, so candidates that can't reach the query's best
ones any more are dropped and the others moved together before the next dimensions.

Queries are packed in blocks of bounded size. Each block visits all candidates once, and a
task keeps only the best matches of each query.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistream.llm import tables as T

#: The components of a block of queries, as 32-bit numbers, take at most 8 MB.
BLOCK_BYTES = 8 << 20
#: About how many queries visit the candidates together.
QUERIES = 8192
#: So many dimensions are added between two looks at the bounds.
STEP = 16
#: Queries whose first dimensions are multiplied in one go.
TOGETHER = 64
#: Scaled components beyond this count as this, so that every score fits 64 bits.
LARGEST = 1 << 26
#: The score of a place that no candidate has taken yet.
FREE = np.iinfo(np.int64).min

PACKED = "lane int, size int, ids binary, components binary"
FOUND = "query_id long, vec_id long, score long"


def _whole_components(vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Scaled components rounded down, with a column for each vector, and which are valid."""
    valid = vectors.is_valid().to_numpy(zero_copy_only=False)
    lengths = np.where(valid, vectors.value_lengths().fill_null(0).to_numpy(), 0)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    owner = np.repeat(np.arange(len(vectors)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    finite = np.isfinite(values)
    valid[owner[~finite]] = False
    out = np.zeros((int(lengths.max(initial=0)), len(vectors)), np.int32)
    with np.errstate(over="ignore"):
        out[place, owner] = np.clip(np.floor(np.where(finite, values, 0) * scale), -LARGEST, LARGEST)
    return out, valid


def _packed(vectors: DataFrame, scale: int) -> DataFrame:
    """Vectors in blocks, dimension by dimension, without the invalid ones."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            components, valid = _whole_components(batch.column("vector"), scale)
            valid &= batch.column("id").is_valid().to_numpy(zero_copy_only=False)
            ids, components = batch.column("id").fill_null(0).to_numpy()[valid], components[:, valid]
            most = max(1, BLOCK_BYTES // (4 * max(1, len(components))))
            for at in range(0, len(ids), most):
                some = slice(at, at + most)
                yield pa.RecordBatch.from_pydict({
                    "lane": pa.array([0], pa.int32()), "size": pa.array([len(ids[some])], pa.int32()),
                    "ids": [ids[some].tobytes()], "components": [components[:, some].tobytes()]})

    return vectors.mapInArrow(run, PACKED)


def _unpacked(size: int, ids: bytes, components: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(components, np.int32).reshape(-1, size)


def _lengths_from(components: np.ndarray, steps: range) -> np.ndarray:
    """The length of each vector's part from the given dimensions on."""
    squares = components.astype(np.float64) ** 2
    return np.sqrt(np.stack([squares[at:].sum(axis=0) for at in steps]))


class BestMatches:
    """The best matches so far of a block of queries."""

    def __init__(self, ids: np.ndarray, components: np.ndarray, count: int):
        self.ids, self.components, self.count = ids, components, count
        self.found = np.zeros((len(ids), count), np.int64)
        self.scores = np.full((len(ids), count), FREE)

    def visit(self, ids: np.ndarray, candidates: np.ndarray) -> None:
        """Compare all queries with a block of candidates."""
        depth = min(len(candidates), len(self.components))
        steps = range(0, depth + STEP, STEP)
        wide = candidates[:depth].astype(np.float64)
        mine, theirs = (_lengths_from(x[:depth], steps) for x in (self.components, candidates))
        # Rounding must not cost a match that is just good enough.
        slack = 1 + 1e-9 * theirs[0].max(initial=0) * mine[0].max(initial=0)
        own = np.flatnonzero(np.isin(ids, self.ids))
        for first in range(0, len(self.ids), TOGETHER):
            some = slice(first, first + TOGETHER)
            queries = self.components[:depth, some].astype(np.float64).T
            sums = queries[:, :STEP] @ wide[:STEP]
            row, column = np.nonzero(self.ids[some, None] == ids[None, own])
            sums[row, own[column]] = -np.inf
            rest = mine[1 if depth else 0, some, None] * theirs[1 if depth else 0]
            enough = self.scores[some, -1].astype(np.float64)
            if len(ids) > self.count and (enough == FREE).any():
                surely = np.partition(sums - rest, -self.count, axis=1)[:, -self.count]
                enough = np.maximum(enough, surely)
            for i, (total, bound, least) in enumerate(zip(sums, rest, enough - slack)):
                alive = np.flatnonzero(total + bound >= least)
                total = total[alive]
                for step in range(1, len(steps) - 1):
                    part = slice(steps[step], steps[step + 1])
                    total = total + queries[i, part] @ wide[part, alive]
                    left = total + mine[step + 1, first + i] * theirs[step + 1, alive] >= least
                    alive, total = alive[left], total[left]
                alive = alive[total > -np.inf]
                if len(alive):
                    self._keep(first + i, ids[alive], self.components[:depth, first + i].astype(np.int64)
                               @ candidates[:depth, alive].astype(np.int64))

    def _keep(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids = np.concatenate((self.found[query], ids))
        scores = np.concatenate((self.scores[query], scores))
        best = np.lexsort((ids, ~scores))[:self.count]
        self.found[query], self.scores[query] = ids[best], scores[best]

    def rows(self) -> pa.RecordBatch:
        taken = self.scores != FREE
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.ids, taken.sum(axis=1))), pa.array(self.found[taken]), pa.array(self.scores[taken])],
            names=["query_id", "vec_id", "score"])


def best_matches(queries: DataFrame, vectors: DataFrame, count: int = 10, key: str = "vec_id",
                 vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """The ``count`` vectors with the greatest inner product with each query.

    Components are multiplied by ``scale`` and rounded down first, so scores are whole
    numbers. A query never matches rows with its own ``key``. Ties go to the smaller key.
    Rows take no part whose key or vector is null or whose vector has a null or infinite
    component or one that isn't a number. Where vectors differ in length, the
    missing components count as 0.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; a query without any
    candidate has no row.
    """
    spark = vectors.sparkSession
    queries, vectors = (df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
                        for df in (queries, vectors))
    together = queries.repartition(-(-queries.count() // QUERIES) or 1)
    asked = T.stored(_packed(together, scale).withColumn("turn", F.monotonically_increasing_id()), "queries")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["turn"] not in best:
                    best[row["turn"]] = BestMatches(
                        *_unpacked(row["asked_size"], row["asked_ids"], row["asked_components"]), count)
                best[row["turn"]].visit(*_unpacked(row["size"], row["ids"], row["components"]))
        yield from (b.rows() for b in best.values())

    found = [spark.createDataFrame([], FOUND)]
    for turn in [r["turn"] for r in asked.select("turn").collect()]:
        # One block of at most BLOCK_BYTES, so every task can hold it.
        block = F.broadcast(asked.where(F.col("turn") == turn).select(
            "lane", "turn", *(F.col(c).alias(f"asked_{c}") for c in ("size", "ids", "components"))))
        found.append(T.stored(_packed(vectors, scale).join(block, "lane").mapInArrow(search, FOUND), "matches"))
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count) \
        .select("query_id", "rank", "vec_id", "score")
