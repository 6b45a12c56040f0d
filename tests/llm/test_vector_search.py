"""Best matches, against all inner products."""

from __future__ import annotations

import math

import numpy as np
import pytest

from epistream.llm import vector_search as V

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, queries, count, scale=1024):
    whole = {}
    for key, vector, _ in rows:
        if key is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole.setdefault(key, []).append([math.floor(float(np.float32(x)) * scale) for x in vector])
    out = []
    for query in queries:
        for vector in whole.get(query, []):
            scores = sorted((-sum(a * b for a, b in zip(vector, other)), key)
                            for key, others in whole.items() if key != query for other in others)
            out += [(query, rank, key, -score) for rank, (score, key) in enumerate(scores[:count], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [64, 5, 40])
def test_matches_all_products(spark, monkeypatch, size):
    random = np.random.default_rng(size)
    centres = random.normal(size=(6, size))
    rows = [(int(i), (centres[i % 6] * (i % 2) + random.normal(size=size) * 0.3).tolist(), 0) for i in range(700)]
    rows += [(1000 + i, rows[7][1], 1) for i in range(60)]  # many equal scores
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    monkeypatch.setattr(V, "QUERIES", 20)  # several blocks of queries
    found = V.best_matches(vectors.where("vec_id % 20 = 0"), vectors, 10)
    assert sorted(map(tuple, found.collect())) == expected(rows, range(0, 2000, 20), 10)


def test_odd_rows(spark):
    rows = [(0, [1.0, -0.5], 1), (1, [0.5], 1), (2, None, 1), (3, [], 1), (4, [1.0, None], 1), (5, [math.nan, 1.0], 1),
            (6, [math.inf, 0.0], 1), (None, [9.0, 9.0], 1), (7, [-2.0, 3.0, 4.0], 1), (8, [0.5], 1), (8, [0.5], 1)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = sorted(map(tuple, V.best_matches(vectors.where("vec_id in (0, 2, 3)"), vectors, 10).collect()))
    assert found == expected(rows, [0, 3], 10) and len(found) == 10
    assert V.best_matches(vectors.where("vec_id = 2"), vectors).count() == 0
    assert V.best_matches(vectors.limit(0), vectors).count() == V.best_matches(vectors, vectors.limit(0)).count() == 0
    huge = spark.createDataFrame([(1, [3e38] * 64, 0), (2, [3e38] * 64, 0), (3, [-3e38] * 64, 0)], SCHEMA)
    top = V.best_matches(huge.where("vec_id = 1"), huge).collect()
    assert [(r.vec_id, r.score) for r in top] == [(2, 64 * V.LARGEST**2), (3, -64 * V.LARGEST**2)]
