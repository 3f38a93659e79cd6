"""Exact vector search against all inner products, and the blocks it skips."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from castlens.llm import vector_search
from castlens.llm.vector_search import scaled, top_products

VECTORS = "id long, vector array<long>, score string"


def expected(vectors: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    out = []
    for query, a, *_ in queries:
        if query is None or a is None:
            continue
        scores = [(-sum(x * y for x, y in zip(a, b)), other) for other, b, *_ in vectors if b is not None and other not in (None, query)]
        out += [(query, i + 1, other, -s) for i, (s, other) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def search(spark, vectors, queries, k):
    found = top_products(spark.createDataFrame(vectors, VECTORS), spark.createDataFrame(queries, VECTORS), k)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    return sorted(map(tuple, found.collect()))


def test_equals_all_products(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 900, (12, 8))
    rows = np.floor(centres[rng.integers(0, 12, 1500)] + rng.normal(0, 60, (1500, 8))).astype(int).tolist()
    vectors = [(i, row, "x") for i, row in enumerate(rows)]
    # A third of all rows are copies of one vector, so their scores are equal.
    vectors += [(i, rows[0], "x") for i in range(1500, 2200)]
    vectors += [(3000, None, "x"), (3001, [], "x"), (3002, [5, 7], None), (3003, [1] * 11, "x"), (None, rows[1], "x"), (3004, [0] * 8, "x")]
    queries = vectors[:40] + vectors[-8:]
    monkeypatch.setattr(vector_search, "PASS_QUERIES", 20)
    assert search(spark, vectors, queries, 7) == expected(vectors, queries, 7)


def test_large_components_and_few_rows(spark):
    vectors = [(i, [(-1) ** i * (1 << 28) + i, 3 - i], "x") for i in range(6)]
    assert search(spark, vectors, vectors[:3], 10) == expected(vectors, vectors[:3], 10)
    assert search(spark, vectors[:1], vectors[:1], 10) == []


def test_empty_tables(spark):
    some, none = spark.createDataFrame([(1, [1, 2], "x")], VECTORS), spark.createDataFrame([], VECTORS)
    assert top_products(none, some).count() == top_products(some, none).count() == 0


def test_scaled(spark):
    rows = [([0.5, -0.0001],), ([1.0, None],), ([math.nan],), ([math.inf],), ([],), (None,)]
    found = spark.createDataFrame(rows, "v array<float>").select(scaled(F.col("v")).alias("v")).collect()
    assert [row.v for row in found] == [[512, -1], None, None, None, [], None]


def test_blocks_of_other_vectors_are_skipped():
    low, high = np.array([[100, 0], [-5, -5]]), np.array([[110, 3], [5, 5]])
    bounds = vector_search._bounds(np.array([[1, 0], [-1, 2]]), low, high)
    assert bounds.tolist() == [[110, 5], [-94, 15]]
