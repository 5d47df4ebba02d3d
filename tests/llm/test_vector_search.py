"""Top vectors against scoring every pair."""

import math
import random

from pyspark.sql import functions as F

from stockroom.llm import vector_search


def best_by_all_pairs(rows, k):
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for at, (i, q) in enumerate(usable):
        if i % 50 == 0:
            scored = sorted((-sum(a * b for a, b in zip(q, v)), j) for n, (j, v) in enumerate(usable) if n != at)
            out += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(scored[:k])]
    return sorted(out)


def test_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCKS", (40, 40))
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 3)
    rng = random.Random(3)
    rows = [(i, [rng.choice([0.0, 0.0, 0.5, -0.25, 0.125]) for _ in range(6)]) for i in range(500)]
    rows += [(50, [0.5] * 6), (50, [0.5] * 6), (600, None), (650, [None] * 6), (700, [math.nan] * 6), (750, [math.inf] * 6), (800, [1.0]), (850, [])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, row int")
    weights = table.select("vec_id", vector_search.fixed_point(F.col("embedding")).alias("weights"), "row")
    got = vector_search.top_vectors(weights, F.col("vec_id") % 50 == 0, 5).collect()
    assert sorted(tuple(r) for r in got) == best_by_all_pairs(rows, 5)


def test_fewer_rows_than_asked_and_none(spark):
    few = spark.createDataFrame([(0, [1]), (1, [2])], "vec_id long, weights array<long>")
    assert [tuple(r) for r in vector_search.top_vectors(few, F.col("vec_id") == 0, 5).collect()] == [(0, 1, 1, 2)]
    assert vector_search.top_vectors(few.limit(0), F.col("vec_id") == 0, 5).count() == 0
