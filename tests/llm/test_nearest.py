"""Exact vector search against comparing every query with every row."""

import random

import pytest

from shoplens.llm import nearest


def best_by_trying_all(rows: set, k: int) -> set:
    found = set()
    for own in rows:
        if own[0] % 10 == 0:
            scored = [(-sum(a * b for a, b in zip(own[1], other[1])), other[0]) for other in rows if other != own and len(other[1]) == len(own[1])]
            found |= {(own[0], n + 1, i, -score) for n, (score, i) in enumerate(sorted(scored)[:k])}
    return found


@pytest.mark.parametrize("block", [7, 8192])
def test_equals_trying_all(spark, block):
    """A third of the rows are one vector; some are far out, of another length, or repeated."""
    r = random.Random(3)
    rows = [(i, [5, -3, 2, 9]) for i in range(100)]
    rows += [(i, [r.randint(-300, 300) for _ in range(4)]) for i in range(100, 300)]
    rows += [(300, [10**6, -(10**6), 0, 1]), (310, [1, 2]), (311, [3, 4]), (320, []), (330, [0, 0, 0, 0]), rows[150], rows[200]]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>").repartition(3)
    found = nearest.nearest(vectors, vectors.where("id % 10 = 0"), k=5, block_vectors=block)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(row) for row in found.collect()} == best_by_trying_all({(i, tuple(v)) for i, v in rows}, 5)


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [0.5, -0.001]), (2, None), (3, [0.5, None]), (4, [0.5, float("nan")]), (5, [float("-inf"), 1.0]), (None, [0.5, 0.5])]
    vectors = nearest.integer_vectors(spark.createDataFrame(rows, "key long, v array<float>"), "key", "v", scale=256)
    assert [tuple(row) for row in vectors.collect()] == [(1, [128, -1])]
    assert nearest.nearest(vectors, vectors).count() == 0
    assert nearest.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_vectors_are_not_broadcast(spark):
    """The driver holds what is broadcast, so neither the vectors nor the copies of the queries may be."""
    vectors = spark.range(3000).selectExpr("id", "transform(sequence(1, 500), n -> xxhash64(id, n) % 9) as vector")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "4m")
    try:
        assert nearest.nearest(vectors, vectors.where("id % 10 = 0")).count() == 1500
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
