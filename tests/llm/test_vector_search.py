"""Top-k search against all inner products."""

import random

import pytest

from fleetlens.llm.vector_search import nearest_vector_report, top_inner_products

SCHEMA = "vec_id long, vector array<long>, is_query boolean, rank int"


def brute_force(rows, k):
    vectors = {r[0]: r[1] for r in rows if r[0] is not None and r[1] is not None}
    out = set()
    for q in {r[0] for r in rows if r[2] and r[0] in vectors}:
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])}
    return out


@pytest.mark.parametrize("dims,spread", [(3, 300), (16, 4), (1, 2)])
def test_against_brute_force(spark, dims, spread):
    rng = random.Random(dims)
    rows = [(i, [rng.randint(-spread, spread) for _ in range(dims)], i % 7 == 0, None) for i in range(400)]
    rows += [(1000 + i, [spread] * dims, i % 50 == 0, None) for i in range(150)]  # many copies
    rows += [rows[5], (None, [1] * dims, True, 1), (2000, None, True, 1), (2001, [0] * dims, None, 1),
             (2002, [3], True, 1)]
    got = top_inner_products(spark.createDataFrame(rows, SCHEMA), pivots=5, block_rows=40)
    assert {tuple(r) for r in got.collect()} == brute_force(rows, 5)


def test_one_very_long_vector(spark):
    rng = random.Random(3)
    rows = [(i, [rng.randint(-99, 99) for _ in range(4)], i % 7 == 0, None) for i in range(200)]
    rows += [(700, [128_000_001, 3, -5, 999_999_937], True, None), (701, [128_000_000, 3, -5, 999_999_938], False, None)]
    got = top_inner_products(spark.createDataFrame(rows, SCHEMA), pivots=5, block_rows=40)
    assert {tuple(r) for r in got.collect()} == brute_force(rows, 5)


def test_few_and_no_rows(spark):
    few = spark.createDataFrame([(1, [2], True, None), (2, [3], False, None)], SCHEMA)
    assert [tuple(r) for r in top_inner_products(few).collect()] == [(1, 1, 2, 6)]
    assert top_inner_products(spark.createDataFrame([], SCHEMA)).collect() == []


def test_unsound_vectors_take_no_part(spark, tmp_path):
    rows = [(0, [0.5, 0.25]), (1, [1.0, -0.001]), (50, [float("nan"), 1.0]), (3, [None, 1.0]), (4, None),
            (5, [float("inf"), 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = nearest_vector_report(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 128 * 256 - 64)]
