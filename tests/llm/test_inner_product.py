import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclebook.llm import inner_product
from cyclebook.llm.inner_product import top_inner_products, whole_numbers


def brute_force(rows, k):
    found = set()
    for q, query in rows:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, v, strict=False)), i) for i, v in rows if i != q)
            found |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])}
    return found


@pytest.mark.parametrize("block_rows", [64, 16_384])
def test_equals_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(inner_product, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(inner_product, "QUERY_ROWS", 10)
    monkeypatch.setattr(inner_product, "STRIDE", 32)
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=12) * rng.choice([3, 10, 40])).astype(int).tolist()) for i in range(900)]
    rows += [(i, rows[7][1]) for i in range(900, 1100)]  # many equal vectors
    rows += [(1100, []), (1150, [0] * 12), (1151, [5])]
    vectors = spark.createDataFrame([*rows, (1200, None)], "vec_id long, vector array<long>").repartition(5)
    got = top_inner_products(vectors, F.col("vec_id") % 50 == 0)
    assert {tuple(r) for r in got.collect()} == brute_force(rows, 5)


def test_large_numbers_stay_exact(spark):
    rows = [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3])]
    got = top_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") == 0, k=2)
    assert {tuple(r) for r in got.collect()} == {(0, 1, 3, 2**60 + 3), (0, 2, 2, 2**60 + 2)}


def test_few_or_no_rows(spark):
    one = spark.createDataFrame([(0, [1])], "vec_id long, vector array<long>")
    assert top_inner_products(one, F.col("vec_id") == 0).count() == 0
    assert top_inner_products(one, F.col("vec_id") == 1).count() == 0
    assert top_inner_products(one.limit(0), F.col("vec_id") == 0).count() == 0


def test_whole_numbers(spark):
    rows = [(0, [0.5, -0.001]), (1, [math.nan]), (2, [math.inf]), (3, [None, 1.0]), (4, None), (5, [])]
    got = spark.createDataFrame(rows, "id int, v array<float>").select("id", whole_numbers("v", 256).alias("w")).collect()
    assert {r.id: r.w for r in got} == {0: [128, -1], 1: None, 2: None, 3: None, 4: None, 5: []}
