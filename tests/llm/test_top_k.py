"""Exact top-k search against sorting all inner products."""

import math

import numpy as np
import pytest

from offsetvault.llm.top_k import exact_top_k, top_k
from tests.conftest import data_root


def brute(rows, queries, k=5):
    ok = lambda v: v and all(x is not None and math.isfinite(x) for x in v)
    whole = {}
    for i, v in rows:
        if i is not None and ok(v):
            whole[i] = max(whole.get(i, ()), tuple(math.floor(256 * x) for x in v))
    out = []
    for q in queries:
        if q in whole:
            best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:k]
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    return sorted(out)


ODD = [(0, [1.0, 2.0]), (50, [0.0, 0.0]), (1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None), (4, []), (5, [None, 1.0]), (6, [math.nan, 1.0]), (7, [math.inf, 0.0]),
       (8, [-3.0, 0.5]), (9, [0.001, -0.001]), (9, [0.5, 0.5]), (None, [9.0, 9.0]), (100, [1.0, 2.0, 3.0]), (0, [1.0, 2.0])]


@pytest.mark.parametrize("rows", [ODD, []])
def test_made_up_rows(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, top_k(df, df.where("vec_id % 50 = 0")).collect())) == brute(rows, {0, 50, 100})


def test_many_blocks_and_ties(spark):
    numbers = np.random.default_rng(1).integers(-2, 3, (700, 6)) / 4
    rows = [(i, v.tolist()) for i, v in enumerate(numbers)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, top_k(df, df.where("vec_id % 50 = 0"), block_rows=64).collect())) == brute(rows, range(0, 700, 50))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_tables(spark, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root()}/{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, exact_top_k(spark, f"{data_root()}/{folder}").collect())) == brute(rows, [i for i, _ in rows if i is not None and i % 50 == 0])
