"""Language-model scores: the base against a plain count, normalisation, and likelihood of texts not learnt from."""

import collections
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from offsetvault.llm.lm_scoring import lm_scoring, score_texts, train
from tests.conftest import data_root


def brute(rows, held_out):
    """Rows (id, text) to (id, held_out, n_tokens, n_known, train_tokens, base_score)."""
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")), None]
    seen = collections.Counter(w for i, t in rows if not held_out(i) for w in split(t))
    n, v = sum(seen.values()), len(seen)
    return [(i, held_out(i), len(w), sum(x in seen for x in w), n, sum(math.log10((seen[x] + 1) / (n + v + 1)) for x in w)) for i, t in rows for w in [split(t)]]


def same(got, want):
    key = lambda r: (str(r[0]), r[2], r[5])
    got, want = sorted(got, key=key), sorted(want, key=key)
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert np.allclose([r[5] for r in got], [r[5] for r in want], rtol=1e-9)


# Made-up texts.
ROWS = [(1, "The cat saw the dog. É é"), (2, None), (3, ""), (4, "the DOG saw it " * 9), (5, "unseen words only"), (5, "the cat"), (None, "the end"), (6, "w" * 100_000), (7, "a b c d " * 20_000)]


@pytest.mark.parametrize("frequent", [1 << 17, 3])
@pytest.mark.parametrize("rows", [ROWS, []])
def test_made_up_rows(spark, rows, frequent):
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int")
    got = score_texts(df, F.col("doc_id") == 5, frequent=frequent).collect()
    same([tuple(r)[:6] for r in got], brute(rows, lambda i: i == 5))
    assert all(math.isfinite(r.score) and r.score <= 0 for r in got)


def test_probabilities_sum_to_one_and_follow_counts():
    counts = np.random.default_rng(0).poisson(3, (8, 8, 8))
    counts[:, 2, 5] += 500  # after class 2 comes class 5
    p = 10.0 ** train(counts, size=8).reshape(8, 8, 8)
    assert np.allclose(p.sum(2), 1, atol=1e-4)
    assert p[:, 2, 5].min() > 0.8 > 0.5 > p[:, 3, 5].max()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_tables(spark, folder):
    path = f"{data_root()}/{folder}"
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    got = lm_scoring(spark, path).collect()
    same([tuple(r)[:6] for r in got], brute(rows, lambda i: zlib.crc32(str(i).encode()) % 7 == 2))
    apart = [r for r in got if r.held_out]
    print("log10 a token", sum(r.score for r in apart) / sum(r.n_tokens for r in apart), sum(r.base_score for r in apart) / sum(r.n_tokens for r in apart))
    assert sum(r.score for r in apart) > 0.97 * sum(r.base_score for r in apart)
