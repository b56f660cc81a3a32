"""Vector codes against all distances in plain Python, ties and far groups included."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from offsetvault.llm.vector_codes import EntryTree, compress, vector_codes
from tests.conftest import data_root


def brute_force(rows, parts=4, entries=256, rounds=4):
    """rows: (ID, vector). Returns sorted (ID, code, error) and the codebooks."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0], r[1]))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for _, v in kept] for p in range(parts)]
    books, codes, errors = [], [], [0] * len(kept)
    for vectors in cut:
        book = np.array(vectors[:entries])
        vectors = np.array(vectors)
        for step in range(rounds + 1):
            distances = ((vectors[:, None] - book[None]) ** 2).sum(2)
            nearest = distances.argmin(1)  # the first of several
            if step < rounds:
                for e in set(nearest.tolist()):
                    own = vectors[nearest == e]
                    book[e] = own.sum(0) // len(own)
        books.append(book.tolist())
        codes.append(nearest)
        errors = [a + int(b) for a, b in zip(errors, distances.min(1))]
    return sorted((i, bytes(int(c[k]) for c in codes), errors[k]) for k, (i, _) in enumerate(kept)), books


def check(df, entries=256):
    rows = [(r.vec_id, r.embedding) for r in df.select("vec_id", "embedding").collect()]
    codes, books = compress(df, entries=entries)
    want, want_books = brute_force(rows, entries=entries)
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in codes.collect()) == want
    assert books.tolist() == want_books


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_tables(spark, folder):
    check(spark.read.parquet(f"{data_root()}/{folder}/embeddings.parquet"))


def test_query(spark):
    folder = f"{data_root()}/odd"
    got = vector_codes(spark, folder).collect()
    labels = {r.vec_id: r.label for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    totals = {}
    for r in got:
        totals[labels[r.vec_id]] = totals.get(labels[r.vec_id], 0) + r.error
    assert None in totals and all(r.label_error == totals[labels[r.vec_id]] for r in got)
    assert len({r.codebooks_sha256 for r in got}) == 1 and all(len(r.code) == 8 for r in got)


def test_odd_rows(spark):
    bad = [[float("nan")] * 8, [float("inf")] + [0.0] * 7, [None] + [0.0] * 7, None, []]
    rows = [(i, v, "x", i) for i, v in enumerate(bad)] + [(7 + i % 3, [(i * k % 5) / 7 - 0.3 for k in range(8)], "y", i) for i in range(60)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string, error long")
    check(df)
    check(df, entries=3)
    assert compress(df.where("vec_id < 5")).codes.count() == 0
    longer = df.union(df.where("vec_id = 7").limit(1).withColumn("embedding", F.array_repeat(F.lit(1.0), 12)))
    assert compress(longer).codes.count() == 60


def test_tree_skips_groups():
    rng = np.random.default_rng(3)
    centres = rng.integers(-3000, 3000, (20, 16))
    entries = (centres[rng.integers(0, 20, 256)] + rng.integers(-90, 90, (256, 16))).astype(float)
    entries[100:110] = entries[50]  # equal entries: the lowest number wins
    vectors = np.concatenate([entries, entries + rng.integers(-50, 50, entries.shape), (entries[:-1] + entries[1:]) // 2])
    number, squared, compared = EntryTree(entries).search(vectors)
    distances = ((vectors[:, None] - entries[None]) ** 2).sum(2)
    assert (number == distances.argmin(1)).all() and (squared == distances.min(1)).all()
    assert compared < distances.size / 3
