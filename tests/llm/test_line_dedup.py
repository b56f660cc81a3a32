"""Line dedup against a brute-force version."""

import collections
import hashlib

import numpy as np
import pytest

from offsetvault.llm.line_dedup import SPACE, _bits, drop_repeated_lines, filter_size, line_dedup
from tests.conftest import data_root

# Made-up texts, with line ends, cases and white space that the rule must see through.
SHARED = "A line that many documents share"
ROWS = [
    (1, f"{SHARED}\nown line of the first document"), (2, f"  {SHARED.upper()}\t\n{SHARED}\n"), (3, SHARED), (4, None), (5, ""),
    (6, "short\nshort"), (7, "short"), (8, "short"), (9, "é" * 19), (10, "é" * 19), (11, "é" * 19), (12, "É" * 20), (13, "é" * 20),
    (14, "\n\n"), (15, "in two documents only, this line"), (16, "in two documents only, this line"), (17, "long " * 50_000), (None, SHARED),
]


def brute(rows, least=20, docs=3):
    where = collections.defaultdict(set)
    keys = lambda text: [(line, line.strip(SPACE).lower()) for line in (text or "").encode().split(b"\n")]
    for i, text in rows:
        if i is not None:
            for _, k in keys(text):
                if len(k.decode()) >= least:
                    where[k].add(i)
    out = []
    for i, text in rows:
        lines = keys(text)
        kept = [x for x, k in lines if i is None or len(where.get(k, ())) < docs or max(where[k]) == i]
        out.append((i, len(lines), len(lines) - len(kept), hashlib.sha256(b"\n".join(kept)).hexdigest()))
    return sorted(out, key=str)


def result(df):
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, hashlib.sha256(r.text.encode()).hexdigest()) for r in df.collect()), key=str)


@pytest.mark.parametrize("rows", [ROWS, ROWS + ROWS[:3], []])
def test_made_up_rows(spark, rows):
    df = spark.createDataFrame([(*r, "x", 7) for r in rows], "doc_id long, text string, line_keys string, n_lines int")
    got = drop_repeated_lines(df)
    assert got.columns == ["doc_id", "text", "line_keys", "n_lines", "n_dropped"]
    assert result(got) == brute(rows)


def test_full_filter_changes_nothing(spark):
    rows = [(i, f"line number {j} of a made-up text\n" * 2 + SHARED) for i in range(300) for j in (i, i % 40)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert result(drop_repeated_lines(df, filter_bits=1 << 19)) == brute(rows)


@pytest.mark.parametrize("lines", [3_000_000, 6_000_000])
def test_filters_grow_with_the_lines(lines):
    """Unique random keys: a new one seldom finds both of its bits set, however many there are."""
    size, rng = filter_size(lines), np.random.default_rng(1)
    held, new = (_bits(rng.integers(0, 1 << 63, (n, 2)).astype(np.uint64), size) for n in (lines, 100_000))
    full = np.zeros(size, bool)
    full[held.ravel()] = True
    assert full[new].all(1).mean() < 0.02
    assert filter_size(0) == 1 << 26 and filter_size(10**12) == 1 << 30


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_tables(spark, folder):
    path = f"{data_root()}/{folder}"
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, line_dedup(spark, path).collect()), key=str) == brute(rows)
