"""Benchmark decontamination against a brute-force version."""

import hashlib
import re

import pytest

from offsetvault.llm.decontamination import benchmark_decontamination, benchmark_hits, remove_contaminated
from tests.conftest import data_root

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items, n=10):
    windows = {}
    for i, text in items:
        w = words(text)
        if i is not None and w:
            for k in range(max(1, len(w) - n + 1)):
                windows.setdefault(tuple(w[k : k + n]), set()).add(str(i))
    out = []
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if x := windows.get(tuple(w[k : k + size])):
                    hit |= {*range(k, k + size)}
                    found |= x
        out.append((i, len(w), len(hit), tuple(sorted(found))))
    return sorted(out, key=str)


TEXT = "one two three four five six seven eight nine ten eleven twelve thirteen"
ITEMS = [(1, TEXT), (2, "Short item"), (10, "solo"), (3, TEXT), (4, None), (5, ""), (None, "never reported words"), (6, "a a a a a a a a a a a a"), (7, "été à la plage")]
DOCS = [
    (1, f"before {TEXT.upper()} after"), (2, "one two three four five six seven eight nine"), (3, "x three-four,five six seven eight nine ten eleven twelve y"),
    (4, None), (5, ""), (6, "a " * 30), (7, "a short item, solo"), (8, "never reported words"), (9, "Été à la plage; été à la plage"), (9, "été à la plage"), (None, TEXT),
    (10, "filler " * 70_000 + TEXT), (11, "SOLO"),
]


@pytest.mark.parametrize("docs,items", [(DOCS, ITEMS), (DOCS, []), ([], ITEMS)])
def test_made_up_rows(spark, docs, items):
    d = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, n_words int")
    b = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(((r.id, r.n_words, r.n_hit, tuple(r["items"])) for r in benchmark_hits(d, b).collect()), key=str) == brute(docs, items)
    kept = remove_contaminated(d, b)
    assert kept.columns == d.columns
    hit = {x[0] for x in brute(docs, items) if x[2]}
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(i) for i, _ in docs if i is None or i not in hit)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_tables(spark, folder):
    path = f"{data_root()}/{folder}"
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{path}/{t}.parquet").select(i, "text").collect()] for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    want = [(i, n, h, len(x), hashlib.sha256(",".join(x).encode()).hexdigest(), h > 0) for i, n, h, x in brute(docs, items)]
    assert sorted(map(tuple, benchmark_decontamination(spark, path).collect()), key=str) == want
