"""The filter audit against running the filters one after the other."""

import collections
import re
from itertools import permutations

import pytest

from offsetvault.llm.filter_audit import COUNTS, filter_failures, filter_interactions, interactions, with_labels
from tests.conftest import data_root


def fails(docs):
    """The letters of the failed filters of each (ID, text, source)."""
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for i, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield "".join(letter for letter, bad in (
            ("A", len(words) < 50), ("B", 100 * len(set(words)) < 65 * len(words)), ("C", 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)),
            ("D", bool(re.search(r"[#$%&*|]", text))), ("E", i is not None and first[text] < i)) if bad)


def one_by_one(docs, labels):
    """Run every order over every source's documents."""
    parts = collections.defaultdict(list)
    for (i, _, source), failed in zip(docs, fails(docs)):
        parts[source or ""].append((failed, *labels.get(i, (0, 0))))
    rows = {}
    for part, members in parts.items():
        total = collections.Counter()
        for order in permutations("ABCDE"):
            left, gone = members, []
            for step, letter in enumerate(order, 1):
                out = [m for m in left if letter in m[0]]
                left = [m for m in left if letter not in m[0]]
                total[letter] += len(out)
                rows[part, "".join(order), step] = [len(left), len(out), sum(letter in m[0] for m in gone), sum(m[0] == letter for m in members), sum(m[1] == 1 for m in out), sum(m[2] == 1 for m in out)]
                gone += out
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(total[order[step - 1]])
    return rows


def check(got, want):
    assert {(r.part, r.filter_order, r.step): [r[c] for c in COUNTS] for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_tables(spark, folder):
    folder = f"{data_root()}/{folder}"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    check(filter_interactions(spark, folder).collect(), one_by_one(docs, labels))


def test_odd_rows(spark):
    """Made-up texts: copies with equal and without IDs, no text, no source, one very long text."""
    long = " ".join(map(str, range(60_000)))
    docs = [(1, "A B", "s"), (1, "A B", "s"), (2, "A B", "t"), (None, "A B", None), (3, None, None), (4, "", "s"), (5, long, "s"), (6, "é" * 100 + "ABCDE", "t"), (7, "x #", ""), (8, "w " * 50, "s")]
    labels = spark.createDataFrame([(1, 1, 0), (3, None, 1), (3, 1, None), (9, 1, 1)], "doc_id long, quality int, toxic int")
    df = spark.createDataFrame([(*d, 0, "") for d in docs], "doc_id long, text string, source string, failed int, id string")
    failures = filter_failures(df)
    got = collections.Counter((r.id, "".join(c for k, c in enumerate("ABCDE") if r.failed >> k & 1)) for r in failures.collect())
    assert got == collections.Counter(zip([d[0] for d in docs], fails(docs)))
    check(interactions(with_labels(failures, labels)).collect(), one_by_one(docs, {1: (1, 0), 3: (1, 1)}))
    assert filter_failures(df.limit(0)).count() == 0 and interactions(with_labels(filter_failures(df.limit(0)), labels)).count() == 0
