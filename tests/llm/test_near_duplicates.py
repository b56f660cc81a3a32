"""Near-duplicates against comparing all pairs."""

import random
import re

import pytest

from offsetvault.llm.near_duplicates import components, keep_one_of_each, near_duplicates, shared_nodes
from tests.conftest import data_root


def brute(rows, limit=0.8, n=5):
    """Rows (id, text) to a sorted list of (id, set_id, class_id, n_links)."""
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets.append(frozenset(tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))) if w else frozenset())
    where = {}
    for k, s in enumerate(sets):
        for g in s:
            where.setdefault(g, []).append(k)
    near = [set() for _ in rows]
    for k, s in enumerate(sets):
        common = {}
        for g in s:
            for m in where[g]:
                common[m] = common.get(m, 0) + 1
        near[k] = {m for m, c in common.items() if m != k and c >= limit * (len(s) + len(sets[m]) - c) - 1e-9}
    label = list(range(len(rows)))
    for k in range(len(rows)):
        if label[k] == k:
            todo = [k]
            while todo:
                for m in near[todo.pop()]:
                    if label[m] != k:
                        label[m] = k
                        todo.append(m)
    least = lambda ids: min((i for i in ids if i is not None), default=None)
    out = []
    for k, (i, _) in enumerate(rows):
        same = [rows[m][0] for m in range(len(rows)) if sets[k] and sets[m] == sets[k]] or [i]
        out.append((i, least(same), least([rows[m][0] for m in range(len(rows)) if label[m] == label[k]]), len(near[k])))
    return sorted(out, key=str)


def made_up(groups, size, words=60, seed=4):
    """Groups of made-up texts, each an edit of its group's first one, and texts that share a long passage only."""
    rng = random.Random(seed)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    out, passage = [], text(25)
    for _ in range(groups):
        first = text(words)
        for _ in range(size):
            own = list(first)
            if rng.random() < 0.8:
                own[rng.randrange(words)] = f"e{rng.randrange(10**6)}"
            out.append(" ".join(own))
        out.append(" ".join(passage + text(20)))
    return list(enumerate(out))


ODD = [(1, None), (2, ""), (3, "one two"), (4, "One, two!"), (5, "..."), (6, "..."), (7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (8, "x " * 90_000), (9, "x x x x x x"), (None, "alone here")]


@pytest.mark.parametrize("rows", [ODD, [], made_up(12, 6), made_up(1, 700)])
def test_made_up_rows(spark, rows):
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, class_id int")
    want = brute(rows)
    assert sorted(map(tuple, near_duplicates(df).collect()), key=str) == want
    kept = keep_one_of_each(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, c, _ in want if i is None or i == c}


def test_pairs_in_large_buckets_are_found(spark):
    """Pairs exactly at the limit, though every bucket that two texts share is split as far as can be."""
    rows = []
    for i in range(3000):
        words = [f"w{i}x{k}" for k in range(94)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:-10] + [f"v{i}x{k}" for k in range(10)]))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), bucket=1).where("id % 2 = 1 and class_id = id - 1").count()
    assert got >= 0.998 * 3000


def test_rows_alone_in_their_node_are_not_joined(spark):
    nodes = spark.range(20_000).selectExpr("id AS row", "IF(id < 30, id % 10, id) AS node").localCheckpoint()
    shared = shared_nodes(nodes, nodes.groupBy("node").count().where("count > 1").localCheckpoint())
    assert {tuple(r) for r in shared.collect()} == {(i % 10, i, 3) for i in range(30)}
    plan = shared._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("ArrowEvalPython")  # rows are dropped before the join


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201), (300, 300)], "row long, to long")
    assert {tuple(r) for r in components(edges).collect()} == {(i, 0) for i in range(1, 101)} | {(201, 200)}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_tables(spark, folder):
    docs = spark.read.parquet(f"{data_root()}/{folder}/documents.parquet").select("doc_id", "text")
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=str) == brute([tuple(r) for r in docs.collect()])
