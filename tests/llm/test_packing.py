"""Packing: a round trip through the sequences, the tokenizer's own IDs, and cuts against brute force."""

import collections
import os
import subprocess
import sys

import numpy as np
import pytest
from tokenizers import Tokenizer

from offsetvault.llm.packing import best_cuts, pack_documents
from tests.conftest import data_root

# Made-up texts, some with the text of a special token.
ROWS = [(1, "A first text. It has two sentences."), (2, None), (3, ""), (4, "word " * 30_000), (5, "<|endoftext|> is text\n\n  été 😀"), (5, "again"), (7, "one <|endoftext|><|endoftext|>\n two <|endoftext|"), (8, "<|endoftext|>" * 3000), (None, "no ID"), (6, "x" * 5000)]


def check(rows, pieces, size):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = collections.Counter((i, (*tokenizer.encode(t or "", add_special_tokens=False).ids, 0)) for i, t in rows)
    line = sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    at = collections.Counter()
    got, own = collections.Counter(), []
    for p in line:  # documents keep their order, so their pieces follow each other
        assert p.offset == at[p.sequence_id] and p.length * 4 == len(p.ids) and p.start == len(own)
        at[p.sequence_id] += p.length
        own += np.frombuffer(p.ids, "<u4").tolist()
        if len(own) == p.doc_tokens:
            got[(p.doc_id, tuple(own))] += 1
            own = []
    assert got == want and not own and max(at.values(), default=0) <= size
    return sum(at.values()), len(at)


@pytest.mark.parametrize("rows,size", [(ROWS, 1024), (ROWS, 64), ([], 1024)])
def test_round_trip(spark, rows, size):
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int")
    check(rows, pack_documents(df, size=size).collect(), size)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_tables(spark, folder):
    docs = spark.read.parquet(f"{data_root()}/{folder}/documents.parquet").select("doc_id", "text")
    tokens, sequences = check([tuple(r) for r in docs.collect()], pack_documents(docs).collect(), 1024)
    assert tokens / (sequences * 1024) > 0.985


def test_sentences_are_seldom_cut(spark):
    docs = spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet").select("doc_id", "text")
    last = {}
    for p in sorted(pack_documents(docs).collect(), key=lambda p: (p.sequence_id, p.offset)):
        last[p.sequence_id] = p
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole = [p.start + p.length == p.doc_tokens or tokenizer.decode(np.frombuffer(p.ids, "<u4")[-1:].tolist()).endswith((".", "!", "?", "\n")) for p in last.values()]
    assert sum(whole) > 0.8 * len(whole)


def test_ranks_without_added_tokens_are_refused(spark, tmp_path):
    ranks = tmp_path / "ranks.tiktoken"
    ranks.write_bytes(b"YQ== 0\n")
    with pytest.raises(FileNotFoundError):
        pack_documents(spark.createDataFrame([(1, "a")], "doc_id long, text string"), str(ranks))


def test_cuts_are_best():
    rng = np.random.default_rng(5)
    for _ in range(50):
        at = np.cumsum(rng.integers(1, 7, 12))
        penalty = rng.integers(0, 4, 12)
        cost = {0: 0}
        for j, p in zip(at.tolist(), penalty.tolist()):
            cost[j] = p + min(cost[i] + 10 - (j - i) for i in cost if j - i <= 10)
        cuts = best_cuts(at, penalty, 10)
        steps = np.diff(np.append(0, cuts))
        assert steps.max() <= 10 and cuts[-1] == at[-1]
        assert (10 - steps).sum() + sum(penalty[at.tolist().index(c)] for c in cuts) == cost[int(at[-1])]


def test_workers_give_memory_back():
    """Small objects among large made-up batches, as in a Python worker that goes on to other tasks, don't keep freed memory."""
    code = """
import os, pyarrow as pa
from offsetvault.llm.text import blocks
held = lambda: int(open("/proc/self/statm").read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20
texts, before = pa.array([b"x" * 1000] * 2000, pa.binary()), held()
parts = [bytes(50_000) for _ in range(4000)]
last = parts.pop()
del parts
for _ in blocks(texts):
    pass
print(held() - before)
"""
    assert int(subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout) < 50
