"""Secret scans against Python's re, and the trigram queries."""

import hashlib
import re

import pytest

from offsetvault.llm.secret_scan import BASE, MORE, scan_secrets, secret_scan, trigram_query
from tests.conftest import data_root


def brute(text, rules):
    found = []
    for order, rule in enumerate(rules):
        found += [(m.start(), order, f"{rule.kind}:{m.start()}:{m.end()}") for m in re.finditer(rule.pattern, text or "") if len(m.group(rule.group)) >= rule.least]
    return ",".join(x[2] for x in sorted(found))


# All credentials here are made up for the test.
TEXTS = [
    None, "", "no secret, no token", 'é password = "hunter2hunter2" and TOKEN:abcdef', "secret=token: abcdefgh", "secret=short token=longer_one", "api_key='0123456789abcdef0123456789abcdef'",
    "ApiKey==abcdefg", "AKIA" + "Z" * 16, "AKIA" + "Z" * 15, "xAKIAAKIA" + "9" * 30 + "a", "f" * 23, "f" * 24 + "g" + "0" * 50, "😀 " * 9 + "passwd : x.y/z=1",
    "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a" * 36, "eyJ" + "a" * 12 + "." + "b" * 12 + ".c", "token = " * 400, "word " * 60_000 + "secret:abcdefghi", "tok en sec ret pas swo",
]


@pytest.mark.parametrize("texts", [TEXTS, []])
def test_made_up_texts(spark, texts):
    rows = [(None if i % 7 == 6 else i % 17, t, "x", 1) for i, t in enumerate(texts)] * 2
    got = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, secrets string, kinds int")).collect()
    key = lambda x: (str(x[0]), str(x[1]))
    assert sorted(((r.doc_id, r.text, ",".join(f"{s.kind}:{s.start}:{s.end}" for s in r.secrets)) for r in got), key=key) == sorted(((i, t, brute(t, BASE + MORE)) for i, t, *_ in rows), key=key)


def test_trigram_queries():
    assert trigram_query("[0-9a-f]{24,}") == []
    assert trigram_query("AKIA[A-Z0-9]+") == [[frozenset({"aki", "kia"})]]
    assert trigram_query("ab(cd|e)?x+yz") == []
    assert trigram_query("(abc|xyz)[0-9]+tail") == [[frozenset({"abc"}), frozenset({"xyz"})], [frozenset({"tai", "ail"})]]
    assert frozenset({"pik", "ike", "key", "api"}) in trigram_query(BASE[0].pattern)[0]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_tables(spark, folder):
    path = f"{data_root()}/{folder}"
    rows = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()
    want = {r.doc_id: (hashlib.sha256(brute(r.text, BASE).encode()).hexdigest(), brute(r.text, BASE + MORE)) for r in rows}
    got = secret_scan(spark, path)
    assert got.columns == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    assert {r.doc_id: (r.base_sha256, r.spans) for r in got.collect()} == want
