"""Address rules case by case, the models on addresses that differ in style, and normalisation."""

import numpy as np
import pytest

from offsetvault.llm.url_filter import CELLS, filter_urls, log_probabilities, url_filter
from tests.conftest import data_root

CASES = [
    ("http://WWW.Example.com/en/a?x", "www.example.com", "/en/a", "www.example.com/en/", "allow"),
    ("https://a.www.example.com/en/", "a.www.example.com", "/en/", "www.example.com/en/", "allow"),
    ("https://blog.example.com/en/1", "blog.example.com", "/en/1", "example.com/en/", "block"),
    ("https://badexample.com/en/1", "badexample.com", "/en/1", "com/", "allow"),
    ("x://net/fr/#y", "net", "/fr/", "net/fr/", "block"), ("http://a.net/es/3", "a.net", "/es/3", "net/es/", "block"),
    ("http://a.net/en/3", "a.net", "/en/3", None, None), ("http://a.com", "a.com", "", None, None), ("http://a.com?p=/", "a.com", "", None, None),
    ("http://b.org/x://c.com/en/", "b.org", "/x://c.com/en/", None, None), ("no scheme.com/", "", "", None, None), ("", "", "", None, None), (None, "", "", None, None),
]


def test_rules(spark):
    rows = [(i, c[0], "kept") for i, c in enumerate(CASES)] * 2
    got = filter_urls(spark.createDataFrame(rows, "page_id int, url string, score string"))
    found = got.collect()
    assert len(found) == len(rows) and {r.verdict for r in found} <= {"allow", "block"}
    for r in found:
        _, host, path, rule, verdict = CASES[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert verdict in (None, r.verdict)


def test_empty(spark):
    assert filter_urls(spark.createDataFrame([], "url string")).collect() == []


def test_models_tell_styles_apart(spark):
    """Made-up addresses: blocked ones are full of digits and dashes, also where no rule fits."""
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("aeioulmnrst"), 7))
    junk = lambda: "-".join(str(x) for x in rng.integers(0, 9999, 4)) + "-xxx-pills"
    rows = [(f"http://{word()}.com/{word()}/{word()}", None) for _ in range(400)] + [(f"http://{word()}.net/es/{junk()}", None) for _ in range(400)]
    rows += [(f"http://{word()}.org/{word()}/{word()}", "allow") for _ in range(200)] + [(f"http://{word()}.org/{junk()}", "block") for _ in range(200)]
    found = [r for r in filter_urls(spark.createDataFrame(rows, "url string, truth string")).collect() if r.truth]
    assert np.mean([r.verdict == r.truth for r in found]) > 0.95


def test_probabilities_sum_to_one():
    counts = np.random.default_rng(0).integers(0, 3, CELLS)
    assert np.allclose(np.exp(log_probabilities(counts)).reshape(-1, 32).sum(1), 1)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_tables(spark, folder):
    path = f"{data_root()}/{folder}"
    got = url_filter(spark, path)
    assert got.count() == spark.read.parquet(f"{path}/pages.parquet").count()
    assert got.where("verdict is null or verdict not in ('allow', 'block')").count() == 0
