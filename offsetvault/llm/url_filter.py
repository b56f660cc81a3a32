"""Judge page addresses by rules for hosts and paths, and the rest by two character language models.

One Markov model is counted from the addresses that the rules allow, one from those they block. Each predicts a character
from up to three before it; longer contexts are smoothed with shorter ones. An address is allowed when the difference of
its log-likelihoods under the two models, a character, reaches a limit calibrated on addresses left out of the counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offsetvault.llm.text import as_bytes, blocks, free_name, prepared

#: (host, path, verdict): a rule holds for its host and all subdomains.
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]

#: 32 symbols: 0 start or end, 1-26 letters, 27 digits, 28 "/", 29 ".", 30 other ASCII marks, 31 the rest.
SYMBOLS = np.full(256, 31, np.int64)
SYMBOLS[:128] = 30
SYMBOLS[0] = 0
SYMBOLS[ord("a") : ord("z") + 1] = SYMBOLS[ord("A") : ord("Z") + 1] = np.arange(1, 27)
SYMBOLS[ord("0") : ord("9") + 1] = 27
SYMBOLS[[ord("/"), ord(".")]] = 28, 29
ORDER = 4
CELLS = 32**ORDER


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty where it is null or has no ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of size, name and verdict; null if none does."""
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p), F.struct(F.lit(len(h + p)).alias("size"), F.lit(h + p).alias("name"), F.lit(v).alias("verdict"))) for h, p, v in rules]
    return F.array_max(F.array_compact(F.array(*fits)))


def _grams(urls: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, gram of each character, rows) with the three characters before each; one more ends each address."""
    ended = pc.binary_join_element_wise(urls.cast(pa.binary()), pa.scalar(b"\0"), pa.scalar(b""))
    for i, j, data, offsets in blocks(ended):
        symbols, rows = SYMBOLS[data], np.repeat(np.arange(j - i), np.diff(offsets))
        since = np.arange(len(data)) - offsets[rows]
        grams = symbols.copy()
        for back in range(1, ORDER):
            grams[back:] += np.where(since[back:] >= back, symbols[:-back], 0) << 5 * back
        yield i, j, grams, rows


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, CELLS), np.int64)
    for batch in batches:
        accepted = batch.column("accepted").to_numpy(zero_copy_only=False).astype(np.int64)
        for i, _, grams, rows in _grams(batch.column("url")):
            counts += np.bincount(grams + accepted[i + rows] * CELLS, minlength=2 * CELLS).reshape(2, -1)
    for part, own in enumerate(counts.reshape(64, -1)):
        if own.any():
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": [zlib.compress(own.tobytes(), 1)]})


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(*(c.to_pylist() for c in batch.columns)):
            found[part] = found.get(part, 0) + np.frombuffer(zlib.decompress(counts), np.int64)
    for part, counts in found.items():
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": [zlib.compress(counts.tobytes(), 1)]})


def log_probabilities(counts: np.ndarray, weight: float = 2.0) -> np.ndarray:
    """log P(character | three before it) for each gram; each order takes ``weight`` pseudo-counts from the next shorter one."""
    p = np.full(32, 1 / 32)
    for order in range(1, ORDER + 1):
        own = counts.reshape(-1, 32**order).sum(0).reshape(-1, 32)
        p = (own + weight * np.tile(p.reshape(-1, 32), (own.shape[0] // max(1, p.size // 32), 1))) / (own.sum(1, keepdims=True) + weight)
    return np.log(p).ravel()


def train(labelled: DataFrame) -> np.ndarray:
    """For each gram, how much likelier accepted addresses make it. labelled: url (binary), accepted."""
    parts = labelled.select("url", "accepted").mapInArrow(_counted, "part int, counts binary")
    counts = np.zeros((64, CELLS // 32), np.int64)
    for row in parts.repartition("part").mapInArrow(_summed, "part int, counts binary").collect():  # 64 parts of fixed size
        counts[row.part] = np.frombuffer(zlib.decompress(row.counts), np.int64)
    rejected, accepted = counts.reshape(2, -1)
    return (log_probabilities(accepted) - log_probabilities(rejected)).astype(np.float32)


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, url_column: str = "url", held_out: int = 5) -> DataFrame:
    """``pages`` with host, path, rule, verdict (allow or block) and score (double); they replace columns of those names.

    The longest of the ``rules`` that fits decides. Where none does, the models learnt from the rules' own verdicts do:
    score, the log-likelihood difference a character, must reach a limit. The limit is the middle one of those that give the
    fewest errors, both kinds weighted alike, on every ``held_out``-th labelled address by hash, which training leaves out.

    Null addresses and those without ``://`` have an empty host and path, and are judged as the text they are (null as
    an empty one). Without addresses of both kinds to learn from, the limit allows all that no rule decides.
    """
    spark = pages.sparkSession
    prepared(spark)
    pages = pages.drop("host", "path", "rule", "verdict", "score")
    host, path = host_and_path(F.col(url_column))
    rule = free_name(pages, "matching")
    judged = pages.withColumns({"host": host, "path": path}).withColumn(rule, matching_rule(F.col("host"), F.col("path"), rules))
    labelled = judged.where(F.col(rule).isNotNull()).select(as_bytes(url_column).alias("url"), (F.col(rule)["verdict"] == "allow").alias("accepted"))
    apart = F.pmod(F.xxhash64("url"), F.lit(held_out)) == 0
    ratio = spark.sparkContext.broadcast(train(labelled.where(~apart)))  # 32**4 numbers

    @F.pandas_udf("double")
    def score(urls):
        out = np.zeros(len(urls))
        for i, j, grams, rows in _grams(pa.array(urls, pa.binary())):
            out[i:j] = np.bincount(rows, ratio.value[grams], j - i) / np.bincount(rows, minlength=j - i)
        return type(urls)(out)

    bins = labelled.where(apart).groupBy("accepted", F.floor(F.least(F.greatest(score("url"), F.lit(-8.0)), F.lit(8.0)) * 100).alias("bin")).count().collect()
    errors = np.zeros((2, 1602))  # by accepted: those under each limit
    for r in bins:
        errors[int(r.accepted), r.bin + 801 :] += r["count"]
    limit = -np.inf
    if errors[:, -1].all():
        wrong = errors[1] / errors[1, -1] + 1 - errors[0] / errors[0, -1]
        limit = (np.median(np.flatnonzero(wrong <= wrong.min() + 1e-9)) - 800) / 100
    verdict = F.coalesce(F.col(rule)["verdict"], F.when(F.col("score") >= float(limit), "allow").otherwise("block"))
    return judged.withColumn("score", score(as_bytes(url_column))).withColumns({"rule": F.col(rule)["name"], "verdict": verdict}).drop(rule)


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, the rule that fits and the verdict for every page."""
    return filter_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict", "score")
