"""What each quality filter removes, in every order in which the filters could run.

A document is only the set of filters that it fails, so documents are counted by that set. In a given order, a document
goes at the first filter that it fails: the minimum, over the filters it fails, of their places in the order. Taken for all
sets and all orders at once, this is a matrix product with minimum for the sum and addition for the product. The steps it
gives say into which cell each count goes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offsetvault.llm.text import as_bytes, blocks, free_name, prepared, span_hashes, spans, stored

IN_WORD = np.ones(256, bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
CAPITAL = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
SYMBOL = np.isin(np.arange(256), list(b"#$%&*|"))
#: The first byte of a character; other bytes continue one.
STARTS = np.arange(256) & 0xC0 != 0x80

#: Too few words, repetitive, shouting, symbols, a copy.
FILTERS = "ABCDE"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def removal_steps(failed: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The step at which each set of failed filters (rows of booleans) goes in each order (rows of the filters' places).

    Sets without a failed filter stay: their step is the number of filters.
    """
    cost = np.where(failed, 0, failed.shape[1])
    return np.minimum((cost[:, None] + places[None]).min(2), failed.shape[1])


def _interactions(filters: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    count = len(filters)
    orders = np.array(list(permutations(range(count))))
    places = np.argsort(orders, 1)
    failed = (np.arange(1 << count)[:, None] >> np.arange(count) & 1).astype(bool)
    steps = removal_steps(failed, places)
    names = ["".join(filters[f] for f in order) for order in orders]
    line = np.arange(len(orders))

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        weights = np.zeros((1 << count, 3), np.int64)
        np.add.at(weights, part["failed"].to_numpy(), part[["n", "good", "toxic"]].to_numpy())
        gone = np.zeros((len(orders), count + 1, 3), np.int64)
        np.add.at(gone, (line, steps), weights[:, None])
        fails = failed.T.astype(np.int64) @ weights[:, 0]  # per filter, in whatever order
        removed = gone[:, :count]
        shares = np.zeros(count, np.int64)
        np.add.at(shares, orders, removed[..., 0])
        alone = weights[1 << np.arange(count), 0]
        return pd.DataFrame({
            "part": part["part"].iloc[0], "filter_order": np.repeat(names, count), "step": np.tile(np.arange(1, count + 1, dtype=np.int32), len(orders)),
            "kept": (weights[:, 0].sum() - removed[..., 0].cumsum(1)).ravel(), "removed": removed[..., 0].ravel(),
            "redundant": (fails[orders] - removed[..., 0]).ravel(), "unique_fails": alone[orders].ravel(),
            "good_lost": removed[..., 1].ravel(), "toxic_lost": removed[..., 2].ravel(), "shapley": shares[orders].ravel()})

    return audit


def interactions(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row for each part, order of the filters and step.

    failures: part (string), failed (int, bit i for the i-th of ``filters``), good and toxic (boolean or null), a row for
    each document. removed: documents that go at this step; kept: those still there after it; redundant: those that fail
    this filter but went before; unique_fails: those that fail no other; good_lost and toxic_lost: how many of the removed
    are good or toxic; shapley: documents that the step's filter removes, summed over all orders. A null part is one named
    with the empty string. Without documents there are no rows.
    """
    prepared(failures.sparkSession)
    counted = failures.groupBy(F.coalesce("part", F.lit("")).alias("part"), "failed").agg(F.count("*").alias("n"), *(F.count_if(F.col(c)).alias(c) for c in ("good", "toxic")))
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)
    return counted.groupBy("part").applyInPandas(_interactions(filters), schema)  # a part has one row for each set of filters


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j, data, offsets in blocks(batch.column("text")):
            starts, ends, rows = spans(data, offsets, IN_WORD)
            words = np.bincount(rows, minlength=j - i)
            hashes = span_hashes(data, starts, ends)
            order = np.lexsort((hashes, rows))
            new = np.append(True, (hashes[order][1:] != hashes[order][:-1]) | (rows[order][1:] != rows[order][:-1]))[: len(rows)]
            distinct = np.bincount(rows[order][new], minlength=j - i)

            def held(kind: np.ndarray) -> np.ndarray:
                return np.diff(np.append(0, np.cumsum(kind[data]))[offsets])

            failed = (words < 50) + 2 * (100 * distinct < 65 * words) + 4 * (100 * held(CAPITAL) > 5 * held(STARTS)) + 8 * (held(SYMBOL) > 0)
            digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(offsets, offsets[1:])]
            rest = batch.slice(i, j - i)
            yield pa.RecordBatch.from_arrays([rest.column("id"), rest.column("part"), pa.array(digests, pa.binary()), pa.array(failed.astype(np.int32))], ["id", "part", "digest", "failed"])


def filter_failures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "source") -> DataFrame:
    """For each row of ``docs``: id, part, and failed, a bit for each filter.

    1: under 50 words; 2: under 65 % of the words are different; 4: over 5 % of the characters are capitals A-Z;
    8: holds one of ``#$%&*|``; 16: a row with a smaller ID has the same text. A null text counts as empty. Rows without an
    ID are no copies and have none.
    """
    prepared(docs.sparkSession)
    source = docs.select(F.col(id_column).alias("id"), F.col(part_column).cast("string").alias("part"), as_bytes(text_column).alias("text"))
    schema = T.StructType([*source.schema.fields[:2], T.StructField("digest", T.BinaryType()), T.StructField("failed", T.IntegerType())])
    measured = stored(source.mapInArrow(_measured, schema), "filter-measures")
    # Rows meet their text's first row by digest and ID, so that the many copies of one text stay apart.
    first = measured.groupBy("digest").agg(F.min("id").alias("id")).where("id is not null").withColumn("first", F.lit(True))
    copy = F.col("id").isNotNull() & F.col("first").isNull()
    return measured.join(first, ["digest", "id"], "left").select("id", "part", (F.col("failed") + F.when(copy, 16).otherwise(0)).alias("failed"))


def with_labels(failures: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``failures`` with good and toxic; of several labels with one ID, any counts."""
    name = free_name(failures, "labelled")
    flags = labels.groupBy(F.col(id_column).alias(name)).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return failures.join(flags, F.col("id") == F.col(name), "left").drop(name)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """How five quality filters interact on the documents of each source, in all 120 orders."""
    failures = filter_failures(spark.read.parquet(f"{folder}/documents.parquet"))
    return interactions(with_labels(failures, spark.read.parquet(f"{folder}/labels.parquet")))
