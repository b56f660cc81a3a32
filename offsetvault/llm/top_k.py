"""Exact nearest vectors by inner product, by Fagin's threshold algorithm.

Vectors are dealt into blocks. In a block each dimension has a list of the vectors sorted by that component. A search
reads the lists from the end that suits the query, scores the vectors it meets, and stops when no vector further down
could reach the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offsetvault.llm.text import prepared

_FOUND = "query_id long, vec_id long, score long"


class SortedLists:
    """The vectors of a block (rows of whole numbers) with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((*vectors.T[::-1], ids))
        last = np.flatnonzero(np.append(ids[order][1:] != ids[order][:-1], True))  # of rows with one ID, the largest vector
        self.ids, self.vectors = ids[order][last], vectors[order][last]
        # Doubles add whole numbers exactly up to 2**53.
        exact = float(np.abs(self.vectors).max(initial=0)) ** 2 * vectors.shape[1] < 2**53
        self.vectors = self.vectors.astype(np.float64 if exact else np.int64)
        self.order = np.argsort(self.vectors, 0)
        self.sorted = np.take_along_axis(self.vectors, self.order, 0)

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """IDs and scores of the ``k`` best vectors but the query's own; of equal scores the smaller IDs."""
        n, up = len(self.ids), query > 0
        used = np.flatnonzero(query)
        query = query.astype(self.vectors.dtype)
        seen = self.ids == own
        scores, rows, depth, step = np.zeros(0, self.vectors.dtype), np.zeros(0, np.int64), 0, 16
        while depth < n:
            reach = min(n, depth + step)
            met = np.zeros(n, bool)
            met[self.order[n - reach : n - depth, used[up[used]]]] = True
            met[self.order[depth:reach, used[~up[used]]]] = True
            if not len(used):  # all scores are 0
                met[depth:reach] = True
            new = np.flatnonzero(met & ~seen)
            seen |= met
            # Many rows are scored faster in place than copied out.
            more = self.vectors[new] @ query if len(new) * 16 < n else (self.vectors @ query)[new]
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, more])
            if len(rows) > k:
                top = scores >= np.partition(scores, -k)[-k]
                rows, scores = rows[top], scores[top]
            best = np.lexsort((self.ids[rows], -scores))[:k]
            rows, scores = rows[best], scores[best]
            if len(rows) == k and reach < n and len(used):
                bound = np.where(up, self.sorted[n - reach], self.sorted[reach - 1]) @ query
                if scores[-1] > bound:
                    break
            depth, step = reach, step * 4
        return self.ids[rows], scores.astype(np.int64)


def _searched(k: int):
    """Each block's rows come with its vectors first, then the queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, ids, vectors, lists = None, 0, [], [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("block", "size", "asks")])
            cuts = np.flatnonzero(np.any(keys[:, 1:] != keys[:, :-1], 0)) + 1
            for i, j in zip([0, *cuts], [*cuts, len(batch)]):
                if i == j:
                    continue
                part = batch.slice(i, j - i)
                own = part.column("id").to_numpy(zero_copy_only=False)
                here = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(j - i, -1)
                if (keys[0, i], keys[1, i]) != (block, size):
                    block, size, ids, vectors, lists = keys[0, i], keys[1, i], [], [], None
                if not keys[2, i]:
                    ids.append(own), vectors.append(here)
                    continue
                if not ids:
                    continue
                lists = lists or SortedLists(np.concatenate(ids), np.concatenate(vectors))
                found = [lists.search(q, v, k) for q, v in zip(own, here)]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(own, [len(f[0]) for f in found])), pa.array(np.concatenate([f[0] for f in found])), pa.array(np.concatenate([f[1] for f in found]))], ["query_id", "vec_id", "score"])

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0, id_column: str = "vec_id", vector_column: str = "embedding", block_rows: int = 8192) -> DataFrame:
    """The ``k`` vectors with the highest inner products for each query: query_id, rank (int, from 1), vec_id, score (long).

    Components become floor(scale * x). Of equal scores the smaller IDs come first. A query never finds its own ID; with
    fewer than ``k`` others it finds them all. Vectors are compared with those of equal length. Rows without an ID and
    vectors that are null, empty or hold a null, NaN or infinite component take no part. Of rows with equal IDs, the one
    with the largest vector counts.
    """
    prepared(vectors.sparkSession)

    def whole(df: DataFrame) -> DataFrame:
        vector = F.col("vector")
        return (df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
                .where(F.col("id").isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
                .select("id", F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"), F.size(vector).alias("size")))

    vectors, queries = whole(vectors), whole(queries)
    count = max(1, -(-vectors.count() // block_rows))
    asks = queries.groupBy("id", "size").agg(F.max("vector").alias("vector")).withColumn("asks", F.lit(1))
    rows = vectors.select("id", "vector", "size", F.pmod(F.xxhash64("id"), F.lit(count)).alias("block"), F.lit(0).alias("asks"))
    rows = rows.unionByName(asks.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>"))))
    found = rows.repartitionByRange(count, "block").sortWithinPartitions("block", "size", "asks").mapInArrow(_searched(k), _FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))
