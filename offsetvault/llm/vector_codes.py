"""Compress vectors into short codes: each part of a vector becomes the number of the nearest entry in that part's codebook.

The nearest entry is searched for in a tree (a geometric near-neighbour access tree). A node has split points, and each
other entry belongs to its nearest one. Each split point keeps the least and greatest distance to every group, so that a
vector's distances to the split points rule out whole groups. Codebooks improve over a few rounds; Spark adds up the parts
that chose each entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offsetvault.llm.text import prepared, stored

#: Relative room for rounding in square roots: a group goes only if it is farther by more than that.
ROUNDING = 1e-9
#: Vectors that a task searches for at once.
CHUNK = 4096


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of a to all of b: whole numbers in doubles, exact below 2**53."""
    return (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)


class EntryTree:
    """Some entries of a codebook: split points, and trees of the entries nearest to each."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None, splits: int = 12):
        numbers = np.arange(len(entries)) if numbers is None else numbers
        chosen, apart = [0], squares(entries, entries[:1])[:, 0]
        while len(chosen) < min(splits, len(entries)) and apart.max() > 0:  # each next one is the farthest from those before
            chosen.append(int(apart.argmax()))
            apart = np.minimum(apart, squares(entries, entries[chosen[-1:]])[:, 0])
        if apart.max() == 0:  # every entry is equal to a split point
            chosen = list(range(len(entries)))
        self.points, self.numbers = entries[chosen], numbers[chosen]
        rest = np.setdiff1d(np.arange(len(entries)), chosen)
        distances = squares(entries[rest], self.points)
        nearest = distances.argmin(1)
        groups = np.unique(nearest)
        self.groups = [EntryTree(entries[rest[nearest == g]], numbers[rest[nearest == g]], splits) for g in groups]
        roots = np.sqrt(distances)
        self.least = np.array([roots[nearest == g].min(0) for g in groups])
        self.most = np.array([roots[nearest == g].max(0) for g in groups])

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """The nearest entry of each vector (of several the lowest number), its squared distance, and how many distances it took."""
        best, number = np.full(len(vectors), np.inf), np.full(len(vectors), np.iinfo(np.int64).max)
        return number, best, self._search(vectors, np.arange(len(vectors)), best, number)

    def _search(self, vectors: np.ndarray, rows: np.ndarray, best: np.ndarray, number: np.ndarray) -> int:
        distances = squares(vectors[rows], self.points)
        least = distances.min(1)
        lowest = np.where(distances == least[:, None], self.numbers, np.iinfo(np.int64).max).min(1)
        better = (least < best[rows]) | ((least == best[rows]) & (lowest < number[rows]))
        best[rows[better]], number[rows[better]] = least[better], lowest[better]
        roots, count = np.sqrt(distances), distances.size
        for group, low, high in zip(self.groups, self.least, self.most):
            reach = np.sqrt(best[rows])[:, None]
            room = ROUNDING * (roots + reach + high)
            # An entry of the group can be within reach only if its distance to each split point fits.
            near = ((roots - reach <= high + room) & (roots + reach >= low - room)).all(1)
            if near.any():
                count += group._search(vectors, rows[near], best, number)
        return count


def whole_numbers(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors as an array of (part, row, component)."""
    rows = len(column)
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, parts, -1)
    if vectors.size and np.abs(vectors).max() ** 2 * 4 * vectors.shape[2] >= 2**53:
        raise ValueError("components are too large for exact distances; use a smaller scale")
    return vectors.transpose(1, 0, 2)


def _chosen(books: np.ndarray):
    """For each chunk of vectors: (first row, row after the last, parts, entry numbers, squared distances)."""
    trees = [EntryTree(book) for book in books if len(book)]

    def choose(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        for i in range(0, len(column), CHUNK):
            parts = whole_numbers(column.slice(i, CHUNK), len(books))
            found = [tree.search(part) for tree, part in zip(trees, parts)]
            yield i, i + parts.shape[1], parts, np.stack([f[0] for f in found]), np.stack([f[1] for f in found])

    return choose


def _sums(books: np.ndarray):
    """Per task, part and entry: the sum of the parts that chose it, component by component, and their number."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        choose = _chosen(books)
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for _, _, parts, entries, _ in choose(batch.column("vector")):
                for k in range(len(books)):
                    np.add.at(sums[k], entries[k], parts[k].astype(np.int64))
                    counts[k] += np.bincount(entries[k], minlength=books.shape[1])
        part, entry = np.nonzero(counts)
        place = np.tile(np.arange(books.shape[2]), len(part))
        part, entry = np.repeat(part, books.shape[2]), np.repeat(entry, books.shape[2])
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(place), pa.array(sums[part, entry, place]), pa.array(counts[part, entry])], ["part", "entry", "place", "total", "n"])

    return add


def _coded(books: np.ndarray):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        choose = _chosen(books)
        for batch in batches:
            for i, j, _, entries, distances in choose(batch.column("vector")):
                codes = entries.T.astype(np.uint8)
                rows = batch.slice(i, j - i)
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in rows.schema.names[1:]), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(distances.sum(0).astype(np.int64))],
                                                 [*rows.schema.names[1:], "code", "error"])

    return code


class Compressed(NamedTuple):
    """codes: the ID, kept columns, code (one byte for each part) and error; books: (part, entry, component) whole numbers."""

    codes: DataFrame
    books: np.ndarray


def compress(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", keep: tuple[str, ...] = (), scale: float = 1024.0,
             parts: int = 4, entries: int = 256, rounds: int = 4) -> Compressed:
    """Codes of all vectors, and the codebooks they refer to.

    Components become floor(scale * x). A codebook starts as the parts of the vectors with the ``entries`` (256 at most)
    smallest IDs; each round replaces every entry that a part chose by the floor of their mean. error is the sum of the
    squared distances between a vector's parts and their entries.

    Vectors that are null, empty or hold a null, NaN or infinite component take no part, nor do those that differ in
    length from the one with the smallest ID. That length must be a multiple of ``parts``. Rows with equal or null IDs
    are vectors of their own; null IDs come first. Without vectors there are no codes and no entries.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part, so a codebook has 1 to 256 entries")
    prepared(vectors.sparkSession)
    vector = F.col("vector")
    source = vectors.select(F.col(vector_column).cast("array<double>").alias("vector"), F.col(id_column).alias("id"), *(F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)))
    source = source.where((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    source = stored(source.withColumn("vector", F.transform(vector, lambda x: F.floor(x * scale))), "codes-vectors")
    first = source.orderBy("id", "vector").select("vector").first()
    length = len(first.vector) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    source = source.where(F.size("vector") == length)
    start = [r.vector for r in source.orderBy("id", "vector").select("vector").limit(entries).collect()]
    books = np.array(start, np.float64).reshape(len(start), parts, -1).transpose(1, 0, 2) if start else np.zeros((parts, 0, length // parts))
    for _ in range(rounds if start else 0):
        sums = source.select("vector").mapInArrow(_sums(books), "part long, entry long, place long, total long, n long")
        means = sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()  # one row for each number in the codebooks
        books = books.copy()
        books[means.part, means.entry, means.place] = means.total // means.n
    fields = [*source.schema.fields[1:], T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())]
    codes = source.mapInArrow(_coded(books), T.StructType(fields)).toDF(id_column, *keep, "code", "error")
    return Compressed(codes, books.astype(np.int64))


def with_group_total(df: DataFrame, group: str, value: str, name: str, id_column: str, salts: int = 32) -> DataFrame:
    """``df`` with the sum of ``value`` over all rows with an equal ``group``, nulls together.

    Totals go to ``salts`` places each, so that the rows of one large group need not meet in one task.
    """
    totals = df.groupBy(F.col(group).alias("of")).agg(F.sum(value).alias(name)).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<long>")))
    dealt = df.withColumn("place", F.pmod(F.xxhash64(id_column), F.lit(salts)))
    return dealt.join(totals, F.col(group).eqNullSafe(F.col("of")) & (F.col("place") == F.col("salt"))).drop("of", "salt", "place")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code, what it loses, what all vectors with its label lose, and a checksum of the codebooks."""
    codes, books = compress(spark.read.parquet(f"{folder}/embeddings.parquet"), keep=("label",))
    codes = with_group_total(stored(codes, "codes"), "label", "error", "label_error", "vec_id")
    checksum = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))
