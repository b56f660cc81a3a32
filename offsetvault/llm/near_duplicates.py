"""Group documents whose sets of word 5-grams have a Jaccard similarity of 0.8 or more, by a chosen-path join.

Each set is sketched by minimum hashes, tokens that two sets share as often as they are similar. A run splits all sets by a
sampled token or two, splits large buckets again by further ones, and compares all sketches of a bucket once it is small.
Runs repeat until a pair at the limit meets with the wanted probability. The pairs found only say which documents to
compare: inside their groups all pairs are then compared exactly.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offsetvault.llm.decontamination import IN_WORD, LOWER
from offsetvault.llm.text import as_bytes, blocks, discard, gram_hashes, mix, prepared, span_hashes, spans, stored, suspected, without

SKETCH = 64
DEPTH = 4
_FACTORS = mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(gram: int):
    """Each text's set of word grams as sorted 32-bit hashes, a hash of the set, its sketch, and marks, the sketch's low bytes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in blocks(batch.column("text")):
                data = LOWER[data]
                starts, ends, rows = spans(data, offsets, IN_WORD)
                words = span_hashes(data, starts, ends)
                grams, first = gram_hashes(words, rows, gram)
                cuts, whole = np.searchsorted(rows[first], np.arange(j - i + 1)), np.searchsorted(rows, np.arange(j - i + 1))
                sets, keys, sketches = [], [], []
                for k in range(j - i):
                    own = grams[cuts[k] : cuts[k + 1]]
                    if not len(own) and whole[k] < whole[k + 1]:  # a short text is one gram
                        own = np.array([xxhash.xxh3_64_intdigest(words[whole[k] : whole[k + 1]].tobytes())], np.uint64)
                    own = np.unique((own >> np.uint64(32)).astype(np.uint32))
                    sets.append(own.tobytes())
                    keys.append(xxhash.xxh3_128_digest(sets[-1]) if len(own) else None)
                    wide = mix(own.astype(np.uint64))
                    sketch = [(wide * f >> np.uint64(32)).min() for f in _FACTORS] if len(own) else []
                    sketches.append(np.array(sketch, np.uint32))
                columns = [pa.array(c, pa.binary()) for c in (sets, keys, [x.tobytes() for x in sketches], [x.astype(np.uint8).tobytes() for x in sketches])]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(i, j - i), *columns], ["id", "grams", "key", "sketch", "marks"])

    return scan


def runs_needed(limit: float, recall: float, least: float) -> int:
    """Runs until a pair at the limit has met with a probability of ``recall``, even if all its buckets are split to the full
    depth. Averaged over how much two such sketches agree; below ``least`` they are not taken for a pair."""
    agree = np.arange(SKETCH + 1) / SKETCH
    chance = np.array([math.comb(SKETCH, k) * limit**k * (1 - limit) ** (SKETCH - k) for k in range(SKETCH + 1)])
    meets, second = np.ones(SKETCH + 1), min(1 / limit - 1, 1)
    for _ in range(DEPTH):
        meets = agree * meets
        meets = meets + second * meets * (1 - meets)
    missed = np.where(agree >= least, 1 - meets, 1)
    if chance[agree < least].sum() >= 1 - recall:
        raise ValueError(f"sketches of {SKETCH} values cannot find pairs with a probability of {recall}")
    runs = 1
    while chance @ missed**runs > 1 - recall:
        runs += 1
    return runs


def _split(limit: float, runs: int = 0):
    """The nodes below each row's node, or below the roots of all ``runs``: a node splits by one sampled token, and by a
    second as often as makes 1 / ``limit`` on average, so that similar sets meet at any depth."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint32).reshape(-1, SKETCH).astype(np.uint64)
            rows = np.tile(np.arange(len(sketch)), runs or 1)
            node = np.repeat(mix(np.arange(runs, dtype=np.uint64) + np.uint64(77)), len(sketch)) if runs else batch.column("node").to_numpy().view(np.uint64)
            pick = mix(node + np.uint64(1))
            both = np.flatnonzero((pick >> np.uint64(40)).astype(np.float64) / 2**24 < 1 / limit - 1)
            rows, node = np.append(rows, rows[both]), np.append(node, node[both])
            token = np.append(pick % np.uint64(SKETCH), (pick[both] + np.uint64(1) + (pick[both] >> np.uint64(8)) % np.uint64(SKETCH - 1)) % np.uint64(SKETCH))
            node = mix(node * np.uint64(0x9E3779B97F4A7C15) + mix(sketch[rows, token.astype(np.int64)] * np.uint64(SKETCH) + token))
            yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(rows)), pa.array(node.view(np.int64))], ["row", "node"])

    return walk


def alike_sketches(data: list[bytes], least: float) -> np.ndarray:
    sketches = np.frombuffer(b"".join(data), np.uint8).reshape(len(data), -1)
    return np.stack([(sketches == own).mean(1) >= least for own in sketches])


def alike_sets(data: list[bytes], least: float) -> np.ndarray:
    """Which pairs of sets have a Jaccard similarity of ``least``, exactly."""
    sizes = np.array([len(x) // 4 for x in data])
    values, column = np.unique(np.frombuffer(b"".join(data), np.uint32), return_inverse=True)
    owner = np.repeat(np.arange(len(data)), sizes)
    shared = np.bincount(column, minlength=len(values)) > 1
    number = np.cumsum(shared) - 1
    column, owner = number[column[shared[column]]], owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(data), len(data)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        i, j = np.searchsorted(column, [start, start + 4096])
        held = np.zeros((len(data), 4096), np.float32)
        held[owner[i:j], column[i:j] - start] = 1
        common += held @ held.T
    return common >= least * (sizes[:, None] + sizes - common) - 1e-3


def _compared(alike: Callable[[list[bytes], float], np.ndarray], least: float):
    """All pairs in each group of a partition sorted by group: for each row how many are alike, and a row that leads to them."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []

        def result() -> Iterator[pa.RecordBatch]:
            if len(held) > 1:
                row, size, block, data = zip(*held)
                row, size, block = np.array(row), np.array(size), np.array(block)
                pairs = alike(list(data), least)
                np.fill_diagonal(pairs, False)
                if key[1] != key[2]:
                    pairs &= block[:, None] != block  # pairs inside one block are compared in its own group
                lead = np.arange(len(row))
                while True:
                    new = np.minimum(lead, np.where(pairs, lead, len(row)).min(1))
                    if (new == lead).all():
                        break
                    lead = new[new]
                found = np.flatnonzero(pairs.any(1))
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array(row[found]), pa.array(row[lead[found]]), pa.array((pairs[found] @ size).astype(np.int64))], ["row", "to", "links"])

        for batch in batches:
            for *own, row, size, block, data in zip(*(batch.column(c).to_pylist() for c in ("group", "low", "high", "row", "size", "block", "data"))):
                if own != key:
                    yield from result()
                    key, held = own, []
                held.append((row, size, block, data))
        yield from result()

    return compare


def compare_within(members: DataFrame, alike: Callable[[list[bytes], float], np.ndarray], least: float, block: int = 512) -> DataFrame:
    """(row, to, links) from comparing all pairs of each group. members: group, row, size, data.

    A large group is dealt into blocks, and each pair of blocks compared apart, so that no task holds more than two.
    """
    sizes = stored(members.groupBy("group").agg(F.ceil(F.count("*") / block).alias("blocks")).where("blocks > 1"), "near-large-groups")
    dealt = members.join(sizes, "group", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", F.pmod(F.xxhash64("row"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "row", "size", "block", "data")
    return dealt.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high").mapInArrow(_compared(alike, least), "row long, to long, links long")


def components(edges: DataFrame) -> DataFrame:
    """(row, root): the smallest row that each row of ``edges`` (row, to) is connected with; roots are left out.

    Every round hangs all larger neighbours of a row, then all its smaller ones, on the smallest, until nothing changes.
    """
    edges = stored(edges.select(F.greatest("row", "to").alias("row"), F.least("row", "to").alias("root")).where("row != root").distinct(), "near-edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("row", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before, old = state, edges
        both = edges.union(edges.select("root", "row"))
        least = both.groupBy("row").agg(F.least("row", F.min("root")).alias("least"))
        up = both.join(least, "row").where("root > row").select(F.col("root").alias("row"), F.col("least").alias("root")).distinct()
        least = up.groupBy("row").agg(F.min("root").alias("least"))
        down = up.join(least, "row")
        edges = stored(down.select("row", F.col("least").alias("root")).union(down.where("root != least").select("root", "least")).distinct(), "near-edges")
        discard(old)


def shared_nodes(nodes: DataFrame, sizes: DataFrame) -> DataFrame:
    """(node, row, count) for the rows of ``nodes`` whose node is in ``sizes`` (node, count). Most nodes hold a single row:
    these are told by a table of bits and stay where they are, and only the others are joined."""
    return nodes.where(suspected(F.col("node"), sizes.select("node"))).join(sizes, "node").select("node", "row", "count")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", limit: float = 0.8, recall: float = 0.999, gram: int = 5, bucket: int = 256) -> DataFrame:
    """For each row of ``docs``: id, set_id, class_id and n_links (long).

    A text is the set of its ``gram`` consecutive words, in lower case and without marks; one with fewer words is a single
    gram. Documents with a similarity of ``limit`` or more are linked, and a class is all that links connect. set_id is
    the smallest ID with an equal set, class_id the smallest ID of the class, n_links the number of linked documents,
    copies included. A pair at the limit meets with a probability of ``recall``, more similar ones more often.

    Null and empty texts and others without words are linked to nothing: their set_id and class_id are their own ID.
    Rows with equal or null IDs are documents of their own; a class with null IDs only has a null ID.
    """
    prepared(docs.sparkSession)
    source = docs.select(F.col(id_column).alias("id"), as_bytes(text_column).alias("text"))
    schema = T.StructType([source.schema["id"], *(T.StructField(n, T.BinaryType()) for n in ("grams", "key", "sketch", "marks"))])
    sets = stored(source.mapInArrow(_sets(gram), schema).withColumn("row", F.monotonically_increasing_id()), "near-sets")
    copies = stored(sets.where("key is not null").groupBy("key").agg(F.min("row").alias("row"), F.min("id").alias("set_id"), F.count("*").alias("size")), "near-copies")

    least = limit - 4 * math.sqrt(limit * (1 - limit) / SKETCH)  # four standard deviations of a sketch below the limit
    keys = stored(sets.select("id", "key"), "near-keys")
    used = [sets, copies]
    one = sets.join(copies.select("row", "size"), "row")
    nodes = one.select("row", "sketch").mapInArrow(_split(limit, runs_needed(limit, recall, least)), "row long, node long")
    buckets = []
    for depth in range(1, DEPTH + 1):  # a set is in a node once, so rows are sets
        nodes = stored(nodes, "near-nodes")
        sizes = stored(nodes.groupBy("node").count().where("count > 1"), "near-node-sizes")
        shared = stored(shared_nodes(nodes, sizes), "near-shared-nodes")
        discard(nodes, sizes)
        used.append(shared)
        small = F.lit(True) if depth == DEPTH else F.col("count") <= bucket
        buckets.append(shared.where(small).select(F.col("node").alias("group"), "row"))
        if depth < DEPTH:
            large = shared.where(~small)
            members = stored(large.select("row").distinct(), "near-large-members")
            used.append(members)
            sketches = sets.select("row", "sketch").where(suspected(F.col("row"), members))
            nodes = large.join(sketches, "row").select("row", "sketch", "node").mapInArrow(_split(limit), "row long, node long")
    met = functools.reduce(DataFrame.union, buckets).join(one.select("row", "size", F.col("marks").alias("data")), "row").select("group", "row", "size", "data")
    near = components(compare_within(met, alike_sketches, least))

    groups = stored(near.union(near.select("root", "root").distinct()).toDF("row", "group"), "near-groups")
    grams = sets.select("row", F.col("grams").alias("data")).where(suspected(F.col("row"), groups.select("row")))
    exact = groups.join(copies.select("row", "size"), "row").join(grams, "row")
    links = stored(compare_within(exact.select("group", "row", "size", "data"), alike_sets, limit), "near-links")
    classes = components(links)
    counts = links.groupBy("row").agg(F.sum("links").alias("links"))
    placed = copies.join(classes, "row", "left").join(counts, "row", "left").withColumn("root", F.coalesce("root", "row"))
    placed = stored(placed, "near-placed")
    firsts = stored(placed.groupBy("root").agg(F.min("set_id").alias("class_id")), "near-classes")
    known = stored(placed.join(firsts, "root").select("key", "set_id", "class_id", (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "near-known")
    discard(*used, near, groups, links, classes, placed, firsts)
    found = keys.join(known, "key", "left")
    return found.select("id", *(F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col(c)).alias(c) for c in ("set_id", "class_id")), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest ID. Rows with equal IDs stay or go together,
    and go only if all of them have a smaller ID in their class. Rows without an ID stay."""
    goes = near_duplicates(docs, id_column, **options).groupBy("id").agg(F.min(F.col("class_id") < F.col("id")).alias("all")).where("all").select("id")
    return without(docs, id_column, stored(goes, "near-dropped"))


def near_duplicate_join(spark: SparkSession, folder: str) -> DataFrame:
    """The class and number of near-duplicates of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet")).withColumnRenamed("id", "doc_id")
