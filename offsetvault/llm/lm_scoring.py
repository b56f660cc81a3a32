"""Score texts by a log-bilinear language model and by word frequencies.

Frequent words are classes of their own; the others fall into classes by their last letter, within which their counts
decide. The model predicts a word's class from the two before it: the sum of their context vectors is multiplied by each
class's own vector. It is trained by noise-contrastive estimation: to tell the corpus's words from words drawn by
frequency. Since it sees classes only, the corpus's counts of three consecutive classes are all that training needs, so it
learns from every training text while the model and what the driver holds keep a fixed size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offsetvault.llm.text import as_bytes, blocks, lists, prepared, span_hashes, spans, stored

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IN_WORD = np.ones(256, bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False

#: Classes: the end of a text, the most frequent words, and one for each value of a last byte's five low bits.
SHAPES = 32
CLASSES = 160
END = np.uint64(0)


class Vocabulary(NamedTuple):
    """The most frequent words: hashes in ascending order, their counts and classes (-1: that of the last letter)."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray


def tokens(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, row after the last, hash, shape and row of each token); every text closes with an end token."""
    for i, j, data, offsets in blocks(texts):
        data = LOWER[data]
        starts, ends, rows = spans(data, offsets, IN_WORD)
        closes = np.searchsorted(rows, np.arange(1, j - i + 1))
        yield i, j, np.insert(span_hashes(data, starts, ends), closes, END), np.insert(data[ends - 1] % SHAPES, closes, 0), np.insert(rows, closes, np.arange(j - i))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.stack([h, s]) for _, _, h, s, _ in tokens(batch.column("text"))]
        if found:
            hashes, shapes = np.concatenate(found, 1)
            words, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(shapes[first].astype(np.int32)), pa.array(counts)], ["word", "shape", "n"])


def _looked_up(vocabulary: Vocabulary, hashes: np.ndarray, shapes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of each token and its place in the vocabulary (-1: not among the frequent words)."""
    if not len(vocabulary.words):
        return CLASSES - SHAPES + shapes.astype(np.int64), np.full(len(hashes), -1)
    place = np.minimum(np.searchsorted(vocabulary.words, hashes), len(vocabulary.words) - 1)
    place = np.where(vocabulary.words[place] == hashes, place, -1)
    own = np.where(place >= 0, vocabulary.classes[place], -1)
    return np.where(own >= 0, own, CLASSES - SHAPES + shapes.astype(np.int64)), place


def _cells(classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Each token's class with those of the two before it, as one number. Before a text stand ends (class 0)."""
    one, two = np.zeros_like(classes), np.zeros_like(classes)
    one[1:] = np.where(rows[1:] == rows[:-1], classes[:-1], 0)
    two[2:] = np.where(rows[2:] == rows[:-2], classes[:-2], 0)
    return (two * CLASSES + one) * CLASSES + classes


def _triples(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for _, _, hashes, shapes, rows in tokens(batch.column("text")):
                cells, n = np.unique(_cells(_looked_up(shared.value, hashes, shapes)[0], rows), return_counts=True)
                counts[cells] += n
        for part, own in enumerate(counts.reshape(CLASSES, -1)):
            if own.any():
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": [zlib.compress(own.tobytes(), 1)]})

    return count


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(*(c.to_pylist() for c in batch.columns)):
            found[part] = found.get(part, 0) + np.frombuffer(zlib.decompress(counts), np.int64)
    for part, counts in found.items():
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": [zlib.compress(counts.tobytes(), 1)]})


def train(counts: np.ndarray, size: int = 24, steps: int = 120, noise: int = 8, rate: float = 0.08, seed: int = 7) -> np.ndarray:
    """log10 P(class | two before it) for each triple, from the triples' counts in the same order."""
    n = len(counts)
    counts = counts.reshape(n * n, n).astype(np.float32)
    frequency = (counts.sum(0, dtype=np.float64) + 1) / (counts.sum(dtype=np.float64) + n)
    used = np.flatnonzero(counts.any(1))
    data = counts[used]
    here = data.sum(1, keepdims=True)
    total = max(float(here.sum()), 1.0)
    offset = np.log(noise * frequency).astype(np.float32)
    expected = (here * noise * frequency).astype(np.float32)
    two, one = np.zeros((2, len(used), n), np.float32)
    two[np.arange(len(used)), used // n] = one[np.arange(len(used)), used % n] = 1
    rng = np.random.default_rng(seed)
    parameters = [rng.normal(0, 0.1, (n, size)).astype(np.float32) for _ in range(3)] + [np.log(frequency).astype(np.float32)]
    means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    for step in range(1, steps + 1):
        far, near, own, bias = parameters
        context = far[used // n] + near[used % n]
        # The gradient of the estimate's expectation: words of the corpus against ``noise`` times as many by frequency.
        chance = 1 / (1 + np.exp(offset - context @ own.T - bias))
        error = (data - (data + expected) * chance) / total
        back = error @ own
        for k, g in enumerate((two.T @ back, one.T @ back, error.T @ context, error.sum(0))):
            means[k] += 0.1 * (g - means[k])
            squares[k] += 0.01 * (g * g - squares[k])
            parameters[k] = parameters[k] + rate * (1 - step / (steps + 1)) * means[k] / (1 - 0.9**step) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-9)
    far, near, own, bias = parameters
    out = np.empty((n, n, n), np.float32)
    for k in range(n):  # a batch of contexts at a time, normalised over all classes
        logits = (far[k] + near) @ own.T + bias
        top = logits.max(1, keepdims=True)
        out[k] = (logits - top - np.log(np.exp(logits - top).sum(1, keepdims=True))) / np.log(10)
    return out.ravel()


def _scored(shared, table, base: float, inside: np.ndarray):
    """Sums for each text, and its words that aren't among the frequent ones."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.log10(shared.value.counts + 1.0)
        for batch in batches:
            for i, j, hashes, shapes, rows in tokens(batch.column("text")):
                classes, place = _looked_up(shared.value, hashes, shapes)
                logs = np.where(place >= 0, known[place] if len(known) else 0.0, 0.0)
                loose = classes >= CLASSES - SHAPES
                model = table.value[_cells(classes, rows)] + np.where(loose, logs - inside[shapes], 0)
                rare = place < 0
                total = lambda w: np.bincount(rows, w, j - i)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(i, j - i), batch.column("held_out").slice(i, j - i), pa.array(np.bincount(rows, minlength=j - i)), pa.array(total(~rare).astype(np.int64)), pa.array(total(logs - base)), pa.array(total(model)), lists(pa.array(hashes[rare].view(np.int64)), rows[rare], j - i)],
                    ["id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"])

    return score


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text", frequent: int = 1 << 17) -> DataFrame:
    """Log10 probabilities of whole texts: id, held_out, n_tokens, n_known, train_tokens (long), base_score, score (double).

    Tokens are runs of anything but ASCII white space, with A-Z in lower case, and one end for each text. Texts for which
    ``held_out`` (a condition on ``docs``; null counts as false) is false are learnt from. base_score adds
    log10((c + 1) / (N + V + 1)) for each token: its count c, all N and the V different tokens of the training texts.
    score is the language model's. n_known tokens are among the training ones. The ``frequent`` commonest words are
    looked up inside the tasks, the others by a join.

    Null texts are empty: an end token only. Rows with equal or null IDs are texts of their own. Without training texts
    all words are as likely.
    """
    spark = docs.sparkSession
    prepared(spark)
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), as_bytes(text_column).alias("text"))
    training = source.where("not held_out").select("text")
    words = stored(training.mapInArrow(_counted, "word long, shape int, n long").groupBy("word").agg(F.sum("n").alias("n"), F.min("shape").alias("shape")), "lm-words")
    # The least count that at most ``frequent`` words reach, to a sixteenth of a doubling.
    step, room = F.floor(F.log2("n") * 16), frequent
    least = None
    for r in sorted(words.groupBy(step.alias("step")).count().collect(), reverse=True):  # 16 rows for each doubling
        if r["count"] > room:
            break
        room, least = room - r["count"], r.step
    top = words.where(step >= least if least is not None else F.lit(False)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    own = top[top.word != 0].head(CLASSES - SHAPES - 1)
    class_of = {0: 0} | {w: k + 1 for k, w in enumerate(own.word)}
    hashes = top.word.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    shared = spark.sparkContext.broadcast(Vocabulary(hashes[order], top.n.to_numpy(np.int64)[order], np.array([class_of.get(w, -1) for w in top.word], np.int64)[order]))
    # Counts and numbers of the words that share a class by their last letter.
    sizes = words.groupBy("shape").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()  # ``SHAPES`` rows
    count, kinds = sum(r.n for r in sizes), sum(r.v for r in sizes)
    inside = np.ones(SHAPES)
    for r in sizes:
        inside[r["shape"]] += r.n + r.v
    listed = top[top.word.isin(class_of)]
    np.subtract.at(inside, listed["shape"].to_numpy(np.int64), listed.n.to_numpy(np.float64) + 1)

    triples = np.zeros((CLASSES, CLASSES**2), np.int64)
    parts = training.mapInArrow(_triples(shared), "part int, counts binary").repartition("part").mapInArrow(_summed, "part int, counts binary")
    for row in parts.toLocalIterator():  # a row of fixed size for each class
        triples[row.part] = np.frombuffer(zlib.decompress(row.counts), np.int64)
    table = spark.sparkContext.broadcast(train(triples.reshape(CLASSES, CLASSES, CLASSES)))  # CLASSES**3 numbers

    sums = "n_tokens long, n_known long, base_score double, score double, rare array<long>"
    schema = T.StructType([source.schema["id"], source.schema["held_out"], *T._parse_datatype_string(sums).fields])
    scored = stored(source.mapInArrow(_scored(shared, table, float(np.log10(count + kinds + 1)), np.log10(inside)), schema).withColumn("row", F.monotonically_increasing_id()), "lm-scores")
    # No rare word is in many texts, so the join has no hot keys.
    rare = scored.select("row", F.explode("rare").alias("word")).join(words, "word").groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    return scored.drop("rare").join(rare, "row", "left").select(
        "id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(count).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("logs", F.lit(0.0))).alias("base_score"), (F.col("score") + F.coalesce("logs", F.lit(0.0))).alias("score"))


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents under models learnt from six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    apart = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(docs, apart).withColumnRenamed("id", "doc_id")
