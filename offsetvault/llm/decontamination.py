"""Find benchmark passages in training documents by winnowed fingerprints.

Of every ``window - gram + 1`` consecutive word grams, the one with the smallest hash is a fingerprint. Two texts that
share ``window`` words share one of their fingerprints, wherever the passage stands. Fingerprints of documents and
benchmark items are joined, and each hit is extended over the words around it to see which whole windows agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offsetvault.llm.text import as_bytes, blocks, gram_hashes, lists, prepared, span_hashes, spans, stored, without

#: Words are runs of ASCII digits, letters and all characters beyond ASCII.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_HIT = "array<struct<print: bigint, size: int, at: bigint, around: array<bigint>>>"
_HIT_TYPE = pa.struct([("print", pa.int64()), ("size", pa.int32()), ("at", pa.int64()), ("around", pa.list_(pa.int64()))])


def fingerprints(words: np.ndarray, rows: np.ndarray, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of each fingerprint. words: hashes; rows: the text of each."""
    hashes, first = gram_hashes(words, rows, gram)
    span = window - gram + 1
    if len(hashes) < span:
        return hashes[:0], first[:0]
    views = sliding_window_view(hashes, span)
    whole = np.flatnonzero(first[span - 1 :] - first[: len(first) - span + 1] == span - 1)
    whole = whole[rows[first[whole]] == rows[first[whole + span - 1]]]
    chosen = np.unique(whole + views[whole].argmin(1))
    return hashes[chosen], first[chosen]


def _scan(window: int, gram: int, short: list[int], known: np.ndarray | None):
    """A task that gives each text its number of words and its fingerprints with the words around them.

    short: sizes of whole items under ``window`` words; all grams of such a size count as fingerprints.
    known: a bit for each fingerprint worth keeping, by hash; all without it.
    """
    reach = window - gram

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in blocks(batch.column("text")):
                data = LOWER[data]
                starts, ends, rows = spans(data, offsets, IN_WORD)
                words = span_hashes(data, starts, ends)
                found = [(*fingerprints(words, rows, gram, window), window)]
                found += [(*gram_hashes(words, rows, n), n) for n in short]
                print_, at, size = (np.concatenate(x) for x in zip(*((h, f, np.full(len(h), n, np.int32)) for h, f, n in found)))
                if known is not None:
                    slot = print_ % np.uint64(len(known) * 8)
                    keep = np.flatnonzero((known[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1)
                    print_, at, size = print_[keep], at[keep], size[keep]
                order = np.argsort(at, kind="stable")
                print_, at, size = print_[order], at[order], size[order]
                # The words from ``reach`` before a fingerprint to ``reach`` after it; 0 outside its text.
                near = at[:, None] + np.arange(-reach, window)
                inner = np.clip(near, 0, max(len(words) - 1, 0))
                around = np.where((near == inner) & (rows[inner] == rows[at][:, None]), words[inner], 0) if len(at) else np.zeros((0, reach + window), np.uint64)
                before = np.searchsorted(rows, np.arange(j - i + 1))
                items = pa.StructArray.from_arrays(
                    [pa.array(print_.view(np.int64)), pa.array(size), pa.array(at - before[rows[at]] if len(at) else at), pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * (reach + window), pa.int32()), pa.array(around.astype(np.uint64).ravel().view(np.int64)))],
                    fields=list(_HIT_TYPE))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(i, j - i), pa.array(np.diff(before), pa.int64()), lists(items, rows[at] if len(at) else at, j - i)], ["id", "n_words", "hits"])

    return scan


def _extended(window: int, gram: int):
    """A task that turns pairs of equal fingerprints into the spans of words on which document and item agree."""
    reach = window - gram

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, at = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("size", "at"))
            ours, theirs = (batch.column(c).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1) for c in ("around", "item_around"))
            same = (ours == theirs) & (ours != 0)
            back = np.logical_and.accumulate(same[:, :reach][:, ::-1], 1).sum(1)
            ahead = np.logical_and.accumulate(same[:, reach:], 1).sum(1)
            back = np.where(size < window, 0, back)
            ahead = np.where(size < window, np.where(ahead >= size, size, 0), ahead)
            whole = back + ahead >= size
            rows = pa.array(np.flatnonzero(whole))
            yield pa.RecordBatch.from_arrays([batch.column("row").take(rows), batch.column("item").take(rows), pa.array((at - back)[whole]), pa.array((at + ahead)[whole])], ["row", "item", "start", "end"])

    return extend


def benchmark_hits(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text", window: int = 10, gram: int = 5, filter_bits: int = 1 << 24) -> DataFrame:
    """How much of each document stands in a benchmark: id, n_words, n_hit (long), items (array of IDs as strings, sorted).

    A window is ``window`` consecutive words of an item, in lower case; an item with fewer words is one window as a whole.
    n_hit counts the document's words inside any occurrence of a window. ``filter_bits`` is the size of the bit table of
    item fingerprints that every task gets, so that only documents' fingerprints which may match are shuffled; a full
    table only means more rows to join.

    One row for each row of ``docs``, with repeated or null IDs too. Null and empty texts have no words. Items with null
    IDs or without words match nothing; items with equal texts are all reported.
    """
    prepared(docs.sparkSession)
    words = "id string, n_words long, hits " + _HIT
    source = items.where(F.col(item_column).isNotNull()).select(F.col(item_column).cast("string").alias("id"), as_bytes(item_text).alias("text"))
    sizes = source.mapInArrow(_scan(window, gram, [], None), words).where(F.col("n_words").between(1, window - 1)).select("n_words").distinct().collect()
    short = sorted(r.n_words for r in sizes)  # under ``window`` rows
    item_rows = source.mapInArrow(_scan(window, gram, short, None), words).select(F.col("id").alias("item"), "n_words", F.inline("hits"))
    # An item's grams of a short size count only when they are the whole item.
    item_rows = stored(item_rows.where((F.col("size") == window) | (F.col("size") == F.col("n_words"))).select("item", "print", "size", F.col("around").alias("item_around")), "item-prints")

    def table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(filter_bits // 8, np.uint8)
        for batch in batches:
            slot = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64) % np.uint64(filter_bits)
            np.bitwise_or.at(bits, (slot >> np.uint64(3)).astype(np.int64), np.uint8(1) << (slot & np.uint64(7)).astype(np.uint8))
        yield pa.RecordBatch.from_pydict({"bits": [bits.tobytes()]})

    known = np.zeros(filter_bits // 8, np.uint8)
    for row in item_rows.select("print").distinct().coalesce(8).mapInArrow(table, "bits binary").toLocalIterator():
        known |= np.frombuffer(row.bits, np.uint8)

    found = docs.select(F.col(id_column).alias("id"), as_bytes(text_column).alias("text"))
    kind = found.schema["id"].dataType
    schema = T.StructType([T.StructField("id", kind), T.StructField("n_words", T.LongType()), T.StructField("hits", T._parse_datatype_string(_HIT))])
    found = stored(found.mapInArrow(_scan(window, gram, short, known), schema).withColumn("row", F.monotonically_increasing_id()), "document-prints")
    pairs = found.select("row", F.inline("hits")).join(item_rows, ["print", "size"]).select("row", "item", "size", "at", "around", "item_around")
    agreed = pairs.mapInArrow(_extended(window, gram), "row long, item string, start long, end long").distinct()
    agreed = stored(agreed, "benchmark-spans")
    # Words under any span: what each span adds beyond the furthest end before it.
    ranges = agreed.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"), F.array_sort(F.collect_set("item")).alias("items"))
    covered = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
                          lambda a, s: F.struct((a.n + F.greatest(F.lit(0), s.end - F.greatest(a.end, s.start))).alias("n"), F.greatest(a.end, s.end).alias("end"))).n
    hit = ranges.select("row", covered.alias("n_hit"), "items")
    return found.select("row", "id", "n_words").join(hit, "row", "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def remove_contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; see ``benchmark_hits``. Rows with null IDs stay."""
    hits = benchmark_hits(docs, items, id_column, **options).where("n_hit > 0").select("id").distinct()
    return without(docs, id_column, stored(hits, "contaminated"))


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its words, those inside benchmark windows, and the items they come from."""
    hits = benchmark_hits(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return hits.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
