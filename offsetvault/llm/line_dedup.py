"""Drop lines that many documents share.

Two Bloom filters find the lines worth a shuffle: a line's hash goes into the first when it is seen and into the second
when it is seen again. Only lines in the second one, the suspected repeats, are shuffled, counted exactly and given the
document that keeps them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offsetvault.llm.text import as_bytes, free_name, prepared, stored

SPACE = b"\x20\t\n\v\f\r"
_CONTINUATION = bytes(range(0x80, 0xC0))
#: The filters are split into segments of so many bits, merged apart from each other.
SEGMENT_BITS = 1 << 19
#: Bits of a filter for each line, and the smallest and largest filters. A task holds three of them, at most 384 MB.
BITS_A_LINE = 16
FILTER_BITS = 1 << 26, 1 << 30


def line_keys(text: bytes, least: int) -> list[bytes | None]:
    """A 128-bit hash for each line of a text: of the line without outer white space, in lower case. None: under ``least`` characters."""
    out: list[bytes | None] = []
    for line in text.split(b"\n"):
        key = line.strip(SPACE).lower()
        long = len(key) >= least and len(key.translate(None, _CONTINUATION)) >= least
        out.append(xxhash.xxh3_128_digest(key) if long else None)
    return out


def filter_size(lines: int) -> int:
    """The bits that filters for so many lines need: with up to 67 million lines, under 2 % of the unique ones look repeated."""
    return min(max(1 << (BITS_A_LINE * lines - 1).bit_length(), FILTER_BITS[0]), FILTER_BITS[1])


def _bits(keys: np.ndarray, size: int) -> np.ndarray:
    """The two bits of each key (rows of two 64-bit numbers), in one segment."""
    segment = keys[:, 0] % np.uint64(size // SEGMENT_BITS) * np.uint64(SEGMENT_BITS)
    return np.stack([segment + (keys[:, 1] & np.uint64(SEGMENT_BITS - 1)), segment + (keys[:, 1] >> np.uint64(32)) % np.uint64(SEGMENT_BITS)], 1).astype(np.int64)


def _numbers(keys: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), "<u8").reshape(-1, 2)


def _merge(once: np.ndarray, twice: np.ndarray, more_once: np.ndarray, more_twice: np.ndarray) -> None:
    twice |= more_twice | (once & more_once)
    once |= more_once


def _filters(size: int):
    """Both filters over the keys of one partition, a row for each segment with any key."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(size // 8, np.uint8), np.zeros(size // 8, np.uint8)
        for batch in batches:
            keys = np.unique(_numbers(batch.column(0).flatten()), axis=0, return_counts=True)
            for rows, into in ((keys[0], once), (keys[0][keys[1] > 1], twice)):
                bits = _bits(rows, size)
                # A key repeats when both its bits were set before this batch.
                if into is once and len(rows):
                    old = ((once[bits >> 3] >> (bits & 7)) & 1).all(1)
                    np.bitwise_or.at(twice, bits[old].ravel() >> 3, (1 << (bits[old].ravel() & 7)).astype(np.uint8))
                np.bitwise_or.at(into, bits.ravel() >> 3, (1 << (bits.ravel() & 7)).astype(np.uint8))
        once, twice = once.reshape(-1, SEGMENT_BITS // 8), twice.reshape(-1, SEGMENT_BITS // 8)
        for k in np.flatnonzero(once.any(1)):
            yield pa.RecordBatch.from_pydict({"segment": pa.array([k], pa.int32()), "once": [zlib.compress(once[k].tobytes(), 1)], "twice": [zlib.compress(twice[k].tobytes(), 1)]})

    return build


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filters of all partitions as one; a key of two partitions has its bits in both first filters."""
    found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for segment, *both in zip(*(c.to_pylist() for c in batch.columns)):
            both = [np.frombuffer(zlib.decompress(x), np.uint8).copy() for x in both]
            if segment in found:
                _merge(*found[segment], *both)
            else:
                found[segment] = (both[0], both[1])
    for segment, (_, twice) in found.items():
        yield pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()), "twice": [zlib.compress(twice.tobytes(), 1)]})


def repeated_keys(keys: DataFrame, filter_bits: int) -> DataFrame:
    """(id, key) of the lines suspected to be in two documents: all that are, and few others while the filter has room."""
    parts = keys.select("keys").mapInArrow(_filters(filter_bits), "segment int, once binary, twice binary")
    rows = parts.repartition("segment").mapInArrow(_merged, "segment int, twice binary").collect()  # filter_bits / 8 bytes at most
    seen = np.zeros((filter_bits // SEGMENT_BITS, SEGMENT_BITS // 8), np.uint8)
    for row in rows:
        seen[row.segment] = np.frombuffer(zlib.decompress(row.twice), np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(seen.ravel())

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = shared.value
        for batch in batches:
            flat = batch.column("keys").flatten()
            bits = _bits(_numbers(flat), filter_bits)
            hit = np.flatnonzero(((twice[bits >> 3] >> (bits & 7)) & 1).all(1))
            ids = np.repeat(np.arange(len(batch)), batch.column("keys").value_lengths().to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(ids[hit])), flat.take(pa.array(hit))], ["id", "key"])

    return keys.mapInArrow(suspected, "id long, key binary")


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 20, min_docs: int = 3, filter_bits: int | None = None) -> DataFrame:
    r"""``docs`` with a new text and the columns n_lines and n_dropped (long; they replace columns of those names).

    A text is split at \n. A line's key is the line without outer ASCII white space, with A-Z in lower case. Lines whose
    key has ``min_chars`` characters and is in ``min_docs`` documents go, except in the document with the largest ID that
    has it, which keeps all of them. ``filter_bits`` (a multiple of 2**19) sets the size of the filters that are sent to
    every task, by default from the number of lines; when they fill up, more lines are shuffled and the result stays the same.

    A null text counts as empty: one empty line. Rows with equal IDs count as one document. Rows with a null ID are left
    as they are and don't count. An empty table gives an empty one.
    """
    prepared(docs.sparkSession)
    docs = docs.drop("n_lines", "n_dropped")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [list({k for k in line_keys(text.as_py(), min_chars) if k}) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(keys, pa.list_(pa.binary()))], ["id", "keys"])

    source = docs.select(F.col(id_column).cast("long").alias("id"), as_bytes(text_column).alias("text"))
    keys = stored(source.where("id is not null").mapInArrow(keyed, "id long, keys array<binary>"), "line-keys")
    if filter_bits is None:
        filter_bits = filter_size(keys.agg(F.sum(F.size("keys"))).first()[0] or 0)
    suspects = stored(repeated_keys(keys, filter_bits).dropDuplicates(["key", "id"]), "line-suspects")
    last = suspects.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("last")).where(F.col("n") >= min_docs)
    last = stored(last, "line-repeats")  # both sides of the join have an exchange of their own, so a very common line's rows can be split
    goes = suspects.join(last, "key").where("id < last").groupBy("id").agg(F.collect_list("key").alias("keys"))

    names = docs.columns
    id_name, drop_name = free_name(docs, "line_doc"), free_name(docs, "line_keys")
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in docs.schema] + [T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            for text, drop in zip(batch.column(text_column), batch.column(drop_name)):
                text, drop = text.as_py() or "", set(drop.as_py() or ())
                raw = text.encode()
                lines.append(raw.count(b"\n") + 1)
                if drop:
                    kept = [line for line, key in zip(raw.split(b"\n"), line_keys(raw, min_chars)) if key not in drop]
                    text = b"\n".join(kept).decode()
                dropped.append(lines[-1] - len(kept) if drop else 0)
                texts.append(text)
            out = {name: batch.column(name) for name in names} | {text_column: pa.array(texts, pa.string()), "n_lines": pa.array(lines, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
            yield pa.RecordBatch.from_arrays(list(out.values()), list(out))

    goes = goes.select(F.col("id").alias(id_name), F.col("keys").alias(drop_name))
    return docs.join(goes, docs[id_column] == goes[id_name], "left").drop(id_name).mapInArrow(without, schema)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how many lines it has and loses to a later document, and the SHA-256 of the text that stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))
