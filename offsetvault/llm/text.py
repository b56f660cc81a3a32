"""Arrow text columns as numpy arrays: bytes, word spans and 64-bit hashes, without a Python loop per word."""

from __future__ import annotations

import ctypes
import functools
import os
import weakref
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offsetvault.session import fresh_dir, ship_package

#: Texts are worked on in runs of whole documents of about so many bytes, which bounds a task's memory.
BLOCK_BYTES = 1 << 20

#: The folders of working tables that this process has written.
_WRITTEN: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()

_MASKS = np.array([(1 << 8 * n) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    while name.lower() in {c.lower() for c in df.columns}:
        name += "_"
    return name


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back: later steps neither repeat its work nor depend on
    the executors that did it."""
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _WRITTEN[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``stored`` returned and that nothing reads any more, and the shuffle files behind them.

    Spark removes shuffle files once the driver's garbage collector finds that no plan needs them, which can take hours.
    """
    jvm = tables[0].sparkSession._jvm
    for table in tables:
        path = jvm.org.apache.hadoop.fs.Path(_WRITTEN.pop(table))
        path.getFileSystem(tables[0].sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    jvm.System.gc()


def suspected(column: Column, keys: DataFrame, most_bits: int = 1 << 28) -> Column:
    """Whether ``column`` may be among the values of ``keys`` (one column): true for all that are, and for few others.

    A table of bits goes to every task: 16 for each key, ``most_bits`` (32 MB) at most. With more keys it fills up, and
    more other values are suspected.
    """
    bits = 1 << 15
    count = keys.count()
    while bits < min(16 * count, most_bits):
        bits *= 2
    slot = F.pmod(F.xxhash64(keys.columns[0]), F.lit(bits)) + 1  # built-in bitmaps count from 1, in buckets of 2**15 bits
    buckets = keys.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bitmap")).collect()
    table = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for row in buckets:
        table[row.bucket - 1] = np.frombuffer(row.bitmap, np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(table.ravel())

    @F.pandas_udf("boolean")
    def among(hashes: pd.Series) -> pd.Series:
        at = hashes.to_numpy() % bits
        return pd.Series((shared.value[at >> 3] >> (at & 7) & 1).astype(bool))

    # The planner would copy a deterministic filter to the other side of a join, which may have far more rows.
    return among.asNondeterministic()(F.xxhash64(column))


def without(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``df`` less the rows whose ``column`` is among the values of ``keys``. Only suspected rows are joined, so the others stay where they are."""
    name = free_name(df, "gone")
    maybe = suspected(F.col(column), keys)
    rest = df.where(maybe).join(keys.toDF(name), F.col(column) == F.col(name), "left_anti")
    return df.where(~maybe).union(rest)


def prepared(spark: SparkSession) -> None:
    """Make this package importable in Python workers."""
    ship_package(spark)


def as_bytes(column: str = "text") -> "F.Column":
    """A text column as UTF-8 bytes; null becomes empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column and its n + 1 offsets into them."""
    column = column.cast(pa.binary())
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@functools.lru_cache(1)
def _trim():
    """The C library's function that returns freed memory to the system, where there is one."""
    return getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None


def release_memory() -> None:
    """Return freed memory to the system. Python workers outlive their tasks, and would keep what their largest batches took."""
    pa.default_memory_pool().release_unused()
    if trim := _trim():
        trim(0)


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, offsets) for runs of whole rows of up to ``limit`` bytes, or one longer row.

    After a column of more than one run, freed memory goes back to the system.
    """
    data, offsets = buffers(column)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield i, j, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j
    if len(data) > limit:
        release_memory()


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def loads(data: np.ndarray) -> np.ndarray:
    """The little-endian 64-bit number that starts at each byte; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and row numbers of maximal runs of bytes for which ``inside`` (256 booleans) holds; no run crosses rows."""
    flags = np.zeros(len(data) + 2, np.int8)
    flags[1:-1] = inside[data]
    edges = np.diff(flags)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[(flags[cuts] == 1) & (flags[cuts + 1] == 1)]  # a run that goes on over the border between two rows
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    words, left = loads(data), ends - starts
    out = mix(words[starts] & _MASKS[np.minimum(left, 8)])
    more, at = np.flatnonzero(left > 8), 8
    while len(more):
        out[more] = mix(out[more] * np.uint64(0x9E3779B97F4A7C15) + (words[starts[more] + at] & _MASKS[np.minimum(left[more] - at, 8)]))
        at += 8
        more = more[left[more] > at]
    return out


def gram_hashes(words: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n`` consecutive words that lie in one row, and the number of each one's first word."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = words[:count].copy()
    for k in range(1, n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + count]
    first = np.flatnonzero(rows[:count] == rows[n - 1 :])
    return mix(out[first]), first


def lists(values: pa.Array, rows: np.ndarray, count: int) -> pa.ListArray:
    """``values``, whose ascending row numbers are ``rows``, as one list for each of ``count`` rows."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(count + 1)), pa.int32()), values)
