"""The producer's murmur2 key hash, to check where keyed records belong.

Spark's built-in ``hash`` is Murmur3 and gives other values. murmur2 (32-bit, seed
0x9747b28c) runs here as a vectorised numpy routine inside an Arrow-batched pandas UDF: keys
of similar length are padded into one byte matrix and mixed a 4-byte word column at a time with
uint32 arithmetic, so Python does work per word position, not per key, and padding at most
doubles a key.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offsetvault.session import ship_package

SEED = 0x9747B28C
MULTIPLIER = 0x5BD1E995


def murmur2_array(keys: list) -> np.ndarray:
    """Signed 32-bit murmur2 of each key (bytes); entries for None keys have no meaning."""
    out = np.zeros(len(keys), dtype=np.int32)
    doublings = np.array([0 if k is None else len(k).bit_length() for k in keys], dtype=np.int64)
    for d in np.unique(doublings):
        at = np.flatnonzero(doublings == d)
        out[at] = _padded_murmur2([keys[i] for i in at])
    return out


def _padded_murmur2(keys: list) -> np.ndarray:
    n = len(keys)
    lens = np.fromiter((0 if k is None else len(k) for k in keys), dtype=np.int64, count=n)
    width = max(4, int(-(-int(lens.max()) // 4) * 4))
    raw = b"".join((b"" if k is None else bytes(k)).ljust(width, b"\0") for k in keys)
    buf = np.frombuffer(raw, dtype=np.uint8).reshape(n, width)
    words = buf.view("<u4")
    m = np.uint32(MULTIPLIER)
    with np.errstate(over="ignore"):
        h = np.uint32(SEED) ^ lens.astype(np.uint32)
        full = lens // 4
        for j in range(words.shape[1]):
            k = words[:, j] * m
            k ^= k >> np.uint32(24)
            k *= m
            mixed = (h * m) ^ k
            h = np.where(j < full, mixed, h)
        rem = lens % 4
        at = (lens - rem).astype(np.int64)
        rows = np.arange(n)

        def byte(off: int) -> np.ndarray:
            idx = np.minimum(at + off, width - 1)
            return buf[rows, idx].astype(np.uint32)

        h = h ^ np.where(rem >= 3, byte(2) << np.uint32(16), np.uint32(0))
        h = h ^ np.where(rem >= 2, byte(1) << np.uint32(8), np.uint32(0))
        h = h ^ np.where(rem >= 1, byte(0), np.uint32(0))
        h = np.where(rem > 0, h * m, h)
        h ^= h >> np.uint32(13)
        h *= m
        h ^= h >> np.uint32(15)
    return h.astype(np.uint32).view(np.int32)


@F.pandas_udf(T.IntegerType())
def _murmur2_udf(keys: pd.Series) -> pd.Series:
    values = keys.tolist()
    out = pd.Series(murmur2_array(values), dtype="Int32")
    out[keys.isna().to_numpy()] = pd.NA
    return out


def murmur2(key: Column) -> Column:
    """murmur2 of a binary key as the signed 32-bit int producers report; null for a null key."""
    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)
    return _murmur2_udf(key)


def key_partition(key: Column, partitions: Column) -> Column:
    """Partition a keyed producer picks: positive murmur2 modulo the partition count."""
    return F.pmod(murmur2(key).bitwiseAND(F.lit(0x7FFFFFFF)), partitions.cast("int")).cast("int")
