"""Record-level expressions: canonical bytes, UTC day, sizes, wire framing, provenance headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from offsetvault.functions.binary import (
    be32,
    be64,
    be_unsigned32_at,
    empty_binary,
    le_signed,
    length_prefixed,
)

DAY_MS = 86_400_000

# Header names written on restore to carry a record's source identity; they are not part of
# the record's content and stay out of every digest.
PROVENANCE_HEADERS = (
    "x-original-offset",
    "x-original-timestamp",
    "x-source-partition",
    "x-source-cluster",
)


def day_number(ts_ms: Column) -> Column:
    """Days since 1970-01-01 of an epoch-millisecond time, flooring negative times."""
    return F.floor(ts_ms / F.lit(DAY_MS)).cast("int")


def utc_day(ts_ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond time."""
    return F.date_from_unix_date(day_number(ts_ms))


def user_headers(headers: Column) -> Column:
    """Headers in stored order without the provenance entries."""
    names = F.array(*[F.lit(n) for n in PROVENANCE_HEADERS])
    return F.filter(headers, lambda h: ~F.coalesce(F.array_contains(names, h["key"]), F.lit(False)))


def canonical_bytes(partition: Column, offset: Column, ts_ms: Column, key: Column,
                    value: Column, headers: Column) -> Column:
    """The byte string a record contributes to a fingerprint.

    int32 partition, int64 offset, int64 timestamp, lp(key), lp(value), int32 header count and
    lp(name), lp(value) per user header in order; lp is a length-prefixed field (see
    ``length_prefixed``). The topic is not part of it.
    """
    kept = user_headers(headers)
    header_bytes = F.aggregate(
        kept,
        empty_binary(),
        lambda acc, h: F.concat(acc, length_prefixed(F.encode(h["key"], "UTF-8")),
                                length_prefixed(h["value"])),
    )
    return F.concat(
        be32(partition), be64(offset), be64(ts_ms),
        length_prefixed(key), length_prefixed(value),
        be32(F.size(kept)), header_bytes,
    )


def record_size(key: Column, value: Column, headers: Column) -> Column:
    """Octet length of key, value and every header name and value, nulls counting 0."""
    header_bytes = F.aggregate(
        headers,
        F.lit(0).cast("long"),
        lambda acc, h: acc + F.coalesce(F.octet_length(F.encode(h["key"], "UTF-8")), F.lit(0))
        + F.coalesce(F.octet_length(h["value"]), F.lit(0)),
    )
    return (F.coalesce(F.octet_length(key), F.lit(0)) + F.coalesce(F.octet_length(value), F.lit(0))
            + header_bytes).cast("long")


def schema_id(value: Column) -> Column:
    """Schema ID framed in a value: byte 0 then a big-endian unsigned 32-bit ID, else null."""
    framed = (F.octet_length(value) >= 5) & (F.hex(F.substring(value, 1, 1)) == F.lit("00"))
    return F.when(F.coalesce(framed, F.lit(False)), be_unsigned32_at(value, 2))


def last_header(headers: Column, name: str) -> Column:
    """Value of the last header with exactly this name, null when absent."""
    matching = F.filter(headers, lambda h: h["key"] == F.lit(name))
    return F.when(F.size(matching) > 0, F.element_at(matching, -1)["value"])


def has_header(headers: Column, name: str) -> Column:
    return F.exists(headers, lambda h: h["key"] == F.lit(name))


def provenance_columns(headers: Column) -> dict[str, Column]:
    """Source identity decoded from provenance headers (last occurrence wins)."""
    return {
        "source_partition": le_signed(last_header(headers, "x-source-partition"), 4),
        "source_offset": le_signed(last_header(headers, "x-original-offset"), 8),
        "source_ts": le_signed(last_header(headers, "x-original-timestamp"), 8),
        "source_cluster": F.make_valid_utf8(last_header(headers, "x-source-cluster").cast("string")),
    }


def le_bytes(c: Column, width: int) -> Column:
    """Little-endian two's-complement bytes of an integer (the low ``width`` bytes)."""
    h = F.lpad(F.hex(c.cast("long")), 16, "0")
    return F.unhex(F.concat(*[F.substring(h, 16 - 2 * i - 1, 2) for i in range(width)]))


def provenance_entries(partition: Column, offset: Column, ts_ms: Column, cluster: Column) -> Column:
    """The four provenance headers a restore appends, as an array of (key, value) structs."""
    def entry(name: str, v: Column) -> Column:
        return F.struct(F.lit(name).alias("key"), v.alias("value"))

    return F.array(
        entry("x-original-offset", le_bytes(offset, 8)),
        entry("x-original-timestamp", le_bytes(ts_ms, 8)),
        entry("x-source-partition", le_bytes(partition, 4)),
        entry("x-source-cluster", F.encode(cluster, "UTF-8")),
    )
