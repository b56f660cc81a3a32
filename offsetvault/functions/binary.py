"""Fixed-width integer encodings built from Spark expressions, so they stay inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 4-byte pattern an absent (null) length-prefixed field is written as.
NULL_LENGTH_HEX = "FFFFFFFF"


def empty_binary() -> Column:
    """A zero-length binary value."""
    return F.unhex(F.lit(""))


def be64(c: Column) -> Column:
    """Big-endian two's-complement 8 bytes of a long."""
    return F.unhex(F.lpad(F.hex(c.cast("long")), 16, "0"))


def be32(c: Column) -> Column:
    """Big-endian two's-complement 4 bytes of an int (the low 32 bits)."""
    return F.unhex(F.substring(F.lpad(F.hex(c.cast("long")), 16, "0"), 9, 8))


def length_prefixed(b: Column) -> Column:
    """int32 length then the bytes; a null value is the length -1 alone, so null differs from empty."""
    return F.when(b.isNull(), F.unhex(F.lit(NULL_LENGTH_HEX))).otherwise(
        F.concat(be32(F.octet_length(b)), b)
    )


def _reversed_bytes(b: Column, width: int) -> Column:
    return F.concat(*[F.substring(b, i, 1) for i in range(width, 0, -1)])


def le_signed(b: Column, width: int) -> Column:
    """Little-endian signed integer of exactly ``width`` bytes, else null.

    ``conv`` with a negative target base reads the hex as two's complement, so the top bit
    gives the sign without any overflowing arithmetic.
    """
    decoded = F.conv(F.hex(_reversed_bytes(b, width)), 16, -10)
    if width == 4:
        # conv works on 64 bits; fold the 32-bit two's complement by hand.
        unsigned = F.conv(F.hex(_reversed_bytes(b, 4)), 16, 10).cast("long")
        decoded = F.when(unsigned >= F.lit(1 << 31), unsigned - F.lit(1 << 32)).otherwise(unsigned)
        return F.when(F.octet_length(b) == width, decoded.cast("int"))
    return F.when(F.octet_length(b) == width, decoded.cast("long"))


def be_unsigned32_at(b: Column, pos: int) -> Column:
    """Unsigned big-endian 32-bit integer of the 4 bytes starting at 1-based ``pos``."""
    return F.conv(F.hex(F.substring(b, pos, 4)), 16, 10).cast("long")
